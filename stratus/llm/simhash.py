"""SimHash near-duplicates: fingerprints within a few bits of one another, found exactly.

Two fingerprints that differ in at most d bits differ in at most one bit of some group, if
the 64 bits are cut into d // 2 + 1 groups. Each group has its own vantage-point tree over
the Hamming distance in that group's bits. A node sends a fingerprint inwards if its
distance from the vantage point is at most the node's radius plus one and outwards if it
lies beyond the radius; by the triangle inequality every pair then meets in some leaf. The
leaves are the shards that Spark deals out, and each compares its members over all 64
bits, skipping those whose distances from a common vantage point differ by more than d.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.frames import map_rows, stored, table

SEED = 42
# Fingerprints that a shard may hold; larger leaves are compared in pairs of parts.
SHARD_SIZE = 2_048
# Fingerprints (at most half of all) that the trees are grown from, so their size is bounded.
TREE_SAMPLE = 20_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(ends)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint)`` of every row; null and empty texts have fingerprint 0."""

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            texts = batch.column(1).to_pylist()
            return {
                id_col: batch.column(0),
                "fingerprint": [simhash(text, shingle_words) for text in texts],
            }

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), make, f"`{id_col}` {kind}, fingerprint long")


class VantageTree:
    """A vantage-point tree over the Hamming distance in the bits of ``mask``."""

    CANDIDATES = 8

    def __init__(self, sample: np.ndarray, mask: int, reach: int, leaf_size: int):
        self.mask, self.reach, self.leaf_size = np.uint64(mask), reach, max(1, leaf_size)
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []
        self._grow(np.unique(sample & self.mask, return_counts=True))

    def _grow(self, points: tuple[np.ndarray, np.ndarray]) -> int:
        values, counts = points
        node = len(self.nodes)
        self.nodes.append(None)
        total = counts.sum()
        if total <= self.leaf_size:
            return node
        best = None
        picks = np.linspace(0, len(values) - 1, self.CANDIDATES).astype(int)
        for vantage in values[picks]:
            distance = np.bitwise_count(values ^ vantage)
            below = np.cumsum(np.bincount(distance, counts, minlength=65 + self.reach))
            larger = np.maximum(below[self.reach :], (total - below)[: len(below) - self.reach])
            radius = int(np.argmin(larger))
            if best is None or larger[radius] < best[0]:
                best = larger[radius], vantage, radius, distance
        share, vantage, radius, distance = best
        if share > 0.9 * total:
            return node  # nearly all of them are alike in these bits
        inside, outside = distance <= radius + self.reach, distance > radius
        self.nodes[node] = (
            vantage, radius,
            self._grow((values[inside], counts[inside])),
            self._grow((values[outside], counts[outside])),
        )
        return node

    def leaves(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``fingerprints``, leaf): every leaf that each one belongs to."""
        values, found = fingerprints & self.mask, []
        waiting = [(0, np.arange(len(values)))]
        while waiting:
            node, members = waiting.pop()
            if not len(members):
                continue
            if self.nodes[node] is None:
                found.append((members, np.full(len(members), node)))
                continue
            vantage, radius, inner, outer = self.nodes[node]
            distance = np.bitwise_count(values[members] ^ vantage)
            waiting.append((inner, members[distance <= radius + self.reach]))
            waiting.append((outer, members[distance > radius]))
        members, leaves = zip(*found) if found else ([np.empty(0, int)], [np.empty(0, int)])
        return np.concatenate(members), np.concatenate(leaves)


def near_pairs_as_stars(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its component within ``values``."""
    order = np.bitwise_count(values ^ values[0])  # distance from a common vantage point
    values, order = values[np.argsort(order, kind="stable")], np.sort(order)
    label = np.arange(len(values))
    left, right = [], []
    for start in range(0, len(values), 256):
        stop = min(start + 256, len(values))
        last = np.searchsorted(order, order[stop - 1] + max_distance, side="right")
        near = np.bitwise_count(values[start:stop, None] ^ values[None, start:last]) <= max_distance
        a, b = np.nonzero(near)
        left.append(a[a < b] + start)
        right.append(b[a < b] + start)
    left, right = np.concatenate(left), np.concatenate(right)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    linked = label != np.arange(len(values))
    smallest = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, values.view(np.int64))
    members = np.unique(np.concatenate([np.flatnonzero(linked), label[linked]]))
    return values.view(np.int64)[members], smallest[label[members]]


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within reach.

    Two fingerprints are connected through these links exactly if steps of at most
    ``max_distance`` differing bits lead from one to the other.
    """
    spark = distinct.sparkSession
    total = distinct.count()
    share = min(0.5, TREE_SAMPLE / max(1, total))
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = np.array(
        [r[0] for r in distinct.where(chosen).select("fingerprint").collect()], dtype=np.int64
    ).view(np.uint64)
    groups = max_distance // 2 + 1
    cuts = [64 * g // groups for g in range(groups + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    leaf_size = int(SHARD_SIZE * share)
    trees = [VantageTree(sample, mask, max_distance // groups, leaf_size) for mask in masks]
    shared = spark.sparkContext.broadcast(trees)  # bounded by TREE_SAMPLE

    def route(batches):
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for group, tree in enumerate(shared.value):
                members, leaves = tree.leaves(values)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(leaves * groups + group, pa.int64()),
                        pa.array(values[members].view(np.int64), pa.int64()),
                    ],
                    names=["leaf", "fingerprint"],
                )

    members = distinct.select("fingerprint").mapInArrow(route, "leaf long, fingerprint long")
    # A leaf larger than a shard is cut into parts, and every two parts form one shard.
    sizes = members.groupBy("leaf").agg(F.ceil(F.count("*") / SHARD_SIZE).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    shards = (
        members.join(F.broadcast(sizes), "leaf")  # one row a leaf, bounded by TREE_SAMPLE
        .select("leaf", "fingerprint", part.alias("part"), "parts")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .where("parts = 1 or part <> other")
        .select(
            "leaf", "fingerprint",
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        )
    )

    def compare(shard: pa.Table) -> pa.Table:
        values = shard.column("fingerprint").to_numpy().view(np.uint64)
        a, b = near_pairs_as_stars(values, max_distance)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return shards.groupBy("leaf", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null
    id take part, but never name a component (a component of only such rows has none).
    Repeated rows stay, other columns are ignored, an empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_links(first, max_distance))
    named = (
        first.join(roots, first.fingerprint == roots.node, "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its near-duplicate component."""
    found = near_duplicates(table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
