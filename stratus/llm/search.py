"""Ranked search for many queries at once in an inverted index.

``build_index`` deals the documents into shards. A shard stores, for each term and block of
documents, a compressed list of the documents that hold the term, and next to it the pairs of
term frequency and document length that can give the block's highest score. Those pairs bound
scores whatever the statistics of the whole collection are, so shards are built apart from each
other and more can be added.

``search`` runs every query on every shard. The terms whose highest scores together stay below
the score of the last result so far cannot bring in a document by themselves: only the lists of
the other terms are read for candidates. Before the list of one of the first kind is unpacked,
candidates are dropped that its block's highest score cannot lift high enough. The best results
of all shards are then merged.

The score of a document sums, over the query's terms, repeats included, the term's weight
``floor(1000 ln((2 N + 2) / (2 df + 1)))`` times ``1e9 tf / (1000 tf + 12 m)``, rounded down, where
``m = 75 + 25 n N / L`` grows with the document's length ``n`` (``N`` documents have ``L`` terms). All but
the weight is computed in whole numbers, so equal documents have equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.llm.frames import stored, table

# Terms are runs of letters and digits of ASCII and of everything beyond it, only A-Z in lower case.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE = 1 << 20
BLOCK = 1_024  # documents
POSTINGS_IN_SHARD = 2_000_000
RESULTS = 20
# Bytes of queries searched for at a time; more are searched in turns.
QUERY_TEXT = 4_000_000


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text."""
    counts: Counter[bytes] = Counter()
    text, start = (text or b"").translate(TO_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = end if end >= 0 else len(text)
        counts.update(text[start:end].split())
        start = end
    return counts


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as few bytes as they need, 7 bits in each; also the length of each."""
    lengths = np.ones(len(values), dtype=np.int64)
    for bits in range(7, 63, 7):
        lengths += values >= 1 << bits
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(int(lengths.sum()), dtype=np.uint8)
    for byte in range(int(lengths.max(initial=0))):
        has = lengths > byte
        more = (lengths[has] > byte + 1).astype(np.int64) << 7
        out[starts[has] + byte] = ((values[has] >> (7 * byte)) & 127) | more
    return out, lengths


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers in bytes from ``packed``."""
    ends = np.flatnonzero(data < 128)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    shift = 7 * (np.arange(len(data)) - np.repeat(starts, ends - starts + 1))
    return np.add.reduceat((data & 127).astype(np.int64) << shift, starts) if len(ends) else np.empty(0, np.int64)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut bytes into Arrow values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class ShardBuilder:
    """Gathers documents until there are enough for a shard."""

    def __init__(self):
        self.terms: dict[bytes, int] = {}
        self.ids, self.lengths, self.found, self.postings = [], [], [], 0

    def add(self, doc_id, counts: Counter[bytes]) -> None:
        number = [self.terms.setdefault(term, len(self.terms)) for term in counts]
        self.found.append((np.array(number, np.int64), np.fromiter(counts.values(), np.int64, len(counts))))
        self.ids.append(doc_id)
        self.lengths.append(counts.total())
        self.postings += len(counts)

    def rows(self, shard: int) -> Iterator[dict]:
        """The list of documents, in the order of their ids, then the lists of terms by block."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is not None, self.ids[i]))
        length = np.array(self.lengths)[order]
        yield {"shard": [shard], "ids": [[self.ids[i] for i in order]], "lengths": [length.tolist()]}

        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, tf = (np.concatenate(columns) for columns in zip(*self.found))
        doc = np.repeat(place, [len(numbers) for numbers, _ in self.found])
        by_place = np.lexsort((doc, term))
        term, tf, doc = term[by_place], tf[by_place], doc[by_place]
        group = term * (len(order) // BLOCK + 1) + doc // BLOCK
        first = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(first, append=len(group))
        number = np.repeat(np.arange(len(first)), size)

        gaps = np.diff(doc, prepend=0)
        gaps[first] = doc[first] % BLOCK
        data, lengths = packed(np.column_stack([gaps, tf]).ravel())
        lists = _binary(data, np.add.reduceat(lengths.reshape(-1, 2).sum(axis=1), first))

        # Of the documents of a block, keep those that no other surpasses in both ways: more
        # occurrences in fewer terms.
        by_tf = np.lexsort((length[doc], -tf, number))
        shortest = length[doc][by_tf] - number * (int(length.max()) + 1)
        before = np.minimum.accumulate(shortest)
        best = np.append(True, shortest[1:] < before[:-1])
        best[first] = True
        kept = by_tf[best]
        data, lengths = packed(np.column_stack([tf[kept], length[doc[kept]]]).ravel())
        first_kept = np.flatnonzero(np.diff(number[best], prepend=-1))
        peaks = _binary(data, np.add.reduceat(lengths.reshape(-1, 2).sum(axis=1), first_kept))

        names = pa.array(list(self.terms), pa.binary())
        for start in range(0, len(first), 10_000):
            part = slice(start, start + 10_000)
            yield {
                "shard": np.full(len(first[part]), shard),
                "term": names.take(pa.array(term[first[part]])),
                "block": doc[first[part]] // BLOCK,
                "documents": size[part],
                "peaks": peaks[part],
                "postings": lists[part],
            }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all texts, stored under the checkpoint folder.

    A shard has one row without a ``term``, with the ids and lengths of its documents, and one row
    for each term and block. Texts without terms, null ones included, are left out; repeated rows
    and null ids are documents like others.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"shard bigint, ids array<{id_type}>, lengths array<bigint>, term binary, block int, "
        "documents int, peaks binary, postings binary"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, builder = TaskContext.get().partitionId() << 32, ShardBuilder()

        def finished() -> Iterator[pa.RecordBatch]:
            for columns in builder.rows(shard):
                missing = [None] * len(columns["shard"])
                arrays = [pa.array(columns.get(f.name, missing), f.type) for f in arrow_schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                if counts := term_counts(text.as_py()):
                    builder.add(doc_id.as_py(), counts)
                if builder.postings > POSTINGS_IN_SHARD:
                    yield from finished()
                    shard, builder = shard + 1, ShardBuilder()
        if builder.ids:
            yield from finished()

    return stored(docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, schema), "search-index")


class Query(NamedTuple):
    item: object
    terms: list[bytes]
    weights: list[int]  # times the term's repeats in the query


class Shard:
    """The lists that a shard holds of the terms asked for, unpacked when first used."""

    def __init__(self, rows: pa.Table, documents: int, total_terms: int):
        listing = rows.filter(pc.is_null(rows["term"]))
        self.ids = listing["ids"][0].as_py()
        self.saturation = self._saturation(np.array(listing["lengths"][0].as_py()), documents, total_terms)
        rows = rows.filter(pc.is_valid(rows["term"]))
        names = rows["term"].combine_chunks().dictionary_encode()
        self.terms = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
        self.lists = rows["postings"].combine_chunks()
        term, block = names.indices.to_numpy(), rows["block"].to_numpy()
        shape = len(self.terms), -(-len(self.ids) // BLOCK)
        self.row = np.full(shape, -1)
        self.row[term, block] = np.arange(len(term))
        # The highest share of a term's weight in each block.
        self.peak = np.zeros(shape, np.int64)
        if len(term):
            peaks = [np.frombuffer(p, np.uint8) for p in rows["peaks"].to_pylist()]
            tf, length = unpacked(np.concatenate(peaks)).reshape(-1, 2).T
            counts = [np.count_nonzero(p < 128) // 2 for p in peaks]
            share = self._share(tf, self._saturation(length, documents, total_terms))
            self.peak[term, block] = np.maximum.reduceat(share, np.cumsum(counts) - counts)
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _saturation(length: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
        return 75 + 25 * length * documents // total_terms

    @staticmethod
    def _share(tf: np.ndarray, saturation: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + 12 * saturation)

    def postings(self, term: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block that hold a term, by their place in it, and its share of each."""
        row = int(self.row[term, block])
        if row not in self.unpacked:
            gaps, tf = unpacked(np.frombuffer(self.lists[row].as_py(), np.uint8)).reshape(-1, 2).T
            place = np.cumsum(gaps)
            self.unpacked[row] = place, self._share(tf, self.saturation[block * BLOCK + place])
        return self.unpacked[row]

    def best(self, query: Query, count: int) -> list[tuple[int, int]]:
        """The ``count`` best (place, score) of a query, equal scores by place."""
        known = [(self.terms[t], w) for t, w in zip(query.terms, query.weights) if t in self.terms and w > 0]
        if not known:
            return []
        term, weight = np.array(known).T
        bounds = self.peak[term] * weight[:, None]  # by term and block
        order = np.argsort(bounds.max(axis=1), kind="stable")
        term, weight, bounds = term[order], weight[order], bounds[order]
        together = np.cumsum(bounds.max(axis=1))
        block_bounds = np.cumsum(bounds, axis=0)
        places, scores, last = np.empty(0, np.int64), np.empty(0, np.int64), 1
        for block in np.argsort(-block_bounds[-1], kind="stable").tolist():
            if block_bounds[-1, block] < last:
                break
            essential = int(np.searchsorted(together, last))
            score = np.zeros(BLOCK, np.int64)
            for i in range(essential, len(term)):
                if self.row[term[i], block] >= 0:
                    place, share = self.postings(term[i], block)
                    score[place] += share * weight[i]
            candidates = np.flatnonzero(score)
            for i in range(essential - 1, -1, -1):
                candidates = candidates[score[candidates] + block_bounds[i, block] >= last]
                if not len(candidates):
                    break
                if self.row[term[i], block] >= 0:
                    place, share = self.postings(term[i], block)
                    score[place] += share * weight[i]  # only candidates are looked at again
            found = score[candidates]
            enough = found >= last
            places = np.append(places, candidates[enough] + block * BLOCK)
            scores = np.append(scores, found[enough])
            top = np.lexsort((places, -scores))[:count]
            places, scores = places[top], scores[top]
            if len(scores) == count:
                last = max(1, int(scores[-1]))
        return list(zip(places.tolist(), scores.tolist()))


def search(
    index: DataFrame,
    queries: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    id_col: str = "doc_id",
    count: int = RESULTS,
) -> DataFrame:
    """The ``count`` best documents for each query, with ``rank`` from 1 and ``score``.

    Equal scores are ranked by id. Repeated queries are answered once; texts that share an
    ``item_col`` are queries of their own. Null texts, texts without terms and those whose terms
    are nowhere find nothing. Other columns are ignored.
    """
    spark = index.sparkSession
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    item_type = queries.schema[item_col].dataType.simpleString()
    schema = f"query int, `{item_col}` {item_type}, `{id_col}` {id_type}, score bigint"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    listing = index.where(F.col("term").isNull())
    documents, total_terms = listing.agg(
        F.coalesce(F.sum(F.size("ids")), F.lit(0)),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)),
    ).first()
    queries = queries.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text")).distinct()

    def results_of(shared: Broadcast):
        def run(rows: pa.Table) -> pa.Table:
            shard = Shard(rows, documents, total_terms)
            results = [
                (number, query.item, shard.ids[place], score)
                for number, query in enumerate(shared.value)
                for place, score in shard.best(query, count)
            ]
            columns = zip(*results) if results else [[]] * 4
            arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow_schema)]
            return pa.Table.from_arrays(arrays, schema=arrow_schema)

        return run

    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-size // QUERY_TEXT) if documents else 0
    found = spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` {id_type}, score bigint")
    for turn in range(turns):
        asked = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).collect()
        counts = [term_counts(row["text"]) for row in asked]
        words = spark.createDataFrame([(t,) for t in sorted(set().union(*counts))], "term binary")
        lists = index.join(F.broadcast(words), "term", "left_semi")  # at most QUERY_TEXT bytes
        weight = {
            bytes(term): math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            for term, df in lists.groupBy("term").agg(F.sum("documents")).collect()
        }
        own = [
            Query(row["item"], known := [t for t in terms if t in weight], [weight[t] * terms[t] for t in known])
            for row, terms in zip(asked, counts)
        ]
        shared = spark.sparkContext.broadcast(own)
        # A fixed number of partitions: the lists are small, but searching them takes long.
        shards = lists.unionByName(listing).repartition(shuffle_partitions(spark), "shard")
        best = shards.groupBy("shard").applyInArrow(results_of(shared), schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), id_col)
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        found = found.unionByName(ranked.drop("query"))
    return found


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    index = build_index(table(spark, root, "documents"))
    return search(index, table(spark, root, "benchmark"))
