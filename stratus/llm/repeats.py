"""Removes passages that an earlier document already holds.

A window of ``WINDOW`` words is an edge of the corpus' de Bruijn graph. Three steps find the
edges that several texts share, and the longest paths along them:

1. Neighbouring windows with the same smallest k-gram form one piece. Where every text runs
   through a k-gram in the same way, the piece is one edge of the graph already compacted;
   where texts differ, it is taken apart into its windows.
2. A join gives every edge its source: the place in the first text that holds it. Edges that
   follow each other both in a text and in its source are compacted into one path. Every path
   that does not branch becomes one row this way, as do branches that both texts take alike.
3. Edges are told apart by hashes, which only nominate repeats. The words of each path are
   compared with those at its source before any word counts as repeated. If they differ, two
   edges share a hash, and all windows under that hash are compared by their words.

A place is a word's number in its text, plus the text's variant in the upper 32 bits. The
variant is 0 unless different texts have the same id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, stored, table

WINDOW = 13
GRAM = 4
BLOCK = 256
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64  # bytes
ODD = np.array(
    [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(WINDOW)], dtype=np.uint64
)


class WordHashes(dict):
    """Remembers the hash of each word, unless it is long."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    n = len(words) - length + 1
    return _mix(sum(words[i : i + n] * ODD[i] for i in range(length)))


def paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the paths through a text's windows, where each begins, and window hashes."""
    windows = _run_hashes(words, WINDOW)
    smallest, span = _run_hashes(words, GRAM), 1
    wanted = WINDOW - GRAM + 1  # k-grams in a window
    while span < wanted:
        step = min(span, wanted - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    begins = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    return smallest[begins], begins, windows


def texts_apart(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, variant, text)``: ``variant`` is 0, or a hash of the text if its id has several texts."""
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    own = F.hash("text")
    several = docs.groupBy("doc").agg(F.min(own).alias("low"), F.max(own).alias("high"))
    several = stored(several.where("low <> high").select("doc", F.lit(True).alias("several")), "repeated-ids")
    variant = F.when(F.col("several"), own).otherwise(0).alias("variant")
    return docs.join(several, "doc", "left").select("doc", variant, "text")


def pieces(texts: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` out of ``doc, path, content, place, windows`` of every piece of every text.

    ``path`` is the smallest k-gram of its windows, ``windows`` holds 32 bits of each one's
    hash. ``content`` is equal for equal windows.
    """

    def make():
        hash_of = WordHashes()

        def convert(batch: pa.RecordBatch) -> dict:
            rows, names, contents, places, lengths, windows = [], [], [], [], [], []
            for i, (variant, text) in enumerate(zip(*[batch.column(c).to_pylist() for c in (1, 2)])):
                words = (text or "").encode().split()
                if len(words) < WINDOW:
                    continue
                hashes = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
                name, begins, own = paths(hashes)
                rows.append(np.full(len(name), i))
                names.append(name)
                places.append(begins + (variant << 32))
                contents.append(np.add.reduceat(own, begins) >> np.uint64(32))
                lengths.append(np.diff(begins, append=len(own)))
                windows.append(own >> np.uint64(32))
            if not rows:
                return {"doc": [], "path": [], "content": [], "place": [], "windows": []}
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
            as_int = lambda parts: pa.array(np.concatenate(parts).astype(np.uint32).view(np.int32))
            return {
                "doc": batch.column(0).take(pa.array(np.concatenate(rows))),
                "path": pa.array(np.concatenate(names).view(np.int64)),
                "content": as_int(contents),
                "place": pa.array(np.concatenate(places)),
                "windows": pa.ListArray.from_arrays(pa.array(offsets), as_int(windows)),
            }

        return convert

    kind = texts.schema["doc"].dataType.simpleString()
    kinds = {"doc": kind, "path": "long", "content": "int", "place": "long", "windows": "array<int>"}
    schema = ", ".join(f"{column} {kinds[column]}" for column in columns)
    return map_rows(texts.where("doc is not null"), make, schema)


def candidate_edges(texts: DataFrame) -> DataFrame:
    """``(doc, edge, place, n)``: edges of ``n`` windows whose k-gram occurs more than once."""
    several = pieces(texts, ["path", "content"]).groupBy("path").agg(
        F.count("*").alias("copies"), (F.min("content") != F.max("content")).alias("branches")
    )
    # Stored apart, so that the files of this shuffle can go before the next one is written.
    several = stored(several.where("copies > 1").select("path", "branches"), "frequent-grams")
    met = pieces(texts, ["doc", "path", "place", "windows"]).join(several, "path").select(
        "doc", "path", "place", F.size("windows").alias("n"),
        F.when(F.col("branches"), F.col("windows")).alias("windows"),
    )
    met = stored(met, "met-pieces")
    whole = met.where("windows is null").select("doc", F.col("path").alias("edge"), "place", "n")
    single = met.select("doc", "path", "place", F.posexplode("windows").alias("at", "window"))
    return whole.union(
        single.select("doc", F.xxhash64("path", "window"), F.col("place") + F.col("at"), F.lit(1))
    )


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with the stored table ``counted``, which has how many ``copies`` of its
    keys ``rows`` holds. Keys of over a thousandth of all rows are fewer than a thousand: they
    are broadcast, so that no task gets all rows of one."""
    total = counted.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") > total / 1000
    hot = F.broadcast(counted.where(frequent).drop("copies"))
    rest = rows.join(F.broadcast(counted.where(frequent).select(*keys)), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(counted.where(~frequent).drop("copies"), keys))


def repeated_edges(edges: DataFrame) -> DataFrame:
    """``edges`` that a text of smaller id holds too, with its id as ``source`` and ``source_place``."""
    sources = edges.groupBy("edge").agg(
        F.min("doc").alias("source"), F.min_by("place", "doc").alias("source_place"),
        F.max("doc").alias("last"), F.count("*").alias("copies"),
    )
    sources = stored(sources.where("source < last").drop("last"), "edge-sources")
    return join_counted(edges, sources, ["edge"]).where("doc > source")


def compacted_paths(repeated: DataFrame) -> DataFrame:
    """``(doc, place, n, source, source_place)``: repeated edges joined into paths of ``n`` windows.

    A path ends at the latest where its source passes a multiple of ``BLOCK`` words, so the
    number of different paths with one source text is bounded by that text's length.
    """
    before = F.sum("n").over(Window.partitionBy("doc").orderBy("place")) - F.col("n")
    paths = repeated.select(
        "doc", "place", "n", "source", "source_place",
        (F.col("place") - before).alias("unbroken"),  # stays the same while edges follow each other
        (F.col("source_place") - F.col("place")).alias("shift"),
        F.shiftright("source_place", BLOCK.bit_length() - 1).alias("block"),
    )
    return paths.groupBy("doc", "source", "shift", "block", "unbroken").agg(
        F.min("place").alias("place"),
        (F.max(F.col("place") + F.col("n")) - F.min("place")).cast("int").alias("n"),
        F.min("source_place").alias("source_place"),
    ).select("doc", "place", "n", "source", "source_place")


def read_words(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """``asked(doc, place, n, copies)`` with ``words``, a 128-bit digest of the words under these windows."""
    # Stored, so that Spark can broadcast the places while they are few and leave the texts.
    variant, start = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND(0xFFFFFFFF)
    wanted = asked.groupBy("doc", variant.alias("variant")).agg(
        F.collect_list(F.struct("place", start.cast("int").alias("start"), "n", "copies")).alias("asked")
    )
    wanted = stored(wanted, "asked-words")

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            asked = batch.column(2)
            place, start, n, copies = (asked.flatten().field(i) for i in range(4))
            starts, sizes = start.to_pylist(), n.to_pylist()
            counts, digests, at = asked.value_lengths().to_numpy(), [], 0
            for text, count in zip(batch.column(1).to_pylist(), counts):
                words = (text or "").encode().split()
                for first, size in zip(starts[at : at + count], sizes[at : at + count]):
                    covered = b" ".join(words[first : first + size + WINDOW - 1])
                    digests.append(hashlib.blake2b(covered, digest_size=16).digest())
                at += count
            docs = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            return {"doc": docs, "place": place, "n": n, "copies": copies, "words": digests}

        return convert

    kind = texts.schema["doc"].dataType.simpleString()
    joined = texts.join(wanted, ["doc", "variant"]).select("doc", "text", "asked")
    read = map_rows(joined, make, f"doc {kind}, place long, n int, copies long, words binary")
    return stored(read.distinct(), "read-words")  # rows can be repeated


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``(doc, place, n)``: runs of ``n`` windows that also start in a text of smaller id."""
    edges = candidate_edges(texts)
    found = stored(compacted_paths(repeated_edges(edges)), "compacted-paths")
    sides = found.select("doc", "place", "n").union(found.select("source", "source_place", "n"))
    words = read_words(sides.groupBy("doc", "place", "n").agg(F.count("*").alias("copies")), texts)
    at_source = words.select(
        F.col("doc").alias("source"), F.col("place").alias("source_place"), "n", "copies",
        F.col("words").alias("source_words"),
    )
    compared = found.join(words.drop("copies"), ["doc", "place", "n"])
    compared = stored(join_counted(compared, at_source, ["source", "source_place", "n"]), "compared-paths")
    same = compared.where("words = source_words").select("doc", "place", "n")
    other = compared.where("words <> source_words")
    other = stored(other.select("doc", F.col("place").alias("low"), F.col("n").alias("length")), "unequal-paths")
    if other.isEmpty():
        return same
    inside = (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + F.col("length"))
    mixed = stored(edges.join(other, "doc").where(inside).select("edge").distinct(), "mixed-edges")
    each = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at")
    single = edges.join(mixed, "edge", "left_semi").select("doc", "place", each)
    single = single.select("doc", (F.col("place") + F.col("at")).alias("place"), F.lit(1).alias("n"))
    read = read_words(single.distinct().withColumn("copies", F.lit(1).cast("long")), texts)
    first = read.groupBy("words").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    first = stored(first.where("copies > 1"), "first-texts")
    later = join_counted(read.drop("copies"), first, ["words"]).where("doc > first")
    return same.union(later.select("doc", "place", "n"))


def covered_words(texts: DataFrame) -> DataFrame:
    """``(doc, variant, starts, ends)``: the ranges of words under repeated windows, apart and in order."""
    start = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("start")
    runs = repeated_windows(texts).groupBy("doc", F.shiftright("place", 32).cast("int").alias("variant")).agg(
        F.collect_list(F.struct(start, "n")).alias("runs")  # no more than the text has words
    )

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            runs = batch.column(2)
            first = runs.values.field("start").to_numpy()
            after = first + runs.values.field("n").to_numpy() + WINDOW - 1
            bounds, starts, ends = runs.offsets.to_numpy(), [], []
            for low, high in zip(bounds, bounds[1:]):
                order = low + np.argsort(first[low:high])
                reached = np.maximum.accumulate(after[order])
                gap = first[order][1:] > reached[:-1]
                starts.append(first[order][np.append(True, gap)])
                ends.append(reached[np.append(gap, True)])
            return {"doc": batch.column(0), "variant": batch.column(1), "starts": starts, "ends": ends}

        return convert

    kind = texts.schema["doc"].dataType.simpleString()
    return map_rows(runs, make, f"doc {kind}, variant int, starts array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed`` and the ``kept`` words.

    A word goes if some window of ``WINDOW`` words over it also starts in a document of
    smaller id; windows are judged on the input. Words are separated by ASCII white space
    and joined again by single spaces. Null texts have no words. Rows with a null id are
    kept whole and repeat nothing for others. Rows with the same id repeat nothing for each
    other; each is compared with the rows of smaller id by its own text.
    """
    texts = texts_apart(docs, id_col, text_col)
    # Stored, so that Spark knows the ranges' size when it plans the join: it leaves the
    # texts where they are while the ranges are small enough to broadcast.
    covered = stored(covered_words(texts), "covered-words")

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            n_words, n_removed, kept = [], [], []
            for text, starts, ends in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)]):
                words = (text or "").encode().split()
                stay, at = [], 0
                for start, end in zip(starts or [], ends or []):
                    stay += words[at:start]
                    at = end
                stay += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay).decode())
            return {id_col: batch.column(0), "n_words": n_words, "n_removed": n_removed, "kept": kept}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    joined = texts.join(covered, ["doc", "variant"], "left").select("doc", "text", "starts", "ends")
    return map_rows(joined, make, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the rest."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
