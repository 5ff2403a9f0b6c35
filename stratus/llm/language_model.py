"""Scores texts by a language model of word pairs that every worker holds in memory.

Words and pairs of words are counted over all training texts. Those that make up at least
``RAREST`` of all tokens go into Bloom filters that remember the logarithm of their counts
(see ``count_filter``), so the model stays within some 150 MB however large the corpus is.
A pair can only be that frequent if both its words are, so pairs with other words are not even
counted.

The probability of a word after another is the share of the pair among all pairs that begin
like it, less a discount. The discounts and what falls to pairs too rare to be stored are spread
by the frequency of the second word alone. Words too rare to be stored, unseen ones included, share what is left equally.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.llm.count_filter import CountFilter, build_count_filter
from stratus.llm.frames import map_rows, stored, table

RAREST = 1e-7
# Words that make up at least this share of all tokens are known to every worker by their exact
# counts: a million at most.
COMMON = 1e-6
# Taken from the count of every pair, since pairs that occur once may never come again, and
# added for every first word to what is spread by the second words alone.
DISCOUNT, SMOOTHING = 0.8, 1.0

# The token after the last word; no word is empty. A first word follows it, as if texts did.
END = b""
WHITE_SPACE = re.compile(rb"[ \t-\r]")
PIECE = 1 << 20
# What a task gathers before it passes it on.
DISTINCT_WORDS, TOKENS, WORD_BYTES = 500_000, 2_000_000, 64 << 20


def pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of about a megabyte of text at a time, with A-Z in lower case."""
    text, start = text or b"", 0
    while start < len(text):
        cut = WHITE_SPACE.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


class Vocabulary(dict):
    """Numbers words in the order they come; keeps a 32-bit hash of each and its exact count.

    Counts are those in ``common``, -1 for other words.
    """

    def __init__(self, common: dict[bytes, int] | None = None):
        super().__init__()
        self.common = common or {}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.words: list[bytes] = []
        self.hashes: list[int] = []
        self.counts: list[int] = []
        self.bytes = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(zlib.crc32(word))
        self.counts.append(self.common.get(word, -1))
        self.bytes += len(word) + 100
        return number

    def numbers(self, text: bytes | None) -> np.ndarray:
        """The tokens of a text: its words, then the end."""
        found = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in pieces(text)]
        return np.concatenate([*found, np.array([self[END]], np.int32)])


def groups_of_texts(texts: Iterable[bytes | None], vocabulary: Vocabulary) -> Iterator[list[np.ndarray]]:
    """Texts as numbers of the vocabulary, some at a time; the vocabulary is emptied in between."""
    waiting, tokens = [], 0
    for text in texts:
        waiting.append(vocabulary.numbers(text))
        tokens += len(waiting[-1])
        if tokens > TOKENS or vocabulary.bytes > WORD_BYTES:
            yield waiting
            waiting, tokens = [], 0
            if vocabulary.bytes > WORD_BYTES:
                vocabulary.forget()
    if waiting:
        yield waiting


def pairs_of(hashes: np.ndarray) -> np.ndarray:
    """64-bit keys of each token after the one before it, given the 32-bit hashes of whole texts."""
    # The last token is an end like that before any other text, so the first one follows it.
    return (np.roll(hashes, 1) << np.uint64(32)) | hashes


def _counted(docs: DataFrame, text_col: str, count: Callable[[Iterator[bytes | None]], Iterator], key: str) -> DataFrame:
    """Sum the counts of the keys that ``count`` yields for the texts of each task."""
    schema = f"{key}, count bigint"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in count(text.as_py() for batch in batches for text in batch.column(0)):
            arrays = [pa.array(column, type=field.type) for column, field in zip(columns, arrow_schema)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, schema)
    return parts.groupBy(key.split()[0]).agg(F.sum("count").alias("count"))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each token occurs, as ``(word binary, count bigint)``; the end of a text is an
    empty word. Null texts have just that."""

    def count(texts: Iterator[bytes | None]) -> Iterator[tuple]:
        counts: Counter[bytes] = Counter()
        for text in texts:
            counts[END] += 1
            for words in pieces(text):
                counts.update(words)
                if len(counts) > DISTINCT_WORDS:
                    yield list(counts), list(counts.values())
                    counts.clear()
        yield list(counts), list(counts.values())

    return _counted(docs, text_col, count, "word binary")


def count_pairs(docs: DataFrame, words: CountFilter, text_col: str = "text") -> DataFrame:
    """How often two words of the filter follow one another, as ``(key bigint, count bigint)``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(texts: Iterator[bytes | None]) -> Iterator[tuple]:
        vocabulary = Vocabulary()
        for group in groups_of_texts(texts, vocabulary):
            hashes = np.array(vocabulary.hashes, dtype=np.uint64)
            numbers = np.concatenate(group)
            there = (shared.value.counts(hashes) > 0)[numbers]
            keys = pairs_of(hashes[numbers])[there & np.roll(there, 1)]
            keys, times = np.unique(keys, return_counts=True)
            yield keys.view(np.int64), times

    return _counted(docs, text_col, count, "key bigint")


class LanguageModel(NamedTuple):
    tokens: int  # in the training texts
    types: int
    words: CountFilter
    pairs: CountFilter
    rest: CountFilter  # by first word: the discounts and the counts of pairs too rare to be stored

    def log10(self, hashes: np.ndarray) -> np.ndarray:
        """The log10 probability of each token, given the 32-bit hashes of those of whole texts."""
        count = self.words.counts(hashes)
        unstored = (self.tokens + 1 - self.words.total) / max(1, self.types + 1 - self.words.keys)
        alone = np.where(count > 0, count, unstored) / (self.tokens + 1)
        pair = np.maximum(self.pairs.counts(pairs_of(hashes)) - DISCOUNT, 0)
        rest = self.rest.counts(np.roll(hashes, 1))
        # Counts are rounded, so that of the first word can be less than what follows it.
        before = np.maximum(np.roll(count, 1), pair + rest)
        return np.log10((pair + (SMOOTHING + rest) * alone) / (SMOOTHING + before))


def fit_language_model(docs: DataFrame, counts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; ``counts`` are those of their words (see ``count_words``).

    Null texts count as empty ones, repeated rows each time. Without any text, every token is
    certain.
    """
    tokens, types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    least = max(1.0, RAREST * tokens)
    by_hash = counts.groupBy(F.crc32("word").alias("key")).agg(F.sum("count").alias("count"))
    by_hash = by_hash.where(F.col("count") >= least)
    words = build_count_filter(by_hash, least)
    frequent = stored(count_pairs(docs, words, text_col).where(F.col("count") >= least), "word-pairs")
    followed = frequent.groupBy(F.shiftrightunsigned("key", 32).alias("key")).agg(
        F.sum(F.col("count") - DISCOUNT).alias("followed")
    )
    rest = by_hash.join(followed, "key", "left").select(
        "key", (F.col("count") - F.coalesce("followed", F.lit(0.0))).alias("count")
    )
    return LanguageModel(
        tokens, types, words, build_count_filter(frequent, least), build_count_filter(rest, DISCOUNT * least)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, counts: DataFrame, also: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every text in column ``score``, and the columns ``also``.

    ``n_tokens`` counts the words of a text and its end, ``n_known`` those among them that the
    training texts hold, whose exact ``counts`` are given. For comparison, ``base_score`` takes
    tokens for independent and adds one to all counts. Null texts are scored like empty ones, and
    every row of ``docs`` gets its scores.
    """
    limit = max(1.0, COMMON * model.tokens)
    common = {bytes(w): c for w, c in counts.where(F.col("count") >= limit).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((model, common))

    def make():
        model, common = shared.value
        vocabulary = Vocabulary(common)

        def score(texts: list[np.ndarray]) -> Iterator[tuple]:
            numbers = np.concatenate(texts)
            starts = np.cumsum([0, *map(len, texts)])[:-1]
            exact = np.array(vocabulary.counts)[numbers]
            hashes = np.array(vocabulary.hashes, dtype=np.uint64)[numbers]
            totals = [
                np.add.reduceat(values, starts).tolist()
                for values in (exact > 0, np.log10(np.maximum(exact, 0) + 1), model.log10(hashes))
            ]
            for start, text, *sums in zip(starts, texts, *totals):
                rare, times = np.unique(text[exact[start : start + len(text)] < 0], return_counts=True)
                rare = [(vocabulary.words[word], n) for word, n in zip(rare, times.tolist())]
                yield len(text), *sums, rare

        def convert(batch: pa.RecordBatch) -> dict:
            texts = (text.as_py() for text in batch.column("__text"))
            rows = [row for group in groups_of_texts(texts, vocabulary) for row in score(group)]
            return dict(zip(("n_tokens", "__known", "__logs", "score", "__rare"), zip(*rows)))

        return convert

    # Common words are looked up where the texts are read; the others are joined to their counts.
    scored = stored(
        map_rows(
            docs.select(
                F.col(text_col).cast("binary").alias("__text"),
                F.monotonically_increasing_id().alias("__row"),
                *also,
            ),
            make,
            "n_tokens bigint, __known bigint, __logs double, score double, "
            "__rare array<struct<word: binary, times: bigint>>",
            also=["__row", *also],
        ),
        "text-scores",
    )
    rare = scored.select("__row", F.inline("__rare")).join(counts.where(F.col("count") < limit), "word")
    rare = rare.groupBy("__row").agg(
        F.sum("times").alias("__rare_known"),
        F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("__rare_logs"),
    )
    logs = F.col("__logs") + F.coalesce("__rare_logs", F.lit(0.0))
    return scored.join(rare, "__row", "left").select(
        *also,
        "n_tokens",
        (F.col("__known") + F.coalesce("__rare_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        "score",
    )


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of all documents, by a model of six sevenths of them.

    Which ones are held out follows from their ids.
    """
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    )
    training = docs.where(~F.col("held_out"))
    counts = stored(count_words(training), "word-counts")
    model = fit_language_model(training, counts)
    return score_texts(docs, model, counts, also=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
