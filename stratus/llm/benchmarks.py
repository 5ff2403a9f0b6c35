"""Finds test items that leaked into training texts.

The test items are indexed for BM25, with each item's scores divided by the score it gives
itself, so that one threshold suits all. Every passage of every text is a query. Each item
has pivots, terms without which the others cannot reach the threshold, so a passage that
holds no pivot matches nothing. Items lie in blocks, and each term knows its highest score
in a block: a block whose scores cannot add up to the threshold is skipped. Items above it
are compared with the passage: the question's word shingles and the answer's words must
both be there.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, table

K1, B = 1.2, 0.75
THRESHOLD = 0.75  # of the score that an item gives itself
SHINGLE = 5
OVERLAP = 0.8
ITEMS_IN_BLOCK = 16
# Items indexed at a time; more are searched in turns.
ITEMS_AT_A_TIME = 20_000
# Texts (expected number) in which the items' words are counted to choose pivots.
FREQUENCY_SAMPLE = 2_000
NOT_LETTERS = re.compile(r"[\W_]+")
SENTENCE_END = re.compile(r"(?<=[.?!:])\s+|\n+")


def plain_words(text: str) -> list[str]:
    """Lower-cased words without punctuation."""
    return [w for token in text.lower().split() if (w := NOT_LETTERS.sub("", token))]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words up to the last sentence and those of it; one sentence is cut at three quarters."""
    sentences = [words for part in SENTENCE_END.split(text) if (words := plain_words(part))]
    if len(sentences) > 1:
        return sum(sentences[:-1], []), sentences[-1]
    words = sentences[0] if sentences else []
    cut = len(words) - len(words) // 4
    return words[:cut], words[cut:]


def shingles(terms: list[int]) -> set[tuple[int, ...]]:
    size = min(SHINGLE, len(terms))
    return {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)}


class TermNumbers(dict):
    """Remembers which term of an index a white-space separated token is.

    Tokens without letters and digits are no words, in texts as in items: they are ``NONE``.
    """

    LIMIT = 30_000_000  # characters of all tokens, 50 added for each
    NONE = -1

    def __init__(self, term_of: dict[str, int]):
        super().__init__()
        self.term_of, self.size = term_of, 0

    def __missing__(self, token: str) -> int:
        if self.size >= self.LIMIT:
            self.clear()
            self.size = 0
        self.size += len(token) + 50
        word = NOT_LETTERS.sub("", token)
        number = self[token] = self.term_of.get(word, len(self.term_of)) if word else self.NONE
        return number


class ItemIndex:
    """An inverted index of ``(item_id, text)`` rows with scores bounded by block.

    Items of fewer than ``SHINGLE`` words match only as a whole: all their words in a row.
    ``frequency`` says how often words occur in the texts to be searched. It only guides
    the choice of pivots: any choice is exact, and rare ones are seldom met. ``term_of`` numbers
    the words of these and perhaps other items.
    """

    def __init__(
        self,
        items: list[tuple],
        frequency: Mapping[str, int] = MappingProxyType({}),
        term_of: dict[str, int] | None = None,
    ):
        self.items, contents = [], []
        self.term_of = {} if term_of is None else term_of
        number = lambda words: [self.term_of.setdefault(w, len(self.term_of)) for w in words]
        for item_id, text in items:
            question, answer = question_and_answer(text or "")
            if len(question) + len(answer) < SHINGLE:
                question, answer = question + answer, []
            if question:
                question, answer = number(question), number(answer)
                self.items.append((item_id, shingles(question), set(answer)))
                contents.append(np.array(question + answer))
        self.longest = max(map(len, contents), default=0)
        count, mean = len(contents), np.mean([len(c) for c in contents] or [1])
        document_frequency = np.bincount(
            np.concatenate([np.unique(c) for c in contents] or [np.empty(0, int)]),
            minlength=len(self.term_of),
        )
        rarity = np.log(1 + (count - document_frequency + 0.5) / (document_frequency + 0.5))
        postings: list[list[tuple[int, float]]] = [[] for _ in self.term_of]
        self.is_pivot = np.zeros(len(self.term_of) + 1, dtype=bool)  # the last: unknown words
        rare = np.array([len(w) / 100 - frequency.get(w, 0) for w in self.term_of])
        for i, content in enumerate(contents):
            terms, tf = np.unique(content, return_counts=True)
            length = 1 - B + B * len(content) / mean
            score = rarity[terms] * tf * (K1 + 1) / (tf + K1 * length)
            score /= score.sum()
            for term, part in zip(terms, score):
                postings[term].append((i, part))
            order = np.argsort(rare[terms], kind="stable")
            self.is_pivot[terms[order][np.cumsum(score[order]) >= THRESHOLD - 1e-9]] = True
        self.postings, self.blocks = [], []
        for found in postings:
            item, score = np.array([i for i, _ in found], int), np.array([part for _, part in found])
            block, first = np.unique(item // ITEMS_IN_BLOCK, return_index=True)
            self.postings.append((item, score))
            self.blocks.append((block, np.maximum.reduceat(score, first) if len(first) else score))

    def above_threshold(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for a passage's distinct terms reaches the threshold."""
        blocks, bounds = (np.concatenate(x) for x in zip(*[self.blocks[t] for t in terms]))
        alive = np.bincount(blocks, bounds) >= THRESHOLD
        if not alive.any():
            return []
        items, scores = (np.concatenate(x) for x in zip(*[self.postings[t] for t in terms]))
        kept = alive[items // ITEMS_IN_BLOCK]
        total = np.bincount(items[kept], scores[kept])
        return [(int(i), float(total[i])) for i in np.flatnonzero(total >= THRESHOLD)]

    def leaks(self, terms: np.ndarray) -> dict:
        """By item id: the best (score, question overlap, answer overlap) of any passage."""
        unknown, found = len(self.term_of), {}
        # Passages overlap by half, so that any item lies whole in one of them.
        half = np.flatnonzero(self.is_pivot[terms]) // max(1, self.longest)
        for start in np.unique(np.concatenate([half, np.maximum(half - 1, 0)])) * self.longest:
            passage = terms[start : start + 2 * self.longest]
            distinct = np.unique(passage[passage < unknown])
            for item, score in self.above_threshold(distinct):
                item_id, question, answer = self.items[item]
                size = len(next(iter(question)))
                there = passage.tolist()
                pieces = {tuple(there[i : i + size]) for i in range(len(there) - size + 1)}
                asked = len(question & pieces) / len(question)
                answered = len(answer & set(there)) / len(answer) if answer else 1.0
                if asked >= OVERLAP and answered >= OVERLAP:
                    found[item_id] = max(found.get(item_id, (0.0,)), (score, asked, answered))
        return found


class ItemIndexes:
    """Indexes of items of similar length, each searched in passages of its own size.

    So what is found of an item does not depend on items of other lengths."""

    def __init__(self, items: list[tuple], frequency: Mapping[str, int] = MappingProxyType({})):
        self.term_of: dict[str, int] = {}
        by_length: dict[int, list[tuple]] = {}
        for item_id, text in items:
            if words := plain_words(text or ""):
                by_length.setdefault(len(words).bit_length(), []).append((item_id, text))
                for word in words:
                    self.term_of.setdefault(word, len(self.term_of))
        self.indexes = [ItemIndex(own, frequency, self.term_of) for own in by_length.values()]

    def leaks(self, text: str, known: TermNumbers) -> dict:
        """By item id: the best (score, question overlap, answer overlap) of any passage."""
        terms = np.array(list(map(known.__getitem__, text.lower().split())), dtype=np.int64)
        terms, found = terms[terms != known.NONE], {}
        for index in self.indexes:
            for item_id, measures in index.leaks(terms).items():
                found[item_id] = max(found.get(item_id, (0.0,)), measures)
        return found


def word_frequencies(docs: DataFrame, text_col: str, words: list[str]) -> dict[str, int]:
    """How often the given words occur in a sample of the texts."""
    share = min(1.0, FREQUENCY_SAMPLE / max(1, docs.count()))
    picked = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000)
    token = F.explode(F.split(F.lower(text_col), r"\s+"))
    wanted = docs.sparkSession.createDataFrame([(w,) for w in words], "word string")
    counted = (
        docs.where(picked).select(token.alias("token"))
        .select(F.regexp_replace("token", r"[^\p{L}\p{N}]+", "").alias("word"))
        .groupBy("word").count().join(F.broadcast(wanted), "word")  # the items' own words
    )
    return dict(map(tuple, counted.collect()))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item found in it, with the score and both overlaps.

    Null texts hold nothing and null items are nowhere. Repeated documents and rows with a
    null id are reported like others; repeated items once each document. Items of fewer than
    ``SHINGLE`` words are found where all their words follow one another. Other columns are
    ignored. No documents or no items give an empty table.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = items.schema[item_id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, `{item_id_col}` {item_kind}, score double, "
        "question_overlap double, answer_overlap double"
    )
    spark = docs.sparkSession
    items = items.select(item_id_col, item_text_col)
    turns = -(-items.count() // ITEMS_AT_A_TIME)
    result = spark.createDataFrame([], schema)
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64(item_id_col, item_text_col), F.lit(turns)) == turn)
        own = [tuple(row) for row in own.collect()]
        words = sorted({word for _, text in own for word in plain_words(text or "")})
        index = ItemIndexes(own, word_frequencies(docs, text_col, words))
        if not index.indexes:
            continue
        shared = spark.sparkContext.broadcast(index)  # bounded by ITEMS_AT_A_TIME

        def make(shared=shared):
            known = TermNumbers(shared.value.term_of)

            def convert(batch: pa.RecordBatch) -> dict:
                rows = [
                    (doc, item, *measures)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if text
                    for item, measures in shared.value.leaks(text, known).items()
                ]
                columns = list(zip(*rows)) or [[]] * 5
                names = (id_col, item_id_col, "score", "question_overlap", "answer_overlap")
                return dict(zip(names, columns))

            return convert

        result = result.union(map_rows(docs.select(id_col, text_col), make, schema))
    return result


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document gives away."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
