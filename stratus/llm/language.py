"""Language identification by words, with back-off to character n-grams.

The model holds the log frequency of each known word in each language. A word it has not
seen is scored by its longest character n-grams that are known: five characters first,
then four, down to one. A text's score for a language is the sum over its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, table

UNDETERMINED = "und"
LONGEST_GRAM = 5
# Labelled documents that the model learns each language from (expected number).
TRAINING_DOCUMENTS = 2_500
# Words and n-grams that it keeps. All languages have an equal share, the most frequent ones of
# each; everything else is reached by back-off.
WORDS = 50_000
GRAMS = 100_000
# Characters of the words whose scores a task remembers, 50 added for each.
REMEMBERED = 20_000_000
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies of words and of n-grams (``^`` and ``$`` mark a word's ends)."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def word_scores(self, word: str) -> Sequence[float]:
        """Each language's log frequency of the word, or of its longest known n-grams."""
        if word in self.words:
            return self.words[word]
        marked, known = f"^{word}$", self.grams.get
        for n in range(LONGEST_GRAM, 0, -1):
            grams = [marked[i : i + n] for i in range(len(marked) - n + 1)]
            found = [scores for scores in map(known, grams) if scores]
            if found:
                return [sum(column) / len(found) for column in zip(*found)]
        return [0.0] * len(self.languages)


class LanguageScorer:
    """Applies a model to whole texts, remembering the scores of the words it meets."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)))
        self.row_of: dict[str, int] = {}
        self.remembered = 0

    def _row(self, token: str) -> int:
        """The row with the summed scores of the words in a white-space separated token."""
        words = LETTERS.findall(token)
        if not words:
            row = 0  # holds zeros
        else:
            row = len(self.row_of) + 1
            if row >= len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[row] = [sum(column) for column in zip(*map(self.model.word_scores, words))]
        self.row_of[token] = row
        self.remembered += len(token) + 50
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability."""
        if not text or not self.model.languages or not LETTERS.search(text):
            return UNDETERMINED, 0.0
        if self.remembered > REMEMBERED:
            self.row_of.clear()
            self.remembered = 0
        known = self.row_of
        rows = [known[t] if t in known else self._row(t) for t in text.lower().split()]
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(rows: list, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequency by language of each key in rows of (lang, key, n)."""
    position = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, key, n in rows:
        counts.setdefault(key, np.full(len(languages), 0.5))[position[lang]] += n
    totals = np.log(sum(counts.values())) if counts else 0
    return {key: tuple((np.log(c) - totals).tolist()) for key, c in counts.items()}


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn a model from labelled documents.

    Learns from about ``max_documents`` rows of each language, picked by a hash of their id, so
    that rare languages are learnt beside frequent ones. Rows with a
    null text, label or id are not used. Without labelled rows the model knows no language
    and every text is undetermined.
    """
    usable = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("id is not null and text is not null and lang is not null")
    share = F.ceil(F.lit(max_documents * 1_000_000) / F.col("documents"))
    documents = usable.groupBy("lang").agg(F.count("*").alias("documents"))
    words = (
        usable.join(F.broadcast(documents), "lang")  # one row for each language
        .where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("key"))
        .where("key <> ''").groupBy("lang", "key").agg(F.count("*").alias("n"))
    )
    languages = sorted(row["lang"] for row in documents.collect())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    most = math.ceil(WORDS / max(1, len(languages)))
    rows = words.withColumn("place", place).where(F.col("place") <= most).drop("place").collect()
    grams: dict[str, Counter] = {lang: Counter() for lang in languages}
    for lang, word, n in rows:
        marked = f"^{word}$"
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(marked) - size + 1):
                grams[lang][marked[i : i + size]] += n
    most = math.ceil(GRAMS / max(1, len(languages)))
    gram_rows = [(lang, gram, n) for lang in languages for gram, n in grams[lang].most_common(most)]
    return LanguageModel(
        languages, _log_frequencies(rows, languages), _log_frequencies(gram_rows, languages)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """``(id, lang_pred, lang_score)`` of every row of ``docs``.

    A null text or one without letters is ``und`` with score 0; ties go to the language
    that sorts first. Repeated rows and null ids stay, other columns are passed on if named in ``also``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by WORDS and GRAMS

    def make():
        scorer = LanguageScorer(shared.value)

        def convert(batch: pa.RecordBatch) -> dict:
            found = [scorer.predict(text) for text in batch.column(1).to_pylist()]
            return {
                id_col: batch.column(0),
                "lang_pred": [lang for lang, _ in found],
                "lang_score": [score for _, score in found],
            }

        return convert

    rows = docs.select(id_col, text_col, *[c for c in also if c != text_col])
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, lang_pred string, lang_score double"
    return map_rows(rows, make, schema, also)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt without the held-out fold's labels."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
