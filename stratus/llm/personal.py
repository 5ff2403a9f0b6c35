"""Personal data in whole texts: fixed patterns, and spans that weak labelers agree on.

E-mail and IP addresses, card and phone numbers are found by pattern and always count.
Other long strings may be credentials. Three labelers vote on every span: its own pattern,
a gazetteer of words that announce such data, and the characters around it. Expectation
maximisation over the votes of the whole corpus estimates how reliable each labeler is;
the resulting probabilities train a classifier of spans, which decides on the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, table

KINDS = ("email", "ip", "card", "phone", "secret")  # in the order of spans with equal starts
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LONG_STRING = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}")
WORD_BEFORE = re.compile(r"([A-Za-z_]+)[^A-Za-z_]*\Z")
# Words that announce personal data or credentials.
GAZETTEER = frozenset(
    "api_key apikey auth bearer call card contact credential email ip key mail mobile passwd "
    "password phone pwd secret tel token visa".split()
)

Span = tuple[int, int, str]  # start, end, kind


def _emails(text: str) -> list[Span]:
    """Leftmost addresses, found from their @ so that long runs are read once."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            found.append((start, after, "email"))
        at = text.find("@", max(after, at + 1))
    return found


def _digits(value: str) -> list[int]:
    return [ord(c) - 48 for c in value if "0" <= c <= "9"]


def _is_card(value: str) -> bool:
    digits = _digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in value.split("."))


def base_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find, by start and then kind."""
    found = _emails(text)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidate_spans(text: str, base: list[Span]) -> list[Span]:
    """Long strings that may be credentials and overlap no base span."""
    free, passed, reach = [], 0, 0
    for match in LONG_STRING.finditer(text):
        start, end = match.span()
        # Both come in the order of their starts, so each base span is passed once.
        while passed < len(base) and base[passed][0] < end:
            reach = max(reach, base[passed][1])
            passed += 1
        if reach <= start:
            free.append((start, end, "secret"))
    return free


def describe(text: str, span: Span) -> tuple[int, ...]:
    """The labelers' votes (1 for, -1 against, 0 none) and coarse features of a span."""
    start, end, kind = span
    value = text[start:end]
    digits = len(_digits(value))
    mixed = 0.2 <= digits / len(value) <= 0.9 or kind != "secret"
    word = WORD_BEFORE.search(text, max(0, start - 24), start)
    announced = word is not None and word[1].lower() in GAZETTEER
    enclosed = text[start - 1 : start] in ("=", ":", '"', "'") if start else False
    free = not text[start - 1 : start].isalnum() if start else True
    context = 1 if enclosed or (kind != "secret" and free) else -1
    return (
        1 if mixed else -1, 1 if announced else 0, context,
        min(3, len(value) // 16), min(4, 5 * digits // len(value)), int(value.islower()),
    )


@dataclass
class SpanModel:
    """A logistic classifier of described spans."""

    weights: np.ndarray

    @staticmethod
    def features(description: tuple[int, ...]) -> np.ndarray:
        pattern, gazetteer, context, length, digits, lower = description
        return np.array([1, pattern, gazetteer, context, length / 3, digits / 4, lower], float)

    def accepts(self, description: tuple[int, ...]) -> bool:
        return float(self.features(description) @ self.weights) > 0


def estimate_labelers(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that spans with the given votes are real, by expectation maximisation.

    Each labeler has its own chances of every vote for real and for other spans.
    """
    votes = np.array(list(counts))
    weight = np.array(list(counts.values()), float)
    real = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1] + 1), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for side, share in enumerate((1 - real, real)):
            mass = weight * share
            score[side] = np.log(mass.sum() + 1)
            for labeler in votes.T:
                chance = np.array([mass[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                score[side] += np.log(chance / chance.sum())[labeler + 1]
        real = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return dict(zip(counts, real))


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn the span classifier from the votes over all texts of ``docs``.

    Only the number of spans of each description reaches the driver; there are at most
    2 * 2 * 2 * 4 * 5 * 2 of them. Without any span the model accepts none.
    """

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                base = base_spans(text)
                found.update(describe(text, span) for span in base + candidate_spans(text, base))
            return {"description": [list(d) for d in found], "n": list(found.values())}

        return convert

    texts = docs.select(text_col).where(F.col(text_col).isNotNull())
    counted = map_rows(texts, make, "description array<int>, n long")
    rows = counted.groupBy("description").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return SpanModel(np.array([-1.0, 0, 0, 0, 0, 0, 0]))
    votes: Counter = Counter()
    for description, n in rows:
        votes[tuple(description[:3])] += n
    real = estimate_labelers(votes)
    x = np.array([SpanModel.features(tuple(d)) for d, _ in rows])
    y = np.array([real[tuple(d[:3])] for d, _ in rows])
    weight = np.log1p([n for _, n in rows])
    weight /= weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(2_000):
        w -= 2.0 * (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - y)) + 1e-4 * w)
    return SpanModel(w)


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The base spans of a text, and those together with the spans that the model accepts."""
    base = base_spans(text)
    added = [c for c in candidate_spans(text, base) if model.accepts(describe(text, c))]
    return base, sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; spans that overlap are taken as one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """Per row of ``docs``: its id, ``base`` and ``spans`` as text, and the text ``redacted``.

    Spans are written ``kind:start:end`` in code points, by start and kind, joined by
    commas. A null text counts as empty and is redacted to null. Repeated rows and null ids
    stay; other columns are passed on if named in ``also``.
    """
    written = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            texts = batch.column(1).to_pylist()
            found = [all_spans(text or "", model) for text in texts]
            return {
                id_col: batch.column(0),
                "base": [written(base) for base, _ in found],
                "spans": [written(spans) for _, spans in found],
                "redacted": [t and redact(t, spans) for t, (_, spans) in zip(texts, found)],
            }

        return convert

    rows = docs.select(id_col, text_col, *[c for c in also if c != text_col])
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, base string, spans string, redacted string"
    return map_rows(rows, make, schema, also)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = table(spark, root, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    counts = [
        F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
