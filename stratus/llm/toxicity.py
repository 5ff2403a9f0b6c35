"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold toxic ones too, so they cannot serve as clean examples. The
non-negative positive-unlabelled risk takes the toxic share out again: with prior p, the
risk on clean text is the unlabelled risk less p times the toxic texts' risk of being
called clean, and a batch in which that falls below zero is unlearnt instead of fitted.

Only words of confirmed toxic texts can speak for toxicity, so those few texts are read first.
All other texts are then reduced to these words where they are stored, and every task trains a
classifier on its share of them. The result is the mean of these linear classifiers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, stored, table
from stratus.llm.language import fold

# Expected number of labelled toxic documents that are used, if there are more.
TOXIC_DOCUMENTS = 5_000
# Unlabelled documents that one classifier is trained on.
UNLABELLED_AT_A_TIME = 15_000
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """A logistic model over the presence of words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & words_of(text)
        z = self.bias + math.fsum(self.weights[word] for word in known)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _packed(examples: list[np.ndarray], bias: int) -> tuple[np.ndarray, np.ndarray, int]:
    """All examples' features in one array, the example each belongs to, and their number."""
    rows = [np.append(example, bias) for example in examples]
    return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows]), len(rows)


def fit_positive_unlabelled(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    scale: np.ndarray,
    prior: float,
    epochs: int = 40,
    batches: int = 8,
    rate: float = 0.05,
    decay: float = 1e-4,
    seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier; each example lists its features' numbers.

    Minimises the non-negative risk with logistic loss by Adam. ``scale`` says how strongly each
    feature counts, so that those which do not set the two apart cannot gather weight; ``decay``
    shrinks the weights.
    """
    features, scale = len(scale), np.append(scale, 1.0)  # the last feature is the bias
    rng, step = np.random.default_rng(seed), 0
    w, m, v = (np.zeros(features + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior)) if prior < 1 else 1.0

    def gradient(part, slope):
        return np.bincount(part[0], slope[part[1]], minlength=features + 1)

    mean = np.zeros(features + 1)  # over the second half, since the risk's correction makes steps uneven
    for epoch in range(epochs):
        toxic_order, other_order = rng.permutation(len(toxic)), rng.permutation(len(unlabelled))
        for p_ids, u_ids in zip(
            np.array_split(toxic_order, batches), np.array_split(other_order, batches)
        ):
            if not len(p_ids) or not len(u_ids):
                continue
            p = _packed([toxic[i] for i in p_ids], features)
            u = _packed([unlabelled[i] for i in u_ids], features)
            zp, zu = (np.bincount(part[1], (w * scale)[part[0]], minlength=part[2]) for part in (p, u))
            sp, su = _sigmoid(zp), _sigmoid(zu)
            clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            slope = gradient(u, su / u[2]) - gradient(p, prior * sp / p[2])
            if clean_risk < 0:
                slope = -slope
            else:
                slope -= gradient(p, prior * (1 - sp) / p[2])
            slope *= scale
            slope[:-1] += decay * w[:-1]
            step += 1
            m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if epoch >= epochs // 2:
            mean += w / (epochs - epochs // 2)
    return (mean * scale)[:-1], float(mean[-1])


def evidence(toxic: np.ndarray, texts: np.ndarray, toxic_texts: int, all_texts: int) -> np.ndarray:
    """How far the numbers of toxic and of all texts that hold a word are from the same shares.

    It is the logarithm of found to expected toxic texts. Two are added to both, and one found text
    is not counted, so that chance matches of rare words weigh little."""
    return np.abs(np.log((toxic + 1) / (toxic_texts * texts / max(1, all_texts) + 2)))


def _trained(examples: DataFrame, toxic: list[np.ndarray], scale: np.ndarray, prior: float) -> DataFrame:
    """The weights of the classifiers that the tasks train, times their numbers of texts.

    Feature -1 is the bias."""
    shared = examples.sparkSession.sparkContext.broadcast((toxic, scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, scale = shared.value
        waiting: list[np.ndarray] = []

        def train() -> pa.RecordBatch:
            weights, bias = fit_positive_unlabelled(toxic, waiting, scale, prior)
            feature = np.append(np.flatnonzero(np.abs(weights) > 1e-4), -1)
            weight = np.append(weights, bias)[feature] * len(waiting)
            return pa.RecordBatch.from_arrays(
                [pa.array(feature, pa.int32()), pa.array(weight)], names=["feature", "weight"]
            )

        for batch in batches:
            for features in batch.column(0).to_pylist():
                waiting.append(np.frombuffer(features, dtype="<i4"))
                if len(waiting) == UNLABELLED_AT_A_TIME:
                    yield train()
                    waiting.clear()
        if waiting:
            yield train()

    return examples.select("features").mapInArrow(run, "feature int, weight double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 1, against all texts.

    The toxic share is that of the labelled rows. At most about ``TOXIC_DOCUMENTS`` toxic
    documents are used, picked by a hash of their id, and every document as an unlabelled one.
    Null ids and labels are not used. Without toxic rows every text scores 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    labels = labels.where("id is not null and label is not null").groupBy("id").agg(
        F.max("label").alias("label")
    )
    labelled, positive = labels.agg(F.count("*"), F.sum(F.col("label").cast("long"))).first()
    if not positive:
        return ToxicityModel({}, -500.0)
    share = math.ceil(min(1.0, TOXIC_DOCUMENTS / positive) * 1_000_000)
    picked = labels.where("label = 1").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def distinct_words():
        return lambda batch: {"words": [sorted(words_of(t)) for t in batch.column("text").to_pylist()]}

    toxic_texts = texts.join(F.broadcast(picked.select("id")), "id", "left_semi")
    toxic_words = [row["words"] for row in map_rows(toxic_texts, distinct_words, "words array<string>").collect()]
    toxic_counts = Counter(word for words in toxic_words for word in words)
    # A word of a single toxic text says nothing about others.
    vocabulary = sorted(word for word, count in toxic_counts.items() if count > 1)
    number = {word: i for i, word in enumerate(vocabulary)}
    if not vocabulary:
        return ToxicityModel({}, -500.0)
    shared = docs.sparkSession.sparkContext.broadcast(number)  # bounded by TOXIC_DOCUMENTS

    def known_words():
        number = shared.value

        def convert(batch: pa.RecordBatch) -> dict:
            known = ([number[w] for w in number.keys() & words_of(t)] for t in batch.column("text").to_pylist())
            return {"features": [np.array(sorted(k), dtype="<i4").tobytes() for k in known]}

        return convert

    examples = stored(map_rows(texts.select("text"), known_words, "features binary"), "known-words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)  # the last: all texts
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i4")
            total += np.append(np.bincount(found, minlength=len(vocabulary)), batch.num_rows)
        feature = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(feature, pa.int32()), pa.array(total[feature])], names=["feature", "texts"]
        )

    counts = np.zeros(len(vocabulary) + 1)
    counted = examples.mapInArrow(count, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts"))
    for feature, texts_with_it in counted.collect():
        counts[feature] = texts_with_it
    scale = evidence(
        np.array([toxic_counts[word] for word in vocabulary]), counts[:-1], len(toxic_words), counts[-1]
    )
    toxic = [np.array([number[w] for w in words if w in number], dtype=np.int32) for words in toxic_words]
    trained = _trained(examples, toxic, scale, positive / labelled).groupBy("feature").agg(F.sum("weight"))
    weights = {feature: total / counts[-1] for feature, total in trained.collect()}
    bias = weights.pop(-1)
    return ToxicityModel({vocabulary[feature]: weight for feature, weight in weights.items()}, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, score)`` of every row: 0 to 1, higher if the text is likelier to be toxic.

    Null texts score as empty ones. Repeated rows and null ids stay; other columns are
    ignored; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by TOXIC_DOCUMENTS

    def make():
        model = shared.value

        def convert(batch: pa.RecordBatch) -> dict:
            scores = [model.score(text) for text in batch.column(1).to_pylist()]
            return {id_col: batch.column(0), "score": scores}

        return convert

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), make, f"`{id_col}` {kind}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt without the held-out fold's labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
