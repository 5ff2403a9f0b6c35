"""The language model against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stratus.llm.count_filter import LEVEL, build_count_filter
from stratus.llm.language_model import count_words, fit_language_model, score_texts

WORDS = "river stone lamp green paper winter glass garden music copper north silver".split()


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


def scores(spark, training, scored):
    training = spark.createDataFrame(training, "doc_id long, text string")
    counts = count_words(training)
    model = fit_language_model(training, counts)
    docs = spark.createDataFrame(scored, "doc_id long, text string")
    return model, score_texts(docs, model, counts, also=["doc_id"]).collect()


def test_filter_returns_counts_within_a_level(spark):
    rng = random.Random(1)
    counts = {rng.getrandbits(64) - 2**63: int(rng.paretovariate(0.5)) for _ in range(20_000)}
    found = build_count_filter(spark.createDataFrame(list(counts.items()), "key long, count long"), 3.0)
    keys = np.array(list(counts)).view(np.uint64)
    expected = np.array(list(counts.values()))
    got, there = found.counts(keys), expected >= 3
    # Chance may take a key one level too far, never too low.
    assert (got[there] >= expected[there] / LEVEL).all()
    assert np.mean(got[there] <= expected[there] * LEVEL) > 0.97
    assert np.mean(got[~there] == 0) > 0.97
    assert found.keys == there.sum() and found.total == expected[there].sum()


@pytest.mark.parametrize("size", [0, 1, 300])
def test_word_scores_equal_plain_counting(spark, size):
    rng = random.Random(size)
    text = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ED"]) for _ in range(30))
    training = [(i, text()) for i in range(size)]
    odd = [(1, None), (2, ""), (3, "River\x0bstone x   new"), (3, "RIVER"), (3, "RIVER"), (None, "lamp")]
    scored = odd + [(9, "river " * 300_000), (10, "y" * 2_000_000)] + training[:20]
    counts = Counter(token for _, t in training for token in tokens(t))
    total = counts.total() + len(counts) + 1
    expected = sorted(
        (
            (doc_id, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
             sum(math.log10((counts[w] + 1) / total) for w in tokens(t)))
            for doc_id, t in scored
        ),
        key=str,
    )
    model, rows = scores(spark, training, scored)
    found = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows), key=str)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])
    assert all(r.score <= 1e-9 for r in rows)


def test_word_order_is_learnt_and_probabilities_add_up(spark):
    rng = random.Random(5)

    def text():
        # Each word is followed by one of three, so that order tells more than frequency.
        at, words = rng.randrange(12), []
        for _ in range(50):
            words.append(WORDS[at])
            at = (at * 5 + rng.randrange(3)) % 12
        return " ".join(words)

    model, rows = scores(spark, [(i, text()) for i in range(400)], [(i, text()) for i in range(50)])
    assert sum(r.score for r in rows) > 0.75 * sum(r.base_score for r in rows)
    for first in WORDS:
        following = [*WORDS, "", "never seen"]
        hashes = [np.array([zlib.crc32(w.encode()) for w in (first, second)], np.uint64) for second in following]
        assert sum(10 ** model.log10(h)[1] for h in hashes) == pytest.approx(1, abs=0.15)
