"""Ranked search against a plain scan of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stratus.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(60)]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lower))


def scan(docs, queries, count=search.RESULTS):
    """The expected (item, rank, id, score) rows, by scoring every document for every query."""
    counts = [(doc_id, terms(text)) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total = sum(c.total() for _, c in counts)
    expected = []
    for item, text in set(queries):
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            score = 0
            for term, repeats in terms(text).items():
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
                score += repeats * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id))
        best = sorted(scored)[:count]
        expected += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(expected, key=str)


def found(spark, docs, queries):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(queries, "item_id long, text string")
    rows = search.search(search.build_index(docs), queries).collect()
    return sorted([(r.item_id, r.rank, r.doc_id, r.score) for r in rows], key=str)


def skewed_text(rng, longest):
    return " ".join(WORDS[min(int(rng.paretovariate(0.7)), 59)] for _ in range(rng.randint(1, longest)))


@pytest.mark.parametrize("block", [4, 64])
def test_skipped_blocks_lose_no_result(monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    rng = random.Random(block)
    docs = [(i, skewed_text(rng, 40)) for i in rng.sample(range(10_000), 500)]
    queries = [(i, skewed_text(rng, 12)) for i in range(40)]
    builder = search.ShardBuilder()
    for doc_id, text in docs:
        builder.add(doc_id, search.term_counts(text.encode()))
    names = ["ids", "lengths", "term", "block", "peaks", "postings"]
    parts = []
    for columns in builder.rows(0):
        missing = [None] * len(columns["shard"])
        parts.append(pa.table({name: pa.array(columns.get(name, missing)) for name in names}).to_pylist())
    schema = pa.schema([
        ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("term", pa.binary()),
        ("block", pa.int32()), ("peaks", pa.binary()), ("postings", pa.binary()),
    ])
    rows = pa.Table.from_pylist(sum(parts, []), schema=schema)
    counts = [terms(text) for _, text in docs]
    df = Counter(term for c in counts for term in c)
    shard = search.Shard(rows, len(docs), sum(c.total() for c in counts))
    results = []
    for item, text in queries:
        asked = terms(text)
        weights = [
            repeats * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[term] + 1)))
            for term, repeats in asked.items()
        ]
        query = search.Query(item, [term.encode() for term in asked], weights)
        results += [
            (item, rank, shard.ids[place], score) for rank, (place, score) in enumerate(shard.best(query, 5), 1)
        ]
    assert sorted(results, key=str) == scan(docs, queries, 5)
    assert len(shard.unpacked) < len(shard.lists)  # some lists were never needed


def test_numbers_survive_packing():
    values = search.np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 2**62])
    assert search.unpacked(search.packed(values)[0]).tolist() == values.tolist()


def test_odd_documents_and_queries(spark):
    docs = [
        (1, None), (2, ""), (3, "- | -"), (4, "Ünï ÜNÏ w1"), (5, "w1 W1"), (5, "w1 W1"), (6, "w1 W1"),
        (None, "w2 w3"), (7, "w9 " * 400_000), (8, "x" * 1_200_000 + " w3"),
    ]
    queries = [(1, "w1"), (1, "w1"), (1, "w3"), (2, None), (3, "nowhere"), (None, "ünï w9"), (4, "x" * 1_200_000)]
    assert found(spark, docs, queries) == scan(docs, queries)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "w1")]) == []
    assert found(spark, [(1, "w1")], []) == []


def test_more_equal_documents_than_results(spark):
    docs = [(i, "w1 w2") for i in range(300)] + [(1000 + i, "w3") for i in range(900)]
    assert found(spark, docs, [(1, "w1 w2 w2")]) == scan(docs, [(1, "w1 w2 w2")])


def test_other_columns_are_ignored(spark):
    docs = spark.createDataFrame([(1, "w1", 5, "a")], "doc_id long, text string, shard int, term string")
    queries = spark.createDataFrame([(1, "w1", 7)], "item_id long, text string, score int")
    assert [r.doc_id for r in search.search(search.build_index(docs), queries).collect()] == [1]
