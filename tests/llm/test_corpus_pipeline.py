"""The stages of the corpus pipeline on rows whose ids or labels are missing or repeated.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline
from stratus.llm.frames import stored

WORDS = "river stone lamp green paper winter glass garden music copper north silver".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, lang="en"):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text in rows], SCHEMA)


def through(spark, docs, root, stages):
    for name, stage in corpus_pipeline.STAGES[:stages]:
        docs = stored(stage(spark, docs, root), f"test-{name}")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_are_told_apart_without_their_ids(spark, scratch):
    rng = random.Random(14)
    clean, copied, twice, shared, leaking, hidden = (
        " ".join(rng.choices(WORDS, k=60)) for _ in range(6)
    )
    item = "Which mill stands where the two old roads meet? The one built by Anna."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [
        (None, clean), (7, copied), (7, copied), (3, copied), (None, twice), (None, twice),
        (5, shared), (5, f"{leaking} {item}"), (None, f"{hidden} {item}"),
    ])
    kept = sorted([(None, clean), (3, copied), (None, twice), (5, shared)], key=str)
    assert through(spark, docs, scratch, 3) == kept


def test_unlabelled_texts_are_kept(spark, scratch):
    rows = [(1, "a river and a stone"), (2, None), (3, "12 + 30"), (4, "Ελλάδα"), (5, "")]
    found = through(spark, documents(spark, rows, lang=None), scratch, 1)
    assert found == [(1, "a river and a stone"), (4, "Ελλάδα")]


ODD = [(1, None), (2, ""), (3, "mail ann@example.org"), (3, "mail ann@example.org"), (None, "call +44 20 7946 0018 now"), (4, "ok 🙂")]


def test_personal_data_is_redacted_in_every_row(spark, scratch):
    found = corpus_pipeline.redact_personal_data(spark, documents(spark, ODD), scratch).collect()
    texts = [(1, None), (2, ""), (3, "mail [EMAIL]"), (3, "mail [EMAIL]"), (None, "call [PHONE] now"), (4, "ok 🙂")]
    expected = [(i, text, "en", "web", None if text is None else len(text)) for i, text in texts]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert corpus_pipeline.redact_personal_data(spark, documents(spark, []), scratch).count() == 0


def test_every_row_is_encoded(spark, scratch):
    found = corpus_pipeline.encode_texts(spark, documents(spark, ODD), scratch).collect()
    assert len(found) == len(ODD) and all(row.decodes_to_text for row in found)
    assert {row.doc_id: row.n_tokens for row in found if row.doc_id in (1, 2)} == {1: 0, 2: 0}
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in found)
    assert corpus_pipeline.encode_texts(spark, documents(spark, []), scratch).count() == 0


def test_whole_run(spark, scratch):
    rng = random.Random(15)
    item = "Which mill stands where the two old roads meet? The one built by Anna."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    text = lambda: " ".join(rng.choices(WORDS, k=80))
    copied = text()
    near = copied + " moss"
    rows = [(i, text()) for i in range(20)] + [(50, copied), (51, copied), (52, near), (60, f"{text()} {item}"), (61, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(row.doc_id for row in found) == [*range(20), 50]
    assert all(row.decodes_to_text and row.lang == "en" for row in found)


def test_run_without_documents(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
