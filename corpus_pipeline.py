"""Prepares a text corpus for training: five stages, each on what the one before it kept.

Every stage takes ``(spark, docs, root)`` and returns a table; ``run`` stores it as Parquet
under the shared checkpoint folder and hands it on. All stages but the last return the
columns of ``documents``. The first also gives each row a key, by which the next two tell
rows apart: ids can be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.benchmarks import find_leaks
from stratus.llm.bpe import ByteBpe, default_ranks_path, encode_and_decode
from stratus.llm.frames import stored, table
from stratus.llm.language import UNDETERMINED, fit_languages, identify_languages
from stratus.llm.personal import find_personal_data, fit_spans
from stratus.llm.simhash import near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ROW = "row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts whose language cannot be told, and label the others with theirs.

    If no document is labelled, no language can be learnt: all texts with letters stay, as ``und``.
    """
    model = fit_languages(docs)
    found = identify_languages(docs, model, also=["text", "source", "n_chars"])
    kept = F.col("lang_pred") != UNDETERMINED if model.languages else F.col("text").rlike(r"\p{L}")
    return found.where(kept).select(
        "doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars",
        F.monotonically_increasing_id().alias(ROW),
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id if any has one."""
    groups = near_duplicates(docs, shingle_words=4, max_distance=4, id_col=ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(
        F.min_by(ROW, order).alias(ROW)
    )
    return docs.join(first, ROW, "left_semi").select(*COLUMNS, ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none."""
    leaks = find_leaks(docs, table(spark, root, "benchmark"), id_col=ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, such as ``[EMAIL]``. All rows stay, null texts as null."""
    found = find_personal_data(docs, fit_spans(docs), also=["lang", "source"])
    return found.select(
        "doc_id", F.col("redacted").alias("text"), "lang", "source",
        F.length("redacted").cast(docs.schema["n_chars"].dataType).alias("n_chars"),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids (packed, little-endian unsigned 32-bit) of every text, checked by decoding.

    All rows stay; null and empty texts have no tokens."""
    codec = ByteBpe.from_file(default_ranks_path())
    encoded = encode_and_decode(docs, codec, also=["text", "lang", "source"])
    same = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        same.alias("decodes_to_text"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
