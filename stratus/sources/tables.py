"""Readers for the delivered tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.joins import sized_lookup
from stratus.schemas import OBSERVATION_SCHEMA, TABLE_SCHEMAS
from stratus.session import fresh_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables under ``root`` (``<root>/<name>.parquet``). The delivery tables
    are read with their declared schemas; other tables as stored."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_lines")


# Texts that stand for a missing value in monthly files.
MISSING = ("", "NA", "NaN")


def read_observation_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Monthly observation CSV files (header row, byte-order mark allowed) with the declared
    15 columns. Empty, ``NA`` and ``NaN`` fields are null in every column; any other text
    comes back exactly, with its line breaks and outer spaces. A value that does not fit its
    column fails the read. For files that need line-level quarantine, load their lines and
    use ``stratus.sources.text_feed.parse_lines`` instead."""
    return _typed_fields(_csv_records(spark, paths))


def _csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in OBSERVATION_SCHEMA])
    return (
        spark.read.schema(texts)
        .options(header=True, enforceSchema=False, multiLine=True, mode="FAILFAST", escape='"')
        .csv(paths)
    )


def _typed_fields(records: DataFrame, *also: Column) -> DataFrame:
    value = lambda f: F.when(~F.col(f.name).isin(*MISSING), F.col(f.name)).cast(f.dataType)
    return records.select(*also, *[value(f).alias(f.name) for f in OBSERVATION_SCHEMA])


_STORED_RECORD = T.StructType(
    [T.StructField("__file", T.StringType()), T.StructField("__at", T.LongType()), *OBSERVATION_SCHEMA]
)


def read_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files ``weather.<dt>.<delivery_id>.csv`` of a folder as observation rows with
    ``dt``, ``delivery_id`` and ``line_no``, the record's place in its file (the header is 1).

    Quoted fields may hold line breaks, so one task reads a file from start to end. It stores the
    records in a new folder, with their order; all else is done by many tasks from there."""
    path = F.col("_metadata.file_name")
    records = _csv_records(spark, f"{folder.rstrip('/')}/weather.*.csv")
    at = F.monotonically_increasing_id().alias("__at")
    stored = fresh_folder(spark, "monthly-records")
    _typed_fields(records, path.alias("__file"), at).write.parquet(stored)
    records = spark.read.schema(_STORED_RECORD).parquet(stored)
    # The ids of a file's records have no gaps, since they come from one task.
    first = sized_lookup(records.groupBy("__file").agg(F.min("__at").alias("__first")))
    part = lambda i: F.split_part("__file", F.lit("."), F.lit(i))
    return records.join(first, "__file").select(
        part(2).alias("dt"),
        part(3).cast("long").alias("delivery_id"),
        (F.col("__at") - F.col("__first") + 2).alias("line_no"),
        *OBSERVATION_SCHEMA.names,
    )
