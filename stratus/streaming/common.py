"""Shared pieces of the Structured Streaming jobs.

Sources are Parquet file streams with declared schemas (a landing folder, or one table
file given as a glob). Sinks are ``foreachBatch`` writers that store each micro-batch
under its batch id with overwrite, so a micro-batch replayed after a failure replaces
its own earlier output: together with the query checkpoint, every input row is written
exactly once. Upserted results are keyed tables: every eight micro-batches are merged into one
run, eight such runs into a longer one, and so on, so readers meet few files however many
micro-batches there were.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.session import fresh_folder
from stratus.sources.store import table_exists
from stratus.sources.tables import table_path

BATCH_COL = "_batch"


def table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of table ``name`` under ``root`` (the table file
    itself, or the files of a landing folder of that name)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(root, name) + "*")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's rows under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` (without the batch id)."""
    if not table_exists(spark, folder):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    return spark.read.schema(full).parquet(folder).drop(BATCH_COL)


# Runs of micro-batches that are merged into one.
MERGED_AT_ONCE = 8


def _latest_rows(runs: DataFrame, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The row of each key (null keys equal) from the latest run that has one."""
    values = F.struct(*[c for c in schema.names if c not in key])
    latest = runs.groupBy(*key).agg(F.max_by(values, BATCH_COL).alias("__latest"))
    return latest.select(*key, "__latest.*").select(*schema.names)


def _finished_runs(spark: SparkSession, folder: str, shorter_than: float = math.inf) -> list[tuple[int, int]]:
    """The fewest finished runs that hold all micro-batches, each as (first, last), latest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop.Path(f"{folder}/run-*/_SUCCESS")) or []
    names = (status.getPath().getParent().getName().split("-") for status in found)
    runs = [(int(first), int(last)) for _, first, last in names]
    chosen: list[tuple[int, int]] = []
    for first, last in sorted(runs, key=lambda run: (-run[1], run[0])):
        if last - first + 1 < shorter_than and (not chosen or last < chosen[-1][0]):
            chosen.append((first, last))
    return chosen


def _read_runs(spark: SparkSession, folder: str, schema: T.StructType, runs: list[tuple[int, int]]) -> DataFrame:
    parts = [
        spark.read.schema(schema).parquet(f"{folder}/run-{first}-{last}").withColumn(BATCH_COL, F.lit(last))
        for first, last in runs
    ]
    return reduce(DataFrame.unionByName, parts)


def upsert_batch(
    df: DataFrame, folder: str, batch_id: int, schema: T.StructType, key: Sequence[str]
) -> None:
    """Store one micro-batch's rows, which replace those of the same ``key``.

    A repeated micro-batch replaces its own earlier rows."""
    spark, folder = df.sparkSession, folder.rstrip("/")
    df.select(*schema.names).write.mode("overwrite").parquet(f"{folder}/run-{batch_id}-{batch_id}")
    size = MERGED_AT_ONCE
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        runs = [run for run in _finished_runs(spark, folder, shorter_than=size) if run[0] >= first]
        merged = _latest_rows(_read_runs(spark, folder, schema, runs), schema, key)
        merged.write.mode("overwrite").parquet(f"{folder}/run-{first}-{batch_id}")
        size *= MERGED_AT_ONCE


def upserting(folder: str, schema: T.StructType, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A handler of micro-batches that upserts them into a keyed table."""
    return lambda df, batch_id: upsert_batch(df, folder, batch_id, schema, key)


def read_upserted(spark: SparkSession, folder: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The keyed table written by ``upsert_batch``."""
    runs = _finished_runs(spark, folder.rstrip("/"))
    if not runs:
        return spark.createDataFrame([], schema)
    return _latest_rows(_read_runs(spark, folder.rstrip("/"), schema, runs), schema, key)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def new_run_folder(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh output folder and checkpoint folder for one streaming run."""
    out = fresh_folder(spark, purpose)
    return out, f"{out}/_checkpoint"

