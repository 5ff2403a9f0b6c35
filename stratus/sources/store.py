"""Parquet sinks of the star schema: append-only upserts and new partitions.

Plain Parquet folders have no transactions, so no sink changes what is stored: upserts add
only rows not yet there, and partitions are added under new names. Only old versions of
partitions are removed. A job interrupted part
way is recovered by running it again. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import fresh_folder


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (a folder with at least one entry)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with its declared schema (empty when absent). Partition
    columns in ``schema`` are read as declared, not inferred."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a new folder. A checkpoint does the same, but writes
    rows without compression, several times as large."""
    path = fresh_folder(df.sparkSession, "copy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_unseen(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Append the distinct ``rows`` not yet stored at ``path``; create the table when
    absent. Rows are compared on every column, null equal to null. Stored rows are never
    changed or deleted, so running this twice adds nothing the second time. Returns the
    (lazy) plan of the rows it added. ``sort_by`` orders the rows within each written
    file."""
    cols = [f.name for f in schema.fields]
    new = rows.select(*cols).distinct()
    if table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        stored = stored.select(*[F.col(c).alias(f"__s_{c}") for c in cols])
        cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in cols]
        new = new.join(stored, cond, "left_anti")
    # The stored files are listed when the plan is built, before any file is added, so
    # the table can be read and appended to by the same job.
    out = new.sortWithinPartitions(*sort_by) if sort_by else new
    out.write.mode("append").parquet(path)
    return new


def append_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    gathered: bool = False,
) -> None:
    """Add ``rows`` to the table at ``path``, in folders by the ``partition_by`` columns.

    With ``cluster_by``, rows are gathered by the first of these columns and sorted by all, so
    that files can be skipped in parts, and a large partition is spread over many tasks. Large
    values of that column are split and small ones joined by the shuffle's measured sizes; ranges
    would need a sample first, for which ``rows`` would be computed twice. Rows are ``gathered`` if they
    were shuffled by these columns before or are read from such files: they are not shuffled again."""
    if cluster_by:
        if not gathered:
            rows = rows.hint("rebalance", *partition_by, cluster_by[0])
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def remove_versions(
    spark: SparkSession, path: str, readable: Collection[tuple[str, str]], own: Collection[str]
) -> list[str]:
    """Remove the folders ``dt=.../version=...`` of the table at ``path`` that are not ``readable``.

    Only versions named in ``own``, which the caller has made, are removed. Returns the others."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    left = []
    for status in fs.globStatus(hadoop.Path(f"{path}/dt=*/version=*")) or []:
        folder = status.getPath()
        batch = folder.getParent().getName().removeprefix("dt=")
        version = folder.getName().removeprefix("version=")
        if (batch, version) in readable:
            continue
        if version in own:
            fs.delete(folder, True)
        else:
            left.append(folder.toString())
    return left


REPORT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("ObservationDate", T.DateType(), True),
        T.StructField("avg_temp", T.DoubleType(), True),
        T.StructField("Temperature", T.StringType(), True),
        T.StructField("Region", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("ForecastSiteCode", T.IntegerType(), True),
        T.StructField("SiteName", T.StringType(), True),
        T.StructField("Latitude", T.DoubleType(), True),
        T.StructField("Longitude", T.DoubleType(), True),
    ]
)

# Standard CSV quoting: a double quote inside a quoted field is written twice. White space is
# kept as it is. A null leaves the field empty, an empty text is written as two quotes.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header, replacing any earlier report at
    ``path``; the hourly map is written as JSON text with its keys in order. A report
    holds the few rows at a maximum, so it is gathered into one file."""
    from stratus.functions import map_to_json

    out = report.withColumn("Temperature", map_to_json("Temperature"))
    out = out.select(*[f.name for f in REPORT_CSV_SCHEMA.fields])
    out.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report written by ``write_report_csv``, with the report's column types."""
    return (
        spark.read.schema(REPORT_CSV_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        # What stands for an empty field while reading; any text in the file must differ from it.
        .option("nullValue", uuid.uuid4().hex)
        .option("mode", "FAILFAST")
        .csv(path)
    )
