"""Streaming aggregates over observation rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import clean_reading, event_time
from stratus.operators.means import exact_mean
from stratus.schemas import OBSERVATIONS_TABLE_SCHEMA
from stratus.sources.tables import deliveries
from stratus.streaming.common import (
    new_run_folder,
    read_batches,
    read_upserted,
    run_available,
    table_stream,
    upserting,
    write_batch,
)

LATEST_READING_SCHEMA = T.StructType(
    [
        T.StructField("ForecastSiteCode", T.IntegerType(), True),
        T.StructField("SiteName", T.StringType(), True),
        T.StructField("ObservationDate", T.StringType(), True),
        T.StructField("ObservationTime", T.IntegerType(), True),
        T.StructField("reading", T.DoubleType(), True),
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)
READING_KEY = ["ForecastSiteCode", "SiteName", "ObservationDate", "ObservationTime"]

DAILY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("ForecastSiteCode", T.IntegerType(), True),
        T.StructField("ObservationDate", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("readings", T.LongType(), True),
        T.StructField("mean_temp", T.DoubleType(), True),
        T.StructField("max_temp", T.DoubleType(), True),
    ]
)

STATS_KEY = ["ForecastSiteCode", "ObservationDate"]

GAP_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("ForecastSiteCode", T.IntegerType(), True),
        T.StructField("hour", T.TimestampNTZType(), True),
    ]
)


def latest_reading_updates(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Streaming upsert state: per site, name, date and hour, the values of the row
    that arrived last (delivery arrival time, then delivery id, then line). Rows of
    deliveries missing from the manifest are left out (a stream-static join)."""
    arrivals = manifest.select("delivery_id", "delivered_at")
    keyed = rows.join(arrivals, "delivery_id", "inner").withColumn(
        "reading", clean_reading("ScreenTemperature")
    )
    order = F.struct("delivered_at", "delivery_id", "line_no")
    latest = keyed.groupBy(*READING_KEY).agg(
        F.max_by(F.struct("reading", "delivery_id", "line_no"), order).alias("__v")
    )
    return latest.select(*READING_KEY, "__v.reading", "__v.delivery_id", "__v.line_no")


def stream_latest_reading_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Upserted table of the latest reading per site, name, date and hour."""
    out, checkpoint = new_run_folder(spark, "latest-reading")
    rows = table_stream(spark, root, "observations", OBSERVATIONS_TABLE_SCHEMA)
    updates = latest_reading_updates(rows, deliveries(spark, root))
    table = f"{out}/readings", LATEST_READING_SCHEMA, READING_KEY
    run_available(updates, upserting(*table), checkpoint, "update")
    return read_upserted(spark, *table)


def daily_stats_updates(rows: DataFrame) -> DataFrame:
    """Running per-site daily figures: rows, usable readings, exact mean and maximum.
    Sums are fixed-point, so the result does not depend on micro-batch boundaries."""
    r = clean_reading("ScreenTemperature")
    agg = rows.groupBy("ForecastSiteCode", "ObservationDate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(r).alias("readings"),
        exact_mean(r).alias("mean_temp"),
        F.max(r).alias("max_temp"),
    )
    return agg.select(
        "ForecastSiteCode",
        "ObservationDate",
        "rows",
        "readings",
        "mean_temp",
        "max_temp",
    )


def stream_daily_site_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running daily counts, mean and maximum per site, every arriving row counted."""
    out, checkpoint = new_run_folder(spark, "daily-stats")
    rows = table_stream(spark, root, "observations", OBSERVATIONS_TABLE_SCHEMA)
    table = f"{out}/stats", DAILY_STATS_SCHEMA, STATS_KEY
    run_available(daily_stats_updates(rows), upserting(*table), checkpoint, "update")
    return read_upserted(spark, *table)


def present_hours(rows: DataFrame) -> DataFrame:
    """New (site, hour) pairs: streaming de-duplication keeps each site's set of
    present hours as state across micro-batches and emits each hour once."""
    hours = rows.select(
        "ForecastSiteCode", event_time("ObservationDate", "ObservationTime").alias("hour")
    )
    return hours.dropDuplicates(["ForecastSiteCode", "hour"])


def missing_hour_gaps(hours: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive missing hours between two present
    hours of a site. The window holds one site's distinct hours (at most 24 a day)."""
    w = Window.partitionBy("ForecastSiteCode").orderBy("hour")
    nxt = hours.withColumn("__next", F.lead("hour").over(w))
    # Local times are subtracted as they are: the session's time zone has no say.
    gap_hours = F.expr("cast(cast(__next - hour as interval hour) as bigint) - 1")
    gaps = nxt.where(F.col("__next").isNotNull()).withColumn("hours", gap_hours)
    gaps = gaps.where(F.col("hours") >= min_hours)
    return gaps.select(
        "ForecastSiteCode",
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("__next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        "hours",
    )


def stream_missing_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of three or more missing hours in each site's record, over all rows that
    have streamed in; a gap closed by a late row disappears."""
    out, checkpoint = new_run_folder(spark, "missing-hours")
    rows = table_stream(spark, root, "observations", OBSERVATIONS_TABLE_SCHEMA)
    run_available(
        present_hours(rows), lambda df, i: write_batch(df, f"{out}/hours", i), checkpoint
    )
    return missing_hour_gaps(read_batches(spark, f"{out}/hours", GAP_HOURS_SCHEMA))


# --- Reference statements (DuckDB dialect) -------------------------------------------

_READING = "CASE WHEN isnan(ScreenTemperature) OR ScreenTemperature = -99 THEN NULL ELSE ScreenTemperature END"

LATEST_READING_PER_HOUR_SQL = f"""
SELECT ForecastSiteCode, SiteName, ObservationDate, ObservationTime, reading, delivery_id, line_no
FROM (
    SELECT o.*, {_READING} AS reading,
           row_number() OVER (PARTITION BY ForecastSiteCode, SiteName, ObservationDate, ObservationTime
                              ORDER BY d.delivered_at DESC, o.delivery_id DESC, o.line_no DESC) AS rn
    FROM observations o JOIN deliveries d ON o.delivery_id = d.delivery_id)
WHERE rn = 1
"""

DAILY_SITE_STATS_SQL = f"""
SELECT ForecastSiteCode, ObservationDate, count(*) AS rows, count(reading) AS readings,
       CASE WHEN count(reading) > 0
            THEN CAST(sum(CAST(reading AS DECIMAL(18, 3))) AS DOUBLE) / count(reading) END AS mean_temp,
       max(reading) AS max_temp
FROM (SELECT *, {_READING} AS reading FROM observations)
GROUP BY ForecastSiteCode, ObservationDate
"""

MISSING_HOUR_GAPS_SQL = """
WITH h AS (
    SELECT DISTINCT ForecastSiteCode,
           CAST(left(ObservationDate, 10) AS TIMESTAMP) + to_hours(ObservationTime) AS hour
    FROM observations
),
n AS (SELECT *, lead(hour) OVER (PARTITION BY ForecastSiteCode ORDER BY hour) AS nxt FROM h)
SELECT ForecastSiteCode, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', hour, nxt) - 1 AS BIGINT) AS hours
FROM n WHERE nxt IS NOT NULL AND date_diff('hour', hour, nxt) - 1 >= 3
"""
