"""Reports kept current as deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import event_time
from stratus.plans.warehouse import WeatherWarehouse
from stratus.schemas import DELIVERIES_SCHEMA, REPORT_COLUMNS
from stratus.session import fresh_folder
from stratus.sources import store
from stratus.sources.tables import deliveries, observations
from stratus.streaming.common import run_available, table_stream


def keep_report_current(
    spark: SparkSession, manifest_stream: DataFrame, observations_df: DataFrame, wh: WeatherWarehouse, checkpoint: str
) -> None:
    """For each micro-batch of arrived manifest rows: reload the batches they touch,
    add unseen dimension rows, and rewrite the report. The warehouse ledger skips
    deliveries already loaded, so a replayed micro-batch adds nothing; the report is still
    written, because the earlier attempt may have stopped before that."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("feed").isin(*wh.feeds))
        wh.load(arrived, observations_df)
        store.write_report_csv(wh.report(), wh.path("report"))

    run_available(manifest_stream, handle, checkpoint)


def stream_hottest_day_report(spark: SparkSession, root: str) -> DataFrame:
    """The hottest-day report after the typed deliveries have streamed in."""
    wh = WeatherWarehouse(spark, fresh_folder(spark, "stream-warehouse"), feeds=("typed",))
    manifest = table_stream(spark, root, "deliveries", DELIVERIES_SCHEMA)
    keep_report_current(spark, manifest, observations(spark, root), wh, wh.path("_checkpoint"))
    return wh.report().select(*REPORT_COLUMNS)


def stream_late_rows_by_watermark(
    spark: SparkSession, root: str, delay_hours: int = 48
) -> DataFrame:
    """Per delivery, the rows that a ``delay_hours`` event-time watermark would drop if
    whole deliveries streamed in arrival order.

    The watermark when a delivery arrives is the greatest event time seen in earlier
    deliveries minus the delay. Each delivery's greatest event time is a partial
    aggregate; the running maximum over arrivals is a window over the manifest-sized
    per-delivery table, broadcast back to count the late rows."""
    manifest = deliveries(spark, root).select("delivery_id", "delivered_at")
    rows = observations(spark, root).join(manifest, "delivery_id", "inner").withColumn(
        "__t", event_time("ObservationDate", "ObservationTime")
    )
    per = rows.groupBy("delivery_id", "delivered_at").agg(F.max("__t").alias("__max_t"))
    w = Window.orderBy("delivered_at", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per.withColumn(
        "watermark", F.max("__max_t").over(w) - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    ).select("delivery_id", "watermark")
    joined = rows.join(F.broadcast(marks), "delivery_id", "inner")
    out = joined.groupBy("delivery_id", "delivered_at", "watermark").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__t") < F.col("watermark"), 1)).alias("late_rows"),
    )
    return out.select("delivery_id", "delivered_at", "rows", "late_rows", "watermark")


# --- Reference statements (DuckDB dialect) -------------------------------------------

LATE_ROWS_BY_WATERMARK_SQL = """
WITH r AS (
    SELECT o.delivery_id, d.delivered_at,
           CAST(left(o.ObservationDate, 10) AS TIMESTAMP) + to_hours(o.ObservationTime) AS t
    FROM observations o JOIN deliveries d ON o.delivery_id = d.delivery_id
),
per AS (SELECT delivery_id, delivered_at, max(t) AS max_t FROM r GROUP BY ALL),
marks AS (
    SELECT delivery_id,
           max(max_t) OVER (ORDER BY delivered_at, delivery_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS watermark
    FROM per
)
SELECT r.delivery_id, any_value(r.delivered_at) AS delivered_at, count(*) AS rows,
       count(*) FILTER (WHERE r.t < m.watermark) AS late_rows, any_value(m.watermark) AS watermark
FROM r JOIN marks m ON r.delivery_id = m.delivery_id
GROUP BY r.delivery_id
"""
