"""Jobs over the current rows of all files, typed and text: series, bias and keys by station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import clean_reading, observation_date
from stratus.operators import attach_foreign_key, sized_lookup
from stratus.operators.means import usable
from stratus.plans.cleansing import DATE, HOUR, SITE, TEMP
from stratus.plans.star import final_dimensions
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.sources.deliveries import current_deliveries
from stratus.sources.tables import deliveries, delivery_lines, observations
from stratus.sources.text_feed import parse_lines, valid_rows


def all_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every file's latest delivery: typed rows, and the valid lines of text files."""
    current = sized_lookup(current_deliveries(deliveries(spark, root)).select("delivery_id", "feed"))
    of = lambda feed: current.where(F.col("feed") == feed).select("delivery_id")
    typed = observations(spark, root).join(of("typed"), "delivery_id", "left_semi")
    lines = delivery_lines(spark, root).join(of("text"), "delivery_id", "left_semi")
    cols = ["delivery_id", "line_no", *OBSERVATION_COLUMNS]
    return typed.select(*cols).unionByName(valid_rows(parse_lines(lines)).select(*cols))


def hourly_series(rows: DataFrame) -> DataFrame:
    """One row per site and clock hour from the site's first to its last hour with a reading.

    ``temperature`` is the mean of the hour's readings or, without any, the value on the
    straight line in time between the hours with readings around it; ``filled`` marks those.
    Hours are counted without a time zone. The window holds a site's distinct hours only,
    however many rows report under its code."""
    epoch = F.lit("1970-01-01").cast("date")
    hour_no = F.date_diff(observation_date(DATE), epoch) * 24 + F.col(HOUR)
    hourly = (
        rows.select(SITE, hour_no.alias("at"), usable(clean_reading(TEMP)).alias("reading"))
        .where("at is not null and reading is not null")
        .groupBy(SITE, "at").agg(F.count("*").alias("readings"), F.avg("reading").alias("mean"))
    )
    in_time = Window.partitionBy(SITE).orderBy("at")
    steps = F.coalesce(F.lead("at").over(in_time) - F.col("at"), F.lit(1))
    spans = hourly.select(
        "*", steps.alias("steps"), F.lead("mean").over(in_time).alias("next_mean")
    ).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    on_line = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("step") / F.col("steps")
    filled = F.col("step") > 0
    return spans.select(
        SITE,
        (epoch.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at") + F.col("step"))).alias("hour"),
        F.when(filled, 0).otherwise(F.col("readings")).cast("long").alias("readings"),
        F.round(F.when(filled, on_line).otherwise(F.col("mean")), 9).alias("temperature"),
        filled.alias("filled"),
    )


def complete_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """An unbroken hourly temperature series per site, for models that take no gaps."""
    return hourly_series(all_current_rows(spark, root))


def region_bias(rows: DataFrame) -> DataFrame:
    """Per site and month, the mean difference of its readings from their region's median.

    The median is taken over all readings of a region in the same hour, if at least two sites
    report one. Equal readings of a site and hour are counted first, so a busy hour is
    reduced before it is shuffled."""
    hour = ["Region", DATE, HOUR]
    counted = (
        rows.select(*hour, SITE, usable(clean_reading(TEMP)).alias("reading"))
        .where(F.col("Region").isNotNull() & F.col("reading").isNotNull())
        .groupBy(*hour, SITE, "reading").agg(F.count("*").alias("n"))
    )
    norms = (
        counted.groupBy(*hour)
        .agg(
            F.percentile("reading", 0.5, F.col("n")).alias("norm"),
            (F.min(SITE) < F.max(SITE)).alias("several"),
        )
        .where("several").drop("several")
    )
    exact = lambda c: F.col(c).cast("decimal(38,6)")
    difference = ((exact("reading") - exact("norm")) * F.col("n")).cast("decimal(38,6)")
    return (
        counted.join(norms, hour)
        .groupBy(SITE, F.left(DATE, F.lit(7)).alias("month"))
        .agg(F.sum("n").alias("compared"), F.sum(difference).cast("double").alias("total"))
        .select(SITE, "month", "compared", (F.col("total") / F.col("compared")).alias("bias"))
    )


def site_bias_against_region(spark: SparkSession, root: str) -> DataFrame:
    """Stations that read too warm or too cold against their region, by month."""
    return region_bias(all_current_rows(spark, root))


def attach_keys_by_dimension_name(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows with the keys that the stored dimensions hold for them; null if none."""
    rows = all_current_rows(spark, root).select("delivery_id", "line_no", SITE, "Region", "Country")
    geo, site = final_dimensions(spark, root)
    located = attach_foreign_key(rows, "geo_location", geo)
    return attach_foreign_key(located, "site", site)


# Reference statement (DuckDB dialect) of ``region_bias`` over a table ``rows``.
REGION_BIAS_SQL = """
WITH r AS (
    SELECT *, CASE WHEN isnan(ScreenTemperature) OR ScreenTemperature = -99 THEN NULL
                   ELSE ScreenTemperature END AS reading
    FROM ({rows}) WHERE Region IS NOT NULL
),
norms AS (
    SELECT Region, ObservationDate, ObservationTime, median(reading) AS norm
    FROM r WHERE reading IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT ForecastSiteCode) > 1
)
SELECT ForecastSiteCode, left(ObservationDate, 7) AS month, count(*) AS compared,
       CAST(sum(CAST(reading - norm AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS bias
FROM r JOIN norms USING (Region, ObservationDate, ObservationTime)
WHERE reading IS NOT NULL
GROUP BY ALL
"""
