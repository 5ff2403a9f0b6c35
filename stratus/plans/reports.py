"""Reports and audits over the delivered tables.

Most reports read the current typed rows (the latest delivery of each typed file).
Readings are ``ScreenTemperature`` with the sentinel ``-99`` and NaN treated as missing;
means use exact (fixed-point) sums. Groupings that could be dominated by one hot key
(the buoy network reports under a single site code) are all plain aggregations with
map-side partial aggregation, and distinct counts are taken over pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import (
    batch_month,
    clean_reading,
    date_month,
    event_time,
    natural_key,
    observation_date,
    plain_name,
    strip_code_suffix,
    surrogate_key,
)
from stratus.operators import exact_mean, exact_sum, rows_at_extreme
from stratus.plans.cleansing import (
    CURRENT_TYPED_ROWS_SQL,
    DATE,
    HOUR,
    SITE,
    TEMP,
    cleanse_core,
    cleanse_sql,
)
from stratus.plans.star import FINAL_AGGREGATE_SQL, batch_rows_core
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.sources.deliveries import current_typed_rows as _current_typed_rows
from stratus.sources.tables import deliveries, observations

READING = "reading"


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows of the current delivery of each typed file, with ``dt`` and
    ``file_name``."""
    return _current_typed_rows(observations(spark, root), deliveries(spark, root))


def _with_reading(df: DataFrame) -> DataFrame:
    return df.withColumn(READING, clean_reading(TEMP))


def site_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and date (all batches together): rows, distinct hours present, hours
    missing of 24, usable readings and sentinel rows."""
    rows = _with_reading(current_rows(spark, root))
    per_hour = rows.groupBy(SITE, DATE, HOUR).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(READING).alias("r"),
        F.count(F.when(F.col(TEMP) == -99, 1)).alias("s"),
    )
    out = per_hour.groupBy(SITE, DATE).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("hours_present"),
        F.sum("r").alias("readings"),
        F.sum("s").alias("sentinel_rows"),
    )
    return out.select(
        SITE,
        DATE,
        "rows",
        "hours_present",
        (F.lit(24) - F.col("hours_present")).alias("missing_hours"),
        "readings",
        "sentinel_rows",
    )


def sentinel_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: rows, missing temperatures by form (sentinel, NaN, null), how many
    interpolation filled and how many stay missing."""
    obs = observations(spark, root).withColumn("__raw_temp", F.col(TEMP))
    core = cleanse_core(obs, ["delivery_id"], ["line_no"], keep_unfilled="__unfilled", impute_country=False)
    return core.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__raw_temp") == -99, 1)).alias("sentinel_rows"),
        F.count(F.when(F.isnan("__raw_temp"), 1)).alias("nan_rows"),
        F.count(F.when(F.col("__raw_temp").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("__unfilled").isNull() & F.col(TEMP).isNotNull(), 1)).alias(
            "filled_rows"
        ),
        F.count(F.when(F.col(TEMP).isNull(), 1)).alias("still_missing"),
    )


def country_imputation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and region (a null region is its own group): rows, distinct
    countries, the mode chosen for imputation and how many blanks it filled."""
    obs = observations(spark, root)
    counts = obs.groupBy("delivery_id", "Region", "Country").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("Country").isNotNull() & F.col("Region").isNotNull()
    out = counts.groupBy("delivery_id", "Region").agg(
        F.sum("n").alias("rows"),
        F.count("Country").alias("countries"),
        F.min_by(
            F.when(known, F.col("Country")), F.when(known, F.struct(-F.col("n"), F.col("Country")))
        ).alias("mode_country"),
        F.coalesce(F.sum(F.when(F.col("Country").isNull(), F.col("n"))), F.lit(0)).alias(
            "null_rows"
        ),
    )
    imputed = F.when(F.col("mode_country").isNotNull(), F.col("null_rows")).otherwise(F.lit(0))
    return out.select(
        "delivery_id",
        "Region",
        "rows",
        "countries",
        "mode_country",
        "null_rows",
        imputed.cast("bigint").alias("imputed_rows"),
        (F.col("null_rows") - imputed).cast("bigint").alias("left_null"),
    )


def repeated_hour_readings(spark: SparkSession, root: str) -> DataFrame:
    """Site-hours reported more than once among current rows: rows, distinct readings,
    their range and the reading that wins the hourly map (latest delivery, then line)."""
    rows = _with_reading(current_rows(spark, root))
    out = rows.groupBy(SITE, DATE, HOUR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(READING).alias("distinct_readings"),
        F.min(READING).alias("min_reading"),
        F.max(READING).alias("max_reading"),
        F.max_by(READING, F.struct("delivery_id", "line_no")).alias("kept_reading"),
    )
    return out.where(F.col("rows") > 1)


def exact_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines repeated exactly within one delivery: the group's first line, its number of
    copies, and its site, date and hour."""
    obs = observations(spark, root)
    out = obs.groupBy("delivery_id", *OBSERVATION_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )
    return out.where(F.col("copies") >= 2).select(
        "delivery_id", "first_line_no", "copies", SITE, DATE, HOUR
    )


def late_rows_outside_batch_month(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and date: rows dated outside the month of their file's batch."""
    manifest = deliveries(spark, root).select("delivery_id", "dt")
    rows = observations(spark, root).join(manifest, "delivery_id", "inner")
    late = rows.where(date_month(DATE) != batch_month("dt"))
    return late.groupBy("delivery_id", "dt", DATE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(SITE).alias("sites")
    ).select("delivery_id", "dt", DATE, "rows", "sites")


def site_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each site's cleaned name and position, with validity ranges."""
    rows = current_rows(spark, root).withColumn("SiteName", strip_code_suffix("SiteName", SITE))
    rows = rows.withColumn("__t", event_time(DATE, HOUR))
    versions = rows.groupBy(SITE, "SiteName", "Latitude", "Longitude").agg(
        F.min("__t").alias("first_seen"),
        F.max("__t").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    w = Window.partitionBy(SITE).orderBy(
        "first_seen",
        F.col("SiteName").asc_nulls_first(),
        F.col("Latitude").asc_nulls_first(),
        F.col("Longitude").asc_nulls_first(),
    )
    out = versions.withColumn("valid_to", F.lead("first_seen").over(w))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def region_country_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per region, every country spelling with its share of the region's rows and
    whether it is a case or white-space variant."""
    obs = observations(spark, root).where(
        F.col("Region").isNotNull() & F.col("Country").isNotNull()
    )
    pairs = obs.groupBy("Region", "Country").agg(F.count(F.lit(1)).alias("rows"))
    normalized = plain_name("Country")
    w = Window.partitionBy("Region")
    return pairs.select(
        "Region",
        "Country",
        "rows",
        normalized.alias("normalized"),
        (F.col("Country") != normalized).alias("is_variant"),
        F.sum("rows").over(w).alias("region_rows"),
    ).withColumn("share", F.col("rows") / F.col("region_rows"))


def surrogate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Location pairs whose key text (no separator) is shared with other pairs."""
    obs = observations(spark, root).where(
        F.col("Region").isNotNull() & F.col("Country").isNotNull()
    )
    pairs = obs.select("Region", "Country").distinct()
    pairs = pairs.withColumn("key_text", natural_key("Region", "Country"))
    w = Window.partitionBy("key_text")
    return pairs.select(
        "Region",
        "Country",
        "key_text",
        surrogate_key("key_text").alias("location_id"),
        F.count(F.lit(1)).over(w).alias("pairs_sharing_key"),
    )


def arrival_order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived after files of a later batch had already arrived.

    The earliest arrival of each batch decides; these (one per batch) go to every delivery."""
    d = deliveries(spark, root)
    arrivals = d.groupBy("dt").agg(F.min("delivered_at").alias("first"))
    arrivals = arrivals.agg(F.collect_list(F.struct("dt", "first")).alias("__arrivals"))
    before = F.filter(
        "__arrivals", lambda x: (x["dt"] > F.col("dt")) & (x["first"] < F.col("delivered_at"))
    )
    out = d.crossJoin(F.broadcast(arrivals)).withColumn(
        "later_batches_before", F.size(before).cast("bigint")
    )
    return out.where(F.col("later_batches_before") > 0).select(
        "delivery_id", "file_name", "dt", "feed", "delivered_at", "later_batches_before"
    )


def daily_site_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Per site and date with a reading: count, lowest, highest, range and the first
    hour at the highest reading (no interpolation)."""
    rows = _with_reading(current_rows(spark, root)).where(F.col(READING).isNotNull())
    out = rows.groupBy(SITE, DATE).agg(
        F.count(READING).alias("readings"),
        F.min(READING).alias("min_temp"),
        F.max(READING).alias("max_temp"),
        F.min_by(HOUR, F.struct(-F.col(READING), F.col(HOUR))).alias("hour_of_max"),
    )
    return out.select(
        SITE,
        DATE,
        "readings",
        "min_temp",
        "max_temp",
        (F.col("max_temp") - F.col("min_temp")).alias("temp_range"),
        "hour_of_max",
    )


def monthly_region_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region and month: rows, readings, sites, exact mean, lowest and highest."""
    rows = _with_reading(current_rows(spark, root)).where(F.col("Region").isNotNull())
    rows = rows.withColumn("month", date_month(DATE))
    per_site = rows.groupBy("Region", "month", SITE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(READING).alias("r"),
        exact_sum(READING).alias("s"),
        F.min(READING).alias("lo"),
        F.max(READING).alias("hi"),
    )
    out = per_site.groupBy("Region", "month").agg(
        F.sum("n").alias("rows"),
        F.sum("r").alias("readings"),
        F.count(F.lit(1)).alias("sites"),
        F.sum(F.col("s").cast("decimal(28,3)")).cast("double").alias("__s"),
        F.min("lo").alias("min_temp"),
        F.max("hi").alias("max_temp"),
    )
    return out.select(
        "Region",
        "month",
        "rows",
        "readings",
        "sites",
        F.when(F.col("readings") > 0, F.col("__s") / F.col("readings")).alias("mean_temp"),
        "min_temp",
        "max_temp",
    )


def wind_gust_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region and month of the reading's date, from current typed rows: rows, rows
    reporting a gust, their share, the highest gust and the sites reporting one.

    Rows are first reduced per (region, month, site), so the final grouping sees one
    row per site and a hot region never lands whole in one task."""
    rows = current_rows(spark, root).where(F.col("Region").isNotNull())
    rows = rows.withColumn("month", date_month(DATE))
    per_site = rows.groupBy("Region", "month", SITE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("WindGust").alias("g"),
        F.max("WindGust").alias("hi"),
    )
    out = per_site.groupBy("Region", "month").agg(
        F.sum("n").alias("rows"),
        F.sum("g").alias("gust_rows"),
        F.max("hi").alias("max_gust"),
        F.count(F.when(F.col("g") > 0, F.lit(1))).alias("gust_sites"),
    )
    return out.select(
        "Region",
        "month",
        "rows",
        "gust_rows",
        (F.col("gust_rows") / F.col("rows")).alias("gust_share"),
        "max_gust",
        "gust_sites",
    )


def site_day_completeness_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month of the reading's date, from current typed rows: the site-days
    with any row, those with every hour 0-23 present, and their share, so stations whose
    record degrades over time stand out.

    Hours are reduced to distinct (site, date, hour) first; a day is then one row per
    site, so no step gathers a whole station into one task."""
    rows = current_rows(spark, root).where(F.col(SITE).isNotNull() & F.col(DATE).isNotNull())
    hours = rows.select(SITE, DATE, HOUR).distinct()
    in_day = F.when(F.col(HOUR).between(0, 23), F.lit(1))
    days = hours.groupBy(SITE, DATE).agg(F.count(in_day).alias("hours"))
    days = days.withColumn("month", date_month(DATE))
    out = days.groupBy(SITE, "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("hours") == 24, F.lit(1))).alias("complete_days"),
    )
    return out.select(
        SITE,
        "month",
        "days",
        "complete_days",
        (F.col("complete_days") / F.col("days")).alias("complete_share"),
    )


def fact_rows_without_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and region, the fact rows left without a location key and why: a null
    region, or a region whose country is never known in the batch."""
    rows = current_rows(spark, root)
    out = rows.groupBy("dt", "Region").agg(
        F.count(F.lit(1)).alias("rows"), F.count("Country").alias("__known")
    )
    missing = F.when(F.col("Region").isNull() | (F.col("__known") == 0), F.col("rows")).otherwise(
        F.lit(0)
    )
    out = out.withColumn("missing_rows", missing).where(F.col("missing_rows") > 0)
    reason = F.when(F.col("Region").isNull(), F.lit("null_region")).otherwise(F.lit("no_country"))
    return out.select("dt", "Region", "rows", "missing_rows", reason.alias("reason"))


def _batch_core(spark: SparkSession, root: str, impute_country: bool = True) -> DataFrame:
    return batch_rows_core(current_rows(spark, root).drop("file_name"), impute_country)


def day_night_means(core: DataFrame) -> DataFrame:
    """Per batch, site, date and day/night group: rows, readings and zero-filled mean."""
    return core.groupBy("dt", SITE, DATE, "day_night").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("count_temp").alias("count_temp"),
        F.max("avg_temp").alias("avg_temp"),
    )


def day_night_means_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled day and night means per batch, site and date, with counts."""
    out = day_night_means(_batch_core(spark, root, impute_country=False))
    return out.select(
        "dt",
        SITE,
        observation_date(DATE).alias(DATE),
        "day_night",
        "row_count",
        "count_temp",
        "avg_temp",
    )


def day_night_contrast_per_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Daytime minus night-time mean per batch, site and date having both."""
    means = day_night_means(_batch_core(spark, root, impute_country=False))
    out = means.groupBy("dt", SITE, DATE).agg(
        F.max(F.when(F.col("day_night") == "D", F.col("avg_temp"))).alias("day_avg"),
        F.max(F.when(F.col("day_night") == "N", F.col("avg_temp"))).alias("night_avg"),
    )
    out = out.where(F.col("day_avg").isNotNull() & F.col("night_avg").isNotNull())
    return out.select(
        "dt",
        SITE,
        observation_date(DATE).alias(DATE),
        "day_avg",
        "night_avg",
        (F.col("day_avg") - F.col("night_avg")).alias("contrast"),
    )


def coldest_night_per_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Per region and month, the site-nights with the lowest night-time mean."""
    core = _batch_core(spark, root)
    nights = core.where(
        (F.col("day_night") == "N") & F.col("Region").isNotNull() & F.col("avg_temp").isNotNull()
    )
    cands = nights.groupBy("Region", "dt", SITE, DATE).agg(
        F.max("avg_temp").alias("avg_temp"), F.max("count_temp").alias("count_temp")
    )
    cands = cands.withColumn("month", date_month(DATE))
    top = rows_at_extreme(cands, "avg_temp", group=["Region", "month"], largest=False)
    return top.select(
        "Region",
        "month",
        "dt",
        SITE,
        observation_date(DATE).alias(DATE),
        "avg_temp",
        "count_temp",
    )


def sites_reporting_per_region_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct sites reporting per region and date."""
    rows = current_rows(spark, root).where(F.col("Region").isNotNull())
    per_site = rows.groupBy("Region", DATE, SITE).agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("Region", DATE).agg(
        F.count(F.lit(1)).alias("sites"), F.sum("n").alias("rows")
    )


def approx_sites_per_region_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sites per region and date (HyperLogLog++ sketches merged
    across partitions), with the exact row count."""
    rows = current_rows(spark, root).where(F.col("Region").isNotNull())
    out = rows.groupBy("Region", DATE).agg(
        F.approx_count_distinct(SITE, rsd=0.01).alias("sites_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        "Region", DATE, F.greatest(F.col("sites_estimate"), F.lit(1)).alias("sites_estimate"), "rows"
    )


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile readings per region and month."""
    rows = _with_reading(current_rows(spark, root)).where(
        F.col("Region").isNotNull() & F.col(READING).isNotNull()
    )
    rows = rows.withColumn("month", date_month(DATE))
    out = rows.groupBy("Region", "month").agg(
        F.count(READING).alias("readings"),
        F.percentile_approx(READING, [0.1, 0.5, 0.9], 10000).alias("__q"),
    )
    return out.select(
        "Region",
        "month",
        "readings",
        F.col("__q")[0].alias("p10"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p90"),
    )


def site_activity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per site: first and last date, active days, rows, raw names and positions used.

    Rows are first reduced to one per site, date, name and position, so the distinct
    counts run over that small table."""
    rows = current_rows(spark, root)
    pre = rows.groupBy(SITE, DATE, "SiteName", "Latitude", "Longitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = pre.groupBy(SITE).agg(
        F.min(DATE).alias("__first"),
        F.max(DATE).alias("__last"),
        F.count_distinct(DATE).alias("active_days"),
        F.sum("n").alias("rows"),
        F.count_distinct("SiteName").alias("names"),
        F.count_distinct(F.struct("Latitude", "Longitude")).alias("positions"),
    )
    return out.select(
        SITE,
        observation_date("__first").alias("first_date"),
        observation_date("__last").alias("last_date"),
        "active_days",
        "rows",
        "names",
        "positions",
    )


def diurnal_profile_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per region and hour of day over the whole period."""
    rows = _with_reading(current_rows(spark, root)).where(F.col("Region").isNotNull())
    return rows.groupBy("Region", HOUR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(READING).alias("readings"),
        exact_mean(READING).alias("mean_temp"),
    )


def site_days_split_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """Site-days whose daily aggregate is split over two or more batches (late rows
    that arrived in the next month's file)."""
    from stratus.plans.star import final_aggregate

    agg = final_aggregate(spark, root)
    out = agg.groupBy("fk_site_id", DATE).agg(
        F.count_distinct("dt").alias("batches"),
        F.count(F.lit(1)).alias("rows"),
        F.min("avg_temp").alias("min_avg_temp"),
        F.max("avg_temp").alias("max_avg_temp"),
    )
    return out.where(F.col("batches") > 1)


# --- Reference statements (DuckDB dialect) -------------------------------------------


_CTR = f"({CURRENT_TYPED_ROWS_SQL})"
_READING = "CASE WHEN isnan(ScreenTemperature) OR ScreenTemperature = -99 THEN NULL ELSE ScreenTemperature END"
_EXACT_MEAN = "CAST(sum(CAST(reading AS DECIMAL(18, 3))) AS DOUBLE) / count(reading)"
_BATCH_CORE = cleanse_sql(_CTR, "dt", "delivery_id, line_no")

SITE_DAY_COVERAGE_SQL = f"""
SELECT ForecastSiteCode, ObservationDate, count(*) AS rows,
       count(DISTINCT ObservationTime) AS hours_present,
       24 - count(DISTINCT ObservationTime) AS missing_hours,
       count({_READING}) AS readings,
       count(*) FILTER (WHERE ScreenTemperature = -99) AS sentinel_rows
FROM {_CTR} GROUP BY ForecastSiteCode, ObservationDate
"""

SENTINEL_GAP_AUDIT_SQL = f"""
SELECT delivery_id, count(*) AS rows,
       count(*) FILTER (WHERE ScreenTemperature = -99) AS sentinel_rows,
       count(*) FILTER (WHERE isnan(ScreenTemperature)) AS nan_rows,
       count(*) FILTER (WHERE ScreenTemperature IS NULL) AS null_rows,
       count(*) FILTER (WHERE reading IS NULL AND filled IS NOT NULL) AS filled_rows,
       count(*) FILTER (WHERE filled IS NULL) AS still_missing
FROM ({cleanse_sql("observations", "delivery_id", "line_no")})
GROUP BY delivery_id
"""

COUNTRY_IMPUTATION_AUDIT_SQL = """
WITH counts AS (
    SELECT delivery_id, Region, Country, count(*) AS n FROM observations
    GROUP BY delivery_id, Region, Country
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, Region
                                 ORDER BY (Country IS NULL), n DESC, Country) AS rn
    FROM counts
),
g AS (
    SELECT delivery_id, Region, sum(n) AS rows, count(Country) AS countries,
           max(CASE WHEN rn = 1 AND Country IS NOT NULL AND Region IS NOT NULL THEN Country END) AS mode_country,
           coalesce(sum(n) FILTER (WHERE Country IS NULL), 0) AS null_rows
    FROM ranked GROUP BY delivery_id, Region
)
SELECT delivery_id, Region, rows, countries, mode_country, null_rows,
       CASE WHEN mode_country IS NOT NULL THEN null_rows ELSE 0 END AS imputed_rows,
       null_rows - CASE WHEN mode_country IS NOT NULL THEN null_rows ELSE 0 END AS left_null
FROM g
"""

REPEATED_HOUR_READINGS_SQL = f"""
SELECT ForecastSiteCode, ObservationDate, ObservationTime, count(*) AS rows,
       count(DISTINCT reading) AS distinct_readings,
       min(reading) AS min_reading, max(reading) AS max_reading,
       max(reading) FILTER (WHERE rn = 1) AS kept_reading
FROM (SELECT *, {_READING} AS reading,
             row_number() OVER (PARTITION BY ForecastSiteCode, ObservationDate, ObservationTime
                                ORDER BY delivery_id DESC, line_no DESC) AS rn
      FROM {_CTR})
GROUP BY ForecastSiteCode, ObservationDate, ObservationTime
HAVING count(*) > 1
"""

EXACT_REPEATED_LINES_SQL = """
SELECT delivery_id, min(line_no) AS first_line_no, count(*) AS copies,
       ForecastSiteCode, ObservationDate, ObservationTime
FROM observations
GROUP BY delivery_id, ForecastSiteCode, ObservationTime, ObservationDate, WindDirection,
         WindSpeed, WindGust, Visibility, ScreenTemperature, Pressure, SignificantWeatherCode,
         SiteName, Latitude, Longitude, Region, Country
HAVING count(*) >= 2
"""

LATE_ROWS_OUTSIDE_BATCH_MONTH_SQL = """
SELECT o.delivery_id, d.dt, o.ObservationDate, count(*) AS rows,
       count(DISTINCT o.ForecastSiteCode) AS sites
FROM observations o JOIN deliveries d ON o.delivery_id = d.delivery_id
WHERE left(o.ObservationDate, 7) <> substr(d.dt, 1, 4) || '-' || substr(d.dt, 5, 2)
GROUP BY o.delivery_id, d.dt, o.ObservationDate
"""

SURROGATE_KEY_COLLISIONS_SQL = """
WITH pairs AS (
    SELECT DISTINCT Region, Country FROM observations
    WHERE Region IS NOT NULL AND Country IS NOT NULL
)
SELECT Region, Country, Region || Country AS key_text,
       CAST(CAST('0x' || md5(Region || Country) AS UHUGEINT) AS VARCHAR) AS location_id,
       count(*) OVER (PARTITION BY Region || Country) AS pairs_sharing_key
FROM pairs
"""

ARRIVAL_ORDER_ANOMALIES_SQL = """
SELECT a.delivery_id, a.file_name, a.dt, a.feed, a.delivered_at,
       count(DISTINCT b.dt) AS later_batches_before
FROM deliveries a JOIN deliveries b ON b.dt > a.dt AND b.delivered_at < a.delivered_at
GROUP BY a.delivery_id, a.file_name, a.dt, a.feed, a.delivered_at
"""

DAILY_SITE_TEMPERATURE_RANGE_SQL = f"""
SELECT ForecastSiteCode, ObservationDate, count(reading) AS readings,
       min(reading) AS min_temp, max(reading) AS max_temp,
       max(reading) - min(reading) AS temp_range,
       min(ObservationTime) FILTER (WHERE reading = mx) AS hour_of_max
FROM (SELECT *, max(reading) OVER (PARTITION BY ForecastSiteCode, ObservationDate) AS mx
      FROM (SELECT *, {_READING} AS reading FROM {_CTR}) WHERE reading IS NOT NULL)
GROUP BY ForecastSiteCode, ObservationDate
"""

MONTHLY_REGION_TEMPERATURE_SUMMARY_SQL = f"""
SELECT Region, left(ObservationDate, 7) AS month, count(*) AS rows,
       count(reading) AS readings, count(DISTINCT ForecastSiteCode) AS sites,
       CASE WHEN count(reading) > 0 THEN {_EXACT_MEAN} END AS mean_temp,
       min(reading) AS min_temp, max(reading) AS max_temp
FROM (SELECT *, {_READING} AS reading FROM {_CTR}) WHERE Region IS NOT NULL
GROUP BY Region, left(ObservationDate, 7)
"""

WIND_GUST_SUMMARY_SQL = f"""
SELECT Region, left(ObservationDate, 7) AS month, count(*) AS rows,
       count(WindGust) AS gust_rows, count(WindGust) / count(*) AS gust_share,
       max(WindGust) AS max_gust,
       count(DISTINCT CASE WHEN WindGust IS NOT NULL THEN ForecastSiteCode END) AS gust_sites
FROM {_CTR} WHERE Region IS NOT NULL
GROUP BY Region, left(ObservationDate, 7)
"""

SITE_DAY_COMPLETENESS_TREND_SQL = f"""
SELECT ForecastSiteCode, left(ObservationDate, 7) AS month, count(*) AS days,
       count(*) FILTER (WHERE hours = 24) AS complete_days,
       count(*) FILTER (WHERE hours = 24) / count(*) AS complete_share
FROM (
    SELECT ForecastSiteCode, ObservationDate,
           count(DISTINCT CASE WHEN ObservationTime BETWEEN 0 AND 23 THEN ObservationTime END) AS hours
    FROM {_CTR}
    WHERE ForecastSiteCode IS NOT NULL AND ObservationDate IS NOT NULL
    GROUP BY ForecastSiteCode, ObservationDate
)
GROUP BY ForecastSiteCode, left(ObservationDate, 7)
"""

FACT_ROWS_WITHOUT_KEYS_SQL = f"""
SELECT dt, Region, count(*) AS rows,
       CASE WHEN Region IS NULL OR count(Country) = 0 THEN count(*) ELSE 0 END AS missing_rows,
       CASE WHEN Region IS NULL THEN 'null_region' ELSE 'no_country' END AS reason
FROM {_CTR} GROUP BY dt, Region
HAVING Region IS NULL OR count(Country) = 0
"""

DAY_NIGHT_MEANS_BY_SITE_SQL = f"""
SELECT dt, ForecastSiteCode, CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate,
       day_night, count(*) AS row_count, max(count_temp) AS count_temp,
       max(avg_temp) AS avg_temp
FROM ({_BATCH_CORE})
GROUP BY dt, ForecastSiteCode, ObservationDate, day_night
"""

DAY_NIGHT_CONTRAST_PER_SITE_DAY_SQL = f"""
SELECT dt, ForecastSiteCode, ObservationDate, day_avg, night_avg, day_avg - night_avg AS contrast
FROM (
    SELECT dt, ForecastSiteCode, ObservationDate,
           max(avg_temp) FILTER (WHERE day_night = 'D') AS day_avg,
           max(avg_temp) FILTER (WHERE day_night = 'N') AS night_avg
    FROM ({DAY_NIGHT_MEANS_BY_SITE_SQL}) GROUP BY dt, ForecastSiteCode, ObservationDate
) WHERE day_avg IS NOT NULL AND night_avg IS NOT NULL
"""

COLDEST_NIGHT_PER_REGION_MONTH_SQL = f"""
WITH c AS (
    SELECT DISTINCT Region, left(ObservationDate, 7) AS month, dt, ForecastSiteCode,
           CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate, avg_temp, count_temp
    FROM ({_BATCH_CORE})
    WHERE day_night = 'N' AND Region IS NOT NULL AND avg_temp IS NOT NULL
)
SELECT * FROM c
WHERE avg_temp = (SELECT min(avg_temp) FROM c c2 WHERE c2.Region = c.Region AND c2.month = c.month)
"""

SITES_REPORTING_PER_REGION_DAY_SQL = f"""
SELECT Region, ObservationDate, count(DISTINCT ForecastSiteCode) AS sites, count(*) AS rows
FROM {_CTR} WHERE Region IS NOT NULL GROUP BY Region, ObservationDate
"""

SITE_ACTIVITY_PERIODS_SQL = f"""
SELECT ForecastSiteCode,
       CAST(left(min(ObservationDate), 10) AS DATE) AS first_date,
       CAST(left(max(ObservationDate), 10) AS DATE) AS last_date,
       count(DISTINCT ObservationDate) AS active_days, count(*) AS rows,
       count(DISTINCT SiteName) AS names,
       count(DISTINCT {{'a': Latitude, 'b': Longitude}}) AS positions
FROM {_CTR} GROUP BY ForecastSiteCode
"""

DIURNAL_PROFILE_PER_REGION_SQL = f"""
SELECT Region, ObservationTime, count(*) AS rows, count(reading) AS readings,
       CASE WHEN count(reading) > 0 THEN {_EXACT_MEAN} END AS mean_temp
FROM (SELECT *, {_READING} AS reading FROM {_CTR}) WHERE Region IS NOT NULL
GROUP BY Region, ObservationTime
"""

SITE_DAYS_SPLIT_ACROSS_BATCHES_SQL = f"""
SELECT fk_site_id, ObservationDate, count(DISTINCT dt) AS batches, count(*) AS rows,
       min(avg_temp) AS min_avg_temp, max(avg_temp) AS max_avg_temp
FROM ({FINAL_AGGREGATE_SQL}) GROUP BY fk_site_id, ObservationDate
HAVING count(DISTINCT dt) > 1
"""
