"""Star schema: dimensions, the hourly fact, the daily daytime aggregate and the report.

* ``geo_dimension``: one row per (Region, Country) with a hash key of ``Region || Country``;
* ``site_dimension``: one row per site attribute set (code, cleaned name, position) with a
  hash key of the site code alone, so a moved or renamed site has two rows, one id;
* ``weather_fact``: one row per reading, natural attributes swapped for the two keys;
* ``fact_aggregate``: per batch, location, site and date, the daytime mean and a map of
  the daytime hourly readings;
* the report: the aggregate rows at the highest daytime mean, with their dimensions.

Both keys are pure functions of the natural key, so the fact needs no join with the
dimensions: no shuffle, and a site with several attribute rows can never multiply fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import (
    day_night,
    hour_label,
    natural_key,
    observation_date,
    strip_code_suffix,
    surrogate_key,
)
from stratus.operators import row_order, rows_at_extreme, sized_lookup, spread_by, with_zero_filled_mean
from stratus.plans.cleansing import (
    CURRENT_TYPED_ROWS_SQL,
    DATE,
    HOUR,
    SITE,
    TEMP,
    cleanse_core,
    cleanse_sql,
    format_cleansed,
)
from stratus.schemas import FACT_COLUMNS, PASS_THROUGH_MEASURES, REPORT_COLUMNS
from stratus.session import checkpoint_root


# Up to so many keys (about 100 bytes each) are sent to every executor.
KEYS_LOOKED_UP = 2_000_000


def location_key(region: Column | str = "Region", country: Column | str = "Country") -> Column:
    """Location surrogate key: hash of ``Region || Country``; null if either is null."""
    return surrogate_key(natural_key(region, country))


def site_key(code: Column | str = SITE) -> Column:
    """Site surrogate key: hash of the site code in decimal."""
    code = F.col(code) if isinstance(code, str) else code
    return surrogate_key(code.cast("string"))


def geo_dimension_rows(raw: DataFrame) -> DataFrame:
    """Distinct (Region, Country) pairs of raw rows, before imputation; pairs with a
    null part are left out. Text is compared exactly."""
    pairs = (
        raw.select("Region", "Country")
        .where(F.col("Region").isNotNull() & F.col("Country").isNotNull())
        .distinct()
    )
    return pairs.withColumn("location_id", location_key())


def dimension_attributes(raw: DataFrame) -> DataFrame:
    """Distinct sets of every dimension attribute of raw rows, materialised in the
    checkpoint folder. Both dimensions are derived from it, so the raw rows are read
    once for the two; it grows with sites and their versions, not with rows."""
    checkpoint_root(raw.sparkSession)
    cols = ["Region", "Country", SITE, "SiteName", "Latitude", "Longitude"]
    return raw.select(*cols).distinct().checkpoint(eager=True)


def site_dimension_rows(raw: DataFrame) -> DataFrame:
    """Distinct (code, cleaned name, latitude, longitude) sets of raw rows; nulls compare
    equal. The name is cleaned after the distinct, on far fewer rows."""
    sets = raw.select(SITE, "SiteName", "Latitude", "Longitude").distinct()
    cleaned = sets.withColumn("SiteName", strip_code_suffix("SiteName", SITE)).distinct()
    return cleaned.withColumn("site_id", site_key())


def fact_from_core(core: DataFrame, extra: Sequence[str] = (), keyed: DataFrame | None = None) -> DataFrame:
    """Fact rows from cleansed rows (steps 1-6): keys in, natural attributes out.

    Hashing takes long on every row. With ``keyed``, rows that hold every location and site of
    ``core``, each is hashed once and looked up."""
    out = format_cleansed(core)
    location, site = location_key(), site_key()
    if keyed is not None:
        checkpoint_root(keyed.sparkSession)
        natural = keyed.select("Region", "Country", SITE).distinct().checkpoint(eager=True)
        for names, key, known in ((["Region", "Country"], location, "__location"), ([SITE], site, "__site")):
            keys = natural.select(*names).distinct().withColumn(known, key).checkpoint(eager=True)
            if keys.count() <= KEYS_LOOKED_UP:
                out = out.join(F.broadcast(keys), names, "left")
            else:
                out = out.withColumn(known, key)
        location, site = F.col("__location"), F.col("__site")
    out = out.withColumn("fk_location_id", location).withColumn("fk_site_id", site)
    return out.select(*extra, *FACT_COLUMNS)


def _readings_by_hour(day: DataFrame, keys: Sequence[str], label: Column, reading: str) -> DataFrame:
    """One row per ``keys`` with its mean and its ``reading`` at each hour, by label."""
    entry = F.struct(label.alias("k"), F.col(reading).alias("v"))
    return day.groupBy(*keys).agg(
        F.max("avg_temp").alias("avg_temp"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("Temperature"),
    )


def aggregate_from_fact(fact: DataFrame, batch: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The same aggregate from stored fact rows, which hold all that it needs."""
    hour = F.substring(HOUR, 1, 2).cast("int")
    place, rows = row_order(fact, order)
    site_day = ["fk_site_id", *batch, DATE]
    day = spread_by(fact.where(day_night(hour) == "D").withColumn("__at", place), site_day, rows)
    # One sort serves both windows: the next row tells which reading of an hour is its last.
    by_hour = Window.partitionBy(*site_day).orderBy("fk_location_id", HOUR, "__at")
    following = F.lead(F.struct("fk_location_id", HOUR)).over(by_hour)
    day = day.withColumn("__last", ~following.eqNullSafe(F.struct("fk_location_id", HOUR)))
    day = with_zero_filled_mean(day, TEMP, site_day).where(
        "__last and avg_temp is not null and fk_location_id is not null"
    )
    return _readings_by_hour(day, [*site_day, "fk_location_id"], F.col(HOUR), TEMP)


def aggregate_from_core(
    core: DataFrame, batch: Sequence[str], order: Sequence[str] | Column
) -> DataFrame:
    """Daily daytime aggregate from cleansed rows (steps 1-6).

    Only daytime rows with a known location and a mean are used. One row per batch,
    location key, site and date; ``avg_temp`` is the site-day's daytime mean and
    ``Temperature`` maps each hour label present to its reading, the last row in
    ``order`` winning a repeated hour. Null readings stay in the map.

    Grouping uses the columns the cleansing already partitioned by (batch, site, date),
    so neither aggregation shuffles the rows again; keys are hashed per output row."""
    batch, order = list(batch), order if isinstance(order, Column) else F.struct(*order)
    loc_text = natural_key("Region", "Country")
    day = core.where(
        (F.col("day_night") == "D") & F.col("avg_temp").isNotNull() & loc_text.isNotNull()
    ).withColumn("__loc", loc_text)
    keys = [SITE, *batch, DATE, "__loc"]
    per_hour = day.groupBy(*keys, HOUR).agg(
        F.max_by(F.col(TEMP), order).alias("__v"), F.max("avg_temp").alias("avg_temp")
    )
    per_day = _readings_by_hour(per_hour, keys, hour_label(HOUR), "__v")
    return per_day.select(
        *batch,
        surrogate_key(F.col("__loc")).alias("fk_location_id"),
        site_key().alias("fk_site_id"),
        observation_date(DATE).alias(DATE),
        "avg_temp",
        "Temperature",
    )


def report_rows(
    aggregate: DataFrame,
    geo: DataFrame,
    site: DataFrame,
    group: Sequence[str] = (),
    largest: bool = True,
) -> DataFrame:
    """Aggregate rows at the highest (or lowest) ``avg_temp`` of their group, ties kept,
    joined to every matching geo and site dimension row; keys are dropped."""
    top = rows_at_extreme(aggregate, "avg_temp", group=group, largest=largest)
    # The dimensions are materialised (and broadcast when their checked size allows):
    # joined directly, the planner would push a null check on the computed key down to
    # the raw rows and hash every row instead of every distinct pair.
    geo, site = sized_lookup(geo), sized_lookup(site)
    joined = top.join(geo, top["fk_location_id"] == geo["location_id"], "left").join(
        site, top["fk_site_id"] == site["site_id"], "left"
    )
    return joined.select(*group, *REPORT_COLUMNS)


# --- Jobs over the delivered tables --------------------------------------------------


def _per_delivery_core(spark, root: str) -> DataFrame:
    from stratus.sources.tables import observations

    return cleanse_core(observations(spark, root), ["delivery_id"], ["line_no"])


def hourly_weather_fact(spark, root: str) -> DataFrame:
    """Fact rows of every observation, each delivery cleansed as a batch of its own."""
    return fact_from_core(_per_delivery_core(spark, root))


def daily_daytime_aggregate(spark, root: str) -> DataFrame:
    """Daily daytime aggregate, each delivery a batch of its own."""
    return aggregate_from_core(_per_delivery_core(spark, root), ["delivery_id"], ["line_no"])


def batch_rows_core(current_rows: DataFrame, impute_country: bool = True, **gather) -> DataFrame:
    """Cleansing of current rows with each ``dt`` a batch (order: delivery, line)."""
    order = ["delivery_id", "line_no"]
    return cleanse_core(current_rows, ["dt"], order, impute_country=impute_country, **gather)


def final_aggregate(spark, root: str) -> DataFrame:
    """The stored aggregate after every typed delivery has been loaded: per ``dt``, the
    aggregate of the batch's final current typed rows."""
    from stratus.sources.deliveries import current_typed_rows
    from stratus.sources.tables import deliveries, observations

    current = current_typed_rows(observations(spark, root), deliveries(spark, root))
    core = batch_rows_core(current)
    return aggregate_from_core(core, ["dt"], ["delivery_id", "line_no"])


def final_dimensions(spark, root: str) -> tuple[DataFrame, DataFrame]:
    """Geo and site dimensions after every typed delivery has been upserted: the
    distinct rows over all typed rows, superseded deliveries included."""
    from stratus.sources.tables import deliveries, observations

    typed = deliveries(spark, root).where(F.col("feed") == "typed").select("delivery_id")
    raw = observations(spark, root).join(typed, "delivery_id", "left_semi")
    attrs = dimension_attributes(raw)
    return geo_dimension_rows(attrs), site_dimension_rows(attrs)


def hottest_day_report(spark, root: str) -> DataFrame:
    """Every site-day at the overall highest daytime mean, with its hourly readings,
    region, country and site attributes."""
    geo, site = final_dimensions(spark, root)
    return report_rows(final_aggregate(spark, root), geo, site)


def hottest_day_per_month(spark, root: str) -> DataFrame:
    """Per calendar month of the reading's own date, the hottest site-days."""
    agg = final_aggregate(spark, root).withColumn("month", F.date_format(DATE, "yyyy-MM"))
    geo, site = final_dimensions(spark, root)
    return report_rows(agg, geo, site, group=["month"])


def hottest_day_per_region(spark, root: str) -> DataFrame:
    """Per region (all its countries together), the hottest site-days of the period."""
    agg = final_aggregate(spark, root)
    geo, site = final_dimensions(spark, root)
    geo, site = sized_lookup(geo), sized_lookup(site)
    with_region = agg.join(geo, agg["fk_location_id"] == geo["location_id"], "inner").select(
        *agg.columns, "Region", "Country"
    )
    top = rows_at_extreme(with_region, "avg_temp", group=["Region"])
    joined = top.join(site, top["fk_site_id"] == site["site_id"], "left")
    return joined.select(
        "Region",
        "Country",
        DATE,
        "avg_temp",
        "Temperature",
        SITE,
        "SiteName",
        "Latitude",
        "Longitude",
    )


def upsert_geo_dimension_final(spark, root: str) -> DataFrame:
    return final_dimensions(spark, root)[0]


def upsert_site_dimension_final(spark, root: str) -> DataFrame:
    return final_dimensions(spark, root)[1]


__all__ = [
    "PASS_THROUGH_MEASURES",
    "aggregate_from_core",
    "daily_daytime_aggregate",
    "fact_from_core",
    "geo_dimension_rows",
    "hottest_day_report",
    "hourly_weather_fact",
    "location_key",
    "report_rows",
    "site_dimension_rows",
    "site_key",
]


# --- Reference statements (DuckDB dialect) -------------------------------------------



def _key_sql(text: str) -> str:
    return f"CAST(CAST('0x' || md5({text}) AS UHUGEINT) AS VARCHAR)"


HOURLY_WEATHER_FACT_SQL = f"""
SELECT delivery_id, line_no,
       CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate,
       printf('%02d:00', ObservationTime) AS ObservationTime,
       WindDirection, WindSpeed, WindGust, Visibility, filled AS ScreenTemperature,
       Pressure, SignificantWeatherCode,
       {_key_sql("Region || country_filled")} AS fk_location_id,
       {_key_sql("CAST(ForecastSiteCode AS VARCHAR)")} AS fk_site_id
FROM ({cleanse_sql("observations", "delivery_id", "line_no")})
"""


def aggregate_sql(cleansed: str, batch: str, order_desc: str) -> str:
    """Reference statement of the daily daytime aggregate over cleansed rows."""
    return f"""
WITH day AS (
    SELECT *, Region || country_filled AS loc FROM ({cleansed})
    WHERE day_night = 'D' AND avg_temp IS NOT NULL
      AND Region IS NOT NULL AND country_filled IS NOT NULL
),
per_hour AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {batch}, ForecastSiteCode, ObservationDate,
                                     loc, ObservationTime ORDER BY {order_desc}) AS rn
        FROM day)
    WHERE rn = 1
)
SELECT {batch},
       {_key_sql("loc")} AS fk_location_id,
       {_key_sql("CAST(ForecastSiteCode AS VARCHAR)")} AS fk_site_id,
       CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate,
       max(avg_temp) AS avg_temp,
       map_from_entries(list({{'k': printf('%02d:00', ObservationTime), 'v': filled}}
                             ORDER BY ObservationTime)) AS Temperature
FROM per_hour
GROUP BY {batch}, loc, ForecastSiteCode, ObservationDate
"""


DAILY_DAYTIME_AGGREGATE_SQL = aggregate_sql(
    cleanse_sql("observations", "delivery_id", "line_no"), "delivery_id", "line_no DESC"
)

FINAL_AGGREGATE_SQL = aggregate_sql(
    cleanse_sql(f"({CURRENT_TYPED_ROWS_SQL})", "dt", "delivery_id, line_no"),
    "dt",
    "delivery_id DESC, line_no DESC",
)

TYPED_RAW_ROWS_SQL = """
SELECT o.* FROM observations o
WHERE o.delivery_id IN (SELECT delivery_id FROM deliveries WHERE feed = 'typed')
"""

GEO_DIMENSION_SQL = f"""
SELECT DISTINCT Region, Country, {_key_sql("Region || Country")} AS location_id
FROM ({TYPED_RAW_ROWS_SQL}) WHERE Region IS NOT NULL AND Country IS NOT NULL
"""

SITE_DIMENSION_SQL = f"""
SELECT DISTINCT ForecastSiteCode,
       left(SiteName, greatest(length(SiteName)
            - length(CAST(ForecastSiteCode AS VARCHAR)) - 3, 0)) AS SiteName,
       Latitude, Longitude,
       {_key_sql("CAST(ForecastSiteCode AS VARCHAR)")} AS site_id
FROM ({TYPED_RAW_ROWS_SQL})
"""


def report_sql(group: str | None = None) -> str:
    """Reference statement of the hottest-day report, optionally per ``group``
    (an expression over the aggregate's columns, output as ``grp``)."""
    g = group or "1"
    return f"""
WITH agg AS (SELECT *, {g} AS grp FROM ({FINAL_AGGREGATE_SQL})),
top AS (
    SELECT * FROM agg
    WHERE avg_temp = (SELECT max(avg_temp) FROM agg a2 WHERE a2.grp = agg.grp)
),
geo AS ({GEO_DIMENSION_SQL}),
site AS ({SITE_DIMENSION_SQL})
SELECT {"top.grp AS month, " if group else ""}top.ObservationDate, top.avg_temp, top.Temperature,
       geo.Region, geo.Country, site.ForecastSiteCode, site.SiteName,
       site.Latitude, site.Longitude
FROM top
LEFT JOIN geo ON geo.location_id = top.fk_location_id
LEFT JOIN site ON site.site_id = top.fk_site_id
"""


HOTTEST_DAY_REPORT_SQL = report_sql()
HOTTEST_DAY_PER_MONTH_SQL = report_sql("strftime(ObservationDate, '%Y-%m')")

HOTTEST_DAY_PER_REGION_SQL = f"""
WITH agg AS ({FINAL_AGGREGATE_SQL}),
geo AS ({GEO_DIMENSION_SQL}),
site AS ({SITE_DIMENSION_SQL}),
r AS (SELECT agg.*, geo.Region, geo.Country FROM agg JOIN geo ON geo.location_id = agg.fk_location_id),
top AS (SELECT * FROM r WHERE avg_temp = (SELECT max(avg_temp) FROM r r2 WHERE r2.Region = r.Region))
SELECT top.Region, top.Country, top.ObservationDate, top.avg_temp, top.Temperature,
       site.ForecastSiteCode, site.SiteName, site.Latitude, site.Longitude
FROM top LEFT JOIN site ON site.site_id = top.fk_site_id
"""

def stored_fact_sql(current_rows: str) -> str:
    """Reference statement of the stored fact, each ``dt`` of ``current_rows`` a batch."""
    return f"""
SELECT dt, delivery_id, line_no,
       CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate,
       printf('%02d:00', ObservationTime) AS ObservationTime,
       WindDirection, WindSpeed, WindGust, Visibility, filled AS ScreenTemperature,
       Pressure, SignificantWeatherCode,
       {_key_sql("Region || country_filled")} AS fk_location_id,
       {_key_sql("CAST(ForecastSiteCode AS VARCHAR)")} AS fk_site_id
FROM ({cleanse_sql(f"({current_rows})", "dt", "delivery_id, line_no")})
"""


STORED_FACT_SQL = stored_fact_sql(CURRENT_TYPED_ROWS_SQL)

FACT_ROWS_FOR_MARCH_SQL = f"""
SELECT * FROM ({STORED_FACT_SQL})
WHERE ObservationDate BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""
