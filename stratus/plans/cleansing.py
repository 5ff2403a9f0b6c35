"""Cleansing of hourly readings, one batch at a time.

A batch is named by one or more columns (``delivery_id`` when every delivery stands
alone, ``dt`` when a month is loaded from all its current files). All batches in the
input are cleansed together in one plan; every window, mode and mean is scoped by the
batch columns, so batches never mix. The steps, in order:

1. temperature ``-99`` or NaN becomes null;
2. the site name loses its `` (code)`` suffix;
3. an isolated missing reading becomes the mean of its neighbours in the site's series;
4. ``day_night`` is ``D`` for hours 8-16, else ``N``;
5. ``avg_temp``/``count_temp``: zero-filled mean and reading count per site, date and
   day/night;
6. a null country with a known region becomes the region's most frequent country;
7. the date becomes a ``date`` and the hour an ``HH:00`` label.

The rows are shuffled once, by batch, site and date: interpolation works per site-day
(neighbours across midnight come from a summary with one row per site-day), and the
day/night means reuse that partitioning, so a station with a large share of all rows never
lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import clean_reading, day_night, strict_hour_label, observation_date, strip_code_suffix
from stratus.operators import fill_isolated_gaps, impute_group_mode, with_zero_filled_mean

TEMP = "ScreenTemperature"
SITE = "ForecastSiteCode"
DATE = "ObservationDate"
HOUR = "ObservationTime"


def cleanse_core(
    rows: DataFrame,
    batch: Sequence[str],
    order: Sequence[str],
    cross_site: bool = False,
    keep_unfilled: str | None = None,
    keep_mode: str | None = None,
    keep_rows: str | None = None,
    impute_country: bool = True,
    gather_by: Sequence[str] | None = None,
    parts: int = 1,
) -> DataFrame:
    """Steps 1-6 of the cleansing; the date stays text and the hour an integer.

    ``order`` breaks ties within an hour (``line_no``, or ``delivery_id, line_no``).
    ``cross_site`` takes neighbours along the whole batch ordered by site, date and hour,
    so a gap at a site's edge borrows from the adjacent site. ``keep_unfilled`` keeps
    the reading after step 1, ``keep_mode`` the region's mode country and ``keep_rows``
    the row count of the day/night group. Without ``impute_country`` step 6 is left out.
    ``gather_by`` and ``parts`` say which rows share a task (see ``fill_isolated_gaps``)."""
    batch = list(batch)
    order = list(order)
    df = rows.withColumn(TEMP, clean_reading(TEMP)).withColumn(
        "SiteName", strip_code_suffix("SiteName", SITE)
    )
    if keep_unfilled:
        df = df.withColumn(keep_unfilled, F.col(TEMP))
    if cross_site:
        within, levels = batch, [[SITE], [DATE]]
    else:
        # Sorts compare the first column fastest, and sites differ most.
        within, levels = [SITE] + batch, [[DATE]]
    df = fill_isolated_gaps(df, TEMP, within, levels, [HOUR] + order, gather_by=gather_by, parts=parts)
    df = df.withColumn("day_night", day_night(HOUR))
    df = with_zero_filled_mean(df, TEMP, [SITE, *batch, DATE, "day_night"])
    if keep_rows:
        w = Window.partitionBy(SITE, *batch, DATE, "day_night")
        df = df.withColumn(keep_rows, F.count(F.lit(1)).over(w))
    if impute_country:
        df = impute_group_mode(df, "Country", batch + ["Region"], mode_col=keep_mode, counted=rows)
    return df


def format_cleansed(core: DataFrame) -> DataFrame:
    """Step 7: the date as a ``date``, the hour as an ``HH:00`` label; an hour outside 0-23
    fails the job."""
    return core.withColumn(DATE, observation_date(DATE)).withColumn(HOUR, strict_hour_label(HOUR))


def cleanse(
    rows: DataFrame,
    batch: Sequence[str] = ("delivery_id",),
    order: Sequence[str] = ("line_no",),
    cross_site: bool = False,
) -> DataFrame:
    """All seven cleansing steps; one output row per input row, columns kept in place,
    then ``day_night``, ``avg_temp`` and ``count_temp``."""
    core = cleanse_core(rows, batch, order, cross_site=cross_site)
    out = format_cleansed(core)
    return out.select(*rows.columns, "day_night", "avg_temp", "count_temp")


def cleanse_observations(spark, root: str) -> DataFrame:
    """Cleansed observation rows, each delivery a batch of its own."""
    from stratus.sources.tables import observations

    return cleanse(observations(spark, root), batch=["delivery_id"], order=["line_no"])


# --- Reference statements (DuckDB dialect) -------------------------------------------

def current_typed_rows_sql(deliveries: str = "deliveries") -> str:
    """Reference statement of the current typed rows by a manifest (a relation or subquery)."""
    return f"""
SELECT o.delivery_id, o.line_no, d.dt, d.file_name,
       o.ForecastSiteCode, o.ObservationTime, o.ObservationDate, o.WindDirection, o.WindSpeed,
       o.WindGust, o.Visibility, o.ScreenTemperature, o.Pressure, o.SignificantWeatherCode,
       o.SiteName, o.Latitude, o.Longitude, o.Region, o.Country
FROM observations o
JOIN (
    SELECT delivery_id, dt, file_name FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name
                                     ORDER BY delivered_at DESC, delivery_id DESC) AS rn
        FROM {deliveries} WHERE feed = 'typed')
    WHERE rn = 1
) d ON o.delivery_id = d.delivery_id
"""


CURRENT_TYPED_ROWS_SQL = current_typed_rows_sql()


def cleanse_sql(source: str, batch: str, order: str) -> str:
    """Reference statement of steps 1-6 over ``source`` (a relation or subquery), with
    ``batch`` the batch column and ``order`` the tie-break within an hour. Adds
    ``reading`` (after step 1), ``filled``, ``clean_name``, ``country_filled``,
    ``mode_country``, ``day_night``, ``avg_temp``, ``count_temp`` and ``n_rows``."""
    return f"""
WITH s1 AS (
    SELECT *,
           CASE WHEN isnan(ScreenTemperature) OR ScreenTemperature = -99 THEN NULL
                ELSE ScreenTemperature END AS reading,
           left(SiteName, greatest(length(SiteName)
                - length(CAST(ForecastSiteCode AS VARCHAR)) - 3, 0)) AS clean_name
    FROM {source}
),
counts AS (
    SELECT {batch} AS b, Region AS r, Country AS c, count(*) AS n
    FROM s1 WHERE Region IS NOT NULL AND Country IS NOT NULL
    GROUP BY {batch}, Region, Country
),
modes AS (
    SELECT b, r, c AS mode_country
    FROM (SELECT *, row_number() OVER (PARTITION BY b, r ORDER BY n DESC, c) AS rn FROM counts)
    WHERE rn = 1
),
s3 AS (
    SELECT s1.*, m.mode_country, coalesce(s1.Country, m.mode_country) AS country_filled
    FROM s1 LEFT JOIN modes m ON s1.{batch} = m.b AND s1.Region = m.r
),
s4 AS (
    SELECT *, coalesce(reading, (lag(reading) OVER w + lead(reading) OVER w) / 2) AS filled
    FROM s3
    WINDOW w AS (PARTITION BY {batch}, ForecastSiteCode
                 ORDER BY ObservationDate, ObservationTime, {order})
),
s5 AS (
    SELECT *, CASE WHEN ObservationTime BETWEEN 8 AND 16 THEN 'D' ELSE 'N' END AS day_night
    FROM s4
),
s6 AS (
    SELECT *,
           count(filled) OVER g AS count_temp,
           sum(CAST(filled AS DECIMAL(18, 3))) OVER g AS total,
           count(*) OVER g AS n_rows
    FROM s5
    WINDOW g AS (PARTITION BY {batch}, ForecastSiteCode, ObservationDate, day_night)
)
SELECT *, CASE WHEN count_temp > 0 THEN CAST(total AS DOUBLE) / n_rows END AS avg_temp
FROM s6
"""


CLEANSE_OBSERVATIONS_SQL = f"""
SELECT delivery_id, line_no, ForecastSiteCode,
       printf('%02d:00', ObservationTime) AS ObservationTime,
       CAST(left(ObservationDate, 10) AS DATE) AS ObservationDate,
       WindDirection, WindSpeed, WindGust, Visibility,
       filled AS ScreenTemperature,
       Pressure, SignificantWeatherCode,
       clean_name AS SiteName, Latitude, Longitude, Region,
       country_filled AS Country,
       day_night, avg_temp, count_temp
FROM ({cleanse_sql("observations", "delivery_id", "line_no")})
"""
