"""Delivery audits, and a month-based merge kept to compare load strategies with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import batch_month, clean_reading, strict_hour_label
from stratus.operators import sized_lookup, with_neighbours
from stratus.plans.cleansing import (
    CURRENT_TYPED_ROWS_SQL,
    DATE,
    HOUR,
    SITE,
    TEMP,
    cleanse_core,
    cleanse_sql,
)
from stratus.plans.star import aggregate_from_core, aggregate_sql
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_HEADER
from stratus.sources.deliveries import ARRIVAL_ORDER
from stratus.sources.tables import deliveries, delivery_lines, observations
from stratus.sources.text_feed import clean_line, parse_lines, parsed_lines, rejected_lines, valid_rows

IDENTITY = [SITE, "SiteName", DATE, HOUR]


def typed_delivery_steps(manifest: DataFrame) -> DataFrame:
    """Typed deliveries with their position in arrival order (``step`` from 1).

    The manifest has one row per delivered file, so a single ordered window over it is
    small; the observation rows are never ordered globally."""
    typed = manifest.where(F.col("feed") == "typed")
    w = Window.orderBy(*ARRIVAL_ORDER)
    return typed.withColumn("step", F.row_number().over(w).cast("bigint"))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Readings added, removed or changed by each re-delivery of a typed file, compared
    with the file's previous delivery."""
    manifest = deliveries(spark, root).where(F.col("feed") == "typed")
    w = Window.partitionBy("file_name").orderBy(*ARRIVAL_ORDER)
    pairs = manifest.select(
        "file_name", "delivery_id", F.lag("delivery_id").over(w).alias("previous_delivery_id")
    ).where(F.col("previous_delivery_id").isNotNull())
    compared = pairs.select(F.explode(F.array("delivery_id", "previous_delivery_id")).alias("delivery_id"))
    rows = observations(spark, root).join(sized_lookup(compared.distinct()), "delivery_id", "left_semi")
    per_identity = rows.groupBy("delivery_id", *IDENTITY).agg(
        F.max_by(TEMP, F.col("line_no")).alias("t")
    )
    new = per_identity.join(pairs, "delivery_id", "inner").select(
        "file_name", "delivery_id", "previous_delivery_id", *IDENTITY, F.col("t").alias("new_t")
    )
    old = per_identity.join(
        pairs.withColumnRenamed("delivery_id", "__d").withColumnRenamed(
            "previous_delivery_id", "delivery_id"
        ),
        "delivery_id",
        "inner",
    ).select(
        F.col("file_name").alias("o_file"),
        F.col("__d").alias("o_d"),
        F.col("delivery_id").alias("o_p"),
        *[F.col(c).alias(f"o_{c}") for c in IDENTITY],
        F.col("t").alias("old_t"),
    )
    cond = [new["delivery_id"] == old["o_d"]] + [
        new[c].eqNullSafe(old[f"o_{c}"]) for c in IDENTITY
    ]
    both = new.join(old, cond, "full_outer")
    change = (
        F.when(F.col("o_d").isNull(), F.lit("added"))
        .when(F.col("delivery_id").isNull(), F.lit("removed"))
        .when(~F.col("new_t").eqNullSafe(F.col("old_t")), F.lit("changed"))
    )
    out = both.select(
        F.coalesce("file_name", "o_file").alias("file_name"),
        F.coalesce("delivery_id", "o_d").alias("delivery_id"),
        F.coalesce("previous_delivery_id", "o_p").alias("previous_delivery_id"),
        *[F.coalesce(c, f"o_{c}").alias(c) for c in IDENTITY],
        change.alias("change"),
        F.col("old_t").alias("old_temperature"),
        F.col("new_t").alias("new_temperature"),
    )
    return out.where(F.col("change").isNotNull())


def replace_month_by_date(spark: SparkSession, root: str) -> DataFrame:
    """A month-based merge of each typed delivery's own aggregate: stored rows of the
    same file dated in the delivery's batch month are dropped, then all of the
    delivery's rows are appended. Rows dated outside the month therefore pile up on
    every re-delivery, which is why the loader replaces whole batches instead.

    The end state is computed in one pass: a row added by a delivery survives unless a
    later delivery of the same file has the row's month as its batch month."""
    manifest = typed_delivery_steps(deliveries(spark, root))
    core = cleanse_core(observations(spark, root), ["delivery_id"], ["line_no"])
    agg = aggregate_from_core(core, ["delivery_id"], ["line_no"])
    steps = manifest.select("delivery_id", "file_name", "step")
    rows = agg.join(steps, "delivery_id", "inner").withColumn(
        "__month", F.date_format(DATE, "yyyy-MM")
    )
    last_clear = manifest.groupBy("file_name", batch_month("dt").alias("__month")).agg(
        F.max("step").alias("__last_clear")
    )
    kept = rows.join(last_clear, ["file_name", "__month"], "left").where(
        F.col("__last_clear").isNull() | (F.col("__last_clear") <= F.col("step"))
    )
    return kept.select(
        "file_name", "delivery_id", "fk_location_id", "fk_site_id", DATE, "avg_temp", "Temperature"
    )


def validate_delivery_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery against the manifest: declared against actual data rows, repeated
    lines and rejected lines, with a status."""
    manifest = deliveries(spark, root)
    obs = observations(spark, root)
    typed_counts = obs.groupBy("delivery_id", *OBSERVATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    ).groupBy("delivery_id").agg(
        F.sum("n").alias("actual_rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines")
    )
    lines = delivery_lines(spark, root)
    text_actual = lines.where(F.col("line_no") != 1).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("actual_rows")
    )
    no_cr = F.regexp_replace(F.col("line"), "\r$", "")
    data_lines = lines.where(
        (F.col("line_no") != 1)
        & (clean_line(F.col("line")) != F.lit(""))
        & (clean_line(F.col("line")) != F.lit(OBSERVATION_HEADER))
    ).select("delivery_id", no_cr.alias("__text"))
    text_repeats = (
        data_lines.groupBy("delivery_id", "__text")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("delivery_id")
        .agg((F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"))
    )
    rejected = rejected_lines(parse_lines(lines)).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rejected_lines")
    )
    text = text_actual.join(text_repeats, "delivery_id", "full_outer").join(
        rejected, "delivery_id", "full_outer"
    )
    is_typed = F.col("feed") == "typed"
    out = (
        manifest.join(typed_counts.select(
            "delivery_id", F.col("actual_rows").alias("t_rows"), F.col("repeated_lines").alias("t_rep")
        ), "delivery_id", "left")
        .join(text.select(
            "delivery_id",
            F.col("actual_rows").alias("x_rows"),
            F.col("repeated_lines").alias("x_rep"),
            F.col("rejected_lines").alias("x_rej"),
        ), "delivery_id", "left")
    )
    actual = F.coalesce(F.when(is_typed, F.col("t_rows")).otherwise(F.col("x_rows")), F.lit(0))
    repeated = F.coalesce(F.when(is_typed, F.col("t_rep")).otherwise(F.col("x_rep")), F.lit(0))
    rejected_n = F.when(is_typed, F.lit(0)).otherwise(F.coalesce(F.col("x_rej"), F.lit(0)))
    out = out.select(
        "delivery_id",
        "file_name",
        "dt",
        "feed",
        "delivered_at",
        "declared_rows",
        actual.cast("bigint").alias("actual_rows"),
        repeated.cast("bigint").alias("repeated_lines"),
        rejected_n.cast("bigint").alias("rejected_lines"),
    )
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return out.withColumn("status", status)


def strict_hour_labels(spark: SparkSession, root: str, include_rejected: bool = False) -> DataFrame:
    """``HH:00`` labels of the parsed text lines. With ``include_rejected`` the lines
    quarantined for their hour are checked too, and the job fails on the first one before
    it returns anything."""
    parsed = parsed_lines(delivery_lines(spark, root))
    rows = valid_rows(parsed).select("delivery_id", "line_no", HOUR)
    if include_rejected:
        bad = parsed.where(F.col("reason") == "bad_hour").orderBy("delivery_id", "line_no").first()
        if bad:
            raise ValueError(
                f"hour outside 0-23 or missing: delivery {bad['delivery_id']} line {bad['line_no']}"
            )
    context = F.concat_ws(
        " ", F.lit("delivery"), F.col("delivery_id").cast("string"), F.lit("line"), F.col("line_no").cast("string")
    )
    return rows.select(
        "delivery_id", "line_no", strict_hour_label(HOUR, context).alias("hour_label")
    )


def interpolate_across_site_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Gap filling along each delivery's whole sequence (sites in code order), compared
    with filling restricted to each site."""
    obs = observations(spark, root).withColumn("reading", clean_reading(TEMP))
    base = obs.select("delivery_id", "line_no", SITE, DATE, HOUR, "reading")
    both = fill_across_and_within(base, ["delivery_id"], [HOUR, "line_no"])
    return both.select(
        "delivery_id",
        "line_no",
        SITE,
        "reading",
        F.col("across").alias("filled"),
        (F.col("reading").isNull() & F.col("across").isNotNull()).alias("interpolated"),
        (~F.col("across").eqNullSafe(F.col("within"))).alias("differs"),
    )


def fill_across_and_within(rows: DataFrame, batch: list[str], order: list[str]) -> DataFrame:
    """``reading`` with isolated gaps filled ``across`` the batch's whole sequence and
    ``within`` each site. One pass finds the neighbours of both: those of another site do
    not count within."""
    marked = rows.withColumn("__own", F.struct("reading", SITE))
    marked = with_neighbours(marked, "__own", batch, [[SITE], [DATE]], order, "__prev", "__next")
    across = (F.col("__prev.reading") + F.col("__next.reading")) / F.lit(2.0)
    same_site = (F.col(f"__prev.{SITE}") == F.col(SITE)) & (F.col(f"__next.{SITE}") == F.col(SITE))
    return marked.select(
        *rows.columns,
        F.coalesce("reading", across).alias("across"),
        F.coalesce("reading", F.when(same_site, across)).alias("within"),
    )


def current_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest delivery of each typed file, with ``dt`` and ``file_name``."""
    from stratus.sources.deliveries import current_typed_rows as rows_of

    return rows_of(observations(spark, root), deliveries(spark, root))



# --- Reference statements (DuckDB dialect) -------------------------------------------


_READING = "CASE WHEN isnan(ScreenTemperature) OR ScreenTemperature = -99 THEN NULL ELSE ScreenTemperature END"

REDELIVERY_CHANGES_SQL = """
WITH pairs AS (
    SELECT file_name, delivery_id, previous_delivery_id FROM (
        SELECT file_name, delivery_id,
               lag(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id)
                   AS previous_delivery_id
        FROM deliveries WHERE feed = 'typed')
    WHERE previous_delivery_id IS NOT NULL
),
ident AS (
    SELECT delivery_id, ForecastSiteCode, SiteName, ObservationDate, ObservationTime,
           ScreenTemperature AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id, ForecastSiteCode, SiteName,
                                       ObservationDate, ObservationTime ORDER BY line_no DESC) AS rn
          FROM observations)
    WHERE rn = 1
),
n AS (SELECT p.*, i.ForecastSiteCode, i.SiteName, i.ObservationDate, i.ObservationTime, i.t
      FROM pairs p JOIN ident i ON i.delivery_id = p.delivery_id),
o AS (SELECT p.*, i.ForecastSiteCode, i.SiteName, i.ObservationDate, i.ObservationTime, i.t
      FROM pairs p JOIN ident i ON i.delivery_id = p.previous_delivery_id)
SELECT coalesce(n.file_name, o.file_name) AS file_name,
       coalesce(n.delivery_id, o.delivery_id) AS delivery_id,
       coalesce(n.previous_delivery_id, o.previous_delivery_id) AS previous_delivery_id,
       coalesce(n.ForecastSiteCode, o.ForecastSiteCode) AS ForecastSiteCode,
       coalesce(n.SiteName, o.SiteName) AS SiteName,
       coalesce(n.ObservationDate, o.ObservationDate) AS ObservationDate,
       coalesce(n.ObservationTime, o.ObservationTime) AS ObservationTime,
       CASE WHEN o.delivery_id IS NULL THEN 'added'
            WHEN n.delivery_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.t AS old_temperature, n.t AS new_temperature
FROM n FULL OUTER JOIN o
  ON n.delivery_id = o.delivery_id
 AND n.ForecastSiteCode IS NOT DISTINCT FROM o.ForecastSiteCode
 AND n.SiteName IS NOT DISTINCT FROM o.SiteName
 AND n.ObservationDate IS NOT DISTINCT FROM o.ObservationDate
 AND n.ObservationTime IS NOT DISTINCT FROM o.ObservationTime
WHERE o.delivery_id IS NULL OR n.delivery_id IS NULL
   OR (n.t IS DISTINCT FROM o.t AND NOT (isnan(n.t) AND isnan(o.t)))
"""

REPLACE_MONTH_BY_DATE_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY delivered_at, delivery_id) AS step
    FROM deliveries WHERE feed = 'typed'
),
agg AS ({aggregate_sql(cleanse_sql("observations", "delivery_id", "line_no"), "delivery_id", "line_no DESC")}),
clears AS (
    SELECT file_name, substr(dt, 1, 4) || '-' || substr(dt, 5, 2) AS month, max(step) AS last_clear
    FROM steps GROUP BY ALL
)
SELECT s.file_name, a.delivery_id, a.fk_location_id, a.fk_site_id, a.ObservationDate,
       a.avg_temp, a.Temperature
FROM agg a JOIN steps s ON a.delivery_id = s.delivery_id
LEFT JOIN clears c ON c.file_name = s.file_name AND c.month = strftime(a.ObservationDate, '%Y-%m')
WHERE c.last_clear IS NULL OR c.last_clear <= s.step
"""

INTERPOLATE_ACROSS_SITE_BOUNDARIES_SQL = f"""
WITH r AS (SELECT delivery_id, line_no, ForecastSiteCode, ObservationDate, ObservationTime,
                  {_READING} AS reading FROM observations),
f AS (
    SELECT *,
        coalesce(reading, (lag(reading) OVER a + lead(reading) OVER a) / 2) AS filled,
        coalesce(reading, (lag(reading) OVER w + lead(reading) OVER w) / 2) AS within
    FROM r
    WINDOW a AS (PARTITION BY delivery_id ORDER BY ForecastSiteCode, ObservationDate, ObservationTime, line_no),
           w AS (PARTITION BY delivery_id, ForecastSiteCode ORDER BY ObservationDate, ObservationTime, line_no)
)
SELECT delivery_id, line_no, ForecastSiteCode, reading, filled,
       reading IS NULL AND filled IS NOT NULL AS interpolated,
       filled IS DISTINCT FROM within AS differs
FROM f
"""

CURRENT_TYPED_ROWS_QUERY_SQL = CURRENT_TYPED_ROWS_SQL
