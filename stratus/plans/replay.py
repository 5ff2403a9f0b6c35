"""Replays of the typed deliveries in arrival order, computed as set-based Spark jobs.

Rather than loading deliveries one by one, each replay derives every intermediate state
at once. A dimension row is added at the first step whose delivery holds it. For the report,
a site's rows of a batch are cleansed again only for the arrivals that change them, so files of
different sites are each cleansed once however many others arrive. Only the country that fills
blanks depends on the whole batch: it is looked up for each state in small summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.plans.audits import typed_delivery_steps
from stratus.functions import natural_key, strip_code_suffix
from stratus.operators import sized_lookup
from stratus.plans.cleansing import DATE, SITE, cleanse_core
from stratus.session import checkpoint_root
from stratus.sources.tables import deliveries, observations


def _running_totals(steps: DataFrame, added: DataFrame, prefix: str) -> DataFrame:
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    out = steps.join(added, "step", "left").withColumn(
        f"{prefix}_added", F.coalesce(F.col(f"{prefix}_added"), F.lit(0)).cast("bigint")
    )
    return out.withColumn(f"{prefix}_total", F.sum(f"{prefix}_added").over(w).cast("bigint"))


def replay_dimension_growth(spark: SparkSession, root: str) -> DataFrame:
    """After each typed delivery (in arrival order), the rows it added to the geo and
    site dimensions and their sizes, starting from empty tables. A dimension row is
    added by the first step whose delivery holds it."""
    steps = typed_delivery_steps(deliveries(spark, root)).select("delivery_id", "step")
    rows = observations(spark, root).join(steps, "delivery_id", "inner")
    geo = (
        rows.select("step", "Region", "Country")
        .where(F.col("Region").isNotNull() & F.col("Country").isNotNull())
        .distinct()
    )
    geo_first = geo.groupBy("Region", "Country").agg(F.min("step").alias("step"))
    geo_added = geo_first.groupBy("step").agg(F.count(F.lit(1)).alias("geo_added"))
    site_cols = ["ForecastSiteCode", "SiteName", "Latitude", "Longitude"]
    site = rows.select("step", *site_cols).distinct().withColumn(
        "SiteName", strip_code_suffix("SiteName", "ForecastSiteCode")
    )
    site_first = site.groupBy(*site_cols).agg(F.min("step").alias("step"))
    site_added = site_first.groupBy("step").agg(F.count(F.lit(1)).alias("site_added"))
    out = _running_totals(steps, geo_added, "geo")
    out = _running_totals(out, site_added, "site")
    return out.select("step", "delivery_id", "geo_added", "site_added", "geo_total", "site_total")


def current_spans(manifest: DataFrame) -> DataFrame:
    """Typed deliveries with the steps at which their batch is loaded (``loads``), the one of their
    own arrival (``step``) and the first without them (``ended``; null if they stay current)."""
    steps = typed_delivery_steps(manifest).select("delivery_id", "file_name", "dt", "step")
    successor = F.lead("step").over(Window.partitionBy("file_name").orderBy("step"))
    loads = steps.groupBy("dt").agg(F.sort_array(F.collect_list("step")).alias("loads"))
    later = F.filter("loads", lambda load: load >= F.col("successor"))
    return (
        steps.withColumn("successor", successor).join(loads, "dt")
        .withColumn("ended", F.array_min(later))
        .select("delivery_id", "dt", "loads", "step", "ended")
    )


def _between(steps: str, first: str, ended: str) -> Column:
    """The ``steps`` from ``first`` until before ``ended``, or all later ones if that is null."""
    return F.filter(
        steps, lambda s: (s >= F.col(first)) & (F.col(ended).isNull() | (s < F.col(ended)))
    )


def site_states(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """For every state of a site's rows in a batch, the deliveries it consists of.

    A state begins with the arrival ``state`` of a file that has or had rows of the site, and
    ends before the next such arrival, ``until``."""
    held = observations.select("delivery_id", SITE).distinct().join(spans, "delivery_id")
    changes = held.select("dt", SITE, F.explode(F.array("step", "ended")).alias("state"))
    changes = changes.where("state is not null").distinct()
    following = F.lead("state").over(Window.partitionBy("dt", SITE).orderBy("state"))
    current = (F.col("step") <= F.col("state")) & (F.col("ended").isNull() | (F.col("state") < F.col("ended")))
    return (
        changes.withColumn("until", following).join(held, ["dt", SITE]).where(current)
        .select("delivery_id", SITE, "dt", "state", "until")
    )


def countries_by_state(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """After each load of a batch, the country that fills blanks, by region."""
    counts = observations.where("Region is not null and Country is not null").groupBy(
        "delivery_id", "Region", "Country"
    ).count()
    current = spans.select("delivery_id", F.explode(_between("loads", "step", "ended")).alias("load"))
    counts = counts.join(current, "delivery_id").groupBy("load", "Region", "Country").agg(
        F.sum("count").alias("n")
    )
    modes = counts.groupBy("load", "Region").agg(
        F.min_by("Country", F.struct(-F.col("n"), "Country")).alias("mode")
    )
    return modes.groupBy("load").agg(
        F.map_from_entries(F.collect_list(F.struct("Region", "mode"))).alias("countries")
    )


def replay_report_after_each_delivery(spark: SparkSession, root: str) -> DataFrame:
    """After each typed delivery (arrival order), the stored aggregate's row count, its
    greatest daytime mean and how many rows share it."""
    manifest, rows = deliveries(spark, root), observations(spark, root)
    steps = typed_delivery_steps(manifest).select("delivery_id", "dt", "step")
    spans = current_spans(manifest)
    # The states of many sites are too large to broadcast. Hashing them saves sorting all rows.
    held = sized_lookup(site_states(spans, rows), otherwise="shuffle_hash")
    changed = rows.join(held, ["delivery_id", SITE])
    core = cleanse_core(changed, ["dt", "state"], ["delivery_id", "line_no"], impute_country=False)
    # Site-days with the same mean and the same places are alike in every later state.
    place = F.struct("Region", "Country")
    days = (
        core.where("day_night = 'D' and avg_temp is not null and Region is not null")
        .groupBy("dt", "state", "until", SITE, DATE)
        .agg(F.max("avg_temp").alias("avg_temp"), F.sort_array(F.collect_set(place)).alias("places"))
        .groupBy("dt", "state", "until", "places", "avg_temp").agg(F.count(F.lit(1)).alias("days"))
        .groupBy("dt", "state", "until", "places").agg(
            F.sum("days").alias("days"),
            F.max("avg_temp").alias("mx"),
            F.max_by("days", "avg_temp").alias("top_days"),
        )
    )
    loads = spans.select("dt", "loads").distinct()
    locations = F.array_distinct(
        F.transform(
            "places",
            lambda p: natural_key(
                p["Region"], F.coalesce(p["Country"], F.try_element_at("countries", p["Region"]))
            ),
        )
    )
    checkpoint_root(spark)
    found = (
        days.join(loads, "dt").withColumn("load", F.explode(_between("loads", "state", "until")))
        .join(countries_by_state(spans, rows), "load", "left")
        .withColumn("locations", F.size(F.array_compact(locations)))
        .where("locations > 0")
        .select(
            F.col("load").alias("state"),
            (F.col("days") * F.col("locations")).alias("rows"),
            "mx",
            (F.col("top_days") * F.col("locations")).alias("top"),
        )
        .checkpoint(eager=True)
    )
    per_state = found.groupBy("state").agg(F.sum("rows").alias("rows"), F.max("mx").alias("highest"))
    at_max = found.join(per_state.select("state", "highest"), "state").where("mx = highest").groupBy(
        "state"
    ).agg(F.sum("top").alias("cnt"))
    per_state = per_state.withColumnRenamed("highest", "mx")
    states = steps.select(F.col("step").alias("state"), "dt")
    metrics = (
        states.join(per_state, "state", "left")
        .join(at_max, "state", "left")
        .select(
            "state",
            "dt",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            "mx",
            F.coalesce("cnt", F.lit(0)).alias("cnt"),
        )
    )
    # Each batch state stands from its step until the batch's next state.
    w = Window.partitionBy("dt").orderBy("state")
    n_steps = steps.agg(F.max("step")).first()[0] or 0
    valid = metrics.withColumn(
        "__until", F.coalesce(F.lead("state").over(w) - 1, F.lit(n_steps))
    ).withColumn("step", F.explode(F.sequence(F.col("state"), F.col("__until"))))
    per_step = valid.groupBy("step").agg(
        F.sum("rows").alias("aggregate_rows"), F.max("mx").alias("max_avg_temp")
    )
    tops = valid.join(per_step, "step").where(F.col("mx") == F.col("max_avg_temp")).groupBy(
        "step"
    ).agg(F.sum("cnt").alias("top_rows"))
    out = steps.join(per_step, "step", "left").join(tops, "step", "left")
    return out.select(
        "step",
        "delivery_id",
        F.coalesce("aggregate_rows", F.lit(0)).cast("bigint").alias("aggregate_rows"),
        "max_avg_temp",
        F.coalesce("top_rows", F.lit(0)).cast("bigint").alias("top_rows"),
    )


# --- Reference statements (DuckDB dialect) -------------------------------------------

REPLAY_DIMENSION_GROWTH_SQL = """
WITH steps AS (
    SELECT delivery_id, row_number() OVER (ORDER BY delivered_at, delivery_id) AS step
    FROM deliveries WHERE feed = 'typed'
),
rows AS (SELECT o.*, s.step FROM observations o JOIN steps s ON o.delivery_id = s.delivery_id),
geo AS (
    SELECT min(step) AS step FROM rows WHERE Region IS NOT NULL AND Country IS NOT NULL
    GROUP BY Region, Country
),
site AS (
    SELECT min(step) AS step FROM rows
    GROUP BY ForecastSiteCode,
             left(SiteName, greatest(length(SiteName) - length(CAST(ForecastSiteCode AS VARCHAR)) - 3, 0)),
             Latitude, Longitude
),
g AS (SELECT step, count(*) AS n FROM geo GROUP BY step),
s2 AS (SELECT step, count(*) AS n FROM site GROUP BY step)
SELECT steps.step, steps.delivery_id,
       coalesce(g.n, 0) AS geo_added, coalesce(s2.n, 0) AS site_added,
       sum(coalesce(g.n, 0)) OVER (ORDER BY steps.step) AS geo_total,
       sum(coalesce(s2.n, 0)) OVER (ORDER BY steps.step) AS site_total
FROM steps LEFT JOIN g ON g.step = steps.step LEFT JOIN s2 ON s2.step = steps.step
"""
