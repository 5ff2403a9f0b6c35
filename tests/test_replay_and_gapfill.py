import datetime as dt

import duckdb
from pyspark.sql import functions as F

from helpers import frame, obs_row

from stratus.functions import clean_reading
from stratus.operators.means import usable
from stratus.plans import gapfill, replay, star
from stratus.schemas import DELIVERIES_SCHEMA
from stratus.sources.tables import deliveries, observations


def test_replay_laws(spark, sf001):
    growth = replay.replay_dimension_growth(spark, sf001).orderBy("step").collect()
    assert all(r.geo_added >= 0 and r.site_added >= 0 for r in growth)
    assert growth[-1].geo_total == star.upsert_geo_dimension_final(spark, sf001).count()
    assert growth[-1].site_total == star.upsert_site_dimension_final(spark, sf001).count()
    steps = replay.replay_report_after_each_delivery(spark, sf001).orderBy("step").collect()
    final = star.final_aggregate(spark, sf001)
    top = final.agg(F.count(F.lit(1)), F.max("avg_temp")).first()
    assert steps[-1].aggregate_rows == top[0]
    assert abs(steps[-1].max_avg_temp - top[1]) < 1e-9
    assert steps[-1].top_rows == final.where(F.col("avg_temp") == top[1]).count()


def replayed_by_loading(folder):
    """The figures after each delivery, from the aggregate of all deliveries so far."""
    db = duckdb.connect()
    for name in ("deliveries", "observations"):
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    order = "row_number() OVER (ORDER BY delivered_at, delivery_id)"
    db.execute(f"CREATE TABLE arrivals AS SELECT {order} AS step, * FROM deliveries")
    for step, delivery_id in db.execute("SELECT step, delivery_id FROM arrivals ORDER BY step").fetchall():
        db.execute(f"CREATE OR REPLACE TABLE deliveries AS SELECT * EXCLUDE step FROM arrivals WHERE step <= {step}")
        means = [row[0] for row in db.execute(f"SELECT avg_temp FROM ({star.FINAL_AGGREGATE_SQL})").fetchall()]
        yield step, delivery_id, len(means), max(means, default=None), means.count(max(means, default=None))


def test_replay_cleanses_what_each_delivery_changes(spark, scratch):
    # Ten files of different sites for one month. Blank countries follow the region's most frequent
    # one, which changes on the way. File 3 comes again twice, the last time empty. All made up.
    files = [1, 2, 3, 4, 5, 3, 6, 7, 3, 8]
    arrivals = [
        (i, f"f{n}", "20240201", "typed", dt.datetime(2024, 3, 1 + i), None) for i, n in enumerate(files)
    ]
    rows = [
        obs_row(i, line_no=h, site=n, hour=h, date=f"2024-02-0{d}T00:00:00", temp=float(h + n - i % 3),
                country=[None, "A", "B"][0 if h == 9 else 1 + (n > 3 or i > 4)])
        for i, n in enumerate(files) if i != 8
        for d in (1, 2)
        for h in (9, 10, 11)
    ]
    spark.createDataFrame(arrivals, DELIVERIES_SCHEMA).write.parquet(f"{scratch}/deliveries.parquet")
    frame(spark, rows).write.parquet(f"{scratch}/observations.parquet")
    found = replay.replay_report_after_each_delivery(spark, scratch).orderBy("step").collect()
    assert [tuple(row) for row in found] == list(replayed_by_loading(scratch))
    states = replay.site_states(replay.current_spans(deliveries(spark, scratch)), observations(spark, scratch))
    assert states.count() == 9  # each file with rows is cleansed once


def test_gap_model_beats_baselines_on_held_out_readings(spark, sf01):
    rows = observations(spark, sf01).withColumn("truth", usable(clean_reading("ScreenTemperature")))
    hidden = F.xxhash64("delivery_id", "line_no") % 10 == 0
    rows = rows.withColumn("reading", F.when(~hidden, F.col("truth")))
    features = gapfill.gap_features(rows).checkpoint()
    scored = gapfill.predict_readings(features.where(hidden & F.col("truth").isNotNull()), features)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("truth")))
    model, site_hour, site_day = scored.agg(*map(error, ["prediction", "f_site_hour", "f_site_day"])).first()
    assert model < site_hour and model < site_day


def test_gap_features_leave_out_the_own_reading(spark):
    rows = frame(spark, [obs_row(line_no=2 + h, hour=h, temp=t) for h, t in enumerate([1.0, 2.0, 6.0])])
    found = gapfill.gap_features(rows.withColumn("reading", F.col("ScreenTemperature"))).orderBy("line_no")
    assert [(r.f_site_day, r.f_prev, r.f_next) for r in found.collect()] == [(4, 2, 2), (3.5, 1, 6), (1.5, 2, 2)]


def test_gap_fill_keeps_and_fills_every_row(spark, sf001):
    out = gapfill.learned_temperature_gap_fill(spark, sf001)
    assert out.where(F.col("filled_temperature").isNull()).count() == 0
    assert out.count() == observations(spark, sf001).count()
    methods = {r[0] for r in out.select("fill_method").distinct().collect()}
    assert methods == {"reading", "interpolated", "model"}
