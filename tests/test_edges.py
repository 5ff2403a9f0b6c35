"""Edge cases of reports, readings, hours and time zones; all rows are made up for the tests."""

import datetime as dt

import pytest
from helpers import frame, obs_row
from pyspark.sql import functions as F

from stratus.operators.means import exact_mean, with_zero_filled_mean
from stratus.plans import audits, reports
from stratus.plans.cleansing import cleanse
from stratus.sources.store import REPORT_CSV_SCHEMA, read_report_csv, write_report_csv
from stratus.streaming.aggregates import missing_hour_gaps


def test_report_csv_gives_back_every_text(spark, scratch):
    day = dt.date(2024, 2, 1)
    rows = [
        (day, 1.5, "ABC ", " x,y", 1, 'say "hi"', 1.0, 2.0),
        (day, None, "", None, 2, "é\\", None, 2.0),
    ]
    plain = [f for f in REPORT_CSV_SCHEMA.fields if f.name != "Temperature"]
    report = spark.createDataFrame(rows, type(REPORT_CSV_SCHEMA)(plain)).withColumn(
        "Temperature", F.create_map(F.lit("08:00"), F.lit(None).cast("double"))
    )
    write_report_csv(report, f"{scratch}/report")
    found = read_report_csv(spark, f"{scratch}/report").drop("Temperature").orderBy("ForecastSiteCode")
    assert [tuple(r) for r in found.collect()] == rows


def test_huge_and_infinite_readings_do_not_distort_means(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, float("inf")), (2, 1e16)], "g int, v double")
    assert dict(map(tuple, df.groupBy("g").agg(exact_mean("v")).collect())) == {1: 3.0, 2: 1e16}
    filled = with_zero_filled_mean(df, "v", ["g"]).where("g = 1").first()
    assert (filled.avg_temp, filled.count_temp) == (2.0, 2)


def test_cleansing_fails_on_hour_24(spark):
    with pytest.raises(Exception, match="hour outside 0-23"):
        cleanse(frame(spark, [obs_row(hour=24)])).collect()


def test_strict_hour_labels_fail_before_returning(spark, sf01):
    assert audits.strict_hour_labels(spark, sf01).count() > 0
    with pytest.raises(ValueError, match="delivery .* line"):
        audits.strict_hour_labels(spark, sf01, include_rejected=True)


def test_gaps_do_not_depend_on_the_time_zone(spark):
    hours = [(1, dt.datetime(2024, 3, 30, 23)), (1, dt.datetime(2024, 3, 31, 5))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame(hours, "ForecastSiteCode int, hour timestamp_ntz")
        assert [r.hours for r in missing_hour_gaps(df).collect()] == [5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_arrival_order_needs_no_window_over_all_deliveries(spark, scratch):
    day = lambda n: dt.datetime(2024, 5, n)
    rows = [(1, "20240101", 3), (2, "20240201", 2), (3, "20240301", 1), (4, "20240301", 4), (5, "20240101", 1)]
    rows = [(i, f"{i}.csv", batch, "typed", day(n)) for i, batch, n in rows]
    schema = "delivery_id long, file_name string, dt string, feed string, delivered_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/deliveries.parquet")
    found = reports.arrival_order_anomalies(spark, scratch)
    assert {r.delivery_id: r.later_batches_before for r in found.collect()} == {1: 2, 2: 1}
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
