"""Sinks compute what they write once, and readers number records without large groups."""

from pyspark.sql import functions as F
from stratus.schemas import OBSERVATION_HEADER
from stratus.sources.store import append_partitions
from stratus.sources.tables import read_monthly_files


def test_clustered_write_computes_rows_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(value):
        computed.add(1)
        return value

    rows = spark.range(300).select(
        (F.col("id") % 2).alias("dt"), F.udf(count, "long")("id").alias("value"), (F.col("id") % 5).alias("day")
    )
    append_partitions(rows, f"{scratch}/t", ["dt"], ["day", "value"])
    assert computed.value == 300
    stored = spark.read.parquet(f"{scratch}/t")
    assert sorted(row["value"] for row in stored.collect()) == list(range(300))


def test_monthly_files_are_numbered_without_a_window(spark, scratch):
    for delivery, sites in ((7, [1, 2, 3]), (8, [4, 5])):
        with open(f"{scratch}/weather.20240101.{delivery}.csv", "w") as file:
            file.write(OBSERVATION_HEADER + "\n")
            for site in sites:
                file.write(f'{site},0,2024-01-01T00:00:00,,,,,1.5,,,"A\nB ({site})",,,R,C\n')
    read = read_monthly_files(spark, scratch)
    rows = sorted(tuple(row) for row in read.select("delivery_id", "line_no", "ForecastSiteCode", "SiteName").collect())
    assert [row[:3] for row in rows] == [(7, 2, 1), (7, 3, 2), (7, 4, 3), (8, 2, 4), (8, 3, 5)]
    assert rows[0][3] == "A\nB (1)"
    assert "Window" not in read._jdf.queryExecution().toString()
