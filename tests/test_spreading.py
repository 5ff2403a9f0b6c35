"""Bounded tasks for sorts, orders packed into one number, and copies on disk."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.operators import fill_isolated_gaps, row_order, spread_by, spreading
from stratus.sources import store


def test_packed_order_is_that_of_the_columns(spark):
    rows = [(h, d, n) for h in (None, 3, -1) for d in (2**61, 2**61 + 4, None) for n in (7, None, 2)]
    df = spark.createDataFrame(rows, "hour int, delivery bigint, line bigint")
    place, count = row_order(df, ["hour", "delivery", "line"])
    placed = df.withColumn("place", place)
    assert count == len(rows) and dict(placed.dtypes)["place"] == "bigint"
    by_place = [tuple(r)[:3] for r in placed.orderBy("place").collect()]
    assert by_place == [tuple(r) for r in df.orderBy("hour", "delivery", "line").collect()]
    assert placed.where("place is null").isEmpty()


def test_orders_that_do_not_fit_stay_structs(spark):
    df = spark.createDataFrame([(-(2**63), "b"), (2**63 - 1, "a")], "n bigint, t string")
    for order in (["n"], ["t"], ["n", "t"]):
        place, _ = row_order(df, order)
        ordered = df.orderBy(place).collect()
        assert ordered == df.orderBy(*order).collect()


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    spread = spread_by(spark.range(10_000), ["id"])
    assert spread.rdd.getNumPartitions() == 100


def test_gaps_are_filled_without_sorting_all_rows_for_the_day_edges(spark):
    rows = [(1, day, hour, None if hour == 0 else float(day)) for day in (1, 3) for hour in (0, 1)]
    df = spark.createDataFrame(rows, "site int, day int, hour int, t double")
    filled = fill_isolated_gaps(df, "t", ["site"], [["day"]], ["hour"])
    assert "SortAggregate" not in filled._jdf.queryExecution().executedPlan().toString()
    assert [r.t for r in filled.orderBy("day", "hour").collect()] == [None, 1.0, 2.0, 3.0]


def test_rows_read_from_stored_files_are_not_shuffled_again(spark, scratch, monkeypatch):
    df = spark.range(1000).select(F.lit("a").alias("dt"), (F.col("id") % 7).alias("day"), "id")
    store.append_partitions(df, f"{scratch}/t", ["dt"], ["day", "id"])
    hints = []
    hint = type(df).hint
    monkeypatch.setattr(type(df), "hint", lambda self, *a: hints.append(a) or hint(self, *a))
    stored = spark.read.parquet(f"{scratch}/t")
    store.append_partitions(stored, f"{scratch}/again", ["dt"], ["day", "id"], gathered=True)
    again = spark.read.parquet(f"{scratch}/again")
    assert not hints and again.count() == 1000


def test_copies_are_compressed(spark):
    df = spark.range(100_000).select("id", *[F.lit(1.5).alias(f"v{i}") for i in range(10)])
    copy = store.stored_copy(df)
    sizes = copy.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert copy.count() == 100_000 and copy.dtypes == df.dtypes
    assert sum(r.file_size for r in sizes) < 100_000 * 11 * 8 / 5


def test_gaps_are_filled_in_the_tasks_that_hold_whole_days(spark):
    # Site 3 has no reading at the ends of day 2, which come from the days beside it.
    rows = [
        (site, day, hour, None if (site, day) == (3, 2) and hour in (0, 5) else float(10 * day + hour))
        for site in range(1, 9) for day in (1, 2, 3) for hour in range(6)
    ]
    df = spark.createDataFrame(rows, "site int, day int, hour int, t double")
    filled = fill_isolated_gaps(df, "t", ["site"], [["day"]], ["hour"], gather_by=["day"])
    assert filled.columns == df.columns and filled.count() == len(rows)
    ends = filled.where("site = 3 and day = 2 and hour in (0, 5)").orderBy("hour").collect()
    assert [r.t for r in ends] == [(15 + 21) / 2, (24 + 30) / 2]
    tasks = filled.select("day", F.spark_partition_id()).distinct()
    assert tasks.count() == 3


def test_rows_are_not_joined_to_fill_gaps(spark):
    df = spark.createDataFrame([(1, 1, 1, None)], "site int, day int, hour int, t double")
    plan = fill_isolated_gaps(df, "t", ["site"], [["day"]], ["hour"])._jdf.queryExecution()
    assert "Join" not in plan.optimizedPlan().toString()
