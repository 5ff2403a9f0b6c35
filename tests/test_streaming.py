from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import frame, obs_row
from stratus.schemas import DELIVERY_LINES_SCHEMA, OBSERVATIONS_TABLE_SCHEMA
from stratus.sources.tables import delivery_lines, observations
from stratus.sources.text_feed import ingest_text_deliveries
from stratus.streaming import aggregates
from stratus.streaming import common
from stratus.streaming.common import read_batches, read_upserted, run_available, upsert_batch, upserting
from stratus.streaming.ingest import ingest_text_stream


def _land_per_delivery(df, folder):
    ids = sorted(r[0] for r in df.select("delivery_id").distinct().collect())
    for i in ids:
        df.where(F.col("delivery_id") == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/d={i}")
    return len(ids)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_stats_do_not_depend_on_micro_batches(spark, sf001, scratch):
    obs = observations(spark, sf001)
    n = _land_per_delivery(obs, f"{scratch}/landing")
    assert n > 1
    stream = spark.readStream.schema(OBSERVATIONS_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{scratch}/landing/*"
    )
    table = f"{scratch}/out", aggregates.DAILY_STATS_SCHEMA, aggregates.STATS_KEY
    run_available(aggregates.daily_stats_updates(stream), upserting(*table), f"{scratch}/ck", "update")
    got = read_upserted(spark, *table)
    want = aggregates.daily_stats_updates(obs)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_text_ingest_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    lines = delivery_lines(spark, sf001)
    _land_per_delivery(lines, f"{scratch}/landing")
    def stream():
        return spark.readStream.schema(DELIVERY_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
            f"{scratch}/landing/*"
        )
    ingest_text_stream(stream(), f"{scratch}/out", f"{scratch}/ck")
    ingest_text_stream(stream(), f"{scratch}/out", f"{scratch}/ck")  # restart: nothing new
    got = read_batches(spark, f"{scratch}/out/rows", OBSERVATIONS_TABLE_SCHEMA).select(
        *ingest_text_deliveries(spark, sf001).columns
    )
    assert _rows(got) == _rows(ingest_text_deliveries(spark, sf001))


def test_missing_hour_gaps_brute_force(spark):
    # Made-up hours for one site: present at 0, 1, 5 and 9; gaps of 3 hours each.
    import datetime as dt

    hours = [dt.datetime(2024, 1, 1, h) for h in (0, 1, 5, 9, 10)]
    df = spark.createDataFrame([(7, h) for h in hours], aggregates.GAP_HOURS_SCHEMA)
    gaps = sorted((r.gap_start.hour, r.gap_end.hour, r.hours) for r in aggregates.missing_hour_gaps(df).collect())
    assert gaps == [(2, 4, 3), (6, 8, 3)]


def test_keyed_table_stays_short(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "MERGED_AT_ONCE", 2)
    schema = T.StructType.fromDDL("k int, v int")
    expected = {}
    assert read_upserted(spark, f"{scratch}/t", schema, ["k"]).count() == 0
    for batch in [0, 1, 2, 3, 3, 4, 5, 6]:  # one comes twice
        rows = [(None, batch), (batch % 3, batch), (10 + batch, batch)]
        expected |= dict(rows)
        upsert_batch(spark.createDataFrame(rows, schema), f"{scratch}/t", batch, schema, ["k"])
        assert dict(map(tuple, read_upserted(spark, f"{scratch}/t", schema, ["k"]).collect())) == expected
    assert common._finished_runs(spark, f"{scratch}/t") == [(6, 6), (4, 5), (0, 3)]


def test_huge_readings_stop_no_stream(spark):
    rows = frame(spark, [obs_row(line_no=2, temp=1e16), obs_row(line_no=3, temp=1e16), obs_row(line_no=4, temp=-99.0)])
    (day,) = aggregates.daily_stats_updates(rows).collect()
    assert (day.readings, day.mean_temp, day.max_temp) == (2, 1e16, 1e16)
