import hashlib

import pytest
from pyspark.sql import functions as F

from stratus.functions import (
    batch_month,
    clean_reading,
    day_night,
    hour_label,
    map_to_json,
    natural_key,
    observation_date,
    strict_hour_label,
    strip_code_suffix,
    surrogate_key,
)

# Key vectors computed with Python's hashlib from the key rule.
KEY_VECTORS = [
    ("3002", "287148499485347247017166827471218070122"),
    ("3839", "206274396587056973183956526333502702579"),
    ("Orkney & ShetlandSCOTLAND", "142065023240139393205895405751097887904"),
    ("South West EnglandENGLAND", "98396742670419842472654383736257510674"),
]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEY_VECTORS], "k string")
    got = dict(df.select("k", surrogate_key("k").alias("v")).collect())
    assert got == dict(KEY_VECTORS)


def test_surrogate_key_matches_hashlib_on_many_texts(spark):
    texts = [f"site-{i}-é" for i in range(3000)] + ["", " ", "☃"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    for row in df.select("k", surrogate_key("k").alias("v")).collect():
        assert row.v == str(int(hashlib.md5(row.k.encode("utf-8")).hexdigest(), 16))


def test_surrogate_key_null(spark):
    df = spark.createDataFrame([(None,)], "k string")
    assert df.select(surrogate_key("k")).first()[0] is None


def test_natural_key_runs_together_without_separator(spark):
    df = spark.createDataFrame([("AB", "C"), ("A", "BC"), ("A", None)], "r string, c string")
    keys = [r[0] for r in df.select(natural_key("r", "c")).collect()]
    assert keys == ["ABC", "ABC", None]
    sep = [r[0] for r in df.select(natural_key("r", "c", sep="|")).collect()]
    assert sep[0] != sep[1]


def test_strip_code_suffix(spark):
    rows = [("BALTASOUND (3002)", 3002), ("AB", 3002), ("ÉCOLE (12)", 12), ("X(12)", 12), (None, 1)]
    df = spark.createDataFrame(rows, "n string, c int")
    got = [r[0] for r in df.select(strip_code_suffix("n", "c")).collect()]
    assert got == ["BALTASOUND", "", "ÉCOLE", "", None]


def test_clean_reading(spark):
    df = spark.createDataFrame([(-99.0,), (float("nan"),), (None,), (7.5,), (-9.9,)], "t double")
    assert [r[0] for r in df.select(clean_reading("t")).collect()] == [None, None, None, 7.5, -9.9]


def test_hour_labels_and_day_night(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "h int")
    rows = df.select(hour_label("h"), day_night("h")).collect()
    assert rows[8][0] == "08:00" and rows[0][0] == "00:00" and rows[23][0] == "23:00"
    assert [r[1] for r in rows] == ["N"] * 8 + ["D"] * 9 + ["N"] * 7


@pytest.mark.parametrize("bad", [24, -1, None])
def test_strict_hour_label_fails(spark, bad):
    df = spark.createDataFrame([(5,), (bad,)], "h int")
    with pytest.raises(Exception, match="hour outside 0-23"):
        df.select(strict_hour_label("h")).collect()


def test_batch_month_and_map_json(spark):
    df = spark.createDataFrame([("20160201",)], "dt string")
    assert df.select(batch_month("dt")).first()[0] == "2016-02"
    m = spark.sql("select map('09:00', 1.5D, '08:00', cast(null as double)) as m")
    assert m.select(map_to_json("m")).first()[0] == '{"08:00":null,"09:00":1.5}'


def test_plain_dates_are_cast_and_others_parsed_as_before(spark):
    texts = spark.createDataFrame([("2024-02-29T00:00:00",), ("1999-12-31",), (None,)], "d string")
    found = [r[0] for r in texts.select(observation_date("d")).collect()]
    assert [str(d) for d in found] == ["2024-02-29", "1999-12-31", "None"]
    for bad in ("2023-02-29", "2024-2-1", "2024", "soon"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d string").select(observation_date("d")).collect()
