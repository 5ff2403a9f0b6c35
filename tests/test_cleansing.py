import math

import pytest
from pyspark.sql import functions as F

from helpers import frame, golden_rows, obs_row
from stratus.plans.cleansing import cleanse


def _by_hour(df):
    return {int(r.ObservationTime[:2]): r for r in df.collect()}


@pytest.mark.parametrize(
    "case, day_mean, night_mean",
    [(1, 6.644444444, 3.76), (2, 6.644444444, 3.76), (3, 6.544444444, 3.76)],
)
def test_golden_cases(spark, case, day_mean, night_mean):
    out = cleanse(frame(spark, golden_rows(case)))
    rows = _by_hour(out)
    assert len(rows) == 24
    assert abs(rows[10].avg_temp - day_mean) < 1e-8 and rows[10].count_temp == 9
    assert abs(rows[0].avg_temp - night_mean) < 1e-8 and rows[0].count_temp == 15
    assert rows[0].SiteName == "BALTASOUND"
    assert rows[0].day_night == "N" and rows[8].day_night == "D" and rows[16].day_night == "D"
    assert str(rows[0].ObservationDate) == "2016-02-01"
    if case >= 2:
        assert rows[7].Country == "SCOTLAND" and rows[17].Country == "SCOTLAND"
    if case == 3:
        assert rows[11].ScreenTemperature == 7.0


def _temps(spark, temps, **kw):
    rows = [obs_row(line_no=i + 2, hour=i, temp=t, **kw) for i, t in enumerate(temps)]
    out = cleanse(frame(spark, rows))
    return [r.ScreenTemperature for r in out.orderBy("line_no").collect()]


def test_isolated_gap_is_midpoint(spark):
    assert _temps(spark, [10.0, -99.0, 20.0]) == [10.0, 15.0, 20.0]


def test_adjacent_gaps_stay_null(spark):
    assert _temps(spark, [10.0, -99.0, -99.0, 20.0]) == [10.0, None, None, 20.0]


def test_nan_and_null_are_missing(spark):
    assert _temps(spark, [10.0, float("nan"), 20.0, None, 30.0]) == [10.0, 15.0, 20.0, 25.0, 30.0]


def test_gap_across_midnight_uses_previous_day(spark):
    rows = [
        obs_row(line_no=2, hour=23, date="2016-02-01T00:00:00", temp=4.0),
        obs_row(line_no=3, hour=0, date="2016-02-02T00:00:00", temp=-99.0),
        obs_row(line_no=4, hour=1, date="2016-02-02T00:00:00", temp=6.0),
    ]
    out = cleanse(frame(spark, rows)).orderBy("line_no").collect()
    assert [r.ScreenTemperature for r in out] == [4.0, 5.0, 6.0]


def test_site_edge_gap_within_and_across(spark):
    rows = [
        obs_row(line_no=2, site=1, hour=0, temp=10.0),
        obs_row(line_no=3, site=1, hour=1, temp=-99.0),
        obs_row(line_no=4, site=2, hour=0, temp=30.0),
    ]
    within = cleanse(frame(spark, rows)).orderBy("line_no").collect()
    assert within[1].ScreenTemperature is None
    across = cleanse(frame(spark, rows), cross_site=True).orderBy("line_no").collect()
    assert across[1].ScreenTemperature == 20.0


def test_sparse_day_is_pulled_down(spark):
    # Nine day rows, only 08:00 has a reading.
    temps = [-99.0] * 8 + [13.6] + [-99.0] * 8 + [-99.0] * 7
    rows = [obs_row(line_no=i + 2, hour=i, temp=t) for i, t in enumerate(temps)]
    out = _by_hour(cleanse(frame(spark, rows)))
    assert out[8].count_temp == 1
    assert abs(out[8].avg_temp - 13.6 / 9) < 1e-9
    assert out[0].avg_temp is None and out[0].count_temp == 0


def test_mode_ties_go_to_lowest_and_null_region_left_alone(spark):
    rows = [
        obs_row(line_no=2, site=1, country="B", region="R"),
        obs_row(line_no=3, site=2, country="A", region="R"),
        obs_row(line_no=4, site=3, country=None, region="R"),
        obs_row(line_no=5, site=4, country=None, region=None),
        obs_row(line_no=6, site=5, country=None, region="ONLY_NULLS"),
    ]
    out = {r.line_no: r.Country for r in cleanse(frame(spark, rows)).collect()}
    assert out == {2: "B", 3: "A", 4: "A", 5: None, 6: None}


def test_result_does_not_depend_on_partitioning(spark):
    rows = [obs_row(line_no=i + 2, site=1 + i % 5, hour=i % 24, temp=(i * 7 % 23) - 3.3 if i % 9 else -99.0,
                    date=f"2016-02-{1 + i // 120:02d}T00:00:00") for i in range(600)]
    a = cleanse(frame(spark, rows).repartition(1)).orderBy("line_no").collect()
    b = cleanse(frame(spark, list(reversed(rows))).repartition(7)).orderBy("line_no").collect()
    assert a == b


def test_row_count_kept_and_no_python_udf(spark):
    df = frame(spark, golden_rows(3))
    out = cleanse(df)
    assert out.count() == df.count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
