"""Series, bias, keys and restatements; all rows are made up for the tests."""

import datetime as dt

from compare import assert_same
from helpers import frame, obs_row
from pyspark.sql import functions as F

from stratus.plans import stations
from stratus.plans.star import final_aggregate
from stratus.sources.deliveries import current_typed_rows
from stratus.sources.tables import deliveries, observations


def test_series_fills_missing_hours_on_a_straight_line(spark):
    rows = frame(spark, [
        obs_row(line_no=2, hour=22, temp=1.0),
        obs_row(line_no=3, hour=22, temp=3.0),
        obs_row(line_no=4, hour=23, temp=-99.0),
        obs_row(line_no=5, hour=1, date="2016-02-02T00:00:00", temp=5.0),
        obs_row(line_no=6, hour=5, date="2016-02-02T00:00:00", temp=None),
    ])
    found = [tuple(r)[1:] for r in stations.hourly_series(rows).orderBy("hour").collect()]
    assert found == [
        (dt.datetime(2016, 2, 1, 22), 2, 2.0, False),
        (dt.datetime(2016, 2, 1, 23), 0, 3.0, True),
        (dt.datetime(2016, 2, 2, 0), 0, 4.0, True),
        (dt.datetime(2016, 2, 2, 1), 1, 5.0, False),
    ]


def test_region_bias_matches_reference_sql(spark, sf01):
    rows = current_typed_rows(observations(spark, sf01), deliveries(spark, sf01))
    sql = """SELECT o.* FROM observations o JOIN (
        SELECT max_by(delivery_id, (delivered_at, delivery_id)) AS delivery_id
        FROM deliveries WHERE feed = 'typed' GROUP BY file_name) USING (delivery_id)"""
    assert assert_same(stations.region_bias(rows), stations.REGION_BIAS_SQL.format(rows=sql), sf01) > 0


def test_region_bias_by_hand(spark):
    # Region medians of the three hours: 2, 1e16 and none, as one site alone reports then.
    readings = [(1, 0, 1.0), (2, 0, 2.0), (3, 0, 5.0), (1, 1, 1e16), (2, 1, 1e16), (1, 2, 9.0), (2, 2, -99.0), (4, 0, 1e30)]
    rows = frame(spark, [obs_row(line_no=i, site=s, hour=h, temp=t) for i, (s, h, t) in enumerate(readings)])
    found = {r[0]: (r.month, r.compared, r.bias) for r in stations.region_bias(rows).collect()}
    assert found == {1: ("2016-02", 2, -0.5), 2: ("2016-02", 2, 0.0), 3: ("2016-02", 1, 3.0)}


def test_keys_are_looked_up_once_per_row(spark, sf001):
    found = stations.attach_keys_by_dimension_name(spark, sf001)
    assert found.count() == stations.all_current_rows(spark, sf001).count()
    assert found.where("Country is null and fk_location_id is not null").isEmpty()
