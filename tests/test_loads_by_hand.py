"""The loading jobs over three small files, against rows worked out by hand.

February's typed file is delivered twice; March's text file holds one line that cannot be
loaded. All readings are made up for the test.
"""

import datetime as dt

import pytest

from helpers import frame, obs_row
from stratus.plans import audits
from stratus.schemas import DELIVERIES_SCHEMA, DELIVERY_LINES_SCHEMA, OBSERVATION_HEADER
from stratus.streaming.reports import stream_hottest_day_report

DAY = dt.date(2024, 2, 10)
ARRIVALS = [dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)]
HOTTEST = (DAY, 7.0, {"09:00": 4.0, "10:00": 10.0}, "Orkney & Shetland", "SCOTLAND", 3002, "BALTASOUND")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    manifest = [
        (1, "feb.csv", "20240201", "typed", ARRIVALS[0], 4),
        (2, "mar.csv", "20240301", "text", ARRIVALS[1], 2),
        (3, "feb.csv", "20240201", "typed", ARRIVALS[2], 2),
    ]
    day = f"{DAY}T00:00:00"
    readings = [(1, 9, 4.0), (1, 10, 5.0), (1, 11, 9.0), (3, 9, 4.0), (3, 10, 10.0)]
    rows = [obs_row(delivery_id=d, line_no=h, hour=h, date=day, temp=t) for d, h, t in readings]
    line = "3003,{},2024-03-05T00:00:00,1,1,,1,6.5,1,1,LERWICK (3003),60.1,-1.2,Orkney & Shetland,SCOTLAND"
    lines = [(2, 1, "\ufeff" + OBSERVATION_HEADER), (2, 2, line.format(12)), (2, 3, line.format(24))]
    spark.createDataFrame(manifest, DELIVERIES_SCHEMA).write.parquet(f"{folder}/deliveries.parquet")
    frame(spark, rows).write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame(lines, DELIVERY_LINES_SCHEMA).write.parquet(f"{folder}/delivery_lines.parquet")
    return folder


@pytest.mark.parametrize("job", [stream_hottest_day_report])
def test_report(spark, root, job):
    (row,) = job(spark, root).collect()
    assert tuple(row)[:7] == HOTTEST


def test_manifest(spark, root):
    found = audits.validate_delivery_manifest(spark, root).orderBy("delivery_id")
    rows = found.select("declared_rows", "actual_rows", "repeated_lines", "rejected_lines").collect()
    assert [tuple(row) for row in rows] == [(4, 3, 0, 0), (2, 2, 0, 1), (2, 2, 0, 0)]
