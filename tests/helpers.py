"""Builders for small observation tables used by the tests."""

from __future__ import annotations

import re

from stratus.schemas import OBSERVATIONS_TABLE_SCHEMA

# Hourly temperatures of one site-day, hours 0 to 23.
GOLDEN_TEMPS = [
    2.1, 1.2, 1.3, 2.7, 3.4, 2.5, 3.2, 3.8,
    5.6, 6.7, 7.0, 7.9, 7.0, 7.9, 6.4, 5.9, 5.4,
    5.5, 5.5, 4.9, 4.4, 4.6, 5.6, 5.7,
]


def obs_row(
    delivery_id=1,
    line_no=2,
    site=3002,
    hour=0,
    date="2016-02-01T00:00:00",
    temp=1.0,
    name=None,
    lat=60.749,
    lon=-0.854,
    region="Orkney & Shetland",
    country="SCOTLAND",
    gust=None,
):
    name = name if name is not None else f"BALTASOUND ({site})"
    return (
        delivery_id, line_no, site, hour, date, 12, 8, gust, 30000, temp, 997, 8,
        name, lat, lon, region, country,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS_TABLE_SCHEMA)


def golden_rows(case: int):
    rows = []
    for h, t in enumerate(GOLDEN_TEMPS):
        country = "SCOTLAND"
        if case >= 2 and h in (7, 17):
            country = None
        temp = -99.0 if (case == 3 and h == 11) else t
        rows.append(obs_row(line_no=h + 2, hour=h, temp=temp, country=country))
    return rows


def longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for a plan."""
    queries = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", queries))
