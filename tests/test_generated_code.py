"""The JVM never compiles a method of more than 8,000 bytes, which makes it many times slower."""

from __future__ import annotations

import pytest
from helpers import longest_method
from pyspark.sql import functions as F

from stratus.operators import exact_sum
from stratus.plans.star import batch_rows_core, fact_from_core
from stratus.schemas import DELIVERY_LINES_SCHEMA, OBSERVATIONS_TABLE_SCHEMA
from stratus.sources.text_feed import parse_lines

COMPILED_UP_TO = 8_000


@pytest.fixture
def planned_at_once(spark):
    """Plans show their code only if they are not changed while they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_line_parser_is_compiled(planned_at_once):
    # A line made up for the test.
    line = "3002,0,2024-01-01T00:00:00,4,2,,50500,-1.6,1026,1,PIER (3002),56.8,1.7,Coast,NORLAND"
    lines = planned_at_once.createDataFrame([(1, 2, line)], DELIVERY_LINES_SCHEMA)
    assert longest_method(parse_lines(lines)) < COMPILED_UP_TO


def test_keyed_fact_is_compiled(planned_at_once):
    row = (1, 2, 3002, 0, "2024-01-01T00:00:00", 4, 2, None, 50500, -1.6, 1026, 1, "PIER (3002)", 56.8, 1.7, "Coast", "NORLAND")
    rows = planned_at_once.createDataFrame([row], OBSERVATIONS_TABLE_SCHEMA).withColumn("dt", F.lit("20240101"))
    assert longest_method(fact_from_core(batch_rows_core(rows), ["dt"], keyed=rows)) < COMPILED_UP_TO


def test_sums_of_values_with_few_and_many_decimals(spark):
    values = [(0.1,), (0.2,), (-0.3,), (1.0005,), (2e12,), (None,), (float("inf"),)]
    assert spark.createDataFrame(values, "v double").select(exact_sum("v")).first()[0] == 2000000000001.001
    few = spark.createDataFrame([(0.1,), (0.2,)], "v double")
    assert few.select(exact_sum("v")).first()[0] == 0.3
    assert few.where("v > 1").select(exact_sum("v")).first()[0] is None
