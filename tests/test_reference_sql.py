"""Each job against its reference statement in DuckDB over the same tables."""

import pytest

from compare import assert_same
from stratus.plans import  star

# Jobs that report only faults, which the small tables need not hold.
MAY_BE_EMPTY = {"surrogate_key_collisions", "arrival_order_anomalies", "site_days_split_across_batches"}


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


def test_flagship_on_smallest_tables(spark, sf001):
    assert assert_same(star.hottest_day_report(spark, sf001), star.HOTTEST_DAY_REPORT_SQL, sf001) >= 1
