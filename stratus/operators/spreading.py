"""Sorting many rows in memory: bounded tasks, and orders that are one number."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task sorts so many rows of some hundred bytes in a few hundred MB.
ROWS_PER_TASK = 500_000
# Fewer rows than this are not worth a task of their own.
LEAST_ROWS = 10_000
WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def tasks_for(rows: int, cores: int) -> int:
    """The tasks to sort ``rows`` with: all cores if it is worth it, more if they would be too large."""
    return max(1, min(cores, math.ceil(rows / LEAST_ROWS)), math.ceil(rows / ROWS_PER_TASK))


def spread_by(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with the rows of each key in one task, and a bounded number of rows in most tasks.
    ``rows`` is their number, if it is known.

    Left alone, Spark joins small partitions by their compressed size. Readings compress to a few
    bytes a row and take some hundred when they are sorted, so such tasks spill to disk."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks_for(df.count() if rows is None else rows, cores), *keys)


def row_order(df: DataFrame, order: Sequence[str]) -> tuple[Column, int]:
    """A column that orders the rows of ``df`` as the columns ``order`` do, and their number.

    It is never null; nulls in ``order`` come first. Whole numbers are packed into one ``bigint`` by
    the ranges they have in ``df``: sorts compare it fast, and the first or last value of a group is
    then found by hashing, where a struct would have all rows sorted. Other columns, and ranges that
    do not fit, give a struct."""
    types = dict(df.dtypes)
    whole = [c for c in order if types[c] in WHOLE_NUMBERS]
    bounds = [f(c) for c in whole for f in (F.min, F.max)]
    rows, *found = df.agg(F.count(F.lit(1)), *bounds).first()
    place, size = F.lit(0).cast("bigint"), 1
    for c, low, high in zip(whole, found[::2], found[1::2]):
        low, high = (0, 0) if low is None else (low, high)
        size *= high - low + 2
        if size >= 2**63:
            break
        steps = F.col(c).cast("bigint") - F.lit(low).cast("bigint") + 1
        place = place * F.lit(high - low + 2).cast("bigint") + F.coalesce(steps, F.lit(0).cast("bigint"))
    packed = len(whole) == len(order) and size < 2**63
    return (place if packed else F.struct(*order)), rows
