"""Group means that count missing readings as zero."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Readings carry one decimal and interpolated ones two; sums are taken exactly at this
# scale so that the result does not depend on the order rows are added in.
DEFAULT_SUM_SCALE = 3
# Infinite readings, and others of this size, are no readings: they count as missing.
UNUSABLE_FROM = 1e30
# Whole numbers below this can be added up for billions of rows.
WHOLE_BELOW = 1e9


def usable(c: Column | str) -> Column:
    """The value, or null if it is too large to be summed exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) < UNUSABLE_FROM, c)


def exact_sum(
    c: Column | str, scale: int = DEFAULT_SUM_SCALE, over: WindowSpec | None = None
) -> Column:
    """Sum of a double column computed in fixed-point decimal, as a double; ``over`` a window, if given.

    Values with up to ``scale`` decimals are added as whole numbers of the last decimal, which is
    many times faster than adding decimals and gives the same sum. Others are rounded to decimals."""
    total = (lambda v: F.sum(v)) if over is None else (lambda v: F.sum(v).over(over))
    value, unit = usable(c), F.lit(float(10**scale))
    steps = F.rint(value * unit)
    is_whole = (steps / unit == value) & (F.abs(steps) < WHOLE_BELOW)
    whole = total(F.when(is_whole, steps).cast("bigint"))
    rest = total(F.when(~is_whole, value).cast(T.DecimalType(38, scale)))
    whole_decimal = F.coalesce(whole, F.lit(0)).cast(T.DecimalType(19, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(rest.isNull(), whole / unit).otherwise((rest + whole_decimal).cast("double"))


def exact_mean(c: Column | str, scale: int = DEFAULT_SUM_SCALE) -> Column:
    """Mean of the non-null values with an exact sum; null when there are none."""
    n = F.count(usable(c))
    return F.when(n > 0, exact_sum(c, scale) / n)


def with_zero_filled_mean(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    mean_col: str = "avg_temp",
    count_col: str = "count_temp",
    scale: int = DEFAULT_SUM_SCALE,
) -> DataFrame:
    """Add, on every row, the group's sum of non-null values divided by the number of
    rows (missing readings count as zero) and the number of non-null values. The mean
    is null when the group has no value. A group with readings on only some rows is
    pulled down on purpose: a sparse day should not look as warm as a full one.

    The window has no ordering, so both values are whole-group values."""
    w = Window.partitionBy(*group)
    n_values = F.count(usable(value)).over(w)
    n_rows = F.count(F.lit(1)).over(w)
    total = exact_sum(value, scale, over=w)
    return df.withColumn(count_col, n_values).withColumn(
        mean_col, F.when(F.col(count_col) > 0, total / n_rows)
    )
