"""Group-mode statistics and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import sized_lookup


def group_mode(df: DataFrame, value: str, group: Sequence[str], out: str = "mode") -> DataFrame:
    """Most frequent non-null ``value`` per group, counted over rows; ties go to the
    lowest value (code-point order for text). Groups with a null key or no non-null
    value are absent.

    Rows are first counted per (group, value) with a map-side partial aggregate, so a
    hot group is reduced before any shuffle; the mode is then picked per group from
    those few counts."""
    group = list(group)
    keyed = df.where(F.col(value).isNotNull())
    for g in group:
        keyed = keyed.where(F.col(g).isNotNull())
    counts = keyed.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*group).agg(
        F.min_by(F.col(value), F.struct(-F.col("__n"), F.col(value))).alias(out)
    )


def impute_group_mode(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    mode_col: str | None = None,
    max_broadcast_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Fill a null ``value`` with its group's mode (see ``group_mode``). Rows whose group
    key is null, or whose group has no non-null value, keep their null. Modes are counted
    over ``counted`` (``df`` by default): the same rows before costly steps, say.

    The mode table has one row per group; it is broadcast when its checked size allows,
    so the rows are not shuffled for the lookup. ``mode_col`` keeps the chosen mode."""
    group = list(group)
    modes = group_mode(df if counted is None else counted, value, group, out="__mode")
    modes = sized_lookup(modes) if max_broadcast_rows is None else sized_lookup(
        modes, max_broadcast_rows
    )
    joined = df.join(modes, group, "left")
    cols = [
        F.coalesce(F.col(value), F.col("__mode")).alias(value) if c == value else F.col(c)
        for c in df.columns
    ]
    if mode_col:
        cols.append(F.col("__mode").alias(mode_col))
    return joined.select(*cols)
