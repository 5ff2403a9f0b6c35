"""Top-1 selection that keeps ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import sized_lookup
from stratus.session import checkpoint_root


def rows_at_extreme(
    df: DataFrame,
    value: str,
    group: Sequence[str] = (),
    largest: bool = True,
) -> DataFrame:
    """All rows whose ``value`` equals the maximum (or minimum) of their group, ties kept;
    null values never win. With no group the extreme is taken over the whole table.

    The extreme is a partial-then-final aggregate (one row per group), and the rows are
    matched to it with a semi join; the extremes table is broadcast when its checked size
    allows. Unlike a rank window, this never gathers a hot group into one task."""
    group = list(group)
    # The input is read twice (for the extremes and for the matching rows); materialise
    # it once in the checkpoint folder rather than recomputing its whole lineage.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    agg = F.max(value) if largest else F.min(value)
    if group:
        extremes = df.groupBy(*group).agg(agg.alias("__extreme"))
        extremes = extremes.select(
            *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group)], "__extreme"
        )
        extremes = sized_lookup(extremes)
        cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group)] + [
            F.col(value) == F.col("__extreme")
        ]
    else:
        # One row by construction, so broadcasting it is always safe.
        extremes = F.broadcast(df.agg(agg.alias("__extreme")))
        cond = [F.col(value) == F.col("__extreme")]
    return df.join(extremes, cond, "left_semi")
