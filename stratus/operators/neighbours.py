"""Previous and next values along a long ordered sequence, computed in segments.

A plain ``lag``/``lead`` window over a whole series puts the series in one task, and one
station (or a whole batch, for sequences that cross stations) may hold a large share of
all rows. Here the sequence is cut into nested segments: rows are windowed only within
their innermost segment (a station's day, say), and the values just outside a segment's
edges come from small per-segment summary tables (first and last value of every
segment), which are themselves windowed within their parent segment. Each window then
holds one segment, and each summary is orders of magnitude smaller than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.spreading import row_order, spread_by

_FIRST = "__seg_first"
_LAST = "__seg_last"
_PREV = "__seg_prev"
_NEXT = "__seg_next"
_AT = "__seg_at"
_SIDE = "__seg_side"
_PART = "__seg_part"


def _order_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _resolve(
    table: DataFrame,
    parent_keys: list[str],
    order_cols: list[str],
    parent: DataFrame | None,
) -> DataFrame:
    """Add the value before the segment's first row (``_PREV``) and after its last row
    (``_NEXT``). Within its parent they come from the neighbouring segments; at the
    parent's edges from the parent's own ``_PREV``/``_NEXT`` (when there is a parent)."""
    w = Window.partitionBy(*parent_keys).orderBy(*order_cols) if parent_keys else Window.orderBy(
        *order_cols
    )
    out = (
        table.withColumn("__lag", F.lag(_LAST).over(w))
        .withColumn("__lead", F.lead(_FIRST).over(w))
        .withColumn("__has_lag", F.lag(F.lit(True)).over(w).isNotNull())
        .withColumn("__has_lead", F.lead(F.lit(True)).over(w).isNotNull())
    )
    if parent is None:
        return out.select(
            *table.columns, F.col("__lag").alias(_PREV), F.col("__lead").alias(_NEXT)
        )
    p = parent.select(*parent_keys, F.col(_PREV).alias("__p_prev"), F.col(_NEXT).alias("__p_next"))
    out = out.join(p, parent_keys, "left")
    return out.select(
        *table.columns,
        F.when(F.col("__has_lag"), F.col("__lag")).otherwise(F.col("__p_prev")).alias(_PREV),
        F.when(F.col("__has_lead"), F.col("__lead")).otherwise(F.col("__p_next")).alias(_NEXT),
    )


def _segments(
    df: DataFrame, value: str, within: Sequence[str], levels: Sequence[Sequence[str]], order: Sequence[str]
) -> tuple[DataFrame, int, DataFrame, list[str]]:
    """The rows with their place in ``order`` (``_AT``), their number, one row per innermost segment
    with its first and last value and those just outside it, and the columns that name a segment."""
    within = list(within)
    levels = [list(level) for level in levels]
    if not levels:
        raise ValueError("neighbours need at least one segment level")
    keys: list[list[str]] = []
    acc = list(within)
    for level in levels:
        acc = acc + level
        keys.append(list(acc))

    # The first and last value of each segment are aggregated where the rows are read, so their
    # shuffle carries one row per segment and task.
    place, n_rows = row_order(df, list(order))
    placed = df.withColumn(_AT, place)
    tables: list[DataFrame] = [df] * len(levels)
    tables[-1] = placed.groupBy(*keys[-1]).agg(
        F.min_by(value, _AT).alias(_FIRST), F.max_by(value, _AT).alias(_LAST)
    )
    for k in range(len(levels) - 2, -1, -1):
        child_order = _order_struct(levels[k + 1])
        tables[k] = tables[k + 1].groupBy(*keys[k]).agg(
            F.min_by(F.col(_FIRST), child_order).alias(_FIRST),
            F.max_by(F.col(_LAST), child_order).alias(_LAST),
        )

    # Resolve the values outside each segment's edges, outermost first.
    resolved: DataFrame | None = None
    for k in range(len(levels)):
        parent_keys = within if k == 0 else keys[k - 1]
        resolved = _resolve(tables[k], parent_keys, levels[k], resolved)
    assert resolved is not None
    return placed, n_rows, resolved, keys[-1]


def with_neighbours(
    df: DataFrame,
    value: str,
    within: Sequence[str],
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    prev_col: str = "prev_value",
    next_col: str = "next_value",
) -> DataFrame:
    """Add the ``value`` of the previous and next row of each row's sequence.

    A sequence is all rows sharing ``within`` (never crossed), ordered by the columns of
    ``levels`` (outermost first) and then ``order``. Rows are windowed per innermost
    segment ``within + levels[0] + ... + levels[-1]``; ``levels`` must be non-empty. At a
    sequence's ends the neighbour is null. Ties in the full ordering are resolved
    arbitrarily, so the order should be total (or tied rows equal).
    """
    placed, n_rows, segments, keys = _segments(df, value, within, levels, order)
    # The full rows are shuffled once, by innermost segment, for the row window.
    w = Window.partitionBy(*keys).orderBy(_AT)
    rows = (
        spread_by(placed, keys, n_rows).withColumn("__lag", F.lag(value).over(w))
        .withColumn("__lead", F.lead(value).over(w))
        .withColumn("__has_lag", F.lag(F.lit(True)).over(w).isNotNull())
        .withColumn("__has_lead", F.lead(F.lit(True)).over(w).isNotNull())
    )
    edges = segments.select(*keys, F.col(_PREV).alias("__e_prev"), F.col(_NEXT).alias("__e_next"))
    rows = rows.join(edges, keys, "left")
    return rows.select(
        *df.columns,
        F.when(F.col("__has_lag"), F.col("__lag")).otherwise(F.col("__e_prev")).alias(prev_col),
        F.when(F.col("__has_lead"), F.col("__lead")).otherwise(F.col("__e_next")).alias(next_col),
    )


def fill_isolated_gaps(
    df: DataFrame,
    value: str,
    within: Sequence[str],
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    out: str | None = None,
    gather_by: Sequence[str] | None = None,
    parts: int = 1,
) -> DataFrame:
    """Replace a null ``value`` by the mean of its previous and next rows' values, taken
    before any filling, when both rows exist and both values are non-null. Runs of two
    or more nulls and nulls at a sequence's ends stay null; elapsed time is ignored.

    A segment's rows share a task afterwards. With ``gather_by``, some of its columns, so do all rows
    that are equal in these, or rather each of ``parts`` groups of their segments.

    Only a segment that begins or ends with a gap needs a value from outside. It comes as one more
    row at that end, so the rows are not joined with the segments."""
    out = out or value
    placed, n_rows, segments, keys = _segments(df, value, within, levels, order)
    end = lambda side, edge, beyond: F.when(
        F.col(edge).isNull(), F.struct(F.lit(side).alias(_SIDE), F.col(beyond).alias(value))
    )
    both = F.array(end(0, _FIRST, _PREV), end(2, _LAST, _NEXT))
    ends = segments.dropna(subset=keys).select(*keys, F.explode(both).alias("__end")).select(*keys, "__end.*")
    ends = ends.where(F.col(value).isNotNull())
    rows = placed.withColumn(_SIDE, F.lit(1)).unionByName(ends, allowMissingColumns=True)
    if gather_by is None:
        together = keys
    else:
        rows = rows.withColumn(_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)))
        together = [*gather_by, _PART]
    w = Window.partitionBy(*keys, *[c for c in together if c not in keys]).orderBy(_SIDE, _AT)
    mean = (F.lag(value).over(w) + F.lead(value).over(w)) / F.lit(2.0)
    rows = spread_by(rows, together, n_rows).withColumn("__mean", mean).where(F.col(_SIDE) == 1)
    filled = F.coalesce(F.col(value), F.col("__mean"))
    cols = [filled.alias(out) if c == out else F.col(c) for c in df.columns]
    if out not in df.columns:
        cols.append(filled.alias(out))
    return rows.select(*cols)
