"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import checkpoint_root

# Derived lookup tables at or below this many rows are broadcast; larger ones are joined
# by shuffle (with adaptive execution free to re-plan at run time).
DEFAULT_BROADCAST_ROWS = 200_000


def sized_lookup(
    lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, otherwise: str | None = None
) -> DataFrame:
    """Materialise a small derived table and mark it for broadcast only if it proves small.

    The table is checkpointed to the session's shared checkpoint folder, which cuts its
    lineage (and survives executor loss) and lets its row count be checked cheaply. Above
    ``max_rows`` it is returned unmarked, so the planner uses a shuffle join instead,
    or with the join hint ``otherwise``.
    """
    checkpoint_root(lookup.sparkSession)
    materialised = lookup.checkpoint(eager=True)
    n = materialised.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(materialised)
    return materialised.hint(otherwise) if otherwise else materialised
