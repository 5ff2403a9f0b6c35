"""Re-delivery resolution: which delivery of each file is current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import OBSERVATION_COLUMNS

ARRIVAL_ORDER = ["delivered_at", "delivery_id"]


def current_deliveries(deliveries: DataFrame, feed: str | None = None) -> DataFrame:
    """Manifest rows of the current delivery of each file: the latest ``delivered_at``,
    ties to the higher ``delivery_id``. ``feed`` limits the manifest to one feed first."""
    d = deliveries if feed is None else deliveries.where(F.col("feed") == feed)
    latest = d.groupBy("file_name").agg(
        F.max_by("delivery_id", F.struct(*ARRIVAL_ORDER)).alias("delivery_id")
    )
    return d.join(latest, ["file_name", "delivery_id"], "left_semi")


def current_typed_rows(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Observation rows of the current delivery of each typed file, with the delivery's
    ``dt`` and ``file_name``. Superseded deliveries vanish entirely, even rows their
    successor left out; rows of deliveries missing from the manifest are left out.

    The manifest has one row per delivered file, so the planner broadcasts it by its
    size on disk; the observations are never shuffled for this join."""
    cur = current_deliveries(deliveries, "typed").select("delivery_id", "dt", "file_name")
    rows = observations.join(cur, "delivery_id", "inner")
    return rows.select("delivery_id", "line_no", "dt", "file_name", *OBSERVATION_COLUMNS)
