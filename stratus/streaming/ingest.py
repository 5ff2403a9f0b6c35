"""Continuous ingest of raw text deliveries with the batch parser and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import DELIVERY_LINES_SCHEMA, OBSERVATION_COLUMNS, OBSERVATIONS_TABLE_SCHEMA
from stratus.sources.text_feed import parsed_lines, rejected_lines, valid_rows
from stratus.streaming.common import new_run_folder, read_batches, run_available, table_stream, write_batch


def ingest_text_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse a stream of ``delivery_id, line_no, line`` rows into ``<out>/rows`` (valid
    typed rows) and ``<out>/quarantine`` (rejected lines with a reason). Each micro-batch
    is parsed once and written under its batch id, so a replay after a restart replaces
    its own output and no line is lost or repeated."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch)
        write_batch(valid_rows(parsed), f"{out}/rows", batch_id)
        write_batch(rejected_lines(parsed), f"{out}/quarantine", batch_id)

    run_available(lines, handle, checkpoint)


def stream_text_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the text delivery lines through the parser; return the ingested rows."""
    out, checkpoint = new_run_folder(spark, "text-ingest")
    lines = table_stream(spark, root, "delivery_lines", DELIVERY_LINES_SCHEMA)
    ingest_text_stream(lines, out, checkpoint)
    rows_schema = OBSERVATIONS_TABLE_SCHEMA
    return read_batches(spark, f"{out}/rows", rows_schema).select(
        "delivery_id", "line_no", *OBSERVATION_COLUMNS
    )
