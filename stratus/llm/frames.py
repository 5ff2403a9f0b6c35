"""Reading, storing and batching helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.session import fresh_folder

# Rows handled at a time inside a task, so memory follows the rows' size, not the partition's.
ROWS_AT_A_TIME = 1_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so an executor lost later costs a re-read and not a recomputation.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], dict]],
    schema: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply a function of Arrow batches to every row of ``df``.

    ``make`` is called once in each task and returns the function; that maps a batch of at
    most ``ROWS_AT_A_TIME`` rows to the output columns named in ``schema``. The columns
    ``also`` of ``df`` are passed on; that needs a function that returns a row for each.
    """
    spark_schema = StructType.fromDDL(schema)
    for column in also:
        spark_schema = spark_schema.add(column, df.schema[column].dataType)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(start, ROWS_AT_A_TIME)
                columns = {name: rows.column(name) for name in also} | function(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                        for f in arrow_schema
                        for c in [columns[f.name]]
                    ],
                    schema=arrow_schema,
                )

    return df.mapInArrow(run, spark_schema)
