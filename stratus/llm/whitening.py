"""Whitening of embeddings: uncorrelated coordinates of unit variance.

The covariance matrix is never formed, since that would square the rounding errors. Each task
reduces its centred rows, block by block, to the triangular factor of their QR decomposition.
Such a factor has at most as many rows as the vectors have entries and stands for all rows it
came from, so factors are reduced in the same way until one is left. Its singular values and
vectors give the variances and the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bidiagonal import leading_right_vectors
from stratus.llm.frames import map_rows, stored, table

COMPONENTS = 4
# Tasks that merge the factors of all others before the last one does.
MERGING_TASKS = 32


class Whitening(NamedTuple):
    """What ``fit_whitening`` learns. ``sums`` are those of each entry over the ``rows`` vectors."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray  # one row for each component
    total_variance: float

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.sums / self.rows
        return centred @ self.directions.T / np.sqrt(self.variances)


def is_finite_vector(vector: str) -> Column:
    """True for an array without null, NaN and infinite entries; null for a null array."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    return entries.astype(float).reshape(len(vectors), -1)


def _reduce_tasks(df: DataFrame, start: Callable[[], np.ndarray], add: Callable) -> DataFrame:
    """The rows of the matrix left by ``add(matrix, block)`` over each task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = start()
        for batch in batches:
            if batch.num_rows:
                matrix = add(matrix, as_matrix(batch.column(0)))
        if len(matrix):
            rows = pa.array(matrix.tolist(), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows], names=["vector"])

    return df.mapInArrow(run, "vector array<double>")


def _column_sums(vectors: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each entry, exact for whole numbers up to 2^53."""
    counted = _reduce_tasks(
        vectors,
        lambda: np.zeros((1, size + 1)),
        lambda sums, block: sums + np.append(block.sum(axis=0), len(block)),
    )
    each = counted.select(F.posexplode("vector").alias("entry", "part"))
    sums = np.zeros(size + 1)
    for entry, total in each.groupBy("entry").agg(F.sum("part")).collect():
        sums[entry] = total
    return int(sums[-1]), sums[:-1]


def fit_whitening(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn to whiten the vectors in column ``vector``, each different one counted once.

    Null vectors and those with null, NaN or infinite entries are ignored, and so are those of
    another length than most (the longer length, if two are equally common). There are fewer
    ``components`` if the vectors vary in fewer directions. None if there is no vector at all.
    """
    usable = df.select(F.col(vector).alias("vector")).where(is_finite_vector(vector))
    vectors = stored(usable.where(F.size("vector") > 0).distinct(), "distinct-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    size = usual["size"]
    vectors = vectors.where(F.size("vector") == size)
    rows, sums = _column_sums(vectors, size)
    mean = sums / rows

    def factor(df: DataFrame, centre: np.ndarray | float = 0.0) -> DataFrame:
        return _reduce_tasks(
            df,
            lambda: np.empty((0, size)),
            lambda above, block: np.linalg.qr(np.vstack([above, block - centre]), mode="r"),
        )

    last = factor(factor(factor(vectors, mean).repartition(MERGING_TASKS)).repartition(1))
    triangle = np.zeros((size, size))
    for i, row in enumerate(last.collect()):  # no more rows than entries
        triangle[i] = row["vector"]
    squares, directions = leading_right_vectors(triangle, components)
    return Whitening(rows, sums, squares / rows, directions, float((triangle**2).sum()) / rows)


def whiten(df: DataFrame, vector: str, model: Whitening, also: list[str]) -> DataFrame:
    """The whitened coordinates of every usable vector, in column ``whitened``, and columns ``also``.

    Vectors that ``fit_whitening`` ignores are left out. Repeated rows each get theirs.
    """
    usable = df.where(is_finite_vector(vector) & (F.size(vector) == len(model.sums)))

    def make():
        def convert(batch: pa.RecordBatch) -> dict:
            coordinates = model.coordinates(as_matrix(batch.column("__vector")))
            return {"whitened": coordinates.tolist()}

        return convert

    rows = usable.select(F.col(vector).alias("__vector"), *also)
    return map_rows(rows, make, "whitened array<double>", also=also)


def identity_error(df: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the different vectors' coordinates is from the identity."""
    distinct = df.select(vector).distinct()
    count = len(model.variances)
    coordinates = whiten(distinct, vector, model, also=[]).select(
        *[F.col("whitened")[i].alias(f"c{i}") for i in range(count)]
    )
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    measured = coordinates.agg(*[F.covar_pop(f"c{i}", f"c{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, measured))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened coordinates of all embeddings, whose entries are first rounded
    down to whole 256ths. ``deviation`` is the squared distance from the mean times the
    squared number of different vectors, null where 64 bits do not suffice for it."""
    embeddings = table(spark, root, "embeddings").where(is_finite_vector("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    embeddings = embeddings.select("vec_id", steps.alias("steps"))
    schema = (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    model = fit_whitening(embeddings, "steps")
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(embeddings, "steps", model)

    n = F.lit(model.rows).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    distances = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(
        distances, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d))
    )
    rows = embeddings.withColumn("deviation", deviation)
    rows = whiten(rows, "steps", model, also=["vec_id", "deviation"])
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened")
    ).select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        explained[F.col("position")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
