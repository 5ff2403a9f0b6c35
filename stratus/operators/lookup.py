"""Foreign-key lookup against a dimension, by dimension name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import sized_lookup


class DimensionLookupError(ValueError):
    """A foreign-key lookup was asked for something the dimension cannot answer."""


class UnknownDimensionError(DimensionLookupError):
    """No dimension is registered under the requested name."""


class MissingKeyMappingError(DimensionLookupError):
    """The column mapping does not cover every natural-key column of the dimension."""


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's natural-key columns, its id column and the default foreign-key name."""

    natural_key: tuple[str, ...]
    id_col: str
    fk_name: str


# The two dimensions of the star schema.
DIMENSIONS: dict[str, DimensionSpec] = {
    "geo_location": DimensionSpec(("Region", "Country"), "location_id", "fk_location_id"),
    "site": DimensionSpec(("ForecastSiteCode",), "site_id", "fk_site_id"),
}


def attach_foreign_key(
    df: DataFrame,
    dimension_name: str,
    dimension: DataFrame,
    fk_name: str | None = None,
    col_names: Mapping[str, str] | None = None,
    specs: Mapping[str, DimensionSpec] = DIMENSIONS,
) -> DataFrame:
    """Left-join ``df`` to ``dimension`` on its natural key and add the dimension id as
    ``fk_name``; a row without a match gets a null key. ``col_names`` maps each
    natural-key column of the dimension to the column of ``df`` holding it (identity by
    default). The dimension is reduced to distinct (natural key, id) pairs first, so a
    dimension with several attribute rows per key never multiplies ``df``'s rows.
    Errors are raised before any Spark job runs."""
    spec = specs.get(dimension_name)
    if spec is None:
        raise UnknownDimensionError(f"unknown dimension: {dimension_name!r}")
    mapping = dict(col_names) if col_names is not None else {c: c for c in spec.natural_key}
    missing = [c for c in spec.natural_key if c not in mapping]
    if missing:
        raise MissingKeyMappingError(
            f"mapping for dimension {dimension_name!r} lacks key columns {missing}"
        )
    fk = fk_name or spec.fk_name
    keys = dimension.select(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(spec.natural_key)],
        F.col(spec.id_col).alias("__id"),
    ).distinct()
    keys = sized_lookup(keys)
    cond = [df[mapping[c]] == F.col(f"__k{i}") for i, c in enumerate(spec.natural_key)]
    joined = df.join(keys, cond, "left")
    return joined.select(*df.columns, F.col("__id").alias(fk))
