"""Generic DataFrame operators, parameterised by column names."""

from stratus.operators.imputation import group_mode, impute_group_mode
from stratus.operators.joins import sized_lookup
from stratus.operators.lookup import (
    DIMENSIONS,
    DimensionSpec,
    MissingKeyMappingError,
    UnknownDimensionError,
    attach_foreign_key,
)
from stratus.operators.means import exact_mean, exact_sum, with_zero_filled_mean
from stratus.operators.neighbours import fill_isolated_gaps, with_neighbours
from stratus.operators.ranking import rows_at_extreme
from stratus.operators.spreading import row_order, spread_by, tasks_for

__all__ = [
    "DIMENSIONS",
    "DimensionSpec",
    "MissingKeyMappingError",
    "UnknownDimensionError",
    "attach_foreign_key",
    "exact_mean",
    "exact_sum",
    "fill_isolated_gaps",
    "group_mode",
    "impute_group_mode",
    "row_order",
    "rows_at_extreme",
    "sized_lookup",
    "spread_by",
    "tasks_for",
    "with_neighbours",
    "with_zero_filled_mean",
]
