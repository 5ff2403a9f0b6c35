"""Column functions: each takes and returns a ``Column`` built from Spark built-ins."""

from stratus.functions.scalar import (
    batch_month,
    clean_reading,
    date_month,
    day_night,
    event_time,
    hour_label,
    map_to_json,
    natural_key,
    observation_date,
    plain_name,
    strict_hour_label,
    strip_code_suffix,
    surrogate_key,
)

__all__ = [
    "batch_month",
    "clean_reading",
    "date_month",
    "day_night",
    "event_time",
    "hour_label",
    "map_to_json",
    "natural_key",
    "observation_date",
    "plain_name",
    "strict_hour_label",
    "strip_code_suffix",
    "surrogate_key",
]
