"""Column helpers shared by the operators; all are built-in Spark expressions."""

from wattlens.functions.columns import (
    day_of,
    day_type,
    hour_of,
    in_band,
    is_weekend,
    month_key,
    nan_to_null,
    normalize_region,
    normalize_tariff_code,
    ratio,
    rnd,
    seconds_between,
    sum0,
    year_of,
)

__all__ = [
    "day_of",
    "day_type",
    "hour_of",
    "in_band",
    "is_weekend",
    "month_key",
    "nan_to_null",
    "normalize_region",
    "normalize_tariff_code",
    "ratio",
    "rnd",
    "seconds_between",
    "sum0",
    "year_of",
]
