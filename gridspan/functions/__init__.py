"""Column expressions shared by every job (all built-in, codegen friendly)."""

from gridspan.functions.calendar import (
    day_name,
    is_weekend,
    parse_short_date,
    season,
    year_bounds,
)
from gridspan.functions.numeric import (
    convert_units,
    floor_zero,
    format_measure,
    nan_to_null,
    round_half_even,
    row_mean,
)
from gridspan.functions.periods import (
    period_from_column_name,
    parse_period,
    period_code,
    period_label,
    periods_in_day,
    valid_period,
)

__all__ = [
    "convert_units",
    "day_name",
    "floor_zero",
    "format_measure",
    "is_weekend",
    "nan_to_null",
    "parse_period",
    "parse_short_date",
    "period_from_column_name",
    "period_code",
    "period_label",
    "periods_in_day",
    "round_half_even",
    "row_mean",
    "season",
    "valid_period",
    "year_bounds",
]
