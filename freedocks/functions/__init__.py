"""Column expressions shared by the jobs: field access, validation, percentages, calendar."""

from freedocks.functions.calendar import (
    MONTH_NAMES,
    base_name,
    month_name,
    period_month,
    period_of_file,
    period_year,
    year_of_file,
)
from freedocks.functions.fields import (
    BIKES,
    DOCKS,
    EBIKE,
    MECHANICAL,
    MIN_FIELDS,
    MISSING_TOKEN,
    STATION_ID,
    STRICT_INT_PATTERN,
    is_missing,
    is_strict_int,
    line_field,
    plain_count,
    split_fields,
    strict_int,
)
from freedocks.functions.pct import dock_pct, format_pct, parse_pct

__all__ = [
    "BIKES",
    "DOCKS",
    "EBIKE",
    "MECHANICAL",
    "MIN_FIELDS",
    "MISSING_TOKEN",
    "MONTH_NAMES",
    "STATION_ID",
    "STRICT_INT_PATTERN",
    "base_name",
    "dock_pct",
    "format_pct",
    "is_missing",
    "is_strict_int",
    "line_field",
    "month_name",
    "parse_pct",
    "period_month",
    "period_of_file",
    "period_year",
    "plain_count",
    "split_fields",
    "strict_int",
    "year_of_file",
]
