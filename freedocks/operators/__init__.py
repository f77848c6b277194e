"""DataFrame operators: validation, first-reading selection, aggregation, ordering, trends."""

from freedocks.operators.aggregation import (
    missing_share_by_month,
    missing_share_by_station,
    month_summary,
    network_totals,
    with_pct,
)
from freedocks.operators.cleaning import (
    filter_min_fields,
    filter_valid,
    parse_counts,
    parse_errors,
    problem,
    project_status,
    valid_counts,
)
from freedocks.operators.ordering import sort_by_month, sort_by_station, with_position
from freedocks.operators.selection import first_per_station, pick_first
from freedocks.operators.trends import compare_years, fill_bad_months, split_period, usage_series

__all__ = [
    "compare_years",
    "fill_bad_months",
    "filter_min_fields",
    "filter_valid",
    "first_per_station",
    "missing_share_by_month",
    "missing_share_by_station",
    "month_summary",
    "network_totals",
    "parse_counts",
    "parse_errors",
    "pick_first",
    "problem",
    "project_status",
    "sort_by_month",
    "sort_by_station",
    "split_period",
    "usage_series",
    "valid_counts",
    "with_position",
    "with_pct",
]
