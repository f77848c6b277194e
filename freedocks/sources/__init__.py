"""Readers: line tables, status CSV files, the results sheet and written reports."""

from freedocks.sources.csv_files import CSV_ORDER, scan_monthly_files, scan_status_csv
from freedocks.sources.landing import land_status_lines
from freedocks.sources.lines import only_status_files, read_line_table, status_fields
from freedocks.sources.reports import scan_month_reports, scan_reports, scan_station_report
from freedocks.sources.results import scan_results

__all__ = [
    "CSV_ORDER",
    "land_status_lines",
    "only_status_files",
    "read_line_table",
    "scan_month_reports",
    "scan_monthly_files",
    "scan_reports",
    "scan_results",
    "scan_station_report",
    "scan_status_csv",
    "status_fields",
]
