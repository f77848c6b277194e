"""Writers: the jobs' tab-separated text reports and the versioned results sheet."""

from freedocks.sinks.reports import sink_month_report, sink_station_report, sink_station_reports_by_month
from freedocks.sinks.sheet import read_sheet, write_sheet_version

__all__ = ["read_sheet", "sink_month_report", "sink_station_report", "sink_station_reports_by_month", "write_sheet_version"]
