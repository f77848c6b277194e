"""Writing the jobs' text reports.

Reports are tab-separated text with no quoting. Writers refuse an existing
output path (Spark's ``errorifexists`` mode) rather than overwrite it. One
report is one file, so its rows are gathered by a shuffle into one task after
all the upstream work has run in parallel; a report holds one line per station
or per month, a size fixed by the network, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.plans.availability import month_report_line

STATION_REPORT_HEADER = ("STATION ID", "% Docks Available")


def _header_line() -> F.Column:
    return F.lit("\t".join(STATION_REPORT_HEADER))


def station_report_lines(stations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The lines of station reports: ``*by, _rank, value`` with the header at rank 0.

    ``stations`` holds ``station_id`` and ``pct_text``; rows are ranked by the
    UTF-8 bytes of the station id, so ``1 < 10 < 2``. There is one header per
    ``by`` group.
    """
    body = stations.select(*by, F.lit(1).alias("_rank"), "station_id", F.concat_ws("\t", "station_id", "pct_text").alias("value"))
    if by:
        headers = stations.select(*by).distinct()
    else:
        headers = stations.sparkSession.range(1).select()
    header = headers.select(*by, F.lit(0).alias("_rank"), F.lit(None).cast("string").alias("station_id"), _header_line().alias("value"))
    return header.unionByName(body)


def sink_station_report(stations: DataFrame, path: str) -> None:
    """Write the station job's report: a header, then one line per station in id order.

    One file with one header, at any parallelism of the job that built
    ``stations`` (``station_id`` and ``pct_text``).
    """
    lines = station_report_lines(stations).repartition(1).sortWithinPartitions("_rank", "station_id")
    lines.select("value").write.mode("errorifexists").text(path)


def sink_station_reports_by_month(stations: DataFrame, path: str, period_col: str = "period") -> None:
    """Write one station report per month, in ``period=YYYY_MM`` folders.

    Each month's report is one file: its header, then its stations in id
    order. Months are spread over tasks by a shuffle on the month.
    """
    lines = station_report_lines(stations, by=(period_col,))
    ordered = lines.repartition(period_col).sortWithinPartitions(period_col, "_rank", "station_id")
    ordered.select(period_col, "value").write.mode("errorifexists").partitionBy(period_col).text(path)


def sink_month_report(totals: DataFrame, path: str, period_col: str | None = "period") -> None:
    """Write the month job's one-line report, ``mes``, a tab and the percentage.

    With ``period_col`` each month gets its own ``period=YYYY_MM`` folder
    holding its single line; without it ``totals`` must be one row.
    """
    line = month_report_line("pct").alias("value")
    if period_col is None:
        totals.select(line).repartition(1).write.mode("errorifexists").text(path)
        return
    out = totals.select(period_col, line).repartition(period_col)
    out.write.mode("errorifexists").partitionBy(period_col).text(path)
