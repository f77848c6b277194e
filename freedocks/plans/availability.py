"""The dock-availability jobs as DataFrame plans.

Each function takes the positional fields of status lines and returns a lazy
DataFrame; nothing is collected. Fields come from a line table
(:func:`~freedocks.sources.lines.status_fields`, ordered by ``file_name,
line_no``) or from CSV files (:func:`~freedocks.sources.csv_files.scan_monthly_files`,
which adds the month, ordered by ``CSV_ORDER``).

* The **month job**: over one valid reading per station, the share of docks
  that are free in the whole network, ``sum(docks) / (sum(bikes) +
  sum(docks)) * 100`` (a ratio of sums, not a mean of ratios).
* The **station job**: the free-dock share of each station from its first
  reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freedocks.functions import dock_pct, format_pct, strict_int
from freedocks.operators.aggregation import month_check, month_summary, network_totals, typed_status, with_pct
from freedocks.operators.cleaning import all_strict, check_on_error
from freedocks.operators.selection import LINE_ORDER, first_per_station

REPORT_KEY = "mes"

COUNTS_MESSAGE = "a status line has a bikes or docks value that is not a strict integer"


def month_report_line(pct: str = "pct") -> F.Column:
    """The month job's output line: ``mes``, a tab and the percentage text."""
    return F.concat(F.lit(REPORT_KEY + "\t"), format_pct(pct))


def first_valid_readings(
    fields: DataFrame,
    by: Sequence[str] = ("period",),
    on_error: str = "fail",
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """The first valid reading of each station per ``by`` group (the month job's pick).

    Lines missing a station, bikes or docks value are never picked; a present
    value that is not a strict integer stops the job, or with
    ``on_error="drop"`` is never picked either. Station ids stay text. Returns
    ``*by, station_id, *order_by, bikes, docks`` with the counts as INT.
    """
    typed = typed_status(fields, by, order_by)
    return first_per_station(typed, order_by=order_by, by=by, keep=F.col("_valid"), check=month_check(on_error))


def network_dock_pct(
    fields: DataFrame,
    by: Sequence[str] = (),
    on_error: str = "fail",
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """The month job: ``stations, bikes, docks, pct`` over one valid reading per station.

    With no ``by`` the input is pooled into one row, which exists even for
    empty input (zero sums, NULL ``pct``).
    """
    picked = first_valid_readings(fields, by=by, on_error=on_error, order_by=order_by)
    return with_pct(network_totals(picked, by=by))


def monthly_dock_pct(fields: DataFrame, on_error: str = "fail", order_by: Sequence[str] = LINE_ORDER) -> DataFrame:
    """The month job for every month in one scan: ``period, stations, bikes, docks, pct``.

    A month with no valid reading has no row; :func:`month_dock_table` keeps it.
    """
    return network_dock_pct(fields, by=("period",), on_error=on_error, order_by=order_by)


def month_dock_table(
    fields: DataFrame,
    by: Sequence[str] = ("period",),
    on_error: str = "fail",
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """One month-job result per group that has a file, with its report line.

    ``fields`` should keep header lines (``status_fields(keep_headers=True)``)
    so that a file without a valid reading still yields its row, with zero
    sums and a ``NaN %`` report.
    """
    summary = month_summary(fields, by=by, order_by=order_by, on_error=on_error)
    return summary.select(*by, "stations", "bikes", "docks", "pct", month_report_line().alias("report_line"))


def station_dock_pct(
    fields: DataFrame,
    by: Sequence[str] = (),
    on_error: str = "fail",
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """The station job: ``*by, station_id, bikes, docks, pct, pct_text`` from each station's first reading.

    There is no missing-value filter: every data line's counts must be strict
    integers or the job stops (``on_error="drop"`` skips the line instead).
    The station key is the raw id text, the empty string when absent, so
    ``NA``, ``7`` and ``07`` are three stations.
    """
    check_on_error(on_error)
    data = F.col("is_data") if "is_data" in fields.columns else F.lit(True)
    counts_ok = all_strict(("bikes", "docks"))
    typed = fields.select(
        *by,
        *order_by,
        F.coalesce("station_id", F.lit("")).alias("station_id"),
        strict_int("bikes").alias("bikes"),
        strict_int("docks").alias("docks"),
        (data & counts_ok).alias("_ok"),
        data.alias("_data"),
    )
    check = None if on_error == "drop" else (F.col("_ok") | ~F.col("_data"), F.lit(COUNTS_MESSAGE))
    picked = first_per_station(typed, order_by=order_by, by=by, keep=F.col("_ok"), check=check)
    pct = dock_pct("bikes", "docks")
    return picked.select(*by, "station_id", "bikes", "docks", pct.alias("pct"), format_pct(pct).alias("pct_text"))


def line_dock_pct(fields: DataFrame) -> DataFrame:
    """The free-dock share of every single reading whose counts are strict integers.

    Lines with other counts give no row; negative counts are not checked.
    """
    ok = fields.where(all_strict(("bikes", "docks")))
    typed = ok.select("file_name", "line_no", strict_int("bikes").alias("bikes"), strict_int("docks").alias("docks"))
    pct = dock_pct("bikes", "docks")
    return typed.select("*", pct.alias("pct"), format_pct(pct).alias("pct_text"))


def delivery_dock_pct(fields: DataFrame) -> DataFrame:
    """The month job per delivery folder, with the change from the latest earlier delivery that has a figure.

    ``fields`` should keep header lines, so that a delivered file without
    readings keeps its row. Values that aren't strict integers are skipped.
    """
    by = ("delivery", "period")
    delivered = fields.withColumn("delivery", F.substring_index("file_name", "/", 1))
    table = month_summary(delivered, by=by, on_error="drop").select(*by, "stations", "bikes", "docks", "pct")
    earlier = Window.partitionBy("period").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("change", F.col("pct") - F.last("pct", ignorenulls=True).over(earlier))
