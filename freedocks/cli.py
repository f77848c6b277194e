"""Run a job by name with an input and an output path.

    python -m freedocks.cli month_dock_report  <input> <output> [--on-error drop] [--pooled]
    python -m freedocks.cli station_dock_report <input> <output>
    python -m freedocks.cli station_dock_report_by_month <input> <output>
    python -m freedocks.cli usage_series <input> <output>
    python -m freedocks.cli usage_sheet_upsert <input> <sheet_root> [--seed <sheet.parquet|sheet.csv>]
    python -m freedocks.cli land_lines <csv files> <line_table.parquet>
    python -m freedocks.cli merge_deliveries <line_table.parquet> <readings_root>
    python -m freedocks.cli status_ingest <landing> <output_root> [--continuous]
    python -m freedocks.cli first_reading_stream <landing> <output_root> [--continuous]

``<input>`` is either a Parquet line table (``file_name, line_no, line``) or
CSV status files (a file, a folder of year folders, or a glob). The output path
must not exist, except for ``usage_sheet_upsert``, whose output is a versioned
sheet folder that gains a version per run (``--seed`` loads the hand-kept
sheet as its first version), for ``merge_deliveries``, which replaces whole
months of the readings it finds there, and for the two streaming jobs, which read
line-table files landing below ``<landing>`` and keep their outputs and
checkpoints under ``<output_root>`` across runs: each run processes what has
landed and stops, or with ``--continuous`` keeps running. The job's wall time
is printed to standard error.
"""

from __future__ import annotations

import argparse
import os
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import period_of_file
from freedocks.operators.selection import LINE_ORDER
from freedocks.plans import availability, redelivery, usage
from freedocks.session import build_session, shared_dir
from freedocks.sinks.reports import sink_month_report, sink_station_report, sink_station_reports_by_month
from freedocks.sinks.sheet import current_sheet_version, read_sheet, write_sheet_version
from freedocks.sources.csv_files import CSV_ORDER, scan_monthly_files, scan_status_csv
from freedocks.sources.landing import land_status_lines
from freedocks.sources.lines import STATUS_SUFFIX, only_status_files, read_line_table, status_fields
from freedocks.sources.results import as_sheet, scan_results
from freedocks.streaming.first_readings import start_first_reading_stream
from freedocks.streaming.ingest import start_status_ingest
from freedocks.streaming.silences import start_silence_stream


def _fields(spark: SparkSession, path: str, keep_headers: bool = False) -> tuple[DataFrame, tuple[str, ...]]:
    if path.rstrip("/").endswith(".parquet"):
        return status_fields(read_line_table(spark, path), keep_headers=keep_headers), LINE_ORDER
    if path.endswith(".csv") or any(ch in path for ch in "*?["):
        raw = scan_status_csv(spark, path)
        return raw.withColumn("period", period_of_file("file_name")), CSV_ORDER
    return scan_monthly_files(spark, path), CSV_ORDER


def month_dock_report(spark: SparkSession, src: str, out: str, on_error: str, pooled: bool = False) -> None:
    """The month job: one ``mes`` report line per month, each in its ``period=`` folder.

    With ``pooled`` everything given is one input, as when the job is pointed
    at a single file or folder: one station pick across it and one report line
    written straight into ``out``.
    """
    parquet = src.rstrip("/").endswith(".parquet")
    fields, order = _fields(spark, src, keep_headers=parquet)
    if pooled:
        sink_month_report(availability.network_dock_pct(fields, on_error=on_error, order_by=order), out, period_col=None)
        return
    table = availability.month_dock_table(fields, on_error=on_error, order_by=order)
    if not parquet:
        # A file that holds only its header has no row in a CSV scan, but its month gets a report too.
        months = sorted({(os.path.basename(name)[:7],) for name in fields.inputFiles()})
        table = spark.createDataFrame(months, "period STRING").join(table, "period", "left")
    sink_month_report(table, out)


def station_dock_report(spark: SparkSession, src: str, out: str, on_error: str) -> None:
    """The station job: one tab-separated report over every input line."""
    fields, order = _fields(spark, src)
    sink_station_report(availability.station_dock_pct(fields, on_error=on_error, order_by=order), out)


def station_dock_report_by_month(spark: SparkSession, src: str, out: str, on_error: str) -> None:
    """The station job per month: one report per ``period=`` folder."""
    fields, order = _fields(spark, src)
    stations = availability.station_dock_pct(fields, by=("period",), on_error=on_error, order_by=order)
    sink_station_reports_by_month(stations, out)


def usage_series(spark: SparkSession, src: str, out: str, on_error: str) -> None:
    """The whole workflow: the results table of filled monthly percentages, as Parquet."""
    fields, order = _fields(spark, src, keep_headers=src.rstrip("/").endswith(".parquet"))
    series = usage.usage_series_from_status(fields, on_error=on_error, order_by=order)
    usage.results_table(series).write.mode("errorifexists").parquet(out)


def usage_sheet_upsert(spark: SparkSession, src: str, out: str, on_error: str, seed: str | None = None) -> None:
    """Merge freshly computed monthly percentages into the versioned results sheet at ``out``."""
    if seed and not current_sheet_version(spark, out):
        fmt = "csv" if seed.endswith(".csv") else "parquet"
        write_sheet_version(as_sheet(scan_results(spark, seed, format=fmt)), out)
    fields, order = _fields(spark, src)
    computed = availability.monthly_dock_pct(fields, on_error=on_error, order_by=order).select("period", "pct")
    current = read_sheet(spark, out).select(F.col("ano_mes").alias("period"), F.col("porcentaje").alias("pct"))
    merged = usage.upsert_usage_sheet(computed, current).drop("source")
    # Materialise the merge before writing next to the version it was read from.
    write_sheet_version(merged.checkpoint(), out)


def status_ingest(spark: SparkSession, landing: str, out: str, continuous: bool = False) -> None:
    """Land status line files as the typed table by month, with malformed lines quarantined."""
    queries = start_status_ingest(
        spark,
        landing,
        os.path.join(out, "table"),
        os.path.join(out, "quarantine"),
        os.path.join(out, "_checkpoints"),
        available_now=not continuous,
    )
    if continuous:
        # Returns or fails as soon as either stream does, so that a failure of one never goes unnoticed.
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def first_reading_stream(spark: SparkSession, landing: str, out: str, continuous: bool = False) -> None:
    """Keep first readings and monthly totals current under ``out``."""
    query = start_first_reading_stream(
        spark,
        landing,
        out,
        os.path.join(out, "_checkpoint"),
        available_now=not continuous,
        processing_time="1 minute",
    )
    query.awaitTermination()


def silence_stream(spark: SparkSession, landing: str, out: str, continuous: bool = False) -> None:
    """Keep alerts for stations that stop reporting current under ``out``."""
    start_silence_stream(spark, landing, out, os.path.join(out, "_checkpoint"), available_now=not continuous).awaitTermination()


def land_lines(spark: SparkSession, src: str, out: str, on_error: str) -> None:
    """Write the status files below ``src`` as a line table with exact line numbers."""
    land_status_lines(spark, src, suffix=STATUS_SUFFIX).write.mode("errorifexists").parquet(out)


def merge_deliveries(spark: SparkSession, src: str, out: str, on_error: str) -> None:
    """Merge a line table of status files into the readings kept by month at ``out``."""
    redelivery.merge_deliveries(only_status_files(read_line_table(spark, src)), out)


STREAMS = {"status_ingest": status_ingest, "first_reading_stream": first_reading_stream, "silence_stream": silence_stream}

JOBS = {
    "month_dock_report": month_dock_report,
    "station_dock_report": station_dock_report,
    "station_dock_report_by_month": station_dock_report_by_month,
    "usage_series": usage_series,
    "usage_sheet_upsert": usage_sheet_upsert,
    "land_lines": land_lines,
    "merge_deliveries": merge_deliveries,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, start a session and run the named job."""
    parser = argparse.ArgumentParser(prog="freedocks", description="Run a dock-availability job by name.")
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS]))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--on-error", choices=("fail", "drop"), default="fail")
    parser.add_argument("--master", default=None)
    parser.add_argument("--seed", default=None, help="results sheet to load as the first version (usage_sheet_upsert)")
    parser.add_argument("--continuous", action="store_true", help="keep a streaming job running")
    parser.add_argument("--pooled", action="store_true", help="month_dock_report: one report line over all input")
    args = parser.parse_args(argv)
    spark = build_session(f"freedocks-{args.job}", master=args.master)
    shared_dir(spark)
    started = time.monotonic()
    if args.job == "usage_sheet_upsert":
        usage_sheet_upsert(spark, args.input, args.output, args.on_error, seed=args.seed)
    elif args.job == "month_dock_report":
        month_dock_report(spark, args.input, args.output, args.on_error, pooled=args.pooled)
    elif args.job in STREAMS:
        STREAMS[args.job](spark, args.input, args.output, continuous=args.continuous)
    else:
        JOBS[args.job](spark, args.input, args.output, args.on_error)
    print(f"{args.job} finished in {time.monotonic() - started:.1f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
