"""First readings and monthly totals kept current while status files arrive.

Status files land as line tables (``file_name, line_no, line``), one or more
whole files per Parquet file, in any order. A streaming aggregation keeps, per
month, station and file, the first valid line: ``min(line_no)`` and the
counts at it (``min_by``), numeric buffers that Spark aggregates by hash, with
no sort of the arriving lines. A minimum does not depend on arrival order, so
a file that lands after a later one still wins, and a file delivered twice
changes nothing. The state lives in the checkpoint with the source's
progress, so a restart neither loses nor repeats a file.

Each micro-batch then, for the months it touched (see
:mod:`freedocks.streaming.changelog`):

1. appends its changed (month, station, file) rows to the ``station_files`` log;
2. picks each changed station's first file and appends it to the ``stations`` log;
3. recomputes those months' totals into the ``monthly`` log.

Steps 2 and 3 are Spark jobs over logs partitioned by month and pruned to the
touched months; their size is bounded by months, stations and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freedocks.operators.aggregation import network_totals, with_pct
from freedocks.operators.cleaning import valid_counts
from freedocks.sources.lines import LINE_SCHEMA, status_fields
from freedocks.streaming.changelog import append_changes, compact, read_current

FILE_KEYS = ("period", "station_id", "file_name")
STATION_KEYS = ("period", "station_id")
MONTH_KEYS = ("period",)
STATION_SCHEMA = "period STRING, station_id STRING, file_name STRING, line_no BIGINT, bikes INT, docks INT"
MONTH_SCHEMA = "period STRING, stations BIGINT, bikes BIGINT, docks BIGINT, pct DOUBLE"


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line-table files arriving anywhere below ``landing``, read as a stream with a fixed schema.

    Deliveries may land as their own sub-folders; every Parquet file below
    ``landing`` is read once, in the order the source discovers it. Copied files
    may keep old timestamps, so no file counts as too old to be new.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", "36500d").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def first_reading_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: the first valid reading per month, station and file seen so far."""
    valid = valid_counts(status_fields(lines), on_error="drop")
    return valid.groupBy(*FILE_KEYS).agg(
        F.min("line_no").alias("line_no"),
        F.min_by("bikes", "line_no").alias("bikes"),
        F.min_by("docks", "line_no").alias("docks"),
    )


def station_files_path(output_root: str) -> str:
    """Change log of the first line per month, station and file."""
    return os.path.join(output_root, "station_files")


def stations_path(output_root: str) -> str:
    """Change log of the first reading per month and station."""
    return os.path.join(output_root, "stations")


def monthly_path(output_root: str) -> str:
    """Change log of the monthly network totals."""
    return os.path.join(output_root, "monthly")


def current_first_readings(spark: SparkSession, output_root: str, periods: list[str] | None = None) -> DataFrame:
    """The current first reading of every month and station, or of the given months only."""
    where = None if periods is None else F.col("period").isin(periods)
    return read_current(spark, stations_path(output_root), STATION_KEYS, STATION_SCHEMA, where=where)


def current_monthly_pct(spark: SparkSession, output_root: str) -> DataFrame:
    """The current network free-dock percentage of every month."""
    return read_current(spark, monthly_path(output_root), MONTH_KEYS, MONTH_SCHEMA)


def compact_outputs(spark: SparkSession, output_root: str) -> dict[str, int | None]:
    """Snapshot the current view of each output log, so reads stay short as the logs grow.

    Run it from time to time, also while the stream runs; nothing is deleted.
    """
    return {
        "station_files": compact(spark, station_files_path(output_root), FILE_KEYS, STATION_SCHEMA),
        "stations": compact(spark, stations_path(output_root), STATION_KEYS, STATION_SCHEMA),
        "monthly": compact(spark, monthly_path(output_root), MONTH_KEYS, MONTH_SCHEMA),
    }


def _upsert(output_root: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        try:
            append_changes(changed, station_files_path(output_root), batch_id, partition_by=MONTH_KEYS)
            # The months a batch touched: at most one per month of the calendar, so the list is
            # small. As literals they prune the month-partitioned logs to those folders.
            touched = [r.period for r in changed.select("period").distinct().collect()]
            in_touched = F.col("period").isin(touched)
            candidates = read_current(
                spark, station_files_path(output_root), FILE_KEYS, STATION_SCHEMA, where=in_touched
            )
            first = F.min(F.struct("file_name", "line_no", "bikes", "docks")).alias("_first")
            firsts = candidates.groupBy(*STATION_KEYS).agg(first).select(*STATION_KEYS, "_first.*")
            changed_stations = firsts.join(changed.select(*STATION_KEYS).distinct(), list(STATION_KEYS), "left_semi")
            append_changes(changed_stations, stations_path(output_root), batch_id, partition_by=MONTH_KEYS)
            stations = current_first_readings(spark, output_root, periods=touched)
            totals = with_pct(network_totals(stations, by=MONTH_KEYS))
            append_changes(totals, monthly_path(output_root), batch_id)
        finally:
            changed.unpersist()

    return apply


def start_first_reading_stream(
    spark: SparkSession,
    landing: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job that keeps first readings and monthly totals current.

    ``checkpoint`` holds the source progress and the aggregation state; keep
    it with ``output_root`` on storage every executor reaches. With
    ``available_now`` the query processes what has landed and stops;
    otherwise it runs with ``processing_time`` triggers until stopped.
    ``state_partitions`` sizes the state store and the micro-batch shuffles
    (default: the session's ``spark.sql.shuffle.partitions``); it is fixed at
    the first start and kept in the checkpoint.
    """
    updates = first_reading_updates(read_line_stream(spark, landing, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(output_root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_partitions(writer, spark, state_partitions)


def start_with_partitions(writer, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    """Start a stream with its own shuffle partition count, leaving the session's setting as it was.

    A streaming query runs on a copy of the session taken when it starts, so
    the setting applies to that query alone.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
