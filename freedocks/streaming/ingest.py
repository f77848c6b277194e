"""Landing raw status files as a typed readings table, with safe restarts.

Two streaming queries read the landing folder: one writes every data line as
a typed reading, partitioned by month, and one writes the malformed lines
(with file, line number and raw text) to a quarantine folder. Both use Spark's
file sink, whose commit log makes each micro-batch's files visible exactly
once: a restart after a stop resumes from the checkpoint and adds no line
twice and loses none. Read the outputs with Spark, which follows the commit
log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freedocks.plans.ingest import typed_readings
from freedocks.sources.lines import status_fields
from freedocks.streaming.first_readings import read_line_stream

TYPED_SCHEMA = (
    "file_name STRING, line_no BIGINT, station_id STRING, bikes_text STRING, docks_text STRING, "
    "bikes INT, docks INT, problem STRING, period STRING"
)
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, problem STRING"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of the data lines, with the raw line kept for quarantine."""
    return typed_readings(status_fields(lines, with_line=True), keep=("line",))


def start_status_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest: typed table by month, and quarantined malformed lines."""
    lines = read_line_stream(spark, landing, max_files_per_trigger)
    typed = typed_lines(lines)

    def start(df: DataFrame, path: str, name: str, partition: str | None) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", os.path.join(checkpoint_root, name)
        )
        if partition:
            writer = writer.partitionBy(partition)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    table_query = start(typed.drop("line"), table, "table", "period")
    bad = typed.where(F.col("problem") == "malformed").select("file_name", "line_no", "line", "problem")
    quarantine_query = start(bad, quarantine, "quarantine", None)
    return table_query, quarantine_query


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The landed typed table (fixed schema), read through the sink's commit log."""
    return spark.read.schema(TYPED_SCHEMA).parquet(table)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined malformed lines (fixed schema), read through the sink's commit log."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
