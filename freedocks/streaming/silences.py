"""Alerts for stations of the live feed that stop reporting, kept right while files arrive in any order.

A station is silent when no report follows one for more than SILENCE seconds.
Time is cut into spans of that length. Two reports of one span are never further
apart, so a silence always lies between the last report of one span and the first
of the station's next, and these two times per span are all that is kept of the
lines. Minima and maxima don't depend on the order of arrival: a late line only
moves them.

Each micro-batch appends the spans it changed to the ``spans`` log, works out
the silences from its current view, and appends to the ``alerts`` log what
differs from the alerts before: new silences, their ends, and alerts that late
lines disproved, marked as withdrawn (see :mod:`freedocks.streaming.changelog`).
A batch that runs again after a restart appends the rows it wrote before, with
the same ``batch_id``; who forwards alerts takes each key and batch once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freedocks.functions import is_missing, line_field
from freedocks.operators.succession import LAST_REPORTED, has_time
from freedocks.sources.lines import status_fields
from freedocks.streaming.changelog import BATCH_COL, append_changes, compact, read_current
from freedocks.streaming.first_readings import read_line_stream, start_with_partitions

SILENCE = 7200

SPAN_KEYS, ALERT_KEYS = ("station_id", "span"), ("station_id", "silent_from")
SPAN_SCHEMA = "station_id STRING, span BIGINT, first BIGINT, last BIGINT"
ALERT_SCHEMA = "station_id STRING, silent_from BIGINT, returned BIGINT, withdrawn BOOLEAN"


def spans_path(output_root: str) -> str:
    """Change log of each station's first and last report per span of time."""
    return os.path.join(output_root, "spans")


def alerts_path(output_root: str) -> str:
    """Change log of the alerts: raised, closed and withdrawn."""
    return os.path.join(output_root, "alerts")


def report_spans(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: each station's first and last report per span of SILENCE seconds."""
    fields = status_fields(lines, with_line=True).where(~is_missing("station_id") & has_time())
    timed = fields.select("station_id", line_field("line", LAST_REPORTED).cast("long").alias("time"))
    spans = timed.groupBy("station_id", F.floor(F.col("time") / SILENCE).alias("span"))
    return spans.agg(F.min("time").alias("first"), F.max("time").alias("last"))


def silences(spans: DataFrame) -> DataFrame:
    """``station_id, silent_from, returned``: a report without another for SILENCE seconds, and the one that follows.

    A station that hasn't returned counts as silent once another reports more than SILENCE seconds later.
    """
    now = spans.agg(F.max("last")).first()[0]
    following = F.lead("first").over(W.partitionBy("station_id").orderBy("span"))
    ends = spans.select("station_id", F.col("last").alias("silent_from"), following.alias("returned"))
    return ends.where(F.coalesce("returned", F.lit(now)) - F.col("silent_from") > SILENCE)


def current_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """The alerts that stand: ``returned`` is NULL while the station is still silent."""
    alerts = read_current(spark, alerts_path(output_root), ALERT_KEYS, ALERT_SCHEMA)
    return alerts.where("not withdrawn").drop("withdrawn")


def compact_alerts(spark: SparkSession, output_root: str) -> None:
    """Snapshot both logs so that reads stay short; run it from time to time, also while the stream runs."""
    compact(spark, spans_path(output_root), SPAN_KEYS, SPAN_SCHEMA)
    compact(spark, alerts_path(output_root), ALERT_KEYS, ALERT_SCHEMA)


def _renew_alerts(output_root: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        append_changes(changed, spans_path(output_root), batch_id)
        found = silences(read_current(spark, spans_path(output_root), SPAN_KEYS, SPAN_SCHEMA))
        # A batch that runs again compares with the alerts before it, not with its own.
        before = read_current(spark, alerts_path(output_root), ALERT_KEYS, ALERT_SCHEMA, where=F.col(BATCH_COL) < batch_id)
        both = found.withColumn("withdrawn", F.lit(False)).alias("now").join(before.alias("then"), list(ALERT_KEYS), "full")
        gone = F.col("now.withdrawn").isNull()
        differs = ~F.coalesce("now.withdrawn", F.lit(True)).eqNullSafe(F.col("then.withdrawn")) | ~gone & ~F.col("now.returned").eqNullSafe(F.col("then.returned"))
        news = both.where(differs).select(*ALERT_KEYS, F.col("now.returned").alias("returned"), gone.alias("withdrawn"))
        append_changes(news, alerts_path(output_root), batch_id)

    return apply


def start_silence_stream(
    spark: SparkSession,
    landing: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job that raises, closes and withdraws alerts as line-table files land below ``landing``.

    ``checkpoint`` and ``output_root`` lie on storage every executor reaches. With
    ``available_now`` the query processes what has landed and stops.
    """
    # Readers need a log to exist before its first alert.
    append_changes(spark.createDataFrame([], ALERT_SCHEMA), alerts_path(output_root), -1)
    updates = report_spans(read_line_stream(spark, landing, max_files_per_trigger))
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_renew_alerts(output_root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(writer, spark, state_partitions)
