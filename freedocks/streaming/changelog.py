"""Keyed output tables kept as append-only change logs.

A streaming job upserts changed rows by appending them, tagged with the
micro-batch id, to a Parquet folder; the current table is the latest row of
each key. Appends never touch earlier files, so a micro-batch replayed after a
restart only appends rows identical to the ones it wrote before, and the
current view is unchanged. Readers need no coordination with the writer.

:func:`compact` keeps reads short as the log grows: it writes the current view
as a snapshot, ``_snapshot/upto=N`` inside the log folder (hidden from the
log's own listing). Readers then take the newest snapshot plus the log rows of
later batches; each appended file holds one batch id, so Parquet statistics
skip the older files' row groups. Nothing is deleted.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def append_changes(changes: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append the rows a micro-batch changed, tagged with its id.

    ``partition_by`` lays the log out in folders by those key columns, so a
    reader that needs a few keys' current rows reads only their folders.
    """
    writer = changes.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: for each key, the row of the latest batch.

    The log holds a handful of rows per key (one per batch that changed it),
    so the shuffle on the key is small and no key can grow hot.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return log.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", BATCH_COL)


SNAPSHOT_DIR = "_snapshot"
SNAPSHOT_COL = "upto"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    try:
        upto = spark.read.parquet(os.path.join(path, SNAPSHOT_DIR)).agg(F.max(SNAPSHOT_COL)).first()[0]
    except AnalysisException:
        return None
    return None if upto is None else int(upto)


def _log(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} BIGINT")
    return reader.parquet(path)


def read_current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a change log folder and return its current table, columns in ``schema`` order.

    ``where`` restricts the rows before the latest row per key is taken; on a
    partition column of the log it prunes the folders read.
    """
    log = _log(spark, path, schema)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.parquet(os.path.join(path, SNAPSHOT_DIR, f"{SNAPSHOT_COL}={upto}"))
        log = snapshot.unionByName(log.where(F.col(BATCH_COL) > upto))
    if where is not None:
        log = log.where(where)
    current = latest_rows(log, keys)
    if schema is None:
        return current
    return current.select(*_names(schema))


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> int | None:
    """Write the current view of a change log as its newest snapshot; returns the last batch id it covers.

    Safe while the stream runs: micro-batches are written one after another,
    so every batch below the newest one seen is complete, and the snapshot
    covers only those; the newest and later batches stay in the log. Returns
    the previous snapshot's id (or None) when there is nothing new to cover.
    """
    log = _log(spark, path, schema)
    newest_seen = log.agg(F.max(BATCH_COL)).first()[0]
    previous = _latest_snapshot(spark, path)
    if newest_seen is None:
        return previous
    upto = int(newest_seen) - 1
    if upto < 0 or (previous is not None and previous >= upto):
        return previous
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    covered = log.where(F.col(BATCH_COL) <= upto)
    if previous is not None:
        snapshot = spark.read.parquet(os.path.join(path, SNAPSHOT_DIR, f"{SNAPSHOT_COL}={previous}"))
        covered = snapshot.unionByName(covered.where(F.col(BATCH_COL) > previous))
    current = covered.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")
    current.write.mode("errorifexists").parquet(os.path.join(path, SNAPSHOT_DIR, f"{SNAPSHOT_COL}={upto}"))
    return upto


def _names(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(",")]
