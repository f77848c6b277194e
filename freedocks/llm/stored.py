"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freedocks.session import new_work_path


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written once to the shared working folder and read from there."""
    path = new_work_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
