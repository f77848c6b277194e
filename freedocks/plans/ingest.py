"""Typed readings: every data line with its counts parsed and its problem named."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.functions import strict_int
from freedocks.operators.cleaning import problem


def typed_readings(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns and a ``problem`` label for status fields; text is kept unchanged.

    ``problem`` is ``missing`` when the station, bikes or docks value is NULL
    or exactly ``NA``, else ``malformed`` when one is not a strict integer,
    else NULL. ``keep`` passes further columns through (such as the raw line).
    """
    return fields.select(
        "file_name",
        "line_no",
        "period",
        "station_id",
        F.col("bikes").alias("bikes_text"),
        F.col("docks").alias("docks_text"),
        strict_int("bikes").alias("bikes"),
        strict_int("docks").alias("docks"),
        problem(("station_id", "bikes", "docks")).alias("problem"),
        *keep,
    )
