"""Reading written reports back as numbers, the way a person read them before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import parse_pct

_STATION_HEADER = "STATION ID\t% Docks Available"


def scan_station_report(spark: SparkSession, path: str) -> DataFrame:
    """A station report as ``station_id, pct``.

    The id is the text before the last tab, unchanged; ``pct`` is the number
    before `` %`` (already rounded to two decimals), NULL for ``NaN %``. The
    header line is left out.
    """
    text = spark.read.schema("value STRING").text(path).where(F.col("value") != _STATION_HEADER)
    parts = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1), F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2)
    return text.select(parts[0].alias("station_id"), parse_pct(parts[1]).alias("pct"))


def scan_reports(spark: SparkSession, path: str, partition_col: str = "period") -> DataFrame:
    """Month reports in ``period=YYYY_MM`` folders as ``period, key, pct``.

    ``period`` is read from the folder name as text. The key (``mes``) is kept
    so a caller can tell report kinds apart.
    """
    text = spark.read.schema(f"value STRING, {partition_col} STRING").text(path)
    key = F.regexp_extract("value", r"^([^\t]*)\t", 1)
    value = F.regexp_extract("value", r"\t([^\t]*)$", 1)
    return text.select(partition_col, key.alias("key"), parse_pct(value).alias("pct"))


def scan_month_reports(spark: SparkSession, path: str) -> DataFrame:
    """Month reports read back as ``period, pct``; the literal ``mes`` is dropped."""
    return scan_reports(spark, path).select("period", "pct")
