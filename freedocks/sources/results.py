"""The hand-kept results sheet: one free-dock percentage per month.

The sheet's original headers are ``Año_Mes`` and ``Porcentaje``; stored as
Parquet they are ``ano_mes`` and ``porcentaje``. It is loaded as is: months
may be out of order, unpadded (``2023_9``), repeated or impossible
(``2019_13``), and percentages may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_COLUMNS = ("ano_mes", "porcentaje")


def scan_results(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Load a results sheet as ``period, pct``, with nothing parsed, sorted or removed.

    ``format`` is ``parquet`` or ``csv``; a CSV sheet has a header line and its
    first two columns are taken, whatever they are called.
    """
    if format == "csv":
        raw = spark.read.schema("ano_mes STRING, porcentaje DOUBLE").option("header", True).csv(path)
    else:
        raw = spark.read.format(format).load(path)
    first, second = raw.columns[:2]
    return raw.select(F.col(first).cast("string").alias("period"), F.col(second).cast("double").alias("pct"))


def as_sheet(df: DataFrame) -> DataFrame:
    """``period, pct`` back to the sheet's ``ano_mes, porcentaje`` (other columns kept)."""
    return df.withColumnsRenamed({"period": "ano_mes", "pct": "porcentaje"})
