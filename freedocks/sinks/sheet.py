"""The results sheet kept as numbered versions.

Merging computed months into the sheet writes a whole new version folder,
``version=N``, next to the old ones; readers take the highest number. Nothing
is overwritten or deleted, the merge can read the version it replaces, and a
failed write leaves the current version as it was.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "version"


def current_sheet_version(spark: SparkSession, root: str) -> int:
    """The highest version number under ``root``, 0 when there is none yet."""
    try:
        versions = spark.read.parquet(root).agg(F.max(VERSION_COL)).first()[0]
    except AnalysisException:
        return 0
    return int(versions or 0)


def read_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a versioned sheet, as ``ano_mes, porcentaje`` (plus any other columns)."""
    version = current_sheet_version(spark, root)
    return spark.read.parquet(root).where(F.col(VERSION_COL) == version).drop(VERSION_COL)


def write_sheet_version(sheet: DataFrame, root: str) -> int:
    """Write ``sheet`` as the next version under ``root`` and return its number.

    The sheet is one row per month, so it is written as a single file.
    """
    version = current_sheet_version(sheet.sparkSession, root) + 1
    sheet.repartition(1).write.mode("errorifexists").parquet(os.path.join(root, f"{VERSION_COL}={version}"))
    return version
