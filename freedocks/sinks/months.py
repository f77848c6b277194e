"""Tables kept by month, of which whole months are replaced.

Each write adds a folder ``version=N`` with the months it replaces; readers take
every month from the highest finished version that holds it. Old files stay, so
readers of the table are never disturbed and a failed write changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern, in any storage Spark reaches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _version(path: str) -> int:
    return int(path.split("version=")[-1].split("/")[0])


def month_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The current folder of each month, by month."""
    finished = {_version(path) for path in _found(spark, os.path.join(root, "version=*", "_SUCCESS"))}
    folders = sorted(_found(spark, os.path.join(root, "version=*", "period=*")), key=_version)
    return {path.split("period=")[-1]: path for path in folders if _version(path) in finished}


def read_months(spark: SparkSession, root: str, schema: str, periods: list[str] | None = None) -> DataFrame:
    """The current rows of all months, or of those in ``periods``; ``schema`` names all columns but ``period``."""
    folders = [path for period, path in sorted(month_folders(spark, root).items()) if periods is None or period in periods]
    if not folders:
        return spark.createDataFrame([], f"{schema}, period STRING")
    top = folders[0].split("version=")[0]
    return spark.read.schema(f"{schema}, version INT, period STRING").option("basePath", top).parquet(*folders).drop("version")


def replace_months(table: DataFrame, root: str) -> None:
    """Write the months of ``table``, which has a column ``period``, in place of those kept under ``root``."""
    versions = [_version(path) for path in _found(table.sparkSession, os.path.join(root, "version=*"))]
    path = os.path.join(root, f"version={max(versions, default=0) + 1}")
    table.write.partitionBy("period").mode("errorifexists").parquet(path)
