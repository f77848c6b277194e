"""Status files read straight from CSV text.

For data still in its delivered form (``YYYY/YYYY_MM_STATIONS.csv`` under
one or more delivery folders). The CSV reader is told there is no quoting, so
``"7,0"`` is two fields, as in the original jobs; extra fields are dropped and
short lines are padded with NULL (the default ``PERMISSIVE`` mode). Spark's
CSV reader skips blank lines and, with ``header``, exactly one header line per
file, whatever the split size.

CSV files carry no line numbers, so rows get an ``ord`` that sorts in file
order: the split's start offset, then a position that increases within the
split. Together with ``file_name`` it gives the order the jobs pick the first
reading by.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import period_of_file
from freedocks.sources.lines import STATUS_SUFFIX

# The first five positions of a status line, all read as text.
STATUS_CSV_SCHEMA = "station_id STRING, bikes STRING, mechanical STRING, ebike STRING, docks STRING"

CSV_ORDER = ("file_name", "ord")


def _reader(spark: SparkSession):
    return (
        spark.read.schema(STATUS_CSV_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _with_order(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("ord"),
        "station_id",
        "bikes",
        "mechanical",
        "ebike",
        "docks",
    )


def scan_status_csv(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Read status lines from a file, a folder or a glob, skipping one header per file.

    Returns ``file_name, ord, station_id, bikes, mechanical, ebike, docks`` as
    text. Whatever it is given is read as status lines, as the original jobs
    did; :func:`scan_monthly_files` chooses files by name.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return _with_order(_reader(spark).csv(paths))


def scan_monthly_files(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read every monthly status file below ``root`` in one scan, labelled by month.

    Files are found recursively (delivery folder, then year folder); only base
    names ending ``_STATIONS.csv`` are read, so yearly info files contribute
    nothing. ``years`` restricts the scan to files whose names start with those
    years; unlisted years are never opened. ``period`` is the ``YYYY_MM`` prefix
    of the base name.
    """
    if years is None:
        pattern = f"*{STATUS_SUFFIX}"
    else:
        pattern = "{" + ",".join(str(int(y)) for y in years) + "}_*" + STATUS_SUFFIX
    raw = _reader(spark).option("recursiveFileLookup", True).option("pathGlobFilter", pattern).csv(root)
    out = _with_order(raw)
    return out.select("file_name", "ord", period_of_file("file_name").alias("period"), *out.columns[2:])
