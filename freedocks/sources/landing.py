"""Landing raw status files as a line table with exact line numbers.

The line table (``file_name, line_no, line``) is the form the queries and the
streams read. Spark's text reader returns every line of a file, blank lines
included, but no line numbers, so they are rebuilt without reading any file in
one piece:

1. every line gets its split (``_metadata.file_block_start``) and a position
   that increases within the split (``monotonically_increasing_id()``);
2. one aggregation counts the lines of each split and keeps its first position;
3. a window over the splits of each file turns the counts into the number of
   lines before each split;
4. that per-split table is joined back, and ``line_no`` is the lines before
   the split plus the position within it.

The per-split table has one row per input split, about one per 128 MB of input.
It is checkpointed (under ``spark.checkpoint.dir``) so the input is read twice
in all, once to count lines and once to number them; adaptive execution picks
the join by the table's measured size. File scans are deterministic, so
recomputing a lost task gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freedocks.session import shared_dir



def _text_lines(spark: SparkSession, path: str, suffix: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", True)
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    raw = reader.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def land_status_lines(
    spark: SparkSession,
    path: str,
    suffix: str | None = None,
) -> DataFrame:
    """Every line of the text files below ``path`` as ``file_name, line_no, line``.

    ``line_no`` is 1-based within each file and exact at any split size;
    header and blank lines are kept, as in the files. ``file_name`` is the
    file's full path, whose base name carries the month. ``suffix`` keeps only
    files whose names end with it (``"_STATIONS.csv"`` for status files).
    """
    shared_dir(spark)
    lines = _text_lines(spark, path, suffix)
    per_split = lines.groupBy("file_name", "_split").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    earlier_splits = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "file_name",
        "_split",
        "_first_pos",
        F.coalesce(F.sum("_n").over(earlier_splits), F.lit(0)).alias("_before"),
    )
    offsets = offsets.checkpoint()
    numbered = lines.join(offsets, ["file_name", "_split"])
    line_no = F.col("_before") + (F.col("_pos") - F.col("_first_pos")) + F.lit(1)
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line")
