"""Report orderings and positions.

The sorts are global ``orderBy``s: Spark range-partitions the rows and sorts
each range in parallel, so no task has to hold the whole input.
:func:`with_position` numbers rows in such an order the same way, without a
window over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freedocks.session import shared_dir


def sort_by_station(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Order by the UTF-8 bytes of the station id text, so ``1 < 10 < 2``."""
    return df.orderBy(key)


def sort_by_month(df: DataFrame) -> DataFrame:
    """Order by month number, then year (earlier years first within a month)."""
    return df.orderBy("month", "year")


def with_position(
    df: DataFrame,
    order: Sequence[str],
    name: str = "pos",
    ties: str = "distinct",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, computed in parallel.

    With ``ties="distinct"`` rows get 1, 2, 3, ... (``order`` should be
    unique); with ``ties="shared"`` a row's position is 1 plus the number of
    rows strictly before it, so equal keys share it.

    The rows are range-partitioned by ``order`` and checkpointed under
    ``spark.checkpoint.dir``, which fixes the partition boundaries even when a
    task is recomputed. Each row's position is its rank within its range plus
    the row count of all lower ranges, read from a table of one row per range
    (broadcast; its size is the partition count). Equal keys always fall in the
    same range, so shared positions are exact.
    """
    if ties not in ("distinct", "shared"):
        raise ValueError(f"ties must be 'distinct' or 'shared', got {ties!r}")
    spark = df.sparkSession
    shared_dir(spark)
    n = int(partitions or spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order)
    local = F.row_number() if ties == "distinct" else F.rank()
    numbered = ranged.join(F.broadcast(offsets), "_range", "left")
    position = (F.coalesce(F.col("_before"), F.lit(0)) + local.over(within)).cast("int")
    return numbered.withColumn(name, position).drop("_range", "_before")
