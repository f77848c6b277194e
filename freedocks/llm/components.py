"""Connected components of links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each id's neighbours to the smallest id around it: the larger neighbours, or the smaller ones and itself."""
    around = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("_least", "a").alias("_least"))
    moved = around.where("b > a" if larger else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if not larger:
        moved = moved.unionAll(least.select("a", F.col("_least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b`` for ids linked to others: each id that isn't its component's smallest, and that smallest id.

    ``links`` has the columns ``a`` and ``b``, in any order and number; links of
    an id to itself or to null say nothing.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stored(_star(_star(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
