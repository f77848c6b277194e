"""How full stations usually get: small quantile summaries per station and month, kept and merged into years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import is_missing
from freedocks.sinks.months import read_months, replace_months

# Size of a summary; its quantiles are off by under half a percent of the readings.
SKETCH_SIZE = 800
POINTS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def month_summaries(fields: DataFrame) -> DataFrame:
    """``period, station_id, readings, summary``: a sketch of each station's free-dock percentages in a month.

    Counts are plain digits within 32 bits whose sum is positive; repeated lines count each time.
    """
    counts = {c: F.when(F.col(c).rlike(r"\A[0-9]+\z"), F.col(c).try_cast("int")).cast("long") for c in ("bikes", "docks")}
    share = F.try_divide(F.col("docks"), F.col("bikes") + F.col("docks")) * 100
    shares = fields.where(~is_missing("station_id")).withColumns(counts).select("period", "station_id", share.alias("share"))
    return shares.where("share is not null").groupBy("period", "station_id").agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("share", SKETCH_SIZE).alias("summary"))


def renew_summaries(fields: DataFrame, root: str) -> None:
    """Summarise the months of ``fields``, whole months each, in place of their summaries kept under ``root``."""
    replace_months(month_summaries(fields).repartition("period"), root)


def kept_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The current summary of each station and month under ``root``."""
    return read_months(spark, root, "station_id STRING, readings BIGINT, summary BINARY")


def share_quantiles(summaries: DataFrame) -> DataFrame:
    """``span, station_id, readings, p10, p50, p90`` for each month and each year of the summaries.

    Years come from their months' summaries alone; no line is read again.
    """
    years = summaries.groupBy(F.substring("period", 1, 4).alias("span"), "station_id").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary").alias("summary"))
    both = summaries.withColumnRenamed("period", "span").unionByName(years)
    return both.select("span", "station_id", "readings", *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name) for name, p in POINTS.items()])
