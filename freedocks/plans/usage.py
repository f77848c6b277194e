"""The usage workflow: monthly results, filled months, chart series and sheet merges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freedocks.operators.aggregation import month_summary
from freedocks.operators.selection import LINE_ORDER
from freedocks.operators.trends import DEFAULT_YEARS, compare_years, fill_bad_months, split_period, usage_series


def monthly_quality(fields: DataFrame, max_missing: float = 0.5, on_error: str = "drop", order_by: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Each month's free-dock percentage next to its share of missing values.

    ``bad`` flags a month whose missing share exceeds ``max_missing`` or that
    has no percentage. ``fields`` should keep header lines so that every month
    with a file has a row.
    """
    summary = month_summary(fields, order_by=order_by, on_error=on_error)
    bad = F.coalesce(F.col("missing_share") > F.lit(float(max_missing)), F.lit(False)) | F.col("pct").isNull()
    return summary.select("period", "n_rows", "n_missing", "missing_share", "stations", "pct", bad.alias("bad"))


def filled_monthly_pct(
    fields: DataFrame,
    bad_periods: Iterable[str] = (),
    max_missing: float | None = None,
    on_error: str = "drop",
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Monthly percentages with unreliable months replaced by the last good month of the year."""
    summary = month_summary(fields, order_by=order_by, on_error=on_error)
    return fill_bad_months(summary, bad_periods=bad_periods, max_missing=max_missing)


def usage_series_from_status(
    fields: DataFrame, max_missing: float = 0.5, on_error: str = "drop", order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """The whole workflow: monthly percentages, bad months filled, labelled for the chart."""
    filled = filled_monthly_pct(fields, max_missing=max_missing, on_error=on_error, order_by=order_by)
    series = usage_series(filled.drop("year", "month"))
    return series.select(
        "period", "year", "month", "month_name", "pct", "missing_share", "filled_pct", "filled", "pos"
    )


def results_table(series: DataFrame) -> DataFrame:
    """The results sheet the chart reads: ``ano_mes`` and the (filled) percentage."""
    return series.select(F.col("period").alias("ano_mes"), F.col("filled_pct").alias("porcentaje"))


def year_comparison(sheet: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Years of a ``period, pct`` table side by side per month, with the change."""
    return compare_years(split_period(sheet), years=years)


def upsert_usage_sheet(computed: DataFrame, sheet: DataFrame) -> DataFrame:
    """Merge computed monthly percentages into the results sheet.

    Every month with a computed (non-NULL) percentage replaces all sheet rows
    of the same year and month (``2023_9`` matches ``2023_09``); other sheet
    rows stay as they are, repeats included. ``source`` says where a row came
    from. Merging the result again with the same computed months gives the
    same rows.
    """
    fresh = split_period(computed.where(F.col("pct").isNotNull()).select("period", "pct"), strict=True).withColumn("source", F.lit("status"))
    rows = fresh.unionByName(split_period(sheet.select("period", "pct"), strict=False).withColumn("source", F.lit("sheet")))
    replaced = F.max(F.col("source") == "status").over(Window.partitionBy("year", "month"))
    kept = rows.withColumn("replaced", replaced).where("source = 'status' or not replaced")
    return kept.select(F.col("period").alias("ano_mes"), F.col("pct").alias("porcentaje"), "source")
