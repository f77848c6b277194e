"""Monthly series: filling unreliable months, chart labels, year-over-year comparison.

These steps run on per-month tables (one row per month, or one per row of the
hand-kept results sheet): the fill window holds one year's months per
partition, and positions are computed over ranges of months in parallel. The
heavy lifting happened in the aggregations that built these tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freedocks.functions import month_name, period_month, period_year
from freedocks.operators.ordering import sort_by_month, with_position

DEFAULT_YEARS = (2019, 2020, 2023)

__all__ = ["compare_years", "fill_bad_months", "sort_by_month", "split_period", "usage_series"]


def split_period(df: DataFrame, period_col: str = "period", strict: bool = True) -> DataFrame:
    """Add ``year`` and ``month``: the integers before and after the first ``_`` of the period.

    ``2023_9`` equals ``2023_09``; text after a second ``_`` is ignored. With
    ``strict`` an unparsable period fails the query.
    """
    return df.withColumns(
        {"year": period_year(period_col, strict=strict), "month": period_month(period_col, strict=strict)}
    )


def usage_series(df: DataFrame, period_col: str = "period", pct_col: str = "pct") -> DataFrame:
    """The chart's data: one point per row, labelled with year, month and Spanish month name.

    Nothing is aggregated; repeated rows stay. ``pos`` orders the points by
    month, then year.
    """
    out = split_period(df, period_col).withColumn("month_name", month_name("month"))
    return with_position(out, ["month", "year"], name="pos", ties="shared")


def fill_bad_months(
    monthly: DataFrame,
    bad_periods: Iterable[str] = (),
    max_missing: float | None = None,
    period_col: str = "period",
    pct_col: str = "pct",
) -> DataFrame:
    """Replace an unreliable month's percentage with the last good month of the same year.

    A month is bad when it is listed in ``bad_periods``, when its ``pct`` is
    NULL, or, when ``max_missing`` is given, when its ``missing_share``
    exceeds it. ``filled_pct`` is ``pct`` for a good month, else the ``pct``
    of the latest earlier good month of the same year, else NULL; the years
    are not consecutive, so nothing carries across a year boundary.
    ``filled`` marks months whose value was replaced.
    """
    bad_periods = list(bad_periods)
    bad = F.col(pct_col).isNull()
    if bad_periods:
        bad = bad | F.col(period_col).isin(bad_periods)
    if max_missing is not None:
        bad = bad | F.coalesce(F.col("missing_share") > F.lit(float(max_missing)), F.lit(False))
    with_parts = split_period(monthly, period_col).withColumn("_bad", bad)
    upto_here = (
        Window.partitionBy("year").orderBy("month", period_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_pct = F.last(F.when(~F.col("_bad"), F.col(pct_col)), ignorenulls=True).over(upto_here)
    out = with_parts.withColumn("filled_pct", filled_pct)
    return out.withColumn("filled", F.col("_bad") & F.col("filled_pct").isNotNull()).drop("_bad")


def compare_years(series: DataFrame, years: Sequence[int] = DEFAULT_YEARS, pct_col: str = "pct") -> DataFrame:
    """Put years side by side per month: ``pct_<year>`` columns and the ``change``.

    Each year's value is the largest non-NULL percentage among its rows for
    the month. ``change`` is the last year minus the first, in percentage
    points, NULL if either is missing. One row per month found in ``series``.
    """
    years = [int(y) for y in years]
    cols = {f"pct_{y}": F.max(F.when(F.col("year") == y, F.col(pct_col))) for y in years}
    out = series.groupBy("month").agg(*[c.alias(name) for name, c in cols.items()])
    change = F.col(f"pct_{years[-1]}") - F.col(f"pct_{years[0]}")
    return out.select("month", month_name("month").alias("month_name"), *cols.keys(), change.alias("change"))
