"""The free-dock percentage and its report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dock_pct(bikes: Column | str, docks: Column | str) -> Column:
    """``docks / (bikes + docks) * 100`` as DOUBLE, NULL when the capacity is zero.

    Capacity is always bikes plus docks, never a stored figure. The division
    comes before the multiplication, which decides ties when rounding to two
    decimals (63 bikes and 97 docks give 60.62, not 60.63). Counts are added in
    64 bits and no range check is made, so negative counts may leave 0..100.
    """
    bikes, docks = _col(bikes).cast("long"), _col(docks).cast("long")
    return F.try_divide(docks.cast("double"), bikes + docks) * F.lit(100)


def format_pct(pct: Column | str) -> Column:
    """Report text of a percentage: two decimals rounded half up, a space and ``%``.

    A missing percentage (zero capacity or no readings) prints as ``NaN %``.
    The decimal separator is always a point.
    """
    pct = _col(pct)
    return F.when(pct.isNull(), F.lit("NaN %")).otherwise(F.format_string("%.2f %%", pct))


def parse_pct(text: Column | str) -> Column:
    """The number in a report's percentage text (``'43.53 %'``), NULL for ``NaN %``."""
    number = F.regexp_extract(_col(text), r"^\s*(\S+)\s*%\s*$", 1)
    return F.nanvl(number.try_cast("double"), F.lit(None).cast("double"))
