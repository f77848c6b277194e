"""Periods (``YYYY_MM``) and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names used on the usage chart, January to December.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The file name after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def period_of_file(path: Column | str) -> Column:
    """The month a status file covers: the first 7 characters of its base name.

    ``drop_003/2023/2023_09_STATIONS.csv`` gives ``2023_09``. Timestamps inside
    the file play no part.
    """
    return F.substring(base_name(path), 1, 7)


def year_of_file(path: Column | str) -> Column:
    """The year of a status file: the first 4 characters of its base name, as INT."""
    return F.substring(base_name(path), 1, 4).try_cast("int")


def _period_part(period: Column | str, n: int, strict: bool) -> Column:
    text = F.split_part(_col(period), F.lit("_"), F.lit(n))
    value = text.try_cast("int")
    if not strict:
        return value
    return F.coalesce(
        value,
        F.raise_error(F.concat(F.lit("cannot read a year and month from period "), F.coalesce(_col(period), F.lit("NULL")))).cast("int"),
    )


def period_year(period: Column | str, strict: bool = True) -> Column:
    """The integer before the first ``_`` of a period.

    With ``strict`` the query fails on text that does not parse; otherwise it
    gives NULL.
    """
    return _period_part(period, 1, strict)


def period_month(period: Column | str, strict: bool = True) -> Column:
    """The integer after the first ``_`` of a period (``2023_9`` and ``2023_09`` give 9).

    Text after a second ``_`` is ignored. With ``strict`` the query fails on
    text that does not parse; otherwise it gives NULL.
    """
    return _period_part(period, 2, strict)


def month_name(month: Column | str) -> Column:
    """Spanish name of months 1 to 12; any other number passes through as text."""
    month = _col(month)
    names = F.create_map(*[x for i, name in enumerate(MONTH_NAMES, start=1) for x in (F.lit(i), F.lit(name))])
    return F.coalesce(F.try_element_at(names, month), month.cast("string"))
