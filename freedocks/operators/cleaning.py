"""Validation of status fields: missing values, strict integers, parse errors.

The month job drops a line when its station, bikes or docks value is missing
(NULL, empty or exactly ``NA``) and stops on a present value that is not a
strict integer. The station job has no missing-value filter and stops on any
count that is not a strict integer. ``on_error="drop"`` skips such lines
instead of stopping.

The jobs themselves check lines inside their aggregation (see
:mod:`freedocks.operators.selection`); the filters here serve line-level
queries and streams. A check that can stop a job sits in a filter or a
grouping key, never in a projection Catalyst could prune, so it runs on every
line, including lines a later step discards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.functions import is_missing, is_strict_int, split_fields, strict_int
from freedocks.functions.fields import MIN_FIELDS

KEY_FIELDS = ("station_id", "bikes", "docks")

ON_ERROR = ("fail", "drop")


def check_on_error(on_error: str) -> None:
    """Reject an ``on_error`` other than ``fail`` (stop the job) or ``drop`` (skip the line)."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def guard(ok: Column, message: Column, on_error: str) -> Column:
    """A filter condition: keep rows where ``ok``; otherwise fail the job or drop the row."""
    check_on_error(on_error)
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "drop":
        return ok
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def _describe(df: DataFrame) -> Column:
    where = [c for c in ("file_name", "line_no") if c in df.columns]
    shown = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in (*where, *KEY_FIELDS) if c in df.columns]
    return F.concat_ws(" ", F.lit("status line is not strict integers:"), *shown)


def any_missing(cols: Sequence[str] = KEY_FIELDS) -> Column:
    """True when any of ``cols`` is NULL, empty or exactly ``NA``."""
    out = F.lit(False)
    for c in cols:
        out = out | is_missing(c)
    return out


def all_strict(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` is a strict 32-bit integer."""
    out = F.lit(True)
    for c in cols:
        out = out & is_strict_int(c)
    return out


def project_status(raw: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Keep the three positions the jobs use (station, bikes, docks), plus ``passthrough``.

    A NULL station id becomes the empty string: the station job keys on the
    raw text, so an empty id is a station of its own.
    """
    keep = [c for c in passthrough if c in raw.columns]
    return raw.select(*keep, F.coalesce("station_id", F.lit("")).alias("station_id"), "bikes", "docks")


def filter_min_fields(lines: DataFrame, n: int = MIN_FIELDS, line_col: str = "line") -> DataFrame:
    """Drop lines with fewer than ``n`` fields; trailing empty fields do not count."""
    return lines.where(F.size(split_fields(line_col)) >= n)


def filter_valid(df: DataFrame, cols: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL, empty or exactly ``NA``.

    The test is case-sensitive (``na`` passes) and untrimmed; ``NA`` in other
    fields is harmless.
    """
    return df.where(~any_missing(cols))


def parse_counts(df: DataFrame, numeric_id: bool, on_error: str = "fail") -> DataFrame:
    """Parse ``bikes`` and ``docks`` as strict 32-bit integers.

    With ``numeric_id`` the station id must parse too (the month job), though
    it stays text: ``7`` and ``07`` remain two stations. A row that fails
    stops the job (``on_error="fail"``) or is dropped (``"drop"``).
    """
    checked = ("station_id", "bikes", "docks") if numeric_id else ("bikes", "docks")
    return df.where(guard(all_strict(checked), _describe(df), on_error)).withColumns(
        {"bikes": strict_int("bikes"), "docks": strict_int("docks")}
    )


def valid_counts(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """The month job's cleaning as filters: drop missing values, then check id and counts."""
    return parse_counts(filter_valid(df), numeric_id=True, on_error=on_error)


def parse_errors(df: DataFrame) -> DataFrame:
    """Lines that stop the month job: station, bikes and docks present, one not a strict integer.

    Adds ``bad_field``, the first failing of ``station_id``, ``bikes``,
    ``docks``, and ``value``, its text.
    """
    first_bad = F.coalesce(
        *[F.when(~is_strict_int(c), F.lit(c)) for c in KEY_FIELDS],
    )
    value = F.coalesce(*[F.when(~is_strict_int(c), F.col(c)) for c in KEY_FIELDS])
    return df.where(~any_missing() & ~all_strict(KEY_FIELDS)).withColumns({"bad_field": first_bad, "value": value})


def problem(df_cols: Sequence[str] = KEY_FIELDS) -> Column:
    """Why a line cannot be used: ``missing``, ``malformed`` or NULL for a good line.

    ``missing`` when the station, bikes or docks value is NULL or exactly
    ``NA``; otherwise ``malformed`` when one of them is not a strict integer.
    """
    missing = F.lit(False)
    for c in df_cols:
        missing = missing | F.col(c).isNull() | (F.col(c) == "NA")
    return F.when(missing, F.lit("missing")).when(~all_strict(df_cols), F.lit("malformed"))
