"""Column expressions that take status lines apart.

Status files are comma-separated text with no quoting rules: a double quote is
an ordinary character, so ``"7,0"`` is two fields. Only positions 0 (station
id), 1 (bikes available) and 4 (docks available) matter to the jobs. Every
expression here is a built-in Spark function, so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_ID = 0
BIKES = 1
MECHANICAL = 2
EBIKE = 3
DOCKS = 4

# Field positions the jobs read, and the fewest fields the month job accepts.
MIN_FIELDS = DOCKS + 1

# The exact, case-sensitive token that marks a missing value in status files.
MISSING_TOKEN = "NA"

# An optional sign and ASCII digits, the whole text; \z so a final newline fails.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_field(line: Column | str, position: int) -> Column:
    """Field ``position`` (0-based) of a comma-separated line; NULL when empty or absent.

    Read with byte-level ``substring_index`` on the line itself: no array is
    built and the rest of the line (such as a ``traffic`` value of several
    thousand characters) is never decoded. The expression stays cheap when
    Catalyst copies it into a pushed-down filter.
    """
    line = _col(line)
    value = F.substring_index(F.substring_index(line, ",", position + 1), ",", -1)
    if position > 0:
        # The field exists only when the line has at least `position` commas.
        before = F.substring_index(line, ",", position)
        value = F.when(F.octet_length(before) < F.octet_length(line), value)
    return F.nullif(value, F.lit(""))


def split_fields(line: Column | str) -> Column:
    """Split a line the way ``String.split(",")`` does: trailing empty fields dropped.

    A line without a comma is its own only field (a blank line gives ``['']``),
    and a line made only of commas gives an empty array.
    """
    line = _col(line)
    trimmed = F.regexp_replace(line, r",+\z", "")
    return (
        F.when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ","))
    )


def is_missing(value: Column | str) -> Column:
    """True when a field is NULL, empty or exactly ``NA`` (case-sensitive, untrimmed).

    The field is referenced once, so the test stays cheap when Catalyst
    inlines the field's expression into a pushed-down filter.
    """
    return F.coalesce(_col(value), F.lit("")).isin("", MISSING_TOKEN)


def strict_int(value: Column | str) -> Column:
    """The field as INT when it is a strict 32-bit integer, else NULL.

    Strict means an optional sign and ASCII digits only: ``+7``, ``-1`` and
    ``0112`` pass; `` 5``, ``5.0``, ``na`` and ``2147483648`` do not. The
    pattern admits only text that is wholly such a number, and the cast rejects
    values beyond 32 bits.
    """
    value = _col(value)
    return F.when(value.rlike(STRICT_INT_PATTERN), value.try_cast("int"))


def is_strict_int(value: Column | str) -> Column:
    """True when :func:`strict_int` parses the field (NULL input gives False)."""
    return strict_int(value).isNotNull()


def plain_count(value: Column | str) -> Column:
    """The field as INT when it is a 32-bit count written in digits alone, without a sign, else NULL."""
    value = _col(value)
    return F.when(value.rlike(DIGITS_PATTERN), value.try_cast("int"))
