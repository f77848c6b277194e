"""Network totals and per-month data quality, each in one pass over the lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.functions import dock_pct, strict_int
from freedocks.operators.cleaning import KEY_FIELDS, all_strict, any_missing, check_on_error
from freedocks.operators.selection import LINE_ORDER, pick_first


def network_totals(picked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stations, bikes and docks summed over the kept readings, per ``by``.

    Sums are 64-bit. With no grouping the result is one row even for empty
    input, with zero sums.
    """
    agg = picked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(F.col("bikes").cast("long")).alias("bikes"),
        F.sum(F.col("docks").cast("long")).alias("docks"),
    )
    return agg.select(
        *by,
        "stations",
        F.coalesce("bikes", F.lit(0).cast("long")).alias("bikes"),
        F.coalesce("docks", F.lit(0).cast("long")).alias("docks"),
    )


def with_pct(totals: DataFrame) -> DataFrame:
    """Add ``pct``, the free-dock share of the summed capacity (a ratio of sums)."""
    return totals.withColumn("pct", dock_pct("bikes", "docks"))


def missing_share_by_month(fields: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per month: data lines, lines missing a station, bikes or docks value, and their share.

    ``fields`` comes from :func:`~freedocks.sources.lines.status_fields`. With
    ``keep_headers`` a month whose file holds no data line still gets a row,
    with zero lines and a NULL share. Malformed but present values are not
    missing.
    """
    data = F.col("is_data") if "is_data" in fields.columns else F.lit(True)
    agg = fields.groupBy(*by).agg(
        F.count_if(data).alias("n_rows"),
        F.count_if(data & any_missing()).alias("n_missing"),
    )
    return agg.withColumn("missing_share", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")))


def missing_share_by_station(fields: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per month and station: data lines, lines missing bikes or docks, and their share.

    Tells a month where every station reports badly from one where a few
    stations' sensors fail. The station is the id text; lines without one form
    the row whose ``station_id`` is NULL. The aggregation is partial before
    its shuffle, so a station with a third of all lines costs its map tasks a
    hash update per line and ships one row per task.
    """
    data = F.col("is_data") if "is_data" in fields.columns else F.lit(True)
    station = F.when(~any_missing(("station_id",)), F.col("station_id"))
    agg = fields.where(data).groupBy(*by, station.alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_missing(("bikes", "docks"))).alias("n_missing"),
    )
    return agg.withColumn("missing_share", F.col("n_missing").cast("double") / F.col("n_rows"))


def typed_status(fields: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One projection with the typed counts and the month job's line flags.

    ``_valid``: station, bikes and docks all strict integers. ``_malformed``:
    all three present but one not strict (the lines that stop the month job).
    ``_missing``: a data line missing one of them. The fields themselves are
    read from the line in the projection below this one.
    """
    data = F.col("is_data") if "is_data" in fields.columns else F.lit(True)
    present = data & ~any_missing()
    valid = present & all_strict(KEY_FIELDS)
    return fields.select(
        *by,
        *order_by,
        "station_id",
        strict_int("bikes").alias("bikes"),
        strict_int("docks").alias("docks"),
        valid.alias("_valid"),
        (present & ~valid).alias("_malformed"),
        data.alias("_data"),
        (data & any_missing()).alias("_missing"),
    )


MALFORMED_MESSAGE = "a status line has a station, bikes or docks value that is not a strict integer"


def month_check(on_error: str) -> tuple[F.Column, F.Column] | None:
    """The month job's stop condition for ``pick_first``, or None when malformed lines are dropped."""
    check_on_error(on_error)
    return None if on_error == "drop" else (~F.col("_malformed"), F.lit(MALFORMED_MESSAGE))


def month_summary(
    fields: DataFrame,
    by: Sequence[str] = ("period",),
    order_by: Sequence[str] = LINE_ORDER,
    on_error: str = "fail",
) -> DataFrame:
    """The month job and the missing-value measure together, in one scan.

    For each ``by`` group: ``n_rows`` data lines, ``n_missing`` of them
    missing a key value, and, over the first valid line of each station (the
    month job's pick), ``stations``, ``bikes``, ``docks`` and ``pct``.

    Every line flows into one aggregation (:func:`pick_first`); lines that are
    not valid readings are counted but never picked, so a month made only of
    bad lines, or only of a header, still keeps its row. ``fields`` should
    keep header lines (``status_fields(keep_headers=True)``) for that.
    """
    typed = typed_status(fields, by, order_by)
    picked = pick_first(
        typed,
        order_by=order_by,
        by=by,
        keep=F.col("_valid"),
        counts={"n_rows": F.count_if("_data"), "n_missing": F.count_if("_missing")},
        check=month_check(on_error),
    )
    zero = F.lit(0).cast("long")
    totals = picked.groupBy(*by).agg(
        F.coalesce(F.sum("n_rows"), zero).alias("n_rows"),
        F.coalesce(F.sum("n_missing"), zero).alias("n_missing"),
        F.count(order_by[0]).alias("stations"),
        F.coalesce(F.sum(F.col("bikes").cast("long")), zero).alias("bikes"),
        F.coalesce(F.sum(F.col("docks").cast("long")), zero).alias("docks"),
    )
    return totals.select(
        *by,
        "n_rows",
        "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("missing_share"),
        "stations",
        "bikes",
        "docks",
        dock_pct("bikes", "docks").alias("pct"),
    )
