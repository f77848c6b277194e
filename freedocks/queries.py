"""Ready-made queries over a folder of line tables.

Each query is a function of ``(spark, tables_dir)`` returning a DataFrame.
Most are lazy; those that number rows or read written reports back do that
work when called. ``tables_dir`` holds the Parquet tables ``dock_status_lines``
(every line of the monthly status files), ``station_info_lines`` (every line of
the yearly info files), ``redelivered_status_lines`` (status files delivered
again and not merged yet), ``live_status_lines`` (the daily files of the live
feed) and ``usage_sheet`` (the hand-kept results sheet).

Queries whose result can be stated in SQL carry it as a ``*_SQL`` constant
beside them: DuckDB SQL over the same tables registered as views under their
names. The test suite runs both and compares them.

Conventions shared by all status queries: a file's month is the first seven
characters of its base name; each file's line 1 (the header) and blank lines
are skipped; fields are split at every comma with no quoting; an empty or
absent field is NULL; "first" means first by ``file_name`` then ``line_no``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import period_month, split_fields, year_of_file
from freedocks.operators.aggregation import missing_share_by_month as _missing_share
from freedocks.operators.aggregation import missing_share_by_station as _missing_by_station
from freedocks.operators.aggregation import month_summary
from freedocks.operators.cleaning import filter_valid, parse_errors
from freedocks.operators.ordering import with_position
from freedocks.operators.trends import usage_series
from freedocks.plans import availability, capacity, change_range, filling, forecast, movements, profile, quantiles, redelivery, refuge, station_groups, usage
from freedocks.plans.ingest import typed_readings
from freedocks.plans.live import live_readings
from freedocks.session import new_work_path
from freedocks.sinks.reports import sink_month_report, sink_station_report
from freedocks.sources.lines import only_status_files, read_line_table, status_fields
from freedocks.sources.reports import scan_month_reports, scan_station_report
from freedocks.sources.results import scan_results

STATUS_TABLE = "dock_status_lines"
INFO_TABLE = "station_info_lines"
REDELIVERED_TABLE = "redelivered_status_lines"
LIVE_TABLE = "live_status_lines"
SHEET_TABLE = "usage_sheet"

# Years compared on the usage chart.
CHART_YEARS = (2019, 2020, 2023)

# Month of the original data set aside by hand for its many missing values.
UNRELIABLE_PERIODS = ("2023_09",)

# Forecasts are learned from the live feed before 22 April 2024, local midnight, and made from then on.
FORECAST_SINCE = 1713736800

# Missing-value share above which a month is too unreliable to use.
MAX_MISSING_SHARE = 0.5


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the monthly status files."""
    return read_line_table(spark, table_path(tables_dir, STATUS_TABLE))


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and info lines together: the year folders as delivered."""
    return read_line_table(spark, table_path(tables_dir, STATUS_TABLE), table_path(tables_dir, INFO_TABLE))


def usage_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept results sheet as ``period, pct``."""
    return scan_results(spark, table_path(tables_dir, SHEET_TABLE))


# --- shared DuckDB building blocks -------------------------------------------------------

# Status fields as the jobs see them: month, then fields 0, 1 and 4 as text.
_FIELDS_CTE = """
fields AS (
  SELECT file_name, line_no, line,
         substr(regexp_extract(file_name, '[^/]*$'), 1, 7) AS period,
         nullif(string_split(line, ',')[1], '') AS station_id,
         nullif(string_split(line, ',')[2], '') AS bikes,
         nullif(string_split(line, ',')[5], '') AS docks
  FROM dock_status_lines
  WHERE line_no <> 1 AND line <> ''
)"""


def _strict(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} = 'NA')"


def _pct(b: str, d: str) -> str:
    return f"(CASE WHEN ({b}) + ({d}) = 0 THEN NULL ELSE ({d})::DOUBLE / (({b}) + ({d}))::DOUBLE * 100 END)"


def _pct_text(p: str) -> str:
    return f"(CASE WHEN {p} IS NULL THEN 'NaN %' ELSE CAST(round(({p})::VARCHAR::DECIMAL(38,20), 2) AS VARCHAR) || ' %' END)"


# First valid line per month and station, with the typed counts.
_PICKED_CTE = f"""
valid AS (
  SELECT file_name, line_no, period, station_id,
         {_strict('bikes')} AS bikes, {_strict('docks')} AS docks
  FROM fields
  WHERE {_strict('station_id')} IS NOT NULL AND {_strict('bikes')} IS NOT NULL AND {_strict('docks')} IS NOT NULL
),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY period, station_id ORDER BY file_name, line_no) AS rn FROM valid
  ) WHERE rn = 1
),
monthly AS (
  SELECT period, count(*)::BIGINT AS stations, sum(bikes)::BIGINT AS bikes, sum(docks)::BIGINT AS docks
  FROM picked GROUP BY period
)"""

# Data lines and lines missing a key value, per month with a file.
_QUALITY_CTE = f"""
quality AS (
  SELECT substr(regexp_extract(f.file_name, '[^/]*$'), 1, 7) AS period,
         count(*) FILTER (WHERE f.line_no <> 1 AND f.line <> '')::BIGINT AS n_rows,
         count(*) FILTER (WHERE f.line_no <> 1 AND f.line <> '' AND (
             {_missing("nullif(string_split(f.line, ',')[1], '')")} OR
             {_missing("nullif(string_split(f.line, ',')[2], '')")} OR
             {_missing("nullif(string_split(f.line, ',')[5], '')")}))::BIGINT AS n_missing
  FROM dock_status_lines f GROUP BY 1
)"""

_SPANISH_MONTHS_SQL = (
    "CASE {m} WHEN 1 THEN 'Enero' WHEN 2 THEN 'Febrero' WHEN 3 THEN 'Marzo' WHEN 4 THEN 'Abril' "
    "WHEN 5 THEN 'Mayo' WHEN 6 THEN 'Junio' WHEN 7 THEN 'Julio' WHEN 8 THEN 'Agosto' "
    "WHEN 9 THEN 'Septiembre' WHEN 10 THEN 'Octubre' WHEN 11 THEN 'Noviembre' WHEN 12 THEN 'Diciembre' "
    "ELSE CAST({m} AS VARCHAR) END"
)


# --- scans and line-level queries --------------------------------------------------------


def status_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lines as a fixed positional text schema: fields 0 to 4, NULL when empty or absent."""
    fields = status_fields(status_lines(spark, tables_dir), all_leading=True)
    return fields.select("file_name", "line_no", "station_id", "bikes", "mechanical", "ebike", "docks")


STATUS_CSV_SCAN_SQL = """
SELECT file_name, line_no,
       nullif(string_split(line, ',')[1], '') AS station_id,
       nullif(string_split(line, ',')[2], '') AS bikes,
       nullif(string_split(line, ',')[3], '') AS mechanical,
       nullif(string_split(line, ',')[4], '') AS ebike,
       nullif(string_split(line, ',')[5], '') AS docks
FROM dock_status_lines WHERE line_no <> 1 AND line <> ''
"""


def monthly_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month of the delivered year folders in one scan, labelled by month; info files left out."""
    fields = status_fields(only_status_files(delivered_lines(spark, tables_dir)))
    return fields.select("file_name", "line_no", "period", "station_id", "bikes", "docks")


MONTHLY_FILE_SCAN_SQL = f"""
WITH delivered AS (
  SELECT * FROM dock_status_lines UNION ALL SELECT * FROM station_info_lines
), {_FIELDS_CTE.replace('FROM dock_status_lines', 'FROM delivered').lstrip()}
SELECT file_name, line_no, period, station_id, bikes, docks FROM fields
WHERE regexp_extract(file_name, '[^/]*$') LIKE '%\\_STATIONS.csv' ESCAPE '\\'
"""


def status_field_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status line split as the jobs split it, and whether it has the month job's five fields."""
    lines = status_lines(spark, tables_dir).where(F.col("line_no") != 1)
    fields = split_fields("line")
    out = lines.select("file_name", "line_no", fields.alias("fields"))
    n = F.size("fields")
    return out.select("file_name", "line_no", "fields", n.alias("n_fields"), (n >= 5).alias("enough"))


STATUS_FIELD_SPLIT_SQL = """
SELECT file_name, line_no, fields, CAST(len(fields) AS INTEGER) AS n_fields, len(fields) >= 5 AS enough
FROM (
  SELECT file_name, line_no,
         CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM dock_status_lines WHERE line_no <> 1
)
"""


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lines whose station, bikes and docks values are all present (not NULL, empty or ``NA``)."""
    fields = filter_valid(status_fields(status_lines(spark, tables_dir)))
    return fields.select("file_name", "line_no", "period", "station_id", "bikes", "docks")


VALID_READINGS_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}
SELECT file_name, line_no, period, station_id, bikes, docks FROM fields
WHERE NOT {_missing('station_id')} AND NOT {_missing('bikes')} AND NOT {_missing('docks')}
"""


def status_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that would stop the month job: values present but not strict integers."""
    errors = parse_errors(status_fields(status_lines(spark, tables_dir), with_line=True))
    return errors.select("file_name", "line_no", "period", "bad_field", "value", "line")


STATUS_PARSE_ERRORS_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}
SELECT file_name, line_no, period,
       CASE WHEN {_strict('station_id')} IS NULL THEN 'station_id'
            WHEN {_strict('bikes')} IS NULL THEN 'bikes' ELSE 'docks' END AS bad_field,
       CASE WHEN {_strict('station_id')} IS NULL THEN station_id
            WHEN {_strict('bikes')} IS NULL THEN bikes ELSE docks END AS value,
       line
FROM fields
WHERE NOT {_missing('station_id')} AND NOT {_missing('bikes')} AND NOT {_missing('docks')}
  AND ({_strict('station_id')} IS NULL OR {_strict('bikes')} IS NULL OR {_strict('docks')} IS NULL)
"""


def status_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lines as a typed readings table, each line marked ``missing``, ``malformed`` or good.

    This is the content the ingest job (:mod:`freedocks.streaming.ingest`)
    lands, partitioned by month.
    """
    fields = status_fields(status_lines(spark, tables_dir))
    return typed_readings(fields)


STATUS_INGEST_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}
SELECT file_name, line_no, period, station_id, bikes AS bikes_text, docks AS docks_text,
       {_strict('bikes')} AS bikes, {_strict('docks')} AS docks,
       CASE WHEN station_id IS NULL OR station_id = 'NA' OR bikes IS NULL OR bikes = 'NA'
                 OR docks IS NULL OR docks = 'NA' THEN 'missing'
            WHEN {_strict('station_id')} IS NULL OR {_strict('bikes')} IS NULL OR {_strict('docks')} IS NULL
                 THEN 'malformed' END AS problem
FROM fields
"""


def line_dock_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The free-dock percentage of every reading with integer counts, as number and report text."""
    return availability.line_dock_pct(status_fields(status_lines(spark, tables_dir)))


LINE_DOCK_PCT_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, typed AS (
  SELECT file_name, line_no, {_strict('bikes')} AS bikes, {_strict('docks')} AS docks FROM fields
)
SELECT file_name, line_no, bikes, docks, {_pct('bikes::BIGINT', 'docks::BIGINT')} AS pct,
       {_pct_text(_pct('bikes::BIGINT', 'docks::BIGINT'))} AS pct_text
FROM typed WHERE bikes IS NOT NULL AND docks IS NOT NULL
"""


# --- the month job -----------------------------------------------------------------------


def first_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid reading of each station in each month, with where it was read."""
    fields = status_fields(status_lines(spark, tables_dir))
    picked = availability.first_valid_readings(fields, by=("period",), on_error="drop")
    return picked.select("period", "station_id", "file_name", "line_no", "bikes", "docks")


FIRST_READING_PER_STATION_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}
SELECT period, station_id, file_name, line_no, bikes, docks FROM picked
"""


def monthly_dock_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-dock percentage of the whole network for every month, in one scan.

    Invalid lines are skipped (``on_error="drop"``); use
    :func:`freedocks.plans.availability.monthly_dock_pct` for the stopping
    default.
    """
    fields = status_fields(status_lines(spark, tables_dir))
    return availability.monthly_dock_pct(fields, on_error="drop")


MONTHLY_DOCK_PCT_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}
SELECT period, stations, bikes, docks, {_pct('bikes', 'docks')} AS pct FROM monthly
"""


def month_dock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month job's result and report line for every month that has a file."""
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    return availability.month_dock_table(fields, on_error="drop")


MONTH_DOCK_REPORT_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()},
months AS (SELECT DISTINCT substr(regexp_extract(file_name, '[^/]*$'), 1, 7) AS period FROM dock_status_lines),
totals AS (
  SELECT p.period, coalesce(m.stations, 0)::BIGINT AS stations, coalesce(m.bikes, 0)::BIGINT AS bikes,
         coalesce(m.docks, 0)::BIGINT AS docks
  FROM months p LEFT JOIN monthly m USING (period)
)
SELECT period, stations, bikes, docks, {_pct('bikes', 'docks')} AS pct,
       'mes' || chr(9) || {_pct_text(_pct('bikes', 'docks'))} AS report_line
FROM totals
"""


def network_dock_pct_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month job over every status file pooled: one network-wide percentage and report line."""
    fields = status_fields(status_lines(spark, tables_dir))
    totals = availability.network_dock_pct(fields, by=(), on_error="drop")
    return totals.select("stations", "bikes", "docks", "pct", availability.month_report_line().alias("report_line"))


NETWORK_DOCK_PCT_ALL_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, valid AS (
  SELECT file_name, line_no, station_id, {_strict('bikes')} AS bikes, {_strict('docks')} AS docks
  FROM fields
  WHERE {_strict('station_id')} IS NOT NULL AND {_strict('bikes')} IS NOT NULL AND {_strict('docks')} IS NOT NULL
), picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_name, line_no) AS rn FROM valid)
  WHERE rn = 1
), totals AS (
  SELECT count(*)::BIGINT AS stations, coalesce(sum(bikes), 0)::BIGINT AS bikes,
         coalesce(sum(docks), 0)::BIGINT AS docks FROM picked
)
SELECT stations, bikes, docks, {_pct('bikes', 'docks')} AS pct,
       'mes' || chr(9) || {_pct_text(_pct('bikes', 'docks'))} AS report_line
FROM totals
"""


def yearly_dock_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month job per year folder, with the yearly info files kept out by name."""
    lines = only_status_files(delivered_lines(spark, tables_dir))
    fields = status_fields(lines, keep_headers=True).withColumn("year", year_of_file("file_name"))
    summary = month_summary(fields, by=("year",), on_error="drop")
    return summary.select("year", "stations", "bikes", "docks", "pct")


YEARLY_DOCK_PCT_SQL = f"""
WITH delivered AS (
  SELECT * FROM dock_status_lines UNION ALL SELECT * FROM station_info_lines
), status_files AS (
  SELECT * FROM delivered WHERE regexp_extract(file_name, '[^/]*$') LIKE '%\\_STATIONS.csv' ESCAPE '\\'
), {_FIELDS_CTE.replace('FROM dock_status_lines', 'FROM status_files').lstrip()},
valid AS (
  SELECT file_name, line_no, CAST(substr(period, 1, 4) AS INTEGER) AS year, station_id,
         {_strict('bikes')} AS bikes, {_strict('docks')} AS docks
  FROM fields
  WHERE {_strict('station_id')} IS NOT NULL AND {_strict('bikes')} IS NOT NULL AND {_strict('docks')} IS NOT NULL
), picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, station_id ORDER BY file_name, line_no) AS rn FROM valid)
  WHERE rn = 1
), years AS (
  SELECT DISTINCT CAST(substr(regexp_extract(file_name, '[^/]*$'), 1, 4) AS INTEGER) AS year FROM status_files
), totals AS (
  SELECT y.year, count(p.station_id)::BIGINT AS stations, coalesce(sum(p.bikes), 0)::BIGINT AS bikes,
         coalesce(sum(p.docks), 0)::BIGINT AS docks
  FROM years y LEFT JOIN picked p USING (year) GROUP BY y.year
)
SELECT year, stations, bikes, docks, {_pct('bikes', 'docks')} AS pct FROM totals
"""


# --- data quality ------------------------------------------------------------------------


def missing_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of status lines missing a station, bikes or docks value."""
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    return _missing_share(fields).select("period", "n_rows", "n_missing", "missing_share")


MISSING_SHARE_BY_MONTH_SQL = f"""
WITH {_QUALITY_CTE.lstrip()}
SELECT period, n_rows, n_missing,
       CASE WHEN n_rows = 0 THEN NULL ELSE n_missing::DOUBLE / n_rows::DOUBLE END AS missing_share
FROM quality
"""


def station_missing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and station, the share of its status lines missing a bikes or docks value."""
    fields = status_fields(status_lines(spark, tables_dir))
    return _missing_by_station(fields).select("period", "station_id", "n_rows", "n_missing", "missing_share")


STATION_MISSING_SHARE_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}
SELECT period, CASE WHEN NOT {_missing('station_id')} THEN station_id END AS station_id,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {_missing('bikes')} OR {_missing('docks')})::BIGINT AS n_missing,
       (count(*) FILTER (WHERE {_missing('bikes')} OR {_missing('docks')}))::DOUBLE / count(*)::DOUBLE AS missing_share
FROM fields GROUP BY 1, 2
"""


def monthly_pct_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's percentage next to its missing-value share, flagging unreliable months."""
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    return usage.monthly_quality(fields, max_missing=MAX_MISSING_SHARE, on_error="drop")


_QUALITY_JOINED_CTE = f"""
{_QUALITY_CTE.lstrip()},
joined AS (
  SELECT q.period, q.n_rows, q.n_missing,
         CASE WHEN q.n_rows = 0 THEN NULL ELSE q.n_missing::DOUBLE / q.n_rows::DOUBLE END AS missing_share,
         coalesce(m.stations, 0)::BIGINT AS stations,
         CASE WHEN coalesce(m.bikes, 0) + coalesce(m.docks, 0) = 0 THEN NULL
              ELSE coalesce(m.docks, 0)::DOUBLE / (coalesce(m.bikes, 0) + coalesce(m.docks, 0))::DOUBLE * 100 END AS pct
  FROM quality q LEFT JOIN monthly m USING (period)
)"""

MONTHLY_PCT_QUALITY_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}, {_QUALITY_JOINED_CTE.lstrip()}
SELECT period, n_rows, n_missing, missing_share, stations, pct,
       (coalesce(missing_share > {MAX_MISSING_SHARE}, false) OR pct IS NULL) AS bad
FROM joined
"""


# --- the station job ---------------------------------------------------------------------


def station_dock_rows(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """The station job over all status files pooled, one row per station id text."""
    fields = status_fields(status_lines(spark, tables_dir))
    return availability.station_dock_pct(fields, by=(), on_error=on_error)


def station_dock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station job's report rows: each station's first-reading percentage, ranked by id bytes.

    ``pos`` numbers the stations in report order (UTF-8 bytes of the id), computed
    in parallel over ranges of ids.
    """
    rows = station_dock_rows(spark, tables_dir)
    ranked = with_position(rows, ["station_id"], name="pos")
    return ranked.select("pos", "station_id", "bikes", "docks", "pct", "pct_text")


_STATION_PICK_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, typed AS (
  SELECT period, file_name, line_no, coalesce(station_id, '') AS station_id,
         {_strict('bikes')} AS bikes, {_strict('docks')} AS docks FROM fields
), kept AS (SELECT * FROM typed WHERE bikes IS NOT NULL AND docks IS NOT NULL)"""

STATION_DOCK_REPORT_SQL = f"""
{_STATION_PICK_SQL.strip()}, picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_name, line_no) AS rn FROM kept)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY station_id) AS INTEGER) AS pos, station_id, bikes, docks,
       {_pct('bikes::BIGINT', 'docks::BIGINT')} AS pct, {_pct_text(_pct('bikes::BIGINT', 'docks::BIGINT'))} AS pct_text
FROM picked
"""


def station_dock_report_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station job for every month at once: each station's first-reading percentage per month."""
    fields = status_fields(status_lines(spark, tables_dir))
    return availability.station_dock_pct(fields, by=("period",), on_error="drop")


STATION_DOCK_REPORT_BY_MONTH_SQL = f"""
{_STATION_PICK_SQL.strip()}, picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, station_id ORDER BY file_name, line_no) AS rn FROM kept)
  WHERE rn = 1
)
SELECT period, station_id, bikes, docks,
       {_pct('bikes::BIGINT', 'docks::BIGINT')} AS pct, {_pct_text(_pct('bikes::BIGINT', 'docks::BIGINT'))} AS pct_text
FROM picked
"""


# --- reports written and read back ---------------------------------------------------------


def station_report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station report under the shared folder, then read it back as numbers."""
    path = new_work_path(spark, "station-report")
    sink_station_report(station_dock_rows(spark, tables_dir), path)
    return scan_station_report(spark, path)


STATION_REPORT_READBACK_SQL = f"""
{_STATION_PICK_SQL.strip()}, picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_name, line_no) AS rn FROM kept)
  WHERE rn = 1
)
SELECT station_id,
       CASE WHEN bikes::BIGINT + docks::BIGINT = 0 THEN NULL
            ELSE round(({_pct('bikes::BIGINT', 'docks::BIGINT')})::VARCHAR::DECIMAL(38,20), 2)::DOUBLE END AS pct
FROM picked
"""


def month_report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one report per month under the shared folder, then read them all back."""
    path = new_work_path(spark, "month-reports")
    sink_month_report(month_dock_report(spark, tables_dir), path)
    return scan_month_reports(spark, path)


MONTH_REPORT_READBACK_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()},
months AS (SELECT DISTINCT substr(regexp_extract(file_name, '[^/]*$'), 1, 7) AS period FROM dock_status_lines)
SELECT p.period,
       CASE WHEN coalesce(m.bikes, 0) + coalesce(m.docks, 0) = 0 THEN NULL
            ELSE round(({_pct('m.bikes', 'm.docks')})::VARCHAR::DECIMAL(38,20), 2)::DOUBLE END AS pct
FROM months p LEFT JOIN monthly m USING (period)
"""


# --- the results sheet and the chart -------------------------------------------------------


def usage_sheet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results sheet as ``period, pct``, exactly as kept."""
    return usage_sheet(spark, tables_dir)


USAGE_SHEET_LOAD_SQL = "SELECT ano_mes AS period, porcentaje AS pct FROM usage_sheet"


def usage_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart's data: the sheet as one series per year, with Spanish month names, by month."""
    series = usage_series(usage_sheet(spark, tables_dir))
    return series.select("pos", "year", "month", "month_name", "pct")


USAGE_CHART_DATA_SQL = f"""
WITH parsed AS (
  SELECT CAST(split_part(ano_mes, '_', 1) AS INTEGER) AS year, CAST(split_part(ano_mes, '_', 2) AS INTEGER) AS month,
         porcentaje AS pct FROM usage_sheet
)
SELECT CAST(rank() OVER (ORDER BY month, year) AS INTEGER) AS pos, year, month,
       {_SPANISH_MONTHS_SQL.format(m='month')} AS month_name, pct
FROM parsed
"""


def year_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet's years side by side per month, with the change from the first to the last year."""
    return usage.year_comparison(usage_sheet(spark, tables_dir), years=CHART_YEARS)


YEAR_COMPARISON_SQL = f"""
WITH parsed AS (
  SELECT CAST(split_part(ano_mes, '_', 1) AS INTEGER) AS year, CAST(split_part(ano_mes, '_', 2) AS INTEGER) AS month,
         porcentaje AS pct FROM usage_sheet
), pivoted AS (
  SELECT month, max(pct) FILTER (WHERE year = 2019) AS pct_2019, max(pct) FILTER (WHERE year = 2020) AS pct_2020,
         max(pct) FILTER (WHERE year = 2023) AS pct_2023
  FROM parsed GROUP BY month
)
SELECT month, {_SPANISH_MONTHS_SQL.format(m='month')} AS month_name, pct_2019, pct_2020, pct_2023,
       pct_2023 - pct_2019 AS change
FROM pivoted
"""


def year_comparison_from_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly network percentages of the chart years side by side, straight from the status files.

    A month whose files hold no valid reading keeps its row, with nulls.
    """
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    monthly = availability.month_dock_table(fields, on_error="drop")
    # Tied to a total, the test stays above the aggregation instead of reading a month from every line.
    month = F.when(F.col("stations") >= 0, period_month("period"))
    return usage.year_comparison(monthly.where(month.between(1, 12)).select("period", "pct"), years=CHART_YEARS)


YEAR_COMPARISON_FROM_STATUS_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}, parsed AS (
  SELECT CAST(split_part(period, '_', 1) AS INTEGER) AS year, CAST(split_part(period, '_', 2) AS INTEGER) AS month,
         {_pct('bikes', 'docks')} AS pct FROM monthly
), pivoted AS (
  SELECT month, max(pct) FILTER (WHERE year = 2019) AS pct_2019, max(pct) FILTER (WHERE year = 2020) AS pct_2020,
         max(pct) FILTER (WHERE year = 2023) AS pct_2023
  FROM parsed WHERE month BETWEEN 1 AND 12 GROUP BY month
)
SELECT month, {_SPANISH_MONTHS_SQL.format(m='month')} AS month_name, pct_2019, pct_2020, pct_2023,
       pct_2023 - pct_2019 AS change
FROM pivoted
"""


def bad_month_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly percentages with the months listed as unreliable replaced by the last good month."""
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    filled = usage.filled_monthly_pct(fields, bad_periods=UNRELIABLE_PERIODS, on_error="drop")
    return filled.select("period", "pct", "filled_pct", "filled")


_FILL_SQL = """
flagged AS (
  SELECT *, CAST(split_part(period, '_', 1) AS INTEGER) AS year, CAST(split_part(period, '_', 2) AS INTEGER) AS month,
         ({bad}) AS bad FROM joined
), filled AS (
  SELECT *, last_value(CASE WHEN NOT bad THEN pct END IGNORE NULLS) OVER (
            PARTITION BY year ORDER BY month, period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_pct
  FROM flagged
)"""

BAD_MONTH_FILL_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}, {_QUALITY_JOINED_CTE.lstrip()},
{_FILL_SQL.format(bad="period IN ('2023_09') OR pct IS NULL").lstrip()}
SELECT period, pct, filled_pct, (bad AND filled_pct IS NOT NULL) AS filled FROM filled
"""


def usage_series_from_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow in one plan: monthly percentages, unreliable months filled, chart labels."""
    fields = status_fields(status_lines(spark, tables_dir), keep_headers=True)
    return usage.usage_series_from_status(fields, max_missing=MAX_MISSING_SHARE, on_error="drop")


USAGE_SERIES_FROM_STATUS_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}, {_QUALITY_JOINED_CTE.lstrip()},
{_FILL_SQL.format(bad=f"coalesce(missing_share > {MAX_MISSING_SHARE}, false) OR pct IS NULL").lstrip()}
SELECT period, year, month, {_SPANISH_MONTHS_SQL.format(m='month')} AS month_name, pct, missing_share, filled_pct,
       (bad AND filled_pct IS NOT NULL) AS filled,
       CAST(rank() OVER (ORDER BY month, year) AS INTEGER) AS pos
FROM filled
"""


def usage_sheet_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results sheet with freshly computed months merged in, replacing the months they cover."""
    fields = status_fields(status_lines(spark, tables_dir))
    computed = availability.monthly_dock_pct(fields, on_error="drop").select("period", "pct")
    return usage.upsert_usage_sheet(computed, usage_sheet(spark, tables_dir))


USAGE_SHEET_UPSERT_SQL = f"""
WITH {_FIELDS_CTE.lstrip()}, {_PICKED_CTE.lstrip()}, fresh AS (
  SELECT period AS ano_mes, {_pct('bikes', 'docks')} AS porcentaje, 'status' AS source,
         CAST(split_part(period, '_', 1) AS INTEGER) AS year, CAST(split_part(period, '_', 2) AS INTEGER) AS month
  FROM monthly WHERE {_pct('bikes', 'docks')} IS NOT NULL
), sheet AS (
  SELECT ano_mes, porcentaje, TRY_CAST(split_part(ano_mes, '_', 1) AS INTEGER) AS year,
         TRY_CAST(split_part(ano_mes, '_', 2) AS INTEGER) AS month FROM usage_sheet
)
SELECT ano_mes, porcentaje, source FROM fresh
UNION ALL
SELECT s.ano_mes, s.porcentaje, 'sheet' AS source FROM sheet s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.year = s.year AND f.month = s.month)
"""


# --- deliveries, capacity and hours -------------------------------------------------------


def monthly_dock_pct_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month job per delivery folder, re-deliveries included, to see what a re-delivered month would change."""
    lines = read_line_table(spark, table_path(tables_dir, STATUS_TABLE), table_path(tables_dir, REDELIVERED_TABLE))
    return availability.delivery_dock_pct(status_fields(lines, keep_headers=True))


def station_capacity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's stated capacity per year against the bikes plus docks it reports."""
    info = read_line_table(spark, table_path(tables_dir, INFO_TABLE))
    return capacity.station_capacity_check(status_fields(status_lines(spark, tables_dir)), info)


def hourly_dock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network free-dock percentage by local hour of day, on workdays and weekends, for each year."""
    return profile.hourly_dock_profile(status_fields(status_lines(spark, tables_dir), with_line=True))


def redelivery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deliveries into readings kept by month, re-delivered files in place of those they deliver again.

    Files without data lines are listed beside the readings, in ``files-without-data``.
    """
    root = new_work_path(spark, "readings")
    redelivered = read_line_table(spark, table_path(tables_dir, REDELIVERED_TABLE))
    for lines in (status_lines(spark, tables_dir), redelivered):
        redelivery.merge_deliveries(lines, root)
    redelivery.files_without_data(redelivered).write.parquet(os.path.join(root, "files-without-data"))
    return redelivery.merged_readings(spark, root)


# --- successive readings and usual shares -------------------------------------------------


def monthly_bike_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken from and returned to stations each month, from the changes between their readings."""
    return movements.monthly_bike_movements(status_fields(status_lines(spark, tables_dir), with_line=True))


def station_empty_full_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spells in which a station had no bikes or no free docks."""
    return movements.empty_full_spells(status_fields(status_lines(spark, tables_dir), with_line=True))


def network_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks of the whole network at every full hour of each year."""
    info = read_line_table(spark, table_path(tables_dir, INFO_TABLE))
    return movements.network_by_hour(status_fields(status_lines(spark, tables_dir), with_line=True), info)


def dock_share_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each station usually gets, per month and year, from summaries kept by month."""
    root = new_work_path(spark, "share-summaries")
    quantiles.renew_summaries(status_fields(status_lines(spark, tables_dir)), root)
    return quantiles.share_quantiles(quantiles.kept_summaries(spark, root))


def missing_count_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with missing bike or dock counts filled in from each station's usual size.

    They are written by month, with the lines filled and left out per month beside them, in ``fill-report``.
    """
    root = new_work_path(spark, "filled-readings")
    filling.renew_filled(status_fields(status_lines(spark, tables_dir), with_line=True), root)
    filling.fill_report(spark, root).write.parquet(os.path.join(root, "fill-report"))
    return filling.filled_readings(spark, root)


def nearest_free_docks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far riders had to go from each full station to the nearest free dock, per year."""
    info = read_line_table(spark, table_path(tables_dir, INFO_TABLE))
    return refuge.nearest_free_docks(status_fields(status_lines(spark, tables_dir), with_line=True), info)


def usage_change_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change between two years, with the range that chance among stations could explain."""
    info = read_line_table(spark, table_path(tables_dir, INFO_TABLE))
    return change_range.usage_change_range(status_fields(status_lines(spark, tables_dir)), info)


# --- the live feed ------------------------------------------------------------------------


def live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the live feed's daily files."""
    return read_line_table(spark, table_path(tables_dir, LIVE_TABLE))


def free_dock_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's free-dock percentage forecast an hour ahead, beside what it turned out to be.

    The model is kept in ``model`` for later forecasts, and the errors of the forecast and of two plain guesses in ``errors``.
    """
    root = new_work_path(spark, "free-dock-forecast")
    paths = {name: os.path.join(root, name) for name in ("readings", "model", "forecasts", "errors")}
    live_readings(status_fields(live_lines(spark, tables_dir), with_line=True)).write.parquet(paths["readings"])
    readings = spark.read.parquet(paths["readings"])
    forecast.learned_model(readings.where(F.col("time") < FORECAST_SINCE)).write.parquet(paths["model"])
    forecast.forecasts(readings, spark.read.schema(forecast.MODEL_SCHEMA).parquet(paths["model"]), FORECAST_SINCE).write.parquet(paths["forecasts"])
    made = spark.read.parquet(paths["forecasts"])
    forecast.forecast_errors(made).write.parquet(paths["errors"])
    return made.select("station_id", "time", "actual", "forecast")


def station_profile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in four groups by how their free docks rise and fall over the day."""
    return station_groups.station_groups(live_readings(status_fields(live_lines(spark, tables_dir), with_line=True)))
