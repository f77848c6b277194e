"""Properties of the month job: independent of partitioning, of later readings and of missing rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freedocks.plans import availability
from freedocks.sources.lines import status_fields
from tests.conftest import line_table

# Generated status lines are made up for the tests and include malformed values on purpose.
HEADER = "station_id,bikes,c2,c3,docks"

ids = st.sampled_from(["1", "2", "07", "7", "112", "NA", "", "x"])
counts = st.sampled_from(["0", "3", "12", "+4", "-1", "NA", "", " 5", "5.0", "2147483648", "na"])
status_line = st.one_of(
    st.builds(lambda i, b, d: f"{i},{b},0,0,{d},1546302716,TRUE", ids, counts, counts),
    st.builds(lambda i, b: f"{i},{b},0,0", ids, counts),
    st.just(""),
)


def monthly(spark, lines_df, on_error="drop"):
    df = availability.monthly_dock_pct(status_fields(lines_df), on_error=on_error)
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(status_line, max_size=25), st.lists(status_line, max_size=25), st.integers(1, 9))
def test_result_does_not_depend_on_partitioning(spark, jan, feb, parts):
    lines = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, *jan], "d/2019/2019_02_STATIONS.csv": [HEADER, *feb]})
    base = monthly(spark, lines.coalesce(1))
    assert monthly(spark, lines.repartition(parts)) == base
    assert monthly(spark, lines.orderBy(F.rand(seed=parts)).repartition(parts)) == base


@settings(max_examples=15, deadline=None)
@given(st.lists(status_line, min_size=1, max_size=25), st.lists(status_line, max_size=10))
def test_later_readings_of_seen_stations_change_nothing(spark, first, extra):
    lines = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, *first]})
    base = availability.first_valid_readings(status_fields(lines), on_error="drop")
    seen = {r.station_id for r in base.collect()}
    later = [ln for ln in extra if ln.split(",")[0] in seen]
    more = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, *first, *later]})
    assert monthly(spark, more) == monthly(spark, lines)


@settings(max_examples=15, deadline=None)
@given(st.lists(status_line, max_size=25), st.lists(st.sampled_from(["NA,1,0,0,1", "1,,0,0,1", "2,3,0,0,NA", "4,1"]), max_size=10))
def test_rows_with_missing_values_change_nothing(spark, body, missing):
    mixed = list(body)
    rng = random.Random(len(body))
    for m in missing:
        mixed.insert(rng.randint(0, len(mixed)), m)
    a = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, *body]})
    b = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, *mixed]})
    assert monthly(spark, a) == monthly(spark, b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("123456"), st.integers(0, 40), st.integers(0, 40)), max_size=30))
def test_non_negative_counts_give_a_share(spark, readings):
    lines = line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER] + [f"{i},{b},0,0,{d}" for i, b, d in readings]})
    for row in availability.station_dock_pct(status_fields(lines)).collect():
        assert row.pct is None or 0.0 <= row.pct <= 100.0
    for row in availability.network_dock_pct(status_fields(lines)).collect():
        assert row.pct is None or 0.0 <= row.pct <= 100.0


def test_monthly_equals_the_month_job_per_month(spark, data_root):
    from freedocks import queries as q

    lines = q.status_lines(spark, f"{data_root}/sf0.001")
    fields = status_fields(lines)
    monthly_rows = {r.period: tuple(r)[1:] for r in availability.monthly_dock_pct(fields, on_error="drop").collect()}
    for period in ["2019_01", "2020_04", "2023_09"]:
        one = fields.where(F.col("period") == period)
        row = availability.network_dock_pct(one, on_error="drop").first()
        assert tuple(row) == monthly_rows[period]
