"""The month and station jobs on small hand-made status files."""

import pytest

from freedocks.operators.aggregation import month_summary
from freedocks.plans import availability
from freedocks.sources.lines import status_fields
from tests.conftest import line_table

# Made-up status lines for the tests, dirty on purpose (missing values, ragged rows, conflicting readings).
HEADER = "station_id,bikes,c2,c3,docks"
A = [HEADER, "1,5,3,2,15", "2,10,10,0,0", "10,0,0,0,20", "3,31,30,1,1", "1,5,4,1,15", "4,2,1,1,1"]
B = [
    HEADER,
    "1,NA,0,0,9",
    "1,4,0,0,6",
    "2,3,0,0,NA",
    "NA,1,0,0,1",
    ",1,0,0,1",
    "3,,0,0,5",
    "4,1,0",
    "5,1,0,0,",
    "6,8,NA,NA,2,extra",
]
C = [HEADER, "1,1,0,0,9", "1,9,0,0,1", "2,5,0,0,5"]


def fields_of(spark, lines, name="d/2019/2019_01_STATIONS.csv", keep_headers=False):
    return status_fields(line_table(spark, {name: lines}), keep_headers=keep_headers)


def month_row(spark, lines, on_error="fail"):
    return availability.network_dock_pct(fields_of(spark, lines), on_error=on_error).first()


def station_rows(spark, lines, on_error="fail"):
    df = availability.station_dock_pct(fields_of(spark, lines), on_error=on_error)
    return {r["station_id"]: r["pct_text"] for r in df.collect()}


def test_fixture_a_month_job_is_a_ratio_of_sums(spark):
    row = month_row(spark, A)
    assert (row["stations"], row["bikes"], row["docks"]) == (5, 48, 37)
    assert round(row["pct"], 2) == 43.53


def test_fixture_a_station_job(spark):
    assert station_rows(spark, A) == {"1": "75.00 %", "10": "100.00 %", "2": "0.00 %", "3": "3.13 %", "4": "33.33 %"}


def test_fixture_b_missing_values_and_ragged_rows(spark):
    row = month_row(spark, B)
    assert (row["bikes"], row["docks"]) == (12, 8)
    assert round(row["pct"], 2) == 40.0
    summary = month_summary(fields_of(spark, B, keep_headers=True), on_error="fail").first()
    assert (summary["n_rows"], summary["n_missing"]) == (9, 7)


def test_fixture_b_station_job_fails_on_missing_counts(spark):
    with pytest.raises(Exception):
        station_rows(spark, B)
    kept = station_rows(spark, B, on_error="drop")
    assert kept == {"1": "60.00 %", "NA": "50.00 %", "": "50.00 %", "6": "20.00 %"}


def test_fixture_c_first_reading_wins(spark):
    assert station_rows(spark, C)["1"] == "90.00 %"
    assert round(month_row(spark, C)["pct"], 2) == 70.0


@pytest.mark.parametrize(
    "rows,station,month",
    [
        ([], {}, "NaN %"),
        (["1,0,0,0,0"], {"1": "NaN %"}, "NaN %"),
        (["1,63,0,0,97"], {"1": "60.62 %"}, "60.62 %"),
        (["1,19971,0,0,29"], {"1": "0.15 %"}, "0.15 %"),
        (["1,-1,0,0,+3"], {"1": "150.00 %"}, "150.00 %"),
        (["7,1,0,0,3", "07,3,0,0,1"], {"7": "75.00 %", "07": "25.00 %"}, "50.00 %"),
        (["NA,1,0,0,1"], {"NA": "50.00 %"}, "NaN %"),
        (['1,1,"a,b",0,3'], {"1": "0.00 %"}, "0.00 %"),
    ],
)
def test_fixture_d_edge_cases(spark, rows, station, month):
    lines = [HEADER, *rows]
    assert station_rows(spark, lines) == station
    row = month_row(spark, lines)
    assert availability_text(spark, row["pct"]) == month


def availability_text(spark, pct):
    from freedocks.functions import format_pct

    return spark.createDataFrame([(pct,)], "p DOUBLE").select(format_pct("p")).first()[0]


@pytest.mark.parametrize(
    "rows,station_fails,month_fails",
    [
        (["abc,1,0,0,1"], False, True),
        (["1, 5,0,0,1"], True, True),
        (["1,5.0,0,0,1"], True, True),
        (["1,2147483648,0,0,1"], True, True),
        (["1,1,0,0,1", "1,na,0,0,1"], True, True),
    ],
)
def test_fixture_d_failures(spark, rows, station_fails, month_fails):
    lines = [HEADER, *rows]
    for fails, run in ((station_fails, station_rows), (month_fails, month_row)):
        if fails:
            with pytest.raises(Exception):
                run(spark, lines)
        else:
            run(spark, lines)


def test_malformed_lines_are_skipped_with_drop(spark):
    lines = [HEADER, "abc,1,0,0,1", "1,5.0,0,0,1", "2,1,0,0,3"]
    row = month_row(spark, lines, on_error="drop")
    assert (row["stations"], row["bikes"], row["docks"]) == (1, 1, 3)


def test_header_only_file_still_has_a_month_row(spark):
    files = {"d/2019/2019_01_STATIONS.csv": A, "d/2019/2019_02_STATIONS.csv": [HEADER]}
    fields = status_fields(line_table(spark, files), keep_headers=True)
    rows = {r["period"]: r for r in availability.month_dock_table(fields).collect()}
    assert rows["2019_02"]["stations"] == 0 and rows["2019_02"]["report_line"] == "mes\tNaN %"
    assert rows["2019_01"]["report_line"] == "mes\t43.53 %"
    monthly = {r["period"] for r in availability.monthly_dock_pct(status_fields(line_table(spark, files))).collect()}
    assert monthly == {"2019_01"}


def test_months_are_kept_apart_and_files_ordered(spark):
    files = {
        "drop_001/2019/2019_01_STATIONS.csv": [HEADER, "1,9,0,0,1"],
        "drop_000/2019/2019_01_STATIONS.csv": [HEADER, "1,1,0,0,9"],
        "drop_000/2019/2019_02_STATIONS.csv": B,
        "drop_000/2020/2020_01_STATIONS.csv": C,
    }
    df = availability.monthly_dock_pct(status_fields(line_table(spark, files)))
    got = {r["period"]: round(r["pct"], 2) for r in df.collect()}
    assert got == {"2019_01": 90.0, "2019_02": 40.0, "2020_01": 70.0}


@pytest.mark.parametrize("job", ["month", "station"])
def test_default_mode_stops_on_the_tables(spark, data_root, job):
    from freedocks import queries as q

    fields = status_fields(q.status_lines(spark, f"{data_root}/sf0.001"))
    plan = availability.monthly_dock_pct(fields) if job == "month" else availability.station_dock_pct(fields)
    with pytest.raises(Exception, match="not a strict integer"):
        plan.collect()
