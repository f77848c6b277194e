"""The smaller operators on their own."""

import os

import pytest

from freedocks.operators import (
    filter_min_fields,
    filter_valid,
    missing_share_by_month,
    parse_counts,
    parse_errors,
    project_status,
    sort_by_month,
    sort_by_station,
)
from freedocks.sources.lines import only_status_files, status_fields
from freedocks.sources.results import scan_results
from tests.conftest import line_table
from tests.test_jobs import B, HEADER

# The status lines below are made up for the tests and malformed on purpose.


def test_project_status_keeps_three_positions(spark):
    fields = status_fields(line_table(spark, {"d/2019/2019_01_STATIONS.csv": [HEADER, ",1,2,3,4", "7,1,2,3"]}))
    rows = [tuple(r) for r in project_status(fields, passthrough=("line_no",)).orderBy("line_no").collect()]
    assert rows == [(2, "", "1", "4"), (3, "7", "1", None)]


def test_filter_min_fields_ignores_trailing_empties(spark):
    df = spark.createDataFrame([(x,) for x in ["1,2,3,4,5", "1,2,3,4,", "1,2,3,4,,,", "1,,,,5", ""]], "line STRING")
    assert [r.line for r in filter_min_fields(df).collect()] == ["1,2,3,4,5", "1,,,,5"]


def test_filter_valid_and_parse_counts(spark):
    fields = status_fields(line_table(spark, {"d/2019/2019_02_STATIONS.csv": B}))
    valid = filter_valid(fields)
    assert sorted(r.station_id for r in valid.collect()) == ["1", "6"]
    parsed = parse_counts(valid, numeric_id=True).orderBy("line_no").collect()
    assert [(r.bikes, r.docks) for r in parsed] == [(4, 6), (8, 2)]
    bad = status_fields(line_table(spark, {"d/2019/2019_02_STATIONS.csv": [HEADER, "ST-12,1,0,0,1", "2,1,0,0,1"]}))
    with pytest.raises(Exception):
        parse_counts(bad, numeric_id=True).collect()
    assert parse_counts(bad, numeric_id=False).count() == 2
    assert [r.station_id for r in parse_counts(bad, numeric_id=True, on_error="drop").collect()] == ["2"]


def test_parse_errors_names_the_first_bad_field(spark):
    lines = [HEADER, "1, 5,0,0,1", "ST-12,5.0,0,0,1", "1,1,0,0,2147483648", "NA,x,0,0,1", "1,+7,0,0,-1", "0112,1,0,0,1"]
    fields = status_fields(line_table(spark, {"d/2019/2019_02_STATIONS.csv": lines}), with_line=True)
    got = [(r.bad_field, r.value) for r in parse_errors(fields).orderBy("line_no").collect()]
    assert got == [("bikes", " 5"), ("station_id", "ST-12"), ("docks", "2147483648")]


def test_missing_share_counts_short_lines(spark):
    fields = status_fields(line_table(spark, {"d/2019/2019_02_STATIONS.csv": B}), keep_headers=True)
    row = missing_share_by_month(fields).first()
    assert (row.n_rows, row.n_missing) == (9, 7) and abs(row.missing_share - 7 / 9) < 1e-12


def test_only_status_files_by_name(spark):
    lines = line_table(spark, {"d/2019/2019_01_STATIONS.csv": B, "d/2019/2019_INFO.csv": ["a,b", "1,2"]})
    assert {r.file_name for r in only_status_files(lines).select("file_name").distinct().collect()} == {
        "d/2019/2019_01_STATIONS.csv"
    }


def test_sorts(spark):
    ids = spark.createDataFrame([(x,) for x in ["2", "10", "1", "07", "ñ", "Z"]], "station_id STRING")
    assert [r.station_id for r in sort_by_station(ids).collect()] == ["07", "1", "10", "2", "Z", "ñ"]
    months = spark.createDataFrame([(2023, 1), (2019, 2), (2019, 1)], "year INT, month INT")
    assert [tuple(r) for r in sort_by_month(months).collect()] == [(2019, 1), (2023, 1), (2019, 2)]


def test_scan_results_from_csv(spark, scratch):
    path = os.path.join(scratch, "sheet.csv")
    with open(path, "w") as fh:
        fh.write("Año_Mes,Porcentaje\n2023_9,55.91\n2019_13,1.0\n2020_12,\n")
    rows = [tuple(r) for r in scan_results(spark, path, format="csv").collect()]
    assert rows == [("2023_9", 55.91), ("2019_13", 1.0), ("2020_12", None)]


def test_missing_share_by_station(spark):
    from freedocks.operators import missing_share_by_station

    fields = status_fields(line_table(spark, {"d/2019/2019_02_STATIONS.csv": B}))
    got = {r.station_id: (r.n_rows, r.n_missing) for r in missing_share_by_station(fields).collect()}
    assert got == {"1": (2, 1), "2": (1, 1), None: (2, 0), "3": (1, 1), "4": (1, 1), "5": (1, 1), "6": (1, 0)}


def test_with_position_matches_a_global_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from freedocks.operators import with_position

    rng = random.Random(7)
    ids = sorted({str(rng.randint(0, 5000)) for _ in range(2000)} | {"", "07", "7", "NA", "ñ"})
    df = spark.createDataFrame([(i,) for i in ids], "station_id STRING")
    got = sorted(tuple(r) for r in with_position(df, ["station_id"], partitions=6).collect())
    want = sorted(tuple(r) for r in df.select("station_id", F.row_number().over(Window.orderBy("station_id"))).collect())
    assert got == want
    months = spark.createDataFrame(
        [(rng.randint(1, 13), rng.choice([2019, 2020, 2023])) for _ in range(400)], "month INT, year INT"
    )
    got = sorted(tuple(r) for r in with_position(months, ["month", "year"], ties="shared", partitions=5).collect())
    want = sorted(tuple(r) for r in months.select("month", "year", F.rank().over(Window.orderBy("month", "year"))).collect())
    assert got == want
