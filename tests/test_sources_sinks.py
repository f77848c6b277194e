"""Reading status CSV files and writing and reading back the text reports."""

import glob
import os

import pytest

from freedocks.plans import availability
from freedocks.sinks.reports import sink_month_report, sink_station_report, sink_station_reports_by_month
from freedocks.sources.csv_files import CSV_ORDER, scan_monthly_files, scan_status_csv
from freedocks.sources.lines import status_fields
from freedocks.sources.reports import scan_month_reports, scan_station_report
from tests.conftest import line_table
from tests.test_jobs import A, B, C, HEADER


# Files written here hold made-up status lines, some malformed on purpose.


def write_file(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def read_parts(path, pattern="part-*"):
    parts = sorted(glob.glob(os.path.join(path, pattern)))
    return parts, "".join(open(p).read() for p in parts)


def test_folder_layout_labels_months_and_skips_info_files(spark, scratch):
    write_file(scratch, "drop_000/2019/2019_01_STATIONS.csv", A)
    write_file(scratch, "drop_000/2019/2019_02_STATIONS.csv", B)
    write_file(scratch, "drop_000/2020/2020_01_STATIONS.csv", C)
    write_file(scratch, "drop_000/2019/2019_INFO.csv", ["station_id,name", "1,Plaza, Mayor,7", "2,x,NA"])
    fields = scan_monthly_files(spark, scratch)
    got = {r["period"]: round(r["pct"], 2) for r in availability.monthly_dock_pct(fields, order_by=CSV_ORDER).collect()}
    assert got == {"2019_01": 43.53, "2019_02": 40.0, "2020_01": 70.0}
    only_2020 = scan_monthly_files(spark, scratch, years=[2020])
    assert {r["period"] for r in only_2020.select("period").distinct().collect()} == {"2020_01"}


def test_csv_scan_has_no_quoting_and_keeps_text(spark, scratch):
    path = write_file(scratch, "2019/2019_03_STATIONS.csv", [HEADER, '1,1,"a,b",0,3', "0112, 5,na,,NA", "", "9,1,0,0,2,x,y,z"])
    rows = scan_status_csv(spark, path).orderBy(*CSV_ORDER).collect()
    assert [(r.station_id, r.bikes, r.mechanical, r.ebike, r.docks) for r in rows] == [
        ("1", "1", '"a', 'b"', "0"),
        ("0112", " 5", "na", None, "NA"),
        ("9", "1", "0", "0", "2"),
    ]


@pytest.mark.parametrize("max_bytes", ["16384", "134217728"])
def test_one_header_per_file_and_file_order_at_any_split_size(spark, scratch, max_bytes):
    n = 50_000
    path = write_file(scratch, "2019/2019_04_STATIONS.csv", [HEADER] + [f"{i % 500},{i},0,0,1" for i in range(n)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        df = scan_status_csv(spark, path)
        if max_bytes == "16384":
            assert df.rdd.getNumPartitions() > 10
        bikes = [int(r.bikes) for r in df.orderBy(*CSV_ORDER).select("bikes").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert bikes == list(range(n))


def test_station_report_bytes_and_readback(spark, scratch):
    stations = availability.station_dock_pct(status_fields(line_table(spark, {"x/2019/2019_01_STATIONS.csv": A})))
    out = os.path.join(scratch, "station-report")
    sink_station_report(stations.repartition(5), out)
    parts, text = read_parts(out)
    assert len(parts) == 1
    assert text == "STATION ID\t% Docks Available\n1\t75.00 %\n10\t100.00 %\n2\t0.00 %\n3\t3.13 %\n4\t33.33 %\n"
    back = {r.station_id: r.pct for r in scan_station_report(spark, out).collect()}
    assert back == {"1": 75.0, "10": 100.0, "2": 0.0, "3": 3.13, "4": 33.33}
    with pytest.raises(Exception):
        sink_station_report(stations, out)


def test_month_reports_one_folder_per_month(spark, scratch):
    files = {
        "d/2019/2019_01_STATIONS.csv": A,
        "d/2019/2019_02_STATIONS.csv": B,
        "d/2020/2020_01_STATIONS.csv": C,
        "d/2020/2020_02_STATIONS.csv": [HEADER, "1,0,0,0,0"],
    }
    table = availability.month_dock_table(status_fields(line_table(spark, files), keep_headers=True))
    out = os.path.join(scratch, "month-reports")
    sink_month_report(table, out)
    _, text = read_parts(os.path.join(out, "period=2019_01"))
    assert text == "mes\t43.53 %\n"
    _, text = read_parts(os.path.join(out, "period=2020_02"))
    assert text == "mes\tNaN %\n"
    back = {r.period: r.pct for r in scan_month_reports(spark, out).collect()}
    assert back == {"2019_01": 43.53, "2019_02": 40.0, "2020_01": 70.0, "2020_02": None}
    with pytest.raises(Exception):
        sink_month_report(table, out)


def test_single_month_report(spark, scratch):
    table = availability.network_dock_pct(status_fields(line_table(spark, {"d/2019/2019_01_STATIONS.csv": A})))
    out = os.path.join(scratch, "one")
    sink_month_report(table, out, period_col=None)
    assert read_parts(out)[1] == "mes\t43.53 %\n"


def test_station_reports_by_month(spark, scratch):
    files = {"d/2019/2019_01_STATIONS.csv": A, "d/2020/2020_01_STATIONS.csv": C}
    stations = availability.station_dock_pct(status_fields(line_table(spark, files)), by=("period",))
    out = os.path.join(scratch, "by-month")
    sink_station_reports_by_month(stations, out)
    _, text = read_parts(os.path.join(out, "period=2019_01"))
    assert text == "STATION ID\t% Docks Available\n1\t75.00 %\n10\t100.00 %\n2\t0.00 %\n3\t3.13 %\n4\t33.33 %\n"
    _, text = read_parts(os.path.join(out, "period=2020_01"))
    assert text == "STATION ID\t% Docks Available\n1\t90.00 %\n2\t50.00 %\n"


def test_jobs_from_csv_in_small_splits_equal_the_line_table(spark, scratch):
    lines = [HEADER]
    for i in range(30_000):
        station = "112" if i % 3 == 0 else str((i * 7) % 211)
        bikes = "NA" if i % 17 == 0 else str((i * 13) % 29)
        lines.append(f"{station},{bikes},0,0,{(i * 11) % 31}")
    rel = "drop_000/2019/2019_05_STATIONS.csv"
    write_file(scratch, rel, lines)
    table = status_fields(line_table(spark, {rel: lines}))
    want_month = sorted(tuple(r)[1:] for r in availability.monthly_dock_pct(table, on_error="drop").collect())
    want_station = sorted(tuple(r) for r in availability.station_dock_pct(table, on_error="drop").collect())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        fields = scan_monthly_files(spark, scratch)
        assert fields.rdd.getNumPartitions() > 10
        got_month = availability.monthly_dock_pct(fields, on_error="drop", order_by=CSV_ORDER).collect()
        got_station = availability.station_dock_pct(fields, on_error="drop", order_by=CSV_ORDER).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(tuple(r)[1:] for r in got_month) == want_month
    assert sorted(tuple(r) for r in got_station) == want_station


def test_scan_reports_keeps_the_key_and_the_month(spark, scratch):
    from freedocks.sources.reports import scan_reports

    for period, text in (("2019_01", "mes\t43.53 %\n"), ("2019_02", "mes\tNaN %\n")):
        path = os.path.join(scratch, "reports", f"period={period}")
        os.makedirs(path)
        with open(os.path.join(path, "part-00000.txt"), "w") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in scan_reports(spark, os.path.join(scratch, "reports")).collect())
    assert rows == [("2019_01", "mes", 43.53), ("2019_02", "mes", None)]
