"""Running jobs by name with input and output paths."""

import glob
import os

import pytest

from freedocks import cli
from tests.conftest import line_table
from tests.test_jobs import A, B, C
from tests.test_sources_sinks import write_file


# Status files and sheets here are made up for the tests.


def test_month_and_station_jobs_from_csv_folders(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "2019/2019_01_STATIONS.csv", A)
    write_file(src, "2019/2019_02_STATIONS.csv", B)
    write_file(src, "2019/2019_INFO.csv", ["station_id,name", "1,x"])
    out = os.path.join(scratch, "month")
    cli.month_dock_report(spark, src, out, "fail")
    text = open(glob.glob(os.path.join(out, "period=2019_02", "part-*"))[0]).read()
    assert text == "mes\t40.00 %\n"
    with pytest.raises(Exception):
        cli.month_dock_report(spark, src, out, "fail")
    station_out = os.path.join(scratch, "station")
    cli.station_dock_report(spark, os.path.join(src, "2019", "2019_01_STATIONS.csv"), station_out, "fail")
    text = open(glob.glob(os.path.join(station_out, "part-*"))[0]).read()
    assert text.splitlines()[:2] == ["STATION ID\t% Docks Available", "1\t75.00 %"]


def test_month_job_from_a_line_table(spark, scratch):
    path = os.path.join(scratch, "lines.parquet")
    line_table(spark, {"d/2020/2020_01_STATIONS.csv": C}).write.parquet(path)
    out = os.path.join(scratch, "month")
    assert cli.main(["month_dock_report", path, out, "--on-error", "drop"]) == 0
    text = open(glob.glob(os.path.join(out, "period=2020_01", "part-*"))[0]).read()
    assert text == "mes\t70.00 %\n"


def test_sheet_upsert_adds_a_version_and_is_idempotent(spark, scratch):
    from freedocks.sinks.sheet import read_sheet

    lines = os.path.join(scratch, "lines.parquet")
    line_table(spark, {"d/2019/2019_01_STATIONS.csv": A, "d/2020/2020_01_STATIONS.csv": C}).write.parquet(lines)
    seed = os.path.join(scratch, "seed.csv")
    with open(seed, "w") as fh:
        fh.write("Año_Mes,Porcentaje\n2019_1,10.0\n2019_02,61.0\n2019_02,61.0\n")
    sheet = os.path.join(scratch, "sheet")
    cli.usage_sheet_upsert(spark, lines, sheet, "fail", seed=seed)
    first = sorted(tuple(r) for r in read_sheet(spark, sheet).collect())
    assert [r for r in first if r[0] != "2019_02"] == sorted([("2019_01", 43.529411764705884), ("2020_01", 70.0)])
    assert first.count(("2019_02", 61.0)) == 2
    cli.usage_sheet_upsert(spark, lines, sheet, "fail")
    assert sorted(tuple(r) for r in read_sheet(spark, sheet).collect()) == first
    assert sorted(os.listdir(sheet)) == ["version=1", "version=2", "version=3"]


def test_streaming_jobs_by_name(spark, scratch):
    from freedocks.streaming.first_readings import current_monthly_pct
    from freedocks.streaming.ingest import read_ingested

    landing = os.path.join(scratch, "landing")
    line_table(spark, {"d/2019/2019_01_STATIONS.csv": A}).write.parquet(os.path.join(landing, "one"))
    out = os.path.join(scratch, "docks")
    cli.first_reading_stream(spark, landing, out)
    assert [tuple(r)[:4] for r in current_monthly_pct(spark, out).collect()] == [("2019_01", 5, 48, 37)]
    line_table(spark, {"d/2020/2020_01_STATIONS.csv": C}).write.parquet(os.path.join(landing, "two"))
    for path in glob.glob(os.path.join(landing, "two", "part-*")):  # copied with its old timestamp
        os.utime(path, (os.path.getmtime(path) - 10 * 86400,) * 2)
    cli.first_reading_stream(spark, landing, out)
    assert {r.period for r in current_monthly_pct(spark, out).collect()} == {"2019_01", "2020_01"}
    ingest = os.path.join(scratch, "ingest")
    cli.status_ingest(spark, landing, ingest)
    assert read_ingested(spark, os.path.join(ingest, "table")).count() == len(A) - 1 + len(C) - 1


def test_pooled_month_report_is_one_line(spark, scratch):
    src = os.path.join(scratch, "in")
    path = write_file(src, "2019/2019_01_STATIONS.csv", A)
    out = os.path.join(scratch, "pooled")
    cli.month_dock_report(spark, path, out, "fail", pooled=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1 and open(parts[0]).read() == "mes\t43.53 %\n"


def test_land_lines_then_month_job(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "drop_000/2019/2019_01_STATIONS.csv", A)
    write_file(src, "drop_000/2019/2019_INFO.csv", ["station_id,name", "1,x"])
    table = os.path.join(scratch, "lines.parquet")
    cli.land_lines(spark, src, table, "fail")
    out = os.path.join(scratch, "month")
    cli.month_dock_report(spark, table, out, "fail")
    assert open(glob.glob(os.path.join(out, "period=2019_01", "part-*"))[0]).read() == "mes\t43.53 %\n"


def test_usage_series_writes_the_filled_results_table(spark, scratch):
    lines = os.path.join(scratch, "lines.parquet")
    nearly_all_missing = ["station_id,bikes,c2,c3,docks", "1,1,0,0,1"] + ["1,NA,0,0,1"] * 5
    line_table(
        spark,
        {"d/2023/2023_08_STATIONS.csv": A, "d/2023/2023_09_STATIONS.csv": nearly_all_missing, "d/2023/2023_10_STATIONS.csv": C},
    ).write.parquet(lines)
    out = os.path.join(scratch, "results")
    cli.usage_series(spark, lines, out, "drop")
    got = {r.ano_mes: r.porcentaje for r in spark.read.parquet(out).collect()}
    assert round(got["2023_08"], 2) == 43.53 and got["2023_09"] == got["2023_08"] and got["2023_10"] == 70.0


def test_csv_files_and_line_tables_give_the_same_reports(spark, scratch):
    missing = [A[0], "1,NA,0,0,NA", "2,NA,0,0,4"]
    files = {"2019/2019_01_STATIONS.csv": A, "2019/2019_02_STATIONS.csv": missing, "2020/2020_01_STATIONS.csv": B}
    for name, lines in files.items():
        write_file(os.path.join(scratch, "csv"), name, lines)
    line_table(spark, files).write.parquet(os.path.join(scratch, "lines.parquet"))
    reports, series = [], []
    for source in ("csv", "lines.parquet"):
        out = os.path.join(scratch, f"{source}-out")
        cli.month_dock_report(spark, os.path.join(scratch, source), f"{out}/month", "drop")
        reports.append({p.split("period=")[1][:7]: open(p).read() for p in glob.glob(f"{out}/month/period=*/part-*")})
        cli.usage_series(spark, os.path.join(scratch, source), f"{out}/series", "drop")
        series.append(sorted(spark.read.parquet(f"{out}/series").collect()))
    assert reports[0] == reports[1] and set(reports[0]) == {"2019_01", "2019_02", "2020_01"}
    assert series[0] == series[1]


def test_a_seed_is_loaded_only_into_a_new_sheet(spark, scratch):
    from freedocks.sinks.sheet import read_sheet

    seed, sheet = os.path.join(scratch, "seed.csv"), os.path.join(scratch, "sheet")
    with open(seed, "w") as fh:
        fh.write("Año_Mes,Porcentaje\n2018_01,10.0\n")
    for name, lines in {"2019_01": A, "2020_01": C}.items():
        path = os.path.join(scratch, f"{name}.parquet")
        line_table(spark, {f"d/{name}_STATIONS.csv": lines}).write.parquet(path)
        cli.usage_sheet_upsert(spark, path, sheet, "fail", seed=seed)
    assert {r.ano_mes for r in read_sheet(spark, sheet).collect()} == {"2018_01", "2019_01", "2020_01"}


def test_a_month_whose_file_holds_only_a_header_gets_a_report(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "2019/2019_01_STATIONS.csv", A)
    write_file(src, "2019/2019_03_STATIONS.csv", A[:1])
    out = os.path.join(scratch, "month")
    cli.month_dock_report(spark, src, out, "fail")
    reports = {p: open(glob.glob(os.path.join(out, f"period={p}", "part-*"))[0]).read() for p in ("2019_01", "2019_03")}
    assert reports["2019_01"].endswith(" %\n") and reports["2019_03"] == "mes\tNaN %\n"


def test_deliveries_are_merged_by_name(spark, scratch):
    from freedocks.plans.redelivery import merged_readings

    for name in ("d_000000", "d_000000_r1"):
        lines = os.path.join(scratch, f"{name}.parquet")
        line_table(spark, {f"{name}/2019/2019_01_STATIONS.csv": A}).write.parquet(lines)
        assert cli.main(["merge_deliveries", lines, os.path.join(scratch, "readings")]) == 0
    found = merged_readings(spark, os.path.join(scratch, "readings"))
    assert {r["file_name"].split("/")[0] for r in found.collect()} == {"d_000000_r1"}
