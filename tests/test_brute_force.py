"""The jobs against a plain-Python reading of the same lines, including a heavily skewed station."""

import re

import pyarrow.parquet as pq
import pytest

from freedocks import queries as q
from freedocks.plans import availability
from freedocks.sources.lines import status_fields
from tests.conftest import line_table

STRICT = re.compile(r"[+-]?[0-9]+")


def java_split(line):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict(text):
    if text is None or not STRICT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def missing(text):
    return text is None or text == "" or text == "NA"


def pct(bikes, docks):
    return None if bikes + docks == 0 else docks / (bikes + docks) * 100


def month_job(rows, key_of):
    """rows: (file_name, line_no, line) in any order; key_of(file_name) -> group."""
    first = {}
    for file_name, line_no, line in sorted(rows):
        if line_no == 1 or line == "":
            continue
        parts = java_split(line)
        fields = [parts[i] if i < len(parts) else None for i in (0, 1, 4)]
        if any(missing(f) for f in fields) or any(strict(f) is None for f in fields):
            continue
        first.setdefault((key_of(file_name), fields[0]), (strict(fields[1]), strict(fields[2])))
    totals = {}
    for (group, _), (b, d) in first.items():
        n, tb, td = totals.get(group, (0, 0, 0))
        totals[group] = (n + 1, tb + b, td + d)
    return {g: (n, b, d, pct(b, d)) for g, (n, b, d) in totals.items()}


def station_job(rows):
    first = {}
    for file_name, line_no, line in sorted(rows):
        if line_no == 1 or line == "":
            continue
        parts = line.split(",")
        fields = [parts[i] if i < len(parts) and parts[i] != "" else None for i in (0, 1, 4)]
        b, d = strict(fields[1]), strict(fields[2])
        if b is None or d is None:
            continue
        first.setdefault(fields[0] or "", (b, d, pct(b, d)))
    return first


def period(file_name):
    return file_name.rsplit("/", 1)[-1][:7]


def rows_of(path):
    t = pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_month_job_on_the_tables(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    want = month_job(rows_of(f"{path}/dock_status_lines.parquet"), period)
    got = {r.period: (r.stations, r.bikes, r.docks, r.pct) for r in q.monthly_dock_pct(spark, path).collect()}
    assert got == want
    pooled = month_job(rows_of(f"{path}/dock_status_lines.parquet"), lambda f: "all")["all"]
    row = q.network_dock_pct_all(spark, path).first()
    assert (row.stations, row.bikes, row.docks, row.pct) == pooled


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_station_job_on_the_tables(spark, data_root, sf):
    path = f"{data_root}/{sf}"
    want = station_job(rows_of(f"{path}/dock_status_lines.parquet"))
    got = {r.station_id: (r.bikes, r.docks, r.pct) for r in q.station_dock_report(spark, path).collect()}
    assert got == want


def test_a_station_with_a_third_of_all_lines(spark):
    # Made-up readings: station 112 reports in a third of all lines, spread over many partitions and files.
    files = {}
    for f in range(6):
        lines = ["station_id,bikes,c2,c3,docks"]
        for i in range(3000):
            station = "112" if i % 3 == 0 else str(i % 97)
            lines.append(f"{station},{(i * 7 + f) % 31},0,0,{(i * 5 + f) % 23}")
        lines[5] = "112,NA,0,0,3"
        lines[9] = "112, 4,0,0,3"
        files[f"drop_00{f % 2}/2019/2019_0{1 + f // 2}_STATIONS.csv"] = lines
    table = line_table(spark, files).repartition(16)
    rows = [(n, i + 1, ln) for n, ls in files.items() for i, ln in enumerate(ls)]
    want = month_job(rows, period)
    got = availability.monthly_dock_pct(status_fields(table), on_error="drop").collect()
    assert {r.period: (r.stations, r.bikes, r.docks, r.pct) for r in got} == want
