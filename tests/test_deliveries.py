"""Delivery, capacity and hourly queries against a plain-Python reading of the same lines."""

import re
from collections import defaultdict
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from freedocks import queries as q


def strict(text):
    ok = text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if ok else None


def lines_of(path, *names):
    rows = [r for n in names for r in pq.read_table(f"{path}/{n}.parquet").to_pylist()]
    return sorted(rows, key=lambda r: (r["file_name"], r["line_no"]))


def readings(rows):
    """File, fields and whether the line is a reading with three integers."""
    for r in rows:
        fields = r["line"].split(",") + [None] * 6
        data = r["line_no"] != 1 and r["line"] != ""
        yield r["file_name"], fields, data and all(strict(fields[i]) is not None for i in (0, 1, 4))


def pct(bikes, docks):
    return docks / (bikes + docks) * 100 if bikes + docks else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


def same(df, want):
    got = {tuple(r)[: len(next(iter(want)))]: tuple(r)[len(next(iter(want))) :] for r in df.collect()}
    assert df.count() == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, nan_ok=True), key


def test_monthly_dock_pct_by_delivery(spark, path):
    picked = defaultdict(dict)
    for name, fields, ok in readings(lines_of(path, "dock_status_lines", "redelivered_status_lines")):
        stations = picked[name.split("/")[0], name.split("/")[-1][:7]]
        if ok:
            stations.setdefault(fields[0], (int(fields[1]), int(fields[4])))
    want, last = {}, {}
    for (delivery, period), stations in sorted(picked.items()):
        bikes, docks = (sum(s[i] for s in stations.values()) for i in (0, 1))
        share = pct(bikes, docks)
        change = share - last[period] if share is not None and period in last else None
        want[delivery, period] = (len(stations), bikes, docks, share, change)
        if share is not None:
            last[period] = share
    same(q.monthly_dock_pct_by_delivery(spark, path), want)


def test_station_capacity_check(spark, path):
    stated, reported = {}, defaultdict(list)
    for r in lines_of(path, "station_info_lines"):
        if r["line_no"] == 1 or not r["line"]:
            continue
        fields, quoted = [""], False
        for c in r["line"]:
            if c == '"':
                quoted = not quoted
            elif c == "," and not quoted:
                fields.append("")
            else:
                fields[-1] += c
        key = int(r["file_name"].split("/")[-1][:4]), fields[0]
        if fields[0] not in ("", "NA") and stated.get(key) is None:
            stated[key] = strict(fields[8]) if len(fields) > 8 else None
    for name, fields, ok in readings(lines_of(path, "dock_status_lines")):
        if ok:
            reported[int(name.split("/")[-1][:4]), fields[0]].append(int(fields[1]) + int(fields[4]))
    want = {}
    for key in stated.keys() | reported.keys():
        capacity, sums = stated.get(key), reported.get(key, [])
        known = capacity is not None and bool(sums)
        want[key] = (capacity, len(sums), max(sums, default=None), sum(known and s > capacity for s in sums), max(sums) > capacity if known else None)
    same(q.station_capacity_check(spark, path), want)


def test_hourly_dock_profile(spark, path):
    seen, groups = set(), defaultdict(lambda: defaultdict(list))
    for name, fields, ok in readings(lines_of(path, "dock_status_lines")):
        key = name.split("/")[-1][:4], fields[0], fields[5]
        if ok and re.fullmatch("[0-9]{10}", fields[5] or "") and key not in seen:
            seen.add(key)
            at = datetime.fromtimestamp(int(fields[5]), UTC).astimezone(ZoneInfo("Europe/Madrid"))
            groups[int(key[0]), at.weekday() >= 5, at.hour][fields[0]].append((int(fields[1]), int(fields[4])))
    want = {}
    for key, stations in groups.items():
        bikes, docks = (sum(sum(r[i] for r in rs) / len(rs) for rs in stations.values()) for i in (0, 1))
        want[key] = (len(stations), pct(bikes, docks))
    same(q.hourly_dock_profile(spark, path), want)
