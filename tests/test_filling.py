"""Filled counts and distances to free docks against a plain-Python reading of the same lines."""

import csv
import math
from collections import Counter, defaultdict

import pytest

from freedocks import queries as q
from freedocks.plans import filling, refuge
from freedocks.sources.lines import status_fields

from .conftest import line_table
from .test_deliveries import lines_of, strict
from .test_movements import HEADER, by_time, data_lines, is_time


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


def filled_by_hand(path):
    """The readings with both counts, and per month the lines filled and left out."""
    lines, sizes = list(data_lines(path, "dock_status_lines")), defaultdict(Counter)
    for f, _, s in lines:
        if all(strict(s[i]) is not None for i in (0, 1, 4)) and int(s[1]) + int(s[4]) > 0:
            sizes[f.split("/")[-1][:4], s[0]][int(s[1]) + int(s[4])] += 1
    rows, months = [], defaultdict(lambda: [0, 0])
    for f, n, s in lines:
        month, counts = f.split("/")[-1][:7], [strict(s[1]), strict(s[4])]
        months[month] = months[month] if strict(s[0]) is not None else months.get(month, [0, 0])
        gaps = [i for i in (0, 1) if counts[i] is None]
        if strict(s[0]) is None or len(gaps) == 2 or gaps and s[(1, 4)[gaps[0]]] not in (None, "", "NA"):
            continue
        if gaps:
            usual = sizes.get((month[:4], s[0]))
            if s[7] != "CLOSED" and not usual:
                months[month][1] += 1
                continue
            months[month][0] += 1
            size = max(usual, key=lambda k: (usual[k], k)) if usual else 0
            counts[gaps[0]] = 0 if s[7] == "CLOSED" else max(size - counts[1 - gaps[0]], 0)
        rows.append((f, n, month, s[0], *counts, ("bikes", "docks")[gaps[0]] if gaps else None))
    return rows, months


def test_missing_count_fill(spark, path, scratch):
    rows, months = filled_by_hand(path)
    found = q.missing_count_fill(spark, path)
    assert found.columns == ["file_name", "line_no", "period", "station_id", "bikes", "docks", "filled"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, rows))
    filling.renew_filled(status_fields(q.status_lines(spark, path), with_line=True), scratch)
    report = {r["period"]: [r["filled"], r["left_out"]] for r in filling.fill_report(spark, scratch).collect()}
    assert {m: n for m, n in report.items() if any(n)} == {m: n for m, n in months.items() if any(n)}


def test_counts_are_filled_from_the_usual_size(spark, scratch):
    lines = ["1,4,,,6,,,", "1,2,,,8,,,", "1,9,,,9,,,", "1,3,,,NA,,,", "1,,,,12,,,", "1,3,,,NA,,,CLOSED", "2,3,,,NA,,,", "2,3,,,NA,,,CLOSED", "1,na,,,3,,,", "NA,3,,,,,,"]
    filling.renew_filled(status_fields(line_table(spark, {"drop_000/2023/2023_09_STATIONS.csv": [HEADER, *lines]}), with_line=True), scratch)
    found = {r["line_no"]: (r["bikes"], r["docks"], r["filled"]) for r in filling.filled_readings(spark, scratch).collect() if r["filled"]}
    assert found == {5: (3, 7, "docks"), 6: (0, 12, "bikes"), 7: (3, 0, "docks"), 9: (3, 0, "docks")}
    assert [tuple(r) for r in filling.fill_report(spark, scratch).collect()] == [("2023_09", 4, 1)]


def info_fields(line):
    """Fields of an info line, in which double quotes may enclose commas."""
    return next(csv.reader([line]))


def test_nearest_free_docks(spark, path):
    places = {}
    for r in lines_of(path, "station_info_lines"):
        if r["line_no"] != 1 and r["line"]:
            s = info_fields(r["line"])
            places.setdefault((int(r["file_name"].split("/")[-1][:4]), s[0]), (math.radians(float(s[3])), math.radians(float(s[4]))))

    def metres(a, b):
        between = math.sin(a[0]) * math.sin(b[0]) + math.cos(a[0]) * math.cos(b[0]) * math.cos(a[1] - b[1])
        return 6_371_000 * math.acos(min(between, 1))

    rows = (((int(f.split("/")[-1][:4]), s[0]), s) for f, _, s in data_lines(path, "dock_status_lines"))
    series = by_time((k, int(s[5]), (int(s[1]), int(s[4]))) for k, s in rows if k in places and all(strict(s[i]) is not None for i in (0, 1, 4)) and is_time(s[5]))
    want = {}
    for year in {y for y, _ in series}:
        events = sorted((time, station, counts) for (y, station), readings in series.items() if y == year for time, counts in readings)
        latest, at = {}, 0
        for time, station, (bikes, docks) in events:
            while at < len(events) and events[at][0] <= time:
                latest[events[at][1]] = events[at][2][1]
                at += 1
            if docks == 0 < bikes:
                near = [metres(places[year, station], places[year, s]) for s, free in latest.items() if free > 0 and s != station]
                want.setdefault((year, station), []).append(min(near, default=None))
    found = q.nearest_free_docks(spark, path)
    assert found.columns == ["year", "station_id", "full_readings", "stranded", "mean_metres", "max_metres"]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert found.keys() == want.keys() and found
    for key, distances in want.items():
        near = [d for d in distances if d is not None]
        assert found[key][:2] == (len(distances), len(distances) - len(near))
        assert found[key][2:] == (pytest.approx((sum(near) / len(near), max(near)), abs=0.5) if near else (None, None))


def test_refuge_is_the_nearest_station_free_at_that_time(spark):
    info = ["id,name,x,lat,lon", "1,a,,0,0", '2,"b, c",,0,1', "3,d,,0,3", "4,e,,NA,0"]
    # Station 2 has a free dock until it fills up days later, station 3 always, and 4 has no place.
    lines = ["1,5,,,0,1546300800,,", "4,1,,,9,1546300700,,", "2,1,,,1,1546300801,,", "1,5,,,0,1546300801,,", "3,0,,,9,1546300900,,", "2,2,,,0,1546900000,,", "1,5,,,0,1546900001,,", "1,0,,,0,1546900002,,"]
    status = line_table(spark, {"drop_000/2019/2019_01_STATIONS.csv": [HEADER, *lines]})
    found = refuge.nearest_free_docks(status_fields(status, with_line=True), line_table(spark, {"drop_000/2019/2019_INFO.csv": info}))
    degree = math.pi * 6_371_000 / 180
    assert {r["station_id"]: tuple(r)[2:] for r in found.collect()} == {"1": (3, 1, pytest.approx(2 * degree), pytest.approx(3 * degree)), "2": (1, 0, pytest.approx(2 * degree), pytest.approx(2 * degree))}


def test_refuges_take_each_status_line_apart_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    lines = line_table(spark, {"drop_000/2019/2019_01_STATIONS.csv": [HEADER, "1,5,,,0,1546300800,,", "2,1,,,1,1546300801,,", "1,5,,,0,1546300801,,"]})
    info = line_table(spark, {"drop_000/2019/2019_INFO.csv": ["id,name,x,lat,lon", "1,a,,0,0", "2,b,,0,1"]})
    found = refuge.nearest_free_docks(status_fields(lines.mapInArrow(counted, lines.schema), with_line=True), info).collect()
    assert [(r["station_id"], r["full_readings"], r["stranded"]) for r in found] == [("1", 2, 1)]
    assert seen.value == 4
