"""Jobs over successive readings and re-delivered files against a plain-Python reading of the same lines."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from freedocks import queries as q
from freedocks.operators.succession import in_sequence
from freedocks.plans import movements, quantiles, redelivery
from freedocks.sources.lines import status_fields

from .conftest import line_table
from .test_deliveries import lines_of, pct, strict

HEADER = "station_id,bikes,a,b,docks,time,c,status"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


def data_lines(path, *names):
    for r in lines_of(path, *names):
        if r["line_no"] != 1 and r["line"]:
            yield r["file_name"], r["line_no"], r["line"].split(",") + [None] * 8


def is_time(text):
    return bool(re.fullmatch("[0-9]{10}", text or ""))


def by_time(rows):
    """{group: [(time, value), ...]} in the order of time; of equal times, the first counts."""
    groups = defaultdict(dict)
    for group, time, value in rows:
        groups[group].setdefault(time, value)
    return {group: sorted(times.items()) for group, times in groups.items()}


def test_monthly_bike_movements(spark, path):
    rows = ((f.split("/")[-1][:7], s[0], s) for f, _, s in data_lines(path, "dock_status_lines"))
    series = by_time(((m, i), int(s[5]), int(s[1])) for m, i, s in rows if i not in ("", "NA") and strict(s[1]) is not None and is_time(s[5]) and s[7] != "CLOSED")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (month, _), readings in series.items():
        changes = [b - a for (_, a), (_, b) in zip(readings, readings[1:])]
        for i, n in enumerate((1, len(changes), -sum(min(c, 0) for c in changes), sum(max(c, 0) for c in changes))):
            want[month][i] += n
    found = q.monthly_bike_movements(spark, path)
    assert found.columns == ["period", "stations", "pairs", "taken", "returned"]
    assert {r[0]: list(r[1:]) for r in found.collect()} == want


def spells_of(series):
    for (year, station), readings in series.items():
        for i, (time, state) in enumerate(readings):
            if state and (i == 0 or readings[i - 1][1] != state):
                end = next((k for k in range(i, len(readings)) if readings[k][1] != state), len(readings))
                yield year, station, time, state, end - i, readings[end][0] if end < len(readings) else None


def test_station_empty_full_spells(spark, path):
    def rows():
        for f, _, s in data_lines(path, "dock_status_lines"):
            if all(strict(s[i]) is not None for i in (0, 1, 4)) and is_time(s[5]):
                bikes, docks = int(s[1]), int(s[4])
                yield (int(f.split("/")[-1][:4]), s[0]), int(s[5]), "empty" if bikes == 0 < docks else "full" if docks == 0 < bikes else None

    found = q.station_empty_full_spells(spark, path)
    assert found.columns == ["year", "station_id", "started", "state", "readings", "ended"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, spells_of(by_time(rows()))))


def test_spells_cross_days_and_months_but_not_years(spark):
    day = 86_400
    files = {
        "drop_000/2019/2019_01_STATIONS.csv": [HEADER, *(f"1,0,,,5,{1_546_300_800 + k * day // 2},," for k in range(9)), "1,4,,,0,1547000000,,"],
        "drop_000/2019/2019_02_STATIONS.csv": [HEADER, "1,4,,,0,1549000000,,", "1,0,,,0,1549000001,,"],
        "drop_000/2020/2020_01_STATIONS.csv": [HEADER, "1,4,,,0,1577900000,,"],
    }
    found = movements.empty_full_spells(status_fields(line_table(spark, files), with_line=True)).collect()
    assert sorted(map(tuple, found)) == [
        (2019, "1", 1_546_300_800, "empty", 9, 1547000000),
        (2019, "1", 1547000000, "full", 2, 1549000001),
        (2020, "1", 1577900000, "full", 1, None),
    ]


def test_sequence_does_not_depend_on_the_span(spark):
    rows = spark.createDataFrame([("a", t * t, t) for t in range(40)] + [("b", 5, 1)], "g string, time long, v int")
    whole, cut = (sorted(map(str, in_sequence(rows, ["g"], ["v"], span).collect())) for span in (10**6, 7))
    assert whole == cut


def test_network_by_hour(spark, path):
    known = {r["line"].split(",")[0] for r in lines_of(path, "station_info_lines") if r["line_no"] != 1 and r["line"]}
    def rows():
        for f, _, s in data_lines(path, "dock_status_lines"):
            year = int(f.split("/")[-1][:4])
            if s[0] in known and strict(s[1]) is not None and strict(s[4]) is not None and is_time(s[5]) and datetime.fromtimestamp(int(s[5]), UTC).year == year:
                yield (year, s[0]), int(s[5]), (int(s[1]), int(s[4]))

    years = defaultdict(list)
    for (year, station), readings in by_time(rows()).items():
        years[year] += [(time, station, counts) for time, counts in readings]
    want = {}
    for year, readings in years.items():
        readings.sort()
        latest, at = {}, 0
        for hour in range(-(-readings[0][0] // 3600) * 3600, readings[-1][0] + 1, 3600):
            while at < len(readings) and readings[at][0] <= hour:
                latest[readings[at][1]] = readings[at][2]
                at += 1
            bikes, docks = (sum(c[i] for c in latest.values()) for i in (0, 1))
            want[year, hour] = (len(latest), bikes, docks, pct(bikes, docks))
    found = q.network_by_hour(spark, path)
    assert found.columns == ["year", "hour_start", "stations", "bikes", "docks", "pct"]
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == want


def test_dock_share_quantiles(spark, path):
    shares = defaultdict(list)
    for f, _, s in data_lines(path, "dock_status_lines"):
        plain = all(re.fullmatch("[0-9]+", s[i] or "") and int(s[i]) < 2**31 for i in (1, 4))
        if s[0] not in ("", "NA") and plain and int(s[1]) + int(s[4]):
            for span in (7, 4):
                shares[f.split("/")[-1][:span], s[0]].append(int(s[4]) / (int(s[1]) + int(s[4])) * 100)
    found = {(r["span"], r["station_id"]): r for r in q.dock_share_quantiles(spark, path).collect()}
    assert found.keys() == shares.keys()
    for key, values in shares.items():
        row = found[key]
        assert row["readings"] == len(values) and row["p10"] <= row["p50"] <= row["p90"]
        for point, share in ((row["p10"], 0.1), (row["p50"], 0.5), (row["p90"], 0.9)):
            assert sum(v < point for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= point for v in values) >= (share - 0.01) * len(values)


def test_a_renewed_month_changes_its_own_summaries_only(spark, scratch):
    def fields(*counts):
        return status_fields(line_table(spark, {f"drop_000/2019/2019_{m:02}_STATIONS.csv": [HEADER, f"1,{b},,,{d},,,"] for m, b, d in counts}))

    quantiles.renew_summaries(fields((1, 1, 1), (2, 1, 3)), scratch)
    quantiles.renew_summaries(fields((2, 3, 1)), scratch)
    found = {r["span"]: (r["readings"], r["p50"]) for r in quantiles.share_quantiles(quantiles.kept_summaries(spark, scratch)).collect()}
    assert found["2019_01"] == (1, 50.0) and found["2019_02"] == (1, 25.0) and found["2019"][0] == 2


def merged_by_hand(path):
    files = defaultdict(list)
    for f, n, s in data_lines(path, "dock_status_lines", "redelivered_status_lines"):
        files[f].append((f, n, f.split("/")[-1][:7], s[0] or None, strict(s[1]), strict(s[4])))
    latest = {}
    for f in sorted(files):
        latest[f[:8], f.split("/")[-1][:7]] = f
    return sorted((row for f in latest.values() for row in files[f]), key=str)


def test_redelivery_merge(spark, path):
    found = q.redelivery_merge(spark, path)
    assert found.columns == ["file_name", "line_no", "period", "station_id", "bikes", "docks"]
    assert sorted(map(tuple, found.collect()), key=str) == merged_by_hand(path)


def test_merging_again_or_in_another_order_changes_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first, again = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("dock_status_lines", "redelivered_status_lines"))
    want = merged_by_hand(tables)
    for lines in (again, first, again):
        redelivery.merge_deliveries(lines, scratch)
    assert sorted(map(tuple, redelivery.merged_readings(spark, scratch).collect()), key=str) == want


def test_files_without_data_replace_nothing(spark, scratch):
    name = "2019/2019_01_STATIONS.csv"
    old = line_table(spark, {f"drop_000/{name}": [HEADER, "1,2,,,3"], "drop_000/2019/2019_02_STATIONS.csv": [HEADER, "1,2,,,3"]})
    new = line_table(spark, {f"drop_000_r1/{name}": [HEADER], f"drop_000_r2/{name}": [HEADER, "1,9,,,9", ""], f"drop_000_r3/{name}": [HEADER, ""]})
    redelivery.merge_deliveries(old, scratch)
    redelivery.merge_deliveries(new.where("file_name like '%r1%'"), scratch)
    assert redelivery.merged_readings(spark, scratch).count() == 2
    redelivery.merge_deliveries(new, scratch)
    found = sorted((r["file_name"].split("/")[0], r["period"], r["bikes"]) for r in redelivery.merged_readings(spark, scratch).collect())
    assert found == [("drop_000", "2019_02", 2), ("drop_000_r2", "2019_01", 9)]
    assert {r["file_name"].split("/")[0] for r in redelivery.files_without_data(new).collect()} == {"drop_000_r1", "drop_000_r3"}


def test_tables_without_data_lines(spark, scratch):
    none = line_table(spark, {"drop_000/2019/2019_01_STATIONS.csv": [HEADER]})
    fields = status_fields(none, with_line=True)
    assert movements.monthly_bike_movements(fields).count() == movements.empty_full_spells(fields).count() == 0
    assert movements.network_by_hour(fields, none).count() == 0
    redelivery.merge_deliveries(none, scratch)
    assert redelivery.merged_readings(spark, scratch).count() == 0
