"""Jobs over the live feed, and the change between years, against a plain-Python reading of the same lines."""

import os
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from freedocks import queries as q
from freedocks.operators.succession import with_known
from freedocks.plans import change_range, forecast, station_groups
from freedocks.sources.lines import status_fields
from freedocks.streaming.silences import ALERT_KEYS, SILENCE, alerts_path, compact_alerts, current_alerts, start_silence_stream

from .conftest import line_table
from .test_deliveries import lines_of
from .test_movements import HEADER, data_lines, is_time


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


def count(text):
    return int(text) if text and text.isascii() and text.isdigit() and int(text) < 2**31 else None


@pytest.fixture(scope="module")
def shares(path):
    """{station: {time: share}} of the live feed."""
    found = defaultdict(dict)
    for _, _, s in sorted(data_lines(path, "live_status_lines"), key=lambda r: r[:2]):
        bikes, docks = count(s[1]), count(s[4])
        if s[0] not in ("", "NA") and is_time(s[5]) and None not in (bikes, docks) and bikes + docks > 0:
            found[s[0]].setdefault(int(s[5]), docks / (bikes + docks) * 100)
    return found


def latest(times, until):
    return max((t for t in times if t <= until), default=None)


def test_known_is_the_latest_reading_old_enough(spark):
    random = np.random.default_rng(3)
    rows = {(s, int(t)): float(t % 7) for s in "ab" for t in random.choice(400_000, 60, replace=False)} | {("c", 0): 1.0, ("c", 100): 2.0, ("c", 900_000): 3.0}
    found = with_known(spark.createDataFrame([(*k, v) for k, v in rows.items()], "s string, time long, x double"), ["s"], ["x"], 100).collect()
    assert len(found) == len(rows)
    for r in found:
        want = latest([t for s, t in rows if s == r.s], r.time - 100)
        assert (r.known and tuple(r.known)) == (None if want is None else (want, rows[r.s, want]))


def test_forecast_beats_both_guesses(spark, path, shares):
    found = q.free_dock_forecast(spark, path)
    assert found.columns == ["station_id", "time", "actual", "forecast"]
    rows = {(r.station_id, r.time): (r.actual, r.forecast) for r in found.collect()}
    since = q.FORECAST_SINCE
    assert {k: v[0] for k, v in rows.items()} == {(s, t): pytest.approx(x) for s, times in shares.items() for t, x in times.items() if t >= since}
    assert all(0 <= f <= 100 for _, f in rows.values())
    learned = {s: [x for t, x in times.items() if t < since] for s, times in shares.items()}
    overall = np.mean([x for xs in learned.values() for x in xs])
    usual = {s: np.mean(xs) if xs else overall for s, xs in learned.items()}
    errors = defaultdict(list)
    for (s, t), (actual, made) in rows.items():
        before = latest(shares[s], t - 3600)
        for name, guess in (("made", made), ("usual", usual[s]), ("latest", usual[s] if before is None else shares[s][before])):
            errors[name].append(abs(guess - actual))
    assert np.mean(errors["made"]) <= 0.95 * min(np.mean(errors["usual"]), np.mean(errors["latest"]))


def test_forecasts_for_new_stations_and_empty_tables(spark):
    schema = "station_id string, time long, share double"
    old = spark.createDataFrame([("a", 1_712_000_000 + 1800 * i, 30.0 + i % 3) for i in range(200)], schema)
    new = spark.createDataFrame([("b", 1_713_800_000, 90.0), ("b", 1_713_803_600, 80.0)], schema)
    model = forecast.learned_model(old)
    assert [r.station_id for r in model.orderBy("station_id").collect()] == [None, "a"]
    made = forecast.forecasts(new, model, 1_713_000_000).orderBy("time").collect()
    assert made[0].usual == made[0].latest == pytest.approx(31, abs=0.1) and made[1].latest == 90
    nothing = forecast.learned_model(old.limit(0))
    assert [r.forecast for r in forecast.forecasts(new, nothing, 0).orderBy("time").collect()] == [50, 50]
    assert forecast.forecast_errors(forecast.forecasts(new.limit(0), model, 0)).first().n == 0


def profile_of(times):
    hours = defaultdict(list)
    for t, x in times.items():
        at = datetime.fromtimestamp(t, ZoneInfo("Europe/Madrid"))
        hours[at.hour + 24 * (at.weekday() >= 5)].append(x)
    return [np.mean(hours[i] if i in hours else list(times.values())) for i in range(48)]


def test_station_groups_are_tight_and_repeatable(spark, path, shares):
    found = q.station_profile_groups(spark, path)
    assert found.columns == ["station_id", "readings", "pct", "group_no"]
    rows = {r.station_id: r for r in found.collect()}
    assert {s: (r.readings, r.pct) for s, r in rows.items()} == {s: (len(x), pytest.approx(np.mean(list(x.values())))) for s, x in shares.items()}
    points, groups = np.array([profile_of(shares[s]) for s in rows]), np.array([r.group_no for r in rows.values()])
    means = np.array([points[groups == g].mean(0) for g in range(1, 5)])
    distances = np.sqrt(((points[:, None] - means) ** 2).sum(2))
    own = distances[np.arange(len(points)), groups - 1]
    assert (own <= distances.min(1) + 0.01).all()
    best = station_groups.first_centres(points, 4, starts=300)
    assert (own**2).sum() <= 1.1 * ((points[:, None] - best) ** 2).sum(2).min(1).sum()
    assert {r.station_id: r.group_no for r in q.station_profile_groups(spark, path).collect()} == {s: r.group_no for s, r in rows.items()}


def test_fewer_profiles_than_groups(spark):
    readings = spark.createDataFrame([(s, 1_712_000_000, x) for s, x in (("a", 10.0), ("b", 10.0), ("c", 70.0))], "station_id string, time long, share double")
    assert {r.station_id: r.group_no for r in station_groups.station_groups(readings).collect()} == {"a": 1, "b": 1, "c": 2}
    assert station_groups.station_groups(readings.limit(0)).count() == 0


def test_usage_change_range(spark, path):
    known = {r["line"].split(",")[0] for r in lines_of(path, "station_info_lines") if r["line_no"] != 1 and r["line"]}
    sums = defaultdict(lambda: np.zeros(3))
    for f, _, s in data_lines(path, "dock_status_lines"):
        if s[0] in known and None not in (count(s[1]), count(s[4])):
            year, month = map(int, f.split("/")[-1][:7].split("_"))
            sums[month, year, s[0]] += (int(s[1]), int(s[4]), 1)
    found = q.usage_change_range(spark, path)
    assert found.columns == ["month", "year_from", "year_to", "stations", "change", "low", "high"]
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    years, random = sorted({y for _, y, _ in sums}), np.random.default_rng(5)
    pairs = [(m, *p) for m in {m for m, _, _ in sums} for p in combinations(years, 2)]
    for month, a, b in pairs:
        both = sorted(s for m, y, s in sums if (m, y) == (month, a) and (month, b, s) in sums)
        if not both:
            assert (month, a, b) not in rows
            continue
        means = np.array([[sums[month, y, s][:2] / sums[month, y, s][2] for s in both] for y in (a, b)])

        def change(totals):
            pct = totals[..., 1] / totals.sum(-1) * 100
            return pct[1] - pct[0]

        stations, middle, low, high = rows.pop((month, a, b))
        assert (stations, middle) == (len(both), pytest.approx(change(means.sum(1))))
        drawn = change(means[:, random.integers(len(both), size=(4000, len(both)))].sum(2))
        assert np.quantile(drawn, 0.012) <= low <= np.quantile(drawn, 0.038)
        assert np.quantile(drawn, 0.962) <= high <= np.quantile(drawn, 0.988)
    assert not rows


def test_change_of_closed_and_single_stations(spark):
    files = {f"drop_000/{y}/{y}_01_STATIONS.csv": [HEADER, f"1,{b},,,5", "2,0,,,0", "3,+7,,,1", "x,1,,,1"] for y, b in ((2019, 5), (2020, 15))}
    files |= {f"drop_000/{y}/{y}_02_STATIONS.csv": [HEADER, "2,0,,,0"] for y in (2019, 2020)}
    info = line_table(spark, {"drop_000/2019/2019_INFO.csv": ["id", "1,a", "2,b", "3,c"]})
    found = change_range.usage_change_range(status_fields(line_table(spark, files)), info)
    assert sorted(map(tuple, found.collect())) == [(1, 2019, 2020, 2, -25.0, -25.0, -25.0), (2, 2019, 2020, 1, None, None, None)]


def silences_of(times):
    """{(station, silent_from): returned} for {station: set of times}."""
    now = max(map(max, times.values()))
    following = {(s, t): next((u for u in sorted(ts) if u > t), None) for s, ts in times.items() for t in ts}
    return {k: u for k, u in following.items() if (now if u is None else u) - k[1] > SILENCE}


def test_alerts_are_raised_corrected_and_withdrawn(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    start = 1_712_000_000
    arrivals = [
        {"a": [0, 7200, 30_000], "b": [0, 100], "c": [29_000]},
        {"b": [20_000], "c": [60_000]},
        # Late lines: one splits a silence of a, one cancels that of b, and one is a repeated report.
        {"a": [15_000, 30_000], "b": [7300, 14_500]},
        {},
    ]
    seen, logged = defaultdict(set), 0
    for i, arrival in enumerate(arrivals):
        lines = [f"{s},1,,,1,{start + t},," for s, times in arrival.items() for t in times] + ["NA,1,,,1,1712000000,,", "d,1,,,1,171200000,,"]
        line_table(spark, {f"live_000/2024_04_0{i + 1}_LIVE.csv": [HEADER, *lines]}).coalesce(1).write.parquet(os.path.join(landing, str(i)))
        start_silence_stream(spark, landing, output, checkpoint, state_partitions=2).awaitTermination()
        for s, times in arrival.items():
            seen[s].update(start + t for t in times)
        assert {tuple(r)[:2]: r.returned for r in current_alerts(spark, output).collect()} == silences_of(seen)
        if i == 1:
            compact_alerts(spark, output)
        log = spark.read.parquet(alerts_path(output))
        assert log.count() == log.select(*ALERT_KEYS, "batch_id").distinct().count()
        assert (log.count() > logged) == (i < 3)
        logged = log.count()
