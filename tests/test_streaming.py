"""Streaming jobs: arrival order, restarts and re-deliveries leave the final tables exact."""

import os

from freedocks.plans import availability
from freedocks.sources.lines import status_fields
from freedocks.streaming.first_readings import current_first_readings, current_monthly_pct, start_first_reading_stream
from freedocks.streaming.ingest import read_ingested, read_quarantine, start_status_ingest
from tests.conftest import line_table
from tests.test_jobs import A, B, C, HEADER

# Made-up status files for the tests; some lines are malformed on purpose.
FILES = {
    "drop_000/2019/2019_01_STATIONS.csv": A,
    "drop_001/2019/2019_01_STATIONS.csv": [HEADER, "1,0,0,0,9", "99,1,0,0,1"],
    "drop_000/2019/2019_02_STATIONS.csv": B,
    "drop_000/2020/2020_01_STATIONS.csv": C,
    "drop_000/2020/2020_02_STATIONS.csv": [HEADER, "1,5.0,0,0,1", "2,1,0,0,1"],
}


def land(spark, landing, name, files):
    line_table(spark, files).repartition(2).write.parquet(os.path.join(landing, name))


def run(spark, landing, output, checkpoint):
    start_first_reading_stream(spark, landing, output, checkpoint, max_files_per_trigger=1).awaitTermination()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_readings_survive_order_restarts_and_redelivery(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    later = {k: v for k, v in FILES.items() if "drop_001" in k or "2020" in k}
    earlier = {k: v for k, v in FILES.items() if k not in later}
    land(spark, landing, "first", later)
    run(spark, landing, output, checkpoint)
    # The later delivery folder wins for now: its file is the only one seen for 2019_01.
    assert dict((r.station_id, r.file_name) for r in current_first_readings(spark, output).where("period = '2019_01'").collect())["1"].startswith("drop_001")
    land(spark, landing, "second", earlier)
    run(spark, landing, output, checkpoint)
    land(spark, landing, "again", {k: v for k, v in FILES.items() if "2019_02" in k})
    run(spark, landing, output, checkpoint)

    batch = status_fields(line_table(spark, FILES))
    expected_first = availability.first_valid_readings(batch, on_error="drop").select(
        "period", "station_id", "file_name", "line_no", "bikes", "docks"
    )
    assert rows(current_first_readings(spark, output)) == rows(expected_first)
    expected_monthly = availability.monthly_dock_pct(batch, on_error="drop")
    assert rows(current_monthly_pct(spark, output).select(*expected_monthly.columns)) == rows(expected_monthly)


def test_ingest_lands_every_line_once_across_restarts(spark, scratch):
    landing, table, quarantine, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "quarantine", "ckpt"))
    first = {k: v for k, v in FILES.items() if "2019" in k}
    second = {k: v for k, v in FILES.items() if k not in first}
    land(spark, landing, "first", first)
    for q in start_status_ingest(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    land(spark, landing, "second", second)
    for q in start_status_ingest(spark, landing, table, quarantine, ckpt):
        q.awaitTermination()
    for q in start_status_ingest(spark, landing, table, quarantine, ckpt):
        q.awaitTermination()

    data_lines = sum(len([ln for ln in v[1:] if ln != ""]) for v in FILES.values())
    landed = read_ingested(spark, table)
    assert landed.count() == data_lines
    assert landed.select("file_name", "line_no").distinct().count() == data_lines
    assert {r.period for r in landed.select("period").distinct().collect()} == {"2019_01", "2019_02", "2020_01", "2020_02"}
    bad = rows(read_quarantine(spark, quarantine).select("file_name", "line_no", "line"))
    assert bad == [("drop_000/2020/2020_02_STATIONS.csv", 2, "1,5.0,0,0,1")]
    problems = {(r.file_name, r.line_no): r.problem for r in landed.collect()}
    assert problems[("drop_000/2019/2019_02_STATIONS.csv", 2)] == "missing"
    assert problems[("drop_000/2019/2019_01_STATIONS.csv", 2)] is None


def test_files_landing_one_by_one_in_reverse_order(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, name in enumerate(sorted(FILES, reverse=True)):
        line_table(spark, {name: FILES[name]}).coalesce(1).write.parquet(os.path.join(landing, f"{i:02d}"))
    run(spark, landing, output, checkpoint)
    batch = status_fields(line_table(spark, FILES))
    expected = availability.monthly_dock_pct(batch, on_error="drop")
    assert rows(current_monthly_pct(spark, output).select(*expected.columns)) == rows(expected)


def test_compacted_outputs_read_the_same(spark, scratch):
    from freedocks.streaming.first_readings import compact_outputs, current_first_readings

    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    names = sorted(FILES)
    for i, name in enumerate(names[:3]):
        line_table(spark, {name: FILES[name]}).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    run(spark, landing, output, checkpoint)
    before = rows(current_first_readings(spark, output))
    covered = compact_outputs(spark, output)
    assert covered["stations"] is not None and covered["stations"] >= 1
    assert rows(current_first_readings(spark, output)) == before
    for i, name in enumerate(names[3:]):
        line_table(spark, {name: FILES[name]}).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
    run(spark, landing, output, checkpoint)
    compact_outputs(spark, output)
    line_table(spark, {names[0]: FILES[names[0]]}).coalesce(1).write.parquet(os.path.join(landing, "again"))
    run(spark, landing, output, checkpoint)
    batch = status_fields(line_table(spark, FILES))
    expected_first = availability.first_valid_readings(batch, on_error="drop").select(
        "period", "station_id", "file_name", "line_no", "bikes", "docks"
    )
    assert rows(current_first_readings(spark, output)) == rows(expected_first)
    expected_monthly = availability.monthly_dock_pct(batch, on_error="drop")
    assert rows(current_monthly_pct(spark, output).select(*expected_monthly.columns)) == rows(expected_monthly)
    assert os.path.isdir(os.path.join(output, "stations", "_snapshot"))
