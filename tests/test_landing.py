"""Landing raw files as line tables: exact line numbers at any split size."""

import os

import pytest

from freedocks.sources.landing import land_status_lines
from tests.test_jobs import A, B, C

# Made-up status files for the tests, some lines malformed on purpose.


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


@pytest.mark.parametrize("max_bytes,broadcast", [("134217728", "10m"), ("4096", "10m"), ("4096", "-1")])
def test_line_numbers_are_exact(spark, scratch, max_bytes, broadcast):
    big = ["station_id,bikes,c2,c3,docks"] + [f"{i % 50},{i},0,0,{i % 7}" for i in range(20_000)]
    write(scratch, "drop_000/2019/2019_01_STATIONS.csv", "\n".join(A) + "\n")
    write(scratch, "drop_000/2019/2019_02_STATIONS.csv", "\n".join(B[:4] + [""] + B[4:]) + "\n")
    write(scratch, "drop_001/2020/2020_01_STATIONS.csv", "\r\n".join(C) + "\r\n")
    write(scratch, "drop_001/2020/2020_02_STATIONS.csv", "\n".join(big) + "\n")
    write(scratch, "drop_000/2019/2019_INFO.csv", "station_id,name\n1,x\n")
    wanted = {"spark.sql.files.maxPartitionBytes": max_bytes, "spark.sql.autoBroadcastJoinThreshold": broadcast}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        rows = land_status_lines(spark, scratch, suffix="_STATIONS.csv").collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    got = {}
    for r in rows:
        got.setdefault(r.file_name.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    expected = {
        "2019_01_STATIONS.csv": A,
        "2019_02_STATIONS.csv": B[:4] + [""] + B[4:],
        "2020_01_STATIONS.csv": C,
        "2020_02_STATIONS.csv": big,
    }
    assert set(got) == set(expected)
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}, name
