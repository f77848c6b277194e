"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import math

import duckdb
import pytest

from freedocks import queries as q

TABLES = ("dock_status_lines", "station_info_lines", "usage_sheet")
WITH_SQL = sorted(
    name for name in dir(q) if callable(getattr(q, name)) and isinstance(getattr(q, f"{name.upper()}_SQL", None), str)
)


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


def test_every_listed_query_has_sql():
    assert len(WITH_SQL) >= 25


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    df = getattr(q, name)(spark, path)
    got = sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)
    res = con.execute(getattr(q, f"{name.upper()}_SQL"))
    want = sorted((tuple(normalise(v) for v in r) for r in res.fetchall()), key=repr)
    assert df.columns == [d[0] for d in res.description]
    assert got == want
