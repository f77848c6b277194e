"""The chart series, the year comparison, bad-month filling and the sheet merge."""

from freedocks.operators.trends import compare_years, fill_bad_months, split_period, usage_series
from freedocks.plans.usage import upsert_usage_sheet

F_SHEET = [
    ("2020_01", 55.5),
    ("2019_02", 61.0),
    ("2023_10", 64.0),
    ("2019_01", 60.0),
    ("2023_9", 66.5),
    ("2023_01", 65.0),
    ("2019_13", 1.0),
]


def sheet(spark, rows=F_SHEET):
    return spark.createDataFrame(rows, "period STRING, pct DOUBLE")


def test_fixture_f_usage_series_order_and_labels(spark):
    rows = usage_series(sheet(spark)).orderBy("pos").collect()
    assert [(r.year, r.month_name) for r in rows] == [
        (2019, "Enero"),
        (2020, "Enero"),
        (2023, "Enero"),
        (2019, "Febrero"),
        (2023, "Septiembre"),
        (2023, "Octubre"),
        (2019, "13"),
    ]
    assert [r.pos for r in rows] == [1, 2, 3, 4, 5, 6, 7]


def test_equal_month_and_year_share_a_position(spark):
    rows = usage_series(sheet(spark, [("2019_06", 1.0), ("2019_06", 2.0), ("2019_05", None)])).collect()
    assert sorted(r.pos for r in rows) == [1, 2, 2]


def test_fixture_f_year_comparison(spark):
    got = {r.month: r for r in compare_years(split_period(sheet(spark))).collect()}
    jan, feb = got[1], got[2]
    assert (jan.pct_2019, jan.pct_2020, jan.pct_2023, jan.change) == (60.0, 55.5, 65.0, 5.0)
    assert (feb.pct_2019, feb.pct_2020, feb.pct_2023, feb.change) == (61.0, None, None, None)
    assert got[13].month_name == "13" and got[9].pct_2023 == 66.5


def test_fixture_g_fill_bad_months(spark):
    monthly = spark.createDataFrame(
        [
            ("2020_12", 58.0, 0.0),
            ("2023_01", None, 1.0),
            ("2023_08", 66.5, 0.1),
            ("2023_09", 12.0, 0.9),
            ("2023_10", 64.0, 0.1),
        ],
        "period STRING, pct DOUBLE, missing_share DOUBLE",
    )
    got = {r.period: (r.filled_pct, r.filled) for r in fill_bad_months(monthly, max_missing=0.5).collect()}
    assert got == {
        "2020_12": (58.0, False),
        "2023_01": (None, False),
        "2023_08": (66.5, False),
        "2023_09": (66.5, True),
        "2023_10": (64.0, False),
    }


def test_listed_months_are_filled_within_their_year_only(spark):
    monthly = spark.createDataFrame(
        [("2019_12", 40.0), ("2020_01", 50.0), ("2020_02", 51.0), ("2020_03", 52.0)], "period STRING, pct DOUBLE"
    )
    got = {r.period: (r.filled_pct, r.filled) for r in fill_bad_months(monthly, bad_periods=["2020_01", "2020_03"]).collect()}
    assert got == {"2019_12": (40.0, False), "2020_01": (None, False), "2020_02": (51.0, False), "2020_03": (51.0, True)}


def test_sheet_merge_replaces_covered_months_and_is_idempotent(spark):
    computed = spark.createDataFrame([("2023_09", 70.0), ("2019_01", 61.5), ("2020_05", None)], "period STRING, pct DOUBLE")
    old = sheet(spark, F_SHEET + [("2019_01", 59.0), ("2019_02", 61.0)])
    merged = upsert_usage_sheet(computed, old)
    rows = sorted(tuple(r) for r in merged.collect())
    assert ("2023_09", 70.0, "status") in rows and ("2019_01", 61.5, "status") in rows
    assert not any(r[0] in ("2023_9", "2019_01") and r[2] == "sheet" for r in rows)
    assert rows.count(("2019_02", 61.0, "sheet")) == 2
    assert len(rows) == len(F_SHEET) + 2 - 3 + 2
    again = upsert_usage_sheet(computed, merged.selectExpr("ano_mes AS period", "porcentaje AS pct"))
    assert sorted(r[:2] for r in again.collect()) == sorted(r[:2] for r in rows)


def test_sheet_versions_replace_without_deleting(spark, scratch):
    import os

    from freedocks.sinks.sheet import read_sheet, write_sheet_version
    from freedocks.sources.results import as_sheet

    root = os.path.join(scratch, "sheet")
    first = as_sheet(sheet(spark))
    assert write_sheet_version(first, root) == 1
    computed = spark.createDataFrame([("2023_09", 70.0)], "period STRING, pct DOUBLE")
    current = read_sheet(spark, root).selectExpr("ano_mes AS period", "porcentaje AS pct")
    merged = upsert_usage_sheet(computed, current).drop("source")
    assert write_sheet_version(merged, root) == 2
    rows = sorted(tuple(r) for r in read_sheet(spark, root).collect())
    assert ("2023_09", 70.0) in rows and not any(r[0] == "2023_9" for r in rows)
    assert os.path.isdir(os.path.join(root, "version=1"))
    again = upsert_usage_sheet(computed, read_sheet(spark, root).selectExpr("ano_mes AS period", "porcentaje AS pct"))
    assert sorted(tuple(r) for r in again.drop("source").collect()) == rows
