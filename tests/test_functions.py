import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freedocks.functions import (
    dock_pct,
    format_pct,
    is_missing,
    line_field,
    month_name,
    parse_pct,
    period_month,
    period_of_file,
    period_year,
    split_fields,
    strict_int,
)


def one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5", 5),
        ("+7", 7),
        ("-1", -1),
        ("0112", 112),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        (" 5", None),
        ("5 ", None),
        ("5.0", None),
        ("na", None),
        ("NA", None),
        ("", None),
        ("ST-12", None),
        ("5\n", None),
        ("１", None),
        (None, None),
    ],
)
def test_strict_int(spark, text, expected):
    assert one(spark, strict_int("v"), text) == expected


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("1,2,3,4,", ["1", "2", "3", "4"]),
        ("1,,3,,,", ["1", "", "3"]),
        ("", [""]),
        (",,,", []),
        ("abc", ["abc"]),
        ('1,1,"a,b",0,3', ["1", "1", '"a', 'b"', "0", "3"]),
    ],
)
def test_split_fields_drops_trailing_empties(spark, line, expected):
    assert one(spark, split_fields("v"), line) == expected


@pytest.mark.parametrize(
    "bikes,docks,text",
    [
        (5, 15, "75.00 %"),
        (31, 1, "3.13 %"),
        (2, 1, "33.33 %"),
        (0, 0, "NaN %"),
        (63, 97, "60.62 %"),
        (19971, 29, "0.15 %"),
        (-1, 3, "150.00 %"),
        (3, -3, "NaN %"),
    ],
)
def test_dock_pct_and_text(spark, bikes, docks, text):
    df = spark.createDataFrame([(bikes, docks)], "b INT, d INT")
    row = df.select(dock_pct("b", "d").alias("p"), format_pct(dock_pct("b", "d")).alias("t")).first()
    assert row["t"] == text
    if bikes + docks == 0:
        assert row["p"] is None
    else:
        assert row["p"] == docks / (bikes + docks) * 100


def test_dock_pct_sums_in_64_bits(spark):
    df = spark.createDataFrame([(2147483647, 2147483647)], "b INT, d INT")
    assert df.select(dock_pct("b", "d")).first()[0] == 50.0


@settings(max_examples=60, deadline=None)
@given(st.integers(-1000, 100000), st.integers(-1000, 100000))
def test_dock_pct_matches_python(spark, bikes, docks):
    got = spark.createDataFrame([(bikes, docks)], "b INT, d INT").select(dock_pct("b", "d")).first()[0]
    if bikes + docks == 0:
        assert got is None
    else:
        assert got == docks / (bikes + docks) * 100


@pytest.mark.parametrize(
    "line,fields",
    [
        ("1,2,3,4,5,6", ["1", "2", "3", "4", "5"]),
        ("1,2,3,4", ["1", "2", "3", "4", None]),
        ("1,2,3,4,", ["1", "2", "3", "4", None]),
        (",,,,", [None, None, None, None, None]),
        ("", [None, None, None, None, None]),
        ("abc", ["abc", None, None, None, None]),
        ('359,21,"12,0",9,0,1546561860', ["359", "21", '"12', '0"', "9"]),
        ("ñ,é,ü,ß,ø,x", ["ñ", "é", "ü", "ß", "ø"]),
        (" 5,NA,na,,+7", [" 5", "NA", "na", None, "+7"]),
    ],
)
def test_line_field_matches_splitting(spark, line, fields):
    df = spark.createDataFrame([(line,)], "v STRING")
    got = list(df.select(*[line_field("v", i) for i in range(5)]).first())
    assert got == fields
    expected = [(p if p != "" else None) for p in (line.split(",") + [None] * 5)[:5]]
    assert got == expected


def test_missing_is_case_sensitive_and_untrimmed(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", "NA", "na", " NA", "0"]], "v STRING")
    assert [r[0] for r in df.select(is_missing("v")).collect()] == [True, True, True, False, False, False]


def test_period_from_file_name(spark):
    assert one(spark, period_of_file("v"), "drop_007/2023/2023_09_STATIONS.csv") == "2023_09"


def test_period_parts(spark):
    df = spark.createDataFrame([("2023_9",), ("2023_09",), ("2019_13",), ("2020_01_x",)], "p STRING")
    rows = df.select(period_year("p"), period_month("p")).collect()
    assert [tuple(r) for r in rows] == [(2023, 9), (2023, 9), (2019, 13), (2020, 1)]


def test_period_parts_fail_on_garbage(spark):
    df = spark.createDataFrame([("2023-09",)], "p STRING")
    with pytest.raises(Exception):
        df.select(period_month("p")).collect()
    assert df.select(period_month("p", strict=False)).first()[0] is None


def test_month_names(spark):
    df = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    names = [r[0] for r in df.select(month_name("m")).orderBy(F.col("m")).collect()]
    assert names[1] == "Enero" and names[9] == "Septiembre" and names[12] == "Diciembre"
    assert names[0] == "0" and names[13] == "13"


def test_parse_pct(spark):
    df = spark.createDataFrame([("43.53 %",), ("NaN %",), ("150.00 %",)], "t STRING")
    got = [r[0] for r in df.select(parse_pct("t")).collect()]
    assert got[0] == 43.53 and got[1] is None and got[2] == 150.0
    assert not any(isinstance(x, float) and math.isnan(x) for x in got)


field_text = st.text(alphabet=st.sampled_from(list("0123456789,+- .\"NAnaé\t")), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=12))
def test_line_field_matches_python_split(spark, lines):
    df = spark.createDataFrame([(ln,) for ln in lines], "v STRING")
    got = [list(r) for r in df.select(*[line_field("v", i) for i in range(5)]).collect()]
    want = [[(p if p != "" else None) for p in (ln.split(",") + [""] * 5)[:5]] for ln in lines]
    assert got == want


def python_strict(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(field_text, st.integers(-(2**33), 2**33).map(str), st.none()), min_size=1, max_size=12))
def test_strict_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    assert [r[0] for r in df.select(strict_int("v")).collect()] == [python_strict(v) for v in values]
