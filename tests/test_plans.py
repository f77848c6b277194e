"""Plan shape: built-in expressions only, pruned scans, pushed filters, partial aggregation."""

import re

from freedocks import queries as q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_no_python_in_any_batch_query(spark, data_root):
    path = f"{data_root}/sf0.001"
    # Every query with reference SQL; the two readbacks write their report when called, so they are left out.
    names = [n for n in dir(q) if isinstance(getattr(q, f"{n.upper()}_SQL", None), str) and not n.endswith("readback")]
    assert len(names) >= 24
    for name in names:
        text = formatted(getattr(q, name)(spark, path))
        assert not any(node in text for node in PYTHON_NODES), name


def test_flagship_scan_is_pruned_and_filtered(spark, data_root):
    text = formatted(q.monthly_dock_pct(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in text
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(line_no,1\)\)", text)
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(line,\)\)", text)


def test_first_reading_is_reduced_before_the_shuffle(spark, data_root):
    plan = plan_of(q.monthly_dock_pct(spark, f"{data_root}/sf0.001"))
    # The tree prints root first: the text after the last exchange is the map side of the first shuffle.
    map_side = plan[[m.start() for m in re.finditer("Exchange hashpartitioning", plan)][-1]:]
    assert "HashAggregate" in map_side and "partial_min_by" in map_side
    assert "Sort [" not in map_side
    # The only filter before the shuffle is the header and blank-line test; validity is part of the grouping key.
    filters = re.findall(r"Filter \((.*)", map_side)
    assert len(filters) == 1 and "substring_index" not in filters[0]


def test_usage_sheet_scan_reads_only_its_columns(spark, data_root):
    text = formatted(q.year_comparison(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<ano_mes:string,porcentaje:double>" in text


def test_info_files_are_left_out_at_the_scan(spark, data_root):
    text = formatted(q.yearly_dock_pct(spark, f"{data_root}/sf0.001"))
    assert "StringEndsWith(file_name,_STATIONS.csv)" in text
