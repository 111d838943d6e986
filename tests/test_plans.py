"""Plan shape: broadcast rules, no Python in the row path, pruned scans, parsing evaluated once."""

from visitlens.plans import insights, reports
from visitlens.plans.inputs import open_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_broadcasts_rules_and_has_no_python(spark, sf001):
    df = reports.run_category_audience(spark, sf001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_the_line_column(spark, sf001):
    t = open_tables(spark, sf001)
    df = reports.category_audience(t.clicks("line"), t.rules())
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_line_is_split_once_per_row(spark, sf001):
    t = open_tables(spark, sf001)
    df = reports.category_audience(t.clicks("line"), t.rules())
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("split(trim(line") == 1


def test_audience_and_total_share_one_scan(spark, sf001):
    df = reports.run_audience_with_total(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan


def test_retention_reads_the_log_once(spark, sf001):
    plan = insights.run_weekly_category_retention(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file_name#") == 1
