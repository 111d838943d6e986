"""Every table query equals its DuckDB reference SQL on the sf0.01 and odd tables."""

import pytest
from oracle import differences, duckdb_rows

from visitlens.plans import basics, insights, log_quality, reports, rule_reports
from visitlens.plans.reference_sql import available, reference_sql

RUNS = {
    name: getattr(module, f"run_{name}")
    for module in (basics, insights, log_quality, reports, rule_reports)
    for name in available()
    if hasattr(module, f"run_{name}")
}


def test_every_reference_has_a_run():
    assert set(RUNS) == set(available())


@pytest.mark.parametrize("name", sorted(RUNS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    got = [tuple(r) for r in RUNS[name](spark, tables_dir).collect()]
    expected = duckdb_rows(tables_dir, reference_sql(name))
    assert differences(got, expected) == ""
