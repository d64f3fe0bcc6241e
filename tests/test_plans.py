"""Physical plans: no Python evaluation anywhere, column pruning at the
scan, and facts aggregated before they meet dimensions or each other."""

from __future__ import annotations

import pytest

from patrolstar import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stops_by_ethnicity", "justified_rate_by_ethnicity",
                                  "success_rate_by_area", "monthly_activity_as_written",
                                  "kpi_rollup", "combined_activity", "rising_areas",
                                  "clean_stops", "assign_stop_ids", "parse_stop_payloads"])
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.stops_by_ethnicity(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<demographics_key:int>" in text


def test_monthly_counts_aggregate_before_join(spark, data_root):
    # The inflated monthly totals are computed from per-day counts: the two
    # facts are never joined row by row.
    df = jobs.monthly_activity_as_written(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2
    assert plan.count("Aggregate") >= 3
