"""Plan shape: pruned scans, no Python evaluation, no cartesian products."""

import re

import pytest

from hearth import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    jobs.compute_affordability_metrics,
    jobs.affordability_view,
    jobs.top_affordable_zips_all_states,
    jobs.answer_zip_lookup_requests,
    jobs.answer_ranking_requests,
    jobs.state_affordability_summary,
]


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_wide_table_is_pruned_to_the_columns_used(spark, sf001):
    plan = _plan(jobs.metrics_join(spark, sf001))
    schemas = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "regionname" in s]
    assert schemas
    for s in schemas:
        assert len(s.split(",")) <= 6 and "m2024_12_31" in s and "m2024_11_30" not in s


def test_single_partition_exchanges_are_bounded(spark, sf001):
    # Only the per-bucket offsets of the rank (one row per bucket) are gathered in one
    # partition; the ZIP rows never are.
    plan = _plan(jobs.compute_affordability_metrics(spark, sf001))
    assert plan.count("SinglePartition") <= 1


def test_lookup_filter_reaches_below_the_joins(spark, sf001):
    df = jobs.lookup_zip(spark, sf001, "30001")
    plan = _plan(df)
    filters = [line for line in plan.splitlines() if "Filter" in line and "30001" in line]
    assert filters
