"""Plan checks: no Python in the row path, one pruned scan per mart, no global window on loan rows."""

import re

import pytest

from creditlens import jobs

QUERIES = ["build_fact_loan", "executive_summary", "segment_performance", "open_book_segments",
           "expected_loss_summary", "reconciliation_checks", "latest_loan_state", "read_loan_tape",
           "population_stability_index", "score_open_book"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["executive_summary", "segment_performance", "segment_economics", "open_book_segments",
                                  "vintage_performance", "credit_economics_summary"])
def test_marts_scan_the_tape_once_with_pruned_columns(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    cols = set(scans[0].replace(" ", "").split(","))
    cols = {re.sub(r"#\d+L?$", "", c) for c in cols}
    for unused in ("desc", "emp_title", "url", "title", "zip_code", "loaded_at"):
        assert unused not in cols


def test_fact_build_global_window_only_on_aggregated_rows(spark, sf0001):
    plan = _plan(jobs.build_fact_loan(spark, sf0001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # The only single-partition exchange feeds the bucket-offset window and sits on
            # top of an aggregate of (file, bucket) counts.
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below


def test_latest_state_shuffles_whole_rows_once(spark, sf0001):
    plan = _plan(jobs.latest_loan_state(spark, sf0001))
    # Beside a distinct count, rows would be merged and shuffled once more.
    assert "partial_max_by" in plan and "merge_max_by" not in plan
