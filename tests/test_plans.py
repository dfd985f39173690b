"""Build, gate, publish and export jobs, on a tape that passes every control and on one that fails."""

import csv
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditlens.operators import controls
from creditlens.operators.tape_state import latest_loan_state
from creditlens.plans import merge, warehouse
from creditlens.policy import LANDING_COLUMNS
from creditlens.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    tape = tables.loan_tape(spark, sf001)
    return tape, tables.clean_tape(spark, sf001), tables.scenarios(spark, sf001)


def test_build_publishes_clean_tape_and_exports(spark, inputs):
    _, clean, scenarios = inputs
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, clean, scenarios, out).collect()}
    assert len(counts) == 14
    assert counts["fact_loan"] == clean.count()
    assert counts["mart_reconciliation_checks"] == 6 and counts["mart_data_quality_summary"] == 8
    build = warehouse.current_build(spark, out)
    assert os.path.exists(os.path.join(out, "builds", build, "_SUCCESS"))
    published = warehouse.published_tables(spark, out)
    assert controls.failed_checks(published["mart_reconciliation_checks"]).count() == 0

    csv_dir = tempfile.mkdtemp(prefix="run-")
    files = {r["file_name"]: r["row_count"] for r in warehouse.export_mart_csv(spark, published, csv_dir).collect()}
    assert len(files) == 11
    with open(os.path.join(csv_dir, "open_book_summary.csv"), newline="") as fh:
        rows = list(csv.DictReader(fh))
    ob = published["mart_open_book_summary"].first()
    assert abs(float(rows[0]["outstanding_exposure"]) - ob["outstanding_exposure"]) < 1e-6
    with open(os.path.join(csv_dir, "segment_performance.csv"), newline="") as fh:
        seg = list(csv.DictReader(fh))
    assert len(seg) == files["segment_performance.csv"]
    rates = [float(r["default_rate"]) for r in seg if r["segment_type"] == "grade"]
    assert rates == sorted(rates, reverse=True)

    bundle_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "dashboard.json")
    records = warehouse.dashboard_bundle(spark, published, bundle_path).collect()
    assert len(records) == 11
    with open(bundle_path) as fh:
        doc = json.load(fh)
    assert doc["schema_version"] == "1.0.0" and doc["quality"]["warehouse_reconciled"] is True
    assert [r["metric"] for r in doc["tables"]["data_quality"]] == sorted(r["metric"] for r in doc["tables"]["data_quality"])
    assert json.loads(dict((r["table_key"], r["records"]) for r in records)["open_book"])[0]["loans"] == ob["loans"]
    assert "loan_id" not in json.dumps(doc)


def test_failed_gate_keeps_previous_build(spark, inputs):
    tape, clean, scenarios = inputs
    out = tempfile.mkdtemp(prefix="run-")
    warehouse.build_warehouse(spark, clean, scenarios, out)
    before = warehouse.current_build(spark, out)
    with pytest.raises(controls.GateClosed) as err:
        warehouse.build_warehouse(spark, tape, scenarios, out)
    assert "unique_loan_grain" in str(err.value) and "cash_flow_identity" in str(err.value)
    assert warehouse.current_build(spark, out) == before
    assert sorted(os.listdir(os.path.join(out, "builds"))) == [before]


def test_bad_tape_contract_stops_before_work(spark, inputs):
    tape, _, scenarios = inputs
    with pytest.raises(warehouse.ContractError):
        warehouse.build_warehouse(spark, tape.drop("issue_d"), scenarios, tempfile.mkdtemp(prefix="run-"))


def test_exports_blocked_by_failed_gate(spark, inputs):
    tape, _, scenarios = inputs
    lazy = warehouse.lazy_tables(tape, scenarios)
    out = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(controls.GateClosed):
        warehouse.export_mart_csv(spark, lazy, out)
    with pytest.raises(controls.GateClosed):
        warehouse.dashboard_bundle(spark, lazy, os.path.join(out, "d.json"))
    assert os.listdir(out) == []


def test_merge_resumes_and_replays_nothing(spark, inputs):
    tape, _, _ = inputs
    root = tempfile.mkdtemp(prefix="run-")
    first = merge.merge_tape_deliveries(spark, tape, root, max_deliveries=20).count()
    assert first == 20
    log = merge.merge_tape_deliveries(spark, tape, root)
    again = merge.merge_tape_deliveries(spark, tape, root)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, again.collect()))
    rows = log.collect()
    assert all(r["inserted"] + r["updated"] + r["unchanged"] + r["skipped"] == r["rows"] for r in rows)
    one_shot = merge.merge_tape_deliveries(spark, tape, tempfile.mkdtemp(prefix="run-"))
    assert sorted(map(tuple, one_shot.collect())) == sorted(map(tuple, rows))
    state = merge.loan_state(spark, root).drop("_hash")
    expected = latest_loan_state(tape).drop("versions")
    assert state.count() == expected.count()
    assert state.select(*expected.columns).exceptAll(expected).count() == 0
    assert set(LANDING_COLUMNS) <= set(state.columns)


@pytest.mark.parametrize("runs", [1, 2])
def test_merge_keeps_the_row_that_landed_last_when_loading_times_overlap(spark, inputs, runs):
    tape, _, _ = inputs
    # Made-up deliveries of one loan: file b landed between two rows of file a, file c repeats the latest row.
    rows = [("a", 2, 1, "100"), ("a", 3, 10, "200"), ("b", 2, 5, "300"), ("c", 2, 12, "200")]
    blank = {c: None for c in tape.columns}
    loan = [{**blank, "id": "7", "funded_amnt": amount, "source_file": f, "source_line": n, "loaded_at": dt.datetime(2019, 4, day)} for f, n, day, amount in rows]
    deliveries = spark.createDataFrame([tuple(r[c] for c in tape.columns) for r in loan], tape.schema)
    root = tempfile.mkdtemp(prefix="run-")
    for step in range(runs):
        log = merge.merge_tape_deliveries(spark, deliveries, root, max_deliveries=1 if step + 1 < runs else None)
    found = {r.source_file: (r.inserted, r.updated, r.unchanged) for r in log.collect()}
    assert found == {"a": (1, 1, 0), "b": (0, 0, 1), "c": (0, 0, 1)}
    state = merge.loan_state(spark, root).first()
    assert (state.source_file, state.funded_amnt) == ("c", "200")


def test_review_report_written(spark, inputs):
    from creditlens.plans import report

    _, clean, scenarios = inputs
    tables_ = warehouse.lazy_tables(clean, scenarios)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "review.md")
    rows = report.executive_credit_review(spark, tables_, path, min_loans=30).collect()
    sections = {r["section"] for r in rows}
    assert {"Maturity bias", "Segment risk", "Open book", "Expected loss", "Controls"} <= sections
    with open(path) as fh:
        text = fh.read()
    assert text.startswith("# Executive credit review") and "## Expected loss" in text


def test_approximate_grain_is_close(spark, sf001):
    from creditlens import jobs

    est = jobs.approx_loan_grain_check(spark, sf001).first()
    exact = jobs.fact_rows(spark, sf001).agg(F.count_distinct("loan_id")).first()[0]
    assert abs(est["distinct_loan_ids_estimate"] - exact) <= 0.02 * exact
    assert est["rows"] == tables.loan_tape(spark, sf001).count()
