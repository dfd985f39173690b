"""Streams over landed tape files: batch boundaries, repeats and restarts must not matter."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.operators import fact, marts
from creditlens.operators.packing import packed, unpacked
from creditlens.operators.tape_state import latest_loan_state
from creditlens.sources import tables
from creditlens.streaming import tape_stream
from helpers import assert_rows_match, rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The tape laid out as one Parquet file per delivery, in landing order."""
    tape = tables.loan_tape(spark, sf001)
    files = [r["source_file"] for r in tape.groupBy("source_file").agg(F.min("loaded_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    base = tempfile.mkdtemp(prefix="run-landing-")
    for i, name in enumerate(files):
        tape.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{base}/all/{i:04d}")
    paths = [f"{base}/all/{i:04d}" for i in range(len(files))]
    return tape, paths


def _land(spark, paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(folder, f"{os.path.basename(p)}-{f}"))


def test_ingest_in_small_batches_with_restart_equals_latest_state(spark, landing):
    tape, paths = landing
    run = tempfile.mkdtemp(prefix="run-")
    folder = f"{run}/landed"
    half = len(paths) // 2
    _land(spark, paths[:half], folder)
    rows = tape_stream.landed_rows(spark, folder, tape.schema, max_files_per_trigger=4)
    tape_stream.run_to_completion(lambda: tape_stream.start_loan_state_stream(
        rows, f"{run}/state", f"{run}/ckpt", monitor=True))
    # A stop, then the rest of the files land and the stream resumes from its checkpoint.
    _land(spark, paths[half:], folder)
    rows = tape_stream.landed_rows(spark, folder, tape.schema, max_files_per_trigger=7)
    tape_stream.run_to_completion(lambda: tape_stream.start_loan_state_stream(
        rows, f"{run}/state", f"{run}/ckpt", monitor=True))
    got = tape_stream.loan_state_table(spark, f"{run}/state", tape.columns)
    expected = latest_loan_state(tape)
    assert_rows_match(rows_of_spark(got), rows_of_spark(expected), key_idx=[0], label="state")

    monitor = tape_stream.monitor_rows(spark, f"{run}/state").orderBy(F.col(tape_stream.BATCH_COLUMN).desc())
    assert monitor.count() > 2
    last = monitor.drop(tape_stream.BATCH_COLUMN).limit(1)
    book = marts.open_book_summary(fact.build_fact_measures(expected.drop("loan_id", "versions")))
    assert_rows_match(rows_of_spark(last), rows_of_spark(book), rel=1e-9, abs_tol=1e-4, label="monitor")


def test_delivery_quality_counts_repeats_once(spark, landing):
    tape, paths = landing
    run = tempfile.mkdtemp(prefix="run-")
    folder = f"{run}/landed"
    _land(spark, paths, folder)
    rows = tape_stream.landed_rows(spark, folder, tape.schema, max_files_per_trigger=9)
    tape_stream.run_to_completion(lambda: tape_stream.start_delivery_quality_stream(
        rows, f"{run}/q", f"{run}/ckpt"))
    got = {r["source_file"]: r for r in tape_stream.delivery_quality(spark, f"{run}/q").collect()}
    per_file = tape.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("source_line")).alias("repeated"),
    ).collect()
    assert len(got) == len(per_file)
    for r in per_file:
        assert got[r["source_file"]]["rows"] == r["rows"]
        assert got[r["source_file"]]["repeated_rows"] == r["repeated"]


def test_streams_read_a_tape_stored_as_a_folder(spark, sf0001):
    tape = tables.loan_tape(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-folder-")
    tape.repartition(3).write.parquet(f"{root}/loan_tape.parquet")
    state = jobs.stream_tape_ingest(spark, root)
    assert state.count() == latest_loan_state(tape).count() > 0
    assert jobs.stream_open_book_monitor(spark, root).first() is not None


def test_a_log_of_one_batch_is_read_without_a_shuffle(spark, sf0001):
    plan = jobs.stream_tape_ingest(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan


def test_stream_state_holds_packed_rows(spark, sf0001):
    plan = tape_stream.loan_state_updates(tables.loan_tape(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    latest = re.findall(r"partial_max\(.{150}", plan)
    assert latest and all("loaded_at" in row and "loan_amnt" not in row.partition("_texts")[0] for row in latest)


def test_rows_are_packed_before_they_are_grouped(spark, sf0001):
    plan = tape_stream.loan_state_updates(tables.loan_tape(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "partial_max(" in line]
    assert grouped and "loan_amnt" not in "".join(grouped)


def test_state_partitions_grow_with_the_tape(spark, sf0001, monkeypatch):
    size = os.path.getsize(f"{sf0001}/loan_tape.parquet")
    monkeypatch.setattr(tape_stream, "STATE_PARTITION_BYTES", -(-size // 20), raising=False)
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run = tempfile.mkdtemp(prefix="run-partitions-")
    assert jobs.stream_open_book_monitor(spark, sf0001, run).first() is not None
    assert len([name for name in os.listdir(f"{run}/checkpoint/state/0") if name.isdigit()]) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions


def test_rows_packed_for_grouping_come_back_unchanged(spark):
    """Made-up rows with texts that JSON has to escape, empty and missing ones."""
    rows = [(1, "a", 'say "x"\\n', None, 2.5), (2, "a", "", "tab\t, line\n, \u00e9\U0001f600\u2028\x00", None), (1, "b", None, None, None)]
    df = spark.createDataFrame(rows, "at long, k string, s string, t string, d double")
    latest = df.groupBy("k").agg(F.max(packed(df, ["at"], ["k"])).alias("row"))
    assert latest.schema["row"].dataType.names == ["at", "d", "_texts"]
    assert sorted(rows_of_spark(unpacked(latest, "row", df, ["at"], ["k"]).select(*df.columns))) == [rows[2], rows[1]]


def test_jobs_resume_from_their_state_folder(spark, landing):
    """Half of the deliveries land, the jobs run; the rest lands, they run again: nothing lost or doubled."""
    _, paths = landing
    root = tempfile.mkdtemp(prefix="run-resume-")
    table = f"{root}/loan_tape.parquet"
    half = len(paths) // 2
    _land(spark, paths[:half], table)
    first = jobs.merge_tape_deliveries(spark, root, f"{root}/merged").count()
    jobs.stream_delivery_quality(spark, root, f"{root}/quality")
    _land(spark, paths[half:], table)
    log = jobs.merge_tape_deliveries(spark, root, f"{root}/merged")
    assert (first, log.count()) == (half, len(paths))
    assert rows_of_spark(jobs.merge_tape_deliveries(spark, root, f"{root}/merged")) == rows_of_spark(log)
    resumed = jobs.stream_delivery_quality(spark, root, f"{root}/quality")
    assert_rows_match(rows_of_spark(resumed), rows_of_spark(jobs.stream_delivery_quality(spark, root)))
