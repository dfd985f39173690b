"""Percentiles from stored summaries against exact ranks, in one run and delivery by delivery."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.plans import percentiles
from creditlens.sources import tables


def _check(found, values):
    assert {(r.issue_year, r.grade, r.measure) for r in found} == values.keys()
    for r in found:
        ranked = sorted(values[r.issue_year, r.grade, r.measure])
        assert (r.value_count, r.minimum, r.maximum) == (len(ranked), ranked[0], ranked[-1])
        slack = max(1.0, len(ranked) / 100)
        for p in percentiles.PERCENTS:
            value = r[f"p{p}"]
            assert value in ranked
            assert bisect_left(ranked, value) <= len(ranked) * p / 100 + slack and bisect_right(ranked, value) >= len(ranked) * p / 100 - slack


def test_percentiles_hold_their_ranks_however_deliveries_come(spark, sf001, tmp_path):
    tape = tables.loan_tape(spark, sf001)
    values = defaultdict(list)
    for r in jobs.measure_rows(spark, sf001).where("issue_year IS NOT NULL AND grade IS NOT NULL").select("issue_year", "grade", *percentiles.MEASURES).collect():
        for measure in percentiles.MEASURES:
            if r[measure] is not None:
                values[r.issue_year, r.grade, measure].append(r[measure])
    _check(percentiles.origination_percentiles(spark, tape, str(tmp_path / "once")).collect(), values)

    early = tape.where(F.col("source_file") < "loan_tape_2014")
    percentiles.origination_percentiles(spark, early, str(tmp_path / "steps")).collect()
    # Earlier deliveries are gone, so only their stored summaries can speak for them.
    late = tape.where(F.col("source_file") >= "loan_tape_2014")
    for _ in range(2):
        _check(percentiles.origination_percentiles(spark, late, str(tmp_path / "steps")).collect(), values)
