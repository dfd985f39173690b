"""Vintage figures kept up to date delivery by delivery, against the same figures over the whole loan state."""

from pyspark.sql import functions as F

from creditlens.operators.fact import build_fact_measures, in_population
from creditlens.operators.tape_state import latest_loan_state
from creditlens.plans import merge, vintages
from creditlens.sources import tables
from helpers import assert_rows_match, rows_of_spark


def _over_all_loans(tape):
    facts = build_fact_measures(latest_loan_state(tape).drop("loan_id", "versions"))
    resolved, matured = in_population("resolved"), in_population("fully_matured")
    return facts.groupBy("issue_year").agg(
        F.count(F.lit(1)), F.count_if(resolved), F.count_if(resolved & F.col("is_default_strict")),
        F.count_if(matured), F.count_if(matured & F.col("is_default_strict")),
        F.coalesce(F.sum(F.when(F.col("is_open_book"), F.col("outstanding_principal"))), F.lit(0.0)),
    )


def _after(rows, order, last):
    """The figures of each year once delivery ``last`` is in: those of the year's latest row until then."""
    newest = {}
    for r in sorted(rows, key=lambda r: order[r[0]]):
        if order[r[0]] <= last:
            newest[r[1]] = r[3:]
    return [(year, *figures) for year, figures in newest.items() if figures[0]]


def test_figures_after_each_delivery(spark, sf0001, tmp_path):
    tape = tables.loan_tape(spark, sf0001)
    order = {r.source_file: r._delivery_rank for r in merge.delivery_order(tape).collect()}
    rows = rows_of_spark(vintages.refresh_vintages(spark, tape, str(tmp_path / "once")))
    assert len({r[:2] for r in rows}) == len(rows) and all(r[2] > 0 for r in rows)
    for last in (len(order) // 2, len(order) - 1, len(order)):
        landed = tape.where(F.col("source_file").isin([f for f, rank in order.items() if rank <= last]))
        assert_rows_match(_after(rows, order, last), rows_of_spark(_over_all_loans(landed)), key_idx=[0], label=f"after {last}")

    # In two runs, the second of which no longer sees the first deliveries; a third changes nothing.
    half = [f for f, rank in order.items() if rank <= len(order) - 2]
    vintages.refresh_vintages(spark, tape.where(F.col("source_file").isin(half)), str(tmp_path / "steps"))
    for _ in range(2):
        again = vintages.refresh_vintages(spark, tape.where(~F.col("source_file").isin(half)), str(tmp_path / "steps"))
        assert_rows_match(rows_of_spark(again), rows, key_idx=[0, 1], label="steps")


def test_a_restated_loan_moves_between_years(spark, sf0001, tmp_path):
    """Made-up deliveries: a loan changes year, is delivered unchanged, and an older row comes last."""
    base = latest_loan_state(tables.loan_tape(spark, sf0001)).where("issue_d RLIKE '^[A-Z][a-z]{2}-[0-9]{4}$'").limit(1).drop("loan_id", "versions").checkpoint()
    made = lambda name, day, month: base.withColumns({
        "source_file": F.lit(name), "loaded_at": F.lit(f"2019-04-{day}").cast("timestamp"), "issue_d": F.lit(month),
    })
    tape = made("a.csv", "02", "Jan-2012").union(made("b.csv", "03", "Jan-2013")).union(made("c.csv", "04", "Jan-2013"))
    rows = vintages.refresh_vintages(spark, tape, str(tmp_path / "moves")).select("source_file", "issue_year", "changed_loans", "loans")
    assert sorted(rows_of_spark(rows)) == [("a.csv", 2012, 1, 1), ("b.csv", 2012, 1, 0), ("b.csv", 2013, 1, 1)]
    assert vintages.refresh_vintages(spark, tape.limit(0), str(tmp_path / "none")).count() == 0
