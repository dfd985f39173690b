"""Vintage figures that follow the loan book delivery by delivery.

Layout under the root::

    loans/      the loan state and its log of applied deliveries (see ``merge``)
    figures/    one row for each delivery and issue year that it changed

A delivery changes few loans. What each of them counted for before is taken away from its
issue year and what it counts for now is added, so neither earlier deliveries nor the loans
of other years are read again. The figures of a year are those of its last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.fact import derive_fact_columns, in_population, tape_fields
from creditlens.operators.tape_state import field_columns, loan_rows, row_digest
from creditlens.plans import merge, storage, tables_out
from creditlens.policy import DEFAULT_POLICY, Policy

COUNTS = ("loans", "resolved_loans", "resolved_defaults", "matured_loans", "matured_defaults")
FIGURES = (*COUNTS, "outstanding_exposure")
#: Exposure is added and taken away again, so it is summed exactly.
MONEY = "decimal(38,8)"
FIGURES_SCHEMA = (
    "source_file string, _sequence long, issue_year int, changed_loans long, "
    + "".join(f"{c} long, " for c in COUNTS) + f"outstanding_exposure {MONEY}"
)


def loan_figures(rows: DataFrame, keep: tuple[str, ...], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each loan row adds to the figures of its issue year."""
    facts = derive_fact_columns(tape_fields(rows, keep), policy)
    resolved, matured, default = in_population("resolved"), in_population("fully_matured"), F.col("is_default_strict").eqNullSafe(True)
    one = lambda condition: condition.cast("long")
    exposure = F.when(in_population("open_book"), F.col("outstanding_principal").cast(MONEY))
    return facts.select(
        *keep, "source_file", "source_line", "issue_year", F.lit(1).cast("long").alias("loans"),
        one(resolved).alias("resolved_loans"), one(resolved & default).alias("resolved_defaults"),
        one(matured).alias("matured_loans"), one(matured & default).alias("matured_defaults"),
        F.coalesce(exposure, F.lit(0).cast(MONEY)).alias("outstanding_exposure"),
    )


def _changes(rows: DataFrame, stored: DataFrame | None, order: DataFrame, policy: Policy) -> DataFrame:
    """For each delivery and issue year: the loans changed, and by how much the year's figures move."""
    keep = ("loan_id", "loaded_at", "_hash")
    state = F.struct("loaded_at", "source_file", "source_line", "_hash", "issue_year", *FIGURES)
    # The last row of each delivery is all that counts, so a loan has as many rows here as deliveries.
    latest = loan_figures(rows, keep, policy).join(F.broadcast(order), "source_file").groupBy("loan_id", "_sequence").agg(F.max(state).alias("_row"))
    if stored is not None:
        touched = stored.withColumn("_hash", F.unhex("_hash")).join(latest.select("loan_id"), "loan_id", "left_semi")
        latest = latest.unionByName(loan_figures(touched, keep, policy).select("loan_id", F.lit(0).cast("long").alias("_sequence"), state.alias("_row")))
    by_loan = Window.partitionBy("loan_id").orderBy("_sequence")
    steps = latest.select(
        "_sequence", F.max("_row").over(by_loan.rowsBetween(Window.unboundedPreceding, 0)).alias("_now"),
        F.max("_row").over(by_loan.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    ).where("_sequence > 0 AND NOT (_now._hash <=> _before._hash)")
    moved = ~F.col("_now.issue_year").eqNullSafe(F.col("_before.issue_year"))
    added = F.struct(F.col("_now.issue_year").alias("issue_year"), F.lit(1).cast("long").alias("changed_loans"), *(F.col(f"_now.{c}").alias(c) for c in FIGURES))
    removed = F.struct(
        F.col("_before.issue_year").alias("issue_year"), moved.cast("long").alias("changed_loans"),
        *((-F.col(f"_before.{c}")).alias(c) for c in FIGURES),
    )
    both = F.array_compact(F.array(added, F.when(F.col("_before").isNotNull(), removed)))
    return steps.select("_sequence", F.inline(both)).groupBy("_sequence", "issue_year").agg(
        *(F.sum(c).cast(MONEY if c == "outstanding_exposure" else "long").alias(c) for c in ("changed_loans", *FIGURES))
    )


def refresh_vintages(spark: SparkSession, tape: DataFrame, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the deliveries of ``tape`` that ``root`` doesn't hold yet and return the figures of all deliveries.

    One row for each delivery and issue year (NULL included) in which it changed a loan:
    ``changed_loans``, and the year's figures after the delivery. Figures are stored before
    the loan state; a run that stops in between is made good by the next, which replaces them.
    """
    loans, figures = f"{root}/loans", f"{root}/figures"
    applied = merge.applied_deliveries(spark, loans).select("source_file")
    names = merge.delivery_order(tape.join(applied, "source_file", "left_anti")).orderBy("_delivery_rank").select("source_file").collect()
    pending = [r.source_file for r in names]
    known = tables_out.read_table(spark, figures) if storage.exists(spark, f"{figures}/CURRENT") else None
    if pending:
        done = applied.count()
        order = spark.createDataFrame([(name, done + i) for i, name in enumerate(pending, 1)], "source_file string, _sequence long")
        fresh = tape.where(F.col("source_file").isin(pending))
        hashed = loan_rows(fresh).withColumn("_hash", F.unhex(row_digest(field_columns(fresh))))
        steps = _changes(hashed, merge.loan_state(spark, loans), order, policy)
        if known is not None:
            known = known.where(F.col("_sequence") <= done)
            last = known.groupBy("issue_year").agg(F.max_by(F.struct(*FIGURES), "_sequence").alias("_last"))
            steps = steps.unionByName(last.select(F.lit(0).cast("long").alias("_sequence"), "issue_year", F.lit(0).cast("long").alias("changed_loans"), "_last.*"))
        so_far = Window.partitionBy("issue_year").orderBy("_sequence").rowsBetween(Window.unboundedPreceding, 0)
        totals = steps.select("_sequence", "issue_year", "changed_loans", *(F.sum(c).over(so_far).cast(MONEY if c not in COUNTS else "long").alias(c) for c in FIGURES))
        new = order.join(totals.where("_sequence > 0"), "_sequence").select("source_file", "_sequence", "issue_year", "changed_loans", *FIGURES)
        known = tables_out.replace_table(spark, new if known is None else known.unionByName(new), figures)
        merge.merge_tape_deliveries(spark, fresh, loans)
    if known is None:
        known = spark.createDataFrame([], FIGURES_SCHEMA)
    return known.select("source_file", "issue_year", "changed_loans", *COUNTS, F.col("outstanding_exposure").cast("double").alias("outstanding_exposure"))
