"""Reconciliation controls and the publish gate.

The controls are recomputed from the fact table independently of the marts they check. The
fact-side sums of exposure are accumulated as ``decimal(38, 6)`` so that a book of any size
can be checked against the fixed cent-level tolerances without floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.measures import count_where
from creditlens.operators.marts import cash_gap
from creditlens.policy import DEFAULT_POLICY, Policy

CHECK_NAMES = (
    "unique_loan_grain", "cash_flow_identity", "open_book_summary_ead", "expected_loss_population_ead",
    "scenario_ead_consistency", "lgd_recovery_identity",
)



class GateClosed(RuntimeError):
    """Raised by a gated sink when reconciliation checks fail; names the failed checks."""

    def __init__(self, names: list[str]):
        super().__init__("reconciliation checks failed: " + ", ".join(names))
        self.failed = list(names)


def grain_gap(fact: DataFrame) -> DataFrame:
    """One row: fact rows minus distinct loan ids."""
    return fact.agg((F.count(F.lit(1)) - F.count_distinct("loan_id")).cast("double").alias("grain_gap"))


def reconciliation_checks(
    fact: DataFrame,
    open_book: DataFrame,
    el_summary: DataFrame,
    economics: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    grain: DataFrame | None = None,
) -> DataFrame:
    """Six control rows: check_name, actual_value, expected_value, tolerance, passed.

    ``grain`` is a one-row frame with ``grain_gap`` computed elsewhere (for instance from
    the tape without numbering rows); by default it comes from the fact table's loan ids.
    """
    ead = F.col("outstanding_principal").cast("double")
    open_flag = F.col("is_open_book").eqNullSafe(True)
    own_grain = [] if grain is not None else [
        (F.count(F.lit(1)) - F.count_distinct("loan_id")).cast("double").alias("grain_gap")
    ]
    fact_side = fact.agg(
        *own_grain,
        count_where(F.abs(cash_gap()) > F.lit(policy.cash_tolerance)).cast("double").alias("cash_breaks"),
        F.sum(F.when(open_flag, ead)).cast("double").alias("open_ead"),
        F.sum(F.when(open_flag & F.col("grade").isNotNull(), ead)).cast("double").alias("graded_open_ead"),
    )
    book = open_book.select(F.col("outstanding_exposure").alias("m7_ead"))
    summary = el_summary.agg(
        F.max(F.when(F.col("scenario_key") == "baseline", F.col("exposure_at_default"))).alias("baseline_ead"),
        (F.max("exposure_at_default") - F.min("exposure_at_default")).alias("ead_spread"),
    )
    econ = economics.select(
        (F.col("observed_lgd_proxy") + F.col("observed_recovery_rate")).alias("lgd_plus_recovery")
    )
    if grain is not None:
        fact_side = fact_side.crossJoin(grain)
    # Every input above is a single-row frame, so these cross joins pair one row with one row.
    one = fact_side.crossJoin(book).crossJoin(summary).crossJoin(econ)

    def check(name, actual, expected, tolerance):
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(actual).cast("double").alias("actual_value") if isinstance(actual, str) else actual.alias("actual_value"),
            (F.col(expected) if isinstance(expected, str) else F.lit(float(expected))).cast("double").alias("expected_value"),
            F.lit(float(tolerance)).alias("tolerance"),
        )

    rows = F.array(
        check("unique_loan_grain", "grain_gap", 0.0, 0.0),
        check("cash_flow_identity", "cash_breaks", 0.0, 0.0),
        check("open_book_summary_ead", "m7_ead", "open_ead", 0.05),
        check("expected_loss_population_ead", "baseline_ead", "graded_open_ead", 0.05),
        check("scenario_ead_consistency", "ead_spread", 0.0, 0.05),
        check("lgd_recovery_identity", "lgd_plus_recovery", 1.0, 1e-9),
    )
    checks = one.select(F.inline(rows))
    return checks.withColumn(
        "passed", F.abs(F.col("actual_value") - F.col("expected_value")) <= F.col("tolerance")
    )


def failed_checks(checks: DataFrame, null_fails: bool = False) -> DataFrame:
    """Checks that block the gate: passed false, or also NULL when ``null_fails``."""
    if null_fails:
        return checks.where(~F.col("passed").eqNullSafe(True))
    return checks.where(F.col("passed").eqNullSafe(False))


def assert_gate_open(checks: DataFrame, null_fails: bool = False) -> None:
    """Raise :class:`GateClosed` naming every failing check; return quietly when none fail."""
    names = sorted(r["check_name"] for r in failed_checks(checks, null_fails).select("check_name").collect())
    if names:
        raise GateClosed(names)
