"""The portfolio's headline figures under several policies, from one pass over the tape."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.measures import count_where, safe_ratio, sum_where
from creditlens.operators import fact, loss
from creditlens.operators.marts import cash_gap
from creditlens.plans import storage
from creditlens.policy import DEFAULT_POLICY, DEFAULT_STATUSES, REQUIRED_COLUMNS, Policy

#: Changes to the policy in force that a review usually asks about.
REVIEWED_POLICIES: dict[str, Policy] = {
    "current": DEFAULT_POLICY,
    "earlier_snapshot": replace(DEFAULT_POLICY, snapshot_date=dt.date(2017, 12, 31)),
    "later_observation": replace(DEFAULT_POLICY, observation_date=dt.date(2019, 6, 1)),
    "late_as_default": replace(DEFAULT_POLICY, default_statuses=(*DEFAULT_STATUSES, "Late (31-120 days)")),
    "strong_smoothing": replace(DEFAULT_POLICY, pd_smoothing_observations=1000.0, lgd_smoothing_exposure=10_000_000.0),
    "loose_cash": replace(DEFAULT_POLICY, cash_tolerance=1.0),
}

CELL = ("grade", "issue_date", "term_months", "loan_status", "has_funded", "has_balance")


def policy_cells(tape: DataFrame, policies: dict[str, Policy]) -> DataFrame:
    """Tape rows counted into cells of columns that mean the same under every policy.

    Shortfall and loss are those the rows have if their status counts as charged off. The number of
    cells depends on months, terms, statuses and grades, not on the number of loans.
    """
    terms = {p.allowed_terms for p in policies.values()}
    if len(terms) != 1:
        raise ValueError("policies that are compared must allow the same terms")
    typed = tape.select(*REQUIRED_COLUMNS).withColumns({**fact.numeric_columns(next(iter(policies.values()))), **fact.text_columns(), **fact.date_columns()})
    first, second = fact.waterfall_columns(F.lit(True))
    typed = typed.withColumns(first).withColumns(second).withColumns({
        "has_funded": F.col("funded_amount").isNotNull(), "has_balance": F.coalesce(F.col("outstanding_principal") > 0, F.lit(False)),
    })
    reconciled = [count_where(F.abs(cash_gap()) <= p.cash_tolerance).alias(f"reconciled_{k}") for k, p in enumerate(policies.values())]
    return typed.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("outstanding_principal").alias("balance"), F.sum("gross_principal_shortfall").alias("shortfall"),
        F.sum("net_credit_loss").alias("loss"), *reconciled,
    )


def _figures(cells: DataFrame, name: str, policy: Policy, reconciled: str, multiplier: float | None) -> DataFrame:
    """One row of figures; flags and populations are those of the fact table, applied to whole cells."""
    rows = cells.withColumns({"outstanding_principal": F.when(F.col("has_balance"), 1.0), "funded_amount": F.when(F.col("has_funded"), 1.0)})
    rows = rows.withColumns({
        **fact.status_flags(F.col("loan_status"), F.col("outstanding_principal"), policy), **fact.maturity_columns(policy), **fact.seasoning_columns(policy),
    })
    matured, is_open, known = (fact.in_population(p) for p in ("fully_matured", "open_book", "benchmark"))
    default = F.when(F.col("is_default_strict"), F.col("rows")).otherwise(0)
    charged = lambda c: F.when(F.col("is_charged_off"), F.col(c)).otherwise(0.0)
    summary = rows.agg(
        F.coalesce(F.sum(reconciled), F.lit(0)).alias("cash_flow_reconciled_rows"), F.coalesce(sum_where(matured, "rows"), F.lit(0)).alias("matured_loans"),
        safe_ratio(sum_where(matured, default), sum_where(matured, "rows")).alias("matured_default_rate"),
        sum_where(is_open, "balance").alias("outstanding_exposure"),
        safe_ratio(sum_where(is_open, F.col("balance") * F.col("months_on_book")), sum_where(is_open, "balance")).alias("exposure_weighted_months_on_book"),
    )
    graded = rows.where("grade IS NOT NULL").groupBy("grade", "is_default_strict").agg(
        F.coalesce(sum_where(known, "rows"), F.lit(0)).alias("_hist_loans"), sum_where(known, default).alias("_hist_defaults"),
        sum_where(known, charged("shortfall")).alias("_hist_shortfall"), sum_where(known, charged("loss")).alias("_hist_loss"),
        sum_where(fact.in_population("scorable"), "balance").alias("ead"),
    )
    stressed = loss.stressed_pd(F.col("is_default_strict"), F.col("benchmark_pd"), F.lit(multiplier).cast("double"))
    expected = loss.with_benchmark(graded, policy).agg(F.sum(F.col("ead") * stressed * F.col("benchmark_lgd")).alias("expected_loss"))
    if multiplier is None:
        expected = expected.withColumn("expected_loss", F.lit(None).cast("double"))
    return summary.crossJoin(expected).select(F.lit(name).alias("policy"), *summary.columns, "expected_loss")


def policy_comparison(spark: SparkSession, tape: DataFrame, scenarios: DataFrame, policies: dict[str, Policy] | None = None) -> DataFrame:
    """Headline figures under each named policy, one row each.

    The tape is read once, into cells that every policy's figures follow from. The expected loss
    is that of the baseline scenario, null without a valid one.
    """
    policies = policies or REVIEWED_POLICIES
    path = f"{storage.new_run_dir(spark, 'policy_comparison')}/cells"
    policy_cells(tape, policies).write.parquet(path)
    cells = spark.read.parquet(path)
    valid = loss.scenario_table(scenarios).where("scenario_key = 'baseline'").first()
    multiplier = valid.pd_multiplier if valid is not None and valid.is_valid else None
    rows = [_figures(cells, name, policy, f"reconciled_{k}", multiplier) for k, (name, policy) in enumerate(policies.items())]
    return reduce(DataFrame.unionByName, rows)
