"""Portfolio marts over the fact table: data quality, maturity bias, vintages, segments,
credit economics and the open book.

Every mart is one scan of the fact table and one aggregation. Segment marts stack their
dimensions with ``unpivot`` (an ``Expand`` feeding a partial aggregate, then a single
exchange of pre-aggregated rows) instead of one scan per dimension. Portfolio totals come
from a window over the aggregated segment rows, taken before NULL segment values are
dropped, so shares keep the whole population in their denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import (
    count_where,
    default_measures,
    default_ratios,
    pp_change,
    relative_change,
    safe_ratio,
    sum_where,
    weighted_mean,
)
from creditlens.operators.fact import in_population
from creditlens.policy import DEFAULT_POLICY, Policy

# Segment dimensions: segment_type -> fact column (cast to text).
PERFORMANCE_DIMENSIONS: dict[str, str] = {
    "grade": "grade",
    "sub_grade": "sub_grade",
    "purpose": "purpose",
    "state": "state",
    "term": "term_months",
    "interest_rate_band": "interest_rate_band",
    "dti_band": "dti_band",
    "income_band": "income_band",
    "loan_amount_band": "loan_amount_band",
}
ECONOMICS_DIMENSIONS: dict[str, str] = {"grade": "grade", "term": "term_months", "purpose": "purpose"}
OPEN_BOOK_DIMENSIONS: dict[str, str] = {
    "grade": "grade", "status": "loan_status", "term": "term_months", "purpose": "purpose", "state": "state",
}

DATA_QUALITY_METRICS = (
    "raw_rows", "valid_issue_date_rows", "valid_funded_amount_rows", "cash_flow_reconciled_rows",
    "resolved_eligible_rows", "fully_matured_eligible_rows", "open_book_rows", "delinquent_rows",
)


def cash_gap() -> Column:
    """total_payment minus its cash components; NULL if any of them is NULL."""
    return F.col("total_payment") - (
        F.col("principal_received") + F.col("interest_received")
        + F.col("late_fees_received") + F.col("recoveries")
    )


def stack_segments(df: DataFrame, dimensions: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per (input row, dimension): ``segment_type`` and ``segment_value`` as text."""
    staged = df.select(*keep, *[F.col(c).cast("string").alias(f"_dim_{t}") for t, c in dimensions.items()])
    stacked = staged.unpivot(keep, [f"_dim_{t}" for t in dimensions], "segment_type", "segment_value")
    return stacked.withColumn("segment_type", F.substring(F.col("segment_type"), 6, 1 << 16))


def data_quality_summary(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eight (metric, value) rows auditing row validity and population sizes."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("issue_date").alias("valid_issue_date_rows"),
        F.count("funded_amount").alias("valid_funded_amount_rows"),
        count_where(F.abs(cash_gap()) <= F.lit(policy.cash_tolerance)).alias("cash_flow_reconciled_rows"),
        count_where(F.col("is_model_eligible")).alias("resolved_eligible_rows"),
        count_where(F.col("is_model_eligible") & F.col("is_contractually_mature")).alias(
            "fully_matured_eligible_rows"
        ),
        count_where(F.col("is_open_book")).alias("open_book_rows"),
        count_where(F.col("is_delinquent")).alias("delinquent_rows"),
    )
    as_double = counts.select(*[F.col(m).cast("double").alias(m) for m in DATA_QUALITY_METRICS])
    return as_double.unpivot([], list(DATA_QUALITY_METRICS), "metric", "value")


def _population_measures(prefix: str, pred: Column) -> list[Column]:
    return [
        count_where(pred).alias(f"{prefix}_loans"),
        sum_where(pred, "funded_amount").alias(f"{prefix}_exposure"),
        sum_where(pred, F.col("is_default_strict").cast("long")).alias(f"{prefix}_defaults"),
        sum_where(pred & F.col("is_default_strict"), "funded_amount").alias(f"_{prefix}_default_exposure"),
    ]


def executive_summary(fact: DataFrame) -> DataFrame:
    """One row comparing the default rate of resolved loans with the matured subset."""
    agg = fact.agg(
        *_population_measures("resolved", in_population("resolved")),
        *_population_measures("matured", in_population("fully_matured")),
    )
    r_rate = safe_ratio("resolved_defaults", "resolved_loans")
    m_rate = safe_ratio("matured_defaults", "matured_loans")
    return agg.select(
        "resolved_loans", "matured_loans", "resolved_exposure", "matured_exposure",
        "resolved_defaults", "matured_defaults",
        r_rate.alias("resolved_default_rate"),
        m_rate.alias("matured_default_rate"),
        safe_ratio("_resolved_default_exposure", "resolved_exposure").alias("resolved_exposure_default_rate"),
        safe_ratio("_matured_default_exposure", "matured_exposure").alias("matured_exposure_default_rate"),
        safe_ratio("matured_loans", "resolved_loans").alias("matured_population_retention_rate"),
        pp_change(r_rate, m_rate).alias("default_rate_change_pp"),
        relative_change(r_rate, m_rate).alias("default_rate_relative_change"),
    )


def vintage_performance(fact: DataFrame) -> DataFrame:
    """Default metrics per (population_scope, issue_year) for resolved and fully matured loans."""
    scopes = F.array_compact(F.array(
        F.when(in_population("resolved"), F.lit("resolved")),
        F.when(in_population("fully_matured"), F.lit("fully_matured")),
    ))
    tagged = fact.select(
        F.explode(scopes).alias("population_scope"), "issue_year", "funded_amount", "is_default_strict"
    )
    agg = tagged.groupBy("population_scope", "issue_year").agg(*default_measures())
    return agg.withColumns(default_ratios()).select(
        "population_scope", "issue_year", "loans", "exposure", "defaults", "default_rate", "exposure_default_rate"
    )


def segment_performance(fact: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Matured default metrics per segment, each compared with the whole matured portfolio."""
    dims = dimensions or PERFORMANCE_DIMENSIONS
    matured = fact.where(in_population("fully_matured"))
    stacked = stack_segments(matured, dims, ["funded_amount", "is_default_strict"])
    agg = stacked.groupBy("segment_type", "segment_value").agg(*default_measures())
    per_type = Window.partitionBy("segment_type")
    with_totals = agg.withColumns({
        "_p_loans": F.sum("loans").over(per_type),
        "_p_exposure": F.sum("exposure").over(per_type),
        "_p_defaults": F.sum("defaults").over(per_type),
    }).withColumns(default_ratios())
    p_rate = safe_ratio("_p_defaults", "_p_loans")
    return with_totals.where(F.col("segment_value").isNotNull()).select(
        "segment_type", "segment_value", "loans", "exposure", "defaults", "default_rate",
        safe_ratio("exposure", "_p_exposure").alias("exposure_share"),
        safe_ratio("defaults", "_p_defaults").alias("default_contribution"),
        pp_change(p_rate, F.col("default_rate")).alias("vs_portfolio_pp"),
        safe_ratio("default_rate", p_rate).alias("risk_multiple"),
    )


ECONOMICS_SUMS: dict[str, str] = {
    "total_cash_received": "total_payment",
    "principal_received": "principal_received",
    "interest_received": "interest_received",
    "late_fees_received": "late_fees_received",
    "gross_recoveries": "recoveries",
    "collection_cost": "collection_recovery_fee",
    "net_recoveries": "net_recovery",
    "principal_recoveries_applied": "principal_recovery_applied",
    "gross_principal_shortfall": "gross_principal_shortfall",
    "net_credit_loss": "net_credit_loss",
}

ECONOMICS_INPUTS = ("funded_amount", "is_default_strict", "net_cash_return", *dict.fromkeys(ECONOMICS_SUMS.values()))


def _economics_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("funded_exposure"),
        F.sum(F.col("is_default_strict").cast("long")).alias("defaults"),
        *[F.sum(src).alias(name) for name, src in ECONOMICS_SUMS.items()],
        F.sum("net_cash_return").alias("_net_cash_return"),
    ]


def _economics_ratios() -> dict[str, Column]:
    return {
        "default_rate": safe_ratio("defaults", "loans"),
        "observed_recovery_rate": safe_ratio("principal_recoveries_applied", "gross_principal_shortfall"),
        "observed_lgd_proxy": safe_ratio("net_credit_loss", "gross_principal_shortfall"),
        "net_credit_loss_rate": safe_ratio("net_credit_loss", "funded_exposure"),
        "interest_income_rate_proxy": safe_ratio("interest_received", "funded_exposure"),
        "loss_to_interest_ratio": safe_ratio("net_credit_loss", "interest_received"),
        "pricing_cushion_proxy": safe_ratio(F.col("interest_received") - F.col("net_credit_loss"), "funded_exposure"),
        "net_cash_return_proxy": safe_ratio("_net_cash_return", "funded_exposure"),
        "net_cash_multiple": safe_ratio(F.col("total_cash_received") - F.col("collection_cost"), "funded_exposure"),
    }


def credit_economics_summary(fact: DataFrame) -> DataFrame:
    """One row of matured cash flows, losses, and recovery and pricing ratios."""
    agg = fact.where(in_population("fully_matured")).agg(*_economics_aggregates())
    return agg.withColumns(_economics_ratios()).select(
        "loans", "funded_exposure", "defaults", "default_rate", *ECONOMICS_SUMS.keys(),
        "observed_recovery_rate", "observed_lgd_proxy", "net_credit_loss_rate", "interest_income_rate_proxy",
        "loss_to_interest_ratio", "pricing_cushion_proxy", "net_cash_return_proxy", "net_cash_multiple",
    )


def segment_economics(fact: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Matured credit economics per segment of grade, term and purpose."""
    dims = dimensions or ECONOMICS_DIMENSIONS
    matured = fact.where(in_population("fully_matured"))
    stacked = stack_segments(matured, dims, list(ECONOMICS_INPUTS)).where(F.col("segment_value").isNotNull())
    agg = stacked.groupBy("segment_type", "segment_value").agg(*_economics_aggregates())
    return agg.withColumns(_economics_ratios()).select(
        "segment_type", "segment_value", "loans", "funded_exposure", "defaults", "default_rate",
        "interest_received", "net_recoveries", "principal_recoveries_applied", "gross_principal_shortfall",
        "net_credit_loss", "net_credit_loss_rate", "observed_recovery_rate", "observed_lgd_proxy",
        "interest_income_rate_proxy", "loss_to_interest_ratio", "pricing_cushion_proxy",
        "net_cash_return_proxy", "net_cash_multiple",
    )


def _open_book_aggregates() -> list[Column]:
    ead = F.col("outstanding_principal")
    return [
        F.count(F.lit(1)).alias("loans"),
        F.sum(ead).alias("outstanding_exposure"),
        count_where(F.col("loan_status") == "Current").alias("current_loans"),
        sum_where(F.col("loan_status") == "Current", ead).alias("current_exposure"),
        count_where(F.col("is_delinquent")).alias("delinquent_loans"),
        sum_where(F.col("is_delinquent"), ead).alias("delinquent_exposure"),
        count_where(F.col("loan_status") == "Default").alias("default_loans"),
        sum_where(F.col("loan_status") == "Default", ead).alias("default_exposure"),
        weighted_mean("interest_rate", ead).alias("weighted_average_interest_rate"),
        weighted_mean("months_on_book", ead).alias("exposure_weighted_months_on_book"),
    ]


OPEN_BOOK_INPUTS = ("outstanding_principal", "loan_status", "is_delinquent", "interest_rate", "months_on_book")


def open_book_summary(fact: DataFrame) -> DataFrame:
    """One row of open-book EAD split into current, delinquent and defaulted loans."""
    agg = fact.where(in_population("open_book")).agg(*_open_book_aggregates())
    return agg.select(
        "loans", "outstanding_exposure", "current_loans", "current_exposure", "delinquent_loans",
        "delinquent_exposure", "default_loans", "default_exposure",
        safe_ratio("delinquent_exposure", "outstanding_exposure").alias("delinquent_exposure_rate"),
        "weighted_average_interest_rate", "exposure_weighted_months_on_book",
    )


def open_book_segments(fact: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Open-book EAD, share, delinquency and weighted averages per segment."""
    dims = dimensions or OPEN_BOOK_DIMENSIONS
    open_book = fact.where(in_population("open_book"))
    keep = list(OPEN_BOOK_INPUTS)
    stacked = stack_segments(open_book, dims, keep)
    agg = stacked.groupBy("segment_type", "segment_value").agg(*_open_book_aggregates())
    total = F.sum("outstanding_exposure").over(Window.partitionBy("segment_type"))
    return agg.withColumn("_total", total).where(F.col("segment_value").isNotNull()).select(
        "segment_type", "segment_value", "loans", "outstanding_exposure",
        safe_ratio("outstanding_exposure", "_total").alias("exposure_share"),
        "weighted_average_interest_rate",
        safe_ratio("delinquent_exposure", "outstanding_exposure").alias("delinquent_exposure_rate"),
        "exposure_weighted_months_on_book",
    )
