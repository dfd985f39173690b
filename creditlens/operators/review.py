"""Review queries over the marts: extremes, spreads, tail concentration, top contributors,
the population funnel and rate comparisons. All return tables; presentation is left to the
report job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import count_where, pp_change, relative_change, safe_ratio, sum_where
from creditlens.operators.fact import in_population

EXTREME_SEGMENT_TYPES = ("grade", "interest_rate_band", "dti_band", "term", "purpose")


def segment_extremes(
    segments: DataFrame, min_loans: int = 1000, segment_types: Sequence[str] = EXTREME_SEGMENT_TYPES
) -> DataFrame:
    """Safest and riskiest qualifying segment per type, with the gap and the risk multiple."""
    q = segments.where(F.col("segment_type").isin(*segment_types) & (F.col("loans") >= min_loans))
    agg = q.groupBy("segment_type").agg(
        F.count(F.lit(1)).alias("qualifying_segments"),
        F.min(F.struct(F.col("default_rate"), F.col("segment_value"), F.col("loans"))).alias("_lo"),
        F.min(F.struct((-F.col("default_rate")).alias("k"), F.col("segment_value"), F.col("loans"),
                       F.col("default_rate"))).alias("_hi"),
    ).where(F.col("qualifying_segments") >= 2)
    lo_rate, hi_rate = F.col("_lo.default_rate"), F.col("_hi.default_rate")
    return agg.select(
        "segment_type", "qualifying_segments",
        F.col("_lo.segment_value").alias("low_segment"), F.col("_lo.loans").alias("low_loans"),
        lo_rate.alias("low_default_rate"),
        F.col("_hi.segment_value").alias("high_segment"), F.col("_hi.loans").alias("high_loans"),
        hi_rate.alias("high_default_rate"),
        pp_change(lo_rate, hi_rate).alias("gap_pp"),
        F.when(lo_rate == 0, F.lit(0.0)).otherwise(safe_ratio(hi_rate, lo_rate)).alias("risk_multiple"),
    )


def delinquency_spread(open_segments: DataFrame, min_loans: int = 1000) -> DataFrame:
    """Lowest and highest delinquent-exposure rate among qualifying grades, and their ratio."""
    q = open_segments.where(
        (F.col("segment_type") == "grade") & (F.col("loans") >= min_loans)
        & F.col("delinquent_exposure_rate").isNotNull()
    )
    rate = F.col("delinquent_exposure_rate")
    agg = q.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(rate.alias("r"), F.col("segment_value"), F.col("loans"))).alias("_lo"),
        F.min(F.struct((-rate).alias("k"), F.col("segment_value"), F.col("loans"), rate.alias("r"))).alias("_hi"),
    ).where(F.col("_n") >= 2)
    return agg.select(
        F.col("_lo.segment_value").alias("low_grade"), F.col("_lo.loans").alias("low_loans"),
        F.col("_lo.r").alias("low_rate"),
        F.col("_hi.segment_value").alias("high_grade"), F.col("_hi.loans").alias("high_loans"),
        F.col("_hi.r").alias("high_rate"),
        safe_ratio(F.col("_hi.r"), F.col("_lo.r")).alias("spread_multiple"),
    )


def tail_concentration(fact: DataFrame, grades: Sequence[str] = ("E", "F", "G")) -> DataFrame:
    """Loans, exposure and defaults of the matured high-risk tail against the portfolio."""
    matured = fact.where(in_population("fully_matured"))
    tail = F.col("grade").isin(*grades)
    dflag = F.col("is_default_strict").cast("long")
    agg = matured.agg(
        count_where(tail).alias("tail_loans"),
        sum_where(tail, "funded_amount").alias("tail_exposure"),
        sum_where(tail, dflag).alias("tail_defaults"),
        F.count(F.lit(1)).alias("portfolio_loans"),
        F.sum("funded_amount").alias("portfolio_exposure"),
        F.sum(dflag).alias("portfolio_defaults"),
    )
    return agg.select(
        "tail_loans", "tail_exposure", "tail_defaults", "portfolio_loans", "portfolio_exposure",
        "portfolio_defaults",
        safe_ratio("tail_exposure", "portfolio_exposure").alias("tail_exposure_share"),
        safe_ratio("tail_defaults", "portfolio_defaults").alias("tail_default_share"),
    )


def top_default_contributors(segments: DataFrame, segment_type: str = "purpose", k: int = 1) -> DataFrame:
    """The k segments of one type with the largest default contribution."""
    order = Window.orderBy(F.col("default_contribution").desc_nulls_last(), F.col("segment_value").asc_nulls_last())
    ranked = segments.where(F.col("segment_type") == segment_type).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "segment_value", "default_contribution", "exposure_share",
        "default_rate", "loans",
    )


def population_funnel(quality: DataFrame, summary: DataFrame) -> DataFrame:
    """Raw, resolved and matured counts with their ratios and the exposure-default-rate move."""
    raw = quality.agg(
        F.max(F.when(F.col("metric") == "raw_rows", F.col("value"))).cast("long").alias("raw_rows")
    )
    s = summary.select(
        "resolved_loans", "matured_loans", "resolved_exposure_default_rate", "matured_exposure_default_rate"
    )
    both = raw.crossJoin(s)
    r, m = F.col("resolved_exposure_default_rate"), F.col("matured_exposure_default_rate")
    return both.select(
        "raw_rows", "resolved_loans", "matured_loans",
        safe_ratio("resolved_loans", "raw_rows").alias("resolved_share_of_raw"),
        safe_ratio("matured_loans", "raw_rows").alias("matured_share_of_raw"),
        safe_ratio("matured_loans", "resolved_loans").alias("matured_share_of_resolved"),
        pp_change(r, m).alias("exposure_default_rate_change_pp"),
        relative_change(r, m).alias("exposure_default_rate_relative_change"),
    )


def rate_comparison(baseline: Column, comparison: Column) -> dict[str, Column]:
    """The four comparison columns for a baseline and a comparison rate."""
    return {
        "baseline_rate": baseline,
        "comparison_rate": comparison,
        "change_percentage_points": pp_change(baseline, comparison),
        "relative_change": relative_change(baseline, comparison),
    }


def compare_rates(df: DataFrame, baseline: str, comparison: str) -> DataFrame:
    """Add baseline_rate, comparison_rate, change_percentage_points and relative_change."""
    return df.withColumns(rate_comparison(F.col(baseline), F.col(comparison)))


def vintage_rate_comparison(vintages: DataFrame) -> DataFrame:
    """Resolved against fully matured default rate for every resolved vintage."""
    resolved = vintages.where(F.col("population_scope") == "resolved").select(
        "issue_year", F.col("default_rate").alias("_base")
    )
    matured = vintages.where(F.col("population_scope") == "fully_matured").select(
        "issue_year", F.col("default_rate").alias("_cmp")
    )
    joined = resolved.join(matured, resolved["issue_year"].eqNullSafe(matured["issue_year"]), "left").select(
        resolved["issue_year"], "_base", "_cmp"
    )
    return compare_rates(joined, "_base", "_cmp").select(
        "issue_year", "baseline_rate", "comparison_rate", "change_percentage_points", "relative_change"
    )
