"""Vintage views: retention through the maturity filter, the grade-by-vintage default
matrix, the most deteriorated vintage, and year-over-year drift of the origination mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import count_where, default_measures, default_ratios, pp_change, safe_ratio, sum_where
from creditlens.operators.fact import in_population
from creditlens.operators.marts import PERFORMANCE_DIMENSIONS, stack_segments


def vintage_retention(fact: DataFrame) -> DataFrame:
    """Per issue year: resolved and matured counts and exposure, and the retention rates."""
    resolved, matured = in_population("resolved"), in_population("fully_matured")
    agg = fact.where(resolved).groupBy("issue_year").agg(
        F.count(F.lit(1)).alias("resolved_loans"),
        count_where(matured).alias("matured_loans"),
        F.sum("funded_amount").alias("resolved_exposure"),
        sum_where(matured, "funded_amount").alias("matured_exposure"),
    )
    return agg.select(
        "issue_year", "resolved_loans", "matured_loans", "resolved_exposure", "matured_exposure",
        safe_ratio("matured_loans", "resolved_loans").alias("retention_rate"),
        safe_ratio("matured_exposure", "resolved_exposure").alias("exposure_retention_rate"),
    )


def vintage_grade_matrix(fact: DataFrame) -> DataFrame:
    """Matured default metrics per (issue year, grade), against the vintage's own rate."""
    matured = fact.where(in_population("fully_matured"))
    agg = matured.groupBy("issue_year", "grade").agg(*default_measures()).withColumns(default_ratios())
    per_year = Window.partitionBy("issue_year")
    vintage_rate = safe_ratio(F.sum("defaults").over(per_year), F.sum("loans").over(per_year))
    return agg.withColumn("_vintage_rate", vintage_rate).where(F.col("grade").isNotNull()).select(
        "issue_year", "grade", "loans", "exposure", "defaults", "default_rate", "exposure_default_rate",
        pp_change(F.col("_vintage_rate"), F.col("default_rate")).alias("vs_vintage_pp"),
    )


def largest_deteriorating_vintage(vintages: DataFrame, scope: str = "fully_matured", min_loans: int = 100) -> DataFrame:
    """The vintage whose default rate rose most over the vintage before it.

    Only vintages of ``scope`` with at least ``min_loans`` loans, compared with the
    previous issue year when that year also qualifies. One row (none if no pair exists);
    ties go to the earlier year.
    """
    v = vintages.where((F.col("population_scope") == scope) & (F.col("loans") >= min_loans)).select(
        "issue_year", "loans", "defaults", "default_rate", "exposure_default_rate"
    )
    prev = v.select(
        (F.col("issue_year") + 1).alias("issue_year"),
        F.col("issue_year").alias("previous_year"),
        F.col("loans").alias("previous_loans"),
        F.col("default_rate").alias("previous_default_rate"),
        F.col("exposure_default_rate").alias("previous_exposure_default_rate"),
    )
    pairs = v.join(prev, "issue_year", "inner").withColumn(
        "default_rate_change_pp", pp_change(F.col("previous_default_rate"), F.col("default_rate"))
    )
    order = Window.orderBy(F.col("default_rate_change_pp").desc_nulls_last(), F.col("issue_year").asc())
    ranked = pairs.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return ranked.select(
        F.lit(scope).alias("population_scope"), "issue_year", "previous_year", "loans", "previous_loans",
        "default_rate", "previous_default_rate", "default_rate_change_pp",
        pp_change(F.col("previous_exposure_default_rate"), F.col("exposure_default_rate")).alias(
            "exposure_default_rate_change_pp"
        ),
        safe_ratio("default_rate", "previous_default_rate").alias("default_rate_ratio"),
    )


PSI_FEATURES: dict[str, str] = {
    "grade": "grade",
    "term": "term_months",
    "purpose": "purpose",
    "interest_rate_band": "interest_rate_band",
    "dti_band": "dti_band",
    "income_band": "income_band",
    "loan_amount_band": "loan_amount_band",
}

SHARE_FLOOR = 0.0001


def population_stability_index(fact: DataFrame, features: dict[str, str] | None = None) -> DataFrame:
    """Year-over-year PSI of each categorical origination feature."""
    feats = features or PSI_FEATURES
    rows = fact.where(F.col("issue_year").isNotNull()).select(
        "issue_year", *[F.col(c).cast("string").alias(f"_f_{n}") for n, c in feats.items()]
    )
    stacked = rows.unpivot(["issue_year"], [f"_f_{n}" for n in feats], "feature", "category").withColumn(
        "feature", F.substring("feature", 4, 1 << 10)
    )
    counts = stacked.groupBy("feature", "issue_year", "category").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("feature", "issue_year"))
    )
    # Each share counts once as the current mix of its year and once as the base mix of the
    # next year; one aggregate then lines both up per (feature, year, category).
    roles = F.explode(F.array(
        F.struct(F.col("issue_year").alias("year"), F.lit(True).alias("current")),
        F.struct((F.col("issue_year") + 1).alias("year"), F.lit(False).alias("current")),
    ))
    tagged = shares.select("feature", "category", "share", roles.alias("_r"))
    per_cat = tagged.groupBy("feature", F.col("_r.year").alias("issue_year"), "category").agg(
        F.sum(F.when(F.col("_r.current"), F.col("share"))).alias("_a"),
        F.sum(F.when(~F.col("_r.current"), F.col("share"))).alias("_e"),
    )
    year = Window.partitionBy("feature", "issue_year")
    both = per_cat.withColumns({
        "_has_a": F.max(F.col("_a").isNotNull()).over(year),
        "_has_e": F.max(F.col("_e").isNotNull()).over(year),
    }).where(F.col("_has_a") & F.col("_has_e"))
    a = F.greatest(F.coalesce(F.col("_a"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    e = F.greatest(F.coalesce(F.col("_e"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    psi = both.groupBy("feature", "issue_year").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"), F.count(F.lit(1)).cast("int").alias("categories"),
    )
    return psi.select(
        "feature", "issue_year", (F.col("issue_year") - 1).alias("base_year"), "psi", "categories"
    )


def mix_adjusted_segment_risk(fact: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Whether a segment's default rate still stands out once vintage and grade are allowed for.

    Each matured loan is expected to default at the rate of its issue year and grade (loans
    without a grade are one of their own). A segment whose defaults exceed both the
    portfolio's rate and this expectation, or fall below both, ``persists``.
    """
    dims = dimensions or {t: c for t, c in PERFORMANCE_DIMENSIONS.items() if t not in ("grade", "sub_grade")}
    cell = ["issue_year", "grade"]
    matured = fact.where(in_population("fully_matured"))
    cells = stack_segments(matured, dims, [*cell, "is_default_strict"]).groupBy("segment_type", "segment_value", *cell).agg(
        F.count(F.lit(1)).alias("loans"), count_where(F.col("is_default_strict")).alias("defaults")
    )
    # Every dimension covers the whole population, so its cells also hold the rates to expect.
    whole = Window.partitionBy("segment_type", *cell)
    expected = F.col("loans") * safe_ratio(F.sum("defaults").over(whole), F.sum("loans").over(whole))
    segments = cells.withColumn("expected", expected).groupBy("segment_type", "segment_value").agg(
        F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"), F.sum("expected").alias("expected_defaults")
    )
    per_type = Window.partitionBy("segment_type")
    segments = segments.withColumn("_portfolio", safe_ratio(F.sum("defaults").over(per_type), F.sum("loans").over(per_type)))
    rate = safe_ratio("defaults", "loans")
    raw, adjusted = pp_change("_portfolio", rate), F.col("adjusted_difference_pp")
    return segments.where(F.col("segment_value").isNotNull()).withColumn(
        "adjusted_difference_pp", 100 * (F.col("defaults") - F.col("expected_defaults")) / F.col("loans")
    ).select(
        "segment_type", "segment_value", "loans", "defaults", safe_ratio(rate, "_portfolio").alias("risk_multiple"),
        "expected_defaults", safe_ratio("defaults", "expected_defaults").alias("adjusted_risk_multiple"),
        "adjusted_difference_pp", (((raw > 0) & (adjusted > 0)) | ((raw < 0) & (adjusted < 0))).alias("persists"),
    )
