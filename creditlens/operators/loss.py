"""Expected loss: the smoothed grade benchmark, stressed scoring of the open book, and the
scenario marts built on it.

Expected loss is linear in exposure, and every loan of one grade and one default flag gets
the same PD and LGD under a scenario. The marts therefore aggregate the open book to
(issue year, grade, status, default flag) first and apply scenarios to those few rows, so the
cost does not grow with the number of scenarios. Only :func:`score_open_book`, which reports
each loan, pairs loans with scenarios.

The scenario table and the grade benchmark are tiny dimensions. The scenario table is
broadcast only after its row count has been checked; the benchmark is joined normally and
adaptive execution broadcasts it at run time when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import count_where, pp_change, relative_change, safe_ratio, sum_where
from creditlens.operators.fact import in_population
from creditlens.policy import DEFAULT_POLICY, Policy

# Largest scenario table that is broadcast to every task; beyond it a shuffle join is used.
MAX_BROADCAST_SCENARIOS = 10_000

SCENARIO_COLUMNS = ("scenario_key", "scenario_name", "pd_multiplier")


def scenario_table(scenarios: DataFrame) -> DataFrame:
    """Every configured scenario with ``is_valid`` and the first failing rule as ``reason``."""
    name = F.col("scenario_name")
    mult = F.col("pd_multiplier")
    reason = (
        F.when(name.isNull() | (F.trim(name) == ""), F.lit("missing_name"))
        .when(mult.isNull(), F.lit("missing_multiplier"))
        .when((mult <= 0) | F.isnan(mult), F.lit("non_positive_multiplier"))
    )
    return scenarios.select(
        "scenario_key", "scenario_name", F.col("pd_multiplier").cast("double").alias("pd_multiplier"),
        reason.isNull().alias("is_valid"), reason.alias("reason"),
    )


class ScenarioError(ValueError):
    """The scenario table cannot drive an expected-loss run."""


class ValidScenarios:
    """Valid scenario rows plus their checked row count, so joins can size the broadcast."""

    def __init__(self, scenarios: DataFrame):
        checked = scenario_table(scenarios)
        self.frame = checked.where(F.col("is_valid")).select(*SCENARIO_COLUMNS)
        stats = self.frame.agg(
            F.count(F.lit(1)).alias("n"), count_where(F.col("scenario_key") == "baseline").alias("b")
        ).first()
        self.count = int(stats["n"])
        if int(stats["b"]) == 0:
            raise ScenarioError("no valid scenario has scenario_key 'baseline'")

    def for_join(self) -> DataFrame:
        return F.broadcast(self.frame) if self.count <= MAX_BROADCAST_SCENARIOS else self.frame


def _scenarios(scenarios: DataFrame | ValidScenarios) -> ValidScenarios:
    return scenarios if isinstance(scenarios, ValidScenarios) else ValidScenarios(scenarios)


def valid_scenario_dimension(scenarios: DataFrame) -> DataFrame:
    """``dim_scenario``: the valid scenarios only; fails without a valid baseline."""
    return ValidScenarios(scenarios).frame


def loss_cells(fact: DataFrame) -> DataFrame:
    """Graded fact rows aggregated to (grade, issue year, status, default flag) cells.

    Each cell carries the benchmark history measures and the scorable exposure, so the grade
    benchmark and the expected-loss cells both come from this one aggregate; built from the
    same fact table, the two uses share one scan and one exchange.
    """
    hist = in_population("benchmark")
    scorable = in_population("scorable")
    return fact.where(F.col("grade").isNotNull()).groupBy(
        "grade", "issue_year", "loan_status", "is_default_strict"
    ).agg(
        count_where(hist).alias("_hist_loans"),
        sum_where(hist, F.col("is_default_strict").cast("long")).alias("_hist_defaults"),
        sum_where(hist, "gross_principal_shortfall").alias("_hist_shortfall"),
        sum_where(hist, "net_credit_loss").alias("_hist_loss"),
        count_where(scorable).alias("_scorable_loans"),
        sum_where(scorable, "outstanding_principal").alias("_scorable_ead"),
    )


def with_benchmark(cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loss cells with their grade's smoothed PD and LGD, from windows over the cells.

    The cells are few (grades x years x statuses), so the windows are cheap, and deriving the
    benchmark from the same aggregate keeps expected loss to a single pass over the fact table.
    """
    per_grade = Window.partitionBy("grade")
    everything = Window.partitionBy()
    k = F.lit(float(policy.pd_smoothing_observations))
    m = F.lit(float(policy.lgd_smoothing_exposure))
    g = cells.withColumns({
        "_g_loans": F.sum("_hist_loans").over(per_grade),
        "_g_defaults": F.coalesce(F.sum("_hist_defaults").over(per_grade), F.lit(0).cast("long")),
        "_g_shortfall": F.coalesce(F.sum("_hist_shortfall").over(per_grade), F.lit(0.0)),
        "_g_loss": F.coalesce(F.sum("_hist_loss").over(per_grade), F.lit(0.0)),
        "_o_pd": safe_ratio(F.sum("_hist_defaults").over(everything), F.sum("_hist_loans").over(everything)),
        "_o_lgd": F.coalesce(
            safe_ratio(F.sum("_hist_loss").over(everything), F.sum("_hist_shortfall").over(everything)),
            F.lit(float(policy.fallback_lgd)),
        ),
    })
    return g.withColumns({
        "benchmark_pd": (F.col("_g_defaults") + k * F.col("_o_pd")) / (F.col("_g_loans") + k),
        "benchmark_lgd": (F.col("_g_loss") + m * F.col("_o_lgd")) / (F.col("_g_shortfall") + m),
    })


def grade_risk_benchmark(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Smoothed PD and LGD per grade from the benchmark history, shrunk to portfolio values."""
    per_grade = loss_cells(fact).groupBy("grade").agg(
        F.sum("_hist_loans").alias("reference_loans"),
        F.coalesce(F.sum("_hist_defaults"), F.lit(0).cast("long")).alias("defaults"),
        F.coalesce(F.sum("_hist_shortfall"), F.lit(0.0)).alias("gross_principal_shortfall"),
        F.coalesce(F.sum("_hist_loss"), F.lit(0.0)).alias("net_credit_loss"),
    )
    everything = Window.partitionBy()
    k = F.lit(float(policy.pd_smoothing_observations))
    m = F.lit(float(policy.lgd_smoothing_exposure))
    with_overall = per_grade.withColumns({
        "overall_pd": safe_ratio(F.sum("defaults").over(everything), F.sum("reference_loans").over(everything)),
        "overall_lgd": F.coalesce(
            safe_ratio(F.sum("net_credit_loss").over(everything), F.sum("gross_principal_shortfall").over(everything)),
            F.lit(float(policy.fallback_lgd)),
        ),
    })
    return with_overall.select(
        "grade", "reference_loans", "defaults", "gross_principal_shortfall", "net_credit_loss",
        ((F.col("defaults") + k * F.col("overall_pd")) / (F.col("reference_loans") + k)).alias("benchmark_pd"),
        ((F.col("net_credit_loss") + m * F.col("overall_lgd")) / (F.col("gross_principal_shortfall") + m)).alias(
            "benchmark_lgd"
        ),
        "overall_pd", "overall_lgd",
    )


def stressed_pd(is_default: Column, benchmark_pd: Column, multiplier: Column) -> Column:
    """PD 1 for a defaulted loan, else the benchmark times the multiplier capped at 1.

    ``least`` skips NULL, so a grade without any benchmark PD is scored at 1.
    """
    return F.when(is_default.eqNullSafe(True), F.lit(1.0)).otherwise(
        F.least(benchmark_pd * multiplier, F.lit(1.0))
    )


def score_open_book(fact: DataFrame, benchmark: DataFrame, scenarios: DataFrame | ValidScenarios) -> DataFrame:
    """Stressed PD, LGD and expected loss of every scorable loan under every valid scenario."""
    scen = _scenarios(scenarios)
    scorable = fact.where(in_population("scorable")).select(
        "source_row_number", "loan_id", "issue_year", "grade", "loan_status", "outstanding_principal",
        "is_default_strict",
    )
    scored = scorable.join(benchmark.select("grade", "benchmark_pd", "benchmark_lgd"), "grade", "inner")
    paired = scored.crossJoin(scen.for_join())
    pd = stressed_pd(F.col("is_default_strict"), F.col("benchmark_pd"), F.col("pd_multiplier"))
    return paired.select(
        *SCENARIO_COLUMNS, "source_row_number", "loan_id", "issue_year", "grade", "loan_status",
        "outstanding_principal",
        pd.alias("scenario_pd"),
        F.col("benchmark_lgd").alias("scenario_lgd"),
        (F.col("outstanding_principal") * pd * F.col("benchmark_lgd")).alias("expected_loss"),
    )


def scorable_exposure_cells(fact: DataFrame, benchmark: DataFrame | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The scorable book aggregated to cells that share PD and LGD under every scenario.

    With ``benchmark`` (e.g. the stored grade dimension) the cells are joined to it; without
    one, the benchmark is derived from the same aggregate in the same pass.
    """
    cells = loss_cells(fact)
    if benchmark is None:
        cells = with_benchmark(cells, policy)
    cells = cells.where(F.col("_scorable_loans") > 0)
    if benchmark is not None:
        cells = cells.join(benchmark.select("grade", "benchmark_pd", "benchmark_lgd"), "grade", "inner")
    return cells.select(
        "issue_year", "grade", "loan_status", "is_default_strict",
        F.col("_scorable_loans").alias("loans"), F.col("_scorable_ead").alias("ead"),
        "benchmark_pd", "benchmark_lgd",
    )


def expected_loss_scenarios(
    fact: DataFrame, benchmark: DataFrame | None, scenarios: DataFrame | ValidScenarios
) -> DataFrame:
    """Expected loss by scenario, issue year, grade and loan status.

    ``benchmark`` may be None, in which case it is derived from the fact table in the same pass.
    """
    scen = _scenarios(scenarios)
    cells = scorable_exposure_cells(fact, benchmark).crossJoin(scen.for_join())
    pd = stressed_pd(F.col("is_default_strict"), F.col("benchmark_pd"), F.col("pd_multiplier"))
    cells = cells.withColumns({"_pd": pd, "_lgd": F.col("benchmark_lgd")})
    grouped = cells.groupBy(*SCENARIO_COLUMNS, "issue_year", "grade", "loan_status").agg(
        F.sum("loans").alias("loans"),
        F.sum("ead").alias("exposure_at_default"),
        F.sum(F.col("ead") * F.col("_pd") * F.col("_lgd")).alias("expected_loss"),
        F.sum(F.col("ead") * F.col("_pd")).alias("_ead_pd"),
        F.sum(F.col("ead") * F.col("_lgd")).alias("_ead_lgd"),
    )
    return grouped.select(
        *SCENARIO_COLUMNS, "issue_year", "grade", "loan_status", "loans", "exposure_at_default", "expected_loss",
        safe_ratio("expected_loss", "exposure_at_default").alias("expected_loss_rate"),
        safe_ratio("_ead_pd", "exposure_at_default").alias("exposure_weighted_pd"),
        safe_ratio("_ead_lgd", "exposure_at_default").alias("exposure_weighted_lgd"),
    )


def expected_loss_summary(detail: DataFrame) -> DataFrame:
    """Roll the scenario detail up to one row per scenario and compare it with ``baseline``."""
    per = detail.groupBy(*SCENARIO_COLUMNS).agg(
        F.sum("loans").alias("loans"),
        F.sum("exposure_at_default").alias("exposure_at_default"),
        F.sum("expected_loss").alias("expected_loss"),
        F.sum(F.col("exposure_at_default") * F.col("exposure_weighted_pd")).alias("_ead_pd"),
        F.sum(F.col("exposure_at_default") * F.col("exposure_weighted_lgd")).alias("_ead_lgd"),
    ).withColumns({
        "expected_loss_rate": safe_ratio("expected_loss", "exposure_at_default"),
        "exposure_weighted_pd": safe_ratio("_ead_pd", "exposure_at_default"),
        "exposure_weighted_lgd": safe_ratio("_ead_lgd", "exposure_at_default"),
    })
    # One row at most: the baseline scenario's totals, joined to every scenario.
    base = per.where(F.col("scenario_key") == "baseline").select(
        F.col("expected_loss").alias("_b_el"), F.col("expected_loss_rate").alias("_b_rate")
    )
    joined = per.crossJoin(F.broadcast(base.limit(1)))
    return joined.select(
        *SCENARIO_COLUMNS, "loans", "exposure_at_default", "expected_loss", "expected_loss_rate",
        "exposure_weighted_pd", "exposure_weighted_lgd",
        (F.col("expected_loss") - F.col("_b_el")).alias("expected_loss_change"),
        relative_change(F.col("_b_el"), F.col("expected_loss")).alias("expected_loss_relative_change"),
        pp_change(F.col("_b_rate"), F.col("expected_loss_rate")).alias("expected_loss_rate_change_pp"),
    )


def checked_expected_loss(
    df: DataFrame, ead: str = "ead", pd: str = "pd", lgd: str = "lgd", on_invalid: str = "label"
) -> DataFrame:
    """EAD x PD x LGD for any table of exposures, rejecting invalid inputs.

    ``on_invalid='label'`` adds ``reason`` (first failing rule) and leaves ``expected_loss``
    NULL on rejected rows; ``'raise'`` fails the job on the first invalid row.
    """
    e, p, g = F.col(ead), F.col(pd), F.col(lgd)
    reason = (
        F.when(e.isNull() | p.isNull() | g.isNull(), F.lit("missing_input"))
        .when(e < 0, F.lit("negative_ead"))
        .when((p < 0) | (p > 1) | F.isnan(p), F.lit("pd_out_of_range"))
        .when((g < 0) | (g > 1) | F.isnan(g), F.lit("lgd_out_of_range"))
    )
    if on_invalid == "raise":
        value = F.when(reason.isNull(), e * p * g).otherwise(
            F.raise_error(F.concat(F.lit("invalid expected-loss input: "), reason))
        )
        return df.withColumn("expected_loss", value)
    if on_invalid != "label":
        raise ValueError("on_invalid must be 'label' or 'raise'")
    return df.withColumn("reason", reason).withColumn(
        "expected_loss", F.when(F.col("reason").isNull(), e * p * g)
    )


def open_book_baseline_inputs(
    fact: DataFrame, benchmark: DataFrame, scenarios: DataFrame | ValidScenarios
) -> DataFrame:
    """Every open-book loan with its baseline EAD, PD and LGD (PD and LGD NULL without a grade)."""
    scen = _scenarios(scenarios)
    base = scen.frame.where(F.col("scenario_key") == "baseline").select(F.col("pd_multiplier").alias("_m"))
    rows = fact.where(in_population("open_book")).select(
        "source_row_number", "loan_id", "grade", "outstanding_principal", "is_default_strict"
    )
    rows = rows.join(benchmark.select("grade", "benchmark_pd", "benchmark_lgd"), "grade", "left")
    rows = rows.crossJoin(F.broadcast(base.limit(1)))
    has_grade = F.col("grade").isNotNull()
    return rows.select(
        "source_row_number", "loan_id",
        F.col("outstanding_principal").alias("ead"),
        F.when(has_grade, stressed_pd(F.col("is_default_strict"), F.col("benchmark_pd"), F.col("_m"))).alias("pd"),
        F.when(has_grade, F.col("benchmark_lgd")).alias("lgd"),
    )


def checked_open_book_loss(
    fact: DataFrame, benchmark: DataFrame, scenarios: DataFrame | ValidScenarios
) -> DataFrame:
    """Baseline expected loss of every open-book loan, invalid inputs labelled with a reason."""
    checked = checked_expected_loss(open_book_baseline_inputs(fact, benchmark, scenarios))
    return checked.select("source_row_number", "loan_id", "ead", "pd", "lgd", "expected_loss", "reason")


def split_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) sides of a labelled expected-loss table."""
    return checked.where(F.col("reason").isNull()), checked.where(F.col("reason").isNotNull())


def expected_loss_contribution(detail: DataFrame) -> DataFrame:
    """Each grade's, status's and vintage's share of scenario expected loss and exposure."""
    dims = {"grade": F.col("grade"), "status": F.col("loan_status"), "vintage": F.col("issue_year").cast("string")}
    staged = detail.select(
        "scenario_key", "exposure_at_default", "expected_loss", *[c.alias(f"_dim_{t}") for t, c in dims.items()]
    )
    stacked = staged.unpivot(
        ["scenario_key", "exposure_at_default", "expected_loss"], [f"_dim_{t}" for t in dims],
        "segment_type", "segment_value",
    ).withColumn("segment_type", F.substring("segment_type", 6, 64))
    agg = stacked.groupBy("scenario_key", "segment_type", "segment_value").agg(
        F.sum("exposure_at_default").alias("exposure_at_default"), F.sum("expected_loss").alias("expected_loss")
    )
    per = Window.partitionBy("scenario_key", "segment_type")
    return agg.withColumns({
        "_el": F.sum("expected_loss").over(per), "_ead": F.sum("exposure_at_default").over(per),
    }).where(F.col("segment_value").isNotNull()).select(
        "scenario_key", "segment_type", "segment_value", "exposure_at_default", "expected_loss",
        safe_ratio("expected_loss", "_el").alias("expected_loss_share"),
        safe_ratio("exposure_at_default", "_ead").alias("exposure_share"),
    )


def high_risk_exposure(detail: DataFrame, scenarios: DataFrame, grades: Sequence[str] = ("E", "F", "G")) -> DataFrame:
    """Open-book exposure and expected loss in the high-risk grades, one row for each of ``scenarios``.

    ``detail`` comes from :func:`expected_loss_scenarios`. Without scorable loans counts are 0
    and sums NULL.
    """
    tail = F.col("grade").isin(*grades)
    agg = scenarios.select("scenario_key").join(detail, "scenario_key", "left").groupBy("scenario_key").agg(
        F.coalesce(sum_where(tail, "loans"), F.lit(0).cast("long")).alias("high_risk_loans"),
        sum_where(tail, "exposure_at_default").alias("high_risk_ead"),
        sum_where(tail, "expected_loss").alias("high_risk_expected_loss"),
        F.sum("exposure_at_default").alias("total_ead"),
        F.sum("expected_loss").alias("total_expected_loss"),
    )
    return agg.select(
        "scenario_key", "high_risk_loans", "high_risk_ead", "high_risk_expected_loss", "total_ead",
        "total_expected_loss",
        safe_ratio("high_risk_ead", "total_ead").alias("high_risk_ead_share"),
        safe_ratio("high_risk_expected_loss", "total_expected_loss").alias("high_risk_el_share"),
    )


DEFAULT_MULTIPLIER_GRID = tuple(round(1.0 + 0.1 * i, 10) for i in range(21))


def stress_sensitivity_curve(
    fact: DataFrame, benchmark: DataFrame | None = None, multipliers: Sequence[float] = DEFAULT_MULTIPLIER_GRID
) -> DataFrame:
    """Expected loss of the scorable book over a grid of PD multipliers."""
    if not multipliers or any(not (m > 0) for m in multipliers):
        raise ValueError("multipliers must be a non-empty list of positive numbers")
    spark = fact.sparkSession
    grid = spark.createDataFrame([(float(m),) for m in dict.fromkeys(multipliers)], "pd_multiplier double")
    cells = scorable_exposure_cells(fact, benchmark).crossJoin(F.broadcast(grid))
    pd = stressed_pd(F.col("is_default_strict"), F.col("benchmark_pd"), F.col("pd_multiplier"))
    cells = cells.withColumn("_pd", pd)
    agg = cells.groupBy("pd_multiplier").agg(
        F.sum("loans").alias("loans"),
        F.sum("ead").alias("exposure_at_default"),
        F.sum(F.col("ead") * F.col("_pd") * F.col("benchmark_lgd")).alias("expected_loss"),
        sum_where(F.col("_pd") == 1.0, "ead").alias("_capped"),
    )
    # An empty scorable book still has a row for each multiplier.
    agg = grid.join(agg, "pd_multiplier", "left").withColumn("loans", F.coalesce("loans", F.lit(0).cast("long")))
    return agg.select(
        "pd_multiplier", "loans", "exposure_at_default", "expected_loss",
        safe_ratio("expected_loss", "exposure_at_default").alias("expected_loss_rate"),
        F.coalesce(safe_ratio("_capped", "exposure_at_default"),
                   F.when(F.col("exposure_at_default") != 0, F.lit(0.0))).alias("capped_share"),
    )


def benchmark_pd_backtest(fact: DataFrame, benchmark: DataFrame) -> DataFrame:
    """In-sample back-test of the benchmark PD against observed defaults, by issue year."""
    hist = fact.where(in_population("benchmark")).select("issue_year", "grade", "is_default_strict")
    cells = hist.groupBy("issue_year", "grade").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("is_default_strict")).alias("d")
    ).join(benchmark.select("grade", "benchmark_pd"), "grade", "inner")
    p = F.col("benchmark_pd")
    # Per cell: sum of (p - y)^2 = d * (p - 1)^2 + (n - d) * p^2.
    agg = cells.groupBy("issue_year").agg(
        F.sum("n").alias("loans"),
        F.sum("d").alias("defaults"),
        F.sum(F.col("n") * p).alias("_p"),
        F.sum(F.col("d") * (p - 1) * (p - 1) + (F.col("n") - F.col("d")) * p * p).alias("_sq"),
    )
    return agg.select(
        "issue_year", "loans", "defaults",
        safe_ratio("defaults", "loans").alias("observed_rate"),
        safe_ratio("_p", "loans").alias("mean_benchmark_pd"),
        (safe_ratio("_p", "loans") - safe_ratio("defaults", "loans")).alias("calibration_gap"),
        safe_ratio("_sq", "loans").alias("brier"),
    )
