"""Expected loss of the open book from each borrower's own default probability.

A default model ranks borrowers, but its probabilities are those of the years it learned from.
They are therefore calibrated on a later year by a rising step function, which keeps the
ranking. Loss given default stays that of the grade.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.measures import safe_ratio
from creditlens.operators.fact import in_population
from creditlens.operators.loss import ValidScenarios, stressed_pd
from creditlens.operators.models import FittedModel, origination_features

#: Scores are grouped to this precision before the step function is fitted, which bounds its input.
SCORE_DIGITS = 5


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel | None:
    """Fit default rates that never fall as ``predicted_pd`` rises, on scored loans with outcome ``y``.

    These loans should be issued later than those the model learned from. Without any, scores stay as they are.
    """
    cells = scores.groupBy(F.round("predicted_pd", SCORE_DIGITS).alias("predicted_pd")).agg(
        F.avg("y").alias("rate"), F.count(F.lit(1)).cast("double").alias("loans")
    )
    if cells.isEmpty():
        return None
    return IsotonicRegression(featuresCol="predicted_pd", labelCol="rate", weightCol="loans", predictionCol="model_pd").fit(cells)


def calibrate(scores: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``model_pd``, the calibrated ``predicted_pd``."""
    return calibration.transform(scores) if calibration else scores.withColumn("model_pd", F.col("predicted_pd"))


def score_scorable_loans(fact: DataFrame, model: FittedModel, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """The scorable open book with each loan's calibrated default probability; missing features drop no loan."""
    kept = ["source_row_number", "loan_id", "grade", "outstanding_principal", "is_default_strict"]
    rows = fact.where(in_population("scorable")).select(*kept[:2], *kept[3:], *origination_features())
    return calibrate(model.score(rows, kept), calibration).drop("predicted_pd")


def borrower_level_expected_loss(loans: DataFrame, benchmark: DataFrame, scenarios: ValidScenarios) -> DataFrame:
    """Expected loss per scenario and grade from ``model_pd``, compared with that of the grade's benchmark."""
    rows = loans.join(benchmark.select("grade", "benchmark_pd", "benchmark_lgd"), "grade").crossJoin(scenarios.for_join())
    stressed = lambda pd: stressed_pd(F.col("is_default_strict"), F.col(pd), F.col("pd_multiplier"))
    exposure = F.col("outstanding_principal")
    sums = rows.groupBy("scenario_key", "grade").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(exposure).alias("exposure_at_default"), F.first("benchmark_lgd").alias("scenario_lgd"),
        F.sum(exposure * stressed("benchmark_pd") * F.col("benchmark_lgd")).alias("benchmark_expected_loss"), F.sum(exposure * stressed("model_pd")).alias("defaulting"),
    )
    model_loss = F.col("defaulting") * F.col("scenario_lgd")
    return sums.select(
        "scenario_key", "grade", "loans", "exposure_at_default", "scenario_lgd", "benchmark_expected_loss", model_loss.alias("model_expected_loss"),
        safe_ratio("defaulting", "exposure_at_default").alias("exposure_weighted_model_pd"), (model_loss - F.col("benchmark_expected_loss")).alias("expected_loss_change"),
    )
