"""Default models on the fully matured book, and the measures used to evaluate them.

The model population is the fully matured fact rows with label ``y`` = default. Rows are
split by issue year (train up to 2013, validation 2014, test 2015 on). Features use only
what is known at origination. Both models are Spark ML estimators, so fitting and scoring
run distributed; regularisation or tree size is chosen on the validation split.

Discrimination measures are exact: ROC-AUC (ties count one half) and average precision are
computed from score-level positive and negative counts with running sums over the sorted
scores (:mod:`creditlens.operators.ranking`), and deciles and review capacities come from
exact global positions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import safe_ratio
from creditlens.operators.fact import in_population
from creditlens.operators.ranking import prefix_sums
from creditlens.plans import storage

# A compact origination feature set: a one-hot purpose, and ordinal or continuous terms for
# sub-grade, rate, term, income, debt-to-income and amount. Wider one-hot sets (state,
# bands) add little over rate and sub-grade and overfit small books.
CATEGORICAL_FEATURES = ("purpose",)
NUMERIC_FEATURES = (
    "sub_grade_rank", "interest_rate", "long_term", "log_funded_amount", "log_annual_income", "dti",
)
GRADE_LETTERS = "ABCDEFG"


@dataclass(frozen=True)
class TemporalSplit:
    train_last_year: int = 2013
    validation_year: int = 2014
    test_first_year: int = 2015

    def column(self) -> Column:
        y = F.col("issue_year")
        return (
            F.when(y <= self.train_last_year, F.lit("train"))
            .when(y == self.validation_year, F.lit("validation"))
            .when(y >= self.test_first_year, F.lit("test"))
        )


def model_population(fact: DataFrame, split: TemporalSplit = TemporalSplit()) -> DataFrame:
    """Fully matured loans with label, split and origination features (raw, before encoding)."""
    rows = fact.where(in_population("fully_matured")).select(
        "source_row_number", "issue_year",
        F.when(F.col("is_default_strict"), 1).otherwise(0).cast("int").alias("y"),
        split.column().alias("split"),
        *origination_features(),
    )
    return rows.where(F.col("split").isNotNull())


def origination_features() -> list[Column]:
    """The raw features of a fact row, all of them known when the loan was issued."""
    return [
        F.col("grade"), F.col("purpose"),
        sub_grade_rank().alias("sub_grade_rank"),
        F.col("interest_rate"),
        (F.col("term_months") == 60).cast("double").alias("long_term"),
        F.log1p(F.greatest(F.col("funded_amount"), F.lit(0.0))).alias("log_funded_amount"),
        F.log1p(F.greatest(F.col("annual_income"), F.lit(0.0))).alias("log_annual_income"),
        F.least(F.greatest(F.col("dti"), F.lit(0.0)), F.lit(100.0)).alias("dti"),
    ]


def sub_grade_rank() -> Column:
    """1 for A1 up to 35 for G5; the grade alone when the digit is missing; NULL without a grade."""
    letter = F.instr(F.lit(GRADE_LETTERS), F.col("grade"))
    digit = F.substring(F.col("sub_grade"), 2, 1).try_cast("int")
    g = F.when(letter > 0, letter)
    return ((g - 1) * 5 + F.coalesce(digit, F.lit(3))).cast("double")


def _fill_numeric(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Impute numeric features with train medians and add a missing-value indicator each."""
    out = {}
    for c in NUMERIC_FEATURES:
        out[f"{c}_missing"] = F.col(c).isNull().cast("double")
        out[f"{c}_filled"] = F.coalesce(F.col(c).cast("double"), F.lit(float(medians.get(c) or 0.0)))
    cats = {c: F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORICAL_FEATURES}
    return df.withColumns(out).withColumns(cats)


def _train_medians(train: DataFrame) -> dict[str, float]:
    qs = train.approxQuantile(list(NUMERIC_FEATURES), [0.5], 0.001)
    return {c: (q[0] if q else 0.0) for c, q in zip(NUMERIC_FEATURES, qs)}


def _encoder_stages() -> tuple[list, list[str]]:
    stages, vec_cols = [], []
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        vec_cols.append(f"{c}_vec")
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=vec_cols,
                                handleInvalid="keep", dropLast=True))
    numeric = [f"{c}_filled" for c in NUMERIC_FEATURES] + [f"{c}_missing" for c in NUMERIC_FEATURES]
    return stages, vec_cols + numeric


@dataclass
class FittedModel:
    """A fitted pipeline, its choice of hyper-parameter and the train medians it imputes with."""

    pipeline: PipelineModel
    medians: dict[str, float]
    chosen: dict
    feature_names: list[str] = field(default_factory=list)

    def score(self, population: DataFrame, keep: Sequence[str] = ("source_row_number", "issue_year", "split", "y")) -> DataFrame:
        """``predicted_pd`` of every row beside the columns to ``keep``."""
        scored = self.pipeline.transform(_fill_numeric(population, self.medians))
        return scored.select(*keep, vector_to_array("probability")[1].alias("predicted_pd"))


def _feature_names(model: PipelineModel, numeric: list[str]) -> list[str]:
    names = []
    for stage in model.stages:
        if hasattr(stage, "labels") and hasattr(stage, "getInputCol"):
            col = stage.getInputCol()
            # The indexer keeps one extra level for unseen values; one-hot drops only its own
            # trailing invalid level, so each label plus that extra level get a coefficient.
            names.extend(f"{col}={lab}" for lab in list(stage.labels))
            names.append(f"{col}=(unseen)")
    return names + numeric


def _fit(population: DataFrame, make_estimator, grid: Sequence[dict]) -> FittedModel:
    train = population.where(F.col("split") == "train")
    medians = _train_medians(train)
    stages, features = _encoder_stages()
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    train_f = _fill_numeric(train, medians).withColumn("label", F.col("y").cast("double"))
    valid_f = _fill_numeric(population.where(F.col("split") == "validation"), medians).withColumn(
        "label", F.col("y").cast("double"))
    best = None
    for params in grid:
        pipe = Pipeline(stages=[*stages, assembler, *make_estimator(**params)])
        model = pipe.fit(train_f)
        if len(grid) == 1:
            best = (model, params, None)
            break
        # Validation Brier score: rewards calibration as well as ranking.
        p1 = vector_to_array("probability")[1]
        brier = model.transform(valid_f).agg(F.avg((p1 - F.col("label")) * (p1 - F.col("label")))).first()[0]
        brier = float("inf") if brier is None else brier
        if best is None or brier < best[2]:
            best = (model, params, brier)
    model, params, auc = best
    numeric = [f"{c}_filled" for c in NUMERIC_FEATURES] + [f"{c}_missing" for c in NUMERIC_FEATURES]
    return FittedModel(model, medians, {"params": params, "validation_brier": auc}, _feature_names(model, numeric))


def fit_logistic(population: DataFrame, reg_params: Sequence[float] = (0.001, 0.01, 0.03, 0.1)) -> FittedModel:
    """Logistic regression on standardised features; regularisation chosen on validation."""
    def make(reg: float):
        return [
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                               maxIter=100, tol=1e-7),
        ]
    return _fit(population, make, [{"reg": r} for r in reg_params])


def fit_gradient_boosted(population: DataFrame, depths: Sequence[int] = (2, 3), iterations: int = 40) -> FittedModel:
    """Gradient-boosted trees challenger; depth chosen on validation."""
    def make(depth: int):
        return [GBTClassifier(featuresCol="raw_features", labelCol="label", maxDepth=depth, maxIter=iterations,
                              stepSize=0.05, seed=7, subsamplingRate=0.8, minInstancesPerNode=20)]
    return _fit(population, make, [{"depth": d} for d in depths])


def logistic_coefficients(fitted: FittedModel) -> DataFrame:
    """(feature, coefficient) of a fitted logistic model, on the standardised scale, plus intercept."""
    lr = fitted.pipeline.stages[-1]
    spark = SparkSession.getActiveSession()
    coefs = list(lr.coefficients.toArray())
    names = fitted.feature_names if len(fitted.feature_names) == len(coefs) else [f"f{i}" for i in range(len(coefs))]
    rows = [("(intercept)", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def store_model(fitted: FittedModel, path: str) -> None:
    """Save the pipeline and its imputation medians and choice under ``path``."""
    spark = SparkSession.getActiveSession()
    fitted.pipeline.write().overwrite().save(f"{path}/pipeline")
    storage.write_text(spark, f"{path}/settings.json", json.dumps(
        {"medians": fitted.medians, "chosen": fitted.chosen, "features": fitted.feature_names}, sort_keys=True))


def load_model(path: str) -> FittedModel:
    spark = SparkSession.getActiveSession()
    settings = json.loads(storage.read_text(spark, f"{path}/settings.json"))
    return FittedModel(PipelineModel.load(f"{path}/pipeline"), settings["medians"], settings["chosen"],
                       settings["features"])


# Measures over scored loans: columns split, y, predicted_pd (and source_row_number, issue_year).

def _score_cells(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores.groupBy(*keys, "predicted_pd").agg(
        F.sum("y").cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg"),
    ).withColumn("n", F.col("pos") + F.col("neg"))


def model_metrics(scores: DataFrame) -> DataFrame:
    """Per split: counts, calibration, Brier score, exact ROC-AUC and average precision."""
    basic = scores.groupBy("split").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("y").cast("long").alias("defaults"),
        F.avg("predicted_pd").alias("mean_predicted_pd"),
        F.avg((F.col("predicted_pd") - F.col("y")) * (F.col("predicted_pd") - F.col("y"))).alias("brier"),
    )
    cells = _score_cells(scores, ["split"])
    ordered = prefix_sums(cells, [F.col("split"), F.col("predicted_pd")], ["pos", "neg", "n"])
    # Running sums are global; subtract what earlier splits contributed.
    split_totals = cells.groupBy("split").agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.sum("n").alias("_T"))
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    split_totals = split_totals.withColumns({
        "_p0": F.coalesce(F.sum("_P").over(earlier), F.lit(0)),
        "_q0": F.coalesce(F.sum("_N").over(earlier), F.lit(0)),
        "_t0": F.coalesce(F.sum("_T").over(earlier), F.lit(0)),
    })
    j = ordered.join(F.broadcast(split_totals), "split")
    neg_below = F.col("_before_neg") - F.col("_q0")
    pos_below = F.col("_before_pos") - F.col("_p0")
    n_below = F.col("_before_n") - F.col("_t0")
    parts = j.groupBy("split").agg(
        F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg"))).alias("_u"),
        F.sum(F.col("pos") * ((F.col("_P") - pos_below) / (F.col("_T") - n_below))).alias("_ap"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"),
    )
    out = basic.join(parts, "split", "left")
    has_both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return out.select(
        "split", "loans", "defaults",
        safe_ratio("defaults", "loans").alias("observed_rate"),
        "mean_predicted_pd",
        (F.col("mean_predicted_pd") - safe_ratio("defaults", "loans")).alias("calibration_gap"),
        "brier",
        F.when(has_both, F.col("_u") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
        F.when(has_both, F.col("_ap") / F.col("_P")).alias("pr_auc"),
    )


def ranked_test(scores: DataFrame) -> DataFrame:
    """Test loans with ``_position``: 0 for the highest predicted_pd, ties by source_row_number."""
    test = scores.where(F.col("split") == "test").select("source_row_number", "y", "predicted_pd")
    return prefix_sums(test, [F.col("predicted_pd").desc(), F.col("source_row_number").asc()])


def risk_decile_lift(scores: DataFrame, groups: int = 10) -> DataFrame:
    """Default capture and lift per risk decile of the test split."""
    ranked = ranked_test(scores)
    n = ranked.agg(F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_d"))
    j = ranked.crossJoin(F.broadcast(n))
    q = F.floor(F.col("_n") / groups)
    r = F.col("_n") - q * groups
    big = r * (q + 1)
    pos = F.col("_position")
    decile = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / q)) + 1
    agg = j.withColumn("decile", decile.cast("int")).groupBy("decile").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("y").cast("long").alias("defaults"),
        F.min("predicted_pd").alias("min_score"), F.max("predicted_pd").alias("max_score"),
        F.first("_n").alias("_n"), F.first("_d").alias("_d"),
    )
    cum = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select(
        "decile", "loans", "defaults", safe_ratio("defaults", "loans").alias("default_rate"),
        "min_score", "max_score",
        safe_ratio("defaults", "_d").alias("capture"),
        safe_ratio(F.sum("defaults").over(cum), F.col("_d")).alias("cumulative_capture"),
        safe_ratio(safe_ratio("defaults", "loans"), safe_ratio("_d", "_n")).alias("lift"),
    )


def review_capacity_thresholds(scores: DataFrame, capacities: Sequence[float] = (0.05, 0.10, 0.20)) -> DataFrame:
    """What reviewing only the riskiest share of test loans catches, per capacity."""
    spark = scores.sparkSession
    ranked = ranked_test(scores)
    n = ranked.agg(F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_d"))
    caps = spark.createDataFrame([(float(c),) for c in capacities], "capacity double")
    k = F.ceil(F.col("capacity") * F.col("_n"))
    reviewed = ranked.crossJoin(F.broadcast(n)).crossJoin(F.broadcast(caps)).where(F.col("_position") < k)
    agg = reviewed.groupBy("capacity").agg(
        F.count(F.lit(1)).alias("reviewed_loans"), F.min("predicted_pd").alias("threshold"),
        F.sum("y").cast("long").alias("defaults_caught"), F.first("_d").alias("_d"),
    )
    return caps.join(agg, "capacity", "left").select(
        "capacity", F.coalesce("reviewed_loans", F.lit(0)).cast("long").alias("reviewed_loans"), "threshold",
        F.coalesce("defaults_caught", F.lit(0)).cast("long").alias("defaults_caught"),
        safe_ratio("defaults_caught", "reviewed_loans").alias("precision"),
        safe_ratio("defaults_caught", "_d").alias("recall"),
    )


def actual_vs_predicted_by_year(scores: DataFrame) -> DataFrame:
    """Observed against mean predicted default rate per issue year."""
    agg = scores.groupBy("issue_year").agg(
        F.first("split").alias("split"), F.count(F.lit(1)).alias("loans"), F.sum("y").cast("long").alias("defaults"),
        F.avg("predicted_pd").alias("mean_predicted_pd"),
        F.avg((F.col("predicted_pd") - F.col("y")) * (F.col("predicted_pd") - F.col("y"))).alias("brier"),
    )
    obs = safe_ratio("defaults", "loans")
    return agg.select(
        "issue_year", "split", "loans", "defaults", obs.alias("observed_rate"), "mean_predicted_pd",
        (F.lit(100.0) * (F.col("mean_predicted_pd") - obs)).alias("gap_pp"), "brier",
    )


def score_drift_psi(scores: DataFrame, bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """PSI of the score distribution of each non-train issue year against the train split."""
    train = scores.where(F.col("split") == "train")
    probs = [i / bins for i in range(1, bins)]
    cuts = train.agg(F.percentile_approx("predicted_pd", probs, 100000).alias("_cuts"))
    binned = scores.crossJoin(F.broadcast(cuts)).withColumn(
        "_bin", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("predicted_pd")))
    )
    base = binned.where(F.col("split") == "train").groupBy("_bin").agg(F.count(F.lit(1)).alias("_e_n"))
    base = base.withColumn("_e", F.col("_e_n") / F.sum("_e_n").over(Window.partitionBy()))
    years = binned.where(F.col("split") != "train").groupBy("issue_year", "_bin").agg(F.count(F.lit(1)).alias("_a_n"))
    years = years.withColumn("_a", F.col("_a_n") / F.sum("_a_n").over(Window.partitionBy("issue_year")))
    grid = years.select("issue_year").distinct().crossJoin(F.broadcast(
        scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("_bin"))))
    cells = grid.join(years, ["issue_year", "_bin"], "left").join(F.broadcast(base), "_bin", "left")
    a = F.greatest(F.coalesce(F.col("_a"), F.lit(0.0)), F.lit(floor))
    e = F.greatest(F.coalesce(F.col("_e"), F.lit(0.0)), F.lit(floor))
    psi = cells.groupBy("issue_year").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"), F.sum(F.coalesce("_a_n", F.lit(0))).cast("long").alias("loans"),
    )
    return psi.select("issue_year", "loans", "psi")


def grade_rank_auc(population: DataFrame, split: str = "test") -> float | None:
    """ROC-AUC of ranking loans by grade (A safest): the bound a model must reach."""
    rows = population.where((F.col("split") == split) & F.col("grade").isNotNull())
    letters = "ABCDEFG"
    score = (F.instr(F.lit(letters), F.col("grade")).cast("double"))
    scored = rows.select("y", F.col("source_row_number"), F.lit(split).alias("split"), score.alias("predicted_pd"))
    m = model_metrics(scored).first()
    return None if m is None or m["roc_auc"] is None or math.isnan(m["roc_auc"]) else float(m["roc_auc"])
