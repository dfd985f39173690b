"""Default models: quality bounds on the test split, and exact metrics against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.operators import models


@pytest.fixture(scope="module")
def population(spark, sf001):
    return jobs._model_population(spark, sf001)


@pytest.fixture(scope="module", params=["logistic", "challenger"])
def scores(request, population):
    fitted = models.fit_logistic(population) if request.param == "logistic" else models.fit_gradient_boosted(population)
    return fitted.score(population).cache()


def _brute_auc_ap(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    ap = 0.0
    for p in pos:
        at_least = [y for s, y in rows if s >= p]
        ap += sum(at_least) / len(at_least)
    return auc, ap / len(pos)


def test_quality_bounds(population, scores):
    test = scores.where(F.col("split") == "test")
    m = {r["split"]: r for r in models.model_metrics(scores).collect()}["test"]
    bound = models.grade_rank_auc(population) - 0.01
    assert m["roc_auc"] >= bound
    train_rate = population.where(F.col("split") == "train").agg(F.avg("y")).first()[0]
    base = test.agg(F.avg((F.lit(train_rate) - F.col("y")) ** 2)).first()[0]
    assert m["brier"] < base
    assert test.where((F.col("predicted_pd") < 0) | (F.col("predicted_pd") > 1)).count() == 0
    assert scores.count() == population.count()


def test_metrics_are_exact(scores):
    m = {r["split"]: r for r in models.model_metrics(scores).collect()}
    for split in ("validation", "test"):
        rows = [(r["predicted_pd"], r["y"]) for r in scores.where(F.col("split") == split).collect()]
        auc, ap = _brute_auc_ap(rows)
        assert math.isclose(m[split]["roc_auc"], auc, rel_tol=1e-9)
        assert math.isclose(m[split]["pr_auc"], ap, rel_tol=1e-9)
        brier = sum((p - y) ** 2 for p, y in rows) / len(rows)
        assert math.isclose(m[split]["brier"], brier, rel_tol=1e-9)


def test_deciles_and_capacities(scores):
    test = scores.where(F.col("split") == "test")
    n = test.count()
    lift = models.risk_decile_lift(scores).orderBy("decile").collect()
    sizes = [r["loans"] for r in lift]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert math.isclose(sum(r["capture"] for r in lift), 1.0) and math.isclose(lift[-1]["cumulative_capture"], 1.0)
    ordered = sorted(((r["predicted_pd"], r["source_row_number"], r["y"]) for r in test.collect()),
                     key=lambda t: (-t[0], t[1]))
    assert lift[0]["defaults"] == sum(y for _, _, y in ordered[: sizes[0]])
    caps = models.review_capacity_thresholds(scores).orderBy("capacity").collect()
    for r in caps:
        k = math.ceil(r["capacity"] * n)
        assert r["reviewed_loans"] == k
        assert r["defaults_caught"] == sum(y for _, _, y in ordered[:k])
        assert r["threshold"] == ordered[k - 1][0]
    assert [r["recall"] for r in caps] == sorted(r["recall"] for r in caps)


def test_drift_and_yearly(scores):
    psi = models.score_drift_psi(scores).collect()
    assert psi and all(r["psi"] >= 0 for r in psi)
    years = models.actual_vs_predicted_by_year(scores).collect()
    assert sum(r["loans"] for r in years) == scores.count()


def test_model_is_stored_and_reloads(spark, population, tmp_path):
    fitted = models.fit_logistic(population)
    models.store_model(fitted, str(tmp_path / "m"))
    again = models.load_model(str(tmp_path / "m"))
    a = fitted.score(population).orderBy("source_row_number").select("predicted_pd").collect()
    b = again.score(population).orderBy("source_row_number").select("predicted_pd").collect()
    assert all(math.isclose(x[0], y[0], rel_tol=1e-12) for x, y in zip(a, b))
    coefs = models.logistic_coefficients(fitted).collect()
    assert coefs[0]["feature"] == "(intercept)" and any(r["feature"].startswith("purpose=") for r in coefs)
