"""Borrower-level expected loss: its laws, its benchmark side, and calibration on years no step has seen."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.operators import borrower_loss, models


def test_borrower_level_loss_keeps_its_laws(spark, sf001):
    rows = jobs.borrower_level_expected_loss(spark, sf001).collect()
    scored = jobs.score_open_book(spark, sf001).groupBy("scenario_key", "grade").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("outstanding_principal").alias("ead"), F.sum("expected_loss").alias("loss"), F.first("scenario_lgd").alias("lgd"),
        F.first("pd_multiplier").alias("multiplier"),
    ).collect()
    expected = {(r.scenario_key, r.grade): r for r in scored}
    assert {(r.scenario_key, r.grade) for r in rows} == expected.keys()
    rising = defaultdict(list)
    for r in rows:
        e = expected[r.scenario_key, r.grade]
        assert (r.loans, r.exposure_at_default, r.benchmark_expected_loss, r.scenario_lgd) == pytest.approx((e.loans, e.ead, e.loss, e.lgd))
        assert 0 <= r.exposure_weighted_model_pd <= 1
        assert r.model_expected_loss == pytest.approx(r.exposure_at_default * r.exposure_weighted_model_pd * r.scenario_lgd)
        rising[r.grade].append((e.multiplier, r.model_expected_loss))
    assert all([x for _, x in sorted(pairs)] == sorted(x for _, x in pairs) for pairs in rising.values())


def test_calibration_holds_on_later_years(spark, sf001):
    population = models.model_population(jobs.fact_subset(spark, sf001, jobs.RAW_FOR_MODELS)).cache()
    scores = models.fit_logistic(population, reg_params=(0.01,)).score(population).cache()
    calibration = borrower_loss.fit_calibration(scores.where("split = 'validation'"))
    unseen = borrower_loss.calibrate(scores.where("split = 'test'"), calibration).select("predicted_pd", "model_pd", "y").collect()
    unseen.sort(key=lambda r: r.predicted_pd)
    assert all(a.model_pd <= b.model_pd + 1e-12 for a, b in zip(unseen, unseen[1:]))
    fifths = [unseen[k * len(unseen) // 5 : (k + 1) * len(unseen) // 5] for k in range(5)]
    mean = lambda rows, c: sum(r[c] for r in rows) / len(rows)
    error = sum(abs(mean(part, "model_pd") - mean(part, "y")) for part in fifths) / 5
    assert error < 0.08
    assert borrower_loss.fit_calibration(scores.limit(0)) is None
