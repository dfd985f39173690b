"""Edge cases of parsing, flags, waterfall, bands, numbering, scoring and review ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.functions.parsing import parse_decimal, parse_month_date, parse_term_months
from creditlens.operators import fact, loss, review
from creditlens.operators.identity import assign_row_numbers


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    got = _one_col(spark, ["15000", " 12.5 ", "1d", "1,000", "", None, "n/a", "12k", "NaN", "Infinity", "-1", "999",
                           "1e3", ".5", "5."], parse_decimal)
    assert got == [15000.0, 12.5, None, None, None, None, None, None, None, None, -1.0, 999.0, 1000.0, 0.5, 5.0]
    assert _one_col(spark, ["13.56%", "13%", " 9.5 % "], lambda c: parse_decimal(c, strip="%")) == [13.56, 13.0, 9.5]


def test_terms(spark):
    got = _one_col(spark, [" 36 months", " 60 Months", "48 months", "36", "", None, "x60x36"], parse_term_months)
    assert got == [36, 60, None, 36, None, None, 60]


def test_month_dates(spark):
    got = _one_col(spark, ["Jun-2013", " Feb-11 ", "Feb-99", "Jan-69", "Dec-68", "zzz", "2013-06", "Jun 2013", "", None,
                           "jun-2013", "Jun-201"], parse_month_date)
    assert got == [dt.date(2013, 6, 1), dt.date(2011, 2, 1), dt.date(1999, 2, 1), dt.date(1969, 1, 1),
                   dt.date(2068, 12, 1), None, None, None, None, None, None, None]


def test_flags_and_waterfall(spark):
    rows = [("Charged Off", 0.0, 1000.0, 200.0, 300.0, 100.0), ("Charged Off", 0.0, 1000.0, 900.0, 500.0, 0.0),
            ("Current", 0.0, 1000.0, 0.0, 0.0, 0.0), (None, 5.0, 1.0, 0.0, 0.0, 0.0), ("current", 5.0, 1.0, 0.0, 0.0, 0.0),
            ("Default", None, 1.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "loan_status string, outstanding_principal double, funded_amount double, "
                                     "principal_received double, recoveries double, collection_recovery_fee double")
    df = df.withColumn("total_payment", F.lit(0.0))
    out = fact.add_loss_waterfall(fact.classify_status(df)).collect()
    # Fee above recoveries: net recovery 0; recovery above shortfall: capped, no loss.
    assert out[0]["net_recovery"] == 200 and out[0]["gross_principal_shortfall"] == 800
    assert out[0]["net_credit_loss"] == 600
    assert out[1]["principal_recovery_applied"] == 100 and out[1]["net_credit_loss"] == 0
    # Open status with zero balance is not open.
    assert out[2]["is_open_book"] is False
    # NULL status: NULL flags, open NULL with a positive balance; unknown text gives false.
    assert out[3]["is_default_strict"] is None and out[3]["is_open_book"] is None
    assert out[4]["is_default_strict"] is False and out[4]["is_open_book"] is False
    assert out[5]["is_open_book"] is False and out[5]["net_credit_loss"] == 0


def test_band_edges(spark):
    b = fact.band_expression(F.col("v"), (10, 15, 20), ("<10%", "10-14.99%", "15-19.99%", "20%+"))
    df = spark.createDataFrame([(x,) for x in (9.99, 10.0, 14.99, 15.0, 20.0, -3.0, None)], "v double")
    assert [r[0] for r in df.select(b).collect()] == ["<10%", "10-14.99%", "10-14.99%", "15-19.99%", "20%+", "<10%", None]


def _brute_numbers(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    return {i + 1: r for i, r in enumerate(ordered)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_row_numbers_match_file_order(spark, partitions):
    # Made-up landing keys: two files, a repeated line, a group of many copies.
    rows = [("b.csv", 5, "x")] + [("a.csv", i, f"r{i}") for i in range(2, 40)] + [("a.csv", 7, "r7")] \
        + [("c.csv", 3, "hot")] * 25
    df = spark.createDataFrame(rows, "source_file string, source_line bigint, v string").repartition(partitions)
    got = assign_row_numbers(df, bucket_width=8, chunk_size=4).collect()
    numbers = sorted(r["source_row_number"] for r in got)
    assert numbers == list(range(1, len(rows) + 1))
    brute = _brute_numbers(rows)
    for r in got:
        exp = brute[r["source_row_number"]]
        assert (r["source_file"], r["source_line"], r["v"]) == exp


def test_no_matured_history_scores_pd_one(spark):
    f = spark.createDataFrame(
        [(1, "1", "A", True, False, "Current", 100.0, False, False, False, False, 2018, 0.0, 0.0, 100.0)],
        "source_row_number long, loan_id string, grade string, is_open_book boolean, is_model_eligible boolean, "
        "loan_status string, outstanding_principal double, is_default_strict boolean, is_contractually_mature boolean, "
        "is_charged_off boolean, is_delinquent boolean, issue_year int, gross_principal_shortfall double, "
        "net_credit_loss double, funded_amount double",
    )
    bench = loss.grade_risk_benchmark(f)
    assert bench.first()["benchmark_pd"] is None
    scen = spark.createDataFrame([("baseline", "Base", 1.0)], "scenario_key string, scenario_name string, pd_multiplier double")
    scored = loss.score_open_book(f, bench, scen).first()
    assert scored["scenario_pd"] == 1.0 and abs(scored["expected_loss"] - 60.0) < 1e-9


def test_scenarios_validation(spark):
    scen = spark.createDataFrame(
        [("baseline", "Base", 1.0), ("x", None, 1.2), ("y", " ", 1.2), ("z", "Z", None), ("w", "W", -0.5), ("v", "V", float("nan"))],
        "scenario_key string, scenario_name string, pd_multiplier double",
    )
    reasons = {r["scenario_key"]: r["reason"] for r in loss.scenario_table(scen).collect()}
    assert reasons == {"baseline": None, "x": "missing_name", "y": "missing_name", "z": "missing_multiplier",
                       "w": "non_positive_multiplier", "v": "non_positive_multiplier"}
    with pytest.raises(loss.ScenarioError):
        loss.ValidScenarios(scen.where("scenario_key <> 'baseline'"))


def test_checked_expected_loss_rejects(spark):
    df = spark.createDataFrame([(100000.0, 0.10, 0.60), (1.0, 1.10, 0.5), (-1.0, 0.1, 0.5), (1.0, 0.1, 1.5), (None, 0.1, 0.5)],
                               "ead double, pd double, lgd double")
    out = loss.checked_expected_loss(df).collect()
    assert abs(out[0]["expected_loss"] - 6000.0) < 1e-9 and out[0]["reason"] is None
    assert [r["reason"] for r in out[1:]] == ["pd_out_of_range", "negative_ead", "lgd_out_of_range", "missing_input"]
    assert all(r["expected_loss"] is None for r in out[1:])
    with pytest.raises(Exception):
        loss.checked_expected_loss(df, on_invalid="raise").collect()


def test_review_ties_and_zero_rates(spark):
    seg = spark.createDataFrame(
        [("grade", "B", 2000, 0.0), ("grade", "A", 2000, 0.0), ("grade", "C", 2000, 0.2), ("grade", "D", 2000, 0.2),
         ("term", "36", 5000, 0.1)],
        "segment_type string, segment_value string, loans long, default_rate double",
    )
    r = review.segment_extremes(seg).collect()
    assert len(r) == 1 and r[0]["low_segment"] == "A" and r[0]["high_segment"] == "C" and r[0]["risk_multiple"] == 0.0
    ob = seg.select("segment_type", "segment_value", "loans", F.col("default_rate").alias("delinquent_exposure_rate"))
    d = review.delinquency_spread(ob).first()
    assert d["low_grade"] == "A" and d["high_grade"] == "C" and d["spread_multiple"] is None
    rates = spark.createDataFrame([(2015, 0.15, 0.20), (2016, 0.0, 0.1), (2017, None, 0.1)], "y int, b double, c double")
    cmp = {x["y"]: x for x in review.compare_rates(rates, "b", "c").collect()}
    assert abs(cmp[2015]["change_percentage_points"] - 5.0) < 1e-9 and abs(cmp[2015]["relative_change"] - 1 / 3) < 1e-12
    assert cmp[2016]["relative_change"] is None and cmp[2017]["change_percentage_points"] is None


def test_greatest_before_and_positions_over_many_partitions(spark):
    from creditlens.operators.ranking import greatest_before, prefix_sums

    # Made-up keyed rows: one hot group spread over many partitions, and small groups.
    rows = [("hot", i, f"h{i % 3}") for i in range(200)] + [(f"k{j}", i, f"v{i}") for j in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o long, v string").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r["g"], r["o"]): r["top"] for r in greatest_before(df, "g", [F.col("o")], "v", "top").collect()}
        pos = {(r["g"], r["o"]): (r["_position"], r["_before_o"])
               for r in prefix_sums(df, [F.col("g"), F.col("o")], ["o"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    running = 0
    for i, (g, o, v) in enumerate(ordered):
        assert got[(g, o)] == max((r[2] for r in ordered[:i] if r[0] == g), default=None)
        assert pos[(g, o)] == (i, running)
        running += o
