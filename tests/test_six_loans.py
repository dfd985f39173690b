"""The six-loan book worked through by hand: every mart, expected loss and control value."""

import datetime as dt
import math

import pytest

from creditlens.operators import controls, fact, loss, marts, review
from creditlens.policy import LANDING_COLUMNS, REQUIRED_COLUMNS

# Made-up loans for the test: id, status, issued, term, sub-grade, rate, funded, outstanding,
# paid, principal, interest, income, dti, purpose, state.
LOANS = [
    ("1", "Fully Paid", "Jan-2012", " 36 months", "A3", "8.5", "10000", "0", "11200", "10000", "1200", "70000", "12", "credit_card", "CA"),
    ("2", "Charged Off", "Jun-2013", " 36 months", "C2", "14", "15000", "0", "8000", "6000", "1500", "55000", "21", "debt_consolidation", "TX"),
    ("3", "Fully Paid", "Jan-2014", " 60 months", "D4", "18", "20000", "0", "24000", "20000", "4000", "62000", "25", "home_improvement", "NY"),
    ("4", "Current", "Jan-2018", " 36 months", "B2", "11", "12000", "8000", "5000", "4000", "1000", "80000", "16", "credit_card", "CA"),
    ("5", "Late (31-120 days)", "Mar-2013", " 36 months", "C5", "16", "8000", "6000", "2500", "2000", "500", "45000", "28", "small_business", "FL"),
    ("6", "Default", "Jan-2012", " 60 months", "E3", "21", "25000", "15000", "13000", "10000", "3000", "90000", "31", "debt_consolidation", "NJ"),
]


def _tape(spark):
    rows = []
    for i, (lid, status, issued, term, sub, rate, funded, out, paid, prin, intr, inc, dti, purpose, state) in enumerate(LOANS):
        late, rec, fee = ("50", "450", "50") if lid == "2" else ("0", "0", "0")
        rec_d = {
            "id": lid, "loan_amnt": funded, "funded_amnt": funded, "out_prncp": out, "term": term, "int_rate": rate,
            "grade": sub[0], "sub_grade": sub, "annual_inc": inc, "issue_d": issued, "loan_status": status,
            "purpose": purpose, "dti": dti, "addr_state": state, "earliest_cr_line": "Mar-2002",
            "total_pymnt": paid, "total_rec_prncp": prin, "total_rec_int": intr, "total_rec_late_fee": late,
            "recoveries": rec, "collection_recovery_fee": fee, "last_pymnt_d": "Dec-2014", "last_credit_pull_d": "Apr-2019",
        }
        rows.append(tuple(rec_d[c] for c in REQUIRED_COLUMNS) + ("sample.csv", i + 2, dt.datetime(2019, 4, 2)))
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", source_file string, source_line bigint, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def book(spark):
    tape = _tape(spark)
    f = fact.build_fact_loan(tape).cache()
    scen = spark.createDataFrame(
        [("baseline", "Baseline", 1.0), ("moderate", "Moderate Deterioration", 1.25), ("severe", "Severe Deterioration", 1.5)],
        "scenario_key string, scenario_name string, pd_multiplier double",
    )
    bench = loss.grade_risk_benchmark(f)
    detail = loss.expected_loss_scenarios(f, bench, scen)
    return {"fact": f, "bench": bench, "detail": detail, "summary": loss.expected_loss_summary(detail), "scen": scen}


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_fact_columns(book):
    rows = sorted(book["fact"].collect(), key=lambda r: r["source_row_number"])
    assert [r["months_on_book"] for r in rows] == [87, 70, 63, 15, 73, 87]
    assert [r["remaining_contract_months"] for r in rows] == [0, 0, 0, 21, 0, 0]
    assert [r["net_cash_return"] for r in rows] == [1200, -7050, 4000, -7000, -5500, -12000]
    assert [r["loan_id"] for r in rows] == ["1", "2", "3", "4", "5", "6"]
    assert rows[2]["contractual_maturity_date"] == dt.date(2019, 1, 1) and rows[2]["is_contractually_mature"] is False


def test_marts(book):
    f = book["fact"]
    q = {r["metric"]: r["value"] for r in marts.data_quality_summary(f).collect()}
    assert [q[m] for m in marts.DATA_QUALITY_METRICS] == [6, 6, 6, 6, 4, 3, 3, 1]
    s = marts.executive_summary(f).first()
    assert (s["resolved_loans"], s["matured_loans"], s["resolved_defaults"], s["matured_defaults"]) == (4, 3, 2, 2)
    assert (s["resolved_exposure"], s["matured_exposure"]) == (70000, 50000)
    assert close(s["resolved_default_rate"], 0.5) and close(s["matured_default_rate"], 2 / 3)
    assert close(s["resolved_exposure_default_rate"], 4 / 7) and close(s["matured_exposure_default_rate"], 0.8)
    e = marts.credit_economics_summary(f).first()
    assert (e["funded_exposure"], e["interest_received"], e["net_credit_loss"]) == (50000, 5700, 8600)
    assert close(e["observed_recovery_rate"], 400 / 9000) and close(e["loss_to_interest_ratio"], 8600 / 5700)
    assert close(e["net_cash_return_proxy"], -0.357) and close(e["net_cash_multiple"], 0.643)
    assert close(e["observed_lgd_proxy"], 43 / 45)
    o = marts.open_book_summary(f).first()
    assert (o["loans"], o["outstanding_exposure"], o["delinquent_exposure"], o["default_exposure"]) == (3, 29000, 6000, 15000)
    assert close(o["weighted_average_interest_rate"], 17.206897) and close(o["exposure_weighted_months_on_book"], 64.241379)
    assert marts.vintage_performance(f).count() == 5
    assert marts.segment_performance(f).count() == 24
    assert marts.segment_economics(f).count() == 7
    assert marts.open_book_segments(f).count() == 14


def test_segments_of_the_matured_and_the_open_book(book):
    economics = {(r.segment_type, r.segment_value): r for r in marts.segment_economics(book["fact"]).collect()}
    assert {k for k in economics if k[0] == "purpose"} == {("purpose", "credit_card"), ("purpose", "debt_consolidation")}
    short = economics["term", "36"].asDict()
    expected = {
        "loans": 2, "funded_exposure": 25000, "defaults": 1, "default_rate": 0.5, "interest_received": 2700, "net_recoveries": 400,
        "principal_recoveries_applied": 400, "gross_principal_shortfall": 9000, "net_credit_loss": 8600, "net_credit_loss_rate": 0.344,
        "observed_recovery_rate": 4 / 90, "observed_lgd_proxy": 86 / 90, "interest_income_rate_proxy": 0.108, "loss_to_interest_ratio": 86 / 27,
        "pricing_cushion_proxy": -0.236, "net_cash_return_proxy": -0.234, "net_cash_multiple": 0.766,
    }
    assert {k: short[k] for k in expected} == pytest.approx(expected)
    # The defaulted loan isn't charged off, so nothing is known to be lost or recovered.
    assert (economics["term", "60"].net_credit_loss, economics["term", "60"].observed_recovery_rate) == (0, None)

    segments = {(r.segment_type, r.segment_value): tuple(r)[2:] for r in marts.open_book_segments(book["fact"]).collect()}
    # loans, exposure, share, interest rate, delinquent share, months on book
    assert segments["term", "36"] == pytest.approx((2, 14000, 14 / 29, 184 / 14, 6 / 14, 558 / 14))
    # Without a delinquent loan there is no delinquent exposure to take a share of.
    assert segments["grade", "E"][4] is None and segments["grade", "E"][:4] == pytest.approx((1, 15000, 15 / 29, 21))
    assert segments["status", "Late (31-120 days)"] == pytest.approx((1, 6000, 6 / 29, 16, 1, 73))


def test_expected_loss(book):
    bench = {r["grade"]: r for r in book["bench"].collect()}
    assert len(bench) == 5
    assert close(bench["A"]["benchmark_pd"], 0.660066) and close(bench["B"]["benchmark_pd"], 2 / 3)
    assert close(bench["D"]["benchmark_pd"], 2 / 3) and close(bench["C"]["benchmark_pd"], 0.669967)
    assert close(bench["E"]["benchmark_pd"], 0.669967)
    assert all(close(r["benchmark_lgd"], 43 / 45) for r in bench.values())
    assert book["detail"].count() == 9
    el = {r["scenario_key"]: r for r in book["summary"].collect()}
    assert el["baseline"]["loans"] == 3 and el["baseline"]["exposure_at_default"] == 29000
    assert close(el["baseline"]["expected_loss"], 23270.77, 1e-6) or abs(el["baseline"]["expected_loss"] - 23270.77) < 0.01
    assert abs(el["moderate"]["expected_loss"] - 25505.13) < 0.01 and abs(el["severe"]["expected_loss"] - 27711.11) < 0.01
    assert el["baseline"]["expected_loss_change"] == 0
    scored = loss.score_open_book(book["fact"], book["bench"], book["scen"])
    total = {r["scenario_key"]: r["el"] for r in scored.groupBy("scenario_key").agg({"expected_loss": "sum"})
             .withColumnRenamed("sum(expected_loss)", "el").collect()}
    assert all(abs(total[k] - el[k]["expected_loss"]) < 1e-6 for k in el)


def test_controls_and_review(book):
    f = book["fact"]
    checks = controls.reconciliation_checks(f, marts.open_book_summary(f), book["summary"], marts.credit_economics_summary(f))
    assert checks.count() == 6 and controls.failed_checks(checks, null_fails=True).count() == 0
    controls.assert_gate_open(checks, null_fails=True)
    tail = review.tail_concentration(f).first()
    assert tail["tail_loans"] == 1 and close(tail["tail_exposure_share"], 0.5) and close(tail["tail_default_share"], 0.5)


def test_broken_checks_fail_the_gate(spark, book):
    # A repeated loan id and a cash gap of 0.03 make two checks fail.
    tape = _tape(spark)
    extra = tape.where("id = '1'").selectExpr(*[c if c != "total_pymnt" else "'11200.03' AS total_pymnt" for c in tape.columns])
    extra = extra.withColumn("source_line", extra["source_line"] + 100)
    f = fact.build_fact_loan(tape.unionByName(extra))
    bench = loss.grade_risk_benchmark(f)
    summary = loss.expected_loss_summary(loss.expected_loss_scenarios(f, bench, book["scen"]))
    checks = controls.reconciliation_checks(f, marts.open_book_summary(f), summary, marts.credit_economics_summary(f))
    failed = sorted(r["check_name"] for r in controls.failed_checks(checks).collect())
    assert failed == ["cash_flow_identity", "unique_loan_grain"]
    with pytest.raises(controls.GateClosed):
        controls.assert_gate_open(checks)


def test_no_charge_offs_gives_null_check(spark, book):
    tape = _tape(spark).where("id <> '2'")
    f = fact.build_fact_loan(tape)
    bench = {r["grade"]: r for r in loss.grade_risk_benchmark(f).collect()}
    assert all(close(r["overall_lgd"], 0.60) for r in bench.values())
    summary = loss.expected_loss_summary(loss.expected_loss_scenarios(f, loss.grade_risk_benchmark(f), book["scen"]))
    checks = controls.reconciliation_checks(f, marts.open_book_summary(f), summary, marts.credit_economics_summary(f))
    lgd = [r for r in checks.collect() if r["check_name"] == "lgd_recovery_identity"][0]
    assert lgd["passed"] is None
    assert controls.failed_checks(checks, null_fails=False).count() == 0
    assert controls.failed_checks(checks, null_fails=True).count() == 1


def test_landing_columns_present():
    assert LANDING_COLUMNS[:2] == ("source_file", "source_line")
