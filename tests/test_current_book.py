"""Limits, recoveries, charge-off curves and the roll-forward, worked through by hand on a few loans."""

import datetime as dt

import pytest

from creditlens.operators import current_book
from creditlens.operators.fact import build_fact_measures
from creditlens.operators.vintages import mix_adjusted_segment_risk
from creditlens.policy import LANDING_COLUMNS, REQUIRED_COLUMNS

DAY = dt.date


def _tape(spark, rows):
    """Tape rows from dictionaries; fields left out are those of a made-up running loan."""
    usual = {
        "loan_amnt": "1000", "funded_amnt": "1000", "out_prncp": "0", "term": " 36 months", "int_rate": "10", "grade": "A", "sub_grade": "A1",
        "annual_inc": "50000", "issue_d": "Jan-2018", "loan_status": "Current", "purpose": "car", "dti": "5", "addr_state": "CA",
        "total_pymnt": "0", "total_rec_prncp": "0", "total_rec_int": "0", "total_rec_late_fee": "0", "recoveries": "0", "collection_recovery_fee": "0",
        "source_file": "a.csv", "loaded_at": dt.datetime(2019, 4, 2),
    }
    columns = [*REQUIRED_COLUMNS, *LANDING_COLUMNS]
    full = [tuple((usual | {"source_line": k + 2} | row).get(c) for c in columns) for k, row in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", source_file string, source_line long, loaded_at timestamp")


def test_concentration_limits(spark):
    later = dt.datetime(2019, 5, 2)
    loans = current_book.current_loans(_tape(spark, [
        {"id": "1", "out_prncp": "900"}, {"id": "1", "out_prncp": "600", "loaded_at": later}, {"id": "2", "out_prncp": "400", "addr_state": "NY", "purpose": "house"},
    ]))
    limits = spark.createDataFrame([
        (" State", "ca ", 0.5), ("state", "CA", 0.7), ("state", None, 0.4), ("state", None, float("nan")), ("purpose", "car", None), ("state", "TX", 0.1),
    ], "segment_type string, segment_value string, max_share double")
    found = {(r[0], r[1]): tuple(r[2:]) for r in current_book.concentration_limits(loans, limits).collect()}
    assert found["state", "CA"] == (600, 0.6, 0.5, True, pytest.approx(100))
    assert found["state", "NY"] == (400, 0.4, 0.4, False, 0)
    assert found["purpose", "car"] == (600, 0.6, None, False, 0)
    assert len(found) == 5


CHARGED = {"loan_status": "Charged Off", "total_rec_prncp": "200"}


def test_recovery_timing(spark):
    loans = current_book.current_loans(_tape(spark, [{"id": "1", **CHARGED}, {"id": "2", **CHARGED}, {"id": "3", **CHARGED}]))
    offs = spark.createDataFrame([(1, DAY(2018, 6, 30)), (2, DAY(2018, 7, 1)), (3, None)], "loan_id long, charged_off_on date")
    receipts = spark.createDataFrame([
        (1, 1, DAY(2018, 7, 1), 100.0, 10.0), (2, 1, DAY(2018, 5, 31), 50.0, None), (3, 1, DAY(2018, 7, 9), -20.0, 0.0),
        (4, 2, None, 70.0, 0.0), (5, 2, DAY(2018, 8, 1), None, 0.0), (6, 3, DAY(2018, 8, 1), 5.0, 0.0), (7, 99, DAY(2018, 8, 1), 5.0, 0.0),
    ], "receipt_id long, loan_id long, received_on date, amount double, collection_fee double")
    rows = sorted(map(tuple, current_book.recovery_timing(loans, offs, receipts).collect()))
    assert rows == [(2018, -1, 1, 50.0, 50.0, 50.0, 50 / 1600), (2018, 1, 2, 80.0, 70.0, 120.0, 120 / 1600)]


def test_charge_off_curves(spark):
    loans = current_book.current_loans(_tape(spark, [
        {"id": "1", **CHARGED, "issue_d": "Nov-2018"}, {"id": "2", "issue_d": "Jan-2018"}, {"id": "3", "issue_d": "Dec-2018"}, {"id": "4", "issue_d": "junk"},
    ]))
    offs = spark.createDataFrame([(1, DAY(2019, 1, 31)), (2, None)], "loan_id long, charged_off_on date")
    rows = sorted(current_book.charge_off_curves(loans, offs).collect())
    assert [r["months_on_book"] for r in rows] == [0, 1, 2, 3, 4]
    assert [r["charged_off_loans"] for r in rows] == [0, 0, 1, 1, 1]
    assert [r["net_credit_loss"] for r in rows] == [0, 0, 800, 800, 800]
    assert {(r["loans"], r["funded_exposure"]) for r in rows} == {(3, 3000)} and rows[-1]["net_loss_rate"] == 800 / 3000


def test_roll_forward(spark):
    june = dt.datetime(2019, 6, 30, 23)
    tape = _tape(spark, [
        {"id": "1", "out_prncp": "500"}, {"id": "2", "out_prncp": "300"}, {"id": "3", "out_prncp": "200"},
        {"id": "1", "out_prncp": "450", "loan_status": "Late (16-30 days)", "loaded_at": june}, {"id": "2", **CHARGED, "loaded_at": june},
        {"id": "3", "loan_status": "Fully Paid", "loaded_at": june}, {"id": "4", "out_prncp": "100", "loaded_at": june},
    ])
    rows = sorted(map(tuple, current_book.open_book_roll_forward(tape).collect()))
    assert rows == [
        (DAY(2019, 4, 1), 0, 1000, 0, 0, 0, 0, 1000), (DAY(2019, 5, 1), 1000, 0, 0, 0, 0, 0, 1000), (DAY(2019, 6, 1), 1000, 100, 300, 200, -50, 450, 550),
    ]


def test_mix_adjusted_segment_risk(spark):
    old = {"issue_d": "Jan-2012"}
    bad, good = {**old, "loan_status": "Charged Off"}, {**old, "loan_status": "Fully Paid"}
    tape = _tape(spark, [
        {"id": "1", **bad, "grade": "F"}, {"id": "2", **good, "grade": "F", "purpose": "house"}, {"id": "3", **good, "purpose": "house"}, {"id": "4", **good},
        {"id": "5", **bad, "grade": None, "purpose": None},
    ])
    rows = {(r[0], r[1]): r for r in mix_adjusted_segment_risk(build_fact_measures(tape)).collect()}
    car, house = rows["purpose", "car"], rows["purpose", "house"]
    assert (car["loans"], car["defaults"], car["expected_defaults"], car["adjusted_risk_multiple"], car["adjusted_difference_pp"]) == (2, 1, 0.5, 2, 25)
    assert car["persists"] and house["persists"] and house["expected_defaults"] == 0.5
    assert rows["state", "CA"]["expected_defaults"] == 2 and not rows["state", "CA"]["persists"]


def test_empty_tables(spark):
    empty = _tape(spark, [{"id": "1"}]).limit(0)
    offs = spark.createDataFrame([], "loan_id long, charged_off_on date")
    assert current_book.charge_off_curves(current_book.current_loans(empty), offs).count() == 0
    assert current_book.open_book_roll_forward(empty).count() == 0
