"""Alerts on unrecovered charge-offs against a plain version, however the streams are cut. Rows written out here are made up."""

import datetime as dt
import math
import random

from creditlens import jobs
from creditlens.operators.current_book import current_loans
from creditlens.sources import tables
from creditlens.streaming import collections_stream, tape_stream
from helpers import rows_of_spark

CHARGE_OFFS = "loan_id bigint, charged_off_on date"
RECEIPTS = "receipt_id bigint, loan_id bigint, received_on date, amount double, collection_fee double"
START = dt.date(2018, 1, 1)


def _day(n):
    return None if n is None else START + dt.timedelta(n)


def _expected(charge_offs, receipts):
    seen = min(max(d for _, d in charge_offs if d), max(r[2] for r in receipts if r[2]))
    paid = [(loan, on) for _, loan, on, amount, _ in receipts if on and amount is not None and amount > 0]
    return sorted(
        (loan, on) for loan, on in charge_offs
        if on and (seen - on).days > 120 and not any(p == loan and abs((d - on).days) <= 90 for p, d in paid)
    )


def _run(spark, folder, batches):
    """Land one pair of files after the other, with a stop and a new start between them."""
    for i, (charge_offs, receipts) in enumerate(batches):
        spark.createDataFrame(charge_offs, CHARGE_OFFS).coalesce(1).write.mode("append").parquet(f"{folder}/charge_offs")
        spark.createDataFrame(receipts, RECEIPTS).coalesce(1).write.mode("append").parquet(f"{folder}/receipts")
        streams = [tape_stream.landed_rows(spark, f"{folder}/{name}", spark.read.parquet(f"{folder}/{name}").schema) for name in ("charge_offs", "receipts")]
        tape_stream.run_to_completion(lambda: collections_stream.start_alert_stream(*streams, f"{folder}/alerts", f"{folder}/checkpoint"))
    return sorted(rows_of_spark(spark.read.parquet(f"{folder}/alerts/changes").select("loan_id", "charged_off_on")))


def test_limits_of_days_and_amounts(spark, tmp_path):
    # The last receipt is returned money: it counts for nobody, but shows how far the stream has come.
    charge_offs = [(1, _day(100)), (2, _day(100)), (3, _day(100)), (4, _day(100)), (5, _day(100)), (6, _day(101)), (7, None), (8, _day(300))]
    receipts = [
        (1, 1, _day(190), 5.0, 0.0), (2, 2, _day(191), 5.0, 0.0), (3, 3, _day(10), 5.0, 0.0), (4, 4, _day(9), 5.0, 0.0),
        (5, 5, _day(120), math.nan, 0.0), (6, 5, _day(120), None, 0.0), (7, 5, None, 9.0, 0.0), (8, 5, _day(221), -3.0, 0.0),
    ]
    found = _run(spark, str(tmp_path), [(charge_offs, receipts)])
    assert found == [(2, _day(100)), (4, _day(100)), (5, _day(100))]


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(5)
    charge_offs = sorted(((loan, _day(rng.randrange(500))) for loan in range(120)), key=lambda r: r[1])
    receipts = sorted(((i, rng.randrange(120), _day(rng.randrange(500)), rng.choice([10.0, 10.0, -4.0, 0.0]), 0.0) for i in range(150)), key=lambda r: r[2])
    # One receipt comes 30 days late, which is still in time.
    late = (999, charge_offs[20][0], receipts[74][2] - dt.timedelta(30), 8.0, 0.0)
    expected = _expected(charge_offs, [*receipts, late])
    cuts = [(charge_offs[:50], receipts[:75]), (charge_offs[50:70], [late, *receipts[75:110]]), (charge_offs[70:], receipts[110:])]
    assert expected
    assert _run(spark, str(tmp_path / "one"), [(charge_offs, [*receipts, late])]) == expected
    assert _run(spark, str(tmp_path / "three"), cuts) == expected


def test_alerts_carry_what_the_loan_owes(spark, sf0001):
    charge_offs, receipts = (rows_of_spark(tables.read_table(spark, sf0001, name)) for name in ("charge_offs", "recovery_receipts"))
    owed = dict(rows_of_spark(current_loans(tables.loan_tape(spark, sf0001)).select("loan_id", "gross_principal_shortfall")))
    found = sorted(rows_of_spark(jobs.stream_unrecovered_charge_offs(spark, sf0001)))
    assert found == [(loan, on, owed.get(str(loan))) for loan, on in _expected(charge_offs, receipts)]
