"""Rows without an id are linked to their loan, and to none where the loan is unknown or not told apart. All loans are made up."""

import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import linking
from creditlens.policy import REQUIRED_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", source_file string, source_line bigint, loaded_at timestamp"
MONTHS = [f"{m}-{y}" for y in range(2010, 2018) for m in ("Jan", "Mar", "Jun", "Oct")]


def _loan(rng, number):
    amount = str(rng.randrange(10, 300) * 100)
    return {
        "id": str(number), "loan_amnt": amount, "funded_amnt": amount, "out_prncp": "100", "term": rng.choice([" 36 months", " 60 months"]),
        "int_rate": f"{rng.randrange(600, 2500, 25) / 100}", "grade": "B", "sub_grade": "B2", "annual_inc": str(rng.randrange(20, 200) * 500),
        "issue_d": rng.choice(MONTHS), "loan_status": "Current", "purpose": rng.choice(["car", "house", "debt_consolidation"]),
        "dti": f"{rng.randrange(4000) / 100}", "addr_state": rng.choice(["CA", "NY", "TX", "WA"]),
        "earliest_cr_line": f"Jan-{rng.randrange(1970, 2005)}", "total_pymnt": "50",
    }


def _tape(spark, loans, name):
    rows = [tuple(loan.get(c) for c in REQUIRED_COLUMNS) + (name, line, None) for line, loan in enumerate(loans, 2)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("loaded_at", F.lit("2019-04-02").cast("timestamp"))


@pytest.fixture(scope="module")
def loans():
    rng = random.Random(3)
    return [_loan(rng, n) for n in range(1000, 1600)]


def _links(incoming, known):
    return {r.source_line: (r.linked_loan_id, r.match_probability) for r in linking.link_rows(incoming, known).collect()}


def test_moved_on_damaged_unknown_and_twin_loans(spark, loans):
    twin = {**loans[0], "id": "9000"}
    known = _tape(spark, [*loans, twin], "known.csv")
    later = [{**loan, "id": None, "loan_status": "Fully Paid", "out_prncp": "0", "total_pymnt": "900"} for loan in loans]
    changed = [
        later[1],
        {**later[2], "int_rate": f" {later[2]['int_rate']}% ", "purpose": later[2]["purpose"].upper()},
        {**later[3], "issue_d": "zzz"},
        {**later[4], "annual_inc": None, "dti": None, "addr_state": None},
        {**later[5], "loan_amnt": "n/a", "funded_amnt": None},
        {**later[6], "earliest_cr_line": None},
    ]
    strangers = [{**_loan(random.Random(seed), 0), "id": None} for seed in range(50, 90)]
    incoming = [*changed, later[0], {"id": None}, *strangers, *later[100:200]]
    tape = _tape(spark, incoming, "incoming.csv")
    found = _links(tape.union(tape), known)
    assert len(found) == len(incoming)
    links = [found[line][0] for line in range(2, len(incoming) + 2)]
    assert links[:6] == [loan["id"] for loan in loans[1:7]]
    # The twins are equally likely; a row without any attribute has no candidate.
    assert found[8][0] is None and 0.4 < found[8][1] <= 0.5
    assert found[9] == (None, None)
    assert links[8:48] == [None] * 40
    assert links[48:] == [loan["id"] for loan in loans[100:200]]


def test_empty_sides(spark, loans):
    tape = _tape(spark, loans[:3], "known.csv")
    assert linking.link_rows(tape.limit(0), tape).count() == 0
    assert _links(tape, tape.limit(0)) == {line: (None, None) for line in (2, 3, 4)}


def test_quality_counts_wrong_and_missed_links(spark):
    links = spark.createDataFrame([("f", 1, "a", 1.0), ("f", 2, "b", 1.0), ("f", 3, None, 0.2), ("f", 4, None, None)],
                                  "source_file string, source_line long, linked_loan_id string, match_probability double")
    truth = spark.createDataFrame([("f", 1, "a"), ("f", 2, "c"), ("f", 3, "d"), ("f", 4, "x")], "source_file string, source_line long, loan_id string")
    known = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "loan_id string")
    assert linking.link_quality(links, truth, known).first()[:] == (4, 2, 3, 0.5, pytest.approx(1 / 3))
