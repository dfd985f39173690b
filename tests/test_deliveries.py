"""Delivery parsing checked against Python's csv module, and the contract checks against SQL."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.policy import REQUIRED_COLUMNS
from creditlens.sources import deliveries
from creditlens.sqlfiles import statement
from helpers import assert_matches_sql, assert_rows_match, duck, rows_of_spark


def _python_records(content: bytes):
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline=""))]


def _expected_tape_rows(con):
    out = []
    for path, content in con.execute("SELECT path, content FROM tape_files").fetchall():
        records = [r for r in _python_records(bytes(content)) if r != []]
        if not records:
            continue
        names = [n.strip() for n in records[0]]
        if any(c not in names for c in REQUIRED_COLUMNS):
            continue
        pos = {c: names.index(c) for c in REQUIRED_COLUMNS}
        for i, rec in enumerate(records[1:], start=1):
            vals = []
            for c in REQUIRED_COLUMNS:
                v = rec[pos[c]] if pos[c] < len(rec) else None
                if v is not None:
                    v = v.replace("\r", "")
                vals.append(v if v else None)
            out.append((path, i, *vals))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_read_loan_tape_matches_csv_module(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    con = duck(root)
    got = rows_of_spark(jobs.read_loan_tape(spark, root))
    assert_rows_match(got, _expected_tape_rows(con), key_idx=[0, 1], label="read_loan_tape")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_source_matches_csv_module(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    con = duck(root)
    expected = []
    for path, content in con.execute("SELECT path, content FROM tape_files").fetchall():
        records = [r for r in _python_records(bytes(content)) if r != []]
        n = sum(1 for r in records[1:] if any(f.strip() for f in r))
        expected.append((path, n))
    assert_rows_match(rows_of_spark(jobs.profile_source(spark, root)), expected, key_idx=[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_contract", "verify_checksums"])
def test_contract_checks_match_sql(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, duck(root), statement(name, "creditlens.sources"), key=["path"])


def test_quoted_fields_and_short_rows(spark):
    # Made-up file contents for the test: quoted commas, doubled quotes, a quoted line break,
    # CRLF line ends, a short row and a byte-order mark.
    header = ",".join(REQUIRED_COLUMNS) + ",desc"
    body = (
        "﻿" + header + "\r\n"
        + '7,"1,000",500,0, 36 months,10%,A,A1,50000,Jan-2015,"Fully ""Paid""",car,1,CA,Jan-2000,'
        + '1,1,0,0,0,0,Jan-2016,Apr-2019,"two\r\nlines"\r\n'
        + "8,100\r\n"
    ).encode("utf-8")
    files = spark.createDataFrame([("f.csv", len(body), bytearray(body))], "path string, length long, content binary")
    rows = deliveries.read_delivered_files(files).orderBy("record_number").collect()
    assert len(rows) == 2
    assert rows[0]["loan_amnt"] == "1,000" and rows[0]["loan_status"] == 'Fully "Paid"'
    assert rows[0]["term"] == " 36 months"
    assert rows[1]["id"] == "8" and rows[1]["loan_amnt"] == "100" and rows[1]["funded_amnt"] is None
    prof = deliveries.profile_source(files).first()
    assert prof["data_records"] == 2
    assert deliveries.validate_contract(
        files.withColumn("modification_time", F.current_timestamp()),
        spark.createDataFrame([], "file_name string, bytes long, sha256 string"),
        prefix="",
    ).first()["valid"]


def test_blank_first_fields_and_quotes_inside_fields_match_csv_module(spark):
    lines = [",1,2", '5" pipe,x,y', '"a,""b""",,', "a,b,", ',"two\nlines",z', ",,"]
    text = "\r\n".join(lines) + "\r\n"
    expected = list(csv.reader(io.StringIO(text, newline="")))
    records = spark.createDataFrame([(text,)], "t string").select(F.explode(deliveries.split_records(F.col("t"))).alias("r"))
    got = records.select(F.transform(deliveries.split_fields(F.col("r")), deliveries.unquote)).collect()
    assert [list(row[0]) for row in got] == expected
