"""Reading CSV files in blocks against Python's csv module, and loading a folder of deliveries."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from creditlens.plans import load, tables_out
from creditlens.policy import REQUIRED_COLUMNS
from creditlens.sources import csv_blocks


def _made_up_csv(seed):
    """Made-up records with every kind of quoting, line breaks in quotes and empty lines."""
    rng = random.Random(seed)

    def field():
        kind = rng.random()
        if kind < 0.3:
            return '"' + "".join(rng.choice(["a", ",", '""', "\n", "\r\n", "é"]) for _ in range(rng.randint(0, 9))) + '"' + rng.choice(["", "", "t", 'q"u'])
        return rng.choice(['5" pipe', ' "x"', ""]) if kind < 0.5 else "".join(rng.choice("abc ") for _ in range(rng.randint(0, 6)))

    return "".join(",".join(field() for _ in range(rng.randint(1, 5))) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(400))


def test_blocks_of_a_file_equal_the_csv_module(spark, tmp_path):
    texts = {f"{tmp_path}/part {k}+.csv": _made_up_csv(k) for k in range(3)}
    for name, text in texts.items():
        with open(name, "w", newline="", encoding="utf-8") as out:
            out.write("﻿" + text)
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        records = csv_blocks.read_records(spark, str(tmp_path))
        rows = records.select(F.regexp_replace("path", "^file:/+", "/").alias("path"), "number", csv_blocks.record_fields(F.col("record")).alias("fields")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, text in texts.items():
        expected = [[v.replace("\r", "") for v in r] for r in csv.reader(io.StringIO(text, newline="")) if r]
        found = sorted((r.number, list(r.fields)) for r in rows if r.path == name)
        assert found == list(enumerate(expected))


def test_folder_load_rejects_broken_files_and_stores_the_rest(spark, tmp_path):
    # Made-up deliveries: reordered columns with a quoted line break, a missing column, an empty file, a header alone.
    names = [*REQUIRED_COLUMNS[1:], " id ", "desc"]
    loan = {"id": "7", "funded_amnt": '"1000"', "out_prncp": "250.5", "term": " 36 months", "loan_status": "Current", "desc": '"two\nlines"'}
    line = lambda row: ",".join(row.get(c.strip(), "") for c in names)
    contents = {
        "a/good.csv": "\n".join([",".join(names), line(loan), line({**loan, "id": "8", "funded_amnt": "n/a"}), "9"]),
        "a/broken.csv": "id,term\n1,36\n", "b/empty.csv": "", "b/header.csv": ",".join(names) + "\r\n",
    }
    for name, text in contents.items():
        path = tmp_path / "in" / "landing" / "loan_tape" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    manifest = spark.createDataFrame([("a/good.csv", 1, None), ("c/never.csv", 1, None)], "file_name string, bytes long, sha256 string")
    report = load.load_delivery_folder(spark, str(tmp_path / "in"), manifest, str(tmp_path / "fact"))
    assert {r.path.removeprefix("landing/loan_tape/"): tuple(r)[1:] for r in report.collect()} == {
        "a/good.csv": ("loaded", 3, 1000.0, 501.0), "a/broken.csv": ("rejected", None, None, None), "b/empty.csv": ("rejected", None, None, None),
        "b/header.csv": ("loaded", 0, 0.0, 0.0), "c/never.csv": ("missing", None, None, None),
    }
    stored = tables_out.read_table(spark, str(tmp_path / "fact")).orderBy("source_row_number").collect()
    assert [(r.loan_id, r.funded_amount, r.term_months) for r in stored] == [("7", 1000.0, 36), ("8", None, 36), ("row-3", None, None)]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load.load_delivery_folder(spark, str(tmp_path / "nowhere"), manifest, str(tmp_path / "fact"))
