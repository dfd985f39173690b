"""Loads a folder of delivered CSV files into one stored fact table and reports on each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.parsing import parse_decimal
from creditlens.operators.fact import build_fact_loan
from creditlens.plans import storage, tables_out
from creditlens.policy import DEFAULT_POLICY, REQUIRED_COLUMNS, Policy
from creditlens.sources import csv_blocks, deliveries


def _below(folder: str, path: str):
    """The part of a file's path below ``folder``, whatever scheme either is written with."""
    plain = folder.split(":", 1)[-1].strip("/")
    return F.substring_index(F.concat(F.lit("/"), F.col(path)), f"/{plain}/", -1)


def load_delivery_folder(
    spark: SparkSession, folder: str, manifest: DataFrame, table_root: str,
    prefix: str = deliveries.LANDING_PREFIX, policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the CSV files below ``folder`` as the fact table under ``table_root``.

    A file whose header breaks the input contract is rejected whole. Files of any size are read
    in blocks by many tasks. Paths are taken relative to ``folder``; the manifest's start with
    ``prefix``. A folder that doesn't exist is an error naming it.

    Returns one row for each file found or listed: path, status ('loaded', 'rejected' or
    'missing') and, if loaded, its records with their funded and outstanding principal.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"delivery folder not found: {folder}")
    run = storage.new_run_dir(spark, "load_deliveries")
    csv_blocks.read_records(spark, folder).withColumn("path", _below(folder, "path")).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")

    listing = spark.createDataFrame(storage.list_files(spark, folder), "path string, length long")
    found = listing.select(_below(folder, "path").alias("path"), "length")
    header = records.where("number = 0").select("path", F.when(F.col("at_start"), F.substring_index("record", "\n", 1)).otherwise("").alias("first_line"))
    files = found.join(header, "path", "left").withColumn("first_line", F.coalesce("first_line", F.lit("")))
    checked = deliveries.check_headers(files, deliveries.expected_paths(found, manifest, prefix))

    names = F.transform(csv_blocks.record_fields(F.col("record")), lambda x: F.trim(x))
    places = F.array(*(F.array_position(names, c).cast("int") for c in REQUIRED_COLUMNS))
    valid = records.where("number = 0").select("path", places.alias("places")).join(checked.where("valid").select("path"), "path")
    rows = records.where("number > 0").join(valid, "path").withColumn("fields", csv_blocks.record_fields(F.col("record")))
    value = lambda k: F.nullif(F.get("fields", F.col("places")[k] - 1), F.lit(""))
    tape = rows.select(*(value(k).alias(c) for k, c in enumerate(REQUIRED_COLUMNS)), F.col("path").alias("source_file"), F.col("number").alias("source_line"))
    tape.write.parquet(f"{run}/tape")
    tape = spark.read.parquet(f"{run}/tape")
    tables_out.replace_table(spark, build_fact_loan(tape, policy), table_root)

    total = lambda c: F.coalesce(F.sum(parse_decimal(c)), F.lit(0.0))
    loaded = tape.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("records"), total("funded_amnt").alias("funded_amount"), total("out_prncp").alias("outstanding_principal")
    )
    status = F.when(~F.col("exists"), "missing").when(F.col("valid"), "loaded").otherwise("rejected")
    known = lambda c, zero: F.when(F.col("valid"), F.coalesce(c, zero)).alias(c)
    return checked.join(loaded, "path", "left").select(
        "path", status.alias("status"), known("records", F.lit(0).cast("long")), known("funded_amount", F.lit(0.0)), known("outstanding_principal", F.lit(0.0))
    )
