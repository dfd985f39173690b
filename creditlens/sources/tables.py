"""Readers for the stored input tables of a loan-book build.

Tables are Parquet, one folder or file per table name below a root path the caller passes.
Reads are lazy: Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; a missing table is an error naming its path."""
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def loan_tape(spark: SparkSession, root: str) -> DataFrame:
    """Landed tape rows: every field as text plus source_file, source_line, loaded_at."""
    return read_table(spark, root, "loan_tape")


def clean_tape(spark: SparkSession, root: str) -> DataFrame:
    """Tape rows fit for publishing: every loan once, cash flows reconciled."""
    return read_table(spark, root, "clean_tape")


def scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenarios")


def tape_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tape_files")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_manifest")
