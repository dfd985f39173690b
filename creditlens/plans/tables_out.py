"""Writers for single-table outputs: the stored fact table and split (accepted / rejected)
outputs of quarantine and expected-loss checks.

A stored table is replaced as a whole: the new version is written to a fresh folder and the
table's pointer file is switched to it afterwards, so readers see either the old or the new
table, never a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.plans import storage


def replace_table(spark: SparkSession, df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as the new version of the table under ``table_root`` and return it as stored."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{table_root}/versions/{version}"
    df.write.mode("errorifexists").parquet(path)
    storage.replace_pointer(spark, f"{table_root}/CURRENT", version)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    version = storage.read_text(spark, f"{table_root}/CURRENT")
    if not version:
        raise FileNotFoundError(f"no stored table under {table_root}")
    return spark.read.parquet(f"{table_root}/versions/{version.strip()}")


def write_split(spark: SparkSession, labelled: DataFrame, reason: str, accepted_root: str,
                rejected_root: str, accepted_columns: list[str], rejected_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write rows without ``reason`` and rows with one to two tables; returns both as stored.

    The labelled rows are computed once (stored under the rejected root's staging folder)
    so both sides come from the same evaluation.
    """
    staging = f"{rejected_root}/_labelled-{uuid.uuid4().hex[:8]}"
    labelled.write.mode("errorifexists").parquet(staging)
    stored = spark.read.parquet(staging)
    accepted = replace_table(spark, stored.where(F.col(reason).isNull()).select(*accepted_columns), accepted_root)
    rejected = replace_table(spark, stored.where(F.col(reason).isNotNull()).select(*rejected_columns), rejected_root)
    storage.delete_own(spark, staging)
    return accepted, rejected
