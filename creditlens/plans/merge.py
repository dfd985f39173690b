"""Upsert tape deliveries into a stored loan-state table keyed by loan id.

Layout under the state root::

    versions/<v>/state/     loan state after version v (one row per loan id)
    versions/<v>/applied/   every delivery applied up to v, with its insert/update counts
    CURRENT                 the committed version

A run applies every delivery not yet in the applied log, in landing order (earliest
``loaded_at`` of the file, then its name; within a file ``loaded_at``, then line). A row
replaces the stored one only if it landed later, also where the loading times of files
overlap. Applying deliveries one after another is equivalent to ordering all pending rows of
a loan id and comparing each with the latest one before it, so a run is a single distributed
job instead of a loop: each row is classified as an insert, update or unchanged, and the row
that landed last becomes the new state. The new version is written beside the old one and
committed by switching ``CURRENT``; an interrupted run leaves the previous version in force
and the next run redoes the uncommitted deliveries.
Replaying an applied delivery changes nothing, because applied deliveries are skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.packing import packed, unpacked
from creditlens.operators.ranking import greatest_before
from creditlens.operators.tape_state import LANDING_ORDER, field_columns, is_junk_row, row_digest, usable_id
from creditlens.plans import storage

REPORT_SCHEMA = (
    "source_file string, first_loaded_at timestamp, rows bigint, inserted bigint, updated bigint, "
    "unchanged bigint, skipped bigint, version string"
)


#: Rows of a loan that are equal in all but the hash are copies.
_LANDED = (*LANDING_ORDER, "_hash")


def delivery_order(tape: DataFrame) -> DataFrame:
    """One row per delivered file with its landing rank (earliest loaded_at, then name)."""
    files = tape.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    rank = F.row_number().over(Window.orderBy(F.col("first_loaded_at").asc_nulls_last(), "source_file"))
    return files.withColumn("_delivery_rank", rank)


def _committed(spark: SparkSession, root: str) -> str | None:
    value = storage.read_text(spark, f"{root}/CURRENT")
    return value.strip() if value else None


def applied_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The applied-delivery log of the committed version (empty before the first run)."""
    v = _committed(spark, root)
    if v is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(f"{root}/versions/{v}/applied")


def loan_state(spark: SparkSession, root: str) -> DataFrame | None:
    v = _committed(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/versions/{v}/state")


def merge_tape_deliveries(
    spark: SparkSession, tape: DataFrame, root: str, max_deliveries: int | None = None,
) -> DataFrame:
    """Apply pending deliveries to the stored loan state; returns the applied-delivery log.

    ``max_deliveries`` applies only the first pending deliveries (for staged catch-up).
    """
    cols = tape.columns
    fields = field_columns(tape)
    applied = applied_deliveries(spark, root)
    applied_files = applied.select("source_file")
    pending = delivery_order(tape.join(applied_files, "source_file", "left_anti"))
    if max_deliveries is not None:
        pending = pending.where(F.col("_delivery_rank") <= max_deliveries)
    n_pending = pending.count()
    if n_pending == 0:
        return applied.drop("version")

    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rows = tape.join(F.broadcast(pending) if n_pending <= 100_000 else pending, "source_file", "inner")
    rows = rows.withColumns({
        "_usable": ~is_junk_row() & usable_id().isNotNull(),
        "loan_id": usable_id(),
        "_hash": F.unhex(row_digest(fields)),
    })
    usable = rows.where(F.col("_usable")).select("loan_id", *cols, "_hash", "_delivery_rank")
    # Each row is compared with the latest one of its loan so far, in this run or stored. What came
    # before is found by a range-sorted pass, so a loan delivered very many times is split
    # across tasks like any other key.
    order = [F.col(c) for c in ("_delivery_rank", "_landed.loaded_at", "_landed.source_line", "_landed._hash")]
    keyed = usable.select("loan_id", "_delivery_rank", F.struct(*_LANDED).alias("_landed"))
    compared = greatest_before(keyed, "loan_id", order, "_landed", "_latest")
    prior = loan_state(spark, root)
    if prior is not None:
        prior = prior.withColumn("_hash", F.unhex("_hash"))
        compared = compared.join(prior.select("loan_id", F.struct(*_LANDED).alias("_stored")), "loan_id", "left").withColumn(
            "_latest", F.greatest("_latest", "_stored")
        )
    when = lambda c: F.struct(f"{c}.loaded_at", f"{c}.source_file", f"{c}.source_line")
    replaces = (when("_landed") > when("_latest")) & (F.col("_landed._hash") != F.col("_latest._hash"))
    classified = compared.withColumn(
        "_action", F.when(F.col("_latest").isNull(), "inserted").when(replaces, "updated").otherwise("unchanged")
    )
    per_file = classified.groupBy(F.col("_landed.source_file").alias("source_file")).agg(
        F.count_if(F.col("_action") == "inserted").alias("inserted"),
        F.count_if(F.col("_action") == "updated").alias("updated"),
        F.count_if(F.col("_action") == "unchanged").alias("unchanged"),
    )
    totals = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_usable")).alias("skipped")
    )
    report = (
        pending.select("source_file", "first_loaded_at").join(totals, "source_file", "left")
        .join(per_file, "source_file", "left")
        .select(
            "source_file", "first_loaded_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
            F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
            F.lit(version).alias("version"),
        )
    )
    known = usable.select("loan_id", *cols, "_hash")
    known = known if prior is None else prior.unionByName(known)
    latest = known.groupBy("loan_id").agg(F.max(packed(known, _LANDED, ["loan_id"])).alias("_latest"))
    new_state = unpacked(latest, "_latest", known, _LANDED, ["loan_id"]).withColumn("_hash", F.lower(F.hex("_hash")))
    base = f"{root}/versions/{version}"
    new_state.write.mode("errorifexists").parquet(f"{base}/state")
    applied.unionByName(report).write.mode("errorifexists").parquet(f"{base}/applied")
    storage.replace_pointer(spark, f"{root}/CURRENT", version)
    return spark.read.parquet(f"{base}/applied").drop("version")
