"""Alerts on charged-off loans that bring in no money, from two streams: charge-offs and recovery receipts.

Spark's outer join of two streams does the waiting. Watermarks bound its state: a charge-off
leaves it once both streams have passed the last day on which a receipt could still count, and
only then is it known to be unrecovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.current_book import current_loans
from creditlens.operators.tape_state import usable_id
from creditlens.policy import DEFAULT_POLICY, Policy
from creditlens.streaming.tape_stream import ChangeLogSink

#: Days around the charge-off in which a receipt counts, and days that a row of either stream may come late.
RECOVERY_DAYS, LATE_DAYS = 90, 30


def _dated(rows: DataFrame, date: str, at: str) -> DataFrame:
    """Rows with a date, as event time ``at``: whole days, whatever the session's time zone.

    A row exactly ``LATE_DAYS`` late still counts, hence the millisecond.
    """
    timed = rows.where(F.col(date).isNotNull()).withColumn(at, F.timestamp_seconds(F.unix_date(date).cast("long") * 86400))
    return timed.withWatermark(at, f"{LATE_DAYS} days 1 millisecond")


def _counts(amount: Column, at: Column) -> Column:
    """Whether a receipt brought money in.

    The event time is part of the condition, which keeps Spark from filtering below the
    watermark: returned money doesn't count, but its date shows how far the stream has come.
    """
    return F.when((amount > 0) & ~F.isnan(amount), at).isNotNull()


def unrecovered(charge_offs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Charge-offs (loan_id, charged_off_on) without a receipt of money within ``RECOVERY_DAYS`` before or after.

    Both inputs are streams. A charge-off comes out once both have shown a date more than
    ``RECOVERY_DAYS + LATE_DAYS`` days after it, however they are cut into batches. Rows
    without a date are ignored.
    """
    owed = _dated(charge_offs.select("loan_id", "charged_off_on"), "charged_off_on", "_owed_at")
    paid = _dated(receipts.select(F.col("loan_id").alias("_payer"), "received_on", "amount"), "received_on", "_paid_at")
    paid = paid.where(_counts(F.col("amount"), F.col("_paid_at"))).select("_payer", "_paid_at")
    span = F.expr(f"INTERVAL {RECOVERY_DAYS} DAYS")
    near = (F.col("_paid_at") >= F.col("_owed_at") - span) & (F.col("_paid_at") <= F.col("_owed_at") + span)
    joined = owed.join(paid, (F.col("loan_id") == F.col("_payer")) & near, "left_outer")
    return joined.where(F.col("_payer").isNull()).select("loan_id", "charged_off_on")


def start_alert_stream(
    charge_offs: DataFrame, receipts: DataFrame, root: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Start the alerts; a batch repeated after a failure replaces its own folder under ``root``."""
    writer = unrecovered(charge_offs, receipts).writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(ChangeLogSink(root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alerts_with_principal(spark: SparkSession, root: str, tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every alert so far with the principal that the loan's latest delivered row leaves owing (NULL if none came).

    A charge-off that landed twice gives one alert.
    """
    schema = "loan_id bigint, charged_off_on date, _batch_id bigint"
    alerts = spark.read.schema(schema).parquet(f"{root}/changes").select("loan_id", "charged_off_on").distinct()
    keyed = alerts.withColumn("_key", F.col("loan_id").cast("string"))
    # Only rows of alerted loans are worth grouping.
    rows = tape.withColumn("_key", usable_id()).join(keyed.select("_key"), "_key", "left_semi").drop("_key")
    owing = current_loans(rows, policy).select(F.col("loan_id").alias("_key"), F.col("gross_principal_shortfall").alias("principal_owed"))
    return keyed.join(owing, "_key", "left").select("loan_id", "charged_off_on", "principal_owed")
