"""Structured Streaming over landed tape rows: loan state, an open-book monitor and
per-delivery quality counters.

The per-key work is done by Spark's own stateful streaming aggregation, whose state store
is checkpointed with the query, so a restart resumes from the last committed batch without
losing or doubling rows. No watermark is set: a late or restated row must still update its
loan, so state is kept for every key.

Updated keys leave each micro-batch through ``foreachBatch`` into a stored change log,
one folder per batch id written with overwrite, so replaying a batch after a failure
rewrites the same folder instead of adding rows twice. The current table is the change log
resolved to the latest batch per key (an upsert applied on read); :func:`compact_changes`
folds the log into one snapshot when it grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions.measures import safe_ratio
from creditlens.operators import fact as fact_ops
from creditlens.operators.packing import packed, packed_texts, unpacked
from creditlens.operators.tape_state import LANDING_ORDER, is_junk_row, loan_rows, row_digest
from creditlens.plans import storage
from creditlens.policy import DEFAULT_POLICY, Policy

BATCH_COLUMN = "_batch_id"

#: Landed Parquet bytes per partition of the loan state. A byte takes up to 20 in memory while
#: rows are grouped, so a task needs about 300 MB and does not spill.
STATE_PARTITION_BYTES = 16 * 1024 * 1024


def landed_rows(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of tape rows from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def loan_state_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: per loan id, the latest row and the set of distinct versions.

    Texts are packed before the rows are grouped, so that grouping sorts packed rows too, and
    versions are told apart by their packed texts.
    """
    others = [name for name, kind in rows.dtypes if kind != "string" and name not in LANDING_ORDER]
    texts = packed_texts(rows, LANDING_ORDER).alias("_texts")
    agg = loan_rows(rows).select("loan_id", *LANDING_ORDER, *others, texts).groupBy("loan_id").agg(
        F.max(F.struct(*LANDING_ORDER, *others, "_texts")).alias("_latest"),
        F.collect_set(F.unhex(row_digest([*others, "_texts"]))).alias("_hashes"),
    )
    state = agg.select("loan_id", F.size("_hashes").cast("long").alias("versions"), "_latest")
    return unpacked(state, "_latest", rows, LANDING_ORDER)


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def resolve_changes(
    spark: SparkSession, changes: str, keys: list[str], before: int | None = None, only: DataFrame | None = None,
) -> DataFrame | None:
    """Latest row per key in a change log.

    ``before`` keeps only batches before that id (partition pruning on the batch folders);
    ``only`` restricts the log to the keys it lists before aggregating, so looking up the
    previous state of one batch's keys does not aggregate the whole log. A batch holds each
    key once, so a log of one batch is read as it is.
    """
    batches = [int(name.partition("=")[2]) for name in storage.list_dir(spark, changes) if name.startswith(f"{BATCH_COLUMN}=")]
    batches = [b for b in batches if before is None or b < before]
    if not batches:
        return None
    log = spark.read.parquet(changes)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    if only is not None:
        log = log.join(only.select(*keys).distinct(), keys, "left_semi")
    if len(batches) > 1:
        latest = log.groupBy(*keys).agg(F.max(packed(log, [BATCH_COLUMN], keys)).alias("_latest"))
        log = unpacked(latest, "_latest", log, [BATCH_COLUMN], keys)
    return log.select(*keys, *[c for c in log.columns if c not in (*keys, BATCH_COLUMN)])


def compact_changes(spark: SparkSession, changes: str, keys: list[str], target: str) -> None:
    """Write the resolved change log as one snapshot table at ``target``."""
    resolved = resolve_changes(spark, changes, keys)
    if resolved is not None:
        resolved.write.mode("errorifexists").parquet(target)


# Open-book contribution of one loan state row, as additive measures.
MONITOR_SUMS = (
    "loans", "outstanding_exposure", "current_loans", "current_exposure", "delinquent_loans",
    "delinquent_exposure", "default_loans", "default_exposure", "_ead_rate", "_ead_mob",
)


def open_book_contributions(state_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per loan: its additive contribution to the open-book summary (zero when not open)."""
    f = fact_ops.derive_fact_columns(fact_ops.tape_fields(state_rows, ("loan_id",)), policy)
    is_open = F.col("is_open_book").eqNullSafe(True)
    ead = F.col("outstanding_principal")
    cur = is_open & (F.col("loan_status") == "Current")
    dlq = is_open & F.col("is_delinquent").eqNullSafe(True)
    dft = is_open & (F.col("loan_status") == "Default")

    def num(p: Column, v: Column) -> Column:
        return F.when(p, v).otherwise(F.lit(0.0))

    return f.select(
        "loan_id",
        F.when(is_open, 1).otherwise(0).cast("long").alias("loans"),
        num(is_open, ead).alias("outstanding_exposure"),
        F.when(cur, 1).otherwise(0).cast("long").alias("current_loans"),
        num(cur, ead).alias("current_exposure"),
        F.when(dlq, 1).otherwise(0).cast("long").alias("delinquent_loans"),
        num(dlq, ead).alias("delinquent_exposure"),
        F.when(dft, 1).otherwise(0).cast("long").alias("default_loans"),
        num(dft, ead).alias("default_exposure"),
        num(is_open, F.coalesce(ead * F.col("interest_rate"), F.lit(0.0))).alias("_ead_rate"),
        num(is_open, F.coalesce(ead * F.col("months_on_book"), F.lit(0.0))).alias("_ead_mob"),
    )


def summary_from_sums(sums: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The open-book summary columns from running sums (NULL where nothing contributes)."""
    def when_any(n: str, v: str) -> Column:
        return F.when(F.col(n) > 0, F.col(v))

    return sums.select(
        *(keep or []),
        "loans",
        when_any("loans", "outstanding_exposure").alias("outstanding_exposure"),
        "current_loans", when_any("current_loans", "current_exposure").alias("current_exposure"),
        "delinquent_loans", when_any("delinquent_loans", "delinquent_exposure").alias("delinquent_exposure"),
        "default_loans", when_any("default_loans", "default_exposure").alias("default_exposure"),
        safe_ratio(when_any("delinquent_loans", "delinquent_exposure"),
                   when_any("loans", "outstanding_exposure")).alias("delinquent_exposure_rate"),
        safe_ratio(when_any("loans", "_ead_rate"), when_any("loans", "outstanding_exposure")).alias(
            "weighted_average_interest_rate"
        ),
        safe_ratio(when_any("loans", "_ead_mob"), when_any("loans", "outstanding_exposure")).alias(
            "exposure_weighted_months_on_book"
        ),
    )


class LoanStateSink:
    """``foreachBatch`` sink: upserts updated loans and, optionally, advances the monitor.

    For the monitor, each updated loan's previous state is looked up in the change log
    (batches before this one), its old contribution retracted and the new one added to the
    running sums of the previous batch. Every write is keyed by batch id, so a replayed
    batch produces the same files.
    """

    def __init__(self, root: str, monitor: bool = False, policy: Policy = DEFAULT_POLICY):
        self.root = root
        self.monitor = monitor
        self.policy = policy

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def monitor_path(self) -> str:
        return f"{self.root}/monitor"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
                     f"{self.changes}/{BATCH_COLUMN}={batch_id:012d}")
        if not self.monitor:
            return
        stored = spark.read.parquet(f"{self.changes}/{BATCH_COLUMN}={batch_id:012d}")
        new = open_book_contributions(stored.drop(BATCH_COLUMN), self.policy)
        old_state = resolve_changes(spark, self.changes, ["loan_id"], before=batch_id, only=stored)
        delta = new.select("loan_id", *[F.col(c) for c in MONITOR_SUMS])
        if old_state is not None:
            old = open_book_contributions(old_state, self.policy)
            delta = delta.unionByName(old.select("loan_id", *[(-F.col(c)).alias(c) for c in MONITOR_SUMS]))
        step = delta.agg(*[F.sum(c).alias(c) for c in MONITOR_SUMS])
        previous = None
        if storage.list_dir(spark, self.monitor_path):
            prior = spark.read.parquet(self.monitor_path).where(F.col(BATCH_COLUMN) < batch_id)
            previous = prior.orderBy(F.col(BATCH_COLUMN).desc()).limit(1).select(*MONITOR_SUMS)
        if previous is not None:
            step = step.unionByName(previous).agg(*[F.sum(c).alias(c) for c in MONITOR_SUMS])
        filled = step.select(*[F.coalesce(F.col(c), F.lit(0).cast(
            "long" if c.endswith("loans") else "double")).alias(c) for c in MONITOR_SUMS])
        _write_batch(filled.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
                     f"{self.monitor_path}/{BATCH_COLUMN}={batch_id:012d}")


def start_loan_state_stream(
    rows: DataFrame, root: str, checkpoint: str, monitor: bool = False, available_now: bool = True,
    policy: Policy = DEFAULT_POLICY, landed_bytes: int = 0,
) -> StreamingQuery:
    """Start the loan-state stream; state and progress live in ``checkpoint``.

    The first start fixes the number of state partitions: the session's shuffle partitions, or
    more where the ``landed_bytes`` to be read need them.
    """
    writer = loan_state_updates(rows).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(LoanStateSink(root, monitor, policy))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = rows.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", max(int(partitions), -(-landed_bytes // STATE_PARTITION_BYTES)))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def loan_state_table(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The stored loan state: the change log resolved to each loan's latest update."""
    resolved = resolve_changes(spark, f"{root}/changes", ["loan_id"])
    if resolved is None:
        raise FileNotFoundError(f"no loan state under {root}")
    return resolved.select("loan_id", "versions", *columns)


def monitor_rows(spark: SparkSession, root: str) -> DataFrame:
    """One open-book summary row per processed batch, with its batch id."""
    sums = spark.read.parquet(f"{root}/monitor")
    return summary_from_sums(sums, keep=[BATCH_COLUMN])


# Per-delivery quality counters.

def delivery_line_updates(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Streaming aggregation per (source_file, source_line): copies landed and row flags."""
    f = fact_ops.parse_month_dates(fact_ops.parse_numerics(rows, policy))
    junk = is_junk_row()
    flagged = f.select(
        "source_file", "source_line", "loaded_at",
        junk.cast("int").alias("junk"),
        (~junk & F.col("issue_date").isNull()).cast("int").alias("bad_issue_date"),
        (~junk & F.col("funded_amount").isNull()).cast("int").alias("bad_funded_amount"),
        (~junk & F.col("term_months").isNull()).cast("int").alias("bad_term"),
        (F.abs(F.col("total_payment") - (F.col("principal_received") + F.col("interest_received")
                                          + F.col("late_fees_received") + F.col("recoveries")))
         > F.lit(policy.cash_tolerance)).eqNullSafe(True).cast("int").alias("cash_flow_break"),
    )
    return flagged.groupBy("source_file", "source_line").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(c).alias(c) for c in ("junk", "bad_issue_date", "bad_funded_amount", "bad_term", "cash_flow_break")],
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


class ChangeLogSink:
    """``foreachBatch`` sink appending a batch's updated keys to a change log, idempotently."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
                     f"{self.root}/changes/{BATCH_COLUMN}={batch_id:012d}")


def start_delivery_quality_stream(
    rows: DataFrame, root: str, checkpoint: str, available_now: bool = True, policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    writer = delivery_line_updates(rows, policy).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(ChangeLogSink(root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-delivery counters from the resolved per-line change log."""
    lines = resolve_changes(spark, f"{root}/changes", ["source_file", "source_line"])
    if lines is None:
        raise FileNotFoundError(f"no delivery counters under {root}")
    n = F.col("copies")
    return lines.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(n * F.col("junk")).cast("long").alias("junk_rows"),
        F.sum(n * F.col("bad_issue_date")).cast("long").alias("bad_issue_date_rows"),
        F.sum(n * F.col("bad_funded_amount")).cast("long").alias("bad_funded_amount_rows"),
        F.sum(n * F.col("bad_term")).cast("long").alias("bad_term_rows"),
        F.sum(n * F.col("cash_flow_break")).cast("long").alias("cash_flow_break_rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def run_to_completion(start: Callable[[], StreamingQuery]) -> None:
    """Start a stream with an available-now trigger and wait until it has read everything."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")

