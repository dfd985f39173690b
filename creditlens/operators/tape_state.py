"""Loan state across deliveries: latest state per loan, duplicates, status migration,
quarantine of unusable rows and cash-flow exceptions.

A loan can be delivered several times: late, restated with a newer status, or landed twice.
These operators group tape rows by loan id. Every per-id aggregate here (``max_by``,
``min_by``, counts, distinct counts) has a partial form, so a loan id delivered very many
times is combined map-side and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.parsing import blank_to_null, parse_decimal
from creditlens.operators import fact as fact_ops
from creditlens.operators.marts import cash_gap
from creditlens.operators.packing import packed, unpacked
from creditlens.policy import DEFAULT_POLICY, LANDING_COLUMNS, REQUIRED_COLUMNS, Policy


def field_columns(tape: DataFrame) -> list[str]:
    """Every tape column that carries loan data, i.e. all but the landing metadata."""
    return [c for c in tape.columns if c not in LANDING_COLUMNS]


def row_digest(fields: list[str]) -> Column:
    """SHA-256 of a row's field values: equal exactly when the fields are equal (barring a
    SHA-256 collision), and 32 bytes to shuffle instead of every field."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields])), 256)


def is_junk_row() -> Column:
    """True when every required field except the id is NULL (footer and subtotal lines)."""
    cond = None
    for c in REQUIRED_COLUMNS:
        if c == "id":
            continue
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def usable_id() -> Column:
    """The id trimmed of spaces, or NULL when it is NULL or empty."""
    return blank_to_null("id")


def loan_rows(tape: DataFrame) -> DataFrame:
    """Tape rows that describe a loan: a usable id and not a junk row, with ``loan_id``."""
    return tape.where(~is_junk_row() & usable_id().isNotNull()).withColumn("loan_id", usable_id())


#: What decides which row of a loan is the latest.
LANDING_ORDER = ("loaded_at", "source_file", "source_line")


def landing_order() -> Column:
    return F.struct(*LANDING_ORDER)


def latest_loan_state(tape: DataFrame) -> DataFrame:
    """One row per loan id: its latest delivered row, plus ``versions`` (distinct field rows)."""
    fields = field_columns(tape)
    rows = loan_rows(tape)
    # Distinct counts shuffle what is aggregated beside them twice, so whole rows are kept apart from them.
    versions = rows.groupBy("loan_id").agg(F.count_distinct(F.unhex(row_digest(fields))).alias("versions"))
    latest = rows.groupBy("loan_id").agg(F.max_by(packed(tape, LANDING_ORDER), landing_order()).alias("_latest"))
    return unpacked(latest.join(versions, "loan_id").select("loan_id", "versions", "_latest"), "_latest", tape, LANDING_ORDER)


def status_transition_matrix(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts and funded exposure per (first status, latest status) of re-delivered loans."""
    fields = field_columns(tape)
    rows = loan_rows(tape)
    per_loan = rows.groupBy("loan_id").agg(
        F.count_distinct(row_digest(fields)).alias("_versions"),
        F.min_by(F.struct(F.col("loan_status")), landing_order()).alias("_first"),
        F.max_by(F.struct(F.col("loan_status"), F.col("funded_amnt")), landing_order()).alias("_last"),
    ).where(F.col("_versions") >= 2)
    pairs = per_loan.select(
        F.trim(F.col("_first.loan_status")).alias("from_status"),
        F.trim(F.col("_last.loan_status")).alias("to_status"),
        parse_decimal(F.col("_last.funded_amnt")).alias("_funded"),
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_funded").alias("funded_exposure")
    )


RAW_KEPT = ("id", "issue_d", "funded_amnt", "term", "loan_status")


def numbered_tape(tape: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Tape rows numbered as in the fact table, keeping the raw text of a few columns."""
    numbered = fact_ops.assign_loan_ids(fact_ops.tape_fields(tape, extra))
    return numbered.withColumns({f"_raw_{c}": F.col(c) for c in RAW_KEPT}).withColumn("_junk", is_junk_row())


def quarantine_reasons(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every fact row with ``reason`` (first failing rule, NULL if usable) and ``raw_value``."""
    numbered = numbered_tape(tape)
    f = fact_ops.derive_fact_columns(numbered, policy)
    known = F.col("loan_status").isin(*policy.all_statuses)
    rules: list[tuple[Column, str, Column]] = [
        (F.col("_junk"), "junk_row", F.lit(None).cast("string")),
        (blank_to_null("_raw_id").isNull(), "missing_id", F.col("_raw_id")),
        (F.col("issue_date").isNull(), "bad_issue_date", F.col("_raw_issue_d")),
        (F.col("funded_amount").isNull(), "bad_funded_amount", F.col("_raw_funded_amnt")),
        (F.col("term_months").isNull(), "bad_term", F.col("_raw_term")),
        (F.col("loan_status").isNull() | ~known, "unknown_status", F.col("_raw_loan_status")),
        ((F.abs(cash_gap()) > F.lit(policy.cash_tolerance)).eqNullSafe(True), "cash_flow_break",
         F.lit(None).cast("string")),
    ]
    reason = None
    raw = None
    for cond, name, value in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
        raw = F.when(cond, value) if raw is None else raw.when(cond, value)
    return f.withColumns({"reason": reason, "raw_value": raw})


def quarantine_tape_rows(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quarantined side: source_row_number, loan_id, reason, raw_value of rejected rows."""
    return quarantine_reasons(tape, policy).where(F.col("reason").isNotNull()).select(
        "source_row_number", "loan_id", "reason", "raw_value"
    )


def accepted_fact_rows(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted side: fact rows with no quarantine reason."""
    return quarantine_reasons(tape, policy).where(F.col("reason").isNull()).select(*fact_ops.FACT_COLUMNS)


def duplicate_loan_report(tape: DataFrame, numbered: bool = True) -> DataFrame:
    """Loan ids held by two or more fact rows, with copy, file, landing and status detail.

    Rows without a usable id get a generated ``row-<n>`` id that no other row shares, so
    they can never be duplicates. With ``numbered=False`` (valid when no delivered id looks
    like a generated one) the report groups by the trimmed id directly and skips numbering.
    """
    fields = field_columns(tape)
    if numbered:
        extra = tuple(c for c in tape.columns if c not in REQUIRED_COLUMNS and c not in LANDING_COLUMNS[:2])
        rows = fact_ops.assign_loan_ids(fact_ops.tape_fields(tape, extra))
    else:
        rows = tape.where(usable_id().isNotNull()).withColumn("loan_id", usable_id())
    grouped = rows.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row_digest(fields)).alias("distinct_rows"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.array_sort(F.collect_set(F.trim(F.col("loan_status")))).alias("statuses"),
    )
    return grouped.where(F.col("rows") >= 2)


def cash_flow_breaks(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fact rows whose total payment misses its cash components by more than the tolerance."""
    components = (
        F.col("principal_received") + F.col("interest_received")
        + F.col("late_fees_received") + F.col("recoveries")
    )
    gap = F.col("total_payment") - components
    return fact.where((F.abs(gap) > F.lit(policy.cash_tolerance)).eqNullSafe(True)).select(
        "source_row_number", "loan_id", "loan_status", "total_payment",
        components.alias("component_sum"), gap.alias("gap"),
    )


def grain_gap(tape: DataFrame) -> DataFrame:
    """Fact rows minus distinct loan ids, from the tape without numbering rows.

    Valid when no delivered id looks like a generated ``row-<n>`` id: then each row without
    a usable id holds a loan id of its own.
    """
    uid = usable_id()
    return tape.agg(
        (F.count(F.lit(1)) - F.count_distinct(uid) - F.count_if(uid.isNull())).cast("double").alias("grain_gap")
    )


def approx_tape_grain_check(tape: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """:func:`approx_loan_grain_check` computed on the tape directly (same validity as
    :func:`grain_gap`): a sketch over delivered ids plus the exact count of rows without one."""
    uid = usable_id()
    agg = tape.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.approx_count_distinct(uid, relative_error) + F.count_if(uid.isNull())).cast("double").alias(
            "distinct_loan_ids_estimate"
        ),
    )
    return _grain_estimates(agg)


def _grain_estimates(agg: DataFrame) -> DataFrame:
    dup = F.col("rows") - F.col("distinct_loan_ids_estimate")
    return agg.select(
        "rows", "distinct_loan_ids_estimate", dup.alias("duplicate_rows_estimate"),
        (dup > F.lit(0.02) * F.col("distinct_loan_ids_estimate")).alias("grain_suspect"),
    )


def approx_loan_grain_check(fact: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Exact row count with a HyperLogLog++ estimate of distinct loan ids.

    With the default relative standard error of 0.5%, the 2% suspicion threshold lies four
    standard errors out. The sketch is a fixed-size partial aggregate, so its cost does not
    grow with the number of distinct ids.
    """
    agg = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("loan_id", relative_error).cast("double").alias("distinct_loan_ids_estimate"),
    )
    return _grain_estimates(agg)
