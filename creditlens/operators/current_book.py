"""Views of the book as last delivered, in which every loan counts once.

They type the latest delivered row of each loan by the rules of the fact table and bring in
what other systems know: exposure limits, charge-off dates and recovery receipts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.measures import safe_ratio
from creditlens.operators import marts
from creditlens.operators.fact import derive_fact_columns
from creditlens.operators.tape_state import landing_order, latest_loan_state, loan_rows
from creditlens.policy import DEFAULT_POLICY, LANDING_COLUMNS, REQUIRED_COLUMNS, Policy

LIMITED_DIMENSIONS = {"state": "state", "purpose": "purpose", "grade": "grade"}


def _typed(rows: DataFrame, policy: Policy) -> DataFrame:
    """Fact columns of tape rows that already carry their loan_id."""
    return derive_fact_columns(rows.withColumn("source_row_number", F.lit(None).cast("long")), policy)


def current_loans(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The latest delivered row of each loan, with the columns of the fact table."""
    return _typed(latest_loan_state(tape.select(*REQUIRED_COLUMNS, *LANDING_COLUMNS)), policy)


def calendar_months(start: str | Column, end: str | Column) -> Column:
    """Calendar months from one date to another, whatever the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def concentration_limits(loans: DataFrame, limits: DataFrame) -> DataFrame:
    """Share of open-book exposure per state, purpose and grade against ``limits``.

    ``limits`` (segment_type, segment_value, max_share) match whatever their case and outer
    spaces. One without a value holds for all segments of its type that have none of their
    own; the smallest of several applies; unusable shares are ignored. Without a limit there
    is no breach.
    """
    plain = lambda c: F.lower(F.trim(c))
    usable = limits.where(F.col("max_share").isNotNull() & ~F.isnan("max_share") & (F.col("max_share") >= 0)).groupBy(
        plain("segment_type").alias("_type"), plain("segment_value").alias("_value")
    ).agg(F.min("max_share").alias("_limit"))
    general = usable.where("_value IS NULL").select("_type", F.col("_limit").alias("_general"))
    segments = marts.open_book_segments(loans, LIMITED_DIMENSIONS).withColumns(
        {"_type": F.col("segment_type"), "_value": plain("segment_value")}
    )
    placed = segments.join(usable, ["_type", "_value"], "left").join(general, "_type", "left")
    placed = placed.withColumn("max_share", F.coalesce("_limit", "_general"))
    breach = F.coalesce(F.col("exposure_share") > F.col("max_share"), F.lit(False))
    return placed.select(
        "segment_type", "segment_value", "outstanding_exposure", "exposure_share", "max_share", breach.alias("is_breach"),
        F.when(breach, F.col("outstanding_exposure") * (1 - F.col("max_share") / F.col("exposure_share"))).otherwise(0.0).alias("excess_exposure"),
    )


def charge_off_days(charge_offs: DataFrame) -> DataFrame:
    """First charge-off day of each loan, its id as text."""
    return charge_offs.where("charged_off_on IS NOT NULL").groupBy(F.col("loan_id").cast("string").alias("loan_id")).agg(
        F.min("charged_off_on").alias("charged_off_on")
    )


def recovery_timing(loans: DataFrame, charge_offs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Money recovered by months since charge-off, for each issue year, and its cumulative share of the shortfall.

    Receipts without a day or an amount are left out, and a missing fee is nothing. Returned
    receipts have negative amounts. The shortfall is that of all charged-off loans of the year.
    """
    charged = loans.where("issue_year IS NOT NULL").select("loan_id", "issue_year", "gross_principal_shortfall").join(
        charge_off_days(charge_offs), "loan_id"
    )
    shortfall = charged.groupBy("issue_year").agg(F.sum("gross_principal_shortfall").alias("shortfall"))
    booked = receipts.where("received_on IS NOT NULL AND amount IS NOT NULL").select(
        F.col("loan_id").cast("string").alias("loan_id"), "received_on", "amount",
        (F.col("amount") - F.coalesce("collection_fee", F.lit(0.0))).alias("net"),
    )
    months = booked.join(charged, "loan_id").groupBy(
        "issue_year", calendar_months("charged_off_on", "received_on").alias("months_since_charge_off")
    ).agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("gross_recovered"), F.sum("net").alias("net_recovered"))
    to_date = Window.partitionBy("issue_year").orderBy("months_since_charge_off").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("cumulative_net_recovered", F.sum("net_recovered").over(to_date)).join(shortfall, "issue_year").select(
        *months.columns, "cumulative_net_recovered", safe_ratio("cumulative_net_recovered", "shortfall").alias("cumulative_recovery_rate")
    )


def charge_off_curves(loans: DataFrame, charge_offs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cumulative charge-offs and net loss of each issue year by months on book.

    A year is followed as far as its youngest loan had come on the observation date, so every
    loan was observed throughout. Months without a charge-off have a row too.
    """
    dated = loans.where("issue_date IS NOT NULL AND funded_amount IS NOT NULL").select(
        "loan_id", "issue_year", "issue_date", "funded_amount", "net_credit_loss"
    ).join(charge_off_days(charge_offs), "loan_id", "left")
    cells = dated.groupBy("issue_year", F.greatest(calendar_months("issue_date", "charged_off_on"), F.when(F.col("charged_off_on").isNotNull(), 0)).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("funded_amount").alias("funded"), F.sum("net_credit_loss").alias("loss"), F.max("issue_date").alias("youngest")
    )
    years = cells.groupBy("issue_year").agg(
        F.sum("n").alias("loans"), F.sum("funded").alias("funded_exposure"), calendar_months(F.max("youngest"), F.lit(policy.observation_date)).alias("last")
    ).where("last >= 0")
    grid = years.select("issue_year", "loans", "funded_exposure", F.explode(F.sequence(F.lit(0), "last")).alias("months_on_book"))
    found = cells.where("month IS NOT NULL").select("issue_year", F.col("month").alias("months_on_book"), "n", "loss")
    to_date = Window.partitionBy("issue_year").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        "charged_off_loans": F.coalesce(F.sum("n").over(to_date), F.lit(0).cast("long")),
        "net_credit_loss": F.coalesce(F.sum("loss").over(to_date), F.lit(0.0)),
    }
    return grid.join(found, ["issue_year", "months_on_book"], "left").withColumns(sums).select(
        "issue_year", "months_on_book", "loans", "funded_exposure", "charged_off_loans", "net_credit_loss",
        safe_ratio("charged_off_loans", "loans").alias("charge_off_rate"), safe_ratio("net_credit_loss", "funded_exposure").alias("net_loss_rate"),
    )


def open_book_roll_forward(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How open-book exposure moved from month to month (UTC) as new and restated rows landed.

    A loan only moves in months in which it was delivered, so each loan's last row of such a
    month is compared with the one before it. Closing exposure is opening exposure plus what
    entered, less what was charged off or closed, plus the change of what stayed open.
    """
    month = F.trunc(F.to_utc_timestamp("loaded_at", F.current_timezone()), "month")
    tape = tape.select(*REQUIRED_COLUMNS, *LANDING_COLUMNS).withColumn("month", month)
    last = loan_rows(tape).groupBy("loan_id", "month").agg(F.max_by(F.struct(*REQUIRED_COLUMNS, *LANDING_COLUMNS[:2]), landing_order()).alias("row"))
    is_true = lambda c: F.col(c).eqNullSafe(True)
    states = _typed(last.select("loan_id", "month", "row.*"), policy).select(
        "loan_id", "month", is_true("is_open_book").alias("open"), is_true("is_charged_off").alias("charged_off"), is_true("is_delinquent").alias("late"),
        F.when(is_true("is_open_book"), F.coalesce("outstanding_principal", F.lit(0.0))).otherwise(0.0).alias("ead"),
    )
    loan = Window.partitionBy("loan_id").orderBy("month")
    moves = states.withColumns({f"was_{c}": F.lag(c, 1, default).over(loan) for c, default in (("open", False), ("late", False), ("ead", 0.0))})
    stayed, left = F.col("open") & F.col("was_open"), ~F.col("open") & F.col("was_open")
    total = lambda condition, value: F.sum(F.when(condition, value).otherwise(0.0))
    monthly = moves.groupBy("month").agg(
        total(F.col("open") & ~F.col("was_open"), F.col("ead")).alias("entered_exposure"),
        total(left & F.col("charged_off"), F.col("was_ead")).alias("charged_off_exposure"),
        total(left & ~F.col("charged_off"), F.col("was_ead")).alias("closed_exposure"),
        total(stayed, F.col("ead") - F.col("was_ead")).alias("balance_change"),
        total(stayed & F.col("late") & ~F.col("was_late"), F.col("ead")).alias("newly_delinquent_exposure"),
    )
    ends = tape.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
    months = ends.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = months.join(monthly, "month", "left").na.fill(0.0)
    change = F.col("entered_exposure") - F.col("charged_off_exposure") - F.col("closed_exposure") + F.col("balance_change")
    # One row for each month, so a single window over all of them stays small.
    closing = F.sum(change).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    opening = F.coalesce(F.sum(change).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return rows.select(
        "month", opening.alias("opening_exposure"), "entered_exposure", "charged_off_exposure", "closed_exposure", "balance_change",
        "newly_delinquent_exposure", closing.alias("closing_exposure"),
    )
