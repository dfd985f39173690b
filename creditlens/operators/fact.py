"""Loan-level transforms: from landed tape text to the typed 44-column ``fact_loan`` table.

Each transform takes a DataFrame holding raw tape columns (and the columns earlier steps
added) and returns it with its own columns added. They are plain projections, so Catalyst
fuses the whole chain into one codegen stage after the scan; only row numbering shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.parsing import blank_to_null, parse_decimal, parse_month_date, parse_term_months
from creditlens.operators.identity import assign_row_numbers
from creditlens.policy import DEFAULT_POLICY, LANDING_COLUMNS, REQUIRED_COLUMNS, Policy

# Raw money, rate and ratio columns and the fact column each becomes, in contract order.
NUMERIC_SOURCES: dict[str, str] = {
    "loan_amnt": "loan_amount",
    "funded_amnt": "funded_amount",
    "out_prncp": "outstanding_principal",
    "int_rate": "interest_rate",
    "annual_inc": "annual_income",
    "dti": "dti",
    "total_pymnt": "total_payment",
    "total_rec_prncp": "principal_received",
    "total_rec_int": "interest_received",
    "total_rec_late_fee": "late_fees_received",
    "recoveries": "recoveries",
    "collection_recovery_fee": "collection_recovery_fee",
}

# Raw categorical columns, the fact column each becomes, and the case fix applied.
TEXT_SOURCES: dict[str, tuple[str, str | None]] = {
    "grade": ("grade", "upper"),
    "sub_grade": ("sub_grade", "upper"),
    "loan_status": ("loan_status", None),
    "purpose": ("purpose", "lower"),
    "addr_state": ("state", "upper"),
    "earliest_cr_line": ("earliest_credit_line", None),
}

DATE_SOURCES: dict[str, str] = {
    "issue_d": "issue_date",
    "last_pymnt_d": "last_payment_date",
    "last_credit_pull_d": "last_credit_pull_date",
}

FLAG_COLUMNS = (
    "is_default_strict", "is_non_default_strict", "is_delinquent", "is_charged_off",
    "is_open_book", "is_model_eligible",
)

WATERFALL_COLUMNS = (
    "net_recovery", "principal_recovery_applied", "gross_principal_shortfall",
    "net_credit_loss", "net_cash_return",
)

FACT_COLUMNS: tuple[str, ...] = (
    "loan_id", "source_row_number", "loan_amount", "funded_amount", "outstanding_principal",
    "term_months", "interest_rate", "grade", "sub_grade", "annual_income", "issue_date",
    "issue_year", "contractual_maturity_date", "is_contractually_mature", "months_on_book",
    "remaining_contract_months", "loan_status", "purpose", "dti", "state", "earliest_credit_line",
    "total_payment", "principal_received", "interest_received", "late_fees_received", "recoveries",
    "collection_recovery_fee", "net_recovery", "principal_recovery_applied",
    "gross_principal_shortfall", "net_credit_loss", "net_cash_return", "last_payment_date",
    "last_credit_pull_date", "is_default_strict", "is_non_default_strict", "is_delinquent",
    "is_charged_off", "is_open_book", "is_model_eligible", "interest_rate_band", "dti_band",
    "income_band", "loan_amount_band",
)


def assign_loan_ids(tape: DataFrame) -> DataFrame:
    """Add ``source_row_number`` (1..N by source file, then line) and ``loan_id``.

    ``loan_id`` is the trimmed id, or ``row-<n>`` when the id is NULL or blank.
    """
    numbered = assign_row_numbers(tape, "source_file", "source_line", "source_row_number")
    return numbered.withColumn(
        "loan_id",
        F.coalesce(blank_to_null("id"), F.concat(F.lit("row-"), F.col("source_row_number").cast("string"))),
    )


def numeric_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Parsed money, rate and ratio values, and the term in months, from raw text columns."""
    parsed = {
        target: parse_decimal(source, strip="%" if source == "int_rate" else None)
        for source, target in NUMERIC_SOURCES.items()
    }
    parsed["term_months"] = parse_term_months("term", policy.allowed_terms)
    return parsed


def text_columns() -> dict[str, Column]:
    """Trimmed categorical text with the case of grade, sub-grade, state and purpose fixed."""
    out: dict[str, Column] = {}
    for source, (target, case) in TEXT_SOURCES.items():
        c = F.trim(F.col(source))
        if case == "upper":
            c = F.upper(c)
        elif case == "lower":
            c = F.lower(c)
        out[target] = c
    return out


def date_columns() -> dict[str, Column]:
    """First-of-month dates parsed from ``Mon-YYYY`` / ``Mon-YY`` text."""
    return {target: parse_month_date(source) for source, target in DATE_SOURCES.items()}


def parse_numerics(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse money, rate and ratio text to doubles and the term text to months."""
    return df.withColumns(numeric_columns(policy))


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim categorical text and fix the case of grade, sub-grade, state and purpose."""
    return df.withColumns(text_columns())


def parse_month_dates(df: DataFrame) -> DataFrame:
    """Parse ``Mon-YYYY`` / ``Mon-YY`` month text to first-of-month dates."""
    return df.withColumns(date_columns())


def status_flags(status: Column, outstanding: Column, policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """The six status flags for a trimmed status and a parsed outstanding balance."""
    is_default = status.isin(*policy.default_statuses)
    is_non_default = status.isin(*policy.non_default_statuses)
    return {
        "is_default_strict": is_default,
        "is_non_default_strict": is_non_default,
        "is_delinquent": status.isin(*policy.delinquent_statuses),
        "is_charged_off": status.isin(*policy.charged_off_statuses),
        "is_open_book": status.isin(*policy.open_statuses) & (F.coalesce(outstanding, F.lit(0.0)) > 0),
        "is_model_eligible": is_default | is_non_default,
    }


def classify_status(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the six status flags; needs ``loan_status`` (trimmed) and ``outstanding_principal``."""
    return df.withColumns(status_flags(F.col("loan_status"), F.col("outstanding_principal"), policy))


def maturity_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Issue year, maturity date and maturity flag from ``issue_date`` and ``term_months``."""
    maturity = F.add_months(F.col("issue_date"), F.col("term_months"))
    return {
        "issue_year": F.year("issue_date"),
        "contractual_maturity_date": maturity,
        "is_contractually_mature": maturity <= F.lit(policy.snapshot_date),
    }


def add_maturity(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Issue year, contractual maturity date, and maturity by the snapshot date."""
    return df.withColumns(maturity_columns(policy))


def seasoning_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Calendar months on book at the observation date, and remaining contract months."""
    obs = policy.observation_date
    mob = (
        F.lit(12) * (F.lit(obs.year) - F.year("issue_date")) + (F.lit(obs.month) - F.month("issue_date"))
    ).cast("long")
    return {
        "months_on_book": mob,
        "remaining_contract_months": F.greatest(F.col("term_months").cast("long") - mob, F.lit(0).cast("long")),
    }


def add_seasoning(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Calendar months on book at the observation date, and remaining contract months."""
    return df.withColumns(seasoning_columns(policy))


def waterfall_columns(charged_off: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """The loss waterfall in two steps: values from parsed amounts, then those built on them.

    ``charged_off`` is the charged-off predicate; NULL counts as not charged off.
    """
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in (
        "recoveries", "collection_recovery_fee", "funded_amount", "principal_received", "total_payment")}
    co = charged_off.eqNullSafe(True)
    first = {
        "net_recovery": F.greatest(z["recoveries"] - z["collection_recovery_fee"], F.lit(0.0)),
        "gross_principal_shortfall": F.when(
            co, F.greatest(z["funded_amount"] - z["principal_received"], F.lit(0.0))
        ).otherwise(F.lit(0.0)),
        "net_cash_return": z["total_payment"] - z["collection_recovery_fee"] - z["funded_amount"],
    }
    applied = F.least(F.col("net_recovery"), F.col("gross_principal_shortfall"))
    second = {
        "principal_recovery_applied": applied,
        "net_credit_loss": F.when(co, F.col("gross_principal_shortfall") - applied).otherwise(F.lit(0.0)),
    }
    return first, second


def add_loss_waterfall(df: DataFrame) -> DataFrame:
    """Net recovery, principal shortfall, recovery applied, net credit loss, net cash return."""
    first, second = waterfall_columns(F.col("is_charged_off"))
    return df.withColumns(first).withColumns(second)


def band_expression(value: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Left-closed banding of a numeric column; NULL stays NULL."""
    expr = F.when(value < F.lit(float(edges[0])), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(float(edge)), F.lit(label))
    return expr.when(value >= F.lit(float(edges[-1])), F.lit(labels[-1]))


def band_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    return {name: band_expression(F.col(b.source), b.edges, b.labels) for name, b in policy.bands.items()}


def add_bands(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The four risk bands (interest rate, DTI, income, funded amount)."""
    return df.withColumns(band_columns(policy))


def derive_fact_columns(numbered: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply every loan-level transform to numbered tape rows (keeps the raw columns too).

    The transforms are grouped into three projections by what they depend on (raw text;
    parsed values; waterfall intermediates), which gives the same columns as applying them
    one by one with fewer plan nodes to analyse.
    """
    parsed = numbered.withColumns({**numeric_columns(policy), **text_columns(), **date_columns()})
    charged_off = F.col("loan_status").isin(*policy.charged_off_statuses)
    first, second = waterfall_columns(charged_off)
    derived = parsed.withColumns({
        **status_flags(F.col("loan_status"), F.col("outstanding_principal"), policy),
        **maturity_columns(policy),
        **seasoning_columns(policy),
        **first,
        **band_columns(policy),
    })
    return derived.withColumns(second)


def tape_fields(tape: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The required tape columns and the landing keys a fact build needs."""
    return tape.select(*REQUIRED_COLUMNS, *LANDING_COLUMNS[:2], *extra)


def build_fact_loan(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The 44-column ``fact_loan`` table: one row per tape row, none dropped or merged."""
    numbered = assign_loan_ids(tape_fields(tape))
    return derive_fact_columns(numbered, policy).select(*FACT_COLUMNS)


def build_fact_subset(tape: DataFrame, raw_columns: tuple[str, ...], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fact table computed from only some raw columns, for queries that read a few facts.

    Rows are numbered exactly as in :func:`build_fact_loan`, but numbering groups rows by the
    columns it carries, so carrying only ``raw_columns`` (plus the id and landing keys) makes
    it much cheaper. Fact columns derived from raw columns not listed are NULL; a caller must
    list every raw column its output depends on.
    """
    keep = dict.fromkeys(("id", *raw_columns))
    numbered = assign_loan_ids(tape.select(*keep, *LANDING_COLUMNS[:2]))
    missing = {c: F.lit(None).cast("string") for c in REQUIRED_COLUMNS if c not in keep}
    return derive_fact_columns(numbered.withColumns(missing), policy).select(*FACT_COLUMNS)


def build_fact_measures(tape: DataFrame, policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact table for aggregate queries that never read the row-identity columns.

    Same rows and columns as :func:`build_fact_loan`, but ``source_row_number`` and
    ``loan_id`` are left NULL, so no row numbering (and no shuffle) runs before the
    aggregate. Marts, expected loss and vintage views read only measures and attributes,
    so their results are identical on either table. Landing columns to ``keep`` are added.
    """
    raw = tape_fields(tape).withColumns({
        "source_row_number": F.lit(None).cast("long"), "loan_id": F.lit(None).cast("string"),
    })
    return derive_fact_columns(raw, policy).select(*FACT_COLUMNS, *keep)


def generated_ids_may_collide(tape: DataFrame) -> bool:
    """Whether some usable id looks like a generated ``row-<n>`` id.

    When none does, every generated id is distinct from every delivered one, so duplicate
    detection can group by the trimmed id alone without numbering rows first.
    """
    return tape.where(blank_to_null("id").rlike("^row-[0-9]+$")).limit(1).count() > 0


# Populations: name -> predicate over fact columns. NULL counts as false.
def population_predicates() -> dict[str, Column]:
    resolved = (
        F.col("is_model_eligible") & F.col("issue_date").isNotNull() & F.col("funded_amount").isNotNull()
    )
    return {
        "resolved": resolved,
        "fully_matured": resolved & F.col("is_contractually_mature"),
        "benchmark": (
            F.col("is_model_eligible") & F.col("is_contractually_mature")
            & F.col("grade").isNotNull() & F.col("funded_amount").isNotNull()
        ),
        "open_book": F.col("is_open_book"),
        "scorable": (
            F.col("is_open_book") & (F.col("outstanding_principal") > 0) & F.col("grade").isNotNull()
        ),
    }


POPULATIONS = ("resolved", "fully_matured", "benchmark", "open_book", "scorable")


def in_population(scope: str) -> Column:
    """Predicate for one named population, with NULL folded to false."""
    try:
        pred = population_predicates()[scope]
    except KeyError:
        raise ValueError(f"unknown population {scope!r}; expected one of {POPULATIONS}") from None
    return pred.eqNullSafe(True)


def select_population(fact: DataFrame, scope: str) -> DataFrame:
    """Fact rows of one population."""
    return fact.where(in_population(scope))


def tag_populations(fact: DataFrame) -> DataFrame:
    """One row per (fact row, population it belongs to): source_row_number, population, loan_id."""
    tags = F.array_compact(F.array(*[F.when(in_population(p), F.lit(p)) for p in POPULATIONS]))
    return fact.select("source_row_number", F.explode(tags).alias("population"), "loan_id")
