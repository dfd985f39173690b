"""Credit policy: the dates, status sets, loss parameters and bands a build uses.

Every operator takes a :class:`Policy` (or the piece of it it needs) as an argument, so a
different book or a different cut-off date is a new ``Policy`` value, not a code change.
The defaults below describe a consumer-loan book observed in April 2019 with a
2018 year-end maturity cut-off.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Raw tape columns every delivery must carry, in contract order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "id", "loan_amnt", "funded_amnt", "out_prncp", "term", "int_rate", "grade", "sub_grade",
    "annual_inc", "issue_d", "loan_status", "purpose", "dti", "addr_state", "earliest_cr_line",
    "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "collection_recovery_fee", "last_pymnt_d", "last_credit_pull_d",
)

# Landing metadata columns added to every tape row when it is stored.
LANDING_COLUMNS: tuple[str, ...] = ("source_file", "source_line", "loaded_at")

# Loan-status sets, matched exactly and case-sensitively after trimming spaces.
DEFAULT_STATUSES = ("Charged Off", "Default", "Does not meet the credit policy. Status:Charged Off")
NON_DEFAULT_STATUSES = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")
DELINQUENT_STATUSES = ("Late (31-120 days)", "Late (16-30 days)", "In Grace Period")
CHARGED_OFF_STATUSES = ("Charged Off", "Does not meet the credit policy. Status:Charged Off")
OPEN_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)", "Default")


@dataclass(frozen=True)
class Band:
    """A left-closed banding: ``value < edges[0]`` takes ``labels[0]`` and so on."""

    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("a band needs exactly one more label than edges")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("band edges must ascend")


# Risk bands: output column -> (input column, edges, labels).
DEFAULT_BANDS: dict[str, Band] = {
    "interest_rate_band": Band("interest_rate", (10, 15, 20), ("<10%", "10-14.99%", "15-19.99%", "20%+")),
    "dti_band": Band("dti", (10, 20, 30), ("<10", "10-19.99", "20-29.99", "30+")),
    "income_band": Band(
        "annual_income", (40000, 75000, 125000), ("<$40k", "$40k-$74,999", "$75k-$124,999", "$125k+")
    ),
    "loan_amount_band": Band(
        "funded_amount", (5000, 15000, 25000), ("<$5k", "$5k-$14,999", "$15k-$24,999", "$25k+")
    ),
}


@dataclass(frozen=True)
class Policy:
    """Everything a build needs besides the data."""

    snapshot_date: dt.date = dt.date(2018, 12, 31)
    observation_date: dt.date = dt.date(2019, 4, 1)
    fallback_lgd: float = 0.60
    pd_smoothing_observations: float = 100.0
    lgd_smoothing_exposure: float = 1_000_000.0
    default_statuses: tuple[str, ...] = DEFAULT_STATUSES
    non_default_statuses: tuple[str, ...] = NON_DEFAULT_STATUSES
    delinquent_statuses: tuple[str, ...] = DELINQUENT_STATUSES
    charged_off_statuses: tuple[str, ...] = CHARGED_OFF_STATUSES
    open_statuses: tuple[str, ...] = OPEN_STATUSES
    allowed_terms: tuple[int, ...] = (36, 60)
    cash_tolerance: float = 0.02
    bands: dict[str, Band] = field(default_factory=lambda: dict(DEFAULT_BANDS))

    def __post_init__(self) -> None:
        if not 0 < self.fallback_lgd <= 1:
            raise ValueError("fallback_lgd must lie in (0, 1]")
        if not self.pd_smoothing_observations > 0:
            raise ValueError("pd_smoothing_observations must be positive")
        if not self.lgd_smoothing_exposure > 0:
            raise ValueError("lgd_smoothing_exposure must be positive")
        if not self.allowed_terms:
            raise ValueError("allowed_terms must not be empty")

    @property
    def all_statuses(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for group in (self.default_statuses, self.non_default_statuses, self.delinquent_statuses,
                      self.charged_off_statuses, self.open_statuses):
            for s in group:
                seen[s] = None
        return tuple(seen)


DEFAULT_POLICY = Policy()
