"""Find the loan that a row without an id belongs to, from what stays the same over a loan's life.

Candidates agree on one of several groups of fields. How much each field then says is learned
from the candidates themselves by expectation-maximisation: how often it agrees between two
rows of one loan, against how often it agrees between any two loans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.fact import derive_fact_columns, tape_fields
from creditlens.operators.tape_state import latest_loan_state
from creditlens.policy import DEFAULT_POLICY, Policy

#: Attributes fixed when a loan is issued. Status, payments and balances move on and are not compared.
FIELDS = (
    "issue_date", "earliest_credit_line", "interest_rate", "amount", "term_months", "purpose",
    "annual_income", "dti", "state",
)
#: Groups of fields that candidates share, each narrow enough to leave few other loans, so that
#: a row with one unreadable or changed field is still found by another group.
BLOCKS = (
    ("issue_date", "earliest_credit_line", "interest_rate", "amount"),
    ("issue_date", "amount", "annual_income", "dti"),
    ("earliest_credit_line", "interest_rate", "amount", "term_months", "purpose"),
    ("issue_date", "earliest_credit_line", "interest_rate", "purpose", "state"),
)
KEY = ("source_file", "source_line")
#: A row is linked if its best candidate is at least this likely.
LINK_FROM = 0.9
#: Weight, in rows, of the expectation that a field of the same loan agrees in 95 of 100 cases.
PRIOR_ROWS, PRIOR_AGREE = 10, 0.95


@dataclass(frozen=True)
class Weights:
    """``same`` and ``other``: chance that a field agrees within a loan and between loans; ``known_share``: of rows whose loan is known."""

    same: dict[str, float]
    other: dict[str, float]
    known_share: float

    def evidence(self, field: str, agrees: bool) -> float:
        """Log of how much likelier the outcome is within a loan than between loans."""
        same, other = self.same[field], self.other[field]
        return math.log(same / other) if agrees else math.log((1 - same) / (1 - other))


def _attributes(rows: DataFrame, keep: tuple[str, ...], policy: Policy) -> DataFrame:
    typed = derive_fact_columns(tape_fields(rows, keep), policy).withColumn("amount", F.coalesce("funded_amount", "loan_amount"))
    return typed.select(*KEY, *keep, *FIELDS)


def _all_agree(block: tuple[str, ...]) -> Column:
    return F.forall(F.array(*(F.coalesce(F.col(f"agree_{f}"), F.lit(False)) for f in block)), lambda agrees: agrees)


def _with_blocks(rows: DataFrame) -> DataFrame:
    """One row for each group of fields that the row has in full."""
    keys = [
        F.when(F.forall(F.array(*(F.col(f).isNotNull() for f in block)), lambda there: there),
               F.struct(F.lit(i).alias("block"), F.xxhash64(*block).alias("block_key")))
        for i, block in enumerate(BLOCKS)
    ]
    return rows.select("*", F.inline(F.array_compact(F.array(*keys))))


def candidates(incoming: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs that share a group of fields, each once, with ``agree_<field>`` (NULL where either side lacks it)."""
    left = _with_blocks(incoming)
    right = _with_blocks(profiles).select("block", "block_key", "loan_id", "loans", *(F.col(f).alias(f"known_{f}") for f in FIELDS))
    pairs = left.join(right, ["block", "block_key"]).select(
        *KEY, "block", "loan_id", "loans", *((F.col(f) == F.col(f"known_{f}")).alias(f"agree_{f}") for f in FIELDS)
    )
    first = F.coalesce(*(F.when(_all_agree(block), F.lit(i)) for i, block in enumerate(BLOCKS)))
    return pairs.where(F.col("block") == first).drop("block")


def chance_agreement(profiles: DataFrame) -> dict[str, float]:
    """For each field, how often two different known loans have the same value."""
    values = profiles.select("loans", *(F.col(f).cast("string").alias(f) for f in FIELDS)).unpivot(["loans"], list(FIELDS), "field", "value")
    counts = values.where("value IS NOT NULL").groupBy("field", "value").agg(F.sum("loans").cast("double").alias("n"))
    pairs = counts.groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("same"))
    found = {r.field: (r.same + 1) / (r.n * (r.n - 1) + 2) for r in pairs.collect()}
    return {f: min(found.get(f, 0.5), 0.99) for f in FIELDS}


def learn_weights(pairs: DataFrame, other: dict[str, float], incoming: int, known: int, rounds: int = 50) -> Weights:
    """Expectation-maximisation over the counts of agreement patterns, at most 3 to the power of the number of fields."""
    agree = [f"agree_{f}" for f in FIELDS]
    patterns = [(tuple(r[:-1]), r[-1]) for r in pairs.groupBy(*agree).agg(F.sum("loans")).collect()]
    weights = Weights(dict.fromkeys(FIELDS, PRIOR_AGREE), other, 0.5)
    for _ in range(rounds):
        agreed, seen, matches = dict.fromkeys(FIELDS, 0.0), dict.fromkeys(FIELDS, 0.0), 0.0
        for pattern, count in patterns:
            outcome = [(f, a) for f, a in zip(FIELDS, pattern) if a is not None]
            log_odds = math.log(weights.known_share / known) + sum(weights.evidence(f, a) for f, a in outcome)
            share = count / (1 + math.exp(-log_odds))
            matches += share
            for f, a in outcome:
                seen[f] += share
                agreed[f] += share * a
        same = {f: (agreed[f] + PRIOR_ROWS * PRIOR_AGREE) / (seen[f] + PRIOR_ROWS) for f in FIELDS}
        weights = Weights(same, other, min((matches + 1) / (incoming + 2), 0.99))
    return weights


def link_rows(incoming: DataFrame, known: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each tape row of ``incoming`` the known loan it belongs to: source_file, source_line, linked_loan_id, match_probability.

    ``known`` holds tape rows with ids; the latest row of each loan is compared. Copies of an
    incoming row (same file and line) count once, and its own id is never read. A row belongs to at most one
    loan, so equally good candidates share the probability and none of them is linked.
    ``match_probability`` is that of the best candidate, NULL if there is none. Known loans
    alike in every field are compared as one. Needs a checkpoint folder.
    """
    rows = _attributes(incoming.dropDuplicates(list(KEY)), (), policy)
    loans = _attributes(latest_loan_state(known), ("loan_id",), policy)
    profiles = loans.groupBy(*FIELDS).agg(F.min("loan_id").alias("loan_id"), F.count(F.lit(1)).alias("loans")).checkpoint()
    pairs = candidates(rows, profiles).checkpoint()
    n_known = profiles.agg(F.coalesce(F.sum("loans"), F.lit(0))).first()[0]
    weights = learn_weights(pairs, chance_agreement(profiles), rows.count(), max(n_known, 1))
    evidence = sum(
        (F.when(F.col(f"agree_{f}"), weights.evidence(f, True)).when(~F.col(f"agree_{f}"), weights.evidence(f, False)).otherwise(0.0) for f in FIELDS),
        F.lit(math.log(weights.known_share / max(n_known, 1))),
    )
    best = pairs.withColumn("odds", F.exp(evidence)).groupBy(*KEY).agg(
        F.max(F.struct("odds", "loan_id")).alias("best"), F.sum(F.col("odds") * F.col("loans")).alias("all_odds")
    ).select(*KEY, "best.loan_id", (F.col("best.odds") / (F.col("all_odds") + (1 - weights.known_share))).alias("match_probability"))
    return rows.select(*KEY).join(best, list(KEY), "left").select(
        *KEY, F.when(F.col("match_probability") >= LINK_FROM, F.col("loan_id")).alias("linked_loan_id"), "match_probability"
    )


def link_quality(links: DataFrame, truth: DataFrame, known_ids: DataFrame) -> DataFrame:
    """One row: ``precision`` of the links and ``recall`` over rows whose loan is known.

    ``truth`` has each row's key and true ``loan_id``, ``known_ids`` the known ``loan_id``.
    """
    ids = known_ids.select("loan_id", F.lit(True).alias("is_known")).distinct()
    judged = links.join(truth, list(KEY)).join(ids, "loan_id", "left")
    right = F.count_if(F.col("linked_loan_id") == F.col("loan_id"))
    linked, findable = F.count("linked_loan_id"), F.count("is_known")
    return judged.agg(
        F.count(F.lit(1)).alias("rows"), linked.alias("linked"), findable.alias("known_loans"),
        F.try_divide(right, linked).alias("precision"), F.try_divide(right, findable).alias("recall"),
    )
