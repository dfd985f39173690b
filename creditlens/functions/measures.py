"""Shared measure expressions: safe ratios, rate comparisons, weighted means and the
default-rate family used by the marts.

Ratios use ``try_divide`` so a zero denominator gives NULL instead of an ANSI error, and a
NULL on either side gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pp_change(baseline: str | Column, comparison: str | Column) -> Column:
    """Change between two rates in percentage points."""
    return F.lit(100.0) * (_col(comparison) - _col(baseline))


def relative_change(baseline: str | Column, comparison: str | Column) -> Column:
    """(comparison - baseline) / baseline; NULL for a zero or NULL baseline."""
    return safe_ratio(_col(comparison) - _col(baseline), baseline)


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Aggregate sum(weight * value) / sum(weight).

    A row whose value is NULL keeps its weight in the denominator.
    """
    return safe_ratio(F.sum(_col(weight) * _col(value)), F.sum(_col(weight)))


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where the predicate is true (NULL counts as false); 0 on no match."""
    return F.count_if(predicate.eqNullSafe(True))


def sum_where(predicate: Column, value: str | Column) -> Column:
    """Aggregate: sum of value over rows where the predicate is true; NULL when none match."""
    return F.sum(F.when(predicate.eqNullSafe(True), _col(value)))


def default_measures(flag: str = "is_default_strict", exposure: str = "funded_amount",
                     exposure_name: str = "exposure") -> list[Column]:
    """loans, exposure, defaults for a population.

    ``defaults`` sums the flag cast to a count, so it is NULL on an empty population
    (there is nothing to add) and skips rows whose flag is NULL.
    """
    return [
        F.count(F.lit(1)).alias("loans"),
        F.sum(exposure).alias(exposure_name),
        F.sum(F.col(flag).cast("long")).alias("defaults"),
        F.sum(F.when(F.col(flag), F.col(exposure))).alias("_default_exposure"),
    ]


def default_ratios(exposure_name: str = "exposure") -> dict[str, Column]:
    """default_rate and exposure_default_rate over the columns made by :func:`default_measures`."""
    return {
        "default_rate": safe_ratio("defaults", "loans"),
        "exposure_default_rate": safe_ratio("_default_exposure", exposure_name),
    }
