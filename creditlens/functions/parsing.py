"""Column expressions that turn raw tape text into typed values.

All of them are built from Spark's own expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fractional part, an
# optional exponent. Everything else (thousands separators, unit suffixes, 'n/a',
# 'NaN', 'Infinity', Java float suffixes such as '1d') is rejected before the cast.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_MONTHS = "|".join(MONTH_ABBREVIATIONS)
_MONTH_YEAR4 = rf"^({_MONTHS})-[0-9]{{4}}\z"
_MONTH_YEAR2 = rf"^({_MONTHS})-[0-9]{{2}}\z"

# Two-digit years at or above this value belong to the 1900s, below it to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: str | Column, strip: str | None = None) -> Column:
    """Double value of plain decimal text after trimming spaces; NULL for anything else.

    ``strip`` removes every occurrence of the given characters first (used for '%').
    """
    c = _col(text)
    if strip:
        c = F.regexp_replace(c, "[" + "".join("\\" + ch for ch in strip) + "]", "")
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def parse_term_months(text: str | Column, allowed: Iterable[int] = (36, 60)) -> Column:
    """First allowed term, as a whole number of months, found anywhere in the trimmed text."""
    pattern = "(" + "|".join(str(int(t)) for t in allowed) + ")"
    return F.nullif(F.regexp_extract(F.trim(_col(text)), pattern, 1), F.lit("")).cast("int")


_MONTH_LETTERS = "".join(MONTH_ABBREVIATIONS)


def parse_month_date(text: str | Column) -> Column:
    """First day of the month written as ``Mon-YYYY``, or ``Mon-YY`` with a 1969-2068 window.

    The two shapes are recognised by anchored patterns; the month number then comes from the
    abbreviation's position in the month list, and the year from the digits after the hyphen.
    """
    t = F.trim(_col(text))
    month = F.floor((F.instr(F.lit(_MONTH_LETTERS), F.substring(t, 1, 3)) + 2) / 3).cast("int")
    yy = F.substring(t, 5, 2).cast("int")
    short_year = F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)
    return (
        F.when(t.rlike(_MONTH_YEAR4), F.make_date(F.substring(t, 5, 4).cast("int"), month, F.lit(1)))
        .when(t.rlike(_MONTH_YEAR2), F.make_date(short_year, month, F.lit(1)))
    )


def blank_to_null(text: str | Column) -> Column:
    """Trimmed text, with empty text turned into NULL."""
    t = F.trim(_col(text))
    return F.when(t != "", t)
