"""Whole rows as one value, for aggregates that keep the latest row of each key.

A tape row has about fifty short texts. As columns of their own each takes 16 bytes or more
wherever rows are sorted, shuffled or kept as state; as one JSON array they take less than half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _texts(like: DataFrame, order: Sequence[str]) -> list[str]:
    return [name for name, kind in like.dtypes if kind == "string" and name not in order]


def packed(rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """All columns but ``keys`` as one value; the greatest is the row that is last by ``order``."""
    texts = _texts(rows.drop(*keys), order)
    others = [c for c in rows.columns if c not in (*keys, *order, *texts)]
    return F.struct(*order, *others, packed_texts(rows, order, keys).alias("_texts"))


def packed_texts(rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """The texts of a row, other than ``keys`` and those in ``order``, as one JSON array."""
    return F.to_json(F.array(*_texts(rows.drop(*keys), order)).cast("array<string>"))


def unpacked(rows: DataFrame, value: str, like: DataFrame, order: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Turn column ``value``, made by :func:`packed` from rows ``like`` these, into their columns again."""
    place = {c: i for i, c in enumerate(_texts(like.drop(*keys), order))}
    others = [c for c in rows.columns if c != value]
    parsed = rows.select(*others, value, F.from_json(f"{value}._texts", "array<string>").alias("_texts"))
    fields = [c for c in like.columns if c not in keys]
    return parsed.select(*others, *((F.col("_texts")[place[c]] if c in place else F.col(value)[c]).alias(c) for c in fields))
