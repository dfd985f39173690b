"""Column expressions that cut text columns into words and 5-word shingles inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; words are what spaces and 0x09-0x0D separate. Null gives none."""
    trimmed = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(F.lower(trimmed), r"[\x20\x09-\x0D]+"))


def shingles(word_hashes: Column) -> Column:
    """Hashes of each run of five words, in order of place, given the hash of every word.

    Fewer than five words make one shingle; no words make none.
    """
    size = F.size(word_hashes)
    whole = F.when(size == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(word_hashes)))
    runs = F.transform(
        F.slice(word_hashes, 1, F.greatest(size - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda first, k: F.xxhash64(first, *(F.get(word_hashes, k + j) for j in range(1, SHINGLE_WORDS))),
    )
    return F.when(size < SHINGLE_WORDS, whole).otherwise(runs)


def hashed(items: Column) -> Column:
    return F.transform(items, lambda x: F.xxhash64(x))
