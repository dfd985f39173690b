"""Document fingerprints by one-permutation MinHash, as column expressions.

The hashes of a document's 5-word shingles fall into 128 bins by their highest bits, and
each bin keeps its smallest hash. An empty bin borrows from the filled bin that comes first
in an order of its own, the same order for every document, so that two documents borrow
alike where they are alike (optimal densification). Eight low bits of each bin are kept,
and the share of equal bins is corrected for the matches that eight bits give by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.word_columns import hashed, shingles, words

BINS = 128
_BIN_SHIFT = 57
_CHANCE = 1 / 256


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text``: 256 hexadecimal digits, two for each bin.

    A null text and a text without words have an empty fingerprint. Equal texts have equal
    fingerprints. Existing columns other than ``name`` stay as they are.
    """
    step = f"__{name}"
    bin_of = lambda x: F.shiftright(x, _BIN_SHIFT) + BINS // 2
    code_of = lambda x: x.bitwiseAND(255)
    lows = F.col(f"{step}_lows")
    docs = docs.withColumn(f"{step}_words", hashed(words(F.col(text))))
    docs = docs.withColumn(f"{step}_sorted", F.sort_array(shingles(F.col(f"{step}_words"))))
    ordered = F.col(f"{step}_sorted")
    docs = docs.withColumn(
        f"{step}_lows",
        F.filter(ordered, lambda x, k: (k == 0) | (F.shiftright(x, _BIN_SHIFT) != F.shiftright(F.get(ordered, k - 1), _BIN_SHIFT))),
    )
    docs = docs.withColumn(f"{step}_bins", F.transform(lows, bin_of))
    bins = F.col(f"{step}_bins")
    # The order in which bin j borrows is that of the hashes of (j, other bin); the code rides in the low bits.
    borrowed = lambda j: F.array_min(F.transform(lows, lambda x: F.xxhash64(j, bin_of(x)).bitwiseAND(-256).bitwiseOR(code_of(x))))
    own = lambda j: F.get(lows, (F.array_position(bins, j) - 1).cast("int"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    filled = F.when(F.size(lows) == BINS, lows).otherwise(
        F.transform(numbers, lambda j: F.when(F.array_contains(bins, j), own(j)).otherwise(borrowed(j)))
    )
    digits = F.array_join(F.transform(filled, lambda x: F.substring(F.hex(code_of(x) + 256), 2, 2)), "")
    return docs.withColumn(name, F.when(F.size(lows) == 0, "").otherwise(digits)).drop(
        *(f"{step}_{x}" for x in ("words", "sorted", "lows", "bins"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted documents have in common, from 0 to 1.

    Equal fingerprints give 1, also two empty ones; an empty and a filled one give 0.
    """
    places = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda k: F.substr(a, k, F.lit(2)) == F.substr(b, k, F.lit(2)))) / BINS
    corrected = F.greatest((equal - _CHANCE) / (1 - _CHANCE), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)
