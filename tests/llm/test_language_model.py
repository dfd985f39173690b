"""Text probabilities: unigram part against plain counts, the model's sum over all words, and its gain on unseen texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.llm.language_model import score_texts


def _base(rows, held_out):
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(w for k, text in rows if not held_out(k) for w in tokens(text))
    total = sum(counts.values())
    return {
        k: (held_out(k), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)))
        for k, t in rows
    }


def test_context_helps_on_unseen_texts_and_unigrams_equal_plain_counts(spark):
    # Made-up texts in two "languages" of 60 words each.
    rng = random.Random(5)
    rows = [(k, " ".join(f"{'xy'[k % 2]}{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randint(1, 60)))) for k in range(600)]
    rows += [(600, None), (601, ""), (602, "never seen before"), (604, "X1 \n\tx1")]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in score_texts(spark, docs, F.col("doc_id") % 5 == 2).collect()}
    for k, (held_out, size, known, total, base) in _base(rows, lambda k: k % 5 == 2).items():
        assert tuple(found[k])[1:5] == (held_out, size, known, total)
        assert found[k].base_score == pytest.approx(base)
    unseen = [r for r in found.values() if r.held_out and r.doc_id < 600]
    # Knowing the language is worth up to one bit a word; so few texts teach a part of it.
    assert sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen) > 0.25 * math.log10(2)
    assert score_texts(spark, docs.limit(0), F.lit(False)).count() == 0
    assert all(abs(r.score) < 1e-6 for r in score_texts(spark, docs, F.lit(True)).collect())


def test_chances_of_different_texts_add_up_to_less_than_one(spark):
    # Made-up texts of one to three words; held out are all texts of up to two words, one of which was never seen.
    words = ["a", "b", "c", "unseen"]
    texts = ["", *words, *(f"{x} {y}" for x in words for y in words)]
    rows = [(k, " ".join(words[: 1 + k % 3])) for k in range(9000)] + [(10000 + k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(spark, docs, F.col("doc_id") >= 10000).where("held_out").collect()
    assert 0.3 < sum(10**r.score for r in found) < 1


def test_every_place_of_a_text_is_learned_from(spark):
    # Made-up texts of seven words; only the fifth depends on another, the fourth.
    text = lambda a, b: f"one two three {a}1 {b}2 six seven"
    rows = [(k, text("xy"[k % 2], "xy"[k % 2])) for k in range(4000)] + [(9000, text("x", "x")), (9001, text("x", "y"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score - r.base_score for r in score_texts(spark, docs, F.col("doc_id") >= 9000).where("held_out").collect()}
    assert found[9000] > found[9001] + 0.3
