"""Personal data: strict finds against plain Python patterns."""

import random
import re

from pyspark.sql import functions as F

from creditlens.llm import pii


def _luhn(digits):
    total = sum(int(d) if k % 2 == 0 else (2 * int(d) - 9 * (d > "4")) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _strict(text):
    """The spans of the strict patterns, by the plain rules."""
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return {(k, m.start(), m.end()) for k, (pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m.group())}


def _made_up(rng):
    """A made-up address, host, card and phone number."""
    body = "".join(rng.choice("0123456789") for _ in range(15))
    card = next(body + d for d in "0123456789" if _luhn(body + d))
    phone = "".join(rng.choice("123456789") for _ in range(10))
    name = "".join(rng.choice("abcdefgh") for _ in range(5))
    return f"{name}.x@{name}.example.org", ".".join(str(rng.randrange(256)) for _ in range(4)), " ".join(card[k : k + 4] for k in range(0, 16, 4)), f"+1 {phone[:3]} {phone[3:6]} {phone[6:]}"


def test_strict_finds_equal_plain_patterns(spark):
    rng = random.Random(11)
    words = lambda: " ".join(rng.choice(["call", "or", "write", "to", "née", "the", "10.5", "2019-04-02"]) for _ in range(rng.randint(1, 8)))
    texts = [f"{words()} {rng.choice(_made_up(rng))} {words()}" for _ in range(600)]
    texts += [None, "", "+1", "1.2.3.4.5.6.7.8", "999.1.1.1", "a@b@c.de", "x@y.z" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    detector = pii.fit(spark, docs)
    for r in pii.find_personal_data(docs, detector).collect():
        assert {(x.kind, x.start, x.end) for x in r.spans if x.strict} == _strict(r.text), r.text


def test_trees_learn_from_every_document(spark):
    # Made-up finds in a few of very many documents.
    finds = F.when(F.col("doc_id") % 10_000 == 7, "write to a.b@example.org").when(F.col("doc_id") % 10_000 == 8, "build 300.1.2.3 of it")
    docs = spark.range(200_000).select(F.col("id").alias("doc_id")).withColumn("text", F.coalesce(finds, F.lit("plain words")))
    assert pii.fit(spark, docs).trees
