"""Personal data in texts: strict patterns, plus near misses that boosted trees recognise.

High-recall generators propose overlapping spans of four kinds. Proposals that pass a kind's
strict pattern and check (parts of an address, the Luhn digit, number lengths) are personal
data for certain and are always kept. Gradient-boosted trees learn from them how such data is
written and what surrounds it; other proposals are added if the trees' score reaches the
lowest threshold at which enough of the held-back proposals were right.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.components import stored
from creditlens.plans import storage
from creditlens.sources import tables

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. The look-behinds and possessive quantifiers only save time: they find the
#: leftmost, longest matches, as the plain patterns do.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns for what people write instead.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?: ?\. ?[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./-]{0,3}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:00[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What a text with digits must also hold for a pattern to be tried; a card needs 14 digits, loose or not.
_NEEDS = {
    "ip": r"[0-9] ?\.", "phone": r"[0-9)][\x20().0-9-]{4}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}|[0-9]{4}[\x20./-]{1,3}[0-9]{4}[\x20./-]{1,3}[0-9]",
}

#: The least precision asked of what the trees add.
PRECISION = 0.95
LABELS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(k: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, k: total + value(k)) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _may_hold(kind: str) -> Column:
    """A quick test that spares most texts a kind's patterns."""
    text = F.col("text")
    if kind == "email":
        return text.contains("@") | text.contains("(at)") | text.contains("[at]")
    return F.when(F.col("_digits"), text.rlike(_NEEDS[kind])).otherwise(False)


def _matches(docs: DataFrame, name: str, pattern: str, may: Column) -> DataFrame:
    """Add column ``name``: each match with its place in characters and a little text around it."""
    text, found, gaps = F.col("text"), F.col(f"{name}_found"), F.col(f"{name}_gaps")
    docs = docs.withColumn(f"{name}_found", F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
    docs = docs.withColumn(f"{name}_gaps", F.when(F.size(found) > 0, F.split(text, pattern, -1)))
    item = lambda start, m, k: F.struct(
        start.alias("start"), (start + F.char_length(m)).alias("end"), m.alias("found"), F.right(F.get(gaps, k), F.lit(12)).alias("before"), F.left(F.get(gaps, k + 1), F.lit(12)).alias("after")
    )
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")

    def step(state: Column, k: Column) -> Column:
        start = state["at"] + F.char_length(F.get(gaps, k))
        m = F.get(found, k)
        return F.struct((start + F.char_length(m)).alias("at"), F.concat(state["out"], F.array(item(start, m, k))).alias("out"))

    numbers = F.sequence(F.lit(0), F.size(found) - 1)
    walked = F.aggregate(numbers, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda state: state["out"])
    return docs.withColumn(name, F.when(F.size(found) > 0, walked).otherwise(empty)).drop(f"{name}_found", f"{name}_gaps")


def propose(docs: DataFrame) -> DataFrame:
    """Add ``proposals`` to ``docs``: kind (its number in KINDS), start, end, strict, and the features of the trees.

    ``strict`` is true where the strict pattern and check hold. Loose proposals that overlap
    a strict one of any kind are left out.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    docs = docs.withColumn("_digits", F.col("text").rlike("[0-9]"))
    names, strict, loose = [], [], []
    for number, kind in enumerate(KINDS):
        for name, pattern, out in ((f"_{kind}", STRICT[kind], strict), (f"_loose_{kind}", LOOSE[kind], loose)):
            docs = _matches(docs, name, pattern, _may_hold(kind))
            names.append(name)
            out.append(F.transform(F.col(name), _described(number, out is strict)))
    docs = docs.withColumns({"_strict": F.concat(*strict), "_loose": F.concat(*loose)}).drop("_digits", *names)
    docs = docs.withColumn("_certain", F.filter("_strict", lambda x: x["strict"]))
    free = lambda x: ~F.exists("_certain", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    others = F.filter(F.concat(F.filter("_strict", lambda x: ~x["strict"]), "_loose"), free)
    return docs.withColumn("proposals", F.concat("_certain", others)).drop("_strict", "_loose", "_certain")


def _described(number: int, strict: bool) -> Callable[[Column], Column]:
    """Turns a match of one kind into a proposal."""
    passes = (lambda found: _passes(KINDS[number], found)) if strict else (lambda found: F.lit(False))
    return lambda x: F.struct(
        F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        passes(x["found"]).alias("strict"), _features(number, x).alias("features"),
    )


def _features(kind: int, x: Column) -> Column:
    """How a proposal is written and what stands beside it, as numbers."""
    count = lambda text, pattern: F.char_length(F.regexp_replace(text, f"[^{pattern}]", ""))
    found, before, after = x["found"], x["before"], x["after"]
    numbers = [
        F.lit(kind), F.char_length(found), count(found, "0-9"), count(found, "A-Za-z"), count(found, " "), count(found, "."), count(found, "-"),
        F.size(F.split(found, "[^0-9]+")), before.rlike("[A-Za-z0-9]$"), after.rlike("^[A-Za-z0-9]"), before.rlike("[=:#$] ?[\"']?$"), after.rlike("^[\\x20.,;!?]|^$"),
    ]
    return F.array(*(n.cast("double") for n in numbers))


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as an expression over the features."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(F.get(features, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class Detector(NamedTuple):
    """Fitted trees with their weights, and the least score of an added span; without trees nothing is added."""

    trees: list
    weights: list[float]
    threshold: float

    def score(self, features: Column) -> Column:
        margin = F.lit(0.0)
        for weight, tree in zip(self.weights, self.trees):
            margin = margin + weight * _tree(tree._java_obj.rootNode(), features)
        return 1 / (1 + F.exp(-2 * margin))


def fit(spark: SparkSession, docs: DataFrame) -> Detector:
    """Fit on the proposals of all documents; a fifth of the proposals sets the threshold.

    Proposals that are not strict count as wrong in training, so the trees add only what they
    cannot tell from certain data. Proposals that look alike are learned from as one, weighted
    by their number.
    """
    folder = storage.new_run_dir(spark, "personal-data")
    rows = propose(docs.select("doc_id", "text")).select("doc_id", F.inline_outer("proposals")).where("strict IS NOT NULL").select(
        F.col("strict").cast("double").alias("label"), "features", (F.pmod(F.xxhash64("doc_id", "start"), F.lit(5)) == 0).alias("held")
    )
    rows = stored(spark, rows.groupBy("label", "features", "held").agg(F.count(F.lit(1)).cast("double").alias("n")), folder, "proposals")
    training = rows.where("NOT held").withColumn("vector", array_to_vector("features"))
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return Detector([], [], 1.0)
    model = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="n", maxIter=10, maxDepth=3, seed=7).fit(training)
    detector = Detector(model.trees, list(model.treeWeights), 1.0)
    bins = rows.where("held").groupBy(F.floor(detector.score(F.col("features")) * 50).alias("bin")).agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).collect()
    right = total = 0
    threshold = 1.0
    for step, hits, n in sorted(map(tuple, bins), reverse=True):
        right, total = right + hits, total + n
        if right >= PRECISION * total:
            threshold = max(0.5, step / 50)
    return detector._replace(threshold=threshold)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start, end (characters, end exclusive) and strict, by start, then kind.

    Spans of different kinds may overlap. A null or empty text has none.
    """
    found = propose(docs)
    keep = lambda x: x["strict"] | (detector.score(x["features"]) >= detector.threshold if detector.trees else F.lit(False))
    spans = F.transform(F.filter("proposals", keep), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["strict"].alias("strict")))
    return found.withColumn("spans", F.array_sort(F.array_distinct(spans))).drop("proposals")


def redact(found: DataFrame) -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets; overlapping spans become one, named after the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        between = F.substr("text", state["at"] + 1, x["start"] - state["at"])
        piece = F.when(x["start"] >= state["at"], F.array(between, F.get(F.array(*map(F.lit, LABELS)), x["kind"]))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], piece).alias("out"))

    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substr("text", state["at"] + 1, F.char_length("text")))
    return found.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, step, rest))).drop("spans")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(spark, docs)).select("doc_id", "spans")
    name = lambda x: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"], x["end"])
    strict = F.filter("spans", lambda x: x["strict"])
    of_kind = lambda number: F.filter("spans", lambda x: x["strict"] & (x["kind"] == number))
    counts = [F.size(of_kind(number)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(strict, name), ","), 256).alias("base_sha256"), F.array_join(F.transform("spans", name), ",").alias("spans")
    )
