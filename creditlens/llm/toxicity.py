"""Toxicity by multiple-instance learning: labels belong to documents, scores to sentences.

A document is toxic if any of its sentences is (noisy-or), so sentence weights can be learned
from document labels alone, and the model can point at the offending sentences. A leak term
takes up labels that no sentence explains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import wordhash
from creditlens.llm.components import stored
from creditlens.llm.workers import ship_package
from creditlens.plans import storage
from creditlens.sources import tables

#: A word is weighed if at least this many documents hold it and it tells the labels apart
#: this clearly (log-likelihood ratio; 20 is exceeded by chance about once in 130,000 words).
LEAST_DOCS, LEAST_RATIO = 5, 20.0
#: It must also be this many times as frequent in documents of one label as in the others. Smaller
#: differences turn up in any large corpus, and learning from them is less right on unseen texts.
LEAST_LIFT = 4.0
TOXIC = 0.5


class Model(NamedTuple):
    """Hashes of the weighed words in ascending order, their weights, and the sentence bias and leak."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _separators() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that are no letters, and those that end a sentence."""
    apart, stop = np.ones(256, bool), np.zeros(256, bool)
    apart[65:91] = apart[97:123] = apart[128:] = False
    stop[[10, 33, 46, 63]] = True
    return apart, stop


def _words(part: wordhash.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each word of a slice, and the first word of each text."""
    starts, ends, first = wordhash.word_spans(part, _separators()[0])
    return wordhash.word_hashes(part, starts, ends), starts, first


def _sentences(part: wordhash.Slice, at: np.ndarray) -> np.ndarray:
    """Number of the sentence at each place of a slice; a text's end also ends a sentence."""
    stops = _separators()[1][part.data].astype(np.int64)
    inner = part.offsets[(part.offsets > 0) & (part.offsets < len(stops))]
    stops[inner - 1] = 1
    return (np.cumsum(stops) - stops)[at] if len(at) else at


def _known(labels: DataFrame) -> DataFrame:
    """One label for each document; the join with it leaves texts unsorted, as only labels are hashed."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    return known.hint("shuffle_hash")


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on every document of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    Only the text is used. Null labels are ignored; of repeated ones the highest counts.
    Without labelled documents every text scores 0.
    """
    ship_package(spark)
    known = _known(labels)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for part in wordhash.slices(batch.column(1)):
                words, _, first = _words(part)
                # Every document also counts under a null word, which gives the totals.
                each = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
                label = toxic[part.row : part.row + len(each)]
                word = pa.concat_arrays([pa.array(np.concatenate(each).view(np.int64)), pa.nulls(len(each), pa.int64())])
                yield pa.RecordBatch.from_arrays([word, pa.array(np.concatenate([np.repeat(label, [len(x) for x in each]), label]))], ["word", "toxic"])

    labelled = docs.select("doc_id", "text").join(known, "doc_id").select("toxic", "text")
    counts = labelled.mapInArrow(distinct_words, "word long, toxic long").groupBy("word").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("toxic").cast("double").alias("k")
    )
    folder = storage.new_run_dir(spark, "toxicity")
    counts = stored(spark, counts.where(F.col("word").isNull() | (F.col("n") >= LEAST_DOCS)), folder, "words")
    totals = counts.where("word IS NULL").first()
    n, positive = (totals.n, totals.k) if totals else (0, 0)
    if positive in (0, n):
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, positive / n if n else 0.0)
    gain = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    share, held, hits = positive / n, F.col("n"), F.col("k")
    ratio = gain(hits, held * share) + gain(held - hits, held * (1 - share))
    ratio += gain(positive - hits, (n - held) * share) + gain((n - positive) - (held - hits), (n - held) * (1 - share))
    lift = (hits + 0.5) / positive / ((held - hits + 0.5) / (n - positive))
    telling = (F.greatest(lift, 1 / lift) >= LEAST_LIFT) & (ratio >= LEAST_RATIO)
    rows = counts.where(F.col("word").isNotNull() & telling).select("word", "n").collect()
    words = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    terms, seen = words[order], np.array([r.n for r in rows], float)[order]

    def weighed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for part in wordhash.slices(batch.column(1)) for x in _found(part, terms)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.list_(pa.int64())), pa.array([t for _, t in found], pa.list_(pa.int64()))],
                ["doc_id", "sentences", "terms"],
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    hits = docs.select("doc_id", "text").mapInArrow(weighed_words, f"doc_id {ids}, sentences array<long>, terms array<long>")
    hits = stored(spark, hits.join(known, "doc_id").select("toxic", "sentences", "terms"), folder, "hits")
    # Parameters: weights, then sentence bias, then the logarithm of the leak.
    start = np.concatenate([np.zeros(len(terms)), [-2.0, np.log(0.05)]])
    theta = _descend(lambda theta: _loss(hits, theta, n), start, np.concatenate([n / seen, [1.0, 1.0]]))
    return Model(terms, theta[:-2], float(theta[-2]), float(-np.expm1(-np.exp(theta[-1]))))


def _found(part: wordhash.Slice, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sentence and term number of each weighed word, for each text of a slice."""
    words, starts, first = _words(part)
    term = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
    hit = np.flatnonzero(terms[term] == words) if len(terms) else np.zeros(0, np.int64)
    sentence, term = _sentences(part, starts[hit]), term[hit]
    cuts = np.searchsorted(hit, first)
    return [(sentence[a:b], term[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _loss(hits: DataFrame, theta: np.ndarray, n: float) -> tuple[float, np.ndarray]:
    """Mean negative log-likelihood of all document labels, and its gradient: one row comes from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(theta) + 1)
        for batch in batches:
            total += _batch_loss(theta, batch.column(0).to_numpy(), batch.column(1), batch.column(2))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = np.sum([np.frombuffer(r.sums) for r in hits.mapInArrow(run, "sums binary").collect()], axis=0) / n
    weights = np.concatenate([theta[:-2], [0.0, 0.0]])
    return sums[0] + 0.5e-5 * float(weights @ weights), sums[1:] + 1e-5 * weights


def _batch_loss(theta: np.ndarray, toxic: np.ndarray, sentences: pa.ListArray, terms: pa.ListArray) -> np.ndarray:
    """Summed loss of some documents, followed by its gradient."""
    doc = np.repeat(np.arange(len(toxic)), terms.value_lengths().to_numpy())
    place, term = sentences.flatten().to_numpy(), terms.flatten().to_numpy()
    # Words come in the order of the text, so those of one sentence stand together.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])
    bag, owner = np.cumsum(new) - 1, doc[new]
    z = theta[-2] + np.bincount(bag, theta[:-2][term], len(owner))
    leak = np.exp(theta[-1])
    total = leak + np.bincount(owner, np.logaddexp(0, z), len(toxic))
    chance = np.maximum(-np.expm1(-total), 1e-9)
    slope = np.where(toxic > 0, -np.exp(-total) / chance, 1.0)
    by_bag = slope[owner] * np.exp(-np.logaddexp(0, -z))
    loss = np.where(toxic > 0, -np.log(chance), total).sum()
    return np.concatenate([[loss], np.bincount(term, by_bag[bag], len(theta) - 2), [by_bag.sum(), (slope * leak).sum()]])


def _descend(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], theta: np.ndarray, scale: np.ndarray, steps: int = 30, memory: int = 10,
) -> np.ndarray:
    """Minimise ``loss`` by the L-BFGS method, which needs few passes over the documents.

    ``scale`` says how far each parameter moves for the same slope: rare words further.
    """
    value, grad = loss(theta)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, parts = grad.copy(), []
        for s, y in reversed(past):
            parts.append((s @ way) / (s @ y))
            way -= parts[-1] * y
        way *= scale * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ (scale * past[-1][1])) if past else 1 / np.sqrt(grad @ (scale * grad)))
        for (s, y), part in zip(past, reversed(parts)):
            way += s * (part - (y @ way) / (s @ y))
        fall, size = grad @ way, 1.0
        after, slope = loss(theta - way)
        while not after <= value - 1e-4 * size * fall and size > 1e-3:
            size /= 4
            after, slope = loss(theta - size * way)
        if not after < value:
            break
        move, turn, gained = -size * way, slope - grad, value - after
        if move @ turn > 0:
            past = [*past, (move, turn)][-memory:]
        theta, value, grad = theta + move, after, slope
        if gained < 1e-5 * value:
            break
    return theta


def score(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` to ``docs``, replacing columns of these names.

    toxic_sentences lists each sentence that alone makes the document toxic, with its start
    and end in characters and its score. Null and empty texts get the leak's score.
    """
    ship_package(spark)
    names = ["toxicity", "toxic_sentences"]
    kept = docs.select(*(c for c in docs.columns if c not in names))
    columns = kept.columns
    text_at = columns.index("text")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sentences = [], []
            for part in wordhash.slices(batch.column(text_at)):
                for k, (sentence, term) in enumerate(_found(part, model.terms)):
                    bag, inverse = np.unique(sentence, return_inverse=True)
                    z = model.bias + np.bincount(inverse, model.weights[term], len(bag))
                    scores.append(1 - (1 - model.leak) * float(np.exp(-np.logaddexp(0, z).sum())))
                    chance = 1 / (1 + np.exp(-z))
                    sentences.append(_located(part, k, bag[chance >= TOXIC], chance[chance >= TOXIC]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(sentences, spans)], [*columns, *names])

    schema = kept.selectExpr("*", "0D AS toxicity", "CAST(NULL AS array<struct<start:bigint,end:bigint,score:double>>) AS toxic_sentences").schema
    return kept.mapInArrow(run, schema)


def _located(part: wordhash.Slice, text: int, bag: np.ndarray, chance: np.ndarray) -> list[dict]:
    """Character spans of some sentences of one text."""
    if not len(bag):
        return []
    a, b = part.offsets[text : text + 2]
    number = _sentences(part, np.arange(a, b))
    chars = np.concatenate([[0], np.cumsum((part.data[a:b] & 0xC0) != 0x80)])
    first, last = np.searchsorted(number, bag), np.searchsorted(number, bag, "right")
    return [{"start": int(chars[x]), "end": int(chars[y]), "score": float(p)} for x, y, p in zip(first, last, chance)]


def held_out() -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document, by a model that learns from labels outside the held-out fifth."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(spark, docs, tables.read_table(spark, root, "labels").where(~held_out()))
    return score(spark, docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_sentences",
    )
