"""Log-probabilities of texts from a hashed maximum-entropy model with word classes.

The chance of a word is that of its class, given the words before it, times its share of the
class. A softmax over the classes weighs hashed features of the context: each of the three
words before, two of which skip over others, and the pair just before. The weights are learned
by gradient steps that many tasks take side by side on their own documents; between rounds
their weights are averaged. Before training the model equals the unigram model, so whatever
it gains comes from context.

Words found often enough to matter are numbered; their count is bounded by a constant, so the
tables that every task holds are too. All other words form one class, and their counts, which
grow with the corpus, stay in a distributed table and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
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

#: A word is numbered if it makes up at least this share of the training tokens (at most 2**20
#: words do) and occurs often enough for its neighbours to say what class it belongs to.
LEAST_SHARE, LEAST_COUNT = 2.0**-20, 10
#: Word classes, the last of which holds all words without a number, and rows of the hashed weight table.
CLASSES, WEIGHT_ROWS = 32, 1 << 16
#: Components of the profile by which words are put in classes.
PROFILE = 16
#: Training rounds. They take turns at the places of a text, so that together they predict every word once.
ROUNDS = 3
#: Training tokens for each task, words scored at a time, words in a gradient step and its size.
TASK_TOKENS, BATCH_WORDS, STEP_WORDS, STEP = 16_000_000, 1 << 14, 1 << 10, 0.6
#: Squared slope that every weight row starts with: it keeps steps small for contexts seen a few times.
FIRST_SQUARE = 8.0

END = np.uint64(0xE0D0F7E8711D5A5B)
_START = np.int64(1) << 40


class Vocabulary(NamedTuple):
    """Numbered words by ascending hash, and where the hashes of each leading bit pattern start."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    shift: int

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        at = self.starts[words >> np.uint64(self.shift)]
        stop = self.starts[(words >> np.uint64(self.shift)) + np.uint64(1)]
        found = np.full(len(words), -1, np.int64)
        left = np.flatnonzero(at < stop)
        while len(left):
            hit = self.hashes[at[left]] == words[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < stop[left]]
        return found


class Model(NamedTuple):
    """Class of each numbered word, log of the classes' prior chances, and the weights of the context features.

    ``square`` adds up each weight row's squared slopes; the more there were, the shorter its steps.
    """

    classes: np.ndarray
    prior: np.ndarray
    weights: np.ndarray
    square: np.ndarray


def vocabulary(hashes: np.ndarray, counts: np.ndarray) -> Vocabulary:
    order = np.argsort(hashes)
    hashes, bits = hashes[order], max(1, int(np.ceil(np.log2(len(hashes) + 1))) + 2)
    edges = np.arange((1 << bits) + 1, dtype=np.float64) * 2.0 ** (64 - bits)
    starts = np.searchsorted(hashes, edges[:-1].astype(np.uint64))
    return Vocabulary(hashes, counts[order], np.append(starts, len(hashes)), 64 - bits)


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column with an end after each text, and each text's number of tokens."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in wordhash.slices(text):
        starts, ends, first = wordhash.word_spans(part)
        words.append(np.insert(wordhash.word_hashes(part, starts, ends), first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(words), np.concatenate(sizes)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts of ``docs``; words are named by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _numbered(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Add to ``docs`` its tokens as ``ids``, and ``rare``: each word without a number, with its occurrences.

    An id below 0 stands for a word without a number and keeps 16 bits of its hash.
    """
    names = [c for c in docs.columns if c != "text"]
    rare_type = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = _tokens(batch.column("text"))
            ids = words.numbers(hashes)
            unknown = np.flatnonzero(ids < 0)
            text = np.repeat(np.arange(len(sizes)), sizes)[unknown]
            ids[unknown] = -1 - (hashes[unknown] >> np.uint64(48)).astype(np.int64)
            order = np.lexsort((hashes[unknown], text))
            text, rare = text[order], hashes[unknown][order]
            fresh = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])]) if len(rare) else np.zeros(0, np.int64)
            pairs = pa.StructArray.from_arrays(
                [pa.array(rare[fresh].view(np.int64)), pa.array(np.diff(np.r_[fresh, len(rare)]))], fields=list(rare_type.value_type)
            )
            id_offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            rare_offsets = pa.array(np.searchsorted(text[fresh], np.arange(len(sizes) + 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(id_offsets, pa.array(ids.astype(np.int32))), pa.ListArray.from_arrays(rare_offsets, pairs, type=rare_type)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], [*names, "ids", "rare"])

    schema = docs.select(*names).withColumns({"ids": F.expr("CAST(NULL AS array<int>)"), "rare": F.expr("CAST(NULL AS array<struct<word:bigint,n:bigint>>)")}).schema
    return docs.mapInArrow(run, schema)


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Ids and places in the text of the tokens of some whole texts at a time, and the first text's row."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy().astype(np.int64)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 16 * BATCH_WORDS, "right")) - 1)
        stop = min(stop, len(column))
        part = offsets[row : stop + 1]
        yield values[part[0] : part[-1]], np.arange(part[0], part[-1]) - np.repeat(part[:-1], np.diff(part)), row
        row = stop


def _features(ids: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of the weight table, one column for each feature, for the context of some tokens."""
    before = [np.where(place[at] >= k, ids[np.maximum(at - k, 0)], _START).astype(np.uint64) for k in (1, 2, 3)]
    keys = [before[0] * np.uint64(4), before[1] * np.uint64(4) + np.uint64(1), before[2] * np.uint64(4) + np.uint64(2)]
    keys.append(wordhash.mix(before[0]) * np.uint64(4) + before[1] * np.uint64(8) + np.uint64(3))
    return (wordhash.mix(np.stack(keys, 1)) % np.uint64(WEIGHT_ROWS)).astype(np.int64)


def _chances(model: Model, rows: np.ndarray) -> np.ndarray:
    """Chance of each class in each context."""
    z = model.prior + np.take(model.weights, rows[:, 0], 0)
    for k in range(1, rows.shape[1]):
        z += np.take(model.weights, rows[:, k], 0)
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def _class_of(model: Model, ids: np.ndarray) -> np.ndarray:
    return np.where(ids < 0, CLASSES - 1, model.classes[np.maximum(ids, 0)]) if len(model.classes) else np.full(len(ids), CLASSES - 1)


def _word_classes(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """Put each numbered word in a class of words that have similar neighbours.

    A word's profile adds up fixed random signs of the words next to it, over all training texts.
    """
    size, rng = len(words.hashes), np.random.default_rng(1)
    signs = rng.choice(np.array([-1.0, 1.0], np.float32), (size + 1, PROFILE))
    signs[-1] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, PROFILE))
        for batch in batches:
            for ids, place, _ in _texts(batch.column(0)):
                known, inner = np.where(ids < 0, size, ids), place[1:] > 0
                near = np.zeros((len(ids), PROFILE), np.float32)
                near[1:][inner] = signs[known[:-1][inner]]
                near[:-1][inner] += signs[known[1:][inner]]
                order = np.argsort(known, kind="stable")
                first = np.flatnonzero(np.r_[True, np.diff(known[order]) > 0])
                held = known[order][first]
                sums = np.add.reduceat(near[order], first, axis=0)
                total[held[held < size]] += sums[held < size]
        used = np.flatnonzero(np.abs(total).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(PROFILE))], ["id", *(f"p{k}" for k in range(PROFILE))])

    columns = [f"p{k}" for k in range(PROFILE)]
    sums = texts.select("ids").mapInArrow(run, "id long, " + ", ".join(f"{c} double" for c in columns)).groupBy("id").agg(*(F.sum(c).alias(c) for c in columns))
    found = sums.toArrow()
    profile = np.zeros((size, PROFILE))
    profile[found["id"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], 1)
    # Words next to anything point the same way; what tells words apart is the rest, whatever their frequency.
    profile -= words.counts[:, None] * profile.sum(0) / max(1, words.counts.sum())
    profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
    weight = np.sqrt(words.counts)
    centres = profile[np.argsort(-words.counts, kind="stable")[: CLASSES - 1]]
    for _ in range(20):
        nearest = np.concatenate([np.argmax(profile[k : k + 65536] @ centres.T, 1) for k in range(0, size, 65536)])
        sums = np.stack([np.bincount(nearest, weight * profile[:, k], len(centres)) for k in range(PROFILE)], 1)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    return nearest


def _train(texts: DataFrame, model: Model, turn: int) -> Model:
    """One round: every task takes gradient steps on its own texts, then their weights are averaged."""
    names = [*(f"w{k}" for k in range(CLASSES)), "square"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = model._replace(weights=model.weights.copy(), square=model.square.copy())
        seen = np.zeros(WEIGHT_ROWS, np.int64)
        for batch in batches:
            for ids, place, _ in _texts(batch.column(0)):
                targets = np.flatnonzero(place % ROUNDS == turn)
                for start in range(0, len(targets), STEP_WORDS):
                    at = targets[start : start + STEP_WORDS]
                    rows = _features(ids, place, at)
                    slope = _chances(local, rows)
                    slope[np.arange(len(at)), _class_of(local, ids[at])] -= 1
                    # Numbers of 16 bits are sorted several times as fast.
                    order = np.argsort(rows.ravel().astype(np.uint16), kind="stable")
                    ranked = rows.ravel()[order]
                    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
                    changed, step = ranked[first], np.add.reduceat(np.take(slope, order // rows.shape[1], 0), first, axis=0)
                    local.square[changed] += np.einsum("ij,ij->i", step, step)
                    step *= np.float32(STEP) / np.sqrt(local.square[changed])[:, None]
                    local.weights[changed] -= step
                    seen[changed] += np.diff(np.r_[first, len(ranked)])
        used = np.flatnonzero(seen)
        moved = np.column_stack([local.weights - model.weights, local.square - model.square])[used] * seen[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *(pa.array(column.astype(np.float32)) for column in moved.T)], ["row", "seen", *names])

    parts = texts.select("ids").mapInArrow(run, "row long, seen long, " + ", ".join(f"{c} float" for c in names))
    # One row for each row of the weight table, whatever the corpus.
    moved = parts.groupBy("row").agg(*((F.sum(c) / F.sum("seen")).cast("float").alias(c) for c in names)).toArrow()
    weights, square, rows = model.weights.copy(), model.square.copy(), moved["row"].to_numpy()
    weights[rows] += np.stack([moved[c].to_numpy() for c in names[:-1]], 1)
    square[rows] += moved["square"].to_numpy()
    return model._replace(weights=weights, square=square)


def _gains(texts: DataFrame, model: Model, words: Vocabulary) -> DataFrame:
    """Replace ``ids`` by their number, the numbered words' log10(count + 1), and the log10 gain that context gives."""
    kept = [c for c in texts.columns if c != "ids"]
    logs = np.log10(words.counts + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            sizes, known, gain, numbered = (np.zeros(len(column)) for _ in range(4))
            for ids, place, row in _texts(column):
                text = row + np.cumsum(place == 0) - 1
                chance = np.empty(len(ids))
                for start in range(0, len(ids), BATCH_WORDS):
                    at = np.arange(start, min(start + BATCH_WORDS, len(ids)))
                    own = _class_of(model, ids[at])
                    chance[at] = np.log10(np.maximum(_chances(model, _features(ids, place, at))[np.arange(len(at)), own], 1e-30)) - model.prior[own] / np.log(10)
                hit = ids >= 0
                numbered += np.bincount(text[hit], minlength=len(column))
                known += np.bincount(text[hit], logs[ids[hit]], len(column)) if len(logs) else 0
                sizes += np.bincount(text, minlength=len(column))
                gain += np.bincount(text, chance, len(column))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sizes.astype(np.int64)), pa.array(numbered.astype(np.int64)), pa.array(known), pa.array(gain)],
                [*kept, "n_tokens", "numbered", "known", "gain"],
            )

    schema = texts.select(*kept).selectExpr("*", "0L AS n_tokens", "0L AS numbered", "0D AS known", "0D AS gain").schema
    return texts.mapInArrow(run, schema)


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text; other columns are left out) by a model of the texts not held out.

    Words are lower-cased (A-Z) runs of characters other than spaces and 0x09-0x0D, and every text
    ends with one end token. A null text counts as empty, and a null ``held_out`` as false. Returns one row for each
    input row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability with add-one unigrams) and score (that of the model). All words
    never seen in training share the chance of one unseen word. An empty table gives no rows;
    without training texts both scores are 0.
    """
    ship_package(spark)
    folder = storage.new_run_dir(spark, "language-model")
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    counts = stored(spark, word_counts(docs.where(~F.col("held_out"))), folder, "counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    # No more words than 1 / LEAST_SHARE can have this share.
    often = counts.where(F.col("count") >= max(LEAST_COUNT, tokens * LEAST_SHARE)).toArrow()
    words = vocabulary(often["word"].to_numpy().view(np.uint64), often["count"].to_numpy())

    numbered = _numbered(docs.withColumn("row", F.monotonically_increasing_id()), words)
    numbered = stored(spark, numbered, folder, "ids")
    training = numbered.where(~F.col("held_out")).select("ids").coalesce(max(1, -(-tokens // TASK_TOKENS)))
    classes = _word_classes(training, words) if len(words.hashes) else np.zeros(0, np.int64)
    share = np.bincount(classes, words.counts + 1.0, CLASSES)
    share[-1] = tokens + kinds + 1 - share.sum()
    # The tiny share that classes without words get rounds to none.
    prior = np.log(np.maximum(share / share.sum(), 1e-30)).astype(np.float32)
    model = Model(classes, prior, np.zeros((WEIGHT_ROWS, CLASSES), np.float32), np.full(WEIGHT_ROWS, FIRST_SQUARE, np.float32))
    for turn in range(ROUNDS if len(classes) else 0):
        model = _train(training, model, turn)

    scored = _gains(numbered.drop("rare"), model, words)
    pairs = numbered.select("row", F.explode("rare").alias("pair")).select("row", "pair.*")
    rare = pairs.join(counts, "word").groupBy("row").agg(F.sum("n").alias("seen"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("logs"))
    base = F.col("known") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("numbered") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document, scored by a model that learns from six sevenths of them."""
    return score_texts(spark, tables.read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
