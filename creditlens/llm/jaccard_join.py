"""Exact Jaccard self-join of documents on their 5-word shingles, by universe partitioning.

Two shingle sets of sizes s <= r with similarity of 3/4 or more differ in at most
(r + s) / 7 shingles. The hash universe is cut into segments; a differing shingle spoils one
segment, so all other segments hold equal subsets on both sides (the pigeonhole principle).

* Sizes fall into bands that double, from 6 shingles on. A band [L, 2L) has L segments; a
  document joins its own band and, if it may have a partner below it, the next lower one.
* A document indexes the hash of its subset in just over d segments, d being the most
  shingles in which it can differ from a partner, preferring the fullest ones. Linked
  documents then share at least slack + 1 of these signatures.
* Costs decide the allocation: once each signature's frequency is known, every document
  gives up its ``slack`` most frequent ones. Partners still share at least one, while
  passages and phrases that unrelated documents have in common drop out.
* Sets of 3 to 6 shingles differ by one shingle at most: they index the whole set and all
  its one-deletion neighbours instead.

Equal sets are merged first, by a 128-bit hash. Every other candidate pair is verified on
the documents' whole texts. Within a group that shares a signature, documents are first
compared with a common hub, so a large group of near copies costs one comparison a document.
Only what then lies in different components is compared further, block by block, by exact
counts of shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import wordhash
from creditlens.llm.components import connected_components, stored
from creditlens.llm.workers import ship_package
from creditlens.plans import storage
from creditlens.sources import tables

SMALLEST_BAND = 6
_BAND_BITS = 5
_BAND_SALT = wordhash.mix(np.arange(1 << _BAND_BITS, dtype=np.uint64))
_SEEN_SETS = 1 << 20
BLOCK_DOCS = 500


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    keys = []
    for values in (wordhash.mix(hashes), wordhash.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        keys.append(wordhash.mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return keys[0], keys[1]


def shingle_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b) of each row of ``docs`` (doc_id, text); the keys identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys_a, keys_b = [], [], []
            for part in wordhash.slices(batch.column(1)):
                hashes, first = wordhash.shingle_sets(part)
                a, b = _set_keys(hashes, first)
                sizes.append(np.diff(first))
                keys_a.append(a)
                keys_b.append(b)
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (sizes, keys_a, keys_b))],
                    ["doc_id", "n_shingles", "key_a", "key_b"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, key_a long, key_b long"
    )


def slack(band: int) -> int:
    """Signatures beyond the needed one that linked documents of a band share."""
    return (SMALLEST_BAND << band) // 24 + 1


def _segment_signatures(hashes: np.ndarray, size: int, band: int) -> np.ndarray:
    """Hashes of the chosen segment subsets of one ascending set in one band."""
    segments = SMALLEST_BAND << band
    upper = 2 * segments - 1
    differ = size // 3 if size <= upper else (size + upper) // 7
    keep = differ + 1 + slack(band)
    place = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    filled = np.diff(np.append(starts, size))
    subset = wordhash.mix(np.add.reduceat(wordhash.mix(hashes), starts) + place[starts] + _BAND_SALT[band])
    if len(subset) > keep:
        subset = subset[np.lexsort((subset, -filled))[:keep]]
    elif len(subset) < keep:
        # Too few segments are filled, as in a few of the smallest sets: empty subsets come last.
        empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
        empty = np.sort(wordhash.mix(empty + _BAND_SALT[band]))
        subset = np.concatenate([subset, empty[: keep - len(subset)]])
    return subset


def signatures(hashes: np.ndarray) -> np.ndarray:
    """Index signatures of one ascending, distinct shingle set; the low bits name the band (0: whole sets)."""
    size, out = len(hashes), []
    tag = lambda values, band: (values >> np.uint64(_BAND_BITS) << np.uint64(_BAND_BITS)) | np.uint64(band)
    if 3 <= size <= SMALLEST_BAND:
        mixed = wordhash.mix(hashes)
        whole = mixed.sum(dtype=np.uint64)
        sets = np.concatenate([[whole], whole - mixed]) if size > 3 else np.array([whole])
        out.append(tag(wordhash.mix(sets), 0))
    if size >= SMALLEST_BAND:
        band = (size // SMALLEST_BAND).bit_length() - 1
        out.append(tag(_segment_signatures(hashes, size, band), band + 1))
        if band and 3 * size < 4 * (SMALLEST_BAND << band):
            out.append(tag(_segment_signatures(hashes, size, band - 1), band))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def signature_rows(docs: DataFrame) -> DataFrame:
    """(signature, doc_id) of every document; of equal sets within a task, the first stands for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in wordhash.slices(batch.column(1)):
                hashes, first = wordhash.shingle_sets(part)
                bounds, found, rows = first.tolist(), [], []
                for k, key in enumerate(zip(*(x.tolist() for x in _set_keys(hashes, first)))):
                    if key in seen or bounds[k] == bounds[k + 1]:
                        continue
                    if len(seen) >= _SEEN_SETS:
                        seen.clear()
                    seen.add(key)
                    found.append(signatures(hashes[bounds[k] : bounds[k + 1]]))
                    rows.append(part.row + k)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids[rows], [len(x) for x in found]))],
                        ["signature", "doc_id"],
                    )

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "signature long, doc_id long"
    )


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) whose whole texts have a shingle similarity of 3/4 or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for part in wordhash.slices(column):
                hashes, first = wordhash.shingle_sets(part)
                yield from (hashes[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist()))

        for batch in batches:
            linked = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(x) + len(y)
                shared = both - len(np.unique(np.concatenate([x, y])))
                linked.append(100 * shared >= 75 * (both - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links_within(ids: np.ndarray, text: pa.Array) -> list[tuple[int, int]]:
    """Links that connect what is linked among a block's documents, by counting shared shingles exactly."""
    sets = [hashes[a:b] for hashes, first in map(wordhash.shingle_sets, wordhash.slices(text)) for a, b in zip(first[:-1], first[1:])]
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    first = np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))
    holders, group, links = owner[order], np.arange(len(sets)), []
    for k, mine in enumerate(np.split(shingle, np.cumsum(size)[:-1])):
        shared = np.zeros(len(sets), np.int64)
        common = mine[first[mine + 1] - first[mine] > 1]
        if len(common):
            shared = np.bincount(np.concatenate([holders[first[x] : first[x + 1]] for x in common]), minlength=len(sets))
        for other in np.flatnonzero(100 * shared >= 75 * (size + size[k] - shared)):
            if group[other] != group[k]:
                links.append((int(ids[k]), int(ids[other])))
                group[group == group[other]] = group[k]
    return links


def _links_across(spark: SparkSession, placed: DataFrame, circles: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links between documents of one circle of shared signatures that are still in different components.

    Circles are cut into blocks of a fixed number of documents, and each task compares two
    blocks, so neither a task's memory nor the rows passed on grow with a circle's pairs.
    Blocks are filled component by component; two blocks of the same component are skipped.
    """
    place = F.row_number().over(Window.partitionBy("circle").orderBy("component", "doc_id")) - 1
    placed = placed.join(circles.select(F.col("id").alias("doc_id"), F.col("component").alias("circle")), "doc_id")
    placed = stored(spark, placed.withColumn("block", F.floor(place / BLOCK_DOCS)), folder, "blocks")
    blocks = placed.groupBy("circle", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    x, y = blocks.alias("x"), blocks.alias("y")
    several = F.least("x.low", "y.low") < F.greatest("x.high", "y.high")
    tasks = x.join(y, (F.col("x.circle") == F.col("y.circle")) & (F.col("x.block") <= F.col("y.block")) & several)
    tasks = tasks.select("x.circle", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))

    def run(table: pa.Table) -> pa.Table:
        links = _links_within(table["doc_id"].to_numpy(), pa.concat_arrays(table["text"].chunks))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    rows = placed.join(texts, "doc_id").join(tasks, ["circle", "block"]).select("circle", "i", "j", "doc_id", "text")
    return rows.groupBy("circle", "i", "j").applyInArrow(run, "a long, b long")


def shared_signatures(spark: SparkSession, docs: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """(signature, doc_id) that several distinct sets share, without each set's most frequent ones.

    ``classes`` maps doc_id to the document that stands for all with an equal set.
    """
    same = Window.partitionBy("signature")
    shared = signature_rows(docs).withColumn("sharing", F.count(F.lit(1)).over(same)).where("sharing > 1").drop("sharing")
    shared = stored(spark, shared, folder, "shared")
    shared = shared.join(classes, "doc_id").select("signature", F.col("class_id").alias("doc_id")).distinct()
    shared = shared.withColumn("sharing", F.count(F.lit(1)).over(same)).where("sharing > 1")
    band = F.col("signature").bitwiseAND((1 << _BAND_BITS) - 1)
    given_up = F.when(band == 0, 0).otherwise(F.floor(SMALLEST_BAND * F.pow(F.lit(2.0), band - 1) / 24) + 1)
    costliest = Window.partitionBy("doc_id", band).orderBy(F.desc("sharing"), "signature")
    kept = shared.withColumn("place", F.row_number().over(costliest)).where(F.col("place") > given_up)
    return stored(spark, kept.select("signature", "doc_id"), folder, "kept")


def link_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text and any other columns) by similarity of 3/4 or more.

    Returns (doc_id, n_shingles, component_id), one row per input row; component_id is the
    smallest doc_id reachable through links. A null or blank text has no shingles and links
    with nothing. Rows that repeat a doc_id count as one document with several texts. A null
    doc_id is returned with a null component. An empty table gives no rows.
    """
    ship_package(spark)
    folder = storage.new_run_dir(spark, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = stored(spark, shingle_counts(docs), folder, "sets")
    filled = counts.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    classes = filled.join(firsts, ["key_a", "key_b"], "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    classes = stored(spark, classes.distinct(), folder, "classes")

    kept = shared_signatures(spark, docs, classes, folder)
    involved = kept.select("doc_id").distinct()
    texts = stored(spark, docs.join(involved, "doc_id", "left_semi"), folder, "texts")

    # Each document is compared with the hub that shares most of its signatures.
    hub = F.min("doc_id").over(Window.partitionBy("signature"))
    near = kept.withColumn("b", hub).where("doc_id <> b").groupBy(F.col("doc_id").alias("a"), "b").count()
    best = near.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    links = stored(spark, _verified(best, texts), folder, "hub-links")
    groups = stored(spark, connected_components(spark, links, folder, "hubs"), folder, "hub-groups")

    # What remains are pairs with a signature in common but in different components.
    placed = kept.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    whole = Window.partitionBy("signature")
    mixed = placed.withColumns({"low": F.min("component").over(whole), "high": F.max("component").over(whole)}).where("low < high")
    mixed = stored(spark, mixed.select("doc_id", "component", F.min("doc_id").over(whole).alias("hub")).distinct(), folder, "mixed")
    circles = connected_components(spark, mixed.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")), folder, "circles")
    more = stored(spark, _links_across(spark, mixed.select("doc_id", "component").distinct(), circles, texts, folder), folder, "cross-links")

    graph = copies.unionByName(links).unionByName(more)
    components = connected_components(spark, graph, folder, "all").withColumnRenamed("id", "doc_id")
    return counts.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents of the stored ``documents`` table."""
    return link_documents(spark, tables.read_table(spark, root, "documents"))
