"""Finds benchmark items inside documents: an exact join on 5-word shingles, then the best item-sized window.

A window can only be similar to an item if they share most shingles, so the pairs to look at
are the documents and items with that many shingles in common. For these, the similarity of
every window is known from the places of the shared shingles alone: each counts for an
interval of window starts, and a running sum over the intervals' ends gives the number of
shingles that each window shares. Shingles are weighted by how often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.word_columns import hashed, shingles, words
from creditlens.sources import tables

SIMILARITY = 0.75
#: Item shingles up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000


def _window_steps(hits: str) -> Column:
    """Where the number of shingles shared with a window changes, and which windows to look at.

    ``hits`` is an array of (shingle, place, times, offset) in that order. A shingle that the
    item has ``times`` times counts in windows that start after its place that many
    occurrences before, and reach its own place. Steps of 0 mark the windows to look at: the
    best one starts at a hit; the start that lines a hit up with its offset in the item comes
    first if it is as good.
    """

    def steps(hit: Column, k: Column) -> Column:
        before = F.get(hits, k - hit["times"])
        start = F.greatest(F.when(before["shingle"] == hit["shingle"], before["place"] + 1), hit["place"] - F.col("length") + 1, F.lit(0))
        step = lambda at, change: F.struct(at.alias("start"), F.lit(change).alias("change"))
        return F.array(
            step(start, 1), step(hit["place"] + 1, -1), step(hit["place"], 0), step(F.greatest(hit["place"] - hit["offset"], F.lit(0)), 0)
        )

    return F.flatten(F.transform(hits, steps))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark ``items`` (item_id, text) that ``docs`` (doc_id, text) contain, one row for each pair.

    Returns doc_id, item_id, similarity (0.75 or more, of the best window), first_word (the
    window's place) and n_words. Items and documents without words, or with a null id, match
    nothing. Repeated rows count once; items with equal texts are all reported.
    """
    items = items.where("item_id IS NOT NULL").select("item_id", hashed(words(F.col("text"))).alias("w"))
    items = items.select("item_id", F.xxhash64("w").alias("item"), F.size("w").alias("n_words"), shingles(F.col("w")).alias("all")).distinct()
    index = items.select("item_id", "item", "n_words", F.size("all").alias("length"), F.posexplode("all").alias("offset", "shingle"))
    index = index.groupBy("item_id", "item", "n_words", "length", "shingle").agg(
        F.count(F.lit(1)).cast("int").alias("times"), F.min("offset").alias("offset")
    )
    if index.count() <= BROADCAST_SHINGLES:
        index = F.broadcast(index)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", hashed(words(F.col("text"))).alias("w"))
    docs = docs.select("doc_id", F.xxhash64("w").alias("doc"), shingles(F.col("w")).alias("all"))
    # The outer form spares a filter on the shingles, for which they would be made twice.
    places = docs.select("doc_id", "doc", F.size("all").alias("size"), F.posexplode_outer("all").alias("place", "shingle"))
    pair = ["doc_id", "doc", "size", "item_id", "item", "n_words", "length"]
    hits = places.join(index, "shingle").groupBy(pair).agg(F.sort_array(F.collect_set(F.struct("shingle", "place", "times", "offset"))).alias("hits"))
    # A similarity of 0.75 needs at least that share of the item's shingles.
    steps = hits.where(F.size("hits") >= SIMILARITY * F.col("length")).select(*pair, F.inline(_window_steps("hits")))
    shared = F.sum("change").over(Window.partitionBy(pair).orderBy("start"))
    windows = steps.withColumn("shared", shared).where("change = 0")
    # Windows at the end of a document are cut off there.
    either = F.least("length", F.col("size") - F.col("start")) + F.col("length") - F.col("shared")
    best = F.max(F.struct((F.col("shared") / either).alias("similarity"), (-F.col("start")).alias("back"), "n_words"))
    return windows.groupBy("doc_id", "item_id").agg(best.alias("best")).where(F.col("best.similarity") >= SIMILARITY).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).cast("long").alias("first_word"), F.col("best.n_words").cast("long").alias("n_words")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a stored document."""
    return find_leaks(tables.read_table(spark, root, "documents"), tables.read_table(spark, root, "benchmark"))
