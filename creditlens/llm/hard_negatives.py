"""Hard negatives for contrastive training, from an inverted multi-index searched exactly.

A hard negative of an anchor and one of its positives is a row of another label that scores
almost as high as the positive, but not higher. Each vector is cut in halves, and each half
is coded by its nearest centre of a codebook; the two codes name the vector's cell. For an
anchor, centre and radius bound the score of everything in a half-space, so the sum of two such bounds
holds for a whole cell. A heap walks the cells by falling bound and stops where no further cell
can reach the anchor's window of scores, which makes the result exact whatever the codebooks.

Cells are cut into blocks of rows, and anchors into shares; one task compares one share with
one block, so very common vectors spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.components import stored
from creditlens.llm.workers import ship_package
from creditlens.plans import storage

#: Components count in steps of 1/SCALE, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A hard negative reaches at least this percentage of the positive's score.
LEAST_PERCENT = 80
#: Rows that the codebooks are fitted on at most; every row is indexed.
SAMPLE_ROWS = 20_000
#: Rows in a cell on average, rows in a block and anchors in a share; centres in a codebook at most.
CELL_ROWS, BLOCK_ROWS, SHARE_ANCHORS, MOST_CENTRES = 4096, 8192, 8192, 256
_SLICE = 256


class Index(NamedTuple):
    """Centres and radii of both half-spaces, and for each cell its rows, blocks and first block."""

    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    rows: np.ndarray
    blocks: np.ndarray
    first_block: np.ndarray

    def cells(self, anchor: np.ndarray, floor: float) -> Iterator[tuple[int, int]]:
        """Cells that may hold a score of ``floor`` or more against the anchor, the most promising first."""
        half = len(anchor) // 2
        bounds = [c @ q + np.linalg.norm(q) * r for q, c, r in zip((anchor[:half], anchor[half:]), self.centres, self.radii)]
        order = [np.argsort(-b, kind="stable") for b in bounds]
        total = lambda i, j: float(bounds[0][order[0][i]] + bounds[1][order[1][j]])
        heap = [(-total(0, 0), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # The slack covers rounding in the bounds; scores themselves are exact.
            if -bound + 1 + 1e-9 * abs(bound) < floor:
                return
            yield int(order[0][i]), int(order[1][j])
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-total(i, j + 1), i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-total(i + 1, 0), i + 1, 0))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type.value_type)
    if not len(column):
        return np.zeros((0, width))
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), width)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    code = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
    return code, np.linalg.norm(points - centres[code], axis=1)


def _codebook(points: np.ndarray, size: int, steps: int = 8) -> np.ndarray:
    """Centres of the points by Lloyd's algorithm; a centre without points stays where it is."""
    centres = points[np.random.default_rng(0).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(steps):
        code = _nearest(points, centres)[0]
        counts = np.bincount(code, minlength=len(centres))
        sums = np.stack([np.bincount(code, points[:, k], len(centres)) for k in range(points.shape[1])], 1) if points.shape[1] else centres
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _whole_vectors(vectors: DataFrame, anchors: Column) -> DataFrame:
    """(vec_id, label, vector, anchor): one row for each usable id, in whole steps and of one length."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.coalesce(anchors, F.lit(False)).alias("anchor"))


def _index(spark: SparkSession, rows: DataFrame, width: int, count: int, cell_rows: int, folder: str) -> tuple[DataFrame, Index]:
    """The rows with their ``block``, and the index over them."""
    half = width // 2
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"], width)
    size = min(MOST_CENTRES, int(np.ceil(np.sqrt(count / cell_rows))))
    centres = _codebook(sample[:, :half], size), _codebook(sample[:, half:], size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(2), width)
            (first, near), (second, far) = _nearest(points[:, :half], centres[0]), _nearest(points[:, half:], centres[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first), pa.array(second), pa.array(near), pa.array(far)],
                [*batch.schema.names, "first", "second", "near", "far"],
            )

    schema = "vec_id long, label long, vector array<long>, anchor boolean, first long, second long, near double, far double"
    coded = stored(spark, rows.mapInArrow(code, schema), folder, "coded")
    # At most MOST_CENTRES squared rows, whatever the table's size.
    cells = coded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"), F.max("near").alias("near"), F.max("far").alias("far")).toArrow()
    first, second, n, near, far = (cells[c].to_numpy() for c in ("first", "second", "n", "near", "far"))
    held = np.zeros((len(centres[0]), len(centres[1])), np.int64)
    held[first, second] = n
    radii = np.zeros(len(centres[0])), np.zeros(len(centres[1]))
    np.maximum.at(radii[0], first, near)
    np.maximum.at(radii[1], second, far)
    blocks = -(-held // BLOCK_ROWS)
    first_block = (np.cumsum(blocks) - blocks.ravel()).reshape(blocks.shape)
    places = spark.createDataFrame(
        pa.table({"first": first, "second": second, "start": first_block[first, second], "blocks": blocks[first, second]})
    )
    placed = coded.join(F.broadcast(places), ["first", "second"])
    placed = placed.withColumn("block", F.col("start") + F.pmod(F.xxhash64("vec_id"), "blocks"))
    return placed.select("vec_id", "label", "vector", "block"), Index(centres, radii, held, blocks, first_block)


def _visits(anchors: DataFrame, index: Index, width: int, seed: bool = False) -> DataFrame:
    """One row for each anchor and block that can hold scores of the anchor's ``floor`` or more.

    With ``seed``, cells are visited only until they hold as many rows as a cell on average.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for anchor, floor in zip(_matrix(batch.column("vector"), width), batch.column("floor").to_pylist()):
                blocks, seen = [], 0
                for cell in index.cells(anchor, floor):
                    start = int(index.first_block[cell])
                    blocks += range(start, start + int(index.blocks[cell]))
                    seen += int(index.rows[cell])
                    if seed and seen >= CELL_ROWS:
                        break
                found.append(blocks)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "blocks"])

    schema = anchors.withColumn("blocks", F.array().cast("array<bigint>")).schema
    return anchors.mapInArrow(run, schema).withColumn("block", F.explode("blocks")).drop("blocks", "floor")


def _best(scores: np.ndarray, fits: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest fitting scores; of equal ones, the first."""
    at = np.flatnonzero(fits)
    if len(at) > most:
        at = at[scores[at] >= np.partition(scores[at], -most)[-most]]
    return at[np.argsort(-scores[at], kind="stable")][:most]


def _compare(rows: DataFrame, visits: DataFrame, width: int, shares: int, negatives: bool) -> DataFrame:
    """Candidates of each visit: the best rows of the anchor's label, or for each of its positives the best in its window."""

    def run(block: pa.Table, visiting: pa.Table) -> pa.Table:
        order = np.argsort(block["vec_id"].to_numpy())
        ids, labels = block["vec_id"].to_numpy()[order], block["label"].to_numpy()[order]
        points, found = _matrix(block["vector"], width)[order], []
        anchors = _matrix(visiting["vector"], width)
        who, label = visiting["anchor_id"].to_numpy(), visiting["label"].to_numpy()
        positives = visiting["positives"].to_pylist()
        for start in range(0, len(anchors) if len(points) else 0, _SLICE):
            for k, scores in enumerate(anchors[start : start + _SLICE] @ points.T, start):
                if not negatives:
                    best = _best(scores, (labels == label[k]) & (ids != who[k]), POSITIVES)
                    found += [(who[k], ids[x], int(scores[x]), None, None) for x in best]
                    continue
                for p in positives[k]:
                    window = (labels != label[k]) & (scores <= p["score"]) & (100 * scores >= LEAST_PERCENT * p["score"])
                    found += [(who[k], p["id"], p["score"], ids[x], int(scores[x])) for x in _best(scores, window, NEGATIVES)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5, names)

    share = F.array(*(F.lit(k) for k in range(shares))) if shares < 100 else F.sequence(F.lit(0), F.lit(shares - 1))
    rows = rows.withColumn("share", F.explode(share))
    visits = visits.withColumn("share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares)).cast("int"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return rows.groupBy("block", "share").cogroup(visits.groupBy("block", "share")).applyInArrow(run, schema)


def _positives(candidates: DataFrame) -> DataFrame:
    """(anchor_id, positives): the best candidates of each anchor over all blocks."""
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = candidates.withColumn("rank", rank).where(F.col("rank") <= POSITIVES)
    return best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label (other columns are left out); ``anchors`` says by
    vec_id which rows are anchors. Components are multiplied by 256 and rounded down, and a score is an
    inner product of such vectors; it must stay below 2**53. Of equal scores the smaller vec_id comes first.
    An anchor's positives are the five other rows of its label that score highest. For each, up to
    five rows of other labels follow that reach 80 % of its score without exceeding it.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part. Of rows
    that repeat a vec_id the one with the least label, then vector, counts. Shorter vectors are
    filled up with zeros. Anchors without positives or negatives, and empty tables, give no rows.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    ship_package(spark)
    folder = storage.new_run_dir(spark, "hard-negatives")
    rows = stored(spark, _whole_vectors(vectors, anchors), folder, "vectors")
    count, width, asking = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("anchor")).first()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count:
        return spark.createDataFrame([], empty)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    placed, index = _index(spark, rows, width, count, cell_rows, folder)
    placed = stored(spark, placed, folder, "placed")
    shares = max(1, -(-asking // SHARE_ANCHORS))
    found = F.array().cast("array<struct<id:bigint,score:bigint>>")
    asked = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", found.alias("positives"))

    # A first look at the nearest cells gives a score that the last positive reaches at least.
    anywhere = F.lit(float("-inf"))
    seeds = _compare(placed, _visits(asked.withColumn("floor", anywhere), index, width, seed=True), width, shares, negatives=False)
    last = F.when(F.size("positives") == POSITIVES, F.array_min(F.transform("positives", lambda p: p["score"])).cast("double"))
    floors = _positives(seeds).select("anchor_id", last.alias("floor"))
    sure = asked.join(floors, "anchor_id", "left").withColumn("floor", F.coalesce("floor", anywhere))
    positives = _positives(_compare(placed, _visits(sure, index, width), width, shares, negatives=False))
    positives = stored(spark, positives, folder, "positives")

    # A positive below zero has no window, so windows start at zero or higher.
    lowest = F.array_min(F.transform("positives", lambda p: F.when(p["score"] >= 0, p["score"])))
    windows = asked.drop("positives").join(positives, "anchor_id").withColumn("floor", lowest * (LEAST_PERCENT / 100)).where("floor IS NOT NULL")
    candidates = _compare(placed, _visits(windows, index, width), width, shares, negatives=True)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    best = candidates.withColumn("rank", rank).where(F.col("rank") <= NEGATIVES)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
