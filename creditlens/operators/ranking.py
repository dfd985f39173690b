"""Exact positions and running sums over a global sort order, without a single-task window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here the rows are
sorted with Spark's range-partitioned sort (which splits even heavily tied keys across
partitions when the order has a tie-breaker), materialised once with ``checkpoint()`` so
every later pass sees the same partitions, and each partition's totals become offsets in a
table with one row per partition. That table's size is bounded by the partition count, so
broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.plans import storage


def prefix_sums(df: DataFrame, order: Sequence[Column], values: Sequence[str] = ()) -> DataFrame:
    """Add ``_position`` (0-based place in ``order``) and ``_before_<v>`` for each value.

    ``_before_<v>`` is the sum of ``v`` over all rows strictly earlier in the order.
    ``order`` must be a total order (end it with a unique key) for positions to be exact.
    """
    storage.checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    per_part = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(v).alias(f"_t_{v}") for v in values]
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    local = Window.partitionBy("_pid").orderBy("_mid")
    local_before = local.rowsBetween(Window.unboundedPreceding, -1)
    out = ordered.join(F.broadcast(offsets), "_pid").withColumns({
        "_position": F.col("_off_rows") + F.row_number().over(local) - 1,
        **{f"_before_{v}": F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(local_before), F.lit(0))
           for v in values},
    })
    return out.drop("_pid", "_mid", "_off_rows", *[f"_off_{v}" for v in values])


def greatest_before(df: DataFrame, group: str, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the earlier rows of the same ``group``, null for the first.

    A ``Window.partitionBy(group)`` would put each group in one task, so one very large group
    would stall a stage. Here rows are range-sorted by (group, order) across partitions and each
    partition looks back locally. A group that began in an earlier partition also takes the
    greatest value found there, from a table with one row per partition, safe to broadcast.
    ``order`` must make rows unique within a group.
    """
    storage.checkpoint_root(df.sparkSession)
    ordered = df.orderBy(F.col(group), *order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    # Rows are sorted by group, so only the greatest group of a partition can go on in the next.
    ends = ordered.groupBy("_pid").agg(F.max(group).alias(group))
    tops = ordered.select("_pid", group, value).join(F.broadcast(ends), ["_pid", group]).groupBy("_pid", group).agg(F.max(value).alias("_top"))
    last = tops.select("_pid", F.struct(F.col(group).alias("g"), F.col("_top").alias("v")).alias("_last"))
    # A group that fills several partitions is the last one of each but the final, so what they hold adds up.
    so_far = last.select("_pid", F.struct(F.col("_last.g").alias("g"), F.max("_last.v").over(
        Window.partitionBy("_last.g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    ).alias("v")).alias("_last"))
    carried = so_far.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    local = Window.partitionBy("_pid", group).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.when(F.col("_carry.g") == F.col(group), F.col("_carry.v"))
    out = ordered.join(F.broadcast(carried), "_pid", "left").withColumn(name, F.greatest(F.max(value).over(local), earlier))
    return out.drop("_pid", "_mid", "_carry")
