"""Stable 1-based row numbers in file order, computed without a single-task window.

A plain ``row_number() OVER (ORDER BY file, line)`` moves every row into one task. Instead:

1. Identical rows are collapsed into one row with a copy count. The partial aggregate runs
   map-side, so a file or a group of copies holding a large share of the tape costs one
   pre-aggregated shuffle, never one hot task.
2. Each distinct row falls into a bucket of ``bucket_width`` consecutive line numbers of its
   file. A window inside each bucket (bounded by ``bucket_width`` distinct lines) gives the
   number of rows before it in the bucket.
3. A small table of bucket totals (one row per file and bucket, counted from the two key
   columns alone) gets running offsets. It has
   ``files + rows / bucket_width`` rows, so it stays small at any scale and is joined back,
   usually as a runtime broadcast chosen by adaptive execution.
4. Copies are expanded back. A group with more than ``chunk_size`` copies is first split into
   chunk descriptors that are spread over tasks, so no task expands a hot group alone.

The numbers depend only on the data, not on how the input is split or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
DEFAULT_CHUNK_SIZE = 1 << 16


def assign_row_numbers(
    df: DataFrame,
    file_col: str = "source_file",
    line_col: str = "source_line",
    number_col: str = "source_row_number",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add ``number_col`` numbering every row 1..N by (file_col, line_col).

    Rows that share file and line but differ elsewhere are ordered by a hash of the whole
    row; rows identical in every column take consecutive numbers.
    """
    cols = df.columns
    distinct = (
        df.groupBy(*[F.col(c) for c in cols])
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_bucket", F.floor(F.col(line_col) / F.lit(bucket_width)))
        .withColumn("_tiebreak", F.xxhash64(*[F.col(c) for c in cols]))
    )
    in_bucket = Window.partitionBy(file_col, "_bucket").orderBy(line_col, "_tiebreak")
    distinct = distinct.withColumn(
        "_before_in_bucket",
        F.coalesce(
            F.sum("_copies").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    # Bucket sizes come straight from the input's two key columns: a narrow scan and a
    # partial aggregate, instead of a second pass over the wide de-duplicated rows.
    bucket_totals = df.groupBy(
        F.col(file_col), F.floor(F.col(line_col) / F.lit(bucket_width)).alias("_bucket")
    ).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    # One row per (file, bucket): small by construction, so a global running sum is cheap.
    all_buckets = Window.orderBy(F.col(file_col).asc_nulls_first(), F.col("_bucket").asc_nulls_first())
    bucket_offsets = bucket_totals.select(
        file_col,
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(all_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_bucket_start"),
    )
    placed = distinct.join(bucket_offsets, [file_col, "_bucket"], "inner").withColumn(
        "_start", F.col("_bucket_start") + F.col("_before_in_bucket")
    )

    small = placed.where(F.col("_copies") <= chunk_size).withColumn(
        "_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    )
    big = (
        placed.where(F.col("_copies") > chunk_size)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk_size))),
        )
        .repartition(file_col, line_col, "_chunk")
        .withColumn(
            "_k",
            F.explode(
                F.sequence(
                    F.col("_chunk") * chunk_size,
                    F.least(F.col("_chunk") * chunk_size + chunk_size, F.col("_copies")) - 1,
                )
            ),
        )
        .drop("_chunk")
    )
    numbered = small.unionByName(big).withColumn(number_col, F.col("_start") + F.col("_k") + 1)
    return numbered.select(*cols, number_col)
