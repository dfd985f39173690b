"""CSV files of any size, read by many tasks although quoted fields may hold line breaks.

Whether a line starts a record depends on all lines before it. Each line is therefore summed
up for both cases, entered outside or inside a quoted field: it ends in a fixed one, in the
one it was entered in, or in the other. Such summaries combine, first over the lines of a
block that one task reads, then over the few blocks of a file, and tell where every line
really starts.

Quoting follows the usual rules: a quote opens a field only at its start, a doubled quote
inside stands for one, and what follows the closing quote up to the next comma belongs to
the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# What a quoted field holds, a field with its quotes or without, and lines that end inside a quoted field.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE}"[^,]*+|(?!")[^,]*+)'
_ENDS_OPEN = rf'(?:{_FIELD},)*+"{_INSIDE}\z'
OPEN_FROM_OUTSIDE = rf"^{_ENDS_OPEN}"
OPEN_FROM_INSIDE = rf'^{_INSIDE}(?:\z|"[^,]*+,{_ENDS_OPEN})'
_FIELD_AT = rf"(?<![^,])({_FIELD})(?:,|\z)"


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, block, line, text) of every line; lines of a block are numbered in order."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    block = F.col("_metadata.file_block_start")
    rows = text.select(path.alias("path"), block.alias("block"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
    return rows.withColumn("text", F.when(F.col("block") == 0, F.regexp_replace("text", f"^{BYTE_ORDER_MARK}", "")).otherwise(F.col("text")))


def _run(rows: DataFrame, order: Window) -> DataFrame:
    """Combine the summaries of all rows up to each one: ``fixed`` (the state they end in, if any fixes it) and ``swap``."""
    rows = rows.withColumn("swaps", F.sum(F.col("swap").cast("int")).over(order))
    rows = rows.withColumn("last", F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", "swaps")), ignorenulls=True).over(order))
    odd = (F.col("swaps") - F.coalesce("last.swaps", F.lit(0))) % 2 == 1
    return rows.withColumns({"fixed": F.col("last.fixed") != odd, "swap": F.col("last").isNull() & odd}).drop("swaps", "last")


def _left(entered: Column) -> Column:
    """Whether a row that was entered inside a quoted field or not is left inside one."""
    return F.coalesce("fixed", entered != F.col("swap"))


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All CSV records below ``paths``: (path, number, at_start, record).

    ``number`` counts a file's records from 0, the header; empty lines are none. ``at_start`` says whether
    the record begins with the file's first line. ``record`` is its text, line breaks included.
    """
    lines = _lines(spark, [paths] if isinstance(paths, str) else paths)
    quoted = F.contains("text", F.lit('"'))
    outside = quoted & F.col("text").rlike(OPEN_FROM_OUTSIDE)
    inside = ~quoted | F.col("text").rlike(OPEN_FROM_INSIDE)
    lines = lines.withColumns({"outside": outside, "inside": inside})
    lines = lines.withColumns({"fixed": F.when(F.col("outside") == F.col("inside"), F.col("outside")), "swap": F.col("outside") & ~F.col("inside")})
    in_block = Window.partitionBy("path", "block").orderBy("line")
    lines = _run(lines.drop("outside", "inside"), in_block.rowsBetween(Window.unboundedPreceding, 0))

    # One row for each block, from here on narrow and few.
    starts = lambda entered: (~F.coalesce(F.lag(_left(entered)).over(in_block), entered)) & ~F.col("text").isin("", "\r")
    counted = lines.withColumns({"starts_if_outside": starts(F.lit(False)), "starts_if_inside": starts(F.lit(True))})
    blocks = counted.groupBy("path", "block").agg(
        F.max_by(F.struct("fixed", "swap"), "line").alias("end"), F.count_if("starts_if_outside").alias("n_outside"), F.count_if("starts_if_inside").alias("n_inside")
    )
    in_file = Window.partitionBy("path").orderBy("block")
    blocks = _run(blocks.select("path", "block", "end.*", "n_outside", "n_inside"), in_file.rowsBetween(Window.unboundedPreceding, 0))
    blocks = blocks.withColumn("entered", F.coalesce(F.lag(_left(F.lit(False))).over(in_file), F.lit(False)))
    before = F.sum(F.when(F.col("entered"), F.col("n_inside")).otherwise(F.col("n_outside"))).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("path", "block", "entered", F.coalesce(before, F.lit(0)).alias("before"))

    placed = counted.join(blocks, ["path", "block"])
    begins = F.when(F.col("entered"), F.col("starts_if_inside")).otherwise(F.col("starts_if_outside"))
    placed = placed.withColumns({"begins": begins, "open": _left(F.col("entered")), "first": (F.col("block") == 0) & (F.row_number().over(in_block) == 1)})
    number = F.col("before") + F.sum(F.col("begins").cast("int")).over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - 1
    entered = F.coalesce(F.lag("open").over(in_block), F.col("entered"))
    placed = placed.withColumns({"number": number, "continues": entered}).where("begins OR continues")
    # Only records of several lines need to be put together.
    single = placed.where("begins AND NOT open").select("path", "number", F.col("first").alias("at_start"), F.col("text").alias("record"))
    several = placed.where("continues OR open").groupBy("path", "number").agg(
        F.max("first").alias("at_start"), F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines")
    )
    joined = several.select("path", "number", "at_start", F.array_join(F.transform("lines", lambda x: x["text"]), "\n").alias("record"))
    return single.unionByName(joined)


def record_fields(record: Column) -> Column:
    """The values of one record, in order; carriage returns are never part of a value."""
    whole = F.regexp_extract_all(record, F.lit(_FIELD_AT), 1)
    value = lambda x: F.when(
        x.startswith('"'), F.concat(F.replace(F.regexp_extract(x, rf'^"({_INSIDE})"', 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, rf'(?s)^"{_INSIDE}"(.*)\z', 1))
    ).otherwise(x)
    return F.transform(whole, lambda x: F.replace(value(x), F.lit("\r"), F.lit("")))
