"""Combinations of loan attributes that default more than any of their parts explains.

A pocket fixes a value for some of the dimensions. Pockets are grown one dimension at a time from
those that are still large enough, because a pocket can't hold more loans than the one it grew
from. The full cube over all dimensions is never built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.measures import default_measures, safe_ratio
from creditlens.operators.fact import in_population
from creditlens.plans import storage

POCKET_DIMENSIONS: dict[str, str] = {
    "grade": "grade", "term": "term_months", "purpose": "purpose", "state": "state", "interest_rate_band": "interest_rate_band",
    "dti_band": "dti_band", "income_band": "income_band", "loan_amount_band": "loan_amount_band",
}
MEASURES = ["loans", "exposure", "defaults"]


def _pocket(names: list[str], fixed: int | None = None, source: str | None = None) -> Column:
    """A pocket of ``source`` with dimension ``fixed`` taken from the cell; without ``source``, nothing else is fixed."""
    value = lambda k, d: F.col(d) if k == fixed else F.col(f"{source}.{d}") if source else F.lit(None).cast("string")
    return F.struct(*(value(k, d).alias(d) for k, d in enumerate(names)))


def _large_pockets(spark: SparkSession, cells: DataFrame, names: list[str], min_loans: int) -> DataFrame:
    """Every pocket of at least ``min_loans`` loans with its measures; ``key`` names it."""
    folder = storage.new_run_dir(spark, "risk_pockets")
    grown = cells.withColumns({"pocket": _pocket(names), "next": F.lit(0)})
    levels = []
    for level in range(1, len(names) + 1):
        # Each set of dimensions is reached once, by adding them in order.
        steps = F.array_compact(F.array(*(
            F.when((F.col("next") <= k) & F.col(d).isNotNull(), F.struct(_pocket(names, k, "pocket").alias("pocket"), F.lit(k + 1).alias("next")))
            for k, d in enumerate(names)
        )))
        grown = grown.withColumn("step", F.explode(steps)).drop("pocket", "next").select("*", "step.*").drop("step")
        grown = grown.withColumn("key", F.to_json("pocket"))
        large = grown.groupBy("key").agg(F.first("pocket").alias("pocket"), *(F.sum(m).alias(m) for m in MEASURES)).where(F.col("loans") >= min_loans)
        large.write.parquet(f"{folder}/pockets-{level}")
        levels.append(spark.read.parquet(f"{folder}/pockets-{level}"))
        if levels[-1].isEmpty():
            break
        grown.join(levels[-1].select("key"), "key", "left_semi").drop("key").write.parquet(f"{folder}/grown-{level}")
        grown = spark.read.parquet(f"{folder}/grown-{level}")
    return reduce(DataFrame.unionByName, levels)


def worst_risk_pockets(spark: SparkSession, fact: DataFrame, min_loans: int = 1000, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Pockets of the matured book that default more often than each pocket with one dimension less.

    ``excess_defaults`` are those beyond the whole book's rate; ``added_pp`` is the distance to the worst of
    the smaller combinations. A null value fixes nothing, but its loans count wherever the
    dimension is free.
    """
    dims = dimensions or POCKET_DIMENSIONS
    names = list(dims)
    matured = fact.where(in_population("fully_matured"))
    # Loans alike in every dimension are counted first, so what follows doesn't grow with their number.
    cells = matured.groupBy(*(F.col(c).cast("string").alias(d) for d, c in dims.items())).agg(*default_measures()).drop("_default_exposure")
    path = f"{storage.new_run_dir(spark, 'risk_cells')}/cells"
    cells.write.parquet(path)
    cells = spark.read.parquet(path)
    pockets = _large_pockets(spark, cells, names, min_loans).withColumn("default_rate", safe_ratio("defaults", "loans"))

    # A parent holds at least as many loans, so it is among the large pockets too.
    without = lambda gone: F.to_json(F.struct(*((F.lit(None).cast("string") if d == gone else F.col(f"pocket.{d}")).alias(d) for d in names)))
    parents = F.array_compact(F.array(*(F.when(F.col(f"pocket.{d}").isNotNull(), without(d)) for d in names)))
    book = cells.agg(safe_ratio(F.sum("defaults"), F.sum("loans")).alias("book_rate"))
    rates = pockets.select(F.col("key").alias("parent"), F.col("default_rate").alias("rate")).unionByName(
        book.select(F.lit("{}").alias("parent"), F.col("book_rate").alias("rate"))
    )
    highest = pockets.select("key", F.explode(parents).alias("parent")).join(rates, "parent").groupBy("key").agg(F.max("rate").alias("explained"))
    worse = pockets.join(highest, "key").where("default_rate > explained").crossJoin(F.broadcast(book))
    return worse.select(
        "pocket.*", "loans", "exposure", "defaults", "default_rate", (F.col("defaults") - F.col("loans") * F.col("book_rate")).alias("excess_defaults"),
        (100 * (F.col("default_rate") - F.col("explained"))).alias("added_pp"),
    )
