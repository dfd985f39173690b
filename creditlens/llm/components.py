"""Connected components of a graph given as pairs, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate result to the run's shared folder and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, pairs: DataFrame, folder: str, name: str) -> DataFrame:
    """Label every vertex of ``pairs`` (columns a, b) with the smallest vertex it can reach.

    Returns (id, component). Each pass points every vertex and its neighbours at the
    smallest neighbour, so stars around one hub stay linear and paths shorten by half or
    better; the passes end when every vertex points straight at its smallest. Pairs holding
    a null are ignored; no pairs give no rows.
    """
    edges = pairs.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    edges = stored(spark, edges, folder, f"{name}-edges-0")
    step = 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        # Larger neighbours move to the vertex's smallest neighbour ...
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # ... then each vertex keeps its smallest and hands its other smaller neighbours to it.
        large = stored(spark, large.where("a <> b").distinct(), folder, f"{name}-large-{step}")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        after = stored(spark, small.where("a <> b").distinct(), folder, f"{name}-edges-{step}")
        # Done once no vertex is both a child and a parent and each child has one parent.
        parents = after.select(F.col("b").alias("a")).distinct()
        open_ends = after.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a").unionByName(
            after.select("a").join(parents, "a", "left_semi")
        )
        edges = after
        if open_ends.isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
