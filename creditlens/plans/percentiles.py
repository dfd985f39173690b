"""Percentiles of what borrowers looked like when their loans were issued, kept up to date by delivery.

Each delivery is summed up once, in quantile sketches that can be merged. The summaries are
stored, so a new delivery is added without reading earlier ones again, and percentiles over
all deliveries come from the small table of summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.fact import build_fact_measures
from creditlens.plans import storage, tables_out
from creditlens.policy import DEFAULT_POLICY, Policy

MEASURES = ("annual_income", "dti", "funded_amount", "interest_rate")
PERCENTS = (10, 25, 50, 75, 90)
GROUP = ["issue_year", "grade", "measure"]
#: Size of a sketch: percentiles are then off by less than half a percent of the rows in 99 of 100 cases.
SKETCH_SIZE = 1024


def summarise(tape: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row for each delivery, issue year, grade and measure: a sketch of its values and their number and range."""
    facts = build_fact_measures(tape, policy, keep=("source_file",)).where("issue_year IS NOT NULL AND grade IS NOT NULL")
    values = facts.select("source_file", "issue_year", "grade", *MEASURES).unpivot(["source_file", "issue_year", "grade"], list(MEASURES), "measure", "value")
    return values.where("value IS NOT NULL").groupBy("source_file", *GROUP).agg(
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("value_count"),
        F.min("value").alias("minimum"), F.max("value").alias("maximum"),
    )


def origination_percentiles(spark: SparkSession, tape: DataFrame, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the deliveries of ``tape`` that the summaries under ``root`` don't hold yet, and return all percentiles.

    Each percentile is a value that occurs. Repeated and restated rows count like any other.
    """
    known = tables_out.read_table(spark, f"{root}/summaries") if storage.exists(spark, f"{root}/summaries/CURRENT") else None
    applied = tables_out.read_table(spark, f"{root}/applied") if storage.exists(spark, f"{root}/applied/CURRENT") else None
    files = tape.select("source_file").distinct()
    pending = [r.source_file for r in (files if applied is None else files.join(applied, "source_file", "left_anti")).collect()]
    if pending or known is None:
        # Names of deliveries are few, and a list of them reaches the scan as a filter.
        fresh = summarise(tape.where(F.col("source_file").isin(pending)), policy)
        if known is not None:
            # Summaries of a run that stopped before it recorded its deliveries are replaced.
            fresh = known.where(~F.col("source_file").isin(pending)).unionByName(fresh)
        known = tables_out.replace_table(spark, fresh, f"{root}/summaries")
        names = spark.createDataFrame([(f,) for f in pending], "source_file string")
        tables_out.replace_table(spark, names if applied is None else applied.unionByName(names), f"{root}/applied")
    merged = known.groupBy(*GROUP).agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("value_count").alias("value_count"),
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
    )
    at = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
    return merged.select(*GROUP, "value_count", "minimum", *(at(p) for p in PERCENTS), "maximum")
