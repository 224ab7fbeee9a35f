"""Estimates over the source leads: distinct customers, budget quartiles and frequent phrases.

The sketches are Spark's built-in aggregates (HyperLogLog and the
Greenwald-Khanna quantile summary), merged partially per partition, so each
group's state stays small however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.sources import tables

# log2 of the sketch's buckets: an error of 0.65% for large groups, far less for small ones.
DISTINCT_LOG_BUCKETS = 14
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 100_000
# Phrases at or above this share of all phrases are reported.
FREQUENT_SHARE = 0.01


def approx_distinct_customers_by_compound(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = tables.read_leads(spark, source_dir)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(DISTINCT_LOG_BUCKETS)))
    return leads.groupBy("compound_id").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("distinct_customers"))


def budget_quantiles_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = tables.read_leads(spark, source_dir).where(F.col("budget").isNotNull() & ~F.isnan("budget"))
    q = F.percentile_approx("budget", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return leads.groupBy("area_id").agg(q.alias("q")).select(
        "area_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_call_time_phrases(spark: SparkSession, source_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Normalized phrases holding at least ``share`` of all non-null phrases, with their counts.

    Counts come from a partial (map-side combined) aggregation, so they are
    exact; the threshold is a scalar subquery over the same scan.
    """
    phrases = tables.read_leads(spark, source_dir).where(F.col("best_time_to_call").isNotNull()).select(
        text.normalize("best_time_to_call").alias("phrase")
    )
    counts = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("rows"))
    total = phrases.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total).select("phrase", F.col("rows").cast("double"))
