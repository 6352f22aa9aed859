"""Approximate aggregates for dashboards over the full log.

All of them are single-pass mergeable sketches that Spark combines map-side: DataSketches HLL for
distinct counts and Greenwald-Khanna summaries for percentiles. Their memory per group is fixed by
the requested accuracy, not by the group's size, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch (2^14 buckets): about 0.8% relative error on large days, so a
# 5% bound is six standard errors; small days are counted exactly in the sketch's list mode.
DISTINCT_LG_K = 14
# Percentile accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def daily_trace_sketches(typed_logs: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One distinct-trace sketch per UTC day; sketches of several days merge with hll_union_agg."""
    timed = typed_logs.where(F.col("timestamp").isNotNull() & F.col("trace_id").isNotNull())
    return timed.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("trace_id", lg_k).alias("sketch")
    )


def approx_distinct_traces_daily(typed_logs: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct trace ids per UTC day of the line's own time."""
    return daily_trace_sketches(typed_logs, lg_k).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("est_traces")
    )


def approx_units_quantiles(orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 95th percentile of units per product."""
    usable = orders.where(F.col("code").isNotNull() & F.col("units").isNotNull())
    quantiles = F.percentile_approx("units", [0.5, 0.95], accuracy)
    return usable.groupBy("code").agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("_q")).select(
        "code", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def approx_heavy_hitter_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all ORDER rows that name a product.

    Counts are combined map-side per product, so the cost is one pass over the orders plus a table
    of one row per product; the counts are exact, well inside the allowed error. The grand total
    is a scalar subquery rather than a join.
    """
    named = orders.where(F.col("code").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("code").agg(F.count(F.lit(1)).cast("double").alias("est_orders"))
    return counts.withColumn("est_share", F.col("est_orders") / total).where(
        F.col("est_share") >= share
    )


def approx_latency_percentiles_daily(latency: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Trace count and approximate median and 95th percentile latency per day of the order time."""
    quantiles = F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy)
    return (
        latency.groupBy(F.to_date("order_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("traces"), quantiles.alias("_q"))
        .select("day", "traces", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))
    )
