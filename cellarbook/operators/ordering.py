"""Running totals in one global order without a single-task window.

A window with an ORDER BY and no PARTITION BY runs in one task. Here the rows are range-partitioned
instead; each range computes its own running sum, the per-range totals (one row per range, a bound
fixed by the range count) give each range its starting offset, and the offsets are joined back on
the range number. The numbered rows are checkpointed to the shared folder, so both uses of the
range number read the same assignment even if a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.session import shared_dir


def running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``running`` (sum of ``value`` over all rows up to this one in ``order``) and ``grand_total``.

    ``order`` must be a total order (ties broken down to a unique key), so every row has one place.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A fixed range count: adaptive execution does not coalesce an explicit repartition.
    sorted_rows = (
        df.repartitionByRange(ranges, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sorted_rows.withColumn("_local", F.sum(value).over(in_part))
    part_totals = sorted_rows.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    # One row per partition: a small table whose size is bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy()).alias("grand_total"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("running", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
