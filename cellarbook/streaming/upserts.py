"""Streaming upserts of the cleaned trace log, the fact table and brand cash flow.

Each micro-batch of landed lines is applied to a :class:`~cellarbook.plans.incremental.TraceStore`
under its batch id. The store overwrites only that batch's partitions, so a micro-batch replayed
after a restart from the checkpoint gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.functions.money import signed_amount
from cellarbook.plans.incremental import TraceStore
from cellarbook.plans.publish import exists


def start_trace_upserts(lines: DataFrame, store: TraceStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of raw log lines to ``store``, one store batch per micro-batch."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: store.apply(batch, int(batch_id))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


_MONEY = "decimal(38,6)"


def _brand_stats(fact: DataFrame | None, spark: SparkSession) -> DataFrame:
    """Per brand: fact rows, non-null amounts and their exact sum (0 when there are none)."""
    if fact is None:
        return spark.createDataFrame([], f"brand_name string, rows bigint, amounts bigint, total {_MONEY}")
    amount = signed_amount(F.col("transaction_type"), F.col("units"), F.col("price_usd"))
    return fact.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(amount).alias("amounts"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY).alias("total"),
    )


def _combine(left: DataFrame, right: DataFrame, sign: int) -> DataFrame:
    """left + sign * right per brand; a null brand name is one brand (null-safe full outer join)."""
    r = right.select(
        F.col("brand_name").alias("_b"), F.col("rows").alias("_rows"),
        F.col("amounts").alias("_amounts"), F.col("total").alias("_total"),
    )
    joined = left.join(r, left["brand_name"].eqNullSafe(r["_b"]), "full_outer")
    zero = F.lit(0)
    return joined.select(
        F.coalesce("brand_name", "_b").alias("brand_name"),
        (F.coalesce("rows", zero) + sign * F.coalesce("_rows", zero)).alias("rows"),
        (F.coalesce("amounts", zero) + sign * F.coalesce("_amounts", zero)).alias("amounts"),
        (F.coalesce("total", zero.cast(_MONEY)) + sign * F.coalesce("_total", zero.cast(_MONEY))).cast(_MONEY).alias("total"),
    )


class BrandCashFlow:
    """Per-brand cash flow kept in a versioned state table next to a trace store.

    State per brand is (fact rows, non-null amounts, exact total). After each batch, the figures
    of the fact rows the batch replaced are withdrawn and those of their replacements added. A
    brand with no rows left disappears; one with no non-null amount has a null total. The state
    holds one row per brand, a size fixed by the catalog, and each batch writes a new version, so
    a replayed batch recomputes from the version before it.
    """

    def __init__(self, store: TraceStore):
        self.store = store
        self.spark = store.spark
        self.path = f"{store.root}/brand_cash_flow"

    def _state(self, before: int) -> DataFrame:
        if not exists(self.spark, self.path):
            return _brand_stats(None, self.spark)
        versions = self.spark.read.parquet(self.path).where(F.col("batch") < before)
        latest = versions.groupBy().agg(F.max("batch").alias("batch"))
        return versions.join(F.broadcast(latest), "batch", "left_semi").drop("batch")

    def apply(self, lines: DataFrame, batch: int) -> None:
        self.store.apply(lines, batch)
        old, new = (_brand_stats(rows, self.spark) for rows in self.store.fact_changes(batch))
        state = _combine(_combine(self._state(batch), old, -1), new, 1).where(F.col("rows") > 0)
        (
            state.withColumn("batch", F.lit(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )

    def totals(self) -> DataFrame:
        state = self._state(1 << 62)
        return state.select(
            "brand_name", F.when(F.col("amounts") > 0, F.col("total").cast("double")).alias("total_profit")
        )


def start_brand_cash_flow(lines: DataFrame, flow: BrandCashFlow, checkpoint: str) -> StreamingQuery:
    """Start applying a stream of raw log lines to a trace store and its brand cash flow."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: flow.apply(batch, int(batch_id)))
        .trigger(availableNow=True)
        .start()
    )
