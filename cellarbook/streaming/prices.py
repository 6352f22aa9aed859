"""The current price of every product, served from the quote stream.

State is one row per product: the greatest (day, time, quote id, price) seen, which is the kept
quote of the product's latest day. Arrival order therefore does not matter: a quote arriving
after a later-dated one never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.operators.prices import usable_quotes


def latest_price_state(quotes: DataFrame) -> DataFrame:
    """Streaming aggregation of each product's latest kept quote."""
    latest = F.max(F.struct("day", "timestamp", "quote_id", "price_usd", "quote_time")).alias("q")
    return usable_quotes(quotes).groupBy("code").agg(latest).select(
        "code", F.col("q.day").alias("date"), "q.price_usd", "q.quote_id", "q.quote_time"
    )


def _serve(snapshot: DataFrame, batch_id: int, table: str) -> None:
    (
        snapshot.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table)
    )


def start_latest_price(quotes: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Publish the latest price of every product to ``table`` after each micro-batch.

    The aggregation runs in complete mode, whose result is one row per product. Each micro-batch
    writes it as its own snapshot partition; a replayed micro-batch replaces only its own
    snapshot. Read the current prices with :func:`read_latest_prices`.
    """
    return (
        latest_price_state(quotes)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda snapshot, batch_id: _serve(snapshot, int(batch_id), table))
        .trigger(availableNow=True)
        .start()
    )


def read_latest_prices(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of the served prices: one row per product."""
    snapshots = spark.read.parquet(table)
    newest = snapshots.groupBy().agg(F.max("batch").alias("batch"))
    return snapshots.join(F.broadcast(newest), "batch", "left_semi").drop("batch")
