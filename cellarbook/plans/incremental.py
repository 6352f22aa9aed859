"""Incremental maintenance of the cleaned trace log and the fact table, by trace.

Log files land over time and a trace's lines can arrive across several batches: a late status
repairs its time, a late order adds the trade. After each batch, every trace that occurs in the
batch gets its clean rows and fact rows recomputed from all its lines landed so far; other traces
keep theirs.

Storage is plain Parquet, partitioned by batch, without a table format and without deleting anything:

- ``messages`` holds the distinct messages of the batch's traces: those of its own lines, and for traces
  that earlier batches had already, all earlier ones too. It is bucketed by trace id, so that looking up
  earlier traces and cleaning them moves no stored row between tasks.
- ``clean_logs`` and ``trade_fact`` hold the rows worked out from the batch's messages.
- ``replaced`` lists the traces that earlier batches had already. Readers leave out their older rows.
- ``finished`` is written after these: a batch that it does not name is not seen by readers.
- ``ingested``, written last, records the lines of each batch, so that a restart skips them.

A batch thus costs what its own traces cost, and a look at the ids of earlier ones. Writing a batch again
overwrites only its own partitions, which makes every batch idempotent, as a streaming replay of the same
batch id requires. A line delivered again adds no message, so it changes nothing either.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.functions.parsing import landing_day
from cellarbook.operators import traces
from cellarbook.operators.facts import TRADE_FACT_COLUMNS, completed_trades, trade_fact
from cellarbook.operators.traces import CLEAN_LOG_COLUMNS
from cellarbook.plans.publish import exists, publish_parquet
from cellarbook.session import run_dir, prepare_session, stored
from cellarbook.sources.logs import parse_log_lines
from cellarbook.sources.tables import LOG_LINES_SCHEMA, read_log_lines

#: Buckets of the stored messages, at least. Each batch has a file per bucket.
MIN_BUCKETS = 24
#: Lines of the first batch for each bucket, about: few enough for a task to sort in memory.
BUCKET_LINES = 500_000
INGESTED_SCHEMA = "source_file string, line_no bigint, batch int"
#: Lists of replaced traces up to this many rows are sent to every task instead of moving the stored rows.
BROADCAST_TRACES = 500_000


class TraceStore:
    """Per-trace upserts of clean log rows and fact rows under one root folder."""

    def __init__(self, spark: SparkSession, root: str, flat_skus: DataFrame, daily: DataFrame,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        # The catalog and daily prices are fixed for the store's life: store them once, so no
        # batch recomputes them and a restart reads the same ones.
        self.flat_skus = self._fixed(flat_skus, "flat_skus")
        self.daily = self._fixed(daily, "daily_prices")
        # Tables may have no file yet after a batch without orders, so their schemas are worked out here.
        messages = traces.trace_messages(parse_log_lines(spark.createDataFrame([], LOG_LINES_SCHEMA)))
        clean = traces.clean_logs_from_messages(messages)
        tables = {
            "messages": messages, "clean_logs": clean, "trade_fact": trade_fact(clean, self.flat_skus, self.daily),
            "replaced": messages.select("trace_id"),
        }
        self.schemas = {name: table.schema.add("batch", "integer") for name, table in tables.items()}

    def _fixed(self, df: DataFrame, name: str) -> DataFrame:
        publish_parquet(self.spark, df, self._path(name), run="fixed")
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fix_buckets(self, lines: DataFrame) -> None:
        """Settle the number of buckets for the store's life, by its first batch unless it was given."""
        if not exists(self.spark, self._path("buckets")):
            count = 0 if exists(self.spark, self._path("messages")) else lines.count()
            own = self.buckets or max(MIN_BUCKETS, count // BUCKET_LINES)
            publish_parquet(self.spark, self.spark.range(own, own + 1), self._path("buckets"), run="fixed")
        self.buckets = self.spark.read.schema("id bigint").parquet(self._path("buckets")).first()[0]

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        # The batch's own folder, so that rows of a stopped attempt go even if there are no new ones.
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self._path(name)}/batch={batch}")

    def _read(self, name: str) -> DataFrame:
        if not exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(self._path(name))

    def next_batch(self) -> int:
        """The number after that of the last finished batch, from 0."""
        if not exists(self.spark, self._path("ingested")):
            return 0
        last = self.spark.read.schema(INGESTED_SCHEMA).parquet(self._path("ingested")).agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """Raw lines not ingested by an earlier batch; a file's lines may arrive over several batches."""
        if not exists(self.spark, self._path("ingested")):
            return lines
        seen = self.spark.read.schema(INGESTED_SCHEMA).parquet(self._path("ingested")).select("source_file", "line_no")
        return lines.join(seen, ["source_file", "line_no"], "left_anti")

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Apply one batch of raw lines (source_file, line_no, line), numbered above all earlier ones."""
        self._fix_buckets(lines)
        typed = parse_log_lines(lines).where(F.col("trace_id").isNotNull()).select("trace_id", "message_type", "details", "timestamp")
        with self._bucketed_messages() as table:
            earlier = self.spark.table(table).where(F.col("batch") < batch)
            if self._last_finished(before=batch) is not None:
                arrived = typed.select("trace_id").distinct().hint("shuffle_hash")
                self._write(earlier.select("trace_id").join(arrived, "trace_id", "left_semi").distinct(), "replaced", batch)
                replaced = self._few(self._read("replaced").where(F.col("batch") == batch).select("trace_id"))
                history = stored(earlier.join(replaced, "trace_id", "left_semi"), "earlier-messages")
                typed = typed.unionByName(history.select("trace_id", "message_type", "details", F.col("latest_time").alias("timestamp")))
            # Dealt out by trace first, so neither the distinct messages nor their buckets need another shuffle.
            messages = traces.trace_messages(typed.repartition(self.buckets, "trace_id"))
            messages.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch = {int(batch)}) SELECT * FROM {{messages}}", messages=messages)
            own = self.spark.table(table).where(F.col("batch") == batch).drop("batch")
            self._write(traces.clean_logs_from_messages(own), "clean_logs", batch)
        clean = self._read("clean_logs").where(F.col("batch") == batch)
        clean = clean.drop("batch")
        self._write(trade_fact(clean, self.flat_skus, self.prices_for(clean)), "trade_fact", batch)
        self._write(self.spark.range(1), "finished", batch)
        self._write(lines.select("source_file", "line_no"), "ingested", batch)

    def prices_for(self, clean: DataFrame) -> DataFrame:
        """Daily prices of the days on which trades in ``clean`` were completed, so that a batch moves no others.

        The days are sent to every task; there are no more of them than the calendar has.
        """
        return self.daily.join(F.broadcast(completed_trades(clean).select("date").distinct()), "date", "left_semi")

    @contextlib.contextmanager
    def _bucketed_messages(self) -> Iterator[str]:
        """The stored messages as a catalog table, through which Spark knows their buckets."""
        table = f"cellarbook_messages_{uuid.uuid4().hex}"
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in self.schemas["messages"])
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (batch) "
            f"CLUSTERED BY (trace_id) INTO {self.buckets} BUCKETS LOCATION '{self._path('messages')}'"
        )
        try:
            if exists(self.spark, self._path("messages")):
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    @staticmethod
    def _few(ids: DataFrame) -> DataFrame:
        """``ids``, marked for broadcast if they are few as counted."""
        return F.broadcast(ids) if ids.count() <= BROADCAST_TRACES else ids

    def _last_finished(self, before: int | None = None) -> int | None:
        if not exists(self.spark, self._path("finished")):
            return None
        done = self.spark.read.schema("id bigint, batch int").parquet(self._path("finished"))
        return (done if before is None else done.where(F.col("batch") < before)).agg(F.max("batch")).first()[0]

    def _current(self, name: str, before: int | None = None) -> DataFrame:
        """The rows of finished batches, without those of traces that a later one replaced."""
        last = self._last_finished(before)
        rows, replaced = (self._read(table).where(F.col("batch") <= F.lit(last)) for table in (name, "replaced"))
        newest = self._few(replaced.groupBy("trace_id").agg(F.max("batch").alias("newest"))).alias("r")
        return rows.alias("s").join(newest, F.expr("s.trace_id = r.trace_id AND s.batch < r.newest"), "left_anti").select("s.*")

    def clean_logs(self) -> DataFrame:
        return self._current("clean_logs").select(*CLEAN_LOG_COLUMNS)

    def trade_fact(self, before: int | None = None) -> DataFrame | None:
        """Current fact rows, or those current before batch ``before``; None while the store is empty."""
        if self._last_finished(before) is None:
            return None
        return self._current("trade_fact", before).select(*TRADE_FACT_COLUMNS)

    def fact_changes(self, batch: int) -> tuple[DataFrame | None, DataFrame]:
        """The fact rows that batch ``batch`` replaced (None for the first batch), and those that it added."""
        before, added = self.trade_fact(before=batch), self._read("trade_fact").where(F.col("batch") == batch)
        if before is not None:
            before = before.join(self._few(self._read("replaced").where(F.col("batch") == batch).select("trace_id")), "trace_id", "left_semi")
        return before, added.select(*TRADE_FACT_COLUMNS)


def incremental_fact_by_landing_day(
    spark: SparkSession, lines: DataFrame, flat_skus: DataFrame, daily: DataFrame, root: str,
    batch_days: int = 1, buckets: int | None = None,
) -> TraceStore:
    """Apply the log lines that ``root`` has not ingested yet, in batches by ascending landing day.

    The new lines are first dealt out into one folder per batch, so each batch reads only its own.
    Lines whose path names no landing day form the last batch. The driver loops over batches only
    (one per landing day or group of days, bounded by the calendar); their work runs on the cluster.
    """
    store = TraceStore(spark, root, flat_skus, daily, buckets)
    period = F.floor(F.unix_date(landing_day(F.col("source_file"))) / batch_days).cast("int")
    waiting = f"{store.root}/waiting/{uuid.uuid4().hex}"
    fresh = store.new_lines(lines).select("source_file", "line_no", "line", period.alias("period"))
    fresh.write.option("compression", "zstd").partitionBy("period").parquet(waiting)
    dealt = spark.read.schema(fresh.schema).parquet(waiting)
    periods = sorted((r.period for r in dealt.select("period").distinct().collect()), key=lambda p: (p is None, p))
    for number, own in enumerate(periods, store.next_batch()):
        store.apply(dealt.where(F.col("period").eqNullSafe(F.lit(own))).drop("period"), number)
    return store


def incremental_trade_fact(spark: SparkSession, base: str, batch_days: int = 91) -> DataFrame:
    """Maintain the fact table from log files in landing order; return the final stored rows.

    Batches span ``batch_days`` landing days each (about a quarter by default); the final rows do
    not depend on the span, and every batch still sees lines that complete traces of earlier ones.
    """
    prepare_session(spark)
    root = run_dir(spark, "incremental_trade_fact")
    flat = jobs.flatten_sku_catalog(spark, base)
    daily = jobs.build_daily_prices(spark, base)
    store = incremental_fact_by_landing_day(
        spark, read_log_lines(spark, base), flat, daily, root, batch_days=batch_days
    )
    return store.trade_fact()
