"""The nightly batch and its restartable, partitioned and backfill forms.

The batch turns the three raw inputs into four Parquet tables (clean_logs, flat_skus,
daily_prices, trade_fact) and three CSV reports, storing the deduplicated trace messages on the
way. Each later step reads the tables that earlier steps published, so no input is transformed
twice and a restart can resume from any completed output. Any failure propagates to the caller.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.operators import prices, reports, traces
from cellarbook.operators.catalog import flatten_catalog
from cellarbook.operators.facts import TRADE_FACT_COLUMNS, trade_fact
from cellarbook.plans.publish import publish_csv_report, publish_parquet
from cellarbook.session import run_dir, prepare_session, stored
from cellarbook.sources.catalog import parse_catalog_lines
from cellarbook.sources.logs import parse_log_lines
from cellarbook.sources.tables import PRICE_QUOTES_SCHEMA, read_log_lines, read_price_quotes, read_sku_lines
from cellarbook.sources.text import read_catalog_folder, read_log_folder

BATCH_STEPS = [
    "trace_messages", "clean_logs", "flat_skus", "daily_prices", "trade_fact",
    "volume_leaders_quarterly", "volume_leaders_yearly", "top_brands_first_21_weeks",
]
BATCH_TABLES = ["clean_logs", "flat_skus", "daily_prices", "trade_fact"]
BATCH_REPORTS = ["volume_leaders_quarterly", "volume_leaders_yearly", "top_brands_first_21_weeks"]


class BatchStopped(RuntimeError):
    """Raised when a run is asked to stop after a number of steps."""


def run_batch(
    spark: SparkSession, log_lines: DataFrame, sku_lines: DataFrame, quotes: DataFrame, out: str,
    stop_after: int | None = None, run: str | None = None,
) -> DataFrame:
    """Run the batch from raw input rows into ``out``; return the stored fact rows.

    Writes the tables clean_logs, flat_skus, daily_prices and trade_fact, the three CSV reports,
    and the intermediate trace_messages table.

    ``log_lines`` are (source_file, line_no, line), ``sku_lines`` are (line) and ``quotes`` are
    (timestamp, quote_id, price_usd). Outputs of earlier runs under ``out`` are replaced. ``run``
    names this run: called again with the same name after a stop, it skips the steps it has
    published. ``stop_after`` stops the run after that many steps have been run or skipped, which
    is how restarts are exercised.
    """
    run = run or uuid.uuid4().hex
    prepare_session(spark)
    done = 0

    def step(name: str, build) -> None:
        nonlocal done
        if stop_after is not None and done >= stop_after:
            raise BatchStopped(f"stopped before {name}")
        build(f"{out}/{name}")
        done += 1

    # Deduplicated messages are stored once, so the log is parsed in one pass and the three
    # branches of trace cleaning each read only their columns of this much smaller table.
    step("trace_messages", lambda p: publish_parquet(spark, traces.trace_messages(parse_log_lines(log_lines)), p, run=run))
    step("clean_logs", lambda p: publish_parquet(
        spark, traces.clean_logs_from_messages(spark.read.parquet(f"{out}/trace_messages")), p, run=run))
    step("flat_skus", lambda p: publish_parquet(spark, flatten_catalog(parse_catalog_lines(sku_lines)), p, run=run))
    step("daily_prices", lambda p: publish_parquet(spark, prices.daily_prices(quotes), p, run=run))
    step("trade_fact", lambda p: publish_parquet(spark, trade_fact(
        spark.read.parquet(f"{out}/clean_logs"),
        spark.read.parquet(f"{out}/flat_skus"),
        spark.read.parquet(f"{out}/daily_prices"),
    ), p, run=run))
    fact = spark.read.parquet(f"{out}/trade_fact")
    step("volume_leaders_quarterly", lambda p: publish_csv_report(
        spark, reports.volume_leaders_quarterly(fact), p, ["code", "year", "quarter", "region_name"], run=run))
    step("volume_leaders_yearly", lambda p: publish_csv_report(
        spark, reports.volume_leaders_yearly(fact), p, ["code", "year", "region_name"], run=run))
    step("top_brands_first_21_weeks", lambda p: publish_csv_report(
        spark, reports.top_brands(fact), p, ["brand_name"], run=run))
    return spark.read.parquet(f"{out}/trade_fact").select(*TRADE_FACT_COLUMNS)


def run_nightly_batch(
    spark: SparkSession, base: str, out: str, stop_after: int | None = None, run: str | None = None
) -> DataFrame:
    """The batch over the raw Parquet tables under ``base``."""
    return run_batch(
        spark, read_log_lines(spark, base), read_sku_lines(spark, base), read_price_quotes(spark, base),
        out, stop_after, run,
    )


def run_batch_from_files(spark: SparkSession, logs: str, skus: str, quotes: str, out: str) -> DataFrame:
    """The batch over delivered files: log text files, JSON Lines catalog files, quote Parquet."""
    return run_batch(
        spark, read_log_folder(spark, logs), read_catalog_folder(spark, skus),
        spark.read.schema(PRICE_QUOTES_SCHEMA).parquet(quotes), out,
    )


def nightly_trade_batch(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch into a new folder under the shared folder; returns the fact rows."""
    return run_nightly_batch(spark, base, run_dir(spark, "nightly_trade_batch"))


def restart_trade_batch(spark: SparkSession, base: str, stops: tuple[int, ...] = (2, 5)) -> DataFrame:
    """The batch stopped after each count in ``stops`` and restarted until it completes."""
    out, run = run_dir(spark, "restart_trade_batch"), uuid.uuid4().hex
    for stop in stops:
        try:
            run_nightly_batch(spark, base, out, stop_after=stop, run=run)
        except BatchStopped:
            pass
    return run_nightly_batch(spark, base, out, run=run)


def with_trade_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns({"trade_year": F.year("date"), "trade_month": F.month("date")})


def export_partitioned_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Store the fact table partitioned by trade year and month, published whole or not at all.

    Rows are clustered by their partition values before the write, so each task writes few files;
    a month too large for one task is split over several.
    Reports that filter on date ranges then read only the months they need.
    """
    by_month = with_trade_month(fact)
    publish_parquet(
        spark, by_month.hint("rebalance", F.col("trade_year"), F.col("trade_month")), path, ["trade_year", "trade_month"]
    )
    return spark.read.parquet(path)


def partitioned_fact_export(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    out = run_dir(spark, "partitioned_fact_export")
    return export_partitioned_fact(spark, jobs.build_trade_fact(spark, base), f"{out}/trade_fact")


def backfill_dates(spark: SparkSession, fact: DataFrame, path: str, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Replace the stored rows of dates ``date_from`` to ``date_to`` with those of ``fact``.

    The stored table at ``path`` is partitioned by date. It is registered as an external catalog
    table for the duration of the call, so the replacement is Spark's own partition overwrite:
    dates in range that have new rows are overwritten dynamically, and stored dates in range that
    no longer have any are overwritten with no rows. Dates outside the range are never touched.
    Returns the new rows of the range.
    """
    # Stored first: the days in range, their rows and the result are all read from it.
    in_range = stored(fact.where(F.col("date").between(F.lit(date_from), F.lit(date_to))).select(*TRADE_FACT_COLUMNS), "backfill")
    table = f"cellarbook_backfill_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_range.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        stored_days = spark.table(table).where(F.col("date").between(F.lit(date_from), F.lit(date_to))).select("date").distinct()
        emptied = stored_days.join(in_range.select("date").distinct(), "date", "left_anti")
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key)
        spark.conf.set(mode_key, "dynamic")
        try:
            in_range.repartition("date").write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(mode_key, previous)
        # One statement per emptied day: at most the number of days in the range.
        no_rows = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in in_range.schema.fields if f.name != "date"
        )
        for row in emptied.collect():
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (date = DATE'{row.date.isoformat()}') "
                f"SELECT {no_rows} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return in_range


def backfill_trade_fact_dates(
    spark: SparkSession, base: str,
    date_from: dt.date = dt.date(2024, 1, 1), date_to: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Store the fact table by date, then rebuild one range of dates from the inputs."""
    prepare_session(spark)
    path = f"{run_dir(spark, 'backfill_trade_fact_dates')}/trade_fact"
    # Both builds read the same stored messages, so the log is parsed once.
    fact = jobs.build_trade_fact(spark, base)
    fact.repartition("date").write.partitionBy("date").parquet(path)
    backfill_dates(spark, fact, path, date_from, date_to)
    return spark.read.parquet(path).where(F.col("date").between(F.lit(date_from), F.lit(date_to))).select(*TRADE_FACT_COLUMNS)
