"""Batch publishing, restarts, partitioned exports, backfills and incremental upserts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.operators.facts import TRADE_FACT_COLUMNS
from cellarbook.plans import incremental
from cellarbook.plans.batch import (
    BATCH_REPORTS, BATCH_STEPS, BatchStopped, backfill_dates, export_partitioned_fact, run_nightly_batch,
)
from cellarbook.plans.incremental import TraceStore, incremental_fact_by_landing_day
from cellarbook.sources.tables import read_log_lines
from tests import golden
from tests.conftest import bag, write_tables


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("plans"))
    return write_tables(spark, folder, golden.log_rows(), golden.SKU_LINES, golden.QUOTES, golden.STOCK)


@pytest.fixture(scope="module")
def fact_rows(spark, ledger):
    return bag(jobs.build_trade_fact(spark, ledger).collect())


def _csv_files(folder: str) -> list[str]:
    return glob.glob(os.path.join(folder, "part-*.csv"))


def test_nightly_batch_outputs(spark, ledger, fact_rows, tmp_path):
    out = str(tmp_path / "run")
    assert bag(run_nightly_batch(spark, ledger, out).collect()) == fact_rows
    for name in BATCH_STEPS:
        assert os.path.exists(f"{out}/{name}/_SUCCESS")
    for report in BATCH_REPORTS:
        files = _csv_files(f"{out}/{report}")
        assert len(files) == 1 and open(files[0]).readline().strip()
    top = open(_csv_files(f"{out}/top_brands_first_21_weeks")[0]).read().splitlines()
    assert top[0] == "brand_name,total_profit" and [l.split(",")[0] for l in top[1:]] == ["Beta", "Gamma"]
    assert bag(run_nightly_batch(spark, ledger, out).collect()) == fact_rows


@pytest.mark.parametrize("stop", [0, 1, 2, 4, 5, 7])
def test_restart_after_any_stop(spark, ledger, fact_rows, tmp_path, stop):
    out = str(tmp_path / "run")
    with pytest.raises(BatchStopped):
        run_nightly_batch(spark, ledger, out, stop_after=stop, run="night")
    finished = {name for name in BATCH_STEPS if os.path.exists(f"{out}/{name}/_run-night")}
    written = {name: os.stat(f"{out}/{name}/_run-night").st_ino for name in finished}
    assert len(finished) == stop
    assert bag(run_nightly_batch(spark, ledger, out, run="night").collect()) == fact_rows
    assert all(os.stat(f"{out}/{name}/_run-night").st_ino == inode for name, inode in written.items())
    straight = str(tmp_path / "straight")
    run_nightly_batch(spark, ledger, straight)
    for report in BATCH_REPORTS:
        a, b = _csv_files(f"{out}/{report}"), _csv_files(f"{straight}/{report}")
        assert len(a) == 1 and open(a[0]).read() == open(b[0]).read()


def test_log_file_split_over_two_batches(spark, ledger, fact_rows, tmp_path):
    lines = read_log_lines(spark, ledger)
    flat, daily = jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger)
    store = TraceStore(spark, str(tmp_path / "store"), flat, daily)
    store.apply(lines.where("line_no % 2 = 1"), 1)
    store.apply(lines.where("line_no % 2 = 0 OR line_no = 1"), 2)
    assert bag(store.trade_fact().collect()) == fact_rows


def test_batch_stores_only_its_own_traces(spark, ledger, tmp_path):
    # Made-up trades: 40 in the first batch, then one new trade and a late order line of an old one.
    def trade(i, text="buy WINE-AAA-001 5"):
        return [("a.log", 2 * i, f"2024-01-03 09:00:00 | ORDER | n{i} | {text}"), ("a.log", 2 * i + 1, f"2024-01-03 09:05:00 | STATUS | n{i} | COMPLETED")]

    first, second = [row for i in range(40) for row in trade(i)], trade(40) + [("b.log", 1, trade(7, "sell WINE-AAA-001 2")[0][2])]
    batches = [spark.createDataFrame(rows, "source_file string, line_no bigint, line string") for rows in (first, second)]
    store = TraceStore(spark, str(tmp_path), jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger))
    for number, lines in enumerate(batches):
        store.apply(lines, number)
    written = spark.read.parquet(f"{tmp_path}/clean_logs").where("batch = 1")
    assert {r.trace_id for r in written.collect()} == {"n7", "n40"}
    assert store.clean_logs().select("trace_id").distinct().count() == 41
    assert store.clean_logs().where("trace_id = 'n7'").count() == 6


def test_first_batch_settles_the_number_of_buckets(spark, ledger, fact_rows, tmp_path, monkeypatch):
    lines = read_log_lines(spark, ledger)
    monkeypatch.setattr(incremental, "BUCKET_LINES", 2)
    monkeypatch.setattr(incremental, "MIN_BUCKETS", 2)
    tables = jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger)
    TraceStore(spark, str(tmp_path), *tables).apply(lines.where("line_no % 2 = 1"), 0)
    first = spark.read.parquet(f"{tmp_path}/buckets").first()[0]
    assert first == lines.where("line_no % 2 = 1").count() // 2 > 2
    # A later run keeps the number, however many lines it brings.
    later = TraceStore(spark, str(tmp_path), *tables)
    later.apply(lines.where("line_no % 2 = 0").limit(0), 1)
    later.apply(lines.where("line_no % 2 = 0"), 2)
    assert later.buckets == first and bag(later.trade_fact().collect()) == fact_rows


def test_batch_takes_prices_of_its_own_days(spark, ledger, tmp_path):
    store = TraceStore(spark, str(tmp_path), jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger))
    day = jobs.build_trade_fact(spark, ledger).agg(F.min("date")).first()[0]
    own = jobs.clean_trade_logs(spark, ledger).where(F.col("date") == F.lit(day))
    assert {row.date for row in store.prices_for(own).collect()} == {day} and store.daily.where(F.col("date") != F.lit(day)).count() > 0


def test_partitioned_export_round_trip(spark, ledger, fact_rows, tmp_path):
    stored = export_partitioned_fact(spark, jobs.build_trade_fact(spark, ledger), str(tmp_path / "fact"))
    assert stored.columns == TRADE_FACT_COLUMNS + ["trade_year", "trade_month"]
    assert bag(stored.select(*TRADE_FACT_COLUMNS).collect()) == fact_rows
    assert stored.where((F.year("date") != F.col("trade_year")) | (F.month("date") != F.col("trade_month"))).count() == 0
    may = stored.where((F.col("trade_year") == 2024) & (F.col("trade_month") == 5))
    assert "PartitionFilters: [isnotnull(trade_year" in may._jdf.queryExecution().executedPlan().toString()


def test_backfill_replaces_only_the_range(spark, ledger, tmp_path):
    path = str(tmp_path / "fact")
    fact = jobs.build_trade_fact(spark, ledger)
    fact.write.partitionBy("date").parquet(path)
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    smaller = fact.where(F.coalesce(F.col("units"), F.lit(0)) > 3)
    backfill_dates(spark, smaller, path, lo, hi)
    stored = spark.read.parquet(path).select(*TRADE_FACT_COLUMNS)
    inside = F.col("date").between(F.lit(lo), F.lit(hi))
    assert bag(stored.where(inside).collect()) == bag(smaller.where(inside).collect())
    assert bag(stored.where(~inside).collect()) == bag(fact.where(~inside).collect())
    backfill_dates(spark, fact, path, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    assert bag(spark.read.parquet(path).select(*TRADE_FACT_COLUMNS).collect()) == bag(fact.collect())


def test_incremental_by_day_equals_full_build(spark, ledger, fact_rows, tmp_path):
    lines = read_log_lines(spark, ledger)
    flat, daily = jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger)
    root = str(tmp_path / "store")
    # The first days alone: t02's completion lands on 5 January, so it is not a trade yet.
    early = lines.where(F.col("source_file") < "logs/2024/01/05")
    store = incremental_fact_by_landing_day(spark, early, flat, daily, root, batch_days=1)
    assert "t02" not in {r.trace_id for r in store.trade_fact().collect()}
    # Every file, the early ones delivered again: the late line completes t02.
    again = lines.unionByName(early)
    store = incremental_fact_by_landing_day(spark, again, flat, daily, root, batch_days=1)
    assert bag(store.trade_fact().collect()) == fact_rows
    assert bag(store.clean_logs().collect()) == bag(jobs.clean_trade_logs(spark, ledger).collect())


def test_incremental_takes_late_and_undated_files(spark, tmp_path):
    # Made-up files: heartbeats alone, a trade split over three days, and a path without a landing day.
    rows = [
        ("logs/2024/01/02/a.log", 1, "2024-01-02 08:00:00 | HEARTBEAT | - | ok"),
        ("logs/2024/01/04/a.log", 1, "2024-01-03 09:05:00 | STATUS | t01 | COMPLETED"),
        ("other/b.log", 1, "2024-01-03 10:00:00 | ORDER | t02 | sell WINE-AAA-001 3"),
        ("other/b.log", 2, "2024-01-03 10:05:00 | STATUS | t02 | COMPLETED"),
    ]
    late = [("logs/2024/01/02/b.log", 1, "2024-01-03 09:00:00 | ORDER | t01 | buy WINE-AAA-001 5")]
    folder = write_tables(spark, str(tmp_path / "in"), rows + late, golden.SKU_LINES, golden.QUOTES, golden.STOCK)
    lines, root = read_log_lines(spark, folder), str(tmp_path / "store")
    flat, daily = jobs.flatten_sku_catalog(spark, folder), jobs.build_daily_prices(spark, folder)
    store = incremental_fact_by_landing_day(spark, lines.where("source_file <> 'logs/2024/01/02/b.log'"), flat, daily, root)
    assert {r.trace_id for r in store.trade_fact().collect()} == {"t02"}
    # A file of a day that was applied before still counts.
    store = incremental_fact_by_landing_day(spark, lines, flat, daily, root)
    want = bag(jobs.build_trade_fact(spark, folder).collect())
    assert bag(store.trade_fact().collect()) == want and sum(want.values()) == 2


def test_batch_from_delivered_files(spark, ledger, fact_rows, tmp_path):
    """Log text files and JSON Lines files read back to the same rows and the same fact table."""
    logs, skus = tmp_path / "logs_in", tmp_path / "skus_in"
    by_file = {}
    for source_file, line_no, line in golden.log_rows():
        by_file.setdefault(source_file, []).append((line_no, line))
    for source_file, rows in by_file.items():
        target = logs / source_file
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(line + "\n" for _, line in sorted(rows)))
    skus.mkdir()
    (skus / "catalog.jsonl").write_text("\n".join(golden.SKU_LINES) + "\n")
    from cellarbook.sources.text import read_catalog_folder, read_log_folder
    from cellarbook.plans.batch import run_batch_from_files

    renumbered = []
    for source_file, rows in by_file.items():
        renumbered += [(source_file, i, line) for i, (_, line) in enumerate(sorted(rows), start=1)]
    assert bag(read_log_folder(spark, str(logs)).collect()) == bag(renumbered)
    assert bag(read_catalog_folder(spark, str(skus)).collect()) == bag((l,) for l in golden.SKU_LINES)
    fact = run_batch_from_files(spark, str(logs), str(skus), f"{ledger}/price_quotes.parquet", str(tmp_path / "out"))
    assert bag(fact.collect()) == fact_rows


def test_ingest_and_quarantine_tables(spark, ledger, tmp_path):
    from cellarbook.plans.ingest import ingest_to_parquet, quarantine_inputs

    out = str(tmp_path / "ingest")
    ingest_to_parquet(spark, ledger, out)
    quarantine_inputs(spark, ledger, out)
    assert bag(spark.read.parquet(f"{out}/typed_logs").collect()) == bag(jobs.ingest_trade_logs(spark, ledger).collect())
    assert spark.read.parquet(f"{out}/catalog").count() == len(golden.SKU_LINES)
    assert spark.read.parquet(f"{out}/price_quotes").columns == ["timestamp", "quote_id", "price_usd"]
    quarantined = spark.read.parquet(f"{out}/log_quarantine")
    usable = spark.read.parquet(f"{out}/usable_log_lines")
    assert quarantined.count() + usable.count() == len(golden.log_rows())
    assert {r.reason for r in quarantined.collect()} == {"no_trace", "long_trace", "bad_order"}
    assert {r.reason for r in spark.read.parquet(f"{out}/quote_quarantine").collect()} == {"bad_id"}


def test_reports_follow_the_stored_table(spark, ledger, tmp_path):
    from cellarbook.plans.refresh import current_report, refresh_reports

    fact, store, out = jobs.build_trade_fact(spark, ledger), str(tmp_path / "fact"), str(tmp_path / "reports")
    fact.write.parquet(store)
    first = {r.report: (r.row_count, r.control_total) for r in refresh_reports(spark, store, out).collect()}
    assert first == {r.report: (r.row_count, r.control_total) for r in refresh_reports(spark, store, out).collect()}
    assert first["net_inventory"] == (fact.select("code").distinct().count(), jobs.net_inventory(spark, ledger).agg(F.sum("total")).first()[0])
    old = current_report(spark, out, "net_inventory")
    # The stored table loses all trades of one product; no report keeps them, and an open old one stays readable.
    gone = fact.select("code").first().code
    fact.where(F.col("code") != gone).write.mode("overwrite").parquet(store)
    second = {r.report: r.row_count for r in refresh_reports(spark, store, out).collect()}
    assert second["net_inventory"] == first["net_inventory"][0] - 1
    codes = {r.code for r in spark.read.option("header", "true").csv(current_report(spark, out, "net_inventory")).collect()}
    assert gone not in codes and len(codes) == second["net_inventory"]
    assert spark.read.option("header", "true").csv(old).count() == first["net_inventory"][0]
