"""Streams over landed files: results after the whole stream equal the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.functions.parsing import landing_day
from cellarbook.operators.prices import latest_quotes
from cellarbook.plans.incremental import TraceStore
from cellarbook.sources.tables import read_log_lines, read_price_quotes
from cellarbook.streaming.orders import SLICES, order_units_with_lateness
from cellarbook.streaming.overdue import GROUPS, OVERDUE_ORDERS_SQL, overdue_orders, start_overdue_orders
from cellarbook.streaming.prices import read_latest_prices, start_latest_price
from cellarbook.streaming.quarantine import start_log_quarantine
from cellarbook.streaming.sources import log_line_stream, quote_stream
from cellarbook.streaming.upserts import BrandCashFlow, start_brand_cash_flow, start_trace_upserts
from tests import golden
from tests.conftest import bag, duck, write_tables


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("stream"))
    return write_tables(spark, folder, golden.log_rows(), golden.SKU_LINES, golden.QUOTES, golden.STOCK)


def land_by_day(spark, base: str, dest: str, extra=None) -> None:
    """Write the log lines as one file per landing day, oldest first, plus ``extra`` rows last."""
    lines = read_log_lines(spark, base)
    days = sorted(r.d for r in lines.select(landing_day(F.col("source_file")).alias("d")).distinct().collect())
    for day in days:
        lines.where(landing_day(F.col("source_file")) == day).coalesce(1).write.mode("append").parquet(dest)
    if extra:
        spark.createDataFrame(extra, "source_file string, line_no bigint, line string").write.mode("append").parquet(dest)


def test_trace_upserts_and_restart(spark, ledger, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "store")
    store = TraceStore(spark, root, jobs.flatten_sku_catalog(spark, ledger), jobs.build_daily_prices(spark, ledger))
    flow = BrandCashFlow(store)
    land_by_day(spark, ledger, landed)
    start_brand_cash_flow(log_line_stream(spark, landed), flow, str(tmp_path / "ckpt")).awaitTermination()
    # A restart from the checkpoint with a re-delivered file changes nothing.
    read_log_lines(spark, ledger).limit(3).write.mode("append").parquet(landed)
    start_brand_cash_flow(log_line_stream(spark, landed), flow, str(tmp_path / "ckpt")).awaitTermination()
    assert bag(store.trade_fact().collect()) == bag(jobs.build_trade_fact(spark, ledger).collect())
    assert bag(store.clean_logs().collect()) == bag(jobs.clean_trade_logs(spark, ledger).collect())
    assert bag(flow.totals().collect()) == bag(jobs.brand_cash_flow(spark, ledger).collect())


def test_plain_upsert_stream(spark, ledger, tmp_path):
    landed = str(tmp_path / "landed")
    land_by_day(spark, ledger, landed)
    store = TraceStore(spark, str(tmp_path / "store"), jobs.flatten_sku_catalog(spark, ledger),
                       jobs.build_daily_prices(spark, ledger))
    start_trace_upserts(log_line_stream(spark, landed, 2), store, str(tmp_path / "ckpt")).awaitTermination()
    assert bag(store.trade_fact().collect()) == bag(jobs.build_trade_fact(spark, ledger).collect())


def test_order_units_with_lateness(spark, ledger, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    # Made up for the test: a line landing eleven days late, and a far-future line that ends the stream.
    extra = [
        ("logs/2024/01/14/collector-00-n1.log", 1, "2024-01-03 08:00:00 | ORDER | t99 | buy WINE-AAA-001 50"),
        ("logs/2999/12/31/end.log", 1, "2999-12-31 00:00:00 | ORDER | end | buy END-END-000 1"),
    ]
    land_by_day(spark, ledger, landed, extra)
    query = (
        order_units_with_lateness(log_line_stream(spark, landed))
        .writeStream.outputMode("append").option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).format("parquet").option("path", out).start()
    )
    query.awaitTermination()
    got = {(r.code, str(r.day)): (r.orders, r.units) for r in spark.read.parquet(out).collect()}
    lines = read_log_lines(spark, ledger)
    batch = order_units_with_lateness(lines)
    assert got == {(r.code, str(r.day)): (r.orders, r.units) for r in batch.collect()}
    # t02, t06, t07 (units unreadable) and the line without a trace id; the late t99 is dropped.
    assert got[("WINE-AAA-001", "2024-01-03")] == (4, 12)


def test_future_dated_order_closes_no_other_day(spark, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    # Made-up lines: the first is dated months after its file landed; one file is delivered twice.
    files = [
        ("logs/2024/01/02/a.log", 1, "2025-06-01 08:00:00 | ORDER | t1 | buy WINE-AAA-001 1"),
        ("logs/2024/01/03/a.log", 1, "2024-01-03 08:00:00 | ORDER | t2 | buy WINE-AAA-001 2"),
        ("logs/2024/01/05/a.log", 1, "2024-01-03 09:00:00 | ORDER | t3 | buy WINE-AAA-001 many"),
        ("logs/2024/01/05/a.log", 1, "2024-01-03 09:00:00 | ORDER | t3 | buy WINE-AAA-001 many"),
        ("logs/2024/01/06/a.log", 1, "2024-01-03 10:00:00 | ORDER | t4 | buy WINE-AAA-001 4"),
        ("logs/2024/01/06/b.log", 1, "2024-01-04 10:00:00 | ORDER | t5 | sell WINE-AAA-001 many"),
        ("logs/2999/12/31/end.log", 1, "2999-12-31 00:00:00 | ORDER | end | buy END-END-000 1"),
    ]
    for row in files:
        rows = spark.createDataFrame([row], "source_file string, line_no bigint, line string")
        rows.coalesce(1).write.mode("append").parquet(landed)
    query = (
        order_units_with_lateness(log_line_stream(spark, landed))
        .writeStream.outputMode("append").option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).format("parquet").option("path", out).start()
    )
    query.awaitTermination()
    got = sorted((str(r.day), r.orders, r.units) for r in spark.read.parquet(out).collect())
    assert got == [("2024-01-03", 2, 2), ("2024-01-04", 1, None), ("2025-06-01", 1, 1)]


def test_latest_price_ignores_arrival_order(spark, ledger, tmp_path):
    quotes = read_price_quotes(spark, ledger)
    landed = str(tmp_path / "quotes")
    for part in (quotes.where("quote_id LIKE '%-2'"), quotes.where("NOT quote_id LIKE '%-2'")):
        part.coalesce(1).write.mode("append").parquet(landed)
    start_latest_price(quote_stream(spark, landed), str(tmp_path / "latest"), str(tmp_path / "ckpt")).awaitTermination()
    want = latest_quotes(jobs.kept_quotes(spark, ledger))
    assert bag(read_latest_prices(spark, str(tmp_path / "latest")).collect()) == bag(want.collect())


def test_quarantine_stream(spark, ledger, tmp_path):
    landed = str(tmp_path / "landed")
    land_by_day(spark, ledger, landed)
    read_log_lines(spark, ledger).limit(5).write.mode("append").parquet(landed)
    q, u = str(tmp_path / "q"), str(tmp_path / "u")
    start_log_quarantine(log_line_stream(spark, landed), q, u, str(tmp_path / "ckpt")).awaitTermination()
    assert bag(spark.read.parquet(q).drop("batch").collect()) == bag(jobs.quarantine_log_lines(spark, ledger).collect())
    assert spark.read.parquet(q).count() + spark.read.parquet(u).count() == read_log_lines(spark, ledger).count()


def test_quarantine_takes_late_files_and_repeats_once(spark, tmp_path):
    landed, q, u = (str(tmp_path / name) for name in ("landed", "quarantine", "usable"))
    good, bad = "2024-01-05 10:00:00 | STATUS | 00000000000000aa | COMPLETED", "cut off"
    # Made-up files: a new one, one dated two months earlier, one without a day in its path, and repeats.
    files = ["logs/2024/03/02/a.log", "logs/2024/01/05/b.log", "other/c.log", "logs/2024/03/02/a.log"]
    for name in files:
        rows = [(name, 1, good), (name, 2, bad), (name, 2, bad)]
        spark.createDataFrame(rows, "source_file string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(landed)
        start_log_quarantine(log_line_stream(spark, landed), q, u, str(tmp_path / "ckpt")).awaitTermination()
    for path, line_no in ((q, 2), (u, 1)):
        found = sorted((r.source_file, r.line_no) for r in spark.read.parquet(path).collect())
        assert found == sorted((name, line_no) for name in set(files))


def test_overdue_orders_and_restart(spark, tmp_path):
    # Made-up lines, one file a day: t1 never ends, t2 ends in time, t3 too late, t4 before its order, t5 is ordered
    # again later, t6 is not due yet, and one file has no landing day.
    days = {
        1: ["ORDER | t1 | buy A 1", "ORDER | t2 | buy A 1", "ORDER | t3 | buy A 1", "STATUS | t4 | FAILED", "ORDER |  | buy A 1"],
        2: ["ORDER | t4 | buy A 1", "ORDER | t5 | buy A 1"], 4: ["STATUS | t2 | COMPLETED", "STATUS | t5 | CANCELLED", "STATUS | t1 | PENDING"],
        6: ["STATUS | t3 | COMPLETED", "ORDER | t5 | buy A 1", "ORDER | t1 | buy A 1", "ORDER | t6 | buy A 1"], 9: ["HEARTBEAT | - | ok"],
    }
    schema, landed, every = "source_file string, line_no bigint, line string", str(tmp_path / "landed"), []
    alerts, undated = str(tmp_path / "alerts"), str(tmp_path / "undated")

    def run(rows):
        every.extend(rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
        for query in start_overdue_orders(log_line_stream(spark, landed), alerts, undated, str(tmp_path / "checkpoint")):
            query.awaitTermination()
        return sorted(r.trace_id for r in spark.read.schema("trace_id string, order_day date, due_day date").parquet(alerts).collect())

    found = [run([(f"logs/2024/01/0{day}/a.log", i, f"2024-01-01 00:00:00 | {text}") for i, text in enumerate(lines, 1)]) for day, lines in days.items()]
    assert found == [[], [], [], ["t1", "t3"], ["t1", "t3"]]
    assert run([("logs/2024/01/01/a.log", 1, "2024-01-01 00:00:00 | ORDER | t1 | buy A 1"), ("other/b.log", 1, "x | ORDER | t9 | buy A 1")]) == ["t1", "t3"]
    assert run([("logs/2024/01/10/a.log", 1, "2024-01-01 00:00:00 | HEARTBEAT | - | ok")]) == ["t1", "t3", "t6"]
    assert [r.source_file for r in spark.read.parquet(undated).collect()] == ["other/b.log"]
    batch = overdue_orders(spark.createDataFrame(every, schema))
    assert bag(batch.collect()) == bag(spark.read.parquet(alerts).collect())


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_overdue_orders_of_a_table_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert bag(overdue_orders(read_log_lines(spark, base)).collect()) == bag(duck(base).sql(OVERDUE_ORDERS_SQL).fetchall())


def _kept_groups(query) -> int:
    """The most groups that the stream's Python step kept state for, at any time."""
    found = [op["numRowsTotal"] for progress in query.recentProgress for op in progress["stateOperators"] if "dedup" not in op["operatorName"]]
    return max(found)


def test_products_of_a_day_share_their_state(spark, tmp_path):
    # Made-up lines: 300 products ordered twice on one day, and a file that closes the day.
    lines = [("logs/2024/01/03/a.log", i, f"2024-01-03 08:00:00 | ORDER | t{i} | buy WINE-AAA-{i % 300:03d} 2") for i in range(600)]
    lines += [("logs/2024/02/03/a.log", 1, "2024-02-03 08:00:00 | ORDER | end | buy WINE-AAA-001 1")]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").coalesce(1).write.parquet(str(tmp_path / "landed"))
    query = (
        order_units_with_lateness(log_line_stream(spark, str(tmp_path / "landed")))
        .writeStream.outputMode("append").option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).format("parquet").option("path", str(tmp_path / "out")).start()
    )
    query.awaitTermination()
    assert bag(spark.read.parquet(str(tmp_path / "out")).select("code", "orders", "units").collect()) == bag(
        (f"WINE-AAA-{i:03d}", 2, 4) for i in range(300))
    assert _kept_groups(query) <= 2 * SLICES


def test_traces_share_their_state(spark, tmp_path):
    # Made-up lines: 600 orders, every second one completed in time, and a file that lands after the due day.
    lines = [("logs/2024/01/03/a.log", i, f"x | ORDER | t{i} | buy A 1") for i in range(600)]
    lines += [("logs/2024/01/04/a.log", i, f"x | STATUS | t{i} | COMPLETED") for i in range(0, 600, 2)]
    lines += [("logs/2024/02/03/a.log", 1, "x | HEARTBEAT | - | ok")]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").coalesce(1).write.parquet(str(tmp_path / "landed"))
    stream, alerts = log_line_stream(spark, str(tmp_path / "landed")), str(tmp_path / "alerts")
    queries = start_overdue_orders(stream, alerts, str(tmp_path / "undated"), str(tmp_path / "checkpoint"))
    for query in queries:
        query.awaitTermination()
    assert {r.trace_id for r in spark.read.parquet(alerts).collect()} == {f"t{i}" for i in range(1, 600, 2)}
    assert _kept_groups(queries[0]) <= GROUPS
