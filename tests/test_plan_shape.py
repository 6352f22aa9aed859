"""The physical plans have the shape the scale of the data needs."""

from __future__ import annotations

import datetime as dt

from cellarbook import jobs
from cellarbook.operators import facts, reports, restatements, traces
from cellarbook.plans.batch import backfill_dates


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_pairwise_joins_or_python(spark, sf0001):
    text = plan(jobs.build_trade_fact(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_no_static_broadcast_of_estimated_sides(spark, sf0001):
    text = plan(jobs.build_trade_fact(spark, sf0001))
    assert "Join" in text and "BroadcastHashJoin" not in text
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"


def test_log_scan_reads_only_the_line(spark, sf0001):
    text = plan(traces.trace_messages(jobs.ingest_trade_logs(spark, sf0001)))
    assert text.count("FileScan") == 1 and "ReadSchema: struct<line:string>" in text


def test_log_lines_are_split_once(spark, sf0001):
    for df in (traces.trace_messages(jobs.ingest_trade_logs(spark, sf0001)), jobs.quarantine_log_lines(spark, sf0001)):
        assert plan(df).count("split(line") == 1


def test_backfill_reads_its_rows_from_one_build(spark, sf0001, tmp_path):
    path = str(tmp_path / "fact")
    fact = jobs.build_trade_fact(spark, sf0001)
    fact.repartition("date").write.partitionBy("date").parquet(path)
    rows = backfill_dates(spark, fact, path, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert "Join" not in plan(rows) and rows.count() > 0


def test_fact_reads_stored_messages_not_the_log(spark, sf0001):
    text = plan(jobs.build_trade_fact(spark, sf0001))
    assert "log_lines" not in text and "trace_messages" in text


def test_trades_move_each_trace_once(spark, sf0001):
    log = jobs.ingest_trade_logs(spark, sf0001)
    text = plan(facts.trades_of_messages(log))
    assert "Join" not in text and text.count("Exchange hashpartitioning") == 1


def test_cleaning_joins_messages_with_their_trace_once(spark, sf0001):
    assert plan(jobs.clean_trade_logs(spark, sf0001)).count("SortMergeJoin") == 1


def test_restatements_read_the_log_once_and_price_both_versions_together(spark, sf0001):
    text = plan(restatements.first_and_final_trades(restatements.landed_by_month(jobs.ingest_trade_logs(spark, sf0001))))
    assert text.count("FileScan") == 1 and "Join" not in text
    assert plan(jobs.month_close_restatements(spark, sf0001)).count("SortMergeJoin") == 2


def test_pricing_as_of_spreads_no_quote_over_days(spark, sf0001):
    text = plan(jobs.value_trades_as_of(spark, sf0001))
    assert "Generate" not in text and "NestedLoop" not in text


def test_catalog_scan_reads_only_the_line(spark, sf0001):
    assert "ReadSchema: struct<line:string>" in plan(jobs.flatten_sku_catalog(spark, sf0001))


def test_stored_fact_date_filter_reaches_the_scan(spark, sf0001, tmp_path):
    path = str(tmp_path / "fact")
    jobs.build_trade_fact(spark, sf0001).write.parquet(path)
    text = plan(reports.top_brands(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01), LessThanOrEqual(date,2024-05-26)]" in text
    assert "TakeOrderedAndProject" in text


def test_leader_rank_is_a_group_limit(spark, sf0001, tmp_path):
    path = str(tmp_path / "fact")
    jobs.build_trade_fact(spark, sf0001).write.parquet(path)
    df = reports.volume_leaders_quarterly(spark.read.parquet(path))
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_prefix_sum_is_distributed_and_complete(spark, sf0001, tmp_path):
    path = str(tmp_path / "fact")
    jobs.build_trade_fact(spark, sf0001).write.parquet(path)
    shares = reports.product_volume_share(spark.read.parquet(path))
    assert "CartesianProduct" not in plan(shares)
    ordered = sorted(shares.collect(), key=lambda r: (-r.volume, r.code))
    cumulative = [r.cumulative_share for r in ordered]
    assert cumulative == sorted(cumulative) and abs(cumulative[-1] - 1.0) < 1e-9
    assert abs(sum(r.share for r in ordered) - 1.0) < 1e-9
