"""The whole chain on a small hand-built ledger with known answers."""

from __future__ import annotations

import pytest

from cellarbook import jobs
from tests import golden
from tests.conftest import value, write_tables


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, golden.log_rows(), golden.SKU_LINES, golden.QUOTES, golden.STOCK)


def test_table_sizes(spark, ledger):
    assert jobs.clean_trade_logs(spark, ledger).count() == 22
    assert jobs.flatten_sku_catalog(spark, ledger).count() == 4
    assert jobs.build_daily_prices(spark, ledger).count() == 255


def test_fact_rows(spark, ledger):
    fact = jobs.build_trade_fact(spark, ledger)
    got = {
        tuple(value(x) for x in (r.trace_id, r.code, r.transaction_type, r.units, r.price_usd, r.date))
        for r in fact.collect()
    }
    assert got == golden.EXPECTED_FACT
    assert fact.count() == len(golden.EXPECTED_FACT)


def test_brand_totals_and_top_two(spark, ledger):
    totals = {r.brand_name: r.total_profit for r in jobs.top_brands_by_iso_window(spark, ledger, k=10).collect()}
    assert totals == {"Beta": 150.0, "Gamma": 40.0, "Alpha": -560.0}
    top = [r.brand_name for r in jobs.top_brands_first_21_weeks(spark, ledger).collect()]
    assert top == ["Beta", "Gamma"]


def test_volume_leaders(spark, ledger):
    yearly = {(r.code, r.volume) for r in jobs.volume_leaders_yearly(spark, ledger).collect()}
    assert yearly == {("WINE-AAA-001", 14), ("BRBN-CCC-003", 14), ("WHKY-BBB-002", 3)}
    by_region = {r.code for r in jobs.volume_leaders_by_region(spark, ledger).collect()}
    assert by_region == {"WINE-AAA-001", "BRBN-CCC-003"}
    quarterly = {(r.code, r.quarter, r.volume) for r in jobs.volume_leaders_quarterly(spark, ledger).collect()}
    assert quarterly == {
        ("WINE-AAA-001", 1, 14), ("WHKY-BBB-002", 1, 3), ("BRBN-CCC-003", 2, 7), ("BRBN-CCC-003", 4, 7)
    }


def test_closing_stock(spark, ledger):
    closing = {r.code: (r.closing_units, r.is_ok) for r in jobs.reconcile_stock(spark, ledger).collect()}
    assert closing == {
        "WINE-AAA-001": (6, True), "WHKY-BBB-002": (0, True),
        "WINE-DDD-004": (5, True), "BRBN-CCC-003": (-4, False),
    }
    assert [r.code for r in jobs.stock_shortfalls(spark, ledger).collect()] == ["BRBN-CCC-003"]


def test_unpriced_reasons(spark, ledger):
    reasons = {(r.trace_id, r.reason) for r in jobs.unpriced_trades(spark, ledger).collect()}
    assert reasons == {("t08", "after_last")}


def test_unknown_products(spark, ledger):
    unknown = {(r.code, r.candidates) for r in jobs.unknown_product_trades(spark, ledger).collect()}
    assert unknown == {("RUMS-ZZZ-999", 1)}


def test_running_inventory_ends_at_closing_stock(spark, ledger):
    running = jobs.running_inventory_daily(spark, ledger)
    last = {r.code: r.on_hand for r in running.orderBy("date").collect()}
    closing = {r.code: r.closing_units for r in jobs.reconcile_stock(spark, ledger).collect()}
    for code, on_hand in last.items():
        assert on_hand == closing[code]
