"""Job entry points: each takes a session and the folder holding the raw input tables.

``base`` must contain ``log_lines``, ``sku_lines``, ``price_quotes`` and ``opening_stock`` as
``<name>.parquet``. Every job prepares the session (UTC, broadcasts chosen from measured sizes)
and returns a lazy DataFrame; jobs that publish tables write under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators import approx, catalog, completeness, drivers, facts, fifo, forecast, inventory, market, price_model, prices
from cellarbook.operators import quality, reports, restatements, risk, shortfalls, traces
from cellarbook.operators.catalog import flatten_catalog
from cellarbook.operators.facts import trade_fact, unpriced_trades as _unpriced_trades
from cellarbook.operators.resolution import catalog_entity_resolution as _entity_resolution
from cellarbook.session import prepare_session, stored
from cellarbook.sources.catalog import ingest_sku_catalog as _ingest_catalog
from cellarbook.sources.logs import dedup_redelivered, ingest_trade_logs as _ingest_logs
from cellarbook.sources.quotes import ingest_price_quotes as _ingest_quotes
from cellarbook.sources.tables import read_log_lines, read_opening_stock, read_price_quotes, read_sku_lines


# ---- raw inputs -------------------------------------------------------------------------------

def ingest_trade_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed log rows, one per raw line."""
    return _ingest_logs(prepare_session(spark), base)


def ingest_sku_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Parsed nested catalog rows, one per raw line."""
    return _ingest_catalog(prepare_session(spark), base)


def ingest_price_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes with nanosecond times as bigint, without the exporter's index column."""
    return _ingest_quotes(prepare_session(spark), base)


# ---- cleaned tables ---------------------------------------------------------------------------

def clean_trade_logs(spark: SparkSession, base: str) -> DataFrame:
    """Messages of ordered traces paired with their orders, times repaired, repeats dropped.

    The log is read once: its distinct messages are stored in the shared folder, and each step of the
    cleaning reads only its columns of them.
    """
    messages = stored(traces.trace_messages(ingest_trade_logs(spark, base)), "trace_messages")
    return traces.clean_logs_from_messages(messages)


def flatten_sku_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per catalog line with ten named attributes."""
    return flatten_catalog(ingest_sku_catalog(spark, base))


def build_daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """One price per product and covered day, each quote holding until the next quote's day."""
    return prices.daily_prices(ingest_price_quotes(spark, base))


def build_trade_fact(spark: SparkSession, base: str) -> DataFrame:
    """One row per completed, priced order with catalog attributes and the day's price.

    The log is read once, for its completed trades, which are stored in the shared folder.
    """
    trades = stored(facts.trades_of_messages(ingest_trade_logs(spark, base)), "trades_of_trace_messages")
    return facts.price_trades(trades, flatten_sku_catalog(spark, base), build_daily_prices(spark, base))


def parsed_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per ORDER line with side, code and units parsed."""
    return traces.parsed_orders(ingest_trade_logs(spark, base))


# ---- price variants ---------------------------------------------------------------------------

def kept_quotes(spark: SparkSession, base: str) -> DataFrame:
    return prices.kept_quotes(ingest_price_quotes(spark, base))


def quote_validity_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each kept quote as an interval of days instead of one row per day."""
    return prices.quote_intervals(kept_quotes(spark, base))


def latest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each product's most recent kept quote."""
    return prices.latest_quotes(kept_quotes(spark, base))


def daily_prices_through(spark: SparkSession, base: str, through: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Daily prices with each product's last quote carried forward to ``through``."""
    return prices.daily_prices(ingest_price_quotes(spark, base), through=through)


def daily_prices_restore_gap(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices as a restore step that matches last quotes on the date alone computes them."""
    return prices.daily_prices_with_restore_gap(ingest_price_quotes(spark, base))


# ---- reports ----------------------------------------------------------------------------------

def volume_leaders_quarterly(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_leaders_quarterly(build_trade_fact(spark, base))


def volume_leaders_yearly(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_leaders_yearly(build_trade_fact(spark, base))


def volume_leaders_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_leaders_by_region(build_trade_fact(spark, base))


def top_brands_first_21_weeks(spark: SparkSession, base: str) -> DataFrame:
    """The two brands with the highest net cash flow in ISO weeks 1 to 21 of 2024."""
    return reports.top_brands(build_trade_fact(spark, base), 2024, 21, 2)


def top_brands_by_iso_window(
    spark: SparkSession, base: str, iso_year: int = 2024, weeks: int = 21, k: int = 2
) -> DataFrame:
    return reports.top_brands(build_trade_fact(spark, base), iso_year, weeks, k)


def brand_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    return reports.brand_cash_flow(build_trade_fact(spark, base))


def brand_cash_flow_weekly(spark: SparkSession, base: str) -> DataFrame:
    return reports.brand_cash_flow_weekly(build_trade_fact(spark, base))


def cumulative_brand_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    return reports.cumulative_brand_cash_flow(build_trade_fact(spark, base))


def volume_by_country_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_by_country_month(build_trade_fact(spark, base))


def volume_by_category_quarter(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_by_category_quarter(build_trade_fact(spark, base))


def daily_trade_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_trade_volume(build_trade_fact(spark, base))


def trade_value_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.trade_value_by_region_year(build_trade_fact(spark, base))


def vwap_by_product_quarter(spark: SparkSession, base: str) -> DataFrame:
    return reports.vwap_by_product_quarter(build_trade_fact(spark, base))


def brand_market_share_quarterly(spark: SparkSession, base: str) -> DataFrame:
    return reports.brand_market_share_quarterly(build_trade_fact(spark, base))


def top_products_per_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products_per_region(build_trade_fact(spark, base))


def product_volume_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_volume_share(build_trade_fact(spark, base))


# ---- inventory --------------------------------------------------------------------------------

def net_inventory(spark: SparkSession, base: str) -> DataFrame:
    return inventory.net_inventory(build_trade_fact(spark, base))


def reconcile_stock(spark: SparkSession, base: str) -> DataFrame:
    return inventory.reconcile_stock(read_opening_stock(spark, base), net_inventory(spark, base))


def stock_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stock_shortfalls(read_opening_stock(spark, base), net_inventory(spark, base))


def running_inventory_daily(spark: SparkSession, base: str) -> DataFrame:
    return inventory.running_inventory_daily(build_trade_fact(spark, base), read_opening_stock(spark, base))


def stock_value_daily(spark: SparkSession, base: str) -> DataFrame:
    """Units on hand per product and trading day, valued at the day's market price."""
    return inventory.stock_value_daily(running_inventory_daily(spark, base), build_daily_prices(spark, base))


def first_shortfall_day(spark: SparkSession, base: str) -> DataFrame:
    return inventory.first_shortfall_day(running_inventory_daily(spark, base))


def closing_stock_value(spark: SparkSession, base: str) -> DataFrame:
    return inventory.closing_stock_value(reconcile_stock(spark, base), build_daily_prices(spark, base))


# ---- trade diagnostics ------------------------------------------------------------------------

def multi_order_traces(spark: SparkSession, base: str) -> DataFrame:
    return traces.multi_order_traces(parsed_orders(spark, base))


def order_outcomes_daily(spark: SparkSession, base: str) -> DataFrame:
    return traces.order_outcomes_daily(clean_trade_logs(spark, base))


def order_completion_latency(spark: SparkSession, base: str) -> DataFrame:
    return traces.order_completion_latency(ingest_trade_logs(spark, base))


def trace_time_repair_audit(spark: SparkSession, base: str) -> DataFrame:
    return traces.trace_time_repair_audit(ingest_trade_logs(spark, base))


def unpriced_trades(spark: SparkSession, base: str) -> DataFrame:
    return _unpriced_trades(
        clean_trade_logs(spark, base),
        flatten_sku_catalog(spark, base),
        kept_quotes(spark, base),
        build_daily_prices(spark, base),
    )


def unknown_product_trades(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_product_trades(clean_trade_logs(spark, base), flatten_sku_catalog(spark, base))


def orphan_status_traces(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_status_traces(ingest_trade_logs(spark, base))


def malformed_units_report(spark: SparkSession, base: str) -> DataFrame:
    typed = ingest_trade_logs(spark, base)
    orders = traces.with_order_fields(typed.where(typed.message_type == "ORDER"))
    return quality.malformed_units_report(orders)


# ---- ingestion monitoring and quarantines -----------------------------------------------------

def dedup_redelivered_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per (source_file, line_no): re-delivered files count once."""
    return dedup_redelivered(read_log_lines(prepare_session(spark), base))


def log_file_stats(spark: SparkSession, base: str) -> DataFrame:
    return quality.log_file_stats(read_log_lines(prepare_session(spark), base))


def late_arriving_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arriving_lines(read_log_lines(prepare_session(spark), base))


def quarantine_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_log_lines(read_log_lines(prepare_session(spark), base))


def quarantine_catalog_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_catalog_lines(read_sku_lines(prepare_session(spark), base))


def quarantine_price_quotes(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_price_quotes(read_price_quotes(prepare_session(spark), base))


def duplicate_catalog_codes(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_catalog_codes(flatten_sku_catalog(spark, base))


def brand_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.brand_name_variants(flatten_sku_catalog(spark, base))


def brand_cash_flow_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Brand cash flow with brand-name variants merged under their normalised name."""
    return quality.brand_cash_flow_normalized(build_trade_fact(spark, base), flatten_sku_catalog(spark, base))


def stock_without_catalog(spark: SparkSession, base: str) -> DataFrame:
    return quality.stock_without_catalog(read_opening_stock(spark, base), flatten_sku_catalog(spark, base))


def catalog_entity_resolution(spark: SparkSession, base: str) -> DataFrame:
    return _entity_resolution(spark, flatten_sku_catalog(spark, base))


# ---- market prices ----------------------------------------------------------------------------

def monthly_price_stats(spark: SparkSession, base: str) -> DataFrame:
    return market.monthly_price_stats(build_daily_prices(spark, base))


def daily_price_returns(spark: SparkSession, base: str) -> DataFrame:
    return market.daily_price_returns(build_daily_prices(spark, base))


def monthly_price_volatility(spark: SparkSession, base: str) -> DataFrame:
    return market.monthly_price_volatility(daily_price_returns(spark, base))


def stale_prices(
    spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 12, 31), max_age_days: int = 30
) -> DataFrame:
    return market.stale_prices(kept_quotes(spark, base), as_of, max_age_days)


def quote_coverage(spark: SparkSession, base: str) -> DataFrame:
    return market.quote_coverage(kept_quotes(spark, base))


def price_corrections(spark: SparkSession, base: str) -> DataFrame:
    return market.price_corrections(prices.usable_quotes(ingest_price_quotes(spark, base)))


def price_jump_alerts(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return market.price_jump_alerts(kept_quotes(spark, base), threshold)


# ---- approximate dashboards -------------------------------------------------------------------

def approx_distinct_traces_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_traces_daily(ingest_trade_logs(spark, base))


def approx_units_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_units_quantiles(parsed_orders(spark, base))


def approx_heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(parsed_orders(spark, base))


def approx_latency_percentiles_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_latency_percentiles_daily(order_completion_latency(spark, base))


# ---- trading analytics ------------------------------------------------------------------------

def rolling_volume_28_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.rolling_volume_28_days(daily_trade_volume(spark, base))


def fifo_realized_profit(spark: SparkSession, base: str) -> DataFrame:
    return fifo.fifo_realized_profit(build_trade_fact(spark, base))


def forecast_weekly_volume(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_weekly_volume(build_trade_fact(spark, base))


def fifo_realized_profit_daily(spark: SparkSession, base: str) -> DataFrame:
    """Realised first-in, first-out profit per product and day with sales."""
    return fifo.fifo_realized_profit_daily(build_trade_fact(spark, base))


def stock_lot_ageing(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lots that no sale has consumed, with their age and unrealised profit."""
    priced = build_daily_prices(spark, base).where("price_usd is not null")
    latest = priced.groupBy("code").agg(F.max_by("price_usd", "date").alias("last_price"))
    return fifo.stock_lot_ageing(build_trade_fact(spark, base), latest)


def unify_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One catalog record per product code, merged from all its listings."""
    return catalog.unify_catalog(flatten_sku_catalog(spark, base))


def stock_value_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Value that the stock on hand could lose within four weeks, per product category and overall."""
    categories = unify_catalog(spark, base).select("code", "product_category_name")
    positions = stored(closing_stock_value(spark, base).join(categories, "code", "left"), "stock-positions")
    return risk.stock_value_at_risk(positions, build_daily_prices(spark, base))


def category_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Daily price index per product category."""
    return market.category_price_index(daily_price_returns(spark, base), flatten_sku_catalog(spark, base))


def value_trades_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every completed trade of a listed product at the last known price on or before its day."""
    trades = facts.listed_trades(clean_trade_logs(spark, base), flatten_sku_catalog(spark, base))
    return facts.value_trades_as_of(stored(trades, "listed_trades"), kept_quotes(spark, base))


def estimate_missing_prices(spark: SparkSession, base: str) -> DataFrame:
    """A likely market price for every product day on which trades lack one."""
    return price_model.estimate_missing_prices(
        unpriced_trades(spark, base), build_daily_prices(spark, base), unify_catalog(spark, base)
    )


def explain_stock_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    """For products whose stock ends below zero, the dropped or misread trades that could account for it."""
    clean = stored(clean_trade_logs(spark, base), "clean_logs")
    flat, daily = flatten_sku_catalog(spark, base), build_daily_prices(spark, base)
    fact = stored(trade_fact(clean, flat, daily), "trade_fact")
    short = inventory.stock_shortfalls(read_opening_stock(spark, base), inventory.net_inventory(fact))
    return shortfalls.explain_stock_shortfalls(short, clean, fact, _unpriced_trades(clean, flat, kept_quotes(spark, base), daily), flat)


def month_close_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Trade totals of each month as known when it ended and as known now."""
    return restatements.month_close_restatements(
        ingest_trade_logs(spark, base), flatten_sku_catalog(spark, base), build_daily_prices(spark, base)
    )


def traded_value_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Prices, volumes and new or lost products behind each category's change in traded value."""
    return drivers.traded_value_drivers(build_trade_fact(spark, base))


def account_for_every_trace(spark: SparkSession, base: str) -> DataFrame:
    """What became of every trace in the log."""
    return completeness.account_for_every_trace(
        ingest_trade_logs(spark, base), parsed_orders(spark, base), build_trade_fact(spark, base), flatten_sku_catalog(spark, base)
    )


def missing_log_days(spark: SparkSession, base: str) -> DataFrame:
    """Runs of days for which a log collector delivered no file."""
    return completeness.missing_log_days(read_log_lines(prepare_session(spark), base))


def suspected_double_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Trades that look like one order booked twice under different trace ids."""
    return completeness.suspected_double_bookings(parsed_orders(spark, base), build_trade_fact(spark, base))
