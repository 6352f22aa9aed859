"""Queries without a SQL statement, checked against plain-Python brute force or exact counts."""

from __future__ import annotations

import json
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from cellarbook import jobs
from cellarbook.operators.fifo import fifo_realized_profit, fifo_realized_profit_daily, stock_lot_ageing
from cellarbook.operators.forecast import forecast_weekly_volume
from cellarbook.operators.resolution import catalog_entity_resolution
from cellarbook.sources.tables import read_sku_lines


def fifo_by_hand(rows):
    """FIFO lot matching, one event at a time: (code, date, side, units, price) rows."""
    out = {}
    by_code = defaultdict(list)
    for code, date, side, units, price in rows:
        if units is not None and units > 0:
            by_code[code].append((date, side == "sell", units, price))
    for code, events in by_code.items():
        lots, bought, sold, matched, profit = deque(), 0, 0, 0, 0.0
        for date, sale, units, price in sorted(events, key=lambda e: (e[0], e[1])):
            if not sale:
                lots.append([units, price])
                bought += units
                continue
            sold += units
            need = units
            while need and lots:
                take = min(need, lots[0][0])
                profit += take * (price - lots[0][1])
                matched += take
                need -= take
                lots[0][0] -= take
                if not lots[0][0]:
                    lots.popleft()
        remaining = sum(u for u, _ in lots)
        cost = sum(u * p for u, p in lots)
        out[code] = (bought, sold, matched, sold - matched, round(profit, 4), remaining, round(cost, 4))
    return out


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_fifo_matches_lot_by_lot_matching(spark, request, tables):
    fact = jobs.build_trade_fact(spark, request.getfixturevalue(tables))
    rows = [(r.code, r.date, r.transaction_type, r.units, r.price_usd) for r in fact.collect()]
    want = fifo_by_hand(rows)
    got = {
        r.code: (r.bought_units, r.sold_units, r.matched_units, r.short_units,
                 round(r.realized_profit, 4), r.remaining_units, round(r.remaining_cost, 4))
        for r in fifo_realized_profit(fact).collect()
    }
    assert got == want
    assert all(v[2] + v[3] == v[1] for v in got.values())


def test_fifo_short_sales_and_same_day_buys(spark):
    rows = [  # made-up trades: a short sale first, then buys and a same-day sale
        ("A", "2024-01-01", "sell", 5, 10.0),
        ("A", "2024-01-02", "buy", 3, 10.0),
        ("A", "2024-01-03", "sell", 2, 15.0),
        ("A", "2024-01-03", "buy", 4, 12.0),
        ("A", "2024-01-04", "SELL", 1, 20.0),
    ]
    fact = spark.createDataFrame(rows, "code string, date string, transaction_type string, units int, price_usd double")
    fact = fact.withColumn("date", F.to_date("date"))
    got = fifo_realized_profit(fact).collect()[0]
    assert (got.bought_units, got.sold_units, got.matched_units, got.short_units) == (8, 7, 2, 5)
    assert got.realized_profit == pytest.approx(2 * (15.0 - 10.0))
    assert (got.remaining_units, got.remaining_cost) == (6, pytest.approx(10.0 + 4 * 12.0 + 1 * 20.0))


def daily_profit_by_hand(rows):
    """(code, date) -> sold and matched units and profit, and (code, date) -> units left of the day's lot and its price."""
    days, left = {}, {}
    lots = defaultdict(deque)
    for code, date, side, units, price in sorted((r for r in rows if r[3] is not None and r[3] > 0), key=lambda r: (r[0], r[1], r[2] == "sell")):
        if side != "sell":
            lots[code].append([units, price, date])
            continue
        sold, matched, profit = days.get((code, date), (0, 0, 0.0))
        need = units
        while need and lots[code]:
            take = min(need, lots[code][0][0])
            profit, matched, need = profit + take * (price - lots[code][0][1]), matched + take, need - take
            lots[code][0][0] -= take
            if not lots[code][0][0]:
                lots[code].popleft()
        days[code, date] = sold + units, matched, profit
    for code, own in lots.items():
        for units, price, date in own:
            left[code, date] = left.get((code, date), (0, price))[0] + units, price
    return days, left


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_daily_fifo_profit_and_open_lots(spark, request, tables):
    base = request.getfixturevalue(tables)
    fact = jobs.build_trade_fact(spark, base)
    rows = [(r.code, r.date, r.transaction_type, r.units, r.price_usd) for r in fact.collect()]
    days, left = daily_profit_by_hand(rows)
    got = {(r.code, r.date): (r.sold_units, r.matched_units, round(r.realized_profit, 3)) for r in fifo_realized_profit_daily(fact).collect()}
    assert got == {k: (s, m, round(p, 3)) for k, (s, m, p) in days.items()} and got
    latest = {}
    for r in jobs.build_daily_prices(spark, base).where("price_usd is not null").orderBy("date").collect():
        latest[r.code] = r.price_usd
    last_day = max(r[1] for r in rows)
    lots = {(r.code, r.purchase_date): tuple(r)[2:] for r in stock_lot_ageing(fact, spark.createDataFrame(list(latest.items()), "code string, last_price double")).collect()}
    assert lots.keys() == left.keys()
    for (code, day), (units, price) in left.items():
        assert lots[code, day] == (units, pytest.approx(price), (last_day - day).days, latest[code], pytest.approx(units * (latest[code] - price), abs=1e-4))


def test_a_huge_price_stops_no_profit_report(spark):
    rows = [("A", "2024-01-01", "buy", 5, 1e20), ("A", "2024-01-02", "sell", 5, 3.0), ("B", "2024-01-02", "buy", 1, 2.0), ("B", "2024-01-03", "sell", 1, 3.0)]
    fact = spark.createDataFrame(rows, "code string, date string, transaction_type string, units int, price_usd double").withColumn("date", F.to_date("date"))
    totals = {r.code: (r.matched_units, r.realized_profit) for r in fifo_realized_profit(fact).collect()}
    assert totals == {r.code: (r.matched_units, r.realized_profit) for r in fifo_realized_profit_daily(fact).collect()}
    assert totals["A"][0] == 5 and totals["B"] == (1, 1.0)


def hidden_price_errors(spark, base, hide):
    """Median log error of estimates for daily prices that vanish with the quotes in ``hide``, and of a plain guess."""
    from cellarbook.operators import prices
    from cellarbook.operators.catalog import unify_catalog
    from cellarbook.operators.price_model import estimate_missing_prices

    quotes = jobs.ingest_price_quotes(spark, base)
    every = prices.daily_prices(quotes).where("price_usd > 0").select("code", "date", F.col("price_usd").alias("true_price"))
    left = prices.daily_prices(quotes.where(~F.coalesce(hide, F.lit(False))))
    unified = unify_catalog(jobs.flatten_sku_catalog(spark, base))
    lost = every.join(left, ["code", "date"], "left_anti").join(unified.select("code", "product_category_name"), "code").checkpoint()
    estimates = estimate_missing_prices(lost, left, unified)
    known = left.where("price_usd > 0")
    typical = known.join(unified, "code").groupBy("product_category_name").agg(F.median("price_usd").alias("typical"))
    last = known.groupBy("code").agg(F.max_by("price_usd", "date").alias("last"))
    rows = lost.join(estimates, ["code", "date"]).join(typical, "product_category_name", "left").join(last, "code", "left")
    guess = F.coalesce("last", "typical", F.lit(known.agg(F.median("price_usd")).first()[0]))
    return rows.agg(*[F.median(F.abs(F.ln(c / F.col("true_price")))) for c in (F.col("estimated_price"), guess)]).first()


def test_estimated_prices_of_hidden_quotes(spark, data_root):
    from cellarbook.functions.parsing import quote_code

    errors = [hidden_price_errors(spark, f"{data_root}/sf0.01", F.pmod(F.xxhash64(quote_code(F.col("quote_id")), F.lit(draw)), F.lit(10)) == 0) for draw in range(3)]
    assert sum(e[0] for e in errors) <= 1.1 * sum(e[1] for e in errors)
    last_day = jobs.ingest_price_quotes(spark, f"{data_root}/sf0.01").agg(F.max("timestamp")).first()[0]
    model, carried = hidden_price_errors(spark, f"{data_root}/sf0.01", F.col("timestamp") > last_day - 90 * 86_400 * 10**9)
    assert model <= 1.1 * carried


def clusters_by_hand(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, c in pairs:
        vs = [v for v in (("c", c) if c is not None else None, ("i", i) if i is not None else None) if v]
        for v in vs[1:]:
            parent[find(vs[0])] = find(v)
        find(vs[0])
    groups = defaultdict(list)
    for pair in pairs:
        anchor = ("c", pair[1]) if pair[1] is not None else ("i", pair[0])
        groups[find(anchor)].append(pair)
    out = {}
    for members in groups.values():
        codes = [c for _, c in members if c is not None]
        for pair in members:
            out[pair] = (min(codes) if codes else None, len(members))
    return out


def test_entity_resolution_chains(spark):
    rows = [  # made-up catalog entries: a chain through shared ids and codes, and loners
        (1, "A-A-001"), (2, "A-A-001"), (2, "B-B-002"), (3, "B-B-002"), (3, "C-C-003"),
        (4, "D-D-004"), (5, None), (None, "E-E-005"), (6, "F-F-006"), (6, None), (7, None), (7, None),
    ]
    flat = spark.createDataFrame(rows, "id int, code string")
    got = {(r.id, r.code): (r.cluster_code, r.cluster_size) for r in catalog_entity_resolution(spark, flat).collect()}
    assert got == clusters_by_hand(sorted(set(rows), key=repr))
    assert got[(3, "C-C-003")] == ("A-A-001", 5)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_entity_resolution_matches_recursive_sql(spark, request, tables):
    from cellarbook.operators.resolution import CATALOG_ENTITY_RESOLUTION_SQL
    from tests.conftest import bag, duck

    base = request.getfixturevalue(tables)
    got = jobs.catalog_entity_resolution(spark, base)
    assert bag(got.collect()) == bag(duck(base).sql(CATALOG_ENTITY_RESOLUTION_SQL).fetchall())


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_entity_resolution_on_catalog(spark, request, tables):
    flat = jobs.flatten_sku_catalog(spark, request.getfixturevalue(tables))
    pairs = sorted({(r.id, r.code) for r in flat.collect() if r.id is not None or r.code is not None},
                   key=repr)
    got = {(r.id, r.code): (r.cluster_code, r.cluster_size) for r in catalog_entity_resolution(spark, flat).collect()}
    assert got == clusters_by_hand(pairs)


# Expected JSON kind of every schema field, as Python types; bool is not a number in JSON.
_KINDS = {
    "id": "int", "code": "str",
    "product_category": {"id": "int", "name": "str"},
    "region": {"id": "int", "name": "str", "country": {"id": "int", "name": "str"}},
    "sub_varietal": {"id": "int", "name": "str"},
    "brand": {"id": "int", "name": "str"},
    "attribute_json": {"abv": "num", "bottle_ml": "num", "year": "int", "age": "int", "grape_variety": "str"},
}


def _ok(kind, v):
    if kind == "str":
        return isinstance(v, str)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "num":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return isinstance(v, dict)


def _mistyped(doc, kinds):
    for key, kind in kinds.items():
        if key == "code" or key not in doc or doc[key] is None:
            continue
        if isinstance(kind, dict):
            if not isinstance(doc[key], dict) or _mistyped(doc[key], kind):
                return True
        elif not _ok(kind, doc[key]):
            return True
    return False


def _doc(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_catalog_ingest_and_quarantine_by_hand(spark, request, tables):
    base = request.getfixturevalue(tables)
    lines = [r.line for r in read_sku_lines(spark, base).collect()]
    parsed = jobs.ingest_sku_catalog(spark, base).collect()
    docs = [_doc(l) for l in lines]
    want_codes = sorted(
        (d["code"] if d is not None and isinstance(d.get("code"), str) else None for d in docs), key=repr
    )
    assert sorted((r.code for r in parsed), key=repr) == want_codes
    code_lines = defaultdict(set)
    for line, d in zip(lines, docs):
        if d is not None and isinstance(d.get("code"), str):
            code_lines[d["code"]].add(line)
    want = []
    for line, d in zip(lines, docs):
        code = d["code"] if d is not None and isinstance(d.get("code"), str) else None
        if d is None:
            reason = "broken_json"
        elif code is None:
            reason = "no_code"
        elif _mistyped(d, _KINDS):
            reason = "bad_type"
        elif len(code_lines[code]) > 1:
            reason = "duplicate_code"
        else:
            continue
        want.append((line, code, reason))
    got = [tuple(r) for r in jobs.quarantine_catalog_lines(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_approximations_within_bounds(spark, request, tables):
    base = request.getfixturevalue(tables)
    typed = jobs.ingest_trade_logs(spark, base).where("timestamp IS NOT NULL AND trace_id IS NOT NULL")
    exact = {r.day: r.n for r in typed.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("trace_id").alias("n")).collect()}
    est = {r.day: r.est_traces for r in jobs.approx_distinct_traces_daily(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    orders = jobs.parsed_orders(spark, base).where("code IS NOT NULL AND units IS NOT NULL")
    units = defaultdict(list)
    for r in orders.collect():
        units[r.code].append(r.units)
    for r in jobs.approx_units_quantiles(spark, base).collect():
        values = sorted(units[r.code])
        n = len(values)
        assert r.orders == n and r.p50 <= r.p95
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= slack + 1 for k in ranks)

    named = [r.code for r in jobs.parsed_orders(spark, base).collect() if r.code is not None]
    n = len(named)
    counts = defaultdict(int)
    for c in named:
        counts[c] += 1
    hitters = {r.code: r for r in jobs.approx_heavy_hitter_products(spark, base).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(hitters)
    assert all(counts[c] >= 0.009 * n for c in hitters)
    assert all(abs(h.est_orders - counts[c]) <= 0.001 * n for c, h in hitters.items())


def test_forecast_of_a_steady_series_is_the_level(spark):
    rows = [("A", f"2024-01-{d:02d}", "buy", 10, 1.0) for d in (1, 8, 15, 22, 29)]
    fact = spark.createDataFrame(rows, "code string, date string, transaction_type string, units int, price_usd double")
    fact = fact.withColumn("date", F.to_date("date"))
    got = forecast_weekly_volume(fact, horizon=2).orderBy("horizon").collect()
    assert [r.horizon for r in got] == [1, 2]
    assert all(r.forecast_units == pytest.approx(10.0) for r in got)
    assert str(got[0].week_start) == "2024-02-05"


def test_forecast_of_a_product_that_stopped_trading(spark):
    rows = [("A", "2024-01-01", 10), ("A", "2024-01-08", 20), ("B", "2024-01-01", 5), ("B", "2024-01-22", 5)]
    fact = spark.createDataFrame(rows, "code string, date string, units int").withColumn("date", F.to_date("date"))
    got = {r.code: r for r in forecast_weekly_volume(fact, alpha=0.5, horizon=1).collect()}
    assert {str(r.week_start) for r in got.values()} == {"2024-01-29"}
    # Weeks from the newest back: 0, 0, 20, 10 with weights 1, 1/2, 1/4, 1/8.
    assert got["A"].forecast_units == pytest.approx((20 / 4 + 10 / 8) / (1 + 1 / 2 + 1 / 4 + 1 / 8))
    assert got["A"].history_weeks == 4 and str(got["A"].last_week) == "2024-01-08"


def test_forecast_beats_the_overall_mean_on_a_level_shift(spark):
    # Made-up weekly units: 40 weeks at 10, then 12 at 50; the held-out next weeks stay at 50.
    weeks = [10] * 40 + [50] * 12
    import datetime as dt

    start = dt.date(2023, 1, 2)
    rows = [("A", start + dt.timedelta(weeks=i), "buy", u, 1.0) for i, u in enumerate(weeks)]
    fact = spark.createDataFrame(rows, "code string, date date, transaction_type string, units int, price_usd double")
    level = forecast_weekly_volume(fact, horizon=1).collect()[0].forecast_units
    assert abs(level - 50) < abs(sum(weeks) / len(weeks) - 50)
