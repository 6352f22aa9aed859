"""Which dropped or misread trades could account for products whose stock ends below zero.

Each cause is judged alone: its effect is how far closing stock would move if only that cause were put
right. Every table is aggregated by product before anything is joined.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import signed_units
from cellarbook.operators.facts import MAX_TRACE_ID_LENGTH, UNPRICED_TRADES_SQL
from cellarbook.operators.inventory import STOCK_SHORTFALLS_SQL
from cellarbook.tables_sql import with_tables


def _upper(text: Column) -> Column:
    """Upper case for ASCII letters alone."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _causes(rows: DataFrame, causes: dict[str, tuple[Column, Column]]) -> DataFrame:
    """(code, cause, trades, effect) of rows that meet a cause's condition, summed by code in one pass."""
    totals = [
        F.struct(
            F.lit(name).alias("cause"), F.count(F.when(condition, 1)).alias("trades"),
            F.coalesce(F.sum(F.when(condition, effect)), F.lit(0)).cast("bigint").alias("effect"),
        )
        for name, (condition, effect) in causes.items()
    ]
    return rows.groupBy("code").agg(F.array(*totals).alias("causes")).select("code", F.inline("causes")).where(F.col("trades") > 0)


def explain_stock_shortfalls(
    shortfalls: DataFrame, clean: DataFrame, fact: DataFrame, unpriced: DataFrame, flat: DataFrame
) -> DataFrame:
    """Per product in ``shortfalls`` and cause: the trades concerned and their effect on closing stock.

    Causes: ``unpriced`` (no market price), ``long_trace`` (a trace id too long to count), ``status_spelling``
    (COMPLETED in other case or with spaces around it), ``side_spelling`` (sell in other case, booked as a
    purchase), ``repeat_listing`` (copies of trades made by repeated catalog listings) and ``bad_units``
    (units that could not be read; their effect is unknown and given as 0).
    """
    units = signed_units(F.col("transaction_type"), F.col("units"))
    completed = F.col("details") == "COMPLETED"
    long_trace = F.length("trace_id") > MAX_TRACE_ID_LENGTH
    misspelt = (_upper(F.trim("details")) == "COMPLETED") & ~completed & ~long_trace
    side = (_upper(F.col("transaction_type")) == "SELL") & (F.col("transaction_type") != "sell")
    always = F.lit(True)
    listings = flat.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Every trade of such a product is in the fact table once for each listing, so these divide evenly.
    repeated = _causes(fact, {"repeat_listing": (always, -units)}).join(listings, "code").select(
        "code", "cause", *[F.expr(f"{c} div _n * (_n - 1)").alias(c) for c in ("trades", "effect")]
    )
    causes = (
        _causes(unpriced, {"unpriced": (always, units)})
        .unionByName(_causes(clean, {"long_trace": (completed & long_trace, units), "status_spelling": (misspelt, units)}))
        .unionByName(_causes(fact, {"side_spelling": (side, -2 * units), "bad_units": (F.col("units").isNull(), F.lit(0))}))
        .unionByName(repeated)
    )
    return causes.join(shortfalls.select("code"), "code", "left_semi").select("code", "cause", "trades", "effect")


_SIGNED = "coalesce(CASE WHEN transaction_type = 'sell' THEN -units ELSE units END, 0)"


# DuckDB statement of the causes, over the raw tables.
EXPLAIN_STOCK_SHORTFALLS_SQL = with_tables(f"""
SELECT code, cause, count(*) AS trades, CAST(sum(effect) AS BIGINT) AS effect FROM (
  SELECT code, 'unpriced' AS cause, {_SIGNED} AS effect FROM ({UNPRICED_TRADES_SQL})
  UNION ALL SELECT code, 'long_trace', {_SIGNED} FROM clean_logs WHERE details = 'COMPLETED' AND length(trace_id) > 16
  UNION ALL SELECT code, 'status_spelling', {_SIGNED} FROM clean_logs
    WHERE regexp_full_match(details, ' *(?i:completed) *') AND details <> 'COMPLETED' AND length(trace_id) <= 16
  UNION ALL SELECT code, 'side_spelling', -2 * {_SIGNED} FROM trade_fact
    WHERE regexp_full_match(transaction_type, '[Ss][Ee][Ll][Ll]') AND transaction_type <> 'sell'
  UNION ALL SELECT code, 'bad_units', 0 FROM trade_fact WHERE units IS NULL
  UNION ALL SELECT code, 'repeat_listing', -{_SIGNED}
    FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, code, transaction_type, units, date) AS copy,
                 count(*) OVER (PARTITION BY trace_id, code, transaction_type, units, date) AS copies FROM trade_fact)
    JOIN (SELECT code, count(*) AS n FROM flat_skus GROUP BY code HAVING count(*) > 1) USING (code)
    WHERE copy > copies // n
) WHERE code IN (SELECT code FROM ({STOCK_SHORTFALLS_SQL})) GROUP BY code, cause""")
