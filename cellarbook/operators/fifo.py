"""Realised trading profit with first-in, first-out lot matching at market prices.

Per product, trades are ordered by date with purchases before sales on one date. Purchases add
lots; a sale consumes the oldest remaining lots, and units sold beyond the remaining lots are short
and earn nothing. Trades of one product, date and side share the day's price, so they are summed
first: every window below then holds at most two rows per product and day.

Lot matching needs no per-lot state. With x the signed units of each event, the stock after it
is L = max(0, L_before + x), which equals S - min(0, running minimum of S) for the running sum S
(a sale beyond the stock resets it to zero). Units matched by a sale are L_before - L. Because
sales always take the oldest lots, the consumed units are a prefix of the purchase sequence, so
the cost of everything sold is the cost of the first C purchased units, C = bought - L_final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import exact_price, is_sale, to_double

_MONEY = "decimal(38,6)"


def _money(units: Column, price: Column) -> Column:
    """units x price, exactly; an unknown price adds nothing."""
    return F.coalesce((units * price).cast(_MONEY), F.lit(0).cast(_MONEY))


def _running(value: Column | str, *order: str) -> Column:
    window = Window.partitionBy("code").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(window)


def matched_events(fact: DataFrame) -> DataFrame:
    """Purchases and sales summed per product, day and side, with the units each sale takes from lots.

    Columns: code, date, is_sale, units, price, stock (units in lots after the event) and matched (null
    for purchases).
    """
    events = (
        fact.where(F.col("units") > 0)
        .withColumn("is_sale", is_sale(F.col("transaction_type")))
        .groupBy("code", "date", "is_sale")
        .agg(F.sum("units").alias("units"), F.max(exact_price(F.col("price_usd"))).alias("price"))
    )
    order = Window.partitionBy("code").orderBy("date", "is_sale")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signed = F.when(F.col("is_sale"), -F.col("units")).otherwise(F.col("units"))
    stock = events.withColumn("_s", F.sum(signed).over(upto)).withColumn(
        "stock", F.col("_s") - F.least(F.lit(0), F.min("_s").over(upto))
    )
    before = F.coalesce(F.lag("stock").over(order), F.lit(0))
    return stock.withColumn("matched", F.when(F.col("is_sale"), before - F.col("stock"))).drop("_s")


def open_lots(matched: DataFrame) -> DataFrame:
    """Purchase lots (code, date, units, price) with ``left``, the units that all sales together leave of each.

    Sales take the oldest units first, so what they leave of a product is the end of its purchases.
    """
    closing = matched.groupBy("code").agg(F.max_by("stock", F.struct("date", "is_sale")).alias("_stock"))
    lots = matched.where(~F.col("is_sale")).select("code", "date", "units", "price")
    later = F.sum("units").over(Window.partitionBy("code").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1))
    left = F.least(F.greatest(F.col("_stock") - F.coalesce(later, F.lit(0)), F.lit(0)), F.col("units"))
    return lots.join(closing, "code").withColumn("left", left).drop("_stock")


def fifo_realized_profit(fact: DataFrame) -> DataFrame:
    """Per product: bought, sold, matched and short units, realised profit and remaining lots.

    A price of 1e18 or more has no exact amount and counts as unknown: its units are matched, its money is not.
    """
    matched = matched_events(fact)
    sales = matched.groupBy("code").agg(
        F.sum(F.when(~F.col("is_sale"), F.col("units")).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("is_sale"), F.col("units")).otherwise(0)).alias("sold"),
        F.sum(F.coalesce("matched", F.lit(0))).alias("matched"),
        F.sum(_money(F.col("matched"), F.col("price"))).alias("_proceeds"),
    )
    lots = open_lots(matched).groupBy("code").agg(
        F.sum("left").alias("remaining"),
        F.sum(_money(F.col("left"), F.col("price"))).alias("_left_cost"),
        F.sum(_money(F.col("units") - F.col("left"), F.col("price"))).alias("_consumed_cost"),
    )
    zero = F.lit(0).cast(_MONEY)
    return sales.join(lots, "code", "left").select(
        "code",
        F.col("bought").cast("bigint").alias("bought_units"),
        F.col("sold").cast("bigint").alias("sold_units"),
        F.col("matched").cast("bigint").alias("matched_units"),
        (F.col("sold") - F.col("matched")).cast("bigint").alias("short_units"),
        to_double(F.col("_proceeds") - F.coalesce("_consumed_cost", zero)).alias("realized_profit"),
        F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining_units"),
        to_double(F.coalesce("_left_cost", zero)).alias("remaining_cost"),
    )


def fifo_realized_profit_daily(fact: DataFrame) -> DataFrame:
    """Realised profit per product and day with sales; each column adds up to that of the whole period.

    The units that sales take are the start of a product's purchases, in order. What a day's sales cost is
    therefore the difference of two points on the cumulative cost curve of the purchases: at the units
    taken up to that day, and up to the day before. Purchases and sales days are laid along the curve
    together, and each sales day reads the lot it ends in.
    """
    matched = matched_events(fact)
    lots = matched.where(~F.col("is_sale")).select(
        "code", (_running("units", "date") - F.col("units")).alias("place"), F.lit(0).alias("kind"),
        F.struct(
            (_running("units", "date") - F.col("units")).alias("start"),
            (_running(_money(F.col("units"), F.col("price")), "date") - _money(F.col("units"), F.col("price"))).alias("cost"),
            "price",
        ).alias("lot"),
        F.lit(None).cast("date").alias("date"), *[F.lit(None).cast("bigint").alias(c) for c in ("sold", "matched")],
        F.lit(None).cast("decimal(24,6)").alias("price"),
    )
    sales = matched.where("is_sale").select(
        "code", _running("matched", "date").alias("place"), F.lit(1).alias("kind"), F.lit(None).cast(lots.schema["lot"].dataType).alias("lot"),
        "date", F.col("units").alias("sold"), "matched", "price",
    )
    # At one place of the curve the purchase comes first; the curve has the same value at either lot.
    along = Window.partitionBy("code").orderBy("place", "kind", "date")
    lot = F.last("lot", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = lots.unionByName(sales).withColumn("lot", lot).where("kind = 1")
    cost = F.coalesce(F.col("lot.cost") + _money(F.col("place") - F.col("lot.start"), F.col("lot.price")), F.lit(0).cast(_MONEY))
    costed = placed.withColumn("_cost", cost)
    day_cost = F.col("_cost") - F.coalesce(F.lag("_cost").over(Window.partitionBy("code").orderBy("date")), F.lit(0).cast(_MONEY))
    return costed.select(
        "code", "date", F.col("sold").alias("sold_units"), F.col("matched").alias("matched_units"),
        (F.col("sold") - F.col("matched")).alias("short_units"),
        to_double(_money(F.col("matched"), F.col("price")) - day_cost).alias("realized_profit"),
    )


def stock_lot_ageing(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Lots still open after all sales, with their age and unrealised profit at the product's last price.

    ``latest`` has one row per code with its last known price (code, last_price). Age counts to the latest
    trade of any product. Lots of one product and purchase date share a price and are one row.
    """
    last_day = fact.agg(F.max("date").alias("_last_day"))
    lots = open_lots(matched_events(fact)).where(F.col("left") > 0).join(latest, "code", "left")
    gain = _money(F.col("left"), exact_price(F.col("last_price"))) - _money(F.col("left"), F.col("price"))
    known = F.col("last_price").isNotNull() & F.col("price").isNotNull()
    # One row, the latest day, stands beside every lot.
    return lots.join(F.broadcast(last_day)).select(
        "code", F.col("date").alias("purchase_date"), F.col("left").cast("bigint").alias("remaining_units"),
        to_double(F.col("price")).alias("cost_price"), F.date_diff("_last_day", "date").alias("age_days"), "last_price",
        F.when(known, to_double(gain)).alias("unrealized_profit"),
    )
