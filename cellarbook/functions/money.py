"""Cash amounts at market price, summed exactly.

Prices are doubles. Amounts are computed as decimals with six fractional digits so that sums do not
depend on the order Spark adds rows in, then returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room for prices below 1e18; a larger one has no exact amount and counts as unknown.
PRICE_DECIMAL = "decimal(24,6)"


def is_sale(transaction_type: Column) -> Column:
    """Only the exact side `sell` is a sale; every other side, null included, is a purchase."""
    return F.coalesce(transaction_type == F.lit("sell"), F.lit(False))


def exact_price(price: Column) -> Column:
    return price.try_cast(PRICE_DECIMAL)


def gross_amount(units: Column, price: Column) -> Column:
    """units × price as an exact decimal; null when either is null."""
    return units.cast("decimal(10,0)") * exact_price(price)


def signed_amount(transaction_type: Column, units: Column, price: Column) -> Column:
    """Cash flow of a trade: positive for a sale, negative for anything else."""
    amount = gross_amount(units, price)
    return F.when(is_sale(transaction_type), amount).otherwise(-amount)


def signed_units(transaction_type: Column, units: Column) -> Column:
    """Stock movement of a trade: a sale removes units, anything else adds them."""
    return F.when(is_sale(transaction_type), -units).otherwise(units)


def to_double(total: Column) -> Column:
    return total.cast("double")
