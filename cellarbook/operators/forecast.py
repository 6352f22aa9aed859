"""Weekly volume forecasts per product for restocking.

Weekly traded units (buys and sells alike, ISO weeks starting on Monday) are smoothed with an
exponentially weighted moving average; weeks without trades count as zero from a product's first
trading week to the last week in which anything was traded, so a product that stopped trading fades
out. The level is the forecast for each of the ``horizon`` weeks after that last week.

The smoothing needs no ordered window: the weight of a week depends only on its distance from the
newest week, so the level is one grouped sum, combined map-side, with the weight of the
zero weeks added in closed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.3
DEFAULT_HORIZON = 4


def weekly_volume(fact: DataFrame) -> DataFrame:
    """Units per product and week (week_start is the Monday)."""
    return (
        fact.where(F.col("units").isNotNull())
        .withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
        .groupBy("code", "week_start")
        .agg(F.sum("units").alias("units"))
    )


def forecast_weekly_volume(fact: DataFrame, alpha: float = DEFAULT_ALPHA, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast units per product for the ``horizon`` weeks after the last week of all trades.

    Columns: code, last_week (of the product's own trades), history_weeks, week_start, horizon,
    forecast_units.
    """
    weeks = weekly_volume(fact)
    span = weeks.groupBy("code").agg(
        F.min("week_start").alias("_first"), F.max("week_start").alias("last_week")
    )
    newest = weeks.agg(F.max("week_start")).scalar()
    span = span.withColumn("_newest", newest)
    decay = 1.0 - alpha
    aged = weeks.join(span, "code").withColumn(
        "_age", (F.datediff("_newest", "week_start") / 7).cast("int")
    )
    level = aged.groupBy("code", "last_week", "_first", "_newest").agg(
        F.sum(F.col("units") * F.pow(F.lit(decay), F.col("_age"))).alias("_weighted")
    )
    history = (F.datediff("_newest", "_first") / 7).cast("int") + 1
    # Sum of decay^k for k = 0 .. history-1: the weights of every week in the span, zero weeks too.
    weight_total = (1 - F.pow(F.lit(decay), history)) / F.lit(alpha)
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return level.select(
        "code",
        "last_week",
        "_newest",
        history.alias("history_weeks"),
        (F.col("_weighted") / weight_total).alias("_level"),
        F.explode(steps).alias("horizon"),
    ).select(
        "code",
        "last_week",
        "history_weeks",
        F.date_add("_newest", F.col("horizon") * 7).alias("week_start"),
        "horizon",
        F.col("_level").alias("forecast_units"),
    )
