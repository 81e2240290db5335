"""Demand curves for every SKU, by learning from all others how buyers react to price.

A SKU's own sales tell little about price if it had few prices or few sales.
Reactions are therefore compared as relative ones (percent of units for a percent
of price), which SKUs of any size and price share, and each SKU's own is drawn
towards the common one by as much as its days leave open.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.expressions import DOUBLE, dbl
from pricewise.operators.keys import SKU

# Squared relative distances from the mean price that add up to less are rounding, not a change of price.
LEAST_PRICE_SPREAD = 1e-9


@dataclass(frozen=True)
class PriceReaction:
    """How all SKUs react to price: the mean, its variance between SKUs, and a day's noise."""

    mean: float
    variance: float
    noise: float


def daily_prices(sales: DataFrame) -> DataFrame:
    """Units and mean price of each SKU-day that sold, from daily sales by price (see ``facts.day_price_base``)."""
    units, revenue = F.sum("units"), F.sum("revenue")
    return (sales.filter(F.col("price") > 0).groupBy(*SKU, "order_date").agg(units.alias("units"), revenue.alias("revenue"))
            .filter(F.col("units") > 0)
            .select(*SKU, "order_date", dbl("units").alias("units"), (dbl("revenue") / dbl("units")).alias("price")))


def sku_reactions(days: DataFrame, cutoff: dt.date, recent_days: int = 60) -> DataFrame:
    """Per SKU: recent means, and how units moved with price over all its days.

    ``spread``, ``joint`` and ``units_spread`` are sums of squares and products of
    the relative distances of price and units from their means. SKUs without sales
    in the ``recent_days`` up to ``cutoff`` stay, with ``sku_days`` of 0, as others
    learn from them.
    """
    recent = F.col("order_date") > F.lit(cutoff - dt.timedelta(days=recent_days))
    price, units = F.avg("price"), F.avg("units")
    return days.groupBy(*SKU).agg(
        F.count_if(recent).alias("sku_days"), F.avg(F.when(recent, F.col("units"))).alias("mean_units"),
        F.avg(F.when(recent, F.col("price"))).alias("mean_price"), F.count(F.lit(1)).alias("all_days"),
        (F.regr_sxx("units", "price") / (price * price)).alias("spread"),
        (F.regr_sxy("units", "price") / (price * units)).alias("joint"),
        (F.regr_syy("units", "price") / (units * units)).alias("units_spread"))


def common_reaction(reactions: DataFrame) -> PriceReaction:
    """What the SKUs that changed their price have in common (empirical Bayes, by moments).

    The variance between SKUs is what their slopes differ by beyond a day's noise.
    Only sums come back from the executors. Without a change of price anywhere,
    buyers are taken not to react.
    """
    moved = reactions.filter((F.col("spread") > LEAST_PRICE_SPREAD) & (F.col("all_days") > 2))
    spread, joint = F.col("spread"), F.col("joint")
    s = moved.agg(F.count(F.lit(1)).alias("skus"), F.sum(F.col("all_days") - 2).alias("free"), F.sum(spread).alias("spread"),
                  F.sum(spread * spread).alias("squares"), F.sum(joint).alias("joint"), F.sum(joint * joint / spread).alias("explained"),
                  F.sum("units_spread").alias("units_spread")).first()
    if not s.skus:
        return PriceReaction(0.0, 0.0, 0.0)
    noise = max(s.units_spread - s.explained, 0.0) / s.free
    apart = s.explained - s.joint ** 2 / s.spread - (s.skus - 1) * noise
    room = s.spread - s.squares / s.spread
    variance = max(apart, 0.0) / room if s.skus > 1 and room > 0 else 0.0
    if not variance:
        return PriceReaction(s.joint / s.spread, 0.0, noise)
    certainty = spread / (F.lit(noise) + F.lit(variance) * spread)
    m = moved.agg((F.sum(certainty * joint / spread) / F.sum(certainty)).alias("mean")).first()
    return PriceReaction(m.mean, variance, noise)


def pooled_demand_curves(reactions: DataFrame, common: PriceReaction) -> DataFrame:
    """One demand line per SKU with recent sales, through its recent mean price and units.

    A SKU's own reaction counts by the share of what its days tell in all that is
    known of it: not at all with one price, and almost alone with many days at
    prices far apart.
    """
    own = F.lit(common.variance) * F.col("spread") + F.lit(common.noise)
    reaction = F.when((F.col("spread") > LEAST_PRICE_SPREAD) & (own > 0),
                      (F.lit(common.variance) * F.col("joint") + F.lit(common.noise * common.mean)) / own).otherwise(F.lit(common.mean))
    slope = reaction * F.col("mean_units") / F.col("mean_price")
    return (reactions.filter("sku_days > 0").withColumn("demand_slope", slope.cast(DOUBLE))
            .select(*SKU, "sku_days", "mean_units", "mean_price", "demand_slope",
                    (F.col("mean_units") - F.col("demand_slope") * F.col("mean_price")).alias("demand_intercept")))
