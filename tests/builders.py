"""Small input tables built in the tests.

All rows here are made up for the tests: one seller, one marketplace and a
handful of SKUs with hand-checked answers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from pricewise.sources import schemas

AS_OF = dt.date(2025, 12, 31)
USER, MKT, CONN, MKT_ID = "u-1", "US", "conn-1", "MKT-US"


def day(n: int) -> dt.date:
    """Day ``n`` of the 60-day window ending at AS_OF (day 60 = AS_OF)."""
    return AS_OF - dt.timedelta(days=60 - n)


def order(sku, when, price, qty, status="Shipped", oid=None, conn=CONN, user=USER, mkt=MKT,
          mkt_id=MKT_ID, currency="USD", asin="B0TEST"):
    price = None if price is None else D(str(price))
    return (oid or f"{sku}-{when}-{price}-{qty}", user, conn, mkt, mkt_id, sku, asin, when, price,
            qty, currency, status, None)


def ad(sku, when, spend=1.0, impressions=100, clicks=2, units=1, sales=6.0, conn=CONN, user=USER,
       mkt=MKT, asin="B0TEST"):
    return (user, conn, mkt, sku, asin, when, None if spend is None else D(str(spend)), impressions,
            clicks, units, None if sales is None else D(str(sales)))


def cost(sku, cogs=3.0, fba=2.0, pct=15.0, user=USER, mkt=MKT):
    f = (lambda x: None if x is None else D(str(x)))
    return (user, mkt, sku, f(cogs), f(fba), f(pct))


def frames(spark: SparkSession, orders, ads, costs):
    return (spark.createDataFrame(orders, schemas.ORDER_LINES),
            spark.createDataFrame(ads, schemas.AD_REPORTS),
            spark.createDataFrame(costs, schemas.PRODUCT_COSTS))


def golden_orders(sku="GOLD"):
    """10 units a day at 10.00 on days 1-30, then 6 units a day at 12.00."""
    return ([order(sku, day(d), "10.00", 10) for d in range(1, 31)] +
            [order(sku, day(d), "12.00", 6) for d in range(31, 61)])


def golden_ads(sku="GOLD"):
    return [ad(sku, day(d)) for d in range(1, 61)]


def golden(spark, extra_orders=(), extra_ads=(), costs=None):
    cs = [cost("GOLD")] if costs is None else costs
    return frames(spark, golden_orders() + list(extra_orders), golden_ads() + list(extra_ads), cs)
