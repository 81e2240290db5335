"""All-history reports: every order line with its day's ads and costs, daily
profit and loss, and the lifetime performance of each selling price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.expressions import DOUBLE, dbl, div, exact_ratio4
from pricewise.sources.schemas import MONEY_SUM

DAY = ["user_id", "marketplace", "sku", "order_date"]


def _order_key() -> list[Column]:
    # Line order within a SKU-day: price descending with NULL prices first,
    # then quantity descending, then id. Lines still tied (re-imports of one
    # line) are ordered by their remaining columns so the choice is stable.
    return [F.col("price").desc_nulls_first(), F.col("quantity").desc_nulls_last(),
            F.col("id").asc_nulls_last(), F.col("imported_at").desc_nulls_last(),
            F.col("order_status").asc_nulls_last(), F.col("currency_code").asc_nulls_last(),
            F.col("seller_connection_id").asc_nulls_last(),
            F.col("marketplace_id").asc_nulls_last(), F.col("asin").asc_nulls_last()]


def _charged_lines(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Order lines with ``ads_spend``, ``clicks`` and ``impressions`` on the
    first line of each SKU-day that had ads (NULL on the others).

    The first line's key is found with an aggregate over the day (combined
    map-side) and joined. Only lines with that key are numbered, to charge
    exactly one of identical rows; all others pass by unsorted.
    """
    day_ads = (ads.filter(F.col("sku").isNotNull())
               .groupBy("user_id", "marketplace", "sku", F.col("report_date").alias("order_date"))
               .agg(F.sum("ads_spend").cast(MONEY_SUM).alias("ads_spend"), F.sum("clicks").cast("bigint").alias("clicks"),
                    F.sum("impressions").cast("bigint").alias("impressions")))
    # min over (NULL-price flag, −price, −quantity, id) is the first line's key.
    key = F.struct(F.col("price").isNotNull().alias("k0"), (-F.col("price")).alias("k1"),
                   F.col("quantity").isNull().alias("k2"), (-F.col("quantity")).alias("k3"),
                   F.col("id").isNull().alias("k4"), F.col("id").alias("k5"))
    lines = orders.withColumn("_key", key)
    firsts = (lines.filter(F.col("sku").isNotNull())
              .groupBy(*DAY).agg(F.min("_key").alias("_first"))
              .join(day_ads, DAY, "inner"))
    joined = lines.join(firsts, DAY, "left").withColumn("_tied", F.coalesce(F.col("_key") == F.col("_first"), F.lit(False)))
    copy = F.row_number().over(Window.partitionBy(*DAY).orderBy(*_order_key()))
    tied = joined.filter("_tied").withColumn("_tied", copy == 1)
    charges = {c: F.when(F.col("_tied"), F.col(c)) for c in ("ads_spend", "clicks", "impressions")}
    return tied.unionByName(joined.filter("NOT _tied")).withColumns(charges).drop("_key", "_first", "_tied")


def enriched_exact(orders: DataFrame, ads: DataFrame, costs: DataFrame) -> DataFrame:
    """:func:`orders_enriched` with exact decimal ``profit_exact`` kept."""
    lines = _charged_lines(orders, ads)
    cost = costs.select("user_id", "marketplace", "sku", "cogs", "fba_fee", "amazon_fee_percent")
    j = lines.join(cost, ["user_id", "marketplace", "sku"], "left")
    revenue = (F.col("quantity") * F.col("price")).cast(MONEY_SUM)
    fee = F.col("revenue") * F.coalesce(F.col("amazon_fee_percent"), F.lit(0)) / F.lit(100)
    zero = F.lit(0)
    profit = (F.col("revenue") - F.col("quantity") * F.coalesce(F.col("cogs"), zero)
              - F.col("quantity") * F.coalesce(F.col("fba_fee"), zero) - F.col("fee_exact")
              - F.coalesce(F.col("ads_spend"), zero))
    return (j.withColumn("revenue", revenue).withColumn("fee_exact", fee)
             .withColumn("profit_exact", profit))


ENRICHED_COLUMNS = [
    "user_id", "order_date", "marketplace", "sku", "quantity", "price", "revenue", "cogs",
    "fba_fee", "amazon_fee_percent", "amazon_fee", "ads_spend", "clicks", "impressions",
    "row_profit", "row_margin", "currency_code",
]


def orders_enriched(orders: DataFrame, ads: DataFrame, costs: DataFrame) -> DataFrame:
    """Every order line (no filter) with the day's ads charged to its first
    line, costs (missing ones as 0), profit and margin."""
    e = enriched_exact(orders, ads, costs)
    return e.select(
        "user_id", "order_date", "marketplace", "sku", "quantity", "price", "revenue",
        "cogs", "fba_fee", "amazon_fee_percent",
        F.col("fee_exact").cast(DOUBLE).alias("amazon_fee"), "ads_spend", "clicks",
        "impressions", F.col("profit_exact").cast(DOUBLE).alias("row_profit"),
        F.when(F.col("revenue") != 0,
               F.col("profit_exact").cast(DOUBLE) / F.col("revenue").cast(DOUBLE)).alias("row_margin"),
        "currency_code")


def _ratio4(a, b) -> Column:
    return F.round(div(a, b), 4)


def daily_sku(enriched: DataFrame) -> DataFrame:
    """All-history daily profit and loss per SKU (money at 2 places, ratios 4)."""
    g = (enriched.groupBy("user_id", "order_date", "marketplace", "sku")
         .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
              F.sum("price").alias("_price"), F.count("price").alias("_priced"),
              F.sum("revenue").alias("_revenue"), F.sum("profit_exact").alias("_profit"),
              F.sum(F.coalesce(F.col("ads_spend"), F.lit(0))).alias("_ads"),
              F.sum(F.coalesce(F.col("clicks"), F.lit(0))).cast("bigint").alias("clicks"),
              F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions")))
    return g.select(
        "user_id", "order_date", "marketplace", "sku", "units_sold",
        # One division, rounded once: Spark's decimal mean would be rounded to 6 places first.
        F.when(F.col("_priced") > 0, F.round(F.col("_price").cast("decimal(28,2)") / F.greatest("_priced", F.lit(1)).cast("decimal(10,0)"), 2))
         .cast(DOUBLE).alias("avg_price"),
        F.round("_revenue", 2).cast(DOUBLE).alias("revenue"),
        F.round("_profit", 2).cast(DOUBLE).alias("total_profit"),
        exact_ratio4("_profit", "_revenue").alias("profit_margin"),
        F.round("_ads", 2).cast(DOUBLE).alias("ads_spend"), "clicks", "impressions",
        _ratio4("clicks", "impressions").alias("ctr"))


def lifetime_price_points(enriched: DataFrame) -> DataFrame:
    """All-time performance of each positive selling price of each SKU."""
    g = (enriched.filter(F.col("price") > 0)
         .groupBy("user_id", "marketplace", "sku", F.round("price", 2).alias("price"))
         .agg(F.countDistinct("order_date").alias("active_days"),
              F.sum("quantity").cast("bigint").alias("total_units"),
              F.sum("revenue").alias("_revenue"), F.sum("profit_exact").alias("_profit"),
              F.avg("price").alias("_avg_price"),
              F.sum(F.coalesce(F.col("ads_spend"), F.lit(0))).alias("_ads"),
              F.sum(F.coalesce(F.col("clicks"), F.lit(0))).cast("bigint").alias("clicks"),
              F.sum(F.coalesce(F.col("impressions"), F.lit(0))).cast("bigint").alias("impressions"),
              F.stddev_samp(dbl("quantity")).alias("_sd"), F.avg(dbl("quantity")).alias("_mean")))
    return g.select(
        "user_id", "marketplace", "sku", F.col("price").cast("decimal(10,2)").alias("price"),
        "active_days", "total_units",
        F.when(F.col("active_days") != 0,
               F.round(F.col("total_units").cast("decimal(24,6)") /
                       F.col("active_days").cast("decimal(24,6)"), 2).cast(DOUBLE))
         .alias("avg_daily_units"),
        F.round("_revenue", 2).cast(DOUBLE).alias("total_revenue"),
        F.round("_profit", 2).cast(DOUBLE).alias("total_profit"),
        exact_ratio4("_profit", "_revenue").alias("profit_margin"),
        F.round("_avg_price", 2).cast(DOUBLE).alias("avg_price"),
        F.round("_ads", 2).cast(DOUBLE).alias("ads_spend"), "clicks", "impressions",
        _ratio4("clicks", "impressions").alias("ctr"),
        exact_ratio4("_ads", "_revenue").alias("tacos"),
        F.when(F.col("_mean") != 0, F.round(F.lit(1.0) - F.col("_sd") / F.col("_mean"), 4))
         .alias("price_performance"))
