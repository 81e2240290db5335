"""Advertising: trailing ad totals, efficiency signals and spend opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_THRESHOLDS, Thresholds
from pricewise.functions.expressions import DOUBLE, dbl, div_pos, money_sum
from pricewise.operators.facts import cents, find_windows, from_cents, summed_with_text_max
from pricewise.operators.keys import SKU, TENANT
from pricewise.sources.schemas import MONEY_SUM


def ads_window_totals(ads: DataFrame, days: int = 60) -> DataFrame:
    """Per SKU and connection: ad totals over the tenant's latest report days.

    The window ends at the tenant's latest report date over all its rows
    (account-level rows without a SKU included), with no cap. The rows are
    cut to it and reduced to one per SKU connection and day, in integer money
    with the asin maximum taken after the hash aggregate.
    """
    def daily(rows: DataFrame) -> DataFrame:
        return summed_with_text_max(
            rows.filter(F.col("sku").isNotNull()),
            ["user_id", "seller_connection_id", "marketplace", "sku", "report_date"], ["asin"],
            {"impressions": F.col("impressions").cast("long"), "clicks": F.col("clicks").cast("long"),
             "ads_spend_c": cents("ads_spend"), "ads_units": F.col("ads_units").cast("long"),
             "ads_sales_c": cents("ads_sales_revenue")})

    windowed = find_windows(ads, "report_date", None, days).reduced(ads, "report_date", daily)
    return (windowed.groupBy("user_id", "seller_connection_id", "marketplace", "sku")
            .agg(F.max("asin").alias("asin"),
                 F.countDistinct("report_date").alias("ads_days"),
                 F.sum("impressions").cast("bigint").alias("impressions_60d"),
                 F.sum("clicks").cast("bigint").alias("clicks_60d"),
                 from_cents(F.sum("ads_spend_c")).alias("ads_spend_60d"),
                 F.sum("ads_units").cast("bigint").alias("ads_units_60d"),
                 from_cents(F.sum("ads_sales_c")).alias("ads_sales_60d")))


SIGNAL_COLUMNS = [
    "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku", "asin",
    "currency_code", "current_revenue_60d", "revenue_opportunity_60d", "ads_days",
    "impressions_60d", "clicks_60d", "ads_spend_60d", "ads_units_60d", "ads_sales_60d",
    "ctr", "cpc", "roas", "tacos", "signal_type", "signal_label", "signal_priority",
]


def ad_signals(products: DataFrame, totals: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Classify each product's advertising efficiency; the first rule wins.

    ``products`` is the product opportunity list, live or as stored; missing
    ad totals count as 0.
    """
    spent = totals.select(*SKU, "ads_days", "impressions_60d", "clicks_60d", "ads_spend_60d",
                          "ads_units_60d", "ads_sales_60d")
    j = products.join(spent, SKU, "left")
    zero = F.lit(0)
    spend_c = F.coalesce("ads_spend_60d", zero).cast(MONEY_SUM)
    clicks_c = F.coalesce("clicks_60d", zero).cast("bigint")
    impressions_c = F.coalesce("impressions_60d", zero).cast("bigint")
    sales_c = F.coalesce("ads_sales_60d", zero).cast(MONEY_SUM)
    j = j.withColumns({
        "ads_days": F.coalesce("ads_days", zero).cast("bigint"),
        "impressions_60d": impressions_c, "clicks_60d": clicks_c, "ads_spend_60d": spend_c,
        "ads_units_60d": F.coalesce("ads_units_60d", zero).cast("bigint"),
        "ads_sales_60d": sales_c,
        "ctr": div_pos(clicks_c, impressions_c), "cpc": div_pos(spend_c, clicks_c),
        "roas": div_pos(sales_c, spend_c), "tacos": div_pos(spend_c, "current_revenue_60d")})
    spend, roas, tacos = F.col("ads_spend_60d"), F.col("roas"), F.col("tacos")
    no_ads = spend == 0
    under = ((roas >= t.scale_min_roas) & (tacos <= t.scale_max_tacos) &
             ((spend >= t.scale_min_spend) | (F.col("clicks_60d") >= t.scale_min_clicks) |
              (F.col("ads_units_60d") >= t.scale_min_units)))
    ineff = (roas < t.inefficient_max_roas) & (spend >= t.inefficient_min_spend)
    healthy = (roas >= t.healthy_min_roas) & (tacos <= t.healthy_max_tacos)

    def rule(values):
        return (F.when(no_ads, values[0]).when(under, values[1]).when(ineff, values[2])
                .when(healthy, values[3]).otherwise(values[4]))

    j = j.withColumns({
        "signal_type": rule(["no_ads", "underinvested", "inefficient", "healthy", "monitor"]),
        "signal_label": rule(["No ads running", "High ROAS, consider scaling",
                              "Advertising efficiency concern", "Advertising healthy",
                              "Monitor advertising performance"]),
        "signal_priority": rule([F.lit(1), F.lit(1), F.lit(1), F.lit(2), F.lit(3)]).cast("int")})
    return j.select(*SIGNAL_COLUMNS)


OPPORTUNITY_COLUMNS = [
    "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku",
    "current_revenue_60d", "pricing_revenue_opportunity_60d", "ads_spend_60d", "roas",
    "tacos", "target_tacos", "target_ads_spend_60d", "additional_ads_spend_60d",
    "conservative_roas", "ads_revenue_opportunity_60d", "ads_opportunity_type",
    "ads_opportunity_label",
]


def ad_opportunities(signals: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Extra revenue from raising ad spend to the target share of sales.

    Only where advertising is efficient (high ROAS, low TACoS, some spend
    and revenue); the ROAS used is capped and halved to stay conservative.
    """
    target = float(t.target_tacos)
    rev, spend, roas, tacos = (dbl("current_revenue_60d"), dbl("ads_spend_60d"),
                               F.col("roas"), F.col("tacos"))
    conservative = F.when(roas.isNotNull(), F.least(roas, F.lit(t.roas_cap)) * t.roas_haircut)
    target_spend = F.when(rev > 0, rev * target).otherwise(F.lit(0.0))
    additional = F.greatest(F.lit(0.0), target_spend - spend)
    passes = F.coalesce((roas >= t.healthy_min_roas) & (tacos < target) & (spend > 0) & (rev > 0), F.lit(False))
    expands = passes & (additional > 0)
    j = signals.withColumnRenamed("revenue_opportunity_60d", "pricing_revenue_opportunity_60d") \
        .withColumns({
            "target_tacos": F.lit(target).cast(DOUBLE),
            "conservative_roas": conservative,
            "target_ads_spend_60d": target_spend,
            "additional_ads_spend_60d": additional,
            "ads_revenue_opportunity_60d": F.when(passes, additional * conservative)
                                            .otherwise(F.lit(0.0)),
            "ads_opportunity_type": F.when(expands, "ads_expansion")
                                     .when(spend == 0, "no_ads_data")
                                     .otherwise("no_ads_expansion_opportunity"),
            "ads_opportunity_label": F.when(expands, "Estimated ads expansion opportunity")
                                      .when(spend == 0, "No ads data")
                                      .otherwise("No clear ads expansion opportunity")})
    return j.select(*OPPORTUNITY_COLUMNS)


def ads_without_sales(fact: DataFrame) -> DataFrame:
    """SKU-days with ad spend but no sales, and the spend that earned nothing."""
    sold = (fact.groupBy(*SKU).agg(F.bool_or(F.col("units_sold") > 0).alias("_ever_sold")))
    kept = fact.filter((F.col("units_sold") == 0) & (F.col("revenue") == 0) &
                       (F.col("ads_spend") > 0))
    g = (kept.groupBy(*SKU)
         .agg(F.countDistinct("report_date").alias("ad_only_days"),
              money_sum("ads_spend").alias("wasted_spend"),
              F.sum("ads_clicks").cast("bigint").alias("wasted_clicks"),
              F.min("report_date").alias("first_day"),
              F.max("report_date").alias("last_day")))
    cond = [g[k].eqNullSafe(sold[k]) for k in SKU]
    return (g.join(sold, cond, "left")
            .select(*[g[k] for k in SKU], "ad_only_days", "wasted_spend", "wasted_clicks",
                    "first_day", "last_day",
                    (~F.coalesce(F.col("_ever_sold"), F.lit(False))).alias("never_sold")))


def ad_budget_plan(contribution: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each tenant's present ad spend, split anew so that expected ad sales are highest.

    ``contribution`` holds 60-day sales and ads per SKU connection. Ad sales are
    expected to grow with the root of a SKU's spend, from what it earns now. So
    the best split gives each SKU a share of its ``weight`` (ROAS squared times
    spend) up to its limit. The one rate per tenant that spends the budget follows
    from sums over its SKUs, in the order in which they reach their limits.
    """
    skus = contribution.groupBy(*SKU).agg(*[money_sum(c).alias(c) for c in ("revenue", "ads_spend", "ads_sales_revenue")])
    skus = skus.filter(F.col("ads_spend") > 0)
    spend = dbl("ads_spend")
    roas = F.greatest(F.least(dbl("ads_sales_revenue") / spend, F.lit(float(t.roas_cap))), F.lit(0.0))
    skus = skus.withColumns({"roas": roas, "limit": F.greatest(spend, dbl("revenue") * float(t.target_tacos))})
    skus = skus.withColumn("weight", F.col("roas") * F.col("roas") * spend)
    earning = F.col("weight") > 0
    # The rate at which a SKU reaches its limit; up to there it gets rate x weight.
    full_at = (skus.filter(earning).withColumn("full_at", F.col("limit") / F.col("weight"))
               .groupBy(*TENANT, "full_at").agg(F.sum("limit").alias("limit"), F.sum("weight").alias("weight")))
    rising = Window.partitionBy(*TENANT).orderBy("full_at").rowsBetween(Window.unboundedPreceding, 0)
    falling = Window.partitionBy(*TENANT).orderBy(F.desc("full_at")).rowsBetween(Window.unboundedPreceding, -1)
    steps = full_at.select(*TENANT, "full_at", F.sum("limit").over(rising).alias("filled"),
                           F.coalesce(F.sum("weight").over(falling), F.lit(0.0)).alias("open"))
    budgets = skus.groupBy(*TENANT).agg(dbl(F.sum("ads_spend")).alias("budget"), F.sum("weight").alias("all_weights"))
    within = F.col("filled") + F.col("full_at") * F.col("open") <= F.col("budget")
    rates = (budgets.join(steps, TENANT, "left").groupBy(*TENANT, "budget", "all_weights")
             .agg(F.max(F.when(within, F.struct("full_at", "filled", "open"))).alias("last")))
    rate = (F.when(F.col("last").isNull(), F.try_divide("budget", "all_weights"))
            .when(F.col("last.open") > 0, (F.col("budget") - F.col("last.filled")) / F.greatest("last.open", F.lit(5e-324))))
    planned = F.when(earning, F.least("limit", F.col("rate") * F.col("weight"))).otherwise(F.lit(0.0))
    return (skus.join(rates.select(*TENANT, rate.alias("rate")), TENANT).withColumn("planned_ads_spend", planned)
            .select(*SKU, "revenue", "ads_spend", "ads_sales_revenue", "roas", "planned_ads_spend",
                    (F.col("roas") * spend).alias("current_ads_sales"),
                    (F.col("roas") * F.sqrt(F.col("planned_ads_spend") * spend)).alias("planned_ads_sales")))
