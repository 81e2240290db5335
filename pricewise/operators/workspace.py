"""Product workspace: ad-aware pricing per SKU.

Each SKU-day's advertising is spread over the prices sold that day in
proportion to revenue; prices are then scored with the ads charged, fitted
with straight lines, and compared with the SKU's current price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_THRESHOLDS, Thresholds
from pricewise.functions import grid
from pricewise.functions.expressions import (
    DOUBLE, confidence, confidence_at_least, day_bits, days_of, dbl, div, exact_stddev, money_sum, round6,
    stable_sum, top_one, unpack,
)
from pricewise.operators.facts import summed_with_text_max, texts_in
from pricewise.operators.keys import SKU, SKU5
from pricewise.sources.schemas import MONEY, MONEY_SUM

AD_METRICS = ["ads_spend", "impressions", "clicks", "ads_units", "ads_sales_revenue"]


def day_price_sales(day_price: DataFrame) -> DataFrame:
    """Sales per SKU connection, day and positive price in the window."""
    return (day_price.filter(F.col("price") > 0)
            .select(*SKU5, "asin", "order_date", "price", "currency_code",
                    F.col("lines").alias("orders"), "units", "revenue",
                    F.col("profit_exact").cast(DOUBLE).alias("profit_before_ads"),
                    F.col("complete_all").alias("has_complete_costs")))


ALLOCATED_COLUMNS = [
    *SKU5, "order_date", "price", "orders", "units", "revenue", "profit_before_ads",
    "has_complete_costs", "day_revenue", "daily_ads_spend", "daily_impressions",
    "daily_clicks", "daily_ads_units", "daily_ads_sales_revenue", "ads_spend_allocated",
    "impressions_allocated", "clicks_allocated", "ads_units_allocated",
    "ads_sales_revenue_allocated", "profit",
]


def allocate_ads_wide(sales: DataFrame, ads_daily: DataFrame) -> DataFrame:
    """:func:`allocate_ads` keeping ``asin`` and ``currency_code``."""
    day_w = Window.partitionBy(*SKU, "order_date")
    s = sales.withColumn("day_revenue", F.sum("revenue").over(day_w).cast(MONEY_SUM))
    a = ads_daily.select(*SKU, "order_date", *[F.col(m).alias(f"daily_{m}") for m in AD_METRICS])
    j = s.join(a, SKU + ["order_date"], "left")
    share = F.when(F.col("day_revenue") > 0, dbl("revenue") / dbl("day_revenue"))
    cols = {}
    for m in AD_METRICS:
        daily = F.coalesce(F.col(f"daily_{m}"), F.lit(0)).cast(
            MONEY_SUM if m in ("ads_spend", "ads_sales_revenue") else "bigint")
        cols[f"daily_{m}"] = daily
        cols[f"{m}_allocated"] = F.coalesce(dbl(daily) * share, F.lit(0.0))
    cols["profit"] = F.col("profit_before_ads") - cols["ads_spend_allocated"]
    return j.withColumns(cols)


def allocate_ads(sales: DataFrame, ads_daily: DataFrame) -> DataFrame:
    """Split each SKU-day's ad metrics over its selling prices by revenue.

    Connections are ignored when matching ads to sales, so several ad
    connections multiply rows. Ad days without sales are absent. The day
    total is a window over one SKU-day's price rows, which are few.
    """
    return allocate_ads_wide(sales, ads_daily).select(*ALLOCATED_COLUMNS)


INSIGHT_COLUMNS = [
    *SKU5, "price", "days_seen", "orders", "units", "revenue", "profit_before_ads",
    "ads_spend", "profit", "impressions", "clicks", "ads_units", "ads_sales_revenue",
    "avg_daily_units", "avg_daily_revenue", "avg_daily_profit", "avg_daily_ads_spend",
    "stddev_daily_units", "confidence_per_price", "revenue_per_day", "profit_per_day",
    "ads_spend_per_day", "ads_sales_per_day", "ctr", "cpc", "roas", "acos", "tacos",
    "orders_per_click", "confidence_label", "is_effective_price_point",
    "is_modeling_price_point", "profit_rank", "revenue_rank", "modeling_profit_rank",
    "modeling_revenue_rank",
]


def _rank(metric: str, among: Column | None = None) -> Column:
    w = Window.partitionBy(*SKU, *([] if among is None else [among])).orderBy(
        F.col(metric).desc_nulls_last(), F.col("price").asc(),
        F.col("seller_connection_id").asc_nulls_first(), F.col("marketplace_id").asc_nulls_first())
    return F.row_number().over(w)


def price_insights_wide(allocated: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """:func:`price_insights` keeping ``asin`` and ``currency_code``."""
    bits, one = day_bits("order_date", t.window_days), F.lit(1).cast("bigint")
    doubles = {"profit_before_ads": "profit_before_ads", "ads_spend": "ads_spend_allocated", "profit": "profit",
               "impressions": "impressions_allocated", "clicks": "clicks_allocated", "ads_units": "ads_units_allocated",
               "ads_sales_revenue": "ads_sales_revenue_allocated"}
    # Doubles are summed as decimals, so that totals do not depend on the order of rows.
    g = summed_with_text_max(allocated, [*SKU5, "price"], texts_in(allocated), {
        "_rows": one, "orders": F.col("orders"), "units": F.col("units"), "revenue": F.col("revenue"),
        "_profit_rows": F.when(F.col("profit").isNotNull(), one),
        "_units_sq": F.col("units").cast("decimal(38,0)") * F.col("units"),
        **{n: F.col(c).cast("decimal(38,9)") for n, c in doubles.items()}}, bits)
    rows = F.col("_rows")
    g = g.select(
        *SKU5, "price", *texts_in(allocated), days_of(bits).alias("days_seen"), "_rows",
        *[F.col(c).cast("bigint").alias(c) for c in ("orders", "units")], F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        *[dbl(c).alias(c) for c in doubles], (dbl("units") / rows).alias("avg_daily_units"),
        (dbl("revenue") / rows).alias("avg_daily_revenue"), (dbl("profit") / F.col("_profit_rows")).alias("avg_daily_profit"),
        (dbl("ads_spend") / rows).alias("avg_daily_ads_spend"), "_units_sq")
    g = g.withColumn("stddev_daily_units", exact_stddev("_rows", "units", "_units_sq"))
    days = F.col("days_seen")
    eff = ((days >= t.workspace_effective_min_days) &
           (F.col("units") >= t.workspace_effective_min_units) &
           confidence_at_least("days_seen", "_rows", "units", "_units_sq",
                               t.workspace_effective_min_confidence_pct))
    mod = ((days >= t.workspace_modeling_min_days) &
           (F.col("units") >= t.workspace_modeling_min_units) &
           confidence_at_least("days_seen", "_rows", "units", "_units_sq",
                               t.workspace_modeling_min_confidence_pct))
    out = g.withColumns({
        "confidence_per_price": confidence("days_seen", "avg_daily_units", "stddev_daily_units"),
        "revenue_per_day": div("revenue", "days_seen"),
        "profit_per_day": div("profit", "days_seen"),
        "ads_spend_per_day": div("ads_spend", "days_seen"),
        "ads_sales_per_day": div("ads_sales_revenue", "days_seen"),
        "ctr": div("clicks", "impressions"),
        "cpc": div("ads_spend", "clicks"),
        "roas": div("ads_sales_revenue", "ads_spend"),
        "acos": div("ads_spend", "ads_sales_revenue"),
        "tacos": div("ads_spend", "revenue"),
        "orders_per_click": div("orders", "clicks"),
        "is_effective_price_point": eff,
        "is_modeling_price_point": mod,
        "confidence_label": (F.when(mod, "High")
                             .when((days >= t.workspace_effective_min_days) &
                                   (F.col("units") >= t.workspace_effective_min_units), "Medium")
                             .when(days >= 2, "Low").otherwise("Very Low")),
    })
    modeling = F.col("is_modeling_price_point")
    return out.withColumns({
        "profit_rank": _rank("profit_per_day").cast("int"),
        "revenue_rank": _rank("revenue_per_day").cast("int"),
        "modeling_profit_rank": F.when(modeling, _rank("profit_per_day", modeling)).cast("int"),
        "modeling_revenue_rank": F.when(modeling, _rank("revenue_per_day", modeling)).cast("int"),
    })


def price_insights(allocated: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per SKU connection and price: economics after allocated ads, ad ratios,
    demand confidence, evidence label and four within-SKU rankings.

    The rankings are windows over one SKU's price rows.
    """
    return price_insights_wide(allocated, t).select(*INSIGHT_COLUMNS)


def response_curves(insights: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per SKU: straight-line fits of daily units, profit and ad spend on price.

    Uses workspace modeling points, two or more, with no qualification gate.
    """
    pts = insights.filter(F.col("is_modeling_price_point"))
    x = dbl("price")
    g = (pts.groupBy(*SKU)
         .agg(F.max("seller_connection_id").alias("seller_connection_id"),
              F.max("marketplace_id").alias("marketplace_id"),
              F.count(F.lit(1)).alias("modeling_price_points"),
              F.regr_slope("avg_daily_units", x).alias("demand_slope"),
              F.regr_intercept("avg_daily_units", x).alias("demand_intercept"),
              F.regr_slope("profit_per_day", x).alias("profit_slope"),
              F.regr_intercept("profit_per_day", x).alias("profit_intercept"),
              F.regr_slope("ads_spend_per_day", x).alias("ads_slope"),
              F.regr_intercept("ads_spend_per_day", x).alias("ads_intercept"),
              F.min("price").alias("min_modeling_price"),
              F.max("price").alias("max_modeling_price"),
              F.max(F.struct("revenue_per_day", "price")).getField("price")
               .alias("best_revenue_observed_price"),
              F.max(F.struct("profit_per_day", "price")).getField("price")
               .alias("best_profit_observed_price"))
         .filter(F.col("modeling_price_points") >= 2))
    return g.select(
        "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku",
        "modeling_price_points", "demand_slope", "demand_intercept", "profit_slope",
        "profit_intercept", "ads_slope", "ads_intercept", "min_modeling_price",
        "max_modeling_price", "best_revenue_observed_price", "best_profit_observed_price",
        grid.candidate_count(F.col("modeling_price_points")).alias("modeled_candidate_count"),
        grid.price_step("min_modeling_price", "max_modeling_price",
                        t.grid_min_step, t.grid_step_fraction).alias("price_step"))


CANDIDATE_COLUMNS = [
    *SKU5, "candidate_type", "candidate_price", "expected_daily_units",
    "expected_daily_revenue", "expected_daily_ads_spend", "expected_daily_profit",
    "source_observed_price",
]


def workspace_candidates(insights: DataFrame, curves: DataFrame) -> DataFrame:
    """Observed and modeled workspace prices with daily projections.

    The trial grid reaches above the highest modeling price if either best
    observed price (by revenue or by profit) is the highest, below the
    lowest if either is the lowest, and otherwise lies between them.
    """
    keys = curves.select(*SKU)
    observed = (insights.filter(F.col("is_modeling_price_point")).join(keys, SKU, "inner")
                .select(*SKU5, F.lit("observed").alias("candidate_type"),
                        F.col("price").alias("candidate_price"),
                        F.col("avg_daily_units").alias("expected_daily_units"),
                        F.col("revenue_per_day").alias("expected_daily_revenue"),
                        F.col("ads_spend_per_day").alias("expected_daily_ads_spend"),
                        F.col("profit_per_day").alias("expected_daily_profit"),
                        F.col("price").alias("source_observed_price")))
    lo, hi = F.col("min_modeling_price"), F.col("max_modeling_price")
    br, bp = F.col("best_revenue_observed_price"), F.col("best_profit_observed_price")
    rng = (F.when((br == hi) | (bp == hi), F.lit(grid.ABOVE))
           .when((br == lo) | (bp == lo), F.lit(grid.BELOW))
           .otherwise(F.lit(grid.BETWEEN)))
    g = grid.explode_grid(curves, "min_modeling_price", "max_modeling_price",
                          "modeled_candidate_count", F.coalesce(rng, F.lit(grid.BETWEEN)))
    g = g.dropDuplicates(SKU + ["candidate_price"])
    p = dbl("candidate_price")
    modeled = g.select(
        *SKU5, F.lit("modeled").alias("candidate_type"), "candidate_price",
        F.greatest(F.col("demand_intercept") + F.col("demand_slope") * p, F.lit(0.0))
         .alias("expected_daily_units"),
        (p * F.greatest(F.col("demand_intercept") + F.col("demand_slope") * p, F.lit(0.0)))
         .alias("expected_daily_revenue"),
        F.greatest(F.col("ads_intercept") + F.col("ads_slope") * p, F.lit(0.0))
         .alias("expected_daily_ads_spend"),
        (F.col("profit_intercept") + F.col("profit_slope") * p).alias("expected_daily_profit"),
        F.lit(None).cast(MONEY).alias("source_observed_price"))
    return observed.unionByName(modeled)


def current_price(allocated: DataFrame) -> DataFrame:
    """Each SKU's price on its latest selling day (the highest if several)."""
    return (allocated.groupBy(*SKU)
            .agg(F.max(F.struct("order_date", "price")).alias("_last"))
            .select(*SKU, F.col("_last.price").alias("current_price"),
                    F.col("_last.order_date").alias("last_sale_date")))


def _best_workspace(candidates: DataFrame, metric: str, prefix: str) -> DataFrame:
    agg, names = top_one(
        [round6(metric),
         F.when(F.col("candidate_type") == "modeled", F.lit(1)).otherwise(F.lit(0)),
         -F.col("candidate_price")],
        {f"{prefix}_price": F.col("candidate_price"),
         f"{prefix}_revenue_per_day": F.col("expected_daily_revenue"),
         f"{prefix}_profit_per_day": F.col("expected_daily_profit"),
         f"{prefix}_ads_spend_per_day": F.col("expected_daily_ads_spend"),
         f"{prefix}_candidate_type": F.col("candidate_type")})
    return candidates.groupBy(*SKU).agg(agg.alias("_top")).select(*SKU, *unpack("_top", names))


SUMMARY_COLUMNS = [
    *SKU5, "asin", "currency_code", "current_price", "orders", "units", "revenue",
    "profit_before_ads", "ads_spend", "profit", "impressions", "clicks", "ads_units",
    "ads_sales_revenue", "raw_price_points", "effective_price_points",
    "modeling_price_points", "best_revenue_price", "best_revenue_per_day",
    "best_revenue_profit_per_day", "best_revenue_ads_spend_per_day",
    "best_revenue_candidate_type", "best_profit_price", "best_profit_per_day",
    "best_profit_revenue_per_day", "best_profit_ads_spend_per_day",
    "best_profit_candidate_type", "current_revenue_per_day", "current_profit_per_day",
    "current_ads_spend_per_day", "revenue_opportunity", "profit_opportunity", "tacos",
    "roas", "acos", "workspace_evidence_label", "pricing_activity_label",
]


def workspace_summary(insights_wide: DataFrame, allocated: DataFrame,
                      candidates: DataFrame, current: DataFrame) -> DataFrame:
    """Per SKU: current against best prices, per-day economics and opportunities.

    Opportunities scale the best per-day value by the SKU's actual selling
    days, never below zero; a SKU without profit data has a profit
    opportunity of 0.
    """
    totals = (insights_wide.groupBy(*SKU)
              .agg(F.max("seller_connection_id").alias("seller_connection_id"),
                   F.max("marketplace_id").alias("marketplace_id"),
                   F.max("asin").alias("asin"), F.max("currency_code").alias("currency_code"),
                   F.sum("orders").cast("bigint").alias("orders"),
                   F.sum("units").cast("bigint").alias("units"),
                   money_sum("revenue").alias("revenue"),
                   stable_sum("profit_before_ads").alias("profit_before_ads"),
                   stable_sum("ads_spend").alias("ads_spend"), stable_sum("profit").alias("profit"),
                   stable_sum("impressions").alias("impressions"),
                   stable_sum("clicks").alias("clicks"),
                   stable_sum("ads_units").alias("ads_units"),
                   stable_sum("ads_sales_revenue").alias("ads_sales_revenue"),
                   F.count(F.lit(1)).alias("raw_price_points"),
                   F.count_if("is_effective_price_point").alias("effective_price_points"),
                   F.count_if("is_modeling_price_point").alias("modeling_price_points")))
    period = allocated.groupBy(*SKU).agg(F.countDistinct("order_date").alias("period_days"))
    j = (totals.join(period, SKU, "left")
         .join(current.select(*SKU, "current_price"), SKU, "left")
         .join(_best_workspace(candidates, "expected_daily_revenue", "best_revenue"), SKU, "left")
         .join(_best_workspace(candidates, "expected_daily_profit", "best_profit"), SKU, "left"))
    days = dbl("period_days")
    m = F.col("modeling_price_points")
    raw = F.col("raw_price_points")
    out = j.withColumns({
        "best_revenue_per_day": F.col("best_revenue_revenue_per_day"),
        "best_profit_per_day": F.col("best_profit_profit_per_day"),
        "current_revenue_per_day": div("revenue", "period_days"),
        "current_profit_per_day": div("profit", "period_days"),
        "current_ads_spend_per_day": div("ads_spend", "period_days"),
        "revenue_opportunity": F.greatest(
            F.coalesce(F.col("best_revenue_revenue_per_day"), F.lit(0.0)) * days - dbl("revenue"),
            F.lit(0.0)),
        "profit_opportunity": F.coalesce(F.greatest(
            F.coalesce(F.col("best_profit_profit_per_day"), F.lit(0.0)) * days - F.col("profit"),
            F.lit(0.0)), F.lit(0.0)),
        "tacos": div("ads_spend", "revenue"),
        "roas": div("ads_sales_revenue", "ads_spend"),
        "acos": div("ads_spend", "ads_sales_revenue"),
        "workspace_evidence_label": F.when(m >= 3, "Strong").when(m == 2, "Limited")
                                     .otherwise("Insufficient"),
        "pricing_activity_label": F.when(raw <= 2, "Low").when(raw <= 6, "Medium")
                                   .otherwise("High"),
    })
    return out.select(*SUMMARY_COLUMNS)


def daily_dynamics(allocated_wide: DataFrame) -> DataFrame:
    """Per SKU and day: revenue, profit after allocated ads, spend and price."""
    g = (allocated_wide.groupBy(*SKU, "order_date")
         .agg(F.max("currency_code").alias("currency_code"),
              money_sum("revenue").alias("revenue"),
              stable_sum("profit").alias("profit"),
              stable_sum("ads_spend_allocated").alias("ads_spend"),
              F.sum("units").alias("_units")))
    return g.select(*SKU, "order_date", "currency_code", "revenue", "profit", "ads_spend",
                    F.when(F.col("_units") != 0, dbl("revenue") / dbl("_units"))
                     .otherwise(F.lit(0.0)).alias("price"))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes of each SKU between two workspace summaries.

    The advice was followed if the price moved strictly nearer to the earlier
    best revenue price.
    """
    read = {"current_price": "price", "current_revenue_per_day": "revenue_per_day",
            "current_profit_per_day": "profit_per_day", "best_revenue_price": "best_revenue_price"}
    old = before.select(*SKU, F.lit(True).alias("_old"), *[F.col(c).alias(f"previous_{n}") for c, n in read.items()])
    new = after.select(*SKU, F.lit(True).alias("_new"), *[F.col(c).alias(n) for c, n in read.items()])
    advice = F.col("previous_best_revenue_price")
    return old.join(new, SKU, "full").select(
        *SKU, F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").otherwise("kept").alias("change"),
        "previous_price", F.col("price").alias("current_price"), "previous_revenue_per_day", "revenue_per_day",
        "previous_profit_per_day", "profit_per_day", "previous_best_revenue_price", "best_revenue_price",
        (F.abs(F.col("price") - advice) < F.abs(F.col("previous_price") - advice)).alias("followed_advice"))
