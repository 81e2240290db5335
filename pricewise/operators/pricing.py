"""Pricing dashboard: price points, SKU evidence, demand curves and the
revenue- and profit-maximizing prices.

All views work on each tenant's trailing window (see
:func:`pricewise.operators.facts.windowed_day_price`), reduced to one row
per SKU connection, day and price. Windows only ever partition by SKU over
price-level rows, which are few per SKU.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_THRESHOLDS, Thresholds
from pricewise.functions import grid
from pricewise.functions.expressions import (
    DOUBLE, confidence, confidence_at_least, day_bits, days_of, dbl, div, exact_stddev, money_sum, round6,
    stable_sum, top_one, unpack,
)
from pricewise.operators.facts import summed_with_text_max, texts_in
from pricewise.operators.keys import CONNECTION, SKU, SKU5, TENANT
from pricewise.sources.schemas import MONEY, MONEY_SUM

ACTIVITY_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def marketplace_metrics(day_price: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per connection and marketplace: trailing sales totals and qualification."""
    bits = day_bits("order_date", t.window_days)
    g = (day_price.groupBy(*CONNECTION)
         .agg(*[F.max(c).alias(c) for c in texts_in(day_price) if c == "currency_code"],
              F.min("order_date").alias("period_start_actual"),
              F.max("order_date").alias("period_end_actual"),
              *[F.bit_or(b).alias(n) for n, b in bits.items()],
              F.sum("units").cast("bigint").alias("units_sold"),
              money_sum("revenue").alias("revenue"),
              F.sum("profit_exact").cast(DOUBLE).alias("profit"))
         .withColumn("days_with_data", days_of(bits)))
    columns = ["period_start_actual", "period_end_actual", "days_with_data", "units_sold", "revenue", "profit"]
    g = g.select(*CONNECTION, *[c for c in g.columns if c == "currency_code"], *columns)
    return g.withColumn("qualified_marketplace",
                        (F.col("days_with_data") >= t.qualify_min_days) &
                        (F.col("units_sold") >= t.qualify_min_units))


def sku_price_points(day_price: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Demand, share and stability of each positive selling price of a SKU.

    Days without a sale at a price are absent, not zero. Shares are of the
    SKU's totals across its connections. The effective and modeling flags
    are decided in integers (see ``confidence_at_least``).
    """
    one = F.lit(1).cast("bigint")
    g = summed_with_text_max(day_price.filter(F.col("price") > 0), [*SKU5, "price"], texts_in(day_price), {
        "days_seen": one, "units_at_price": F.col("units"), "revenue_at_price": F.col("revenue"),
        "_profit": F.col("profit_exact"), "_profit_days": F.when(F.col("profit_exact").isNotNull(), one),
        "_units_sq": F.col("units").cast("decimal(38,0)") * F.col("units")})
    g = g.withColumns({
        "units_at_price": F.col("units_at_price").cast("bigint"), "revenue_at_price": F.col("revenue_at_price").cast(MONEY_SUM),
        "avg_daily_units_at_price": dbl("units_at_price") / F.col("days_seen"),
        "avg_daily_revenue_at_price": dbl("revenue_at_price") / F.col("days_seen"),
        "avg_daily_profit_at_price": dbl("_profit") / F.col("_profit_days")})
    g = g.withColumn("stddev_daily_units_at_price",
                     exact_stddev("days_seen", "units_at_price", "_units_sq"))
    sku_w = Window.partitionBy(*SKU)
    units_share = div("units_at_price", F.sum("units_at_price").over(sku_w))
    stable = confidence_at_least("days_seen", "days_seen", "units_at_price", "_units_sq",
                                 t.dashboard_effective_min_confidence_pct)
    effective = (F.col("units_at_price") > t.dashboard_effective_min_units) & stable
    out = g.withColumns({
        "units_share": units_share,
        "revenue_share": div("revenue_at_price", F.sum("revenue_at_price").over(sku_w)),
        "avg_unit_price_at_price": div("revenue_at_price", "units_at_price"),
        "confidence_per_price": confidence("days_seen", "avg_daily_units_at_price",
                                           "stddev_daily_units_at_price"),
        "is_effective_price_point": effective,
        "is_modeling_price_point": effective & (units_share >= t.dashboard_modeling_min_share),
    })
    return out.select(
        *SKU5, *texts_in(day_price), "price", "days_seen", "units_at_price",
        "revenue_at_price", F.col("_profit").cast(DOUBLE).alias("profit_at_price"),
        "avg_daily_units_at_price", "avg_daily_revenue_at_price", "avg_daily_profit_at_price",
        "stddev_daily_units_at_price", "units_share", "revenue_share",
        "avg_unit_price_at_price", "confidence_per_price", "is_effective_price_point",
        "is_modeling_price_point")


def _by_points(count: Column, values: list) -> Column:
    """Map a point count to ``values[min(max(count, 1), len)] - 1``."""
    expr = F.lit(values[-1])
    for n in range(len(values) - 1, 0, -1):
        expr = F.when(count <= n, F.lit(values[n - 1])).otherwise(expr)
    return expr


def sku_metrics(day_price: DataFrame, points: DataFrame,
                t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per SKU connection: trailing totals, price activity and evidence.

    Totals include non-positive prices; the price counts and range do not.
    Point counts come from :func:`sku_price_points` rows of the same user,
    marketplace and SKU.
    """
    bits = day_bits("order_date", t.window_days)
    g = summed_with_text_max(day_price, SKU5, texts_in(day_price), {
        "order_lines": F.col("lines"), "units_sold": F.col("units"), "revenue": F.col("revenue"),
        "profit": F.col("profit_exact"), "_complete": F.col("complete_any").cast("bigint")}, bits)
    # Each positive price of a SKU connection is one row of the points.
    prices = points.groupBy(*[F.col(k).alias(f"_{k}") for k in SKU5]).agg(
        F.count("price").alias("_prices"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    g = (g.join(prices, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SKU5)), "left")
         .select(*SKU5, *texts_in(day_price), F.col("order_lines").cast("bigint").alias("order_lines"),
                 days_of(bits).alias("days_with_data"), F.col("units_sold").cast("bigint").alias("units_sold"),
                 F.col("revenue").cast(MONEY_SUM).alias("revenue"), dbl("profit").alias("profit"),
                 F.coalesce("_prices", F.lit(0)).cast("bigint").alias("raw_unique_prices"),
                 F.col("min_price").cast(MONEY).alias("min_price"), F.col("max_price").cast(MONEY).alias("max_price"),
                 (F.col("_complete") > 0).alias("has_complete_costs")))
    counts = (points.groupBy(*SKU)
              .agg(F.count_if("is_effective_price_point").alias("effective_price_points"),
                   F.count_if("is_modeling_price_point").alias("modeling_price_points")))
    j = g.join(counts, SKU, "left")
    e = F.coalesce(F.col("effective_price_points"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("modeling_price_points"), F.lit(0)).cast("bigint")
    days, units = F.col("days_with_data"), F.col("units_sold")
    full_d, full_u = t.evidence_full_days, t.evidence_full_units
    # 15 × evidence score, in integers: 9·M_score + 5·min(days, 60) + min(units, 300)
    # (with the default saturation points); the label is decided on it exactly.
    modeling_score = _by_points(m, [0, 40, 70, 90, 100])
    evidence15 = (modeling_score * 9 + F.least(days, F.lit(full_d)) * (300 // full_d)
                  + F.least(units, F.lit(full_u)) * (300 // full_u)) if (
        300 % full_d == 0 and 300 % full_u == 0) else None
    days_score = F.least(F.lit(100.0), dbl(days) * 100.0 / full_d)
    volume_score = F.least(F.lit(100.0), dbl(units) * 100.0 / full_u)
    if evidence15 is not None:
        score = dbl(evidence15) / 15.0
        label = (F.when(evidence15 < 600, "Insufficient").when(evidence15 < 900, "Low")
                 .when(evidence15 < 1200, "Medium").otherwise("High"))
    else:
        score = modeling_score * 0.6 + days_score * 0.2 + volume_score * 0.2
        label = (F.when(score < 40, "Insufficient").when(score < 60, "Low")
                 .when(score < 80, "Medium").otherwise("High"))
    activity = F.least(F.greatest(e, F.lit(1)), F.lit(5)).cast("int")
    avg_unit_price = div("revenue", "units_sold")
    return j.select(
        *SKU5, *texts_in(day_price), "order_lines", "days_with_data", "units_sold",
        "revenue", "profit", (dbl(units) / 2).alias("units_per_30_days"),
        avg_unit_price.alias("avg_unit_price"), "raw_unique_prices", "min_price", "max_price",
        "has_complete_costs", e.alias("effective_price_points"),
        m.alias("modeling_price_points"),
        (div(dbl(F.col("max_price") - F.col("min_price")), avg_unit_price) * 100)
        .alias("price_range_pct"),
        activity.alias("pricing_activity_score"),
        F.element_at(F.array(*[F.lit(x) for x in ACTIVITY_LABELS]), activity)
        .alias("pricing_activity_label"),
        modeling_score.cast("int").alias("modeling_points_score"),
        days_score.alias("days_score"), volume_score.alias("volume_score"),
        score.alias("pricing_evidence_score"),
        _by_points(m, [0.50, 0.70, 0.85, 1.00]).cast(DOUBLE).alias("benchmark_confidence"),
        ((days >= t.qualify_min_days) & (units >= t.qualify_min_units)).alias("qualified"),
        label.alias("pricing_evidence_label"))


def demand_curves(points: DataFrame, skus: DataFrame, markets: DataFrame,
                  t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Least-squares line of mean daily units on price per qualified SKU.

    Uses the modeling points of qualified SKUs in qualified marketplaces
    (each qualifying match contributes its points), and needs two or more.
    """
    q_skus = skus.filter(F.col("qualified")).select(*SKU)
    q_markets = markets.filter(F.col("qualified_marketplace")).select(*TENANT)
    pts = (points.filter(F.col("is_modeling_price_point"))
           .join(q_skus, SKU, "inner").join(q_markets, TENANT, "inner"))
    price = dbl("price")
    g = (pts.groupBy(*SKU5)
         .agg(F.count(F.lit(1)).alias("modeling_price_points"),
              F.regr_slope(dbl("avg_daily_units_at_price"), price).alias("demand_slope"),
              F.regr_intercept(dbl("avg_daily_units_at_price"), price).alias("demand_intercept"),
              F.min("price").alias("min_modeling_price"),
              F.max("price").alias("max_modeling_price"),
              F.max(F.struct(F.col("avg_daily_revenue_at_price"), F.col("price")))
               .getField("price").alias("best_observed_price"))
         .filter(F.col("modeling_price_points") >= 2))
    return g.select(
        *SKU5, "modeling_price_points", "demand_slope", "demand_intercept",
        "min_modeling_price", "max_modeling_price", "best_observed_price",
        grid.candidate_count(F.col("modeling_price_points")).alias("modeled_candidate_count"),
        grid.price_step("min_modeling_price", "max_modeling_price",
                        t.grid_min_step, t.grid_step_fraction).alias("price_step"))


def backtest_curves(curves: DataFrame, points: DataFrame, sales: DataFrame) -> DataFrame:
    """How well each demand curve predicts later daily sales.

    ``sales`` are daily sales by price (see ``facts.day_price_base``) from after
    the dates that ``curves`` and ``points`` were made from. The flat error is
    that of one prediction for every price: the mean over the modeling points.
    """
    def matched(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
        same = [a[k].eqNullSafe(b[k]) for k in SKU5]
        return a.join(b, same, how).select(a["*"], *[b[c] for c in b.columns if c not in SKU5])

    flat = (points.filter(F.col("is_modeling_price_point")).groupBy(*SKU5)
            .agg((F.sum("units_at_price") / F.sum("days_seen")).alias("_flat")))
    tested = sales.filter(F.col("price") > 0).select(*SKU5, "price", "units")
    line = ["demand_slope", "demand_intercept", "min_modeling_price", "max_modeling_price"]
    j = matched(matched(curves.select(*SKU5, *line), flat, "left"), tested, "left")
    fitted = F.col("demand_intercept") + F.col("demand_slope") * dbl("price")
    predicted = F.when(fitted.isNotNull(), F.greatest(fitted, F.lit(0.0)))
    outside = (F.col("price") < F.col("min_modeling_price")) | (F.col("price") > F.col("max_modeling_price"))

    def total(c):
        return F.sum(c.cast("decimal(28,9)")).cast(DOUBLE)

    g = j.groupBy(*SKU5, *line).agg(
        F.count("price").alias("test_price_days"), F.count_if(outside).alias("outside_range_days"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("actual_units"), total(predicted).alias("_predicted"),
        total(F.abs(predicted - F.col("units"))).alias("_error"), total(F.abs(F.col("_flat") - F.col("units"))).alias("_flat_error"))
    days = F.col("test_price_days")
    return g.select(
        *SKU5, "demand_slope", "demand_intercept", "test_price_days", "outside_range_days", "actual_units",
        F.when(F.col("demand_slope").isNotNull(), F.coalesce("_predicted", F.lit(0.0))).alias("predicted_units"),
        F.when(days > 0, F.col("_error") / days).alias("mean_abs_error"),
        F.when(days > 0, F.col("_flat_error") / days).alias("flat_abs_error"))


def price_grid(curves: DataFrame) -> DataFrame:
    """Distinct positive trial prices per fitted SKU, with their range."""
    lo, hi, best = F.col("min_modeling_price"), F.col("max_modeling_price"), F.col("best_observed_price")
    rng = (F.when(best == hi, F.lit(grid.ABOVE)).when(best == lo, F.lit(grid.BELOW))
           .otherwise(F.lit(grid.BETWEEN)))
    g = grid.explode_grid(curves.select(*SKU5, "min_modeling_price", "max_modeling_price",
                                        "best_observed_price", "modeled_candidate_count"),
                          "min_modeling_price", "max_modeling_price",
                          "modeled_candidate_count", rng)
    return g.select(*SKU5, "candidate_price", "grid_range").dropDuplicates(SKU5 + ["candidate_price"])


CURVE_COLUMNS = ["demand_slope", "demand_intercept", "modeling_price_points",
                 "min_modeling_price", "max_modeling_price", "price_step",
                 "modeled_candidate_count"]


def price_candidates(points: DataFrame, curves: DataFrame, grid_prices: DataFrame,
                     t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Observed and modeled candidate prices with daily and window projections.

    Observed rows carry the measured daily means of every modeling point of
    the SKU; modeled rows predict units from the curve, floored at 0. Window
    values scale the daily value by the window length.
    """
    days = float(t.window_days)
    c = curves.select(*SKU5, *CURVE_COLUMNS)
    obs_pts = (points.filter(F.col("is_modeling_price_point"))
               .select(*SKU, F.col("price").alias("candidate_price"),
                       F.col("avg_daily_units_at_price").alias("expected_daily_units"),
                       F.col("avg_daily_revenue_at_price").alias("expected_daily_revenue"),
                       F.col("avg_daily_profit_at_price").alias("expected_daily_profit")))
    observed = c.join(obs_pts, SKU, "inner").withColumns({
        "candidate_type": F.lit("observed"), "source_observed_price": F.col("candidate_price")})
    units = F.greatest(F.col("demand_intercept") + F.col("demand_slope") * dbl("candidate_price"),
                       F.lit(0.0))
    # Connections and marketplace ids may be NULL and still belong together.
    g = grid_prices.select(*[F.col(k).alias(f"_{k}") for k in SKU5], "candidate_price")
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SKU5))
    modeled = c.join(g, same, "inner").drop(*[f"_{k}" for k in SKU5]).withColumns({
        "candidate_type": F.lit("modeled"), "expected_daily_units": units,
        "expected_daily_revenue": dbl("candidate_price") * units,
        "expected_daily_profit": F.lit(None).cast(DOUBLE),
        "source_observed_price": F.lit(None).cast(MONEY)})
    cols = [*SKU5, "candidate_type", "candidate_price", "expected_daily_units",
            "expected_daily_revenue", "expected_daily_profit"]
    both = observed.select(*cols, "source_observed_price", *CURVE_COLUMNS).unionByName(
        modeled.select(*cols, "source_observed_price", *CURVE_COLUMNS))
    return both.select(
        *cols,
        (F.col("expected_daily_units") * days).alias("expected_units_60d"),
        (F.col("expected_daily_revenue") * days).alias("expected_revenue_60d"),
        (F.col("expected_daily_profit") * days).alias("expected_profit_60d"),
        "source_observed_price", *CURVE_COLUMNS)


def _mean_evidence() -> Column:
    """Mean evidence score, rounded half up to 2 places in integers: every
    score is a whole number of fifteenths, which doubles cannot hold."""
    total = F.sum(F.round(dbl("pricing_evidence_score") * 15).cast("bigint"))
    parts = 15 * F.count("pricing_evidence_score")
    return F.when(parts > 0, F.floor((200 * total + parts) / (2 * parts)).cast(DOUBLE) / 100)


def _modeled_first(type_col: str = "candidate_type") -> Column:
    return F.when(F.col(type_col) == "modeled", F.lit(1)).otherwise(F.lit(0))


def qualified_skus(skus: DataFrame, markets: DataFrame) -> DataFrame:
    """Qualified SKU rows of qualified tenants (each tenant match yields a row)."""
    q_markets = markets.filter(F.col("qualified_marketplace")).select(*TENANT)
    return skus.filter(F.col("qualified")).join(q_markets, TENANT, "inner")


def best_revenue_candidates(candidates: DataFrame) -> DataFrame:
    """Per SKU: the candidate with the highest expected window revenue.

    Revenue is compared at 6 places; ties go to modeled rows, then to the
    lower price. Chosen by an aggregate, so no SKU is sorted in one task.
    """
    agg, names = top_one(
        [round6("expected_revenue_60d"), _modeled_first(), -F.col("candidate_price")],
        {"best_revenue_candidate_type": F.col("candidate_type"),
         "best_revenue_price": F.col("candidate_price"),
         "best_revenue_expected_units_60d": F.col("expected_units_60d"),
         "best_modeled_revenue_60d": F.col("expected_revenue_60d")})
    return candidates.groupBy(*SKU).agg(agg.alias("_top")).select(*SKU, *unpack("_top", names))


def best_prices_wide(skus: DataFrame, markets: DataFrame, candidates: DataFrame,
                     t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """:func:`best_prices` plus the SKU columns later views need."""
    rows = qualified_skus(skus, markets)
    j = rows.join(best_revenue_candidates(candidates), SKU, "left")
    has = F.col("best_revenue_candidate_type").isNotNull()
    current = dbl("revenue")
    raw = F.when(has, F.greatest(F.col("best_modeled_revenue_60d") - current, F.lit(0.0))) \
           .otherwise(current * t.benchmark_share)
    final = F.when(has, raw).otherwise(raw * F.col("benchmark_confidence"))
    return j.withColumns({
        "current_revenue_60d": F.col("revenue").cast(MONEY_SUM),
        "current_profit_60d": F.col("profit"),
        "revenue_opportunity_method": F.when(has, "model_based").otherwise("benchmark_25pct"),
        "raw_revenue_opportunity_60d": raw,
        "revenue_opportunity_60d": final,
        "revenue_opportunity_status": F.when(has, "model_based").otherwise("benchmark_estimate"),
    })


BEST_PRICES_COLUMNS = [
    *SKU5, "current_revenue_60d", "current_profit_60d", "pricing_activity_score",
    "pricing_activity_label", "pricing_evidence_score", "pricing_evidence_label",
    "benchmark_confidence", "best_revenue_candidate_type", "best_revenue_price",
    "best_revenue_expected_units_60d", "best_modeled_revenue_60d",
    "revenue_opportunity_method", "raw_revenue_opportunity_60d", "revenue_opportunity_60d",
    "revenue_opportunity_status",
]


def best_prices(skus: DataFrame, markets: DataFrame, candidates: DataFrame,
                t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Revenue-maximizing price and window revenue opportunity per qualified SKU.

    Without a fitted model the opportunity is a benchmark share of revenue,
    scaled by the SKU's benchmark confidence.
    """
    return best_prices_wide(skus, markets, candidates, t).select(*BEST_PRICES_COLUMNS)


def window_profit(revenue, units, cogs, fba, pct, spend) -> Column:
    """Profit after costs and ad spend; NULL without complete costs."""
    r, u = dbl(revenue), dbl(units)
    return (r - u * (dbl(cogs) + dbl(fba)) - r * dbl(pct) / 100.0 - dbl(spend))


def _complete(prefix: str = "") -> Column:
    return (F.col(f"{prefix}cogs").isNotNull() & F.col(f"{prefix}fba_fee").isNotNull() &
            F.col(f"{prefix}amazon_fee_percent").isNotNull())


COST_SCENARIO = ["cogs", "fba_fee", "amazon_fee_percent", "ads_spend_60d"]


def profit_scored(scenarios: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every candidate price of a SKU with ``_profit``, its highest profit over the SKU's cost rows.

    ``scenarios`` holds SKU keys with ``cogs``, ``fba_fee``,
    ``amazon_fee_percent`` and ``ads_spend_60d``; a key may have several rows.
    The profit is NULL if no row has complete costs.
    """
    profit = F.when(_complete(), window_profit("expected_revenue_60d", "expected_units_60d", "cogs", "fba_fee",
                                               "amazon_fee_percent", "ads_spend_60d"))
    known = scenarios.select(*SKU, *COST_SCENARIO).distinct()
    offers = ["candidate_type", "candidate_price", "expected_revenue_60d", "expected_units_60d"]
    return (candidates.select(*SKU, *offers).join(known, SKU, "left").groupBy(*SKU, *offers)
            .agg(F.max(profit).alias("_profit")))


def best_profit_candidates(scenarios: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per SKU: the candidate with the highest profit over all its cost rows.

    Profit is compared at 6 places, NULLs last, then modeled first, then the lower price.
    """
    agg, names = top_one(
        [round6("_profit"), _modeled_first(), -F.col("candidate_price")],
        {"best_profit_candidate_type": F.col("candidate_type"),
         "best_profit_price": F.col("candidate_price"),
         "best_modeled_profit_60d": F.col("_profit")})
    return (profit_scored(scenarios, candidates).groupBy(*SKU).agg(agg.alias("_top"))
            .select(*SKU, *unpack("_top", names)))


def profit_opportunities_wide(best_wide: DataFrame, candidates: DataFrame, costs: DataFrame,
                              contribution: DataFrame) -> DataFrame:
    """:func:`profit_opportunities` with the cost and actual columns kept."""
    cost = costs.select(*SKU, "cogs", "fba_fee", "amazon_fee_percent")
    contrib = contribution.select(*SKU, F.col("revenue").alias("_c_revenue"),
                                  F.col("units_sold").alias("_c_units"),
                                  F.col("ads_spend").alias("_c_spend"))
    base = (best_wide.select(*SKU5, "current_revenue_60d", "units_sold",
                             "revenue_opportunity_60d")
            .join(cost, SKU, "left").join(contrib, SKU, "left"))
    actual_rev = F.coalesce(F.when(F.col("_c_revenue") != 0, F.col("_c_revenue")),
                            F.col("current_revenue_60d"))
    actual_units = F.coalesce(F.when(F.col("_c_units") != 0, F.col("_c_units")),
                              F.col("units_sold"))
    complete = _complete()
    spend = F.coalesce(F.col("_c_spend"), F.lit(0)).cast(MONEY_SUM)
    rev, units = actual_rev.cast(MONEY_SUM), actual_units.cast("bigint")
    exact_profit = (rev - units * (F.col("cogs") + F.col("fba_fee"))
                    - rev * F.col("amazon_fee_percent") / F.lit(100) - spend)
    base = base.withColumns({
        "actual_revenue_60d": rev, "actual_units_60d": units, "ads_spend_60d": spend,
        "has_complete_cost_data": complete,
        "current_profit_60d": F.when(complete, exact_profit.cast(DOUBLE))})
    best = best_profit_candidates(base, candidates)
    j = base.join(best, SKU, "left")
    p = dbl("actual_revenue_60d") / dbl("actual_units_60d")
    margin = (p - dbl("cogs") - dbl("fba_fee") - p * dbl("amazon_fee_percent") / 100.0) / p
    fallback_ok = (F.col("has_complete_cost_data") & F.col("current_profit_60d").isNotNull() &
                   (F.col("actual_revenue_60d") > 0) & (F.col("revenue_opportunity_60d") > 0) &
                   (F.col("actual_units_60d") > 0))
    opp = (F.when(F.col("best_modeled_profit_60d").isNotNull() &
                  F.col("current_profit_60d").isNotNull(),
                  F.greatest(F.col("best_modeled_profit_60d") - F.col("current_profit_60d"),
                             F.lit(0.0)))
           .when(fallback_ok, F.col("revenue_opportunity_60d") *
                 F.greatest(F.when(fallback_ok, margin), F.lit(0.0))))
    return j.withColumn("profit_opportunity_60d", opp)


PROFIT_COLUMNS = [
    *SKU5, "current_revenue_60d", "current_profit_60d", "ads_spend_60d",
    "has_complete_cost_data", "best_profit_candidate_type", "best_profit_price",
    "best_modeled_profit_60d", "revenue_opportunity_60d", "profit_opportunity_60d",
]


def profit_opportunities(best_wide: DataFrame, candidates: DataFrame, costs: DataFrame,
                         contribution: DataFrame) -> DataFrame:
    """Profit-maximizing price after costs and ad spend, and the profit gap.

    Actual revenue and units come from the SKU contribution (cancelled lines
    included), falling back to the dashboard's values when NULL or zero.
    Every candidate is scored with the SKU's costs and ad spend held fixed.
    """
    return profit_opportunities_wide(best_wide, candidates, costs, contribution).select(
        *PROFIT_COLUMNS)


def _joined_profit(best_wide: DataFrame, profit: DataFrame) -> DataFrame:
    p = profit.select(*SKU, F.col("current_profit_60d").alias("_p_current_profit"),
                      F.col("profit_opportunity_60d").alias("_p_profit_opportunity"),
                      F.col("has_complete_cost_data").alias("_p_complete"))
    return best_wide.join(p, SKU, "left")


PRODUCT_COLUMNS = [
    *SKU5, "asin", "currency_code", "current_revenue_60d", "revenue_opportunity_60d",
    "current_profit_60d", "profit_opportunity_60d", "has_complete_cost_data",
    "pricing_activity_label", "pricing_evidence_score", "pricing_evidence_label",
]


def product_opportunities(best_wide: DataFrame, profit: DataFrame) -> DataFrame:
    """Per-product list: revenue and profit now, and their opportunities."""
    j = _joined_profit(best_wide, profit)
    return j.select(
        *SKU5, "asin", "currency_code", "current_revenue_60d", "revenue_opportunity_60d",
        F.col("_p_current_profit").alias("current_profit_60d"),
        F.col("_p_profit_opportunity").alias("profit_opportunity_60d"),
        F.col("_p_complete").alias("has_complete_cost_data"),
        "pricing_activity_label", "pricing_evidence_score", "pricing_evidence_label")


def dashboard_summary(best_wide: DataFrame, profit: DataFrame) -> DataFrame:
    """Marketplace KPI rollup of qualified SKUs.

    Very High activity has no count of its own, so the activity counts can
    total less than ``qualified_skus``.
    """
    j = _joined_profit(best_wide, profit)
    act, ev = F.col("pricing_activity_label"), F.col("pricing_evidence_label")
    return (j.groupBy(*CONNECTION)
            .agg(*[F.max(c).alias(c) for c in texts_in(best_wide) if c == "currency_code"],
                 F.count(F.lit(1)).alias("qualified_skus"),
                 money_sum("current_revenue_60d").alias("qualified_revenue_60d"),
                 stable_sum(F.coalesce(F.col("_p_current_profit"), F.lit(0.0))).alias("qualified_profit_60d"),
                 F.round(F.avg(dbl("pricing_activity_score")), 2).alias("avg_pricing_activity_score"),
                 _mean_evidence().alias("avg_pricing_evidence_score"),
                 F.count_if(act == "Very Low").alias("very_low_activity_skus"),
                 F.count_if(act == "Low").alias("low_activity_skus"),
                 F.count_if(act == "Medium").alias("medium_activity_skus"),
                 F.count_if(act == "High").alias("high_activity_skus"),
                 F.count_if(ev == "Insufficient").alias("insufficient_evidence_skus"),
                 F.count_if(ev == "Low").alias("low_evidence_skus"),
                 F.count_if(ev == "Medium").alias("medium_evidence_skus"),
                 F.count_if(ev == "High").alias("high_evidence_skus"),
                 stable_sum("revenue_opportunity_60d").alias("revenue_opportunity_60d"),
                 stable_sum(F.coalesce(F.col("_p_profit_opportunity"), F.lit(0.0))).alias("profit_opportunity_60d"),
                 F.count_if(F.col("revenue_opportunity_60d") > 0).alias("opportunity_skus"),
                 F.count_if(F.col("revenue_opportunity_method") == "model_based").alias("model_based_skus"),
                 F.count_if(F.col("revenue_opportunity_method") == "benchmark_25pct").alias("benchmark_skus"),
                 F.count_if(F.coalesce(F.col("_p_complete"), F.lit(False))).alias("products_with_costs"),
                 F.count_if(~F.coalesce(F.col("_p_complete"), F.lit(False))).alias("products_missing_costs")))
