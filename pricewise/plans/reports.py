"""Runnable reports: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the report as a DataFrame.

``as_of`` is the reporting date; trailing windows end no later than it.
Nothing is collected: the caller decides how to act on the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_AS_OF, as_date
from pricewise.operators import advertising, decisions, episodes, facts, history, optimization, pooling, pricing, quality, workspace
from pricewise.operators.keys import SKU
from pricewise.plans.run import PricingRun, storing
from pricewise.session import configure, fresh_dir
from pricewise.sources.readers import InputTables, load_inputs


def _run(spark: SparkSession, data_dir: str, as_of) -> PricingRun:
    """A run whose shared frames are each computed once.

    Each view refers to the shared frames several times; without storing
    them the query plan would repeat the whole upstream plan (and re-read
    the order lines, or the day-by-price reduction) for every reference.
    """
    configure(spark)
    return PricingRun.stored(load_inputs(spark, data_dir), as_of or DEFAULT_AS_OF,
                             fresh_dir(spark, "report"))


def _run_at(spark: SparkSession, data_dir: str, day: _dt.date) -> PricingRun:
    """A run as it would have been on ``day``: later sales and ads are unknown."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    return PricingRun(t.orders.filter(F.col("order_date") <= F.lit(day)), t.ads.filter(F.col("report_date") <= F.lit(day)),
                      t.costs, day, materialize=storing(fresh_dir(spark, "report")))


# -- facts -------------------------------------------------------------------

def order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, costed order lines (see ``facts.order_economics``)."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    return facts.order_economics(t.orders, t.costs)


def window_order_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return facts.window_order_lines(t.orders, t.costs, as_of or DEFAULT_AS_OF)


def daily_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return facts.daily_ads(load_inputs(spark, data_dir).ads)


def daily_sku_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return facts.daily_sku_fact(t.orders, t.ads)


def sku_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, None).contribution


# -- all-history reports ------------------------------------------------------

def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return history.orders_enriched(t.orders, t.ads, t.costs)


def daily_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return history.daily_sku(history.enriched_exact(t.orders, t.ads, t.costs))


def lifetime_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return history.lifetime_price_points(history.enriched_exact(t.orders, t.ads, t.costs))


# -- pricing dashboard --------------------------------------------------------

def marketplace_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).markets


def sku_price_points(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).points


def sku_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).skus


def demand_curves(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).curves


def price_grid(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).grid


def price_candidates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).candidates


def best_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).best_wide.select(*pricing.BEST_PRICES_COLUMNS)


def profit_opportunities(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).profit_wide.select(*pricing.PROFIT_COLUMNS)


def product_opportunities(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).products


def dashboard_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).dashboard


# -- product workspace --------------------------------------------------------

def day_price_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).sales


def allocate_ads(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).allocated.select(*workspace.ALLOCATED_COLUMNS)


def price_insights(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).insights.select(*workspace.INSIGHT_COLUMNS)


def response_curves(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).response


def workspace_candidates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).ws_candidates


def current_price(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).current


def workspace_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).ws_summary


def daily_dynamics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).dynamics


# -- advertising --------------------------------------------------------------

def ads_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return advertising.ads_window_totals(load_inputs(spark, data_dir).ads)


def ad_signals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).signals()


def ad_opportunities(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _run(spark, data_dir, as_of).ad_opportunities()


def ads_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return advertising.ads_without_sales(facts.daily_sku_fact(t.orders, t.ads))


# -- input quality ------------------------------------------------------------

def order_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.order_line_validation(load_inputs(spark, data_dir).orders)


def ad_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quality.ad_report_validation(load_inputs(spark, data_dir).ads)


def skus_missing_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    win = facts.window_order_lines(t.orders, t.costs, as_of or DEFAULT_AS_OF)
    return quality.skus_missing_costs(win, t.costs)


# -- price optimization -------------------------------------------------------

def _tested_days(t: InputTables, as_of) -> tuple[DataFrame, DataFrame]:
    """Costed sales and daily ads of SKUs under test, on the days of their tests."""
    return _on_days(t, optimization.test_dates(t.experiments, as_of), "test_start", "test_end")


def _on_days(t: InputTables, spans: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    # Both inputs are cut to the spans, which may take a pass over the lines to find.
    spans = storing(fresh_dir(t.spark, "report"))(spans.select(*SKU, start, end), "spans")
    lines, ads = (optimization.rows_on_days(df, day, spans, start, end) for df, day in ((t.orders, "order_date"), (t.ads, "report_date")))
    return facts.day_price_base(lines, t.costs), facts.daily_ads(ads)


def experiment_outcomes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return optimization.experiment_outcomes(t.experiments, *_tested_days(t, as_of or DEFAULT_AS_OF), as_of or DEFAULT_AS_OF)


def experiment_outcomes_by_connection(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each experiment's results apart for every seller connection."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    return optimization.experiment_outcomes_by_connection(
        t.experiments, *_tested_days(t, as_of or DEFAULT_AS_OF), as_of or DEFAULT_AS_OF)


RECOMMENDATION_READ_COLUMNS = [
    "id", "plan_item_id", "user_id", "marketplace", "sku", "goal", "algorithm_mode", "status",
    "current_price", "recommended_price", "expected_revenue_60d", "expected_profit_60d",
    "created_at",
]

EXPERIMENT_READ_COLUMNS = [
    "id", "recommendation_id", "user_id", "marketplace", "sku", "tested_price",
    "previous_price", "started_at", "ended_at", "status",
]


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest recommendation rows of each SKU (ties all kept)."""
    configure(spark)
    recs = load_inputs(spark, data_dir).recommendations
    return optimization.latest_records(recs, "created_at").select(*RECOMMENDATION_READ_COLUMNS)


def latest_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently started experiment rows of each SKU (ties all kept)."""
    configure(spark)
    exps = load_inputs(spark, data_dir).experiments
    return optimization.latest_records(exps, "started_at").select(*EXPERIMENT_READ_COLUMNS)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    t = load_inputs(spark, data_dir)
    return optimization.integrity_audit(t.plans, t.plan_items, t.recommendations,
                                        t.experiments, t.costs, t.orders)


# -- looking back ---------------------------------------------------------------

def workspace_changes(spark: SparkSession, data_dir: str, earlier=_dt.date(2025, 11, 30), later=None) -> DataFrame:
    """What changed for each SKU between two dates, and whether its price followed the earlier advice."""
    before, after = (_run_at(spark, data_dir, as_date(d)).ws_summary for d in (earlier, later or DEFAULT_AS_OF))
    return workspace.summary_changes(before, after)


def demand_model_backtest(spark: SparkSession, data_dir: str, cutoff=_dt.date(2025, 11, 30), days: int = 30) -> DataFrame:
    """Demand curves from sales up to ``cutoff``, held against the sales of the following days."""
    day = as_date(cutoff)
    run = _run_at(spark, data_dir, day)
    t = load_inputs(spark, data_dir)
    later = t.orders.filter(F.col("order_date").between(F.lit(day + _dt.timedelta(days=1)), F.lit(day + _dt.timedelta(days=days))))
    return pricing.backtest_curves(run.curves, run.points, facts.day_price_base(later, t.costs))


def pooled_demand_curves(spark: SparkSession, data_dir: str, cutoff=_dt.date(2025, 11, 30)) -> DataFrame:
    """A demand curve for every SKU sold in the 60 days up to ``cutoff``, learned from all SKUs' sales until then."""
    configure(spark)
    t, day = load_inputs(spark, data_dir), as_date(cutoff)
    sales = facts.day_price_base(t.orders.filter(F.col("order_date") <= F.lit(day)), t.costs)
    reactions = storing(fresh_dir(spark, "report"))(pooling.sku_reactions(pooling.daily_prices(sales), day), "reactions")
    return pooling.pooled_demand_curves(reactions, pooling.common_reaction(reactions))


def price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of one selling price per SKU, beside the run before it."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    return episodes.price_episodes(facts.day_price_base(t.orders, t.costs))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a SKU's demand moved to a lasting new level."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    return episodes.demand_shifts(facts.day_price_base(t.orders, t.costs), facts.daily_ads(t.ads))


def recommendation_outcomes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each applied recommendation against the 60 days that followed."""
    configure(spark)
    t = load_inputs(spark, data_dir)
    periods = decisions.applied_periods(t.recommendations, as_of or DEFAULT_AS_OF)
    return decisions.recommendation_outcomes(periods, *_on_days(t, periods, "period_start", "period_end"))


def experiment_decisions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whether each tested price did better or worse than the days before, or can't be told from chance."""
    configure(spark)
    t, day = load_inputs(spark, data_dir), as_of or DEFAULT_AS_OF
    tested = facts.kept_lines(t.orders).join(t.experiments.select(*SKU).distinct(), SKU, "left_semi")
    first = tested.groupBy(*SKU).agg(F.min("order_date").alias("first_sale"))
    spans = decisions.compared_days(t.experiments, first, day)
    return decisions.experiment_decisions(t.experiments, *_on_days(t, spans, "baseline_start", "test_end"), first, day)


def ad_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's present ad budget, split anew over the SKUs it advertises."""
    return advertising.ad_budget_plan(sku_contribution(spark, data_dir))
