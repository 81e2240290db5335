"""Runnable jobs: each takes a session and the folder holding the input
tables, runs the job against a new store folder under the cluster's shared
folder (``spark.checkpoint.dir``), and returns what the
job stored, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricewise.config import DEFAULT_AS_OF, stamp_after
from pricewise.operators import optimization
from pricewise.plans import jobs
from pricewise.plans.run import PricingRun
from pricewise.session import configure, fresh_dir
from pricewise.sources import store as st
from pricewise.sources.readers import load_inputs

DASHBOARD_SUMMARY_READ = [
    "user_id", "seller_connection_id", "marketplace", "marketplace_id", "qualified_skus",
    "qualified_revenue_60d", "qualified_profit_60d", "revenue_opportunity_60d",
    "profit_opportunity_60d", "opportunity_skus", "model_based_skus", "benchmark_skus",
]
WORKSPACE_SUMMARY_READ = [
    "user_id", "marketplace", "sku", "current_price", "revenue", "profit",
    "best_revenue_price", "best_profit_price", "revenue_opportunity", "profit_opportunity",
    "workspace_evidence_label", "pricing_activity_label",
]
AD_OPPORTUNITY_READ = [
    "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku", "ads_spend_60d",
    "roas", "tacos", "additional_ads_spend_60d", "ads_revenue_opportunity_60d",
    "ads_opportunity_type",
]
LATEST_PRICE_POINT_READ = [
    "user_id", "marketplace", "sku", "price", "units_60d", "orders_60d", "active_days",
    "revenue_60d", "demand_confidence", "is_effective", "is_modeling_point", "calculated_at",
]
EXPERIMENT_TABLE_READ = [
    "id", "recommendation_id", "user_id", "marketplace", "sku", "tested_price", "started_at",
    "ended_at", "status", "units", "orders", "revenue", "profit", "ads_spend",
    "discount_contaminated", "validity_score", "updated_at",
]


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    src = load_inputs(spark, data_dir)
    return jobs.load_table(spark, src.path(name), name, f"{fresh_dir(spark, 'load')}/{name}")


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order line table, every row as read."""
    return _load(spark, data_dir, "order_lines")


def load_ad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "ad_reports")


def load_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "product_costs")


def refresh_dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild the stored dashboard; returns its stored summary."""
    configure(spark)
    store = fresh_dir(spark, "store")
    v = jobs.refresh_dashboard_snapshot(spark, load_inputs(spark, data_dir), store,
                                        as_of or DEFAULT_AS_OF)
    return st.read_snapshot(spark, store, jobs.DASHBOARD, "summary", v).select(
        *DASHBOARD_SUMMARY_READ)


def refresh_workspace_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild the stored workspace; returns its stored SKU summary."""
    configure(spark)
    store = fresh_dir(spark, "store")
    v = jobs.refresh_workspace_snapshot(spark, load_inputs(spark, data_dir), store,
                                        as_of or DEFAULT_AS_OF)
    return st.read_snapshot(spark, store, jobs.WORKSPACE, "summary", v).select(
        *WORKSPACE_SUMMARY_READ)


def refresh_ad_opportunities(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Store the dashboard, then size ad opportunities from the stored list."""
    configure(spark)
    store = fresh_dir(spark, "store")
    inputs = load_inputs(spark, data_dir)
    jobs.refresh_dashboard_snapshot(spark, inputs, store, as_of or DEFAULT_AS_OF)
    return jobs.refresh_ad_opportunities(spark, inputs.ads, store).select(*AD_OPPORTUNITY_READ)


def nightly_refresh(spark: SparkSession, data_dir: str, as_of=None, at=None) -> DataFrame:
    configure(spark)
    return jobs.nightly_refresh(spark, data_dir, fresh_dir(spark, "store"),
                                as_of or DEFAULT_AS_OF, at)


def dashboard_history_backfill(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Dashboard summaries at the last day of each of the five months up to
    the reporting date."""
    configure(spark)
    dates = dates or jobs.month_ends(DEFAULT_AS_OF, 5)
    return jobs.dashboard_history_backfill(spark, load_inputs(spark, data_dir), dates,
                                           work_dir=fresh_dir(spark, "backfill"))


def price_point_snapshot(spark: SparkSession, data_dir: str, as_of=None, at=None) -> DataFrame:
    """Append one snapshot to a new history table; returns its rows."""
    configure(spark)
    as_of = as_of or DEFAULT_AS_OF
    run = PricingRun.stored(load_inputs(spark, data_dir), as_of, fresh_dir(spark, "work"))
    return jobs.append_price_point_snapshot(spark, run, fresh_dir(spark, "store"),
                                            at or stamp_after(as_of))


def latest_price_points(spark: SparkSession, data_dir: str, stamps=None) -> DataFrame:
    """Build a price point history at several stamps (each with the day
    before as reporting date), then read the newest rows per SKU."""
    configure(spark)
    if stamps is None:
        last = stamp_after(DEFAULT_AS_OF)
        stamps = [_months_before(last, 3), _months_before(last, 2), last]
    store = fresh_dir(spark, "store")
    inputs = load_inputs(spark, data_dir)
    for at in stamps:
        as_of = (at - _dt.timedelta(days=1)).date()
        run = PricingRun.stored(inputs, as_of, fresh_dir(spark, "work"))
        jobs.append_price_point_snapshot(spark, run, store, at)
    history = spark.read.parquet(f"{store}/price_point_history").drop("snapshot")
    return optimization.latest_records(history, "calculated_at").select(*LATEST_PRICE_POINT_READ)


def _months_before(at: _dt.datetime, months: int) -> _dt.datetime:
    m = at.month - months
    y = at.year + (m - 1) // 12
    m = (m - 1) % 12 + 1
    return at.replace(year=y, month=m)


def plan_recommendations(spark: SparkSession, data_dir: str, as_of=None, at=None) -> DataFrame:
    """Append this run's recommendations to a new table; returns them."""
    configure(spark)
    as_of = as_of or DEFAULT_AS_OF
    inputs = load_inputs(spark, data_dir)
    run = PricingRun.stored(inputs, as_of, fresh_dir(spark, "work"))
    recs = jobs.append_recommendations(spark, run, inputs.plans, inputs.plan_items,
                                       fresh_dir(spark, "store"), at or stamp_after(as_of))
    return recs.select(*optimization.RECOMMENDATION_COLUMNS)


def update_experiment_results(spark: SparkSession, data_dir: str, as_of=None, at=None) -> DataFrame:
    configure(spark)
    return jobs.update_experiment_results(spark, load_inputs(spark, data_dir),
                                          fresh_dir(spark, "store"), as_of or DEFAULT_AS_OF,
                                          at).select(*EXPERIMENT_TABLE_READ)


def merge_order_line_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order line table, as one batch, into a new current-state table."""
    configure(spark)
    return jobs.merge_order_line_imports(spark, load_inputs(spark, data_dir).orders,
                                         fresh_dir(spark, "store"))


def split_invalid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return jobs.split_invalid_order_lines(spark, load_inputs(spark, data_dir).orders,
                                          fresh_dir(spark, "store"))


def start_price_experiments(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Open experiments for applied recommendations that nothing tests yet."""
    return jobs.start_price_experiments(spark, load_inputs(spark, data_dir), fresh_dir(spark, "store"),
                                        at or stamp_after(DEFAULT_AS_OF))


def repair_plan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plan tables without orphaned references; one row per input row."""
    return jobs.repair_plan_references(spark, load_inputs(spark, data_dir), fresh_dir(spark, "store"))


def unify_sku_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order lines and ad reports under one spelling per SKU; one row per spelling with another alike."""
    return jobs.unify_sku_spellings(spark, load_inputs(spark, data_dir), fresh_dir(spark, "store"))
