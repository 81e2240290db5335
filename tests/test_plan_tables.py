"""Experiments, repaired references, backtests and files of a folder, on small tables (all rows made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricewise.operators import facts, pricing, workspace
from pricewise.plans import jobs
from pricewise.session import fresh_dir
from pricewise.sources import schemas
from pricewise.sources.readers import SchemaMismatch, read_orders
from tests.builders import MKT, USER, day, frames, golden

TS = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def recommendation(i, sku, status="applied", mode="model", price="9.00", item="i1", days=0):
    row = dict.fromkeys(schemas.PRICE_RECOMMENDATIONS.names)
    row.update(id=i, plan_item_id=item, user_id=USER, marketplace=MKT, sku=sku, goal="revenue", algorithm_mode=mode,
               status=status, recommended_price=price and D(price), created_at=TS + dt.timedelta(days=days))
    return tuple(row.values())


def experiment(i, sku, rec=None, status="completed", item="i1", start=TS, end=None, price="9.00"):
    return (i, rec, item, USER, MKT, sku, None, None, "revenue", D(price), None, start, end, status, start, start)


def test_experiments_start_once(spark):
    recs = [recommendation(5, "A"), recommendation(6, "A", days=1), recommendation(7, "B", mode="hold"),
            recommendation(8, "C"), recommendation(9, "D"), recommendation(10, "E", price=None),
            recommendation(11, "F", status="new")]
    inputs = SimpleNamespace(recommendations=spark.createDataFrame(recs, schemas.PRICE_RECOMMENDATIONS),
                             experiments=spark.createDataFrame([experiment(40, "C", rec=8), experiment(41, "D", status="running")],
                                                               schemas.PRICE_EXPERIMENTS))
    store = fresh_dir(spark, "store")
    rows = jobs.start_price_experiments(spark, inputs, store, TS).collect()
    assert [(r.recommendation_id, r.sku, r.status, r.tested_price) for r in rows] == [(6, "A", "running", D("9.00"))]
    assert rows[0].id > 41
    assert jobs.start_price_experiments(spark, inputs, store, TS).count() == 0


def test_references_are_repaired(spark):
    def item(i, plan):
        return (i, plan, USER, MKT, "A", None, None, "revenue", D(10), D(15), "active", TS, TS)

    inputs = SimpleNamespace(
        plans=spark.createDataFrame([("p", USER, "paused", "revenue", D(10), D(15), TS, TS)], schemas.OPTIMIZATION_PLANS),
        plan_items=spark.createDataFrame([item("i1", "p"), item("i2", "gone")], schemas.OPTIMIZATION_PLAN_ITEMS),
        recommendations=spark.createDataFrame([recommendation(1, "A"), recommendation(2, "A", item="i2"),
                                               recommendation(3, "A", item=None)], schemas.PRICE_RECOMMENDATIONS),
        experiments=spark.createDataFrame([experiment(1, "A", rec=1), experiment(2, "A", rec=2), experiment(3, "A", item="i2"),
                                           experiment(4, "A", rec=None, item=None)], schemas.PRICE_EXPERIMENTS))
    found = {(r.table_name, r.row_id): r.action for r in jobs.repair_plan_references(spark, inputs, fresh_dir(spark, "store")).collect()}
    assert len(found) == 10
    assert {k: v for k, v in found.items() if v != "kept"} == {
        ("optimization_plan_items", "i2"): "removed", ("price_recommendations", "2"): "removed",
        ("price_experiments", "2"): "cleared", ("price_experiments", "3"): "removed"}


def test_backtest_of_a_known_line(spark):
    keys = (USER, None, MKT, None, "A")
    names = "user_id string, seller_connection_id string, marketplace string, marketplace_id string, sku string"
    curve = spark.createDataFrame([(*keys, -2.0, 30.0, D("10.00"), D("12.00"))], f"{names}, demand_slope double, "
                                  "demand_intercept double, min_modeling_price decimal(10,2), max_modeling_price decimal(10,2)")
    points = spark.createDataFrame([(*keys, True, 160, 20)], f"{names}, is_modeling_price_point boolean, units_at_price long, days_seen long")
    sales = spark.createDataFrame([(*keys, D("11.00"), 9), (*keys, D("16.00"), 2)], f"{names}, price decimal(10,2), units long")
    r = pricing.backtest_curves(curve, points, sales).first()
    assert (r.test_price_days, r.outside_range_days, r.actual_units, r.predicted_units) == (2, 1, 11, 8.0)
    assert (r.mean_abs_error, r.flat_abs_error) == (1.5, 3.5)


def test_changes_between_summaries(spark):
    names = ("user_id string, marketplace string, sku string, current_price decimal(10,2), current_revenue_per_day double, "
             "current_profit_per_day double, best_revenue_price decimal(10,2)")
    before = spark.createDataFrame([("u", "US", s, D(p), 1.0, 1.0, D(9)) for s, p in (("a", 12), ("b", 12), ("c", 12))], names)
    after = spark.createDataFrame([("u", "US", s, D(p), 2.0, 1.0, D(9)) for s, p in (("a", 10), ("b", 6), ("d", 5))], names)
    found = {r.sku: (r.change, r.followed_advice) for r in workspace.summary_changes(before, after).collect()}
    assert found == {"a": ("kept", True), "b": ("kept", False), "c": ("gone", None), "d": ("new", None)}


def test_a_bad_file_of_a_folder_is_named(spark):
    orders, _, _ = golden(spark)
    folder = fresh_dir(spark, "orders")
    orders.coalesce(1).write.parquet(folder)
    orders.coalesce(1).write.mode("append").parquet(folder)
    assert read_orders(spark, folder).count() == 120
    for bad in (orders.drop("price"), orders.withColumnRenamed("user_id", "userId"), orders.withColumn("quantity", F.col("quantity").cast("string"))):
        mixed = fresh_dir(spark, "orders")
        orders.coalesce(1).write.parquet(mixed)
        bad.coalesce(1).write.mode("append").parquet(mixed)
        with pytest.raises(SchemaMismatch, match="part-"):
            read_orders(spark, mixed)


def test_lines_are_reduced_before_they_are_joined(spark):
    orders, _, costs = golden(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = facts.day_price_base(orders, costs)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sales = plan[plan.index("Join LeftOuter"):plan.index("order_status")]
    assert "Aggregate" in sales
