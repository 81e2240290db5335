"""Stored results: snapshots replace whole, history appends are idempotent,
restarts neither duplicate nor lose rows, merges can be repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_AS_OF, stamp_after
from pricewise.operators import quality
from pricewise.plans import jobs
from pricewise.plans.run import PricingRun
from pricewise.session import fresh_dir
from pricewise.sources import store as st
from pricewise.sources.readers import SchemaMismatch, load_inputs, read_orders
from tests.conftest import assert_same_rows, rows_of_spark


def same(a, b) -> bool:
    """Equal multisets of rows, doubles compared to 1e-6 relative."""
    cols = a.columns
    try:
        assert_same_rows(rows_of_spark(a, cols), rows_of_spark(b.select(*cols), cols), cols)
    except AssertionError as exc:
        print(exc)
        return False
    return True


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return load_inputs(spark, sf0001)


def test_dashboard_snapshot_reads_back_equal(spark, inputs):
    store = fresh_dir(spark, "t")
    v1 = jobs.refresh_dashboard_snapshot(spark, inputs, store, DEFAULT_AS_OF)
    run = PricingRun.from_inputs(inputs, DEFAULT_AS_OF)
    assert same(st.read_snapshot(spark, store, "dashboard", "products"), run.products)
    assert same(st.read_snapshot(spark, store, "dashboard", "summary"), run.dashboard)
    v2 = jobs.refresh_dashboard_snapshot(spark, inputs, store, DEFAULT_AS_OF)
    assert v2 > v1 and st.latest_version(spark, store, "dashboard") == v2
    assert same(st.read_snapshot(spark, store, "dashboard", "summary", v1),
                st.read_snapshot(spark, store, "dashboard", "summary", v2))


def test_ad_opportunities_need_a_stored_snapshot(spark, inputs):
    with pytest.raises(st.SnapshotMissing):
        jobs.refresh_ad_opportunities(spark, inputs.ads, fresh_dir(spark, "t"))


def test_nightly_restart_gives_the_same_tables(spark, sf0001):
    store = fresh_dir(spark, "t")
    first = {r.output_table: r.row_count for r in
             jobs.nightly_refresh(spark, sf0001, store, DEFAULT_AS_OF).collect()}
    again = {r.output_table: r.row_count for r in
             jobs.nightly_refresh(spark, sf0001, store, DEFAULT_AS_OF).collect()}
    assert first == again and first["dashboard_summary"] > 0
    hist = spark.read.parquet(f"{store}/price_point_history")
    assert hist.count() == first["price_point_history"]


def test_price_point_history_appends_and_replaces_one_stamp(spark, inputs):
    store = fresh_dir(spark, "t")
    run = PricingRun.from_inputs(inputs, DEFAULT_AS_OF)
    at1, at2 = stamp_after(DEFAULT_AS_OF), stamp_after(DEFAULT_AS_OF) + dt.timedelta(days=1)
    n1 = jobs.append_price_point_snapshot(spark, run, store, at1).count()
    jobs.append_price_point_snapshot(spark, run, store, at2)
    jobs.append_price_point_snapshot(spark, run, store, at1)
    hist = spark.read.parquet(f"{store}/price_point_history")
    assert hist.count() == 2 * n1
    assert hist.select("id").distinct().count() == 2 * n1


def test_merge_of_imports_is_repeatable_and_order_free(spark, inputs):
    orders = inputs.orders
    early = orders.filter(F.col("imported_at") < F.lit("2025-10-01").cast("timestamp"))
    late = orders.exceptAll(early)
    ab = quality.merge_order_line_imports(quality.merge_order_line_imports(None, early), late)
    ba = quality.merge_order_line_imports(quality.merge_order_line_imports(None, late), early)
    aba = quality.merge_order_line_imports(ab, late)
    assert ab.count() == orders.select("id").distinct().count()
    assert same(ab, ba) and same(ab, aba)
    assert ab.exceptAll(orders).count() == 0


def test_split_puts_every_row_in_exactly_one_table(spark, inputs):
    store = fresh_dir(spark, "t")
    bad = jobs.split_invalid_order_lines(spark, inputs.orders, store)
    clean = jobs.read_clean_order_lines(spark, store)
    assert bad.count() + clean.count() == inputs.orders.count()
    assert same(clean.unionByName(bad.drop("reason")), inputs.orders)
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_reader_rejects_mistyped_files(spark):
    path = f"{fresh_dir(spark, 't')}/orders"
    spark.createDataFrame([("x", "not a date")], "id string, order_date string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_orders(spark, path)


def test_experiment_merge_is_idempotent(spark, inputs):
    store = fresh_dir(spark, "t")
    first = jobs.update_experiment_results(spark, inputs, store, DEFAULT_AS_OF)
    second = jobs.update_experiment_results(spark, inputs, store, DEFAULT_AS_OF,
                                            at=stamp_after(DEFAULT_AS_OF) + dt.timedelta(days=7))
    assert same(first, second)


def test_incremental_refresh_equals_a_full_build(spark, sf0001):
    root = fresh_dir(spark, "t")
    t = load_inputs(spark, sf0001)
    tenant = t.orders.select("user_id", "marketplace").orderBy("user_id", "marketplace").first()
    # An earlier state: one tenant's order lines after November are not in yet.
    held = ((F.col("user_id") == tenant.user_id) & (F.col("marketplace") == tenant.marketplace)
            & (F.col("order_date") > F.lit("2025-11-30").cast("date")))
    t.orders.filter(~held).write.parquet(f"{root}/before/order_lines.parquet")
    t.ads.write.parquet(f"{root}/before/ad_reports.parquet")
    t.costs.write.parquet(f"{root}/before/product_costs.parquet")
    store = f"{root}/store"
    v1 = jobs.incremental_workspace_refresh(spark, load_inputs(spark, f"{root}/before"), store,
                                            DEFAULT_AS_OF)
    before = st.read_snapshot(spark, store, jobs.INCREMENTAL, "summary", v1)
    v2 = jobs.incremental_workspace_refresh(spark, t, store, DEFAULT_AS_OF)
    after = st.read_snapshot(spark, store, jobs.INCREMENTAL, "summary", v2)
    full = PricingRun.from_inputs(t, DEFAULT_AS_OF).ws_summary
    assert same(after, full.select(*after.columns))
    other = (F.col("user_id") != tenant.user_id) | (F.col("marketplace") != tenant.marketplace)
    assert same(after.filter(other), before.filter(other))
