"""Stored results keep every row, and ratios round as stated. Answers are worked out by hand."""

from __future__ import annotations

import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pricewise.operators import facts, history
from pricewise.plans import jobs
from pricewise.plans.run import PricingRun
from pricewise.session import shared_dir
from pricewise.sources import store as st
from pricewise.sources.readers import InputTables, load_inputs
from pricewise.streaming import daily
from tests.builders import AS_OF, MKT_ID, USER, ad, cost, day, frames, golden_ads, order


class Given(InputTables):
    """A folder's tables, with some replaced by frames of the test."""

    def table(self, name):
        return self.__dict__.get(name) or super().table(name)


def given(spark, folder, **tables):
    inputs = Given(spark, folder)
    for name, df in tables.items():
        object.__setattr__(inputs, name, df)
    return inputs


@pytest.fixture()
def folder(spark):
    return f"{shared_dir(spark)}/stored-results-{uuid.uuid4().hex}"


def test_latest_snapshot_is_the_one_committed_last(spark, folder):
    for name, value in (("z-first", 1), ("a-second", 2)):
        st.publish_snapshot(spark, folder, "g", {"t": (spark.range(value, value + 1), [])}, name)
    assert [r.id for r in st.read_snapshot(spark, folder, "g", "t").collect()] == [2]


def test_a_run_without_rows_clears_only_its_own(spark, folder):
    for run, rows in (("2025-12-30T00:00:00", 3), ("2025-12-31T00:00:00", 2), ("2025-12-31T00:00:00", 0)):
        st.write_run(spark.range(rows), folder, "run", run)
    assert spark.read.parquet(folder).count() == 3


def test_a_new_history_table_may_start_empty(spark, folder):
    st.write_run(spark.range(0), folder, "run", "2025-12-31")
    assert spark.read.parquet(folder).count() == 0


def test_a_batch_that_lands_during_compaction_is_kept(spark, folder):
    def land(batch: int) -> None:
        _, rows, _ = frames(spark, [], [ad("A", day(1), spend=60.0)], [])
        daily._delta_writer(folder, facts.daily_ads)(rows, batch)

    def total(rows):
        land(1)
        return daily._sum_daily_ads(rows)

    land(0)
    daily._compact(spark, folder, daily.DAILY_ADS_KEY, total)
    assert [r.ads_spend for r in daily.read_daily_ads(spark, folder).collect()] == [D("120.00")]


def test_new_experiments_reach_the_stored_table(spark, folder, sf0001):
    inputs = load_inputs(spark, sf0001)
    first = inputs.experiments.orderBy("id").limit(3)
    jobs.update_experiment_results(spark, given(spark, sf0001, price_experiments=first), folder, AS_OF)
    found = jobs.update_experiment_results(spark, inputs, folder, AS_OF)
    assert sorted(r.id for r in found.select("id").collect()) == sorted(r.id for r in inputs.experiments.select("id").collect())


@pytest.mark.parametrize("conn, mkt_id", [(None, MKT_ID), ("conn-1", None)])
def test_modeled_prices_survive_missing_identity(spark, conn, mkt_id):
    lines = ([order("GOLD", day(d), "10.00", 10, conn=conn, mkt_id=mkt_id) for d in range(1, 31)]
             + [order("GOLD", day(d), "12.00", 6, conn=conn, mkt_id=mkt_id) for d in range(31, 61)])
    run = PricingRun(*frames(spark, lines, golden_ads(), [cost("GOLD")]), AS_OF)
    best = run.best_wide.first()
    assert float(best.best_revenue_price) == 9.13
    assert best.revenue_opportunity_60d == pytest.approx(1271.17, abs=0.005)


def test_half_way_ratios_round_away_from_zero(spark):
    orders, ads, _ = frames(spark, [order("A", day(1), "80.00", 1)], [ad("A", day(1), spend=46.98, sales=80.0)], [])
    row = facts.sku_contribution(facts.daily_sku_fact(orders, ads)).first()
    assert (row.tacos, row.acos) == (0.5873, 0.5873)


def test_margin_keeps_full_precision(spark):
    orders, ads, costs = frames(spark, [order("A", day(1), "3.00", 1)], [], [cost("A", 1, 0, 0)])
    assert history.orders_enriched(orders, ads, costs).first().row_margin == pytest.approx(2 / 3, abs=1e-15)


def test_a_value_that_moves_between_columns_changes_the_tenant(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    one = spark.createDataFrame([ad("A", day(1), impressions=5, clicks=None)], inputs.ads.schema)
    other = spark.createDataFrame([ad("A", day(1), impressions=None, clicks=5)], inputs.ads.schema)
    hashes = [jobs.tenant_fingerprints(given(spark, sf0001, ad_reports=a)).filter(F.col("user_id") == USER)
              .first().ads_hash for a in (one, other)]
    assert hashes[0] != hashes[1]
