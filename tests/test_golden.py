"""The worked example: one SKU, two stable prices, hand-computed answers."""

from __future__ import annotations

import math

import pytest

from pricewise.plans.run import PricingRun
from tests.builders import AS_OF, golden


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


@pytest.fixture(scope="module")
def run(spark):
    orders, ads, costs = golden(spark)
    return PricingRun(orders, ads, costs, AS_OF)


def test_marketplace_totals(run):
    m = one(run.markets)
    assert (m.days_with_data, m.units_sold, float(m.revenue)) == (60, 480, 5160.0)
    assert m.profit == pytest.approx(1986.0)
    assert m.qualified_marketplace


def test_price_points(run):
    pts = {float(r.price): r for r in run.points.collect()}
    assert set(pts) == {10.0, 12.0}
    assert all(p.is_modeling_price_point and p.confidence_per_price == 1.0 for p in pts.values())
    assert pts[10.0].units_share == pytest.approx(0.625)
    assert pts[12.0].units_share == pytest.approx(0.375)


def test_sku_evidence(run):
    s = one(run.skus)
    assert (s.pricing_activity_score, s.pricing_activity_label) == (2, "Low")
    assert s.pricing_evidence_score == pytest.approx(64.0)
    assert s.pricing_evidence_label == "Medium"
    assert s.benchmark_confidence == pytest.approx(0.70)
    assert s.qualified


def test_demand_curve_and_grid(run):
    c = one(run.curves)
    assert c.demand_slope == pytest.approx(-2.0)
    assert c.demand_intercept == pytest.approx(30.0)
    assert c.price_step == pytest.approx(0.11)
    assert float(c.best_observed_price) == 10.0
    grid = sorted(float(r.candidate_price) for r in run.grid.collect())
    assert grid == [9.13, 9.35, 9.46, 9.68, 9.79]
    assert {r.grid_range for r in run.grid.collect()} == {"below"}


def test_best_price(run):
    b = one(run.best_wide)
    assert (b.best_revenue_candidate_type, float(b.best_revenue_price)) == ("modeled", 9.13)
    assert b.best_modeled_revenue_60d == pytest.approx(6431.172)
    assert b.revenue_opportunity_60d == pytest.approx(1271.172)
    assert b.revenue_opportunity_method == "model_based"


def test_profit_opportunity(run):
    p = one(run.profit_wide)
    assert p.current_profit_60d == pytest.approx(1926.0)
    assert (p.best_profit_candidate_type, float(p.best_profit_price)) == ("observed", 10.0)
    assert p.best_modeled_profit_60d == pytest.approx(2040.0)
    assert p.profit_opportunity_60d == pytest.approx(114.0)


def test_workspace_fits_and_summary(run):
    r = one(run.response)
    assert r.profit_slope == pytest.approx(-1.9)
    assert r.profit_intercept == pytest.approx(53.0)
    assert r.ads_slope == pytest.approx(0.0, abs=1e-9)
    assert r.ads_intercept == pytest.approx(1.0)
    w = one(run.ws_summary)
    assert float(w.current_price) == 12.0
    assert float(w.best_revenue_price) == 9.13 and float(w.best_profit_price) == 9.13
    assert w.revenue_opportunity == pytest.approx(1271.172)
    assert w.profit_opportunity == pytest.approx(213.18)
    assert (w.workspace_evidence_label, w.pricing_activity_label) == ("Limited", "Low")


def test_ad_signal_and_opportunity(run):
    s = one(run.signals())
    assert (s.roas, s.ctr, s.cpc) == (pytest.approx(6.0), pytest.approx(0.02), pytest.approx(0.5))
    assert s.signal_type == "underinvested"
    o = one(run.ad_opportunities())
    assert o.target_ads_spend_60d == pytest.approx(412.8)
    assert o.additional_ads_spend_60d == pytest.approx(352.8)
    assert o.conservative_roas == pytest.approx(2.5)
    assert o.ads_revenue_opportunity_60d == pytest.approx(882.0)
    assert o.ads_opportunity_type == "ads_expansion"


def test_dashboard_rollup(run):
    d = one(run.dashboard)
    assert d.qualified_skus == 1 and d.model_based_skus == 1 and d.low_activity_skus == 1
    assert float(d.qualified_revenue_60d) == 5160.0
    assert d.profit_opportunity_60d == pytest.approx(114.0)
    assert not math.isnan(d.avg_pricing_evidence_score)
