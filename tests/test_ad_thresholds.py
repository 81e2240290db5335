"""Advertising signals follow the limits they are given."""

from __future__ import annotations

import pytest

from pricewise.config import Thresholds
from pricewise.operators.advertising import ad_signals


@pytest.mark.parametrize("limits, expected", [
    ({}, "underinvested"),
    ({"scale_min_roas": 7.0}, "healthy"),
    ({"scale_max_tacos": 0.03}, "healthy"),
    ({"scale_min_spend": 61.0}, "healthy"),
    ({"scale_min_spend": 61.0, "scale_min_clicks": 10}, "underinvested"),
    ({"scale_min_spend": 61.0, "scale_min_units": 2}, "underinvested"),
    ({"scale_min_roas": 7.0, "healthy_min_roas": 6.5}, "monitor"),
    ({"scale_min_roas": 7.0, "healthy_max_tacos": 0.03}, "monitor"),
    ({"scale_min_roas": 7.0, "inefficient_max_roas": 6.5, "inefficient_min_spend": 60.0}, "inefficient"),
])
def test_signals_follow_their_limits(spark, limits, expected):
    # Spend 60, ad sales 360 and revenue 1500: ROAS 6, TACoS 0.04.
    keys = "user_id string, seller_connection_id string, marketplace string, marketplace_id string, sku string, "
    products = spark.createDataFrame(
        [("u", "c", "US", "m", "s", "a", "USD", 1500.0, 10.0)],
        keys + "asin string, currency_code string, current_revenue_60d double, revenue_opportunity_60d double")
    totals = spark.createDataFrame(
        [("u", "c", "US", "m", "s", 5, 1000, 10, 60, 2, 360)],
        keys + "ads_days long, impressions_60d long, clicks_60d long, ads_spend_60d long, ads_units_60d long, "
        "ads_sales_60d long")
    assert ad_signals(products, totals, Thresholds(**limits)).first()["signal_type"] == expected
