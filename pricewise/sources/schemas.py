"""Declared schemas of the input and plan tables.

Inputs are always read with these schemas, never inferred, so a file whose
columns cannot be read with these types fails the job instead of yielding
NULLs. Column names are snake_case.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AD_MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
# Sums of money: wide enough for any realistic total, still exact.
MONEY_SUM = T.DecimalType(38, 2)


def _s(name, dtype=T.StringType()):
    return T.StructField(name, dtype, True)


ORDER_LINES = T.StructType([
    _s("id"), _s("user_id"), _s("seller_connection_id"), _s("marketplace"),
    _s("marketplace_id"), _s("sku"), _s("asin"), _s("order_date", T.DateType()),
    _s("price", MONEY), _s("quantity", T.IntegerType()), _s("currency_code"),
    _s("order_status"), _s("imported_at", T.TimestampType()),
])

AD_REPORTS = T.StructType([
    _s("user_id"), _s("seller_connection_id"), _s("marketplace"), _s("sku"),
    _s("asin"), _s("report_date", T.DateType()), _s("ads_spend", AD_MONEY),
    _s("impressions", T.IntegerType()), _s("clicks", T.IntegerType()),
    _s("ads_units", T.IntegerType()), _s("ads_sales_revenue", AD_MONEY),
])

PRODUCT_COSTS = T.StructType([
    _s("user_id"), _s("marketplace"), _s("sku"), _s("cogs", MONEY),
    _s("fba_fee", MONEY), _s("amazon_fee_percent", PERCENT),
])

OPTIMIZATION_PLANS = T.StructType([
    _s("id"), _s("user_id"), _s("status"), _s("default_goal"),
    _s("min_price_delta_percent", MONEY), _s("max_price_delta_percent", MONEY),
    _s("created_at", T.TimestampType()), _s("updated_at", T.TimestampType()),
])

OPTIMIZATION_PLAN_ITEMS = T.StructType([
    _s("id"), _s("plan_id"), _s("user_id"), _s("marketplace"), _s("sku"),
    _s("asin"), _s("currency_code"), _s("goal"),
    _s("min_price_delta_percent", MONEY), _s("max_price_delta_percent", MONEY),
    _s("status"), _s("created_at", T.TimestampType()),
    _s("updated_at", T.TimestampType()),
])

PRICE_RECOMMENDATIONS = T.StructType([
    _s("id", T.LongType()), _s("plan_item_id"), _s("user_id"), _s("marketplace"),
    _s("sku"), _s("asin"), _s("currency_code"), _s("goal"), _s("algorithm_mode"),
    _s("status"), _s("current_price", MONEY), _s("recommended_price", MONEY),
    _s("min_allowed_price", MONEY), _s("max_allowed_price", MONEY),
    _s("pricing_evidence_score", T.DoubleType()), _s("pricing_evidence_label"),
    _s("modeling_price_points", T.IntegerType()),
    _s("effective_price_points", T.IntegerType()),
    _s("expected_revenue_60d", T.DoubleType()),
    _s("expected_profit_60d", T.DoubleType()),
    _s("expected_revenue_uplift", T.DoubleType()),
    _s("expected_profit_uplift", T.DoubleType()), _s("reason"),
    _s("created_at", T.TimestampType()),
])

PRICE_EXPERIMENTS = T.StructType([
    _s("id", T.LongType()), _s("recommendation_id", T.LongType()),
    _s("plan_item_id"), _s("user_id"), _s("marketplace"), _s("sku"), _s("asin"),
    _s("currency_code"), _s("goal"), _s("tested_price", MONEY),
    _s("previous_price", MONEY), _s("started_at", T.TimestampType()),
    _s("ended_at", T.TimestampType()), _s("status"),
    _s("created_at", T.TimestampType()), _s("updated_at", T.TimestampType()),
])

# Columns that the plan tables declare NOT NULL.
REQUIRED_COLUMNS = {
    "optimization_plans": ["id", "user_id", "status", "default_goal",
                           "min_price_delta_percent", "max_price_delta_percent",
                           "created_at", "updated_at"],
    "optimization_plan_items": ["id", "plan_id", "user_id", "marketplace", "sku",
                                "goal", "min_price_delta_percent",
                                "max_price_delta_percent", "status",
                                "created_at", "updated_at"],
    "price_recommendations": ["id", "user_id", "marketplace", "sku", "goal",
                              "algorithm_mode", "status", "created_at"],
    "price_experiments": ["id", "user_id", "marketplace", "sku", "goal", "status",
                          "tested_price", "started_at", "created_at", "updated_at"],
}

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "ad_reports": AD_REPORTS,
    "product_costs": PRODUCT_COSTS,
    "optimization_plans": OPTIMIZATION_PLANS,
    "optimization_plan_items": OPTIMIZATION_PLAN_ITEMS,
    "price_recommendations": PRICE_RECOMMENDATIONS,
    "price_experiments": PRICE_EXPERIMENTS,
}
