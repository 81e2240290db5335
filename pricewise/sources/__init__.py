"""Typed readers for the input tables and the stored-result store."""

from pricewise.sources.readers import (
    InputTables, load_inputs, read_ads, read_costs, read_experiments,
    read_orders, read_plan_items, read_plans, read_recommendations, read_table,
)

__all__ = [
    "InputTables", "load_inputs", "read_ads", "read_costs", "read_experiments",
    "read_orders", "read_plan_items", "read_plans", "read_recommendations",
    "read_table",
]
