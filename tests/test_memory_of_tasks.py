"""Steps over raw lines hold few of them in memory: none sorts or shuffles all that it reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from pricewise.operators import quality
from pricewise.plans import jobs
from pricewise.session import fresh_dir
from tests.builders import cost, frames, order

DAYS = [dt.date(2025, 10, d) for d in range(1, 11)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_shuffles_lines_before_it_sorts_them(spark):
    orders, _, _ = frames(spark, [order("A", d, 5, 1, oid="x") for d in DAYS], [], [cost("A")])
    merged = quality.merge_order_line_imports(None, orders)
    assert [r.order_date for r in merged.collect()] == [DAYS[-1]]
    before_shuffle = plan(merged).split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_split_writes_lines_without_sorting_them(spark, monkeypatch):
    def by_column(*_):
        raise AssertionError("a write by column sorts every line first")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", by_column)
    orders, _, _ = frames(spark, [order("A", DAYS[0], 5, 1), order(None, DAYS[0], None, 1)], [], [cost("A")])
    store = fresh_dir(spark, "t")
    assert [r.reason for r in jobs.split_invalid_order_lines(spark, orders, store).collect()] == ["sku,price"]
    clean = jobs.read_clean_order_lines(spark, store)
    assert clean.columns == orders.columns and [r.sku for r in clean.collect()] == ["A"]
