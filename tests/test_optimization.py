"""Plan recommendations, the integrity audit, newest-record reads and the
dashboard backfill, on small tables built here (all rows made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pricewise.plans import jobs
from pricewise.sources.readers import load_inputs
from tests.builders import MKT, USER

TS = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def plan(pid, status="active", user=USER):
    return (pid, user, status, "revenue", D("10.00"), D("15.00"), TS, TS)


def item(iid, pid, sku="GOLD", goal="revenue", status="active", lo="10.00", hi="15.00"):
    return (iid, pid, USER, MKT, sku, None, "USD", goal, D(lo), D(hi), status, TS, TS)


def test_backfill_dates_are_independent(spark, sf0001):
    t = load_inputs(spark, sf0001)
    one = jobs.dashboard_history_backfill(spark, t, [dt.date(2025, 11, 30)])
    two = jobs.dashboard_history_backfill(spark, t, [dt.date(2025, 10, 31), dt.date(2025, 11, 30)])
    nov = two.filter(F.col("as_of") == F.lit(dt.date(2025, 11, 30)))
    assert one.count() == nov.count() > 0
    assert one.exceptAll(nov).count() == 0
