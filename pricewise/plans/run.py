"""One reporting run: every shared frame built once from the inputs.

``PricingRun`` holds the inputs and the reporting date and exposes each view
as a lazily built DataFrame. Views reuse one another's frames instead of
re-reading the order lines: the trailing-window order lines are reduced
once to one row per SKU connection, day and price, and the dashboard and
workspace views are derived from that. Within one query Spark reuses the
identical shuffles; a job that writes several outputs can pass
``materialize`` to store the shared frames and read them back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from pricewise.config import DEFAULT_THRESHOLDS, Thresholds, as_date
from pricewise.operators import advertising, facts, pricing, workspace
from pricewise.sources.readers import InputTables
from pricewise.sources.store import materialize


def storing(work_dir: str) -> Callable[[DataFrame, str], DataFrame]:
    """A ``materialize`` hook writing frames as parquet under ``work_dir``."""
    return lambda df, name: materialize(df, f"{work_dir.rstrip('/')}/{name}")


class PricingRun:
    def __init__(self, orders: DataFrame, ads: DataFrame, costs: DataFrame, as_of,
                 thresholds: Thresholds = DEFAULT_THRESHOLDS,
                 materialize: Callable[[DataFrame, str], DataFrame] | None = None,
                 base: DataFrame | None = None, fact: DataFrame | None = None):
        """``base`` (un-windowed :func:`facts.day_price_base`) and ``fact``
        (:func:`facts.daily_sku_fact`) may be supplied when already built,
        e.g. once for several reporting dates; they must cover the same
        inputs (restricted to dates up to ``as_of`` if the inputs are)."""
        self.orders, self.ads, self.costs = orders, ads, costs
        self._base, self._fact = base, fact
        self.as_of = as_date(as_of)
        self.t = thresholds
        self._keep = materialize or (lambda df, name: df)

    @classmethod
    def from_inputs(cls, inputs: InputTables, as_of, **kw) -> "PricingRun":
        return cls(inputs.orders, inputs.ads, inputs.costs, as_of, **kw)

    @classmethod
    def stored(cls, inputs: InputTables, as_of, work_dir: str, **kw) -> "PricingRun":
        """A run that writes each shared frame once under ``work_dir`` (a
        shared folder) and reads it back: computed once, lineage cut, and
        column statistics kept for adaptive join choices."""
        return cls.from_inputs(inputs, as_of, materialize=storing(work_dir), **kw)

    # -- facts -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return facts.costed_lines(self.orders, self.costs)

    @cached_property
    def last_sales(self) -> DataFrame:
        return self._keep(facts.last_sales(self.orders), "last_sales")

    @cached_property
    def windows(self) -> facts.Windows:
        sales = self.last_sales.withColumnRenamed("last_kept", "order_date") if self._base is None else self._base
        return facts.find_windows(sales, "order_date", self.as_of, self.t.window_days, self._keep)

    @cached_property
    def day_price(self) -> DataFrame:
        if self._base is not None:
            win = self.windows.rows(self._base, "order_date")
        else:
            win = facts.windowed_day_price(self.orders, self.costs, self.as_of, self.t.window_days, self.windows)
        return self._keep(win, "day_price")

    @cached_property
    def ads_daily(self) -> DataFrame:
        """Daily ads of the days that sales are analysed for."""
        return self.windows.reduced(self.ads, "report_date", facts.daily_ads, "order_date")

    @cached_property
    def fact(self) -> DataFrame:
        if self._fact is not None:
            return self._fact
        return facts.daily_sku_fact(self.orders, self.ads)

    @cached_property
    def contribution(self) -> DataFrame:
        if self._fact is not None:
            c = facts.sku_contribution(self._fact, self.t.window_days)
        else:
            c = facts.sku_contribution_from_inputs(self.orders, self.ads, self.t.window_days,
                                                   lambda df, name: self._keep(df, f"contribution_{name}"))
        return self._keep(c, "contribution")

    @cached_property
    def actuals(self) -> DataFrame:
        """The totals of :attr:`contribution`, without its descriptive columns."""
        if self._fact is not None:
            return self.contribution
        a = facts.sku_contribution_from_inputs(self.orders, self.ads, self.t.window_days,
                                               lambda df, name: self._keep(df, f"actuals_{name}"), texts=False,
                                               last=self.last_sales)
        return self._keep(a, "actuals")

    # -- pricing dashboard -------------------------------------------------
    @cached_property
    def markets(self) -> DataFrame:
        return self._keep(pricing.marketplace_metrics(self.day_price, self.t), "markets")

    @cached_property
    def points(self) -> DataFrame:
        return self._keep(pricing.sku_price_points(self.day_price, self.t), "points")

    @cached_property
    def skus(self) -> DataFrame:
        return self._keep(pricing.sku_metrics(self.day_price, self.points, self.t), "skus")

    @cached_property
    def curves(self) -> DataFrame:
        return pricing.demand_curves(self.points, self.skus, self.markets, self.t)

    @cached_property
    def grid(self) -> DataFrame:
        return pricing.price_grid(self.curves)

    @cached_property
    def candidates(self) -> DataFrame:
        c = pricing.price_candidates(self.points, self.curves, self.grid, self.t)
        return self._keep(c, "candidates")

    @cached_property
    def best_wide(self) -> DataFrame:
        b = pricing.best_prices_wide(self.skus, self.markets, self.candidates, self.t)
        return self._keep(b, "best")

    @cached_property
    def profit_wide(self) -> DataFrame:
        p = pricing.profit_opportunities_wide(self.best_wide, self.candidates, self.costs,
                                              self.actuals)
        return self._keep(p, "profit")

    @cached_property
    def products(self) -> DataFrame:
        return pricing.product_opportunities(self.best_wide, self.profit_wide)

    @cached_property
    def dashboard(self) -> DataFrame:
        return pricing.dashboard_summary(self.best_wide, self.profit_wide)

    # -- product workspace -------------------------------------------------
    @cached_property
    def sales(self) -> DataFrame:
        return workspace.day_price_sales(self.day_price)

    @cached_property
    def allocated(self) -> DataFrame:
        a = workspace.allocate_ads_wide(self.sales, self.ads_daily)
        return self._keep(a, "allocated")

    @cached_property
    def insights(self) -> DataFrame:
        return self._keep(workspace.price_insights_wide(self.allocated, self.t), "insights")

    @cached_property
    def response(self) -> DataFrame:
        return workspace.response_curves(self.insights, self.t)

    @cached_property
    def ws_candidates(self) -> DataFrame:
        return self._keep(workspace.workspace_candidates(self.insights, self.response),
                          "ws_candidates")

    @cached_property
    def current(self) -> DataFrame:
        return workspace.current_price(self.allocated)

    @cached_property
    def ws_summary(self) -> DataFrame:
        return workspace.workspace_summary(self.insights, self.allocated, self.ws_candidates,
                                           self.current)

    @cached_property
    def dynamics(self) -> DataFrame:
        return workspace.daily_dynamics(self.allocated)

    # -- advertising -------------------------------------------------------
    @cached_property
    def ad_totals(self) -> DataFrame:
        return advertising.ads_window_totals(self.ads, self.t.window_days)

    def signals(self, products: DataFrame | None = None) -> DataFrame:
        return advertising.ad_signals(self.products if products is None else products,
                                      self.ad_totals, self.t)

    def ad_opportunities(self, products: DataFrame | None = None) -> DataFrame:
        return advertising.ad_opportunities(self.signals(products), self.t)
