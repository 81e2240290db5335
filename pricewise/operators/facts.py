"""Cleaned order lines, trailing windows and daily sales and ad facts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.config import as_date
from pricewise.functions.expressions import DOUBLE, exact_ratio4, money_sum
from pricewise.operators.keys import SKU5, TENANT
from pricewise.sources.schemas import MONEY_SUM

ECONOMICS_COLUMNS = [
    "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku",
    "asin", "order_date", "price", "quantity", "currency_code", "revenue",
    "cogs", "fba_fee", "amazon_fee_percent", "amazon_fee", "profit_before_ads",
    "profit", "has_complete_costs",
]

# Descriptive columns: no measure depends on them, so frames for totals alone go without.
TEXTS = ["asin", "currency_code"]


def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def _million() -> Column:
    return F.lit(1000000).cast("decimal(7,0)")



def cents(c) -> Column:
    """A 2-place money (or percent) column as an exact long count of cents."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * _hundred()).cast("long")


def from_cents(c) -> Column:
    """Long cents back to an exact decimal(38,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(38,0)") / _hundred()).cast(MONEY_SUM)


def from_micros(c) -> Column:
    """Long millionths back to an exact decimal(38,6)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(38,0)") / _million()).cast("decimal(38,6)")


def is_cancelled(status: Column) -> Column:
    """A status containing 'cancel' in any letter case; NULL reads as empty."""
    return F.coalesce(status, F.lit("")).ilike("%cancel%")


def kept_lines(orders: DataFrame) -> DataFrame:
    """Order lines the cleaning rule keeps: SKU, price and quantity present,
    status not cancelled (NULL status reads as empty)."""
    return orders.filter(_is_kept())


def _is_kept() -> Column:
    return (F.col("sku").isNotNull() & F.col("price").isNotNull() &
            F.col("quantity").isNotNull() & ~is_cancelled(F.col("order_status")))


def costed_lines(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Kept order lines joined to their per-unit costs, with exact decimals.

    Keeps lines with a SKU, price and quantity that are not cancelled; zero
    and negative values stay. Each line is joined to every cost row with the
    same user, marketplace and SKU (exact text match). Money columns stay
    decimal: ``revenue``, ``fee_exact`` and ``profit_exact``; the same
    amounts are also kept as exact integers (``revenue_cents``,
    ``profit_micros``, in millionths), which aggregate on Spark's fast
    primitive path.
    """
    kept = kept_lines(orders)
    cost_cols = costs.select("user_id", "marketplace", "sku", "cogs", "fba_fee",
                             "amazon_fee_percent")
    joined = kept.join(cost_cols, ["user_id", "marketplace", "sku"], "left")
    revenue = (F.col("price") * F.col("quantity")).cast(MONEY_SUM)
    complete = (F.col("cogs").isNotNull() & F.col("fba_fee").isNotNull() &
                F.col("amazon_fee_percent").isNotNull())
    fee = revenue * F.col("amazon_fee_percent") / F.lit(100)
    profit = revenue - F.col("quantity") * (F.col("cogs") + F.col("fba_fee")) - fee
    rev_c = cents("price") * F.col("quantity")
    # profit in millionths: revenue − quantity × (cogs + fee) − revenue × percent / 100
    profit_u = (rev_c * 10000 - F.col("quantity") * (cents("cogs") + cents("fba_fee")) * 10000
                - rev_c * cents("amazon_fee_percent"))
    return joined.withColumns({
        "revenue": revenue, "fee_exact": fee, "has_complete_costs": complete,
        "profit_exact": F.when(complete, profit), "revenue_cents": rev_c,
        "profit_micros": F.when(complete, profit_u)})


def order_economics(orders: DataFrame, costs: DataFrame, *more: str) -> DataFrame:
    """Cleaned order lines with revenue, marketplace fee and profit before ads.

    One row per kept line and matching cost row. ``profit`` equals
    ``profit_before_ads``: advertising is charged later, per day. ``more`` names
    further columns of the lines to keep.
    """
    lines = costed_lines(orders, costs)
    return lines.select(
        "user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku",
        "asin", "order_date", "price", "quantity", "currency_code", "revenue",
        "cogs", "fba_fee", "amazon_fee_percent",
        F.col("fee_exact").cast(DOUBLE).alias("amazon_fee"),
        F.col("profit_exact").cast(DOUBLE).alias("profit_before_ads"),
        F.col("profit_exact").cast(DOUBLE).alias("profit"),
        "has_complete_costs", *more,
    )


def trailing_window(df: DataFrame, date_col: str, as_of=None, days: int = 60,
                    keys: list[str] | None = None, anchor: DataFrame | None = None,
                    end_col: str = "window_end") -> DataFrame:
    """Keep each tenant's rows from its latest ``days`` days.

    The window ends at the tenant's latest ``date_col`` (taken over
    ``anchor`` when given, else over ``df``), or at ``as_of`` if that is
    earlier. Rows with a NULL key or date drop out. Adds ``end_col``.

    The bounds are a small aggregate (combined map-side) with one row per
    tenant and day of its window, so the join's keys spread a very large
    tenant over as many groups as the window has days. Adaptive execution
    broadcasts the bounds once their measured size is below the threshold.
    """
    keys = keys or TENANT
    source = anchor if anchor is not None else df
    bounds = (source.filter(F.col(date_col).isNotNull())
              .groupBy(*keys).agg(F.max(date_col).alias("_last")))
    end = F.col("_last")
    if as_of is not None:
        end = F.least(end, F.lit(as_of_date(as_of)))
    bounds = (bounds.select(*keys, end.alias(end_col))
              .withColumn(date_col, F.explode(F.sequence(F.date_sub(end_col, days - 1), F.col(end_col)))))
    return df.join(bounds, [*keys, date_col], "inner")


def as_of_date(value) -> _dt.date:
    return as_date(value)


# Tenants whose window bounds go to every task, at about 100 bytes each. With more
# of them, rows are first reduced and then joined to their bounds.
BROADCAST_TENANTS = 200_000


@dataclass(frozen=True)
class Windows:
    """Each tenant's trailing window, known before the rows themselves are read."""

    bounds: DataFrame
    first: _dt.date | None
    last: _dt.date | None
    days: int
    few: bool

    def _near(self, df: DataFrame, date_col: str) -> DataFrame:
        """Rows between the first day and the last of all windows: a condition that the scan applies."""
        return df.filter(F.col(date_col).between(F.lit(self.first), F.lit(self.last)))

    def rows(self, df: DataFrame, date_col: str) -> DataFrame:
        """The rows within their tenant's window, with its ``window_end``."""
        near = self._near(df, date_col)
        if not self.few:
            by_day = self.bounds.withColumn(date_col, F.explode(F.sequence(F.date_sub("window_end", self.days - 1), F.col("window_end"))))
            return near.join(by_day, [*TENANT, date_col])
        bounds = F.broadcast(self.bounds.select(*[F.col(k).alias(f"_{k}") for k in TENANT], "window_end"))
        inside = F.col(date_col).between(F.date_sub("window_end", self.days - 1), F.col("window_end"))
        for k in TENANT:
            inside &= F.col(k) == F.col(f"_{k}")
        return near.join(bounds, inside).drop(*[f"_{k}" for k in TENANT])

    def reduced(self, df: DataFrame, date_col: str, reduce: Callable[[DataFrame], DataFrame],
                reduced_date: str | None = None) -> DataFrame:
        """``reduce`` applied to the rows within the windows; it must keep the tenant and the day.

        Older rows are dropped where they are read, so they are neither reduced
        nor shuffled. Only with very many tenants is the exact cut made afterwards.
        """
        if self.few:
            return reduce(self.rows(df, date_col))
        return self.rows(reduce(self._near(df, date_col)), reduced_date or date_col).drop("window_end")


def find_windows(dates: DataFrame, date_col: str, as_of=None, days: int = 60,
                 keep: Callable[[DataFrame, str], DataFrame] | None = None) -> Windows:
    """The windows of ``days`` days up to each tenant's latest date, or up to ``as_of`` if that is earlier.

    Reads only the tenant and the date. ``keep`` may store the bounds, which are read twice.
    """
    last = F.max(date_col)
    end = last if as_of is None else F.least(last, F.lit(as_of_date(as_of)))
    known = F.col(date_col).isNotNull()
    for key in TENANT:
        known &= F.col(key).isNotNull()
    bounds = dates.filter(known).groupBy(*TENANT).agg(end.alias("window_end"))
    bounds = keep(bounds, "windows") if keep else bounds
    tenants, first, latest = bounds.agg(F.count("*"), F.min(F.date_sub("window_end", days - 1)), F.max("window_end")).first()
    return Windows(bounds, first, latest, days, tenants <= BROADCAST_TENANTS)


def last_sales(orders: DataFrame) -> DataFrame:
    """Per tenant, the last day of its kept lines and that of all its sales, from one pass over the lines."""
    return _valid_sales(orders).groupBy(*TENANT).agg(
        F.max(F.when(_is_kept(), F.col("order_date"))).alias("last_kept"), F.max("order_date").alias("last_sale"))


def window_order_lines(orders: DataFrame, costs: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Cleaned order lines of each tenant's trailing window, plus ``window_end``."""
    recent = find_windows(kept_lines(orders), "order_date", as_of, days).rows(orders, "order_date")
    win = order_economics(recent, costs, "window_end")
    return win.select(*ECONOMICS_COLUMNS, "window_end")


def summed_with_text_max(df: DataFrame, keys: list, text_cols: list[str], sums: dict[str, Column],
                         bits: dict[str, Column] | None = None) -> DataFrame:
    """Group by ``keys``: the sum of each expression in ``sums``, the ``bit_or``
    of each in ``bits`` and the greatest value of each text column.

    Done in two steps: a hash aggregate with the text columns as extra keys
    (combined map-side, no sort of the raw rows), then the text maxima over
    that much smaller result. Sums skip NULLs and are NULL for an all-NULL
    group, as a single ``sum`` would be. Without text columns one step is enough.
    """
    bits = bits or {}
    first = df.groupBy(*keys, *text_cols).agg(*[F.sum(e).alias(n) for n, e in sums.items()],
                                              *[F.bit_or(e).alias(n) for n, e in bits.items()])
    if not text_cols:
        return first
    key_cols = [n for n in first.columns if n not in sums and n not in bits and n not in text_cols]
    return first.groupBy(*key_cols).agg(*[F.sum(n).alias(n) for n in sums], *[F.bit_or(n).alias(n) for n in bits],
                                         *[F.max(c).alias(c) for c in text_cols])


def texts_in(df: DataFrame) -> list[str]:
    """The descriptive text columns that ``df`` carries."""
    return [c for c in TEXTS if c in df.columns]


def _ad_sums() -> dict[str, Column]:
    return {"_spend_c": cents("ads_spend"), "_impressions": F.col("impressions").cast("long"),
            "_clicks": F.col("clicks").cast("long"), "_units": F.col("ads_units").cast("long"),
            "_sales_c": cents("ads_sales_revenue")}


def daily_ads(ads: DataFrame) -> DataFrame:
    """Daily ad totals per user, connection, marketplace, SKU and day.

    A NULL connection is its own group, distinct from the empty string. NULL
    metrics count as 0; repeated report rows are summed again.
    """
    kept = ads.filter(F.col("user_id").isNotNull() & F.col("marketplace").isNotNull() &
                      F.col("sku").isNotNull() & F.col("report_date").isNotNull())
    g = summed_with_text_max(kept, ["user_id", "seller_connection_id", "marketplace", "sku",
                                    "report_date"], ["asin"], _ad_sums())
    zero = F.lit(0)
    return g.select("user_id", "seller_connection_id", "marketplace", "sku", "asin",
                    F.col("report_date").alias("order_date"),
                    from_cents(F.coalesce("_spend_c", zero)).alias("ads_spend"),
                    F.coalesce("_impressions", zero).cast("bigint").alias("impressions"),
                    F.coalesce("_clicks", zero).cast("bigint").alias("clicks"),
                    F.coalesce("_units", zero).cast("bigint").alias("ads_units"),
                    from_cents(F.coalesce("_sales_c", zero)).alias("ads_sales_revenue"))


def _valid_sales(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("sku").isNotNull() & F.col("order_date").isNotNull() &
                         F.col("quantity").isNotNull() & F.col("price").isNotNull())


def _valid_ads(ads: DataFrame) -> DataFrame:
    return ads.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "") &
                      F.col("sku").isNotNull() & F.col("report_date").isNotNull())


def _sales_days(orders: DataFrame, texts: bool = True) -> DataFrame:
    return summed_with_text_max(
        _valid_sales(orders),
        ["user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku",
         F.col("order_date").alias("report_date")], TEXTS if texts else [],
        {"units_sold": F.col("quantity").cast("long"),
         "_revenue_c": cents("price") * F.col("quantity")})


def _ad_days(ads: DataFrame, texts: bool = True) -> DataFrame:
    return summed_with_text_max(
        _valid_ads(ads), ["user_id", "seller_connection_id", "marketplace", "sku", "report_date"],
        ["asin"] if texts else [], _ad_sums())


def daily_sku_fact(orders: DataFrame, ads: DataFrame, texts: bool = True) -> DataFrame:
    """Daily sales and ads per SKU and connection, side by side.

    The sales side keeps cancelled lines. Days with only sales or only ads
    are kept; missing measures are 0. A NULL connection matches the empty
    string. Each side is aggregated before the join, so the join sees one
    row per SKU and day on each side. Without ``texts`` the columns
    :data:`TEXTS` are left out, which saves a shuffle of each side.
    """
    return _side_by_side(_sales_days(orders, texts), _ad_days(ads, texts))


def _side_by_side(sales: DataFrame, adv: DataFrame) -> DataFrame:
    s, a = sales.alias("s"), adv.alias("a")
    cond = ((F.col("s.user_id") == F.col("a.user_id")) &
            (F.coalesce(F.col("s.seller_connection_id"), F.lit("")) ==
             F.coalesce(F.col("a.seller_connection_id"), F.lit(""))) &
            (F.col("s.marketplace") == F.col("a.marketplace")) &
            (F.col("s.sku") == F.col("a.sku")) &
            (F.col("s.report_date") == F.col("a.report_date")))

    def pick(name):
        return F.coalesce(F.col(f"s.{name}"), F.col(f"a.{name}")).alias(name)

    zero = F.lit(0)
    return (s.join(a, cond, "full")
            .select(pick("user_id"), pick("seller_connection_id"), pick("marketplace"),
                    F.col("s.marketplace_id").alias("marketplace_id"), pick("sku"),
                    *([pick("asin"), F.col("s.currency_code").alias("currency_code")] if texts_in(sales) else []),
                    pick("report_date"),
                    F.coalesce(F.col("s.units_sold"), zero).cast("bigint").alias("units_sold"),
                    from_cents(F.coalesce(F.col("s._revenue_c"), zero)).alias("revenue"),
                    F.coalesce(F.col("a._impressions"), zero).cast("bigint").alias("ads_impressions"),
                    F.coalesce(F.col("a._clicks"), zero).cast("bigint").alias("ads_clicks"),
                    from_cents(F.coalesce(F.col("a._spend_c"), zero)).alias("ads_spend"),
                    F.coalesce(F.col("a._units"), zero).cast("bigint").alias("ads_units"),
                    from_cents(F.coalesce(F.col("a._sales_c"), zero)).alias("ads_sales_revenue")))


def contribution_totals(fact: DataFrame) -> DataFrame:
    """Per SKU and connection: totals of (windowed) fact rows, TACoS, ACoS."""
    g = (fact.groupBy("user_id", "seller_connection_id", "marketplace", "sku")
         .agg(*[F.max(c).alias(c) for c in texts_in(fact)],
              money_sum("revenue").alias("revenue"),
              F.sum("units_sold").cast("bigint").alias("units_sold"),
              money_sum("ads_spend").alias("ads_spend"),
              F.sum("ads_units").cast("bigint").alias("ads_units"),
              money_sum("ads_sales_revenue").alias("ads_sales_revenue")))
    return g.select(
        "user_id", "seller_connection_id", "marketplace", "sku", *texts_in(fact),
        "revenue", "units_sold", "ads_spend", "ads_units", "ads_sales_revenue",
        (F.col("revenue") - F.col("ads_spend")).cast(MONEY_SUM).alias("contribution_after_ads"),
        F.when(F.col("revenue") > 0, exact_ratio4("ads_spend", "revenue")).alias("tacos"),
        F.when(F.col("ads_sales_revenue") > 0, exact_ratio4("ads_spend", "ads_sales_revenue")).alias("acos"))


def sku_contribution(fact: DataFrame, days: int = 60) -> DataFrame:
    """Per SKU and connection: trailing revenue less ad spend, TACoS and ACoS.

    The window ends at each tenant's latest fact date (sales or ads), with
    no cap. Cancelled lines count, as in :func:`daily_sku_fact`.
    """
    windowed = trailing_window(fact.filter(F.col("marketplace").isNotNull()),
                               "report_date", None, days)
    return contribution_totals(windowed)


def sku_contribution_from_inputs(orders: DataFrame, ads: DataFrame, days: int = 60,
                                 keep: Callable[[DataFrame, str], DataFrame] | None = None,
                                 texts: bool = True, last: DataFrame | None = None) -> DataFrame:
    """:func:`sku_contribution` straight from the inputs.

    A tenant's window ends at its latest sales or ad date, found in a narrow
    pass. Both inputs are cut to it before they are reduced to daily rows and
    joined. Equal to windowing the full fact table, because a joined sales and
    ads day always shares one date. ``last`` may hold :func:`last_sales` if they
    are known.
    """
    sold = _valid_sales(orders) if last is None else last.withColumnRenamed("last_sale", "order_date")
    dates = (sold.select(*TENANT, F.col("order_date").alias("report_date"))
             .unionByName(_valid_ads(ads).select(*TENANT, "report_date")))
    windows = find_windows(dates, "report_date", None, days, keep)
    return contribution_totals(_side_by_side(
        windows.reduced(orders, "order_date", lambda df: _sales_days(df, texts), "report_date"),
        windows.reduced(ads, "report_date", lambda df: _ad_days(df, texts))))


def _day_prices(orders: DataFrame, texts: bool = True) -> DataFrame:
    """Kept lines reduced to one row per SKU connection, day and price."""
    return summed_with_text_max(kept_lines(orders), [*SKU5, "order_date", "price"],
                                TEXTS if texts else [],
                                {"lines": F.lit(1).cast("long"), "units": F.col("quantity").cast("long")})


def _with_costs(day_prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Add revenue, profit and cost completeness to day and price rows.

    Profit is linear in units and revenue, so a SKU's cost rows are totalled
    first and each sales row meets one row at most. A SKU with several cost
    rows counts once for each of them, as its lines do in
    :func:`order_economics`.
    """
    complete = (F.col("cogs").isNotNull() & F.col("fba_fee").isNotNull() &
                F.col("amazon_fee_percent").isNotNull())
    per_sku = costs.groupBy("user_id", "marketplace", "sku").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(complete).alias("_complete"),
        F.sum(F.when(complete, cents("cogs") + cents("fba_fee"))).alias("_unit_c"),
        F.sum(F.when(complete, cents("amazon_fee_percent"))).alias("_percent_c"))
    rows, done = F.coalesce("_rows", F.lit(1)), F.coalesce("_complete", F.lit(0))
    revenue = cents("price") * F.col("units")
    # In millionths: revenue, less units x unit costs, less revenue x percent / 100.
    profit = (revenue * 10000 * done - F.col("units") * F.col("_unit_c") * 10000
              - revenue * F.col("_percent_c"))
    return (day_prices.join(per_sku, ["user_id", "marketplace", "sku"], "left")
            .select(*SKU5, "order_date", "price", (F.col("lines") * rows).alias("lines"),
                    (F.col("units") * rows).alias("units"), (done == rows).alias("complete_all"),
                    (done > 0).alias("complete_any"), *texts_in(day_prices),
                    from_cents(revenue * rows).alias("revenue"),
                    from_micros(F.when(done > 0, profit)).alias("profit_exact")))


def day_price_base(orders: DataFrame, costs: DataFrame, texts: bool = True) -> DataFrame:
    """Costed sales per SKU connection, day and price.

    Every trailing-window report (marketplace, SKU, price-point and workspace
    views) is derived from this grain. The order lines are reduced first, in a
    hash aggregate combined map-side, and only the much smaller result is
    joined: no raw line is shuffled by SKU or tenant alone. Without ``texts``
    the columns :data:`TEXTS` are left out, which saves a shuffle.
    """
    return _with_costs(_day_prices(orders, texts), costs)


def windowed_day_price(orders: DataFrame, costs: DataFrame, as_of, days: int = 60,
                       windows: Windows | None = None) -> DataFrame:
    """:func:`day_price_base` over each tenant's trailing window only.

    The tenant's latest date counts even when it lies after ``as_of``.
    ``windows`` may be given when they are already known.
    """
    windows = windows or find_windows(kept_lines(orders), "order_date", as_of, days)
    return _with_costs(windows.reduced(orders, "order_date", _day_prices), costs)
