"""How sales moved over time: runs of one price, and lasting shifts of demand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.expressions import DOUBLE, dbl, div
from pricewise.operators.keys import SKU
from pricewise.sources.schemas import MONEY_SUM

# The shortest run of days that counts as a level of demand, and how much better one more run must fit.
LEAST_DAYS, RUN_PENALTY = 7, 3.0


def price_episodes(sales: DataFrame) -> DataFrame:
    """Every unbroken run of one selling price of a SKU, beside the run before it.

    ``sales`` are costed daily sales by price (see ``facts.day_price_base``);
    prices of 0 or less don't count. A day's price is the highest one sold that
    day. An episode lasts until the day before the next one starts, days without
    sales included, so a SKU's episodes cover its time on sale without a gap. It
    counts all sales of its days, those at lower prices too.
    """
    days = (sales.filter(F.col("price") > 0).groupBy(*SKU, "order_date")
            .agg(F.max("price").alias("price"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                 F.sum("profit_exact").alias("profit")))
    by_day = Window.partitionBy(*SKU).orderBy("order_date")
    changed = F.coalesce(F.col("price") != F.lag("price").over(by_day), F.lit(True))
    runs = (days.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(by_day))
            .groupBy(*SKU, "run", "price").agg(F.min("order_date").alias("start_date"), F.max("order_date").alias("last_sale"),
                                               *[F.sum(c).alias(c) for c in ("units", "revenue", "profit")]))
    by_run = Window.partitionBy(*SKU).orderBy("run")
    runs = runs.withColumn("end_date", F.coalesce(F.date_sub(F.lead("start_date").over(by_run), 1), "last_sale"))
    runs = runs.withColumn("days", F.datediff("end_date", "start_date") + 1)
    totals = ("units", "revenue", "profit")
    runs = runs.withColumns({f"{c}_per_day": div(c, "days") for c in totals})
    before = ["price", *(f"{c}_per_day" for c in totals)]
    return runs.select(*SKU, "start_date", "end_date", "price", "days", "units", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                       F.col("profit").cast(DOUBLE).alias("profit"), *before[1:],
                       *[F.lag(c).over(by_run).alias(f"previous_{c}") for c in before])


def level_starts(units: np.ndarray) -> list[int]:
    """First days of the runs of steady demand that fit best.

    The fit is the squared distance of each day from its run's mean, plus a
    penalty for each run that grows with the noise between successive days. Of
    equal fits, fewer runs win, then earlier starts.
    """
    n = len(units)
    if n < 2 * LEAST_DAYS:
        return [0]
    noise = np.mean(np.diff(units) ** 2) / 2
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (units, units ** 2))
    near = 1e-12 * max(squares[-1], 1e-300)
    # From the last day back: the best fit of all days from i on, its runs, and where its second run starts.
    best, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0
    for i in range(n - LEAST_DAYS, -1, -1):
        j = np.arange(i + LEAST_DAYS, n + 1)
        fit = squares[j] - squares[i] - (total[j] - total[i]) ** 2 / (j - i) + RUN_PENALTY * np.log(n) * noise + best[j]
        equal = np.flatnonzero(fit <= fit.min() + near)
        chosen = equal[np.argmin(runs[j[equal]])]
        best[i], runs[i], following[i] = fit[chosen], runs[j[chosen]] + 1, j[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_shifts(sales: DataFrame, ads_daily: DataFrame) -> DataFrame:
    """Days on which a SKU's daily units moved to a lasting new level.

    ``sales`` are costed daily sales by price, ``ads_daily`` daily ad totals. Days
    without sales between a SKU's first and last one count as 0 units. Each shift
    shows mean units, mean price and mean ad spend a day of the level before and
    of the one it starts. Sales are totalled by day first, so a SKU's history is one short row.
    """
    days = sales.groupBy(*SKU, "order_date").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    history = days.groupBy(*SKU).agg(F.sort_array(F.collect_list(F.struct("order_date", "units"))).alias("days"))

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = []
            for at, units in zip(batch["at"], batch["units"]):
                daily = np.zeros(at[-1] + 1)
                daily[at] = units
                starts.append(level_starts(daily))
            yield batch[SKU].assign(first=batch["first"], length=[at[-1] + 1 for at in batch["at"]], starts=starts)

    first = F.col("days")[0]["order_date"]
    known = history.select(*SKU, first.alias("first"), F.transform("days", lambda d: F.datediff(d["order_date"], first)).alias("at"),
                           F.col("days.units").alias("units"))
    runs = known.mapInPandas(levels, "user_id string, marketplace string, sku string, first date, length int, starts array<int>")
    runs = runs.select(*SKU, "first", "length", "starts", F.posexplode("starts").alias("level", "start"))
    end = F.coalesce(F.try_element_at("starts", F.col("level") + 2), "length")
    runs = runs.filter(F.size("starts") > 1).select(
        *SKU, "level", F.date_add("first", F.col("start")).alias("shift_date"), (end - F.col("start")).alias("length"))
    by_day = runs.withColumn("order_date", F.explode(F.sequence("shift_date", F.date_add("shift_date", F.col("length") - 1))))
    spend = ads_daily.groupBy(*SKU, "order_date").agg(F.sum("ads_spend").alias("ads_spend"))
    levels_ = (by_day.join(days, [*SKU, "order_date"], "left").join(spend, [*SKU, "order_date"], "left")
               .groupBy(*SKU, "level", "shift_date", "length")
               .agg(*[F.sum(c).alias(c) for c in ("units", "revenue", "ads_spend")]))
    values = {"units": div(F.coalesce("units", F.lit(0)), "length"), "price": div("revenue", "units"),
              "ads_spend": div(F.coalesce("ads_spend", F.lit(0)), "length")}
    by_level = Window.partitionBy(*SKU).orderBy("level")

    def pair(name: str, value: Column) -> list[Column]:
        return [F.lag(value).over(by_level).alias(f"{name}_before"), value.alias(f"{name}_after")]

    return (levels_.select(*SKU, "level", "shift_date", *[c for name, value in values.items() for c in pair(name, value)])
            .filter(F.col("level") > 0).drop("level"))
