"""Input quality: counts of rows the cleaning rules drop, SKUs without usable
costs, quarantine of unusable order lines and the current-state merge of
re-imported order lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.expressions import money_sum
from pricewise.operators.facts import is_cancelled
from pricewise.operators.keys import SKU, TENANT
from pricewise.sources.schemas import ORDER_LINES

ORDER_COLUMNS = [f.name for f in ORDER_LINES.fields]


def order_line_validation(orders: DataFrame) -> DataFrame:
    """Per tenant: lines kept by the cleaning rule and lines dropped, by reason."""
    sku_ok, price_ok, qty_ok = (F.col("sku").isNotNull(), F.col("price").isNotNull(),
                                F.col("quantity").isNotNull())
    cancelled = is_cancelled(F.col("order_status"))
    kept = sku_ok & price_ok & qty_ok & ~cancelled
    return (orders.groupBy(*TENANT)
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(~sku_ok).alias("missing_sku"),
                 F.count_if(~price_ok).alias("missing_price"),
                 F.count_if(~qty_ok).alias("missing_quantity"),
                 F.count_if(cancelled).alias("cancelled"),
                 F.count_if(kept).alias("kept_lines"),
                 F.count_if(kept & (F.col("price") <= 0)).alias("non_positive_price"),
                 F.count_if(kept & (F.col("quantity") == 0)).alias("zero_quantity")))


def ad_report_validation(ads: DataFrame) -> DataFrame:
    """Per tenant: ad report rows that daily totals or the sales-and-ads fact
    would drop or treat specially, including exact repeats."""
    metrics = ["ads_spend", "impressions", "clicks", "ads_units", "ads_sales_revenue"]
    any_null = F.lit(False)
    for m in metrics:
        any_null = any_null | F.col(m).isNull()
    counts = (ads.groupBy(*TENANT)
              .agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(F.col("sku").isNull()).alias("missing_sku"),
                   F.count_if(F.col("user_id") == "").alias("empty_user"),
                   F.count_if(F.col("seller_connection_id") == "").alias("empty_connection"),
                   F.count_if(F.col("seller_connection_id").isNull()).alias("null_connection"),
                   F.count_if(any_null).alias("null_metric_rows"),
                   F.count_if(F.col("ads_spend") == 0).alias("zero_spend_rows")))
    repeats = (ads.groupBy(*ads.columns).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*TENANT).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows")))
    cond = [counts[k].eqNullSafe(repeats[k]) for k in TENANT]
    return counts.join(repeats, cond, "left").select(
        *[counts[k] for k in TENANT], "total_rows", "missing_sku", "empty_user",
        "empty_connection", "null_connection", "null_metric_rows",
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        "zero_spend_rows")


def skus_missing_costs(window_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """SKUs sold in the window whose profit cannot be computed."""
    incomplete = ~F.col("has_complete_costs")
    sold = (window_lines.groupBy(*SKU)
            .agg(F.count_if(incomplete).alias("_incomplete_rows"),
                 money_sum(F.when(incomplete, F.col("revenue"))).alias("revenue_60d"),
                 F.sum(F.when(incomplete, F.col("quantity"))).cast("bigint").alias("units_60d"))
            .filter(F.col("_incomplete_rows") > 0))
    cost = (costs.groupBy(*SKU)
            .agg(F.count(F.lit(1)).alias("_cost_rows"),
                 F.bool_or(F.col("cogs").isNull()).alias("_no_cogs"),
                 F.bool_or(F.col("fba_fee").isNull()).alias("_no_fba"),
                 F.bool_or(F.col("amazon_fee_percent").isNull()).alias("_no_pct")))
    j = sold.join(cost, SKU, "left")
    has_row = F.col("_cost_rows").isNotNull()
    return j.select(
        *SKU, (~has_row).alias("missing_cost_row"),
        F.coalesce(F.col("_no_cogs"), F.lit(False)).alias("missing_cogs"),
        F.coalesce(F.col("_no_fba"), F.lit(False)).alias("missing_fba_fee"),
        F.coalesce(F.col("_no_pct"), F.lit(False)).alias("missing_fee_percent"),
        F.coalesce(F.col("revenue_60d"), F.lit(0)).cast("decimal(38,2)").alias("revenue_60d"),
        F.coalesce(F.col("units_60d"), F.lit(0)).cast("bigint").alias("units_60d"),
        F.coalesce(F.col("_cost_rows") > 1, F.lit(False)).alias("duplicate_cost_rows"))


REQUIRED_FOR_ANALYSIS = ["user_id", "marketplace", "order_date", "sku", "price", "quantity"]


def invalid_reason(columns=REQUIRED_FOR_ANALYSIS):
    """Comma-joined names of the required columns that are NULL (or NULL)."""
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.when(reason != "", reason)


def split_invalid_order_lines(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into (valid, quarantined-with-reason).

    A line is unusable when a column every analysis needs is NULL.
    Cancelled, zero-priced, negative or zero-quantity lines are business
    cases and stay valid. Every input row lands in exactly one output.
    """
    missing = reduce(or_, [F.col(c).isNull() for c in REQUIRED_FOR_ANALYSIS])
    return orders.filter(~missing), orders.filter(missing).withColumn("reason", invalid_reason())


def merge_order_line_imports(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current state of order lines after merging ``batch``: per id, the
    version with the latest ``imported_at`` (NULL is older than any stamp).

    Identical repeats collapse; ties between differing versions resolve to
    the greatest row, so the result does not depend on batch order and a
    re-merged batch changes nothing. Nearly every id is new, so lines are not
    combined before they are shuffled: that would sort all that a task reads.
    """
    rows = batch.select(*ORDER_COLUMNS)
    if current is not None:
        rows = current.select(*ORDER_COLUMNS).unionByName(rows)
    others = [c for c in ORDER_COLUMNS if c not in ("id", "imported_at")]
    latest = F.max(F.struct(F.col("imported_at"), *[F.col(c) for c in others]))
    return (rows.repartition("id").groupBy("id").agg(latest.alias("_v"))
            .select(*[F.col("id") if c == "id" else F.col(f"_v.{c}").alias(c)
                      for c in ORDER_COLUMNS]))


def unified_skus(orders: DataFrame, ads: DataFrame, costs: DataFrame) -> DataFrame:
    """Spellings of a tenant's SKU that differ only in case or outer white space, and the one to use.

    That is the one with costs, if only one has them. If none has, it is the one
    with the most order lines, then ad reports, then the first in code point order.
    If several have, they may be different products, and each keeps its own.
    """
    counts = {"order_lines": orders, "ad_reports": ads, "_costs": costs}
    uses = None
    for name, df in counts.items():
        own = df.filter(F.col("sku").isNotNull()).groupBy(*SKU).agg(F.count("*").alias(name))
        uses = own if uses is None else uses.unionByName(own, allowMissingColumns=True)
    zero = F.lit(0)
    spellings = uses.groupBy(*SKU).agg(*[F.coalesce(F.sum(n), zero).cast("bigint").alias(n) for n in counts])
    alike = Window.partitionBy(*TENANT, "_alike")
    best = alike.orderBy(F.desc("has_costs"), F.desc("order_lines"), F.desc("ad_reports"), "sku")
    return (spellings.withColumns({"_alike": F.regexp_replace(F.lower("sku"), r"(?U)^\s+|\s+$", ""), "has_costs": F.col("_costs") > 0})
            .withColumns({"_spellings": F.count("*").over(alike), "_costed": F.count_if("has_costs").over(alike),
                          "_best": F.first("sku").over(best)})
            .filter(F.col("_spellings") > 1)
            .select(*SKU, F.when(F.col("_costed") > 1, F.col("sku")).otherwise(F.col("_best")).alias("unified_sku"),
                    "order_lines", "ad_reports", "has_costs"))


def with_unified_skus(df: DataFrame, unified: DataFrame) -> DataFrame:
    """``df`` with each SKU under its unified spelling; rows, order of columns and all else stay."""
    known = unified.filter(F.col("sku") != F.col("unified_sku")).select(*SKU, "unified_sku")
    return df.join(known, SKU, "left").select(*[F.coalesce("unified_sku", "sku").alias("sku") if c == "sku" else df[c] for c in df.columns])
