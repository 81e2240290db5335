"""Streaming order economics and daily totals.

Order lines and ad reports arrive as files in a landing folder and are read
with Structured Streaming using the declared schemas. Progress is kept in a
checkpoint folder, so a stopped job resumes where it left off.

* :func:`start_order_economics` appends cleaned, costed lines to a parquet
  table through the exactly-once file sink.
* :func:`start_daily_ads` and :func:`start_daily_sku_sales` keep daily
  totals without a watermark, so rows for any old date still count. Each
  micro-batch is pre-aggregated and written as its own partition of a
  delta table (``batch=<id>``); a replayed batch overwrites its own
  partition instead of adding to it. Readers sum the deltas per key
  (:func:`read_daily_ads`, :func:`read_daily_sku_sales`), which needs no
  state store that grows with every key ever seen.
* :func:`compact_daily_ads` and :func:`compact_daily_sku_sales` fold all
  deltas so far into a versioned, committed base; readers then take the
  newest base plus only the later deltas, so a long-running stream does not
  make reads slower and no file is rewritten while it may be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.operators import facts
from pricewise.sources import store as st
from pricewise.sources.schemas import AD_REPORTS, MONEY_SUM, ORDER_LINES

BASE = "_base"

ECONOMICS_STREAM_COLUMNS = [
    "user_id", "marketplace", "sku", "order_date", "price", "quantity", "revenue",
    "amazon_fee", "profit_before_ads", "has_complete_costs",
]


def read_order_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Order line files in ``landing`` as a stream, with the declared schema."""
    r = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def read_ad_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(AD_REPORTS)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")


def start_order_economics(spark: SparkSession, landing: str, costs: DataFrame, sink: str,
                          checkpoint: str, available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Continuously clean and cost new order lines into ``sink``.

    The cost table is a static lookup joined to every micro-batch. Late
    lines are processed like any other; nothing is dropped for lateness.
    """
    lines = facts.order_economics(read_order_stream(spark, landing, files_per_batch), costs)
    w = (lines.select(*ECONOMICS_STREAM_COLUMNS).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now).start()


def _deltas(table: str) -> str:
    return f"{table.rstrip('/')}/deltas"


def _delta_writer(table: str, aggregate):
    def write(batch: DataFrame, batch_id: int) -> None:
        (aggregate(batch).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(_deltas(table)))
    return write


def _current_rows(spark: SparkSession, table: str, last: int | None = None) -> DataFrame:
    """The newest compacted base (tagged with the last batch it covers)
    plus every delta written after it, up to batch ``last`` if given."""
    deltas = spark.read.parquet(_deltas(table))
    if last is not None:
        deltas = deltas.filter(F.col("batch") <= last)
    try:
        version = st.latest_version(spark, table, BASE)
    except st.SnapshotMissing:
        return deltas
    covered = int(version.lstrip("b"))
    base = st.read_snapshot(spark, table, BASE, "rows", version)
    return base.unionByName(deltas.filter(F.col("batch") > covered))


def _compact(spark: SparkSession, table: str, key: list[str],
             total: Callable[[DataFrame], DataFrame]) -> str:
    """Store the totals of all rows up to the newest batch as the new base.

    The newest batch is read first and bounds the sum, so a batch that lands
    meanwhile stays a delta of its own.
    """
    last = spark.read.parquet(_deltas(table)).agg(F.max("batch")).first()[0]
    summed = total(_current_rows(spark, table, int(last)))
    version = f"b{int(last):020d}"
    rows = summed.withColumn("batch", F.lit(int(last)).cast("long"))
    return st.publish_snapshot(spark, table, BASE, {"rows": (rows, key)}, version)


DAILY_ADS_KEY = ["user_id", "seller_connection_id", "marketplace", "sku", "order_date"]


def start_daily_ads(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain daily ad totals per SKU and connection as reports arrive."""
    stream = read_ad_stream(spark, landing, files_per_batch)
    w = (stream.writeStream.foreachBatch(_delta_writer(table, facts.daily_ads))
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def read_daily_ads(spark: SparkSession, table: str) -> DataFrame:
    """Current daily ad totals: the base and later deltas summed per key."""
    return _sum_daily_ads(_current_rows(spark, table))


def compact_daily_ads(spark: SparkSession, table: str) -> str:
    """Fold every delta so far into a new committed base; returns its version."""
    return _compact(spark, table, DAILY_ADS_KEY, _sum_daily_ads)


def _sum_daily_ads(d: DataFrame) -> DataFrame:
    return (d.groupBy(*DAILY_ADS_KEY)
            .agg(F.max("asin").alias("asin"),
                 F.sum("ads_spend").cast(MONEY_SUM).alias("ads_spend"),
                 F.sum("impressions").cast("bigint").alias("impressions"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("ads_units").cast("bigint").alias("ads_units"),
                 F.sum("ads_sales_revenue").cast(MONEY_SUM).alias("ads_sales_revenue"))
            .select("user_id", "seller_connection_id", "marketplace", "sku", "asin",
                    "order_date", "ads_spend", "impressions", "clicks", "ads_units",
                    "ads_sales_revenue"))


SALES_KEY = ["user_id", "seller_connection_id", "marketplace", "sku", "order_date"]


def _daily_sales(costs: DataFrame):
    def aggregate(batch: DataFrame) -> DataFrame:
        lines = facts.costed_lines(batch, costs)
        return (lines.groupBy(*SALES_KEY)
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("quantity").cast("bigint").alias("units"),
                     F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                     F.sum("profit_exact").alias("profit_exact"),
                     F.count("profit_exact").alias("profit_known")))
    return aggregate


def start_daily_sku_sales(spark: SparkSession, landing: str, costs: DataFrame, table: str,
                          checkpoint: str, available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain daily cleaned sales per SKU and connection as lines arrive,
    including lines imported weeks after their order date."""
    stream = read_order_stream(spark, landing, files_per_batch)
    w = (stream.writeStream.foreachBatch(_delta_writer(table, _daily_sales(costs)))
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def _sum_sales(d: DataFrame) -> DataFrame:
    return (d.groupBy(*SALES_KEY)
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                 F.sum("profit_exact").alias("profit_exact"),
                 F.sum("profit_known").cast("bigint").alias("profit_known")))


def read_daily_sku_sales(spark: SparkSession, table: str) -> DataFrame:
    """Current daily sales: the base and later deltas summed per key."""
    d = _sum_sales(_current_rows(spark, table))
    return d.select(*SALES_KEY, "lines", "units", "revenue",
                    F.when(F.col("profit_known") > 0, F.col("profit_exact").cast("double"))
                    .alias("profit_before_ads"))


def compact_daily_sku_sales(spark: SparkSession, table: str) -> str:
    """Fold every delta so far into a new committed base; returns its version."""
    return _compact(spark, table, SALES_KEY, _sum_sales)
