"""Incremental loads: newly landed files are merged into partitioned tables.

Both jobs read their feed with ``readStream`` and process each micro-batch in
``foreachBatch``. A batch touches a set of date partitions; the job reads
those partitions of the target table, merges the batch into them with the
same order-independent reduction the batch jobs use, cuts the lineage with a
reliable checkpoint (so the partitions can be overwritten while they were
read), and overwrites only those partitions. A replayed batch recomputes the
same rows, so a restart from the stream checkpoint neither loses nor
duplicates data. No watermark is used: a late correction must still replace
its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope import schemas
from salescope.functions.expressions import pct_change
from salescope.operators import current
from salescope.operators.kpis import DEFAULT_ORDER_THRESHOLD, DEFAULT_REVENUE_THRESHOLD
from salescope.plans.sinks import write_partitioned


def _existing(spark: SparkSession, path: str, schema, date_col: str, dates: DataFrame) -> DataFrame | None:
    """Stored rows of the batch's dates; None before the first batch. The dates are a list, so other partitions are not read."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col(date_col).isin(calendar_days(dates)))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _maintained(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a stream maintains; without rows before the first file has landed."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def calendar_days(dates: DataFrame) -> list:
    """The distinct dates of a one-column frame: one for each calendar day at most."""
    return [r[0] for r in dates.distinct().collect() if r[0] is not None]


#: Landed files that one micro-batch takes; a backlog loads in as many batches as it needs.
FILES_PER_BATCH = 200


def read_feed(spark: SparkSession, source: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over ``source``: a folder of landed files, or one file (its folder, filtered to its name)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


# --- listings -------------------------------------------------------------------


def merge_listing_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of listing rows into ``table`` (best rank per crawl, source and name)."""
    schema = schemas.MARKET_COMPETITORS
    rows = batch.select(*[f.name for f in schema.fields])
    dates = rows.select("crawl_date").distinct()
    old = _existing(spark, table, schema, "crawl_date", dates)
    merged = current.best_rank_listings(rows if old is None else old.unionByName(rows))
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged, table, "crawl_date")


def incremental_listing_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream listing files landing under ``source`` into ``table``, partitioned by crawl_date.

    The result equals the batch reduction of all rows (one row per crawl,
    source and name at its best rank), whatever the split into batches.
    """
    stream = read_feed(spark, source, schemas.MARKET_COMPETITORS, files_per_batch)
    _run(stream, lambda df, _epoch: merge_listing_batch(spark, df, table), checkpoint, available_now)
    return _maintained(spark, table, schemas.MARKET_COMPETITORS)


# --- daily KPI alerts -----------------------------------------------------------

ALERT_ROWS = (
    "brand string, day date, revenue decimal(24,2), orders bigint, prev_revenue decimal(24,2), prev_orders bigint, "
    "revenue_change_pct double, order_change_pct double, revenue_alert boolean, order_alert boolean"
)
ALERT_ROW_COLUMNS = [field.split()[0] for field in ALERT_ROWS.split(", ")]


def daily_alert_rows(
    sales: DataFrame,
    overrides: DataFrame | None,
    revenue_threshold: float = DEFAULT_REVENUE_THRESHOLD,
    order_threshold: float = DEFAULT_ORDER_THRESHOLD,
) -> DataFrame:
    """One row per (brand, day) with sales: the day against the same weekday a week earlier, with alert flags."""
    daily = sales.groupBy("brand", F.col("sale_date").alias("day")).agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
    prev = daily.select(
        "brand", F.date_add("day", 7).alias("day"), F.col("revenue").alias("prev_revenue"), F.col("orders").alias("prev_orders")
    )
    rows = daily.join(prev, ["brand", "day"], "left")
    if overrides is not None:
        rows = rows.join(overrides.select("brand", "revenue_threshold", "order_threshold"), "brand", "left")
    else:
        rows = rows.withColumns({"revenue_threshold": F.lit(None).cast("double"), "order_threshold": F.lit(None).cast("double")})
    rows = rows.withColumns(
        {"revenue_change_pct": pct_change("revenue", "prev_revenue"), "order_change_pct": pct_change("orders", "prev_orders")}
    )
    rt = F.coalesce(F.col("revenue_threshold"), F.lit(revenue_threshold))
    ot = F.coalesce(F.col("order_threshold"), F.lit(order_threshold))
    rows = rows.withColumns(
        {
            "revenue_alert": F.coalesce(F.col("revenue_change_pct") < rt, F.lit(False)),
            "order_alert": F.coalesce(F.col("order_change_pct") < ot, F.lit(False)),
        }
    )
    return rows.select(*ALERT_ROW_COLUMNS)


def merge_sales_batch(spark: SparkSession, batch: DataFrame, current_table: str, alerts_table: str, overrides: DataFrame | None) -> None:
    """Upsert a batch of sales rows, then recompute the alert rows of each changed day d and of d + 7."""
    schema = schemas.BRAND_DAILY_SALES
    rows = batch.select(*[f.name for f in schema.fields])
    touched = rows.select("sale_date").distinct()
    old = _existing(spark, current_table, schema, "sale_date", touched)
    merged = current.latest_brand_sales(rows if old is None else old.unionByName(rows)).checkpoint(eager=True)
    write_partitioned(merged, current_table, "sale_date")

    affected = touched.unionByName(touched.select(F.date_add("sale_date", 7).alias("sale_date"))).distinct()
    needed = affected.unionByName(affected.select(F.date_sub("sale_date", 7).alias("sale_date"))).distinct()
    cur = spark.read.schema(schema).parquet(current_table).filter(F.col("sale_date").isin(calendar_days(needed)))
    alerts = daily_alert_rows(cur, overrides).join(affected.withColumnRenamed("sale_date", "day"), "day", "left_semi")
    alerts = alerts.checkpoint(eager=True)
    write_partitioned(alerts, alerts_table, "day")


def incremental_alerts(
    spark: SparkSession,
    source: str,
    current_table: str,
    alerts_table: str,
    checkpoint: str,
    overrides: DataFrame | None = None,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream sales files landing under ``source``; keep current rows and daily alert rows up to date.

    The alert table equals :func:`daily_alert_rows` over all current rows.
    """
    stream = read_feed(spark, source, schemas.BRAND_DAILY_SALES, files_per_batch)
    if overrides is not None:
        overrides = overrides.checkpoint(eager=True)
    _run(stream, lambda df, _epoch: merge_sales_batch(spark, df, current_table, alerts_table, overrides), checkpoint, available_now)
    return _maintained(spark, alerts_table, ALERT_ROWS).select(*ALERT_ROW_COLUMNS)


# Reference query (DuckDB): the alert table the stream maintains, computed in one batch.
INCREMENTAL_ALERTS_SQL = """
WITH c AS (
  SELECT * FROM brand_daily_sales QUALIFY row_number() OVER (PARTITION BY sale_date, brand, channel ORDER BY updated_at DESC) = 1
),
d AS (SELECT brand, sale_date AS day, SUM(revenue) AS revenue, SUM(orders)::BIGINT AS orders FROM c GROUP BY ALL),
j AS (
  SELECT d.brand, d.day, d.revenue, d.orders, p.revenue AS prev_revenue, p.orders AS prev_orders,
         CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL ELSE 100.0 * (d.revenue::DOUBLE - p.revenue::DOUBLE) / p.revenue::DOUBLE END AS revenue_change_pct,
         CASE WHEN p.orders IS NULL OR p.orders = 0 THEN NULL ELSE 100.0 * (d.orders - p.orders)::DOUBLE / p.orders END AS order_change_pct,
         COALESCE(o.revenue_threshold, -20.0) AS rt, COALESCE(o.order_threshold, -15.0) AS ot
  FROM d LEFT JOIN d p ON p.brand = d.brand AND p.day = d.day - 7 LEFT JOIN alert_overrides o ON o.brand = d.brand
)
SELECT brand, day, revenue, orders, prev_revenue, prev_orders, revenue_change_pct, order_change_pct,
       COALESCE(revenue_change_pct < rt, FALSE) AS revenue_alert, COALESCE(order_change_pct < ot, FALSE) AS order_alert
FROM j
"""
