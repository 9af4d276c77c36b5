"""Product reports: one day's product sales, rankings and the top sellers.

Inputs are current product rows (see
:func:`salescope.operators.current.latest_product_sales`) and the product
dimension. The dimension join is left to Spark: it broadcasts the dimension
when its measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date, round_ratio
from salescope.functions.sqltext import CURRENT_PRODUCT_SALES, cents, half_up
from salescope.operators.ranking import rank_desc

DEFAULT_DAY = "2026-02-12"
DEFAULT_AS_OF = "2026-02-13"


def product_sales(fact: DataFrame, products: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """One day's products with revenue > 0, with brand and name; ids missing from products drop out."""
    d = as_date(day)
    rows = fact.filter((F.col("sale_date") == F.lit(d)) & (F.col("revenue") > 0))
    return rows.join(products.select("product_id", "brand", "product_name"), "product_id", "inner")


def product_sales_day(fact: DataFrame, products: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return product_sales(fact, products, day).select(
        "product_id", "brand", "product_name", "revenue", "quantity_sold", "orders"
    )


def product_ranks(fact: DataFrame, products: DataFrame, day: str | dt.date = DEFAULT_DAY, buckets: int = 32) -> DataFrame:
    """Overall and within-brand revenue rank and share of every product on one day."""
    rows = product_sales(fact, products, day).select("product_id", "brand", "revenue")
    ranked = rank_desc(rows, "revenue", (), "overall_rank", buckets)
    ranked = rank_desc(ranked, "revenue", ("brand",), "brand_rank", buckets)
    day_total = rows.agg(F.sum("revenue")).scalar()
    brand_totals = rows.groupBy("brand").agg(F.sum("revenue").alias("brand_revenue"))
    out = ranked.join(brand_totals, "brand")
    return out.select(
        "product_id",
        "brand",
        "revenue",
        "overall_rank",
        "brand_rank",
        round_ratio(F.col("revenue") * 100, day_total, 1, "decimal(5,1)").alias("overall_share"),
        round_ratio(F.col("revenue") * 100, F.col("brand_revenue"), 1, "decimal(5,1)").alias("brand_share"),
    )


def top_products(fact: DataFrame, products: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Products of as_of - 1 with revenue rank <= k (ties can add rows), with share of all product revenue.

    rank <= k exactly when revenue >= the k-th largest revenue, so the head is
    found with a distributed top-k (``TakeOrderedAndProject``) and a scalar
    subquery; no global sort of the day's rows is needed, and the day total is
    a separate scalar aggregate.
    """
    y = as_date(as_of) - dt.timedelta(days=1)
    rows = product_sales(fact, products, y)
    kth = rows.select("revenue").orderBy(F.col("revenue").desc()).limit(k).agg(F.min("revenue")).scalar()
    total = rows.agg(F.sum("revenue")).scalar()
    head = rows.filter(F.col("revenue") >= kth)
    # the head holds at most k distinct revenues: rank those, then attach to the rows
    values = head.groupBy("revenue").agg(F.count(F.lit(1)).alias("_n"))
    above = F.coalesce(
        F.sum("_n").over(Window.orderBy(F.col("revenue").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranks = values.select("revenue", (above + 1).cast("bigint").alias("revenue_rank"))
    ranked = head.join(ranks, "revenue")
    return ranked.select(
        "product_id",
        "brand",
        "product_name",
        "revenue",
        "quantity_sold",
        "orders",
        "avg_rating",
        "review_count",
        round_ratio(F.col("revenue") * 100, total, 1, "decimal(5,1)").alias("share_pct"),
        "revenue_rank",
    )


def daily_product_ranks(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of :func:`top_products` for every day and rank, keyed by sale_date too.

    Filters on the day and on ``revenue_rank <= k`` are meant to follow: the
    first reaches the scan, the second lets each task keep its best k rows.
    """
    rows = fact.filter(F.col("revenue") > 0).join(products.select("product_id", "brand", "product_name"), "product_id")
    totals = rows.groupBy("sale_date").agg(F.sum("revenue").alias("day_revenue"))
    rank = F.rank().over(Window.partitionBy("sale_date").orderBy(F.col("revenue").desc()))
    return (
        rows.withColumn("revenue_rank", rank.cast("bigint"))
        .join(totals, "sale_date")
        .withColumn("share_pct", round_ratio(F.col("revenue") * 100, F.col("day_revenue"), 1, "decimal(5,1)"))
    )


_DAY_ROWS = f"""
WITH day AS (
  SELECT f.*, p.brand, p.product_name FROM {CURRENT_PRODUCT_SALES} f JOIN products p USING (product_id)
  WHERE f.sale_date = DATE '2026-02-12' AND f.revenue > 0
)"""

PRODUCT_SALES_DAY_SQL = f"""{_DAY_ROWS}
SELECT product_id, brand, product_name, revenue, quantity_sold, orders FROM day
"""

PRODUCT_RANKS_SQL = f"""{_DAY_ROWS}
SELECT product_id, brand, revenue,
       rank() OVER (ORDER BY revenue DESC)::BIGINT AS overall_rank,
       rank() OVER (PARTITION BY brand ORDER BY revenue DESC)::BIGINT AS brand_rank,
       {half_up(cents("100 * revenue"), cents("SUM(revenue) OVER ()"), 1)} AS overall_share,
       {half_up(cents("100 * revenue"), cents("SUM(revenue) OVER (PARTITION BY brand)"), 1)} AS brand_share
FROM day
"""

TOP_PRODUCTS_SQL = f"""{_DAY_ROWS},
r AS (
  SELECT *, rank() OVER (ORDER BY revenue DESC)::BIGINT AS revenue_rank,
         {half_up(cents("100 * revenue"), cents("SUM(revenue) OVER ()"), 1)} AS share_pct
  FROM day
)
SELECT product_id, brand, product_name, revenue, quantity_sold, orders, avg_rating, review_count, share_pct, revenue_rank
FROM r WHERE revenue_rank <= 5
"""
