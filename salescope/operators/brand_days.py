"""One flat row per brand and day from the sales, product and search feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.sqltext import CURRENT_PRODUCT_SALES, CURRENT_SALES, CURRENT_TRENDS


def brand_day_figures(sales: DataFrame, fact: DataFrame, products: DataFrame, trends: DataFrame) -> DataFrame:
    """Sales, product and search figures side by side, from current rows of the three feeds.

    The feeds are stacked, not joined: each row fills only its own feed's
    columns, so one grouped aggregate gives every figure, rows of one feed
    cannot multiply another's, and a feed without rows for the day leaves nulls.
    """
    of_sales = sales.select(
        "brand",
        F.col("sale_date").alias("day"),
        "revenue",
        "orders",
        F.coalesce("visitors", F.lit(0)).alias("visitors"),
        F.coalesce("ad_spend", F.lit(0)).cast("decimal(12,2)").alias("ad_spend"),
    )
    of_products = fact.join(products.select("product_id", "brand"), "product_id").select(
        "brand", F.col("sale_date").alias("day"), F.col("revenue").alias("product_revenue"), (F.col("revenue") > 0).cast("bigint").alias("sold")
    )
    of_trends = trends.filter(F.col("trend_value").isNotNull()).select("brand", F.col("trend_date").alias("day"), "trend_value")
    rows = of_sales.unionByName(of_products, allowMissingColumns=True).unionByName(of_trends, allowMissingColumns=True)
    values = F.count("trend_value")
    return rows.groupBy("brand", "day").agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("visitors").alias("visitors"),
        F.sum("ad_spend").cast("decimal(22,2)").alias("ad_spend"),
        F.sum("product_revenue").cast("decimal(24,2)").alias("product_revenue"),
        F.sum("sold").alias("products_sold"),
        F.when(values > 0, F.sum("trend_value").cast("double") / values).alias("search_index"),
    )


BRAND_DAY_FIGURES_SQL = f"""
WITH s AS (
  SELECT brand, sale_date AS day, sum(revenue) AS revenue, sum(orders)::BIGINT AS orders, sum(COALESCE(visitors, 0))::BIGINT AS visitors,
         sum(COALESCE(ad_spend, 0)) AS ad_spend
  FROM {CURRENT_SALES} GROUP BY ALL
),
p AS (
  SELECT brand, sale_date AS day, sum(revenue) AS product_revenue, count(*) FILTER (WHERE revenue > 0) AS products_sold
  FROM {CURRENT_PRODUCT_SALES} f JOIN products USING (product_id) GROUP BY ALL
),
t AS (
  SELECT brand, trend_date AS day, sum(trend_value)::DOUBLE / count(*) AS search_index
  FROM {CURRENT_TRENDS} WHERE trend_value IS NOT NULL GROUP BY ALL
)
SELECT brand, day, revenue, orders, visitors, ad_spend, product_revenue, products_sold, search_index
FROM s FULL JOIN p USING (brand, day) FULL JOIN t USING (brand, day)
"""
