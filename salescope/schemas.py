"""Explicit schemas of the input tables.

Every scan uses one of these, so a file with a drifted schema fails at read
time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRAND_DAILY_SALES = _schema(
    ("sale_date", T.DateType()),
    ("brand", T.StringType()),
    ("channel", T.StringType()),
    ("revenue", T.DecimalType(14, 2)),
    ("orders", T.LongType()),
    ("quantity_sold", T.LongType()),
    ("visitors", T.LongType()),
    ("conversion_rate", T.DecimalType(5, 2)),
    ("ad_spend", T.DecimalType(12, 2)),
    ("roas", T.DecimalType(8, 2)),
    ("updated_at", T.TimestampType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("brand", T.StringType()),
    ("product_name", T.StringType()),
    ("sku", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DecimalType(10, 2)),
)

PRODUCT_DAILY_SALES = _schema(
    ("sale_date", T.DateType()),
    ("product_id", T.LongType()),
    ("revenue", T.DecimalType(14, 2)),
    ("quantity_sold", T.LongType()),
    ("orders", T.LongType()),
    ("avg_rating", T.DecimalType(3, 2)),
    ("review_count", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

MARKET_COMPETITORS = _schema(
    ("crawl_date", T.DateType()),
    ("source", T.StringType()),
    ("category", T.StringType()),
    ("product_name", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DecimalType(12, 2)),
    ("ranking", T.LongType()),
    ("review_count", T.LongType()),
    ("avg_rating", T.DecimalType(3, 2)),
)

SEARCH_PAGES = _schema(
    ("crawl_date", T.DateType()),
    ("source", T.StringType()),
    ("category", T.StringType()),
    ("page", T.IntegerType()),
    ("html", T.StringType()),
)

SHOP_RESPONSES = _schema(
    ("crawl_date", T.DateType()),
    ("source", T.StringType()),
    ("category", T.StringType()),
    ("page", T.IntegerType()),
    ("body", T.StringType()),
)

KEYWORD_CATALOG = _schema(
    ("brand", T.StringType()),
    ("product_group", T.StringType()),
    ("keyword", T.StringType()),
)

SEARCH_TRENDS = _schema(
    ("trend_date", T.DateType()),
    ("brand", T.StringType()),
    ("product_group", T.StringType()),
    ("keyword", T.StringType()),
    ("source", T.StringType()),
    ("trend_value", T.DecimalType(6, 2)),
    ("collected_at", T.TimestampType()),
)

TREND_RESPONSES = _schema(
    ("request_id", T.LongType()),
    ("source", T.StringType()),
    ("requested_at", T.TimestampType()),
    ("body", T.StringType()),
)

BRAND_KEYWORDS = _schema(
    ("priority", T.LongType()),
    ("keyword", T.StringType()),
    ("brand", T.StringType()),
    ("is_own", T.BooleanType()),
)

AB_TEST_RESULTS = _schema(
    ("test_id", T.LongType()),
    ("test_date", T.DateType()),
    ("variant", T.StringType()),
    ("visitors", T.LongType()),
    ("conversions", T.LongType()),
    ("revenue", T.DecimalType(12, 2)),
    ("avg_order_value", T.DecimalType(10, 2)),
    ("bounce_rate", T.DecimalType(5, 2)),
)

ALERT_OVERRIDES = _schema(
    ("brand", T.StringType()),
    ("revenue_threshold", T.DoubleType()),
    ("order_threshold", T.DoubleType()),
)

TABLES: dict[str, T.StructType] = {
    "brand_daily_sales": BRAND_DAILY_SALES,
    "products": PRODUCTS,
    "product_daily_sales": PRODUCT_DAILY_SALES,
    "market_competitors": MARKET_COMPETITORS,
    "search_pages": SEARCH_PAGES,
    "shop_responses": SHOP_RESPONSES,
    "keyword_catalog": KEYWORD_CATALOG,
    "search_trends": SEARCH_TRENDS,
    "trend_responses": TREND_RESPONSES,
    "brand_keywords": BRAND_KEYWORDS,
    "ab_test_results": AB_TEST_RESULTS,
    "alert_overrides": ALERT_OVERRIDES,
}

# The eight sales channel codes: own store, marketplace, portal shop, TV shopping,
# beauty store, live commerce, quick commerce and cross-border mall.
CHANNEL_CODES = (
    "own_mall",
    "open_market",
    "portal_shop",
    "tv_home",
    "beauty_store",
    "social_live",
    "quick_mart",
    "global_mall",
)
