"""Reduce raw feeds to their current version per key.

Feeds are append-only: repeats, late loads and corrections that re-send a key
with a newer load stamp. Every report reads the current rows.

The reduction is a grouped ``max_by(column, version)`` per column. That is a
partial-plus-final hash aggregation: exact repeats and superseded versions
collapse map-side before the shuffle, so even a key that holds a large share
of the rows ships one row per map task. Each column is its own aggregate, so
Catalyst drops the ones a report does not use and the Parquet scan reads only
the key, the version and the columns the report needs. A date filter applied
afterwards is on a grouping column, so it is pushed below the aggregate into
the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_KEY = ("sale_date", "brand", "channel")
PRODUCT_SALES_KEY = ("sale_date", "product_id")
TREND_KEY = ("trend_date", "brand", "product_group", "keyword", "source")
LISTING_KEY = ("crawl_date", "source", "product_name")


def latest_by(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be copies, so taking each column from
    a newest row gives one whole row (nulls are copied as values). Output
    keeps the input's columns and order.
    """
    rest = [c for c in df.columns if c not in key and c != version]
    newest = [F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in rest]]
    return df.groupBy(*key).agg(*newest).select(*df.columns)


def latest_brand_sales(sales: DataFrame) -> DataFrame:
    """Current sales rows: per (sale_date, brand, channel) the newest ``updated_at``."""
    return latest_by(sales, SALES_KEY, "updated_at")


def latest_product_sales(fact: DataFrame) -> DataFrame:
    """Current product rows: per (sale_date, product_id) the newest ``loaded_at``."""
    return latest_by(fact, PRODUCT_SALES_KEY, "loaded_at")


def trend_latest(trends: DataFrame) -> DataFrame:
    """Current trend rows: per (trend_date, brand, product_group, keyword, source) the newest ``collected_at``."""
    return latest_by(trends, TREND_KEY, "collected_at")


def best_rank_listings(listings: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """One row per listing and crawl: the smallest ranking, nulls last.

    A listing can appear twice in one crawl (a sponsored slot); the organic,
    better rank is kept. Remaining ties are broken by the other columns in
    ascending order, nulls last (a row with the value filled in beats one
    without), so the result does not depend on input order.
    """
    rest = [c for c in listings.columns if c not in key and c != "ranking"]
    fields = []
    for c in ["ranking", *rest]:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    reduced = listings.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_row"))
    return reduced.select(
        *[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in ["ranking", *rest]]
    ).select(*listings.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once."""
    return df.dropDuplicates()


# Reference queries (DuckDB) over the raw tables.
LATEST_BRAND_SALES_SQL = (
    "SELECT * FROM brand_daily_sales QUALIFY row_number() OVER (PARTITION BY sale_date, brand, channel ORDER BY updated_at DESC) = 1"
)
LATEST_PRODUCT_SALES_SQL = (
    "SELECT * FROM product_daily_sales QUALIFY row_number() OVER (PARTITION BY sale_date, product_id ORDER BY loaded_at DESC) = 1"
)
BEST_RANK_LISTINGS_SQL = (
    "SELECT * FROM market_competitors QUALIFY row_number() OVER (PARTITION BY crawl_date, source, product_name "
    "ORDER BY ranking ASC NULLS LAST, category NULLS LAST, brand NULLS LAST, price NULLS LAST, "
    "review_count NULLS LAST, avg_rating NULLS LAST) = 1"
)
