"""Inputs of the jobs: typed scans reduced to current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import current
from salescope.sources.tables import read_table


def sales(spark: SparkSession, base: str) -> DataFrame:
    """Current brand sales rows (newest ``updated_at`` per sale_date, brand, channel)."""
    return current.latest_brand_sales(read_table(spark, base, "brand_daily_sales"))


def product_sales(spark: SparkSession, base: str) -> DataFrame:
    """Current product sales rows (newest ``loaded_at`` per sale_date, product_id)."""
    return current.latest_product_sales(read_table(spark, base, "product_daily_sales"))


def products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing snapshots, one row per (crawl_date, source, product_name) at its best rank."""
    return current.best_rank_listings(read_table(spark, base, "market_competitors"))


def raw_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_competitors")


def trends(spark: SparkSession, base: str) -> DataFrame:
    """Current search-trend rows (newest ``collected_at`` per five-column key)."""
    return current.trend_latest(read_table(spark, base, "search_trends"))


def ab_results(spark: SparkSession, base: str) -> DataFrame:
    """Experiment rows with exact repeats removed."""
    return current.distinct_rows(read_table(spark, base, "ab_test_results"))


def alert_overrides(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_overrides")


def brand_keywords(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "brand_keywords")
