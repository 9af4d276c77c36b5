"""Competitor listing jobs over the listing snapshots under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import brand_tags, competitors
from salescope.plans import loaders


def competitor_changes(spark: SparkSession, base: str, as_of: str = competitors.DEFAULT_AS_OF) -> DataFrame:
    return competitors.competitor_changes(loaders.listings(spark, base), as_of)


def competitor_alerts(spark: SparkSession, base: str, as_of: str = competitors.DEFAULT_AS_OF) -> DataFrame:
    return competitors.competitor_alerts(competitors.competitor_changes(loaders.listings(spark, base), as_of))


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    return competitors.snapshot_diff(loaders.listings(spark, base), loaders.raw_listings(spark, base))


def review_growth(spark: SparkSession, base: str, source: str = competitors.DEFAULT_SOURCE) -> DataFrame:
    return competitors.review_growth(loaders.listings(spark, base), source, loaders.raw_listings(spark, base))


def latest_snapshot(spark: SparkSession, base: str, source: str = competitors.DEFAULT_SOURCE) -> DataFrame:
    return competitors.latest_snapshot(loaders.listings(spark, base), source, loaders.raw_listings(spark, base))


def price_history(spark: SparkSession, base: str, source: str = competitors.DEFAULT_SOURCE) -> DataFrame:
    return competitors.price_history(loaders.listings(spark, base), source)


def discount_window(spark: SparkSession, base: str) -> DataFrame:
    return competitors.discount_window(loaders.listings(spark, base))


def discount_calendar(spark: SparkSession, base: str) -> DataFrame:
    return competitors.discount_calendar(loaders.listings(spark, base))


def price_drift(spark: SparkSession, base: str) -> DataFrame:
    return competitors.price_drift(loaders.listings(spark, base))


def own_brands(spark: SparkSession, base: str) -> DataFrame:
    """Brands marked as the retailer's own in the tagging rules."""
    return loaders.brand_keywords(spark, base).filter(F.col("is_own")).select("brand")


def rank_drift(spark: SparkSession, base: str) -> DataFrame:
    return competitors.rank_drift(loaders.listings(spark, base), own_brands(spark, base))


def snapshot_profile(spark: SparkSession, base: str) -> DataFrame:
    return competitors.snapshot_profile(loaders.raw_listings(spark, base))


def tag_listing_brands(spark: SparkSession, base: str) -> DataFrame:
    return brand_tags.tag_brands(loaders.raw_listings(spark, base), loaders.brand_keywords(spark, base))


def competitor_sales_correlation(spark: SparkSession, base: str, source: str = competitors.DEFAULT_SOURCE) -> DataFrame:
    """Per brand and category, the correlation of weekly sales with competitors' prices."""
    return competitors.price_sales_correlation(
        loaders.raw_listings(spark, base), own_brands(spark, base), loaders.product_sales(spark, base), loaders.products(spark, base), source
    )
