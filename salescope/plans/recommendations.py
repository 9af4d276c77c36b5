"""Recommendation jobs over the sales and trend tables under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import recommendations as rec
from salescope.operators import trends as tr
from salescope.plans import loaders


def sales_recommendations(spark: SparkSession, base: str, start: str = rec.DEFAULT_START, end: str = rec.DEFAULT_END) -> DataFrame:
    return rec.sales_recommendations(loaders.sales(spark, base), start, end)


def action_evidence(spark: SparkSession, base: str, start: str = rec.DEFAULT_START, end: str = rec.DEFAULT_END) -> DataFrame:
    sales = loaders.sales(spark, base)
    trends = loaders.trends(spark, base)
    pooled = tr.pearson_by_group(tr.align_series(trends, sales, by_source=False), ["brand"])
    return rec.action_evidence(sales, pooled, tr.trend_momentum(trends, sales), start, end)
