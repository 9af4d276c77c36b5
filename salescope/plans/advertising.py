"""Advertising jobs over the current sales rows under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import advertising as ads
from salescope.plans import loaders


def units(spark: SparkSession, base: str, start: str = ads.DEFAULT_START, end: str = ads.DEFAULT_END) -> DataFrame:
    return ads.ad_efficiency(loaders.sales(spark, base), start, end)


def ad_efficiency(spark: SparkSession, base: str, start: str = ads.DEFAULT_START, end: str = ads.DEFAULT_END) -> DataFrame:
    return units(spark, base, start, end)


def budget_reallocation(spark: SparkSession, base: str, floor: float = 0.10) -> DataFrame:
    return ads.budget_reallocation(units(spark, base), floor)


def budget_impact(spark: SparkSession, base: str, floor: float = 0.10) -> DataFrame:
    eff = units(spark, base)
    return ads.budget_impact(eff, ads.budget_reallocation(eff, floor))


def growth_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return ads.growth_opportunities(units(spark, base))


def opportunity_quadrants(spark: SparkSession, base: str) -> DataFrame:
    return ads.opportunity_quadrants(units(spark, base))


def ad_signals(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_signals(units(spark, base))


def top_roas_units(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ads.top_roas_units(units(spark, base), k)
