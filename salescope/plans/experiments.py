"""A/B test jobs over the experiment results under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import experiments as ex
from salescope.plans import loaders


def ab_summary(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_summary(loaders.ab_results(spark, base))


def ab_daily_rates(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_daily_rates(loaders.ab_results(spark, base))


def ab_lift(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_lift(loaders.ab_results(spark, base))


def ab_sample_size(spark: SparkSession, base: str, mde: float = 0.15) -> DataFrame:
    return ex.ab_sample_size(loaders.ab_results(spark, base), mde)


def ab_sample_ratio(spark: SparkSession, base: str, expected: float = 0.5) -> DataFrame:
    return ex.ab_sample_ratio(loaders.ab_results(spark, base), expected)


def ab_welch(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_welch(loaders.ab_results(spark, base))


def ab_diff_interval(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_diff_interval(loaders.ab_results(spark, base))


def ab_effect_size(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_effect_size(loaders.ab_results(spark, base))


def ab_mann_whitney(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_mann_whitney(loaders.ab_results(spark, base))


def ab_roi(spark: SparkSession, base: str, cost: float = 5_000_000.0) -> DataFrame:
    return ex.ab_roi(loaders.ab_results(spark, base), cost)


def ab_decision(spark: SparkSession, base: str) -> DataFrame:
    return ex.ab_decision(loaders.ab_results(spark, base))
