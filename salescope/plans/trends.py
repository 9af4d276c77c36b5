"""Search-trend jobs over the trend and sales tables under ``base``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import current, trends as tr
from salescope.plans import loaders
from salescope.plans.sinks import job_output, write_whole
from salescope.sources.tables import read_table


def _window(spark: SparkSession, base: str, days: int | None, as_of: str = tr.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    trends = loaders.trends(spark, base)
    sales = loaders.sales(spark, base)
    if days is None:
        return trends, sales
    lo = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    return trends.filter(trends.trend_date >= lo), sales.filter(sales.sale_date >= lo)


def trend_latest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current value per trend key, written partitioned by trend_date (to ``out`` or the job's default folder)."""
    result = current.trend_latest(read_table(spark, base, "search_trends"))
    out = out or job_output(spark, "trend_latest", base)
    write_whole(result, out, "trend_date")
    return spark.read.schema(result.schema).parquet(out).select(*result.columns)


def common_dates(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a brand has both a search index and sales."""
    return tr.common_dates(loaders.trends(spark, base), loaders.sales(spark, base)).withColumnRenamed("date", "day")


def trend_sales_daily(spark: SparkSession, base: str, as_of: str = tr.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return tr.trend_sales_daily(loaders.trends(spark, base), loaders.sales(spark, base), as_of, days)


def pearson_by_group(spark: SparkSession, base: str, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    return tr.pearson_by_group(tr.align_series(trends, sales, by_source=True), ["brand", "source"])


def spearman_by_group(spark: SparkSession, base: str, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    return tr.spearman_by_group(tr.align_series(trends, sales, by_source=True), ["brand", "source"])


def lag_correlations(spark: SparkSession, base: str, max_lag: int = 7, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    return tr.lag_correlations(trends, sales, max_lag)


def best_lag(spark: SparkSession, base: str, max_lag: int = 7, days: int | None = None) -> DataFrame:
    return tr.best_lag(lag_correlations(spark, base, max_lag, days))


def peak_days(spark: SparkSession, base: str, q: float = 0.75, days: int | None = None) -> DataFrame:
    trends, _ = _window(spark, base, days)
    return tr.peak_days(trends, q)


def peak_periods(spark: SparkSession, base: str, max_gap: int = 2, days: int | None = None) -> DataFrame:
    trends, _ = _window(spark, base, days)
    return tr.peak_periods(trends, 0.75, max_gap)


def trend_momentum(spark: SparkSession, base: str, n: int = 3, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    return tr.trend_momentum(trends, sales, n)


def trend_profile(spark: SparkSession, base: str) -> DataFrame:
    return tr.trend_profile(loaders.trends(spark, base))


def trend_recommendations(spark: SparkSession, base: str, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    # correlations, lags and peaks all start from daily figures, so both feeds are reduced to these once
    trends = tr.daily_sums(trends).checkpoint(eager=True)
    sales = sales.groupBy("brand", "sale_date").agg(F.sum("revenue").alias("revenue")).checkpoint(eager=True)
    corr = tr.pearson_by_group(tr.align_series(trends, sales, by_source=True), ["brand", "source"])
    lags = tr.best_lag(tr.lag_correlations(trends, sales))
    return tr.trend_recommendations(corr, lags, tr.peak_periods(trends))


def trend_signals(spark: SparkSession, base: str, days: int | None = None) -> DataFrame:
    trends, sales = _window(spark, base, days)
    return tr.trend_signals(tr.best_lag(tr.lag_correlations(trends, sales)), tr.peak_periods(trends))
