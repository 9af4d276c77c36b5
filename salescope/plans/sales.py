"""Sales report jobs: read the tables under ``base`` and return the report.

Each function takes the session and the folder holding the tables, plus the
report's parameters with their usual defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import brand_days, current, kpis, patterns, products
from salescope.plans import loaders
from salescope.plans.sinks import job_output, write_whole
from salescope.sources.tables import read_table


def latest_brand_sales(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current version of every sales key, written partitioned by sale_date (to ``out`` or the job's default folder)."""
    result = current.latest_brand_sales(read_table(spark, base, "brand_daily_sales"))
    out = out or job_output(spark, "latest_brand_sales", base)
    write_whole(result, out, "sale_date")
    return spark.read.schema(result.schema).parquet(out).select(*result.columns)


def latest_product_sales(spark: SparkSession, base: str) -> DataFrame:
    return current.latest_product_sales(read_table(spark, base, "product_daily_sales"))


def brand_kpis(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    return kpis.brand_kpis(loaders.sales(spark, base), as_of)


def brand_kpis_last_week(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    """KPIs of the comparison day, which the daily report sets beside yesterday's."""
    return kpis.brand_kpis_last_week(loaders.sales(spark, base), as_of)


def channel_breakdown(spark: SparkSession, base: str, start: str = "2026-01-14", end: str = kpis.DEFAULT_DAY) -> DataFrame:
    """Each brand's channels with revenue, orders and share over a period, largest first."""
    return kpis.channel_breakdown(loaders.sales(spark, base), start, end)


def brand_kpis_with_total(spark: SparkSession, base: str, day: str = kpis.DEFAULT_DAY) -> DataFrame:
    return kpis.brand_kpis_with_total(loaders.sales(spark, base), day)


def brand_wow(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    return kpis.brand_wow(loaders.sales(spark, base), as_of)


def kpi_alerts(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    wow = kpis.brand_wow(loaders.sales(spark, base), as_of)
    return kpis.kpi_alerts(wow, loaders.alert_overrides(spark, base))


def channel_performance(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    return kpis.channel_performance(loaders.sales(spark, base), as_of)


def portfolio_totals(spark: SparkSession, base: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    return kpis.portfolio_totals(loaders.sales(spark, base), as_of)


def top_channels(spark: SparkSession, base: str, start: str = kpis.DEFAULT_DAY, end: str = kpis.DEFAULT_DAY, k: int = 2) -> DataFrame:
    return kpis.top_channels(loaders.sales(spark, base), start, end, k)


def channel_share(
    spark: SparkSession, base: str, start: str = "2026-01-14", end: str = kpis.DEFAULT_DAY, min_pct: float | None = None
) -> DataFrame:
    return kpis.channel_share(loaders.sales(spark, base), start, end, min_pct)


def best_worst_channel(spark: SparkSession, base: str, start: str = "2026-02-06", end: str = kpis.DEFAULT_DAY) -> DataFrame:
    return kpis.best_worst_channel(loaders.sales(spark, base), start, end)


def bi_mart_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The flat brand-day table for dashboard tools, written partitioned by day (to ``out`` or the job's default folder)."""
    result = brand_days.brand_day_figures(
        loaders.sales(spark, base), loaders.product_sales(spark, base), loaders.products(spark, base), loaders.trends(spark, base)
    )
    out = out or job_output(spark, "bi_mart_job", base)
    write_whole(result, out, "day")
    return spark.read.schema(result.schema).parquet(out).select(*result.columns)


# --- products -----------------------------------------------------------------

def product_sales_day(spark: SparkSession, base: str, day: str = products.DEFAULT_DAY) -> DataFrame:
    return products.product_sales_day(loaders.product_sales(spark, base), loaders.products(spark, base), day)


def product_ranks(spark: SparkSession, base: str, day: str = products.DEFAULT_DAY) -> DataFrame:
    return products.product_ranks(loaders.product_sales(spark, base), loaders.products(spark, base), day)


def top_products(spark: SparkSession, base: str, as_of: str = products.DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    return products.top_products(loaders.product_sales(spark, base), loaders.products(spark, base), as_of, k)


# --- time patterns ------------------------------------------------------------

def daily_change(spark: SparkSession, base: str) -> DataFrame:
    return patterns.daily_change(loaders.sales(spark, base))


def moving_average(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    return patterns.moving_average(loaders.sales(spark, base), n)


def weekly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return patterns.weekly_revenue(loaders.sales(spark, base))


def channel_pivot(spark: SparkSession, base: str) -> DataFrame:
    return patterns.channel_pivot(loaders.sales(spark, base))


def sales_profile(spark: SparkSession, base: str) -> DataFrame:
    return patterns.sales_profile(loaders.sales(spark, base))


def last_n_days(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    return patterns.last_n_days(loaders.sales(spark, base), n)


def channel_mix_shift(spark: SparkSession, base: str) -> DataFrame:
    return patterns.channel_mix_shift(loaders.sales(spark, base))


def weekday_pattern(spark: SparkSession, base: str, start: str = patterns.DEFAULT_START, end: str = patterns.DEFAULT_END) -> DataFrame:
    return patterns.weekday_pattern(loaders.sales(spark, base), start, end)


def weekday_effect(
    spark: SparkSession, base: str, weekday: int = 2, start: str = patterns.DEFAULT_START, end: str = patterns.DEFAULT_END
) -> DataFrame:
    return patterns.weekday_effect(loaders.sales(spark, base), weekday, start, end)


def weekday_matrix(spark: SparkSession, base: str) -> DataFrame:
    return patterns.weekday_matrix(loaders.sales(spark, base))


def smoothed_channel_mix(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return patterns.smoothed_channel_mix(loaders.sales(spark, base), n)
