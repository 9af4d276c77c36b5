"""On-demand analysis runs that combine several reports.

Runs whose parts share a key return one typed row per key (advertising
units, experiments). Runs that gather unrelated sections (insight,
dashboard, forecast, trend analysis) return (section, payload) rows, the
payload being the section's row as JSON, which a dashboard or report
renderer consumes; every section stays a distributed DataFrame until it is
written or collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import advertising as ads
from salescope.operators import competitors, forecast, kpis, patterns, products, recommendations, trends
from salescope.operators import experiments as ex
from salescope.plans import loaders
from salescope.plans.competitors import own_brands
from salescope.session import work_dir

DEFAULT_AS_OF = "2026-02-13"


def sections(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack differently shaped DataFrames as (section, payload JSON) rows."""
    out = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"))
        out = rows if out is None else out.unionByName(rows)
    return out


def ad_performance_job(spark: SparkSession, base: str, start: str = ads.DEFAULT_START, end: str = ads.DEFAULT_END) -> DataFrame:
    """Per advertising unit: efficiency, grade, reallocated budget, opportunity label and quadrant, plus portfolio impact."""
    eff = ads.ad_efficiency(loaders.sales(spark, base), start, end).checkpoint(eager=True)
    alloc = ads.budget_reallocation(eff).drop("roas")
    labels = ads.growth_opportunities(eff).select("brand", "channel", "label", "spend_share", "conversion_rate", "extra_orders")
    quad = ads.opportunity_quadrants(eff).select("brand", "channel", "quadrant")
    impact = ads.budget_impact(eff, ads.budget_reallocation(eff))
    units = eff.join(alloc, ads.UNIT).join(labels, ads.UNIT).join(quad, ads.UNIT)
    return units.withColumns(
        {
            "portfolio_expected_change_pct": impact.select("change_pct").scalar(),
            "portfolio_budget": impact.select("total_budget").scalar(),
        }
    )


def abtest_job(spark: SparkSession, base: str, cost: float = 5_000_000.0) -> DataFrame:
    """One row per experiment: pooled rates and lift, power check, sample-ratio check, tests, ROI and verdict."""
    ab = loaders.ab_results(spark, base).checkpoint(eager=True)
    tests = ab.select("test_id").distinct()
    lift = ex.ab_lift(ab)
    size = ex.ab_sample_size(ab).select("test_id", "required", "sufficient", "control_days", "duration_ok")
    srm = ex.ab_sample_ratio(ab).select("test_id", "visitors_a", "visitors_b", F.col("chi2").alias("srm_chi2"), F.col("p").alias("srm_p"))
    welch = ex.ab_welch(ab)
    conv = welch.filter(F.col("metric") == "conversion").select(
        "test_id", F.col("t").alias("conv_t"), F.col("p").alias("conv_p"), F.col("significant").alias("conv_significant")
    )
    bounce = welch.filter(F.col("metric") == "bounce").select(
        "test_id", F.col("diff").alias("bounce_diff"), F.col("p").alias("bounce_p"), F.col("improved").alias("bounce_improved")
    )
    effect = ex.ab_effect_size(ab)
    interval = ex.ab_diff_interval(ab).select("test_id", F.col("low").alias("diff_low"), F.col("high").alias("diff_high"))
    mw = ex.ab_mann_whitney(ab).select("test_id", F.col("u").alias("mw_u"), F.col("p").alias("mw_p"))
    roi = ex.ab_roi(ab, cost)
    decision = ex.ab_decision(ab, cost).select("test_id", "passed", "decision")
    out = tests
    for part in (lift, size, srm, conv, bounce, effect, interval, mw, roi, decision):
        out = out.join(part, "test_id", "left")
    return out


def insight_job(spark: SparkSession, base: str, start: str = patterns.DEFAULT_START, end: str = patterns.DEFAULT_END) -> DataFrame:
    """Channel mix, weekday pattern and effect, channel pivot, competitor price and rank analyses and sales actions."""
    # each feed is read and reduced once for all sections
    sales = loaders.sales(spark, base).checkpoint(eager=True)
    listings = loaders.listings(spark, base).checkpoint(eager=True)
    return sections(
        {
            "channel_mix_shift": patterns.channel_mix_shift(sales),
            "weekday_pattern": patterns.weekday_pattern(sales, start, end),
            "weekday_effect": patterns.weekday_effect(sales, 2, start, end),
            "channel_pivot": patterns.channel_pivot(sales.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))),
            "weekly_revenue": patterns.weekly_revenue(sales),
            "discount_window": competitors.discount_window(listings),
            "price_drift": competitors.price_drift(listings),
            "rank_drift": competitors.rank_drift(listings, own_brands(spark, base)),
            "sales_recommendations": recommendations.sales_recommendations(sales, start, end, limit=None),
        }
    )


def dashboard_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Dashboard data: portfolio, weekday heatmap, channel mix, trend signals, ads, top products and action cards."""
    d = dt.date.fromisoformat(as_of)
    lo, hi = d - dt.timedelta(days=days), d - dt.timedelta(days=1)
    sales = loaders.sales(spark, base)
    # the period's current rows are reduced once for all sections
    recent = sales.filter(F.col("sale_date").between(F.lit(lo), F.lit(hi))).checkpoint(eager=True)
    tr = loaders.trends(spark, base)
    recent_trends = tr.filter(F.col("trend_date").between(F.lit(lo), F.lit(hi))).checkpoint(eager=True)
    eff = ads.ad_efficiency(recent, lo, hi).checkpoint(eager=True)
    pooled = trends.pearson_by_group(trends.align_series(recent_trends, recent, by_source=False), ["brand"])
    momentum = trends.trend_momentum(recent_trends, recent)
    lags = trends.lag_correlations(recent_trends, recent).checkpoint(eager=True)
    periods = trends.peak_periods(recent_trends).checkpoint(eager=True)
    return sections(
        {
            "portfolio": kpis.portfolio_totals(sales, d),
            "weekday_matrix": patterns.weekday_matrix(recent),
            "channel_share": kpis.channel_share(recent, lo, hi, min_pct=1.0),
            "smoothed_channel_mix": patterns.smoothed_channel_mix(recent),
            "sparklines": patterns.last_n_days(sales),
            "trend_correlation": trends.pearson_by_group(trends.align_series(recent_trends, recent), ["brand", "source"]),
            "lag_correlations": lags,
            "peak_periods": periods,
            "trend_momentum": momentum,
            "trend_signals": trends.trend_signals(trends.best_lag(lags), periods),
            "ad_efficiency": eff,
            "ad_signals": ads.ad_signals(eff),
            "top_roas_units": ads.top_roas_units(eff),
            "top_products": products.top_products(loaders.product_sales(spark, base), loaders.products(spark, base), d),
            "actions": recommendations.action_evidence(recent, pooled, momentum, lo, hi),
        }
    )


def forecast_job(spark: SparkSession, base: str, test_days: int = 7) -> DataFrame:
    """Profile, features, split, forest fit and test metrics, cross-validation, importances and rollups."""
    work_dir(spark)
    sales = loaders.sales(spark, base)
    split = forecast.time_split(forecast.forecast_features(sales), test_days).checkpoint(eager=True)
    pred, model = forecast.forest_predictions(split)
    pred = pred.checkpoint(eager=True)
    train = split.filter(~F.col("is_test"))
    split_counts = split.groupBy("is_test").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sale_date").alias("dates"))
    return sections(
        {
            "profile": patterns.sales_profile(sales),
            "split": split_counts,
            "metrics": forecast.forecast_metrics(pred),
            "baseline_metrics": forecast.forecast_metrics(forecast.lag_baseline(split)),
            "cross_validation": forecast.cross_validate(train),
            "importance": forecast.feature_importance(model, spark),
            "rollup": forecast.forecast_rollup(pred),
        }
    )


def trend_analysis_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Correlations, lead-lag, peaks and trend recommendations over the last ``days`` days before as_of."""
    lo = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    # the period's current rows, lags and peaks are computed once for all sections
    tr = loaders.trends(spark, base).filter(F.col("trend_date") >= F.lit(lo)).checkpoint(eager=True)
    sales = loaders.sales(spark, base).filter(F.col("sale_date") >= F.lit(lo)).checkpoint(eager=True)
    pairs = trends.align_series(tr, sales).checkpoint(eager=True)
    corr = trends.pearson_by_group(pairs, ["brand", "source"])
    lags = trends.lag_correlations(tr, sales).checkpoint(eager=True)
    best = trends.best_lag(lags)
    periods = trends.peak_periods(tr).checkpoint(eager=True)
    return sections(
        {
            "pearson": corr,
            "spearman": trends.spearman_by_group(pairs, ["brand", "source"]),
            "lag_correlations": lags,
            "best_lag": best,
            "peak_days": trends.peak_days(tr),
            "peak_periods": periods,
            "recommendations": trends.trend_recommendations(corr, best, periods),
        }
    )
