from pyspark.sql import functions as F

from salescope.plans import advertising, experiments, runs


def test_ad_performance_job_one_row_per_unit(spark, sf001):
    job = runs.ad_performance_job(spark, sf001)
    units = advertising.ad_efficiency(spark, sf001)
    assert job.count() == units.count()
    assert {"label", "quadrant", "share", "budget", "grade"} <= set(job.columns)


def test_abtest_job_one_row_per_test(spark, sf001):
    job = runs.abtest_job(spark, sf001)
    tests = experiments.ab_summary(spark, sf001).select("test_id").distinct().count()
    assert job.count() == tests
    assert job.filter(F.col("decision").isNull()).count() == 0


def test_section_runs_produce_their_sections(spark, sf001):
    insight = {r.section for r in runs.insight_job(spark, sf001).select("section").distinct().collect()}
    assert {"weekday_pattern", "channel_pivot", "discount_window"} <= insight
    trend = {r.section for r in runs.trend_analysis_job(spark, sf001).select("section").distinct().collect()}
    assert {"pearson", "lag_correlations", "peak_periods"} <= trend
    dash = {r.section for r in runs.dashboard_job(spark, sf001).select("section").distinct().collect()}
    assert {"portfolio", "weekday_matrix", "ad_efficiency", "top_products"} <= dash


def test_forecast_job(spark, sf001):
    sections = {r.section: r.n for r in runs.forecast_job(spark, sf001).groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert sections["cross_validation"] == 5 and sections["importance"] == 11 and sections["metrics"] == 1
