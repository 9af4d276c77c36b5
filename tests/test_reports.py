import datetime as dt

from pyspark.sql import functions as F

from salescope.operators import kpis
from salescope.plans import competitors
from salescope.plans import reports, sales
from tests.support import assert_matches_sql


def test_weekly_and_monthly_match_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(reports.weekly_report_job(spark, base), kpis.WEEKLY_SUMMARY_SQL, base, ["brand"])
        assert_matches_sql(reports.monthly_report_job(spark, base), kpis.MONTHLY_SUMMARY_SQL, base, ["brand"])


def test_daily_digest_agrees_with_parts(spark, sf001):
    row = reports.daily_report_job(spark, sf001).first()
    totals = sales.portfolio_totals(spark, sf001).first()
    alerts = sales.kpi_alerts(spark, sf001).count()
    top = sales.top_products(spark, sf001).orderBy("revenue_rank", "product_id").collect()
    assert row.has_data and row.revenue == totals.revenue and row.orders == totals.orders
    assert row.kpi_alert_count == alerts
    assert row.top_product_ids == [r.product_id for r in top]
    assert row.brands == sorted(row.brands)
    assert row.has_anomaly == (row.kpi_alert_count + row.competitor_alert_count > 0)


def test_empty_day_gives_no_data_row(spark, sf001):
    row = reports.daily_report_job(spark, sf001, as_of="2030-01-01").first()
    assert row.has_data is False and row.revenue == 0 and row.brands == [] and row.top_product_ids == []
    assert row.kpi_alert_count == 0


def test_rerun_replaces_partition(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/daily"
    reports.daily_report_job(spark, sf001, out=out)
    reports.daily_report_job(spark, sf001, out=out)
    assert spark.read.parquet(f"{out}/digest").count() == 1
    weekly = f"{scratch_dir}/weekly"
    n1 = reports.weekly_report_job(spark, sf001, out=weekly).count()
    n2 = reports.weekly_report_job(spark, sf001, out=weekly).count()
    assert n1 == n2 == spark.read.parquet(weekly).count()


def test_report_lines_sections(spark, sf001):
    lines = reports.report_lines(spark, sf001)
    sections = {(r.report, r.section) for r in lines.select("report", "section").distinct().collect()}
    assert ("daily", "summary") in sections and ("weekly", "brands") in sections
    assert lines.filter(F.col("section") == "competitor_alerts").count() == competitors.competitor_alerts(spark, sf001).count()
    per = lines.groupBy("report", "section").agg(F.max("position").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n for r in per)
    assert dt.date
