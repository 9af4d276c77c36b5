import pytest

from salescope.plans import competitors, reports, sales, sql_reports, trends
from tests.support import assert_same, spark_rows

CASES = {
    "brand_kpis": (sales.brand_kpis, "DATE '2026-02-10'", {"as_of": "2026-02-10"}),
    "brand_kpis_last_week": (sales.brand_kpis_last_week, "DATE '2026-02-10'", {"as_of": "2026-02-10"}),
    "top_products": (sales.top_products, "DATE '2026-02-10', 3", {"as_of": "2026-02-10", "k": 3}),
    "competitor_changes": (competitors.competitor_changes, "DATE '2026-02-06'", {"as_of": "2026-02-06"}),
    "trend_sales_daily": (trends.trend_sales_daily, "DATE '2026-02-10', 5", {"as_of": "2026-02-10", "days": 5}),
    "weekly_summary": (reports.weekly_report_job, "DATE '2026-01-20'", {"end": "2026-01-20"}),
    "monthly_summary": (reports.monthly_report_job, "2025, 3", {"year": 2025, "month": 3}),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_function_returns_the_rows_of_its_job(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    sql_reports.register(spark, base)
    job, arguments, parameters = CASES[name]
    for call, keywords in ((name + "()", {}), (f"{name}({arguments})", parameters)):
        got, want = spark.sql(f"SELECT * FROM {call}"), job(spark, base, **keywords)
        assert got.dtypes == want.dtypes
        assert_same(spark_rows(got), spark_rows(want))


def test_the_day_reaches_the_scan(spark, sf001):
    sql_reports.register(spark, sf001)
    for name in ("brand_kpis", "top_products", "competitor_changes"):
        plan = spark.sql(f"SELECT * FROM {name}(DATE '2026-02-10')")._jdf.queryExecution().executedPlan().toString()
        assert "= 2026-02-09)" in plan, name


def test_overview_lists_every_row(spark, sf001):
    counts = {r.report: r["count"] for r in sql_reports.sql_reports(spark, sf001).groupBy("report").count().collect()}
    assert set(counts) == set(CASES)
    assert counts["brand_kpis"] == sales.brand_kpis(spark, sf001).count()
