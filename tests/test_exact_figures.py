"""Figures that must hit a limit exactly, and feeds without rows."""

import datetime as dt
from decimal import Decimal

import pytest

from salescope import schemas
from salescope.operators import advertising, patterns, trends
from salescope.plans import sql_reports
from salescope.streaming import incremental
from tests.support import assert_same, spark_rows

DAY = dt.date(2026, 2, 10)


def sales(spark, rows):
    """Current sales rows of (date, brand, channel, revenue, ad_spend); the other figures are made up."""
    full = [(d, b, c, Decimal(r), 3, 3, 10, Decimal("1.00"), Decimal(s), Decimal(1), dt.datetime(2026, 2, 13)) for d, b, c, r, s in rows]
    return spark.createDataFrame(full, schemas.BRAND_DAILY_SALES)


@pytest.mark.parametrize("ratio, grade", [("7", "S"), ("5.5", "A"), ("4", "B"), ("3.99", "C")])
def test_grades_at_their_limits(spark, ratio, grade):
    spend = Decimal(500)
    # Three days whose means can't be written with six places.
    rows = [(DAY - dt.timedelta(k), "b1", "own_mall", spend * Decimal(ratio) if k == 0 else 0, spend if k == 1 else 0) for k in range(3)]
    found = advertising.ad_efficiency(sales(spark, rows)).first()
    assert found.roas == float(ratio) and found.grade == grade


def test_constant_interest_does_not_rise(spark):
    days = [DAY - dt.timedelta(k) for k in range(11)]
    values = {f"b{v}": Decimal(v) / 100 for v in range(1, 4000, 97)}
    stamp = dt.datetime(2026, 2, 13)
    trend = spark.createDataFrame([(d, b, "g", "k", s, v, stamp) for b, v in values.items() for d in days for s in ("search_index", "portal_lab")], schemas.SEARCH_TRENDS)
    sold = sales(spark, [(d, b, "own_mall", 1, 1) for b in values for d in days])
    rows = trends.trend_momentum(trend, sold).collect()
    assert len(rows) == len(values) and {r.momentum for r in rows} == {"falling"}
    assert all(r.recent == r.overall == pytest.approx(float(values[r.brand])) for r in rows)


def test_weekly_sql_report_of_a_brand_without_revenue(spark, sf001, scratch_dir):
    for name in ("product_daily_sales", "products", "market_competitors", "search_trends"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    sales(spark, [(DAY, "b1", "own_mall", 0, 5)]).write.parquet(f"{scratch_dir}/brand_daily_sales.parquet")
    sql_reports.register(spark, scratch_dir)
    row = spark.sql("SELECT * FROM weekly_summary(DATE '2026-02-12')").first()
    assert row.brand == "b1" and row.best_channel == ""


@pytest.mark.parametrize("landed", ["no rows", "nothing"])
def test_streams_over_empty_feeds(spark, scratch_dir, landed):
    for job, schema in (("alerts", schemas.BRAND_DAILY_SALES), ("listings", schemas.MARKET_COMPETITORS)):
        folder = f"{scratch_dir}/{job}"
        spark.createDataFrame([], schema).write.parquet(f"{folder}/feed")
        source = f"{folder}/feed"
        if landed == "nothing":
            source = f"{folder}/none"
            path = spark._jvm.org.apache.hadoop.fs.Path(source)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
        tables = (f"{folder}/current", f"{folder}/alerts") if job == "alerts" else (f"{folder}/table",)
        run = incremental.incremental_alerts if job == "alerts" else incremental.incremental_listing_ingest
        assert run(spark, source, *tables, f"{folder}/checkpoint").count() == 0


def test_a_backlog_loads_in_several_batches(spark, scratch_dir):
    rows = sales(spark, [(DAY - dt.timedelta(k % 9), f"b{k % 5}", "own_mall", k, 1) for k in range(45)])
    rows.repartition(6).write.parquet(f"{scratch_dir}/feed")
    found = incremental.incremental_alerts(spark, f"{scratch_dir}/feed", f"{scratch_dir}/current", f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint", files_per_batch=2)
    assert_same(spark_rows(found), spark_rows(incremental.daily_alert_rows(rows, None)))
    assert spark.read.text(f"{scratch_dir}/checkpoint/commits").count() >= 3


def test_profile_spans_centuries(spark):
    days = [dt.date(1890, 5, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2059, 9, 18), dt.date(2059, 9, 19), dt.date(2100, 1, 1)]
    rows = sales(spark, [(d, b, c, 1, 1) for b, some in (("a", days), ("b", days[1:3])) for d in some for c in ("x", "y" + b)])
    got = {r.brand: (r.first_date, r.last_date, r.days, r.brands, r.channels, r.row_count, int(r.revenue)) for r in patterns.sales_profile(rows).collect()}
    assert got == {"a": (days[0], days[5], 6, 1, 2, 12, 12), "b": (days[1], days[2], 2, 1, 2, 4, 4), None: (days[0], days[5], 6, 2, 3, 16, 16)}
