"""Reruns that have nothing to write, and single rows that must not stop a job."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salescope import schemas
from salescope.operators import experiments, kpis, recommendations, trends
from salescope.plans import ingest, reports, sales
from salescope.plans import trends as trend_jobs
from salescope.plans.sinks import write_report, write_whole
from salescope.sources.listings import parse_page

DAY = dt.date(2026, 2, 12)


def sales_rows(spark, rows):
    """Rows of (date, brand, channel, revenue, orders) in the sales layout."""
    full = [(d, b, c, Decimal(r), o, o, 10, Decimal("1.00"), Decimal(10), Decimal(1), dt.datetime(2026, 2, 13)) for d, b, c, r, o in rows]
    return spark.createDataFrame(full, schemas.BRAND_DAILY_SALES)


def test_a_report_without_rows_replaces_the_one_before(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    assert write_report(rows, scratch_dir, as_of=DAY).count() == 2
    assert write_report(rows, scratch_dir, as_of=dt.date(2026, 1, 1)).count() == 2
    assert write_report(rows.limit(0), scratch_dir, as_of=DAY).count() == 0
    assert spark.read.parquet(scratch_dir).count() == 2
    write_whole(rows, f"{scratch_dir}-whole", "s")
    write_whole(rows.where("n = 2"), f"{scratch_dir}-whole", "s")
    assert spark.read.parquet(f"{scratch_dir}-whole").count() == 1


def test_periods_without_sales_return_no_rows(spark, sf001, scratch_dir):
    assert reports.weekly_report_job(spark, sf001, end="2020-01-31", out=f"{scratch_dir}/w").count() == 0
    assert reports.monthly_report_job(spark, sf001, year=2020, month=1, out=f"{scratch_dir}/m").count() == 0
    first = reports.daily_report_job(spark, sf001, out=f"{scratch_dir}/d").collect()
    assert reports.daily_report_job(spark, sf001, out=f"{scratch_dir}/d").collect() == first


def test_a_test_without_control_visitors_leaves_the_others(spark):
    rows = [(t, DAY, v, n, c, Decimal(5), None, None) for t, v, n, c in ((1, "control", 0, 0), (1, "treatment", 9, 1), (2, "control", 1000, 50), (2, "treatment", 1000, 60))]
    got = {r.test_id: r.required for r in experiments.ab_sample_size(spark.createDataFrame(rows, schemas.AB_TEST_RESULTS)).collect()}
    assert got[1] is None and got[2] > 1000


def test_a_share_that_does_not_fit_is_null(spark):
    rows = sales_rows(spark, [(DAY, "a", "x", "1000000.00", 1), (DAY, "a", "y", "-999999.99", 1), (DAY, "b", "x", "5.00", 1)])
    got = {r.brand: [(c.channel, c.share_pct) for c in r.channel_breakdown] for r in kpis.channel_breakdown(rows, DAY, DAY).collect()}
    assert got == {"a": [("x", None)], "b": [("x", Decimal("100.0"))]}


def test_prices_of_a_page_are_rounded_or_fail_alone():
    """A made-up result page with prices that are too fine or too large."""
    item = '<li class="search-product"><div class="name">{}</div><strong class="price-value">{}</strong></li>'
    items = parse_page("<ul>" + item.format("a", "12.345") + item.format("b", "123,456,789,012") + item.format("c", "7") + "</ul>", 10)
    assert [(i[1], i[2], i[-1]) for i in items if not i[-1]] == [("a", Decimal("12.35"), False), ("c", Decimal("7.00"), False)]
    assert [i[1] for i in items if i[-1]] == ["b"]


def test_marketplace_card_needs_the_top_channel(spark):
    roles = recommendations.ChannelRoles()
    monday = dt.date(2026, 2, 9)
    rows = sales_rows(spark, [(monday, "a", roles.marketplace, "900.00", 9), (DAY, "a", "tv_home", "100.00", 1), (monday, "b", roles.marketplace, "400.00", 1), (monday, "b", "tv_home", "500.00", 1)])
    none = spark.createDataFrame([], "brand string, r double, p double"), spark.createDataFrame([], "brand string, momentum string")
    cards = recommendations.action_evidence(rows, *none, start=monday, end=DAY).collect()
    assert {r.brand for r in cards if r.action == "marketplace_push"} == {"a"}
    rates = {r.metric: r.value for r in cards if r.brand == "a" and r.action == "weekday_promo"}
    assert rates["weekly_revenue"] == 900 / 2 * 7 and rates["weekly_orders"] == 9 / 2 * 7


def test_mean_trend_is_exact(spark):
    rows = [(DAY, "a", "g", str(i), "s", Decimal(v), dt.datetime(2026, 2, 13)) for i, v in enumerate(("0.01", "0.01", "0.02"))]
    rows = spark.createDataFrame(rows, "trend_date date, brand string, product_group string, keyword string, source string, trend_value decimal(6,2), collected_at timestamp")
    assert trends.daily_trend(rows, by_source=False).first().x == 4 / 300


def test_further_reports_keep_their_laws(spark, sf001):
    last = sales.brand_kpis_last_week(spark, sf001).orderBy("brand").collect()
    assert last == sales.brand_kpis(spark, sf001, "2026-02-06").orderBy("brand").collect() and last
    pairs = trend_jobs.common_dates(spark, sf001)
    assert pairs.columns == ["brand", "day"] and pairs.count() == pairs.distinct().count() > 0
    counts = ingest.trend_collect_counts(spark, sf001)
    assert counts.where("parsed <> matched + dropped").count() == 0 and counts.agg(F.sum("matched")).first()[0] > 0
