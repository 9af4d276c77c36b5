import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators import quality
from salescope.plans import ingest
from salescope.sources import listings as src


# made-up search page: odd items on purpose (malformed price, missing fields, entities, wrap class)
PAGE = """<html><body><ul>
<li class="search-product"><div class="name"> Alpha &amp; Co  dryer </div><strong class="price-value">12,300</strong>원<em class="rating">4.5</em><span class="rating-total-count">(1,234)</span></li>
<li class="search-product"><div class="name">Bad price</div><strong class="price-value">call us</strong></li>
<li class="search-product-wrap"><div class="name">Wrap item</div><strong class="price-value">999</strong></li>
<li class="search-product ad"><div class="name">Sale item</div><em class="sale"><strong>5,000</strong></em><span class="count">(7)</span></li>
<li class="search-product"><strong class="price-value">100</strong></li>
<li class="search-product"><div class="name">No price</div><em class="rating">x</em></li>
</ul></body></html>"""


def test_parse_page_keeps_rank_gaps():
    got = [r for r in src.parse_page(PAGE) if not r[-1]]
    assert got == [
        (1, "Alpha & Co  dryer", Decimal("12300"), Decimal("4.50"), 1234, False),
        (3, "Sale item", Decimal("5000"), None, 7, False),
    ]
    failed = [r[0] for r in src.parse_page(PAGE) if r[-1]]
    assert failed == [2, 4, 5]


def test_parse_page_falls_back_to_class_text():
    page = '<ul><li class="search-product-wrap"><div class="name">Only</div><strong class="price-value">1</strong></li></ul>'
    assert [r[:3] for r in src.parse_page(page)] == [(1, "Only", Decimal("1"))]


def test_html_listings_and_audit_on_spark(spark):
    pages = spark.createDataFrame(
        [(dt.date(2026, 2, 12), "dealmarket", "dryer", 1, PAGE)], "crawl_date date, source string, category string, page int, html string"
    )
    rows = src.html_listings(pages).orderBy("ranking").collect()
    assert [r.ranking for r in rows] == [1, 3]
    audit = quality.load_audit(src.html_items(pages).withColumn("mall", F.lit(None))).first()
    assert (audit.parsed, audit.failed, audit.total, audit.good) == (2, 3, 5, False)


def test_json_items_count_bad_bodies(spark):
    # made-up API bodies: one valid, one cut off
    good = json.dumps({"items": [{"title": "<b>A</b> one", "lprice": "100", "mallName": "M"}, {"title": "B", "lprice": "", "mallName": "N"}]})
    rs = spark.createDataFrame(
        [(dt.date(2026, 2, 12), "shopfinder", "q", 1, good), (dt.date(2026, 2, 12), "shopfinder", "q", 2, good[:20])],
        "crawl_date date, source string, category string, page int, body string",
    )
    items = src.json_items(rs)
    assert items.filter(~F.col("failed")).select("product_name", "ranking").collect()[0].asDict() == {"product_name": "A one", "ranking": 1}
    assert items.filter(F.col("failed")).count() == 2


def test_upsert_keeps_category_and_overwrites_null(spark):
    cols = "crawl_date date, source string, category string, product_name string, brand string, price decimal(12,2), ranking long, review_count long, avg_rating decimal(3,2)"
    d = dt.date(2026, 2, 12)
    target = spark.createDataFrame([(d, "s", "old_cat", "p1", "B", Decimal("10"), 3, 5, Decimal("4.10"))], cols)
    updates = spark.createDataFrame(
        [(d, "s", "new_cat", "p1", "B", Decimal("9"), 2, 6, None), (d, "s", "c", "p2", "C", Decimal("1"), 1, 0, None)], cols
    )
    once = quality.upsert_listings(target, updates)
    rows = {r.product_name: r for r in once.collect()}
    assert rows["p1"].category == "old_cat" and rows["p1"].avg_rating is None and rows["p1"].price == Decimal("9.00")
    assert set(rows) == {"p1", "p2"}
    twice = quality.upsert_listings(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_collect_job_writes_and_reruns(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/listings"
    first = ingest.listing_collect_job(spark, sf001, out=out).count()
    second = ingest.listing_collect_job(spark, sf001, out=out).count()
    assert first == second > 0


def test_quarantine_is_written(spark, odd, scratch_dir):
    counts = ingest.sales_constraint_violations(spark, odd, quarantine_out=f"{scratch_dir}/q")
    total = sum(r.violations for r in counts.collect())
    written = spark.read.parquet(f"{scratch_dir}/q").count()
    assert total == written


def test_brands_are_found_beyond_the_cut_of_long_names(spark):
    # made-up listing whose only keyword lies after the table's name length
    name = "x" * 250 + " Alpha"
    items = spark.createDataFrame(
        [(dt.date(2026, 2, 12), "shopfinder", "q", name, "M", None, 1, 0, None, False)],
        "crawl_date date, source string, category string, product_name string, mall string, price decimal(12,2), ranking long, "
        "review_count long, avg_rating decimal(3,2), failed boolean",
    )
    rules = spark.createDataFrame([(1, "Alpha", "A")], "priority long, keyword string, brand string")
    row = ingest.tagged_listings(items, rules).first()
    assert (row.brand, row.product_name) == ("A", name[:200])


def test_json_items_accept_repeated_keys_and_missing_titles(spark):
    # made-up body: a repeated key, and an item without a title
    body = '{"total": 1, "total": 1, "items": [{"lprice": "5"}, {"title": "B", "lprice": "6"}]}'
    rs = spark.createDataFrame(
        [(dt.date(2026, 2, 12), "shopfinder", "q", 1, body)], "crawl_date date, source string, category string, page int, body string"
    )
    assert [(r.ranking, r.product_name) for r in src.json_listings(rs).orderBy("ranking").collect()] == [(1, None), (2, "B")]
