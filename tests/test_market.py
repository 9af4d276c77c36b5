from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import ingest, market
from salescope.sources.tables import read_table
from tests.support import assert_same


def by_definition(spark, base, source=None):
    """The report worked out row by row in Python."""
    stored = [r.asDict() for r in read_table(spark, base, "market_competitors").collect()]
    rules = sorted(read_table(spark, base, "brand_keywords").collect(), key=lambda r: r.priority)
    new = []
    for r in ingest.listing_items(spark, base).filter("not failed").collect():
        brand = next((k.brand for k in rules if k.keyword in (r.product_name or "")), None) or r.mall or "other"
        new.append(r.asDict() | {"brand": brand, "product_name": r.product_name[:200] if r.product_name else r.product_name})
    last = lambda v: (v is None, v or 0)
    order = lambda r: (last(r["ranking"]), r["price"], r["review_count"], r["brand"])
    table = {}
    for rows in (stored, [r for r in new if source in (None, r["source"])]):
        best = {}
        for r in sorted(rows, key=order):
            best.setdefault((r["crawl_date"], r["source"], r["product_name"]), r)
        table |= best
    newest, before = sorted({k[0] for k in table}, reverse=True)[:2]
    own = {k.brand for k in rules if k.is_own}
    out = []
    for (day, src, name), r in table.items():
        if day == newest:
            p = table.get((before, src, name))
            rank = None if p is None else 0 if None in (p["ranking"], r["ranking"]) else p["ranking"] - r["ranking"]
            out.append((src, name, r["brand"], r["brand"] in own, r["price"], r["ranking"], r["review_count"], p and r["price"] - p["price"], rank, p and r["review_count"] - p["review_count"]))
    return out


def floats(rows):
    return [tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_market_run_equals_its_definition_and_can_be_repeated(spark, request, scale, scratch_dir):
    base = request.getfixturevalue(scale)
    want = floats(by_definition(spark, base))
    for _ in range(2):
        assert_same(floats(market.market_refresh_job(spark, base, f"{scratch_dir}/listings").collect()), want, [0, 1])
    counts = spark.read.parquet(f"{scratch_dir}/listings_counts").agg(F.sum("parsed"), F.sum("total")).first()
    assert counts[0] == ingest.listing_items(spark, base).filter("not failed").count() <= counts[1]


def test_one_source_only_and_kept_categories(spark, sf001, scratch_dir):
    assert_same(floats(market.market_refresh_job(spark, sf001, f"{scratch_dir}/a", source="shopfinder").collect()), floats(by_definition(spark, sf001, "shopfinder")), [0, 1])
    rows = read_table(spark, sf001, "market_competitors").dropDuplicates(["crawl_date", "source", "product_name"])
    merged = market.merge_listings(rows, rows.withColumns({"category": F.lit("new"), "price": F.lit(5).cast("decimal(12,2)"), "ranking": F.lit(None).cast("bigint")}))
    assert merged.filter("category <> 'new' AND price = 5 AND ranking IS NULL").count() == rows.count() == merged.count()
