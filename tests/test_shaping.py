import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salescope import schemas
from salescope.operators import shaping
from salescope.sources import listings


def test_recent_window_and_filter_period(spark):
    rows = [(dt.date(2026, 1, d), float(d)) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "sale_date date, revenue double")
    assert shaping.recent_window(df, "sale_date", 3).count() == 3
    assert shaping.recent_window(df, "sale_date", 3, end="2026-01-05").agg(F.min("sale_date")).first()[0] == dt.date(2026, 1, 3)
    assert shaping.filter_period(df, "2026-01-02", "2026-01-04", positive="revenue").count() == 3
    assert shaping.filter_period(df, "2026-01-02").count() == 1


def test_coerce_and_defaults(spark):
    # made-up raw rows as they might arrive from a JSON feed
    raw = spark.createDataFrame([("2026-01-01", "b", "own_mall", "12.5", "x", None)], "sale_date string, brand string, channel string, revenue string, orders string, roas string")
    out = shaping.coerce_types(raw, schemas.BRAND_DAILY_SALES).first()
    assert out.sale_date == dt.date(2026, 1, 1) and out.revenue == Decimal("12.50") and out.orders == 0 and out.roas == 0
    assert out.visitors is None  # absent columns are left to apply_defaults
    listing = spark.createDataFrame([("3", None, "n/a")], "ranking string, avg_rating string, price string")
    coerced = shaping.coerce_types(listing, schemas.MARKET_COMPETITORS).first()
    assert coerced.ranking == 3 and coerced.avg_rating is None and coerced.price == 0
    stamped = shaping.apply_defaults(spark.createDataFrame([(1, None)], "product_id long, price decimal(10,2)"), schemas.PRODUCTS, dt.datetime(2026, 1, 1)).first()
    assert stamped.price is None and stamped.updated_at == dt.datetime(2026, 1, 1)


def test_leaderboard_and_union(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 5.0), ("d", 3.0)], "k string, v double")
    top = shaping.leaderboard(df, [F.col("v").desc_nulls_last(), F.col("k")], 3).collect()
    assert [(r.k, r.position) for r in top] == [("c", 1), ("a", 2), ("d", 3)]
    u = shaping.union_sources(df, spark.createDataFrame([("e",)], "k string"), df)
    assert u.count() == 9


def test_clean_listing_fields(spark):
    # made-up raw listing strings, one malformed on purpose
    raw = spark.createDataFrame(
        [(" <b>Alpha</b> dryer ", "12,300원", "(1,234)"), ("Beta", "call", ""), ("Gamma", None, None)],
        "product_name string, price string, review_count string",
    )
    got = [(r.product_name, r.price, r.review_count) for r in listings.clean_listing_fields(raw).collect()]
    assert got == [("Alpha dryer", Decimal("12300.00"), 1234), ("Beta", None, 0), ("Gamma", Decimal("0.00"), 0)]
