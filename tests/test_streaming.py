import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salescope.operators import current
from salescope.plans import loaders, streams
from salescope.sources.tables import read_table
from salescope.streaming import incremental


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def _split_feed(base, name, scratch, parts):
    """Copy a table into ``parts`` files landing one after another (later rows first, to test order independence)."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    chunks = [table.take(list(range(i, table.num_rows, parts))) for i in range(parts)]
    folder = os.path.join(scratch, f"{name}_feed")
    os.makedirs(folder)
    return folder, list(reversed(chunks))


def test_listing_stream_equals_batch_across_batches_and_restart(spark, odd, scratch_dir):
    feed, chunks = _split_feed(odd, "market_competitors", scratch_dir, 3)
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i}.parquet"))
        got = incremental.incremental_listing_ingest(spark, feed, table, ckpt)
    again = incremental.incremental_listing_ingest(spark, feed, table, ckpt)
    want = current.best_rank_listings(read_table(spark, odd, "market_competitors"))
    assert _rows(got) == _rows(want) == _rows(again)


def test_alert_stream_equals_batch_with_late_corrections(spark, odd, scratch_dir):
    feed, chunks = _split_feed(odd, "brand_daily_sales", scratch_dir, 3)
    root = f"{scratch_dir}/alerts"
    overrides = loaders.alert_overrides(spark, odd)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i}.parquet"))
        got = incremental.incremental_alerts(spark, feed, f"{root}/cur", f"{root}/alerts", f"{root}/ckpt", overrides)
    want = incremental.daily_alert_rows(loaders.sales(spark, odd), overrides)
    assert _rows(got) == _rows(want)


def test_registered_stream_jobs_run(spark, sf001):
    rows = streams.incremental_listing_ingest(spark, sf001).count()
    assert rows == current.best_rank_listings(read_table(spark, sf001, "market_competitors")).count()
    alerts = streams.incremental_alerts(spark, sf001)
    assert alerts.filter(F.col("revenue").isNull()).count() == 0


def test_best_rank_ties_prefer_filled_values(spark):
    schema = (
        "crawl_date date, source string, category string, product_name string, brand string, "
        "price decimal(12,2), ranking bigint, review_count bigint, avg_rating decimal(3,2)"
    )
    d = dt.date(2026, 1, 5)
    rows = [
        (d, "shop", "dryer", "A", "X", Decimal("10.00"), 3, 5, None),
        (d, "shop", "dryer", "A", "X", Decimal("10.00"), 3, 5, Decimal("4.10")),
        (d, "shop", "dryer", "A", "X", Decimal("9.00"), None, 5, Decimal("1.00")),
        (d, "shop", "dryer", "B", None, Decimal("7.00"), None, None, None),
        (d, "shop", "dryer", "B", "Y", Decimal("7.00"), None, None, None),
        (d, "shop", "dryer", "B", "Y", Decimal("7.00"), None, None, None),
    ]
    got = current.best_rank_listings(spark.createDataFrame(rows, schema))
    by_name = {r.product_name: r for r in got.collect()}
    assert len(by_name) == 2
    assert by_name["A"].ranking == 3 and by_name["A"].avg_rating == Decimal("4.10")
    assert by_name["B"].ranking is None and by_name["B"].brand == "Y"


def test_latest_version_copies_nulls_and_ignores_older_rows(spark):
    schema = "sale_date date, brand string, channel string, revenue decimal(14,2), ad_spend decimal(12,2), updated_at timestamp"
    d = dt.date(2026, 2, 1)
    t0, t1 = dt.datetime(2026, 2, 2, 1), dt.datetime(2026, 2, 2, 9)
    rows = [
        (d, "X", "web", Decimal("100.00"), Decimal("10.00"), t0),
        (d, "X", "web", Decimal("120.00"), None, t1),
        (d, "X", "web", Decimal("120.00"), None, t1),
        (d, "X", "app", None, Decimal("5.00"), t1),
        (d, "x", "app", Decimal("7.00"), Decimal("1.00"), t0),
    ]
    df = spark.createDataFrame(rows, schema)
    got = current.latest_brand_sales(df)
    assert got.columns == df.columns
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
        [
            (d, "X", "app", None, Decimal("5.00"), t1),
            (d, "X", "web", Decimal("120.00"), None, t1),
            (d, "x", "app", Decimal("7.00"), Decimal("1.00"), t0),
        ],
        key=repr,
    )
    assert _rows(current.latest_brand_sales(got)) == _rows(got)
    assert _rows(current.latest_brand_sales(got.unionByName(df.filter(F.col("updated_at") == t0)))) == _rows(got)
