import datetime as dt

import pytest

from salescope.operators import brand_days, competitors, quality
from salescope.plans import competitors as competitor_jobs
from salescope.plans import ingest, sales
from tests.support import assert_matches_sql, assert_same, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_matches_sql(ingest.sales_load_job(spark, base), quality.CLEAN_SALES_SQL, base, ["sale_date", "brand", "channel"])
    assert_matches_sql(sales.bi_mart_job(spark, base), brand_days.BRAND_DAY_FIGURES_SQL, base, ["brand", "day"])
    assert_matches_sql(
        competitor_jobs.competitor_sales_correlation(spark, base), competitors.PRICE_SALES_CORRELATION_SQL, base, ["brand", "category"], tol=1e-7
    )


# made-up feed rows, some broken on purpose
FEED = [
    ("2026-01-01", "b1", "own_mall", "10.5", "2", "9", "2026-01-02 00:00:00"),
    ("2026-01-01", "b1", "own_mall", "12.5", "x", None, "2026-01-03 00:00:00"),
    ("2026-01-01", "b1", "Own_mall", "99", "1", "1", "2026-01-04 00:00:00"),
    ("2026-02-31", "b1", "own_mall", "99", "1", "1", "2026-01-04 00:00:00"),
    ("2026-01-01", "b" * 21, "own_mall", "99", "1", "1", "2026-01-04 00:00:00"),
]
FEED_SCHEMA = "sale_date string, brand string, channel string, revenue string, orders string, visitors string, updated_at string"


def test_text_feed_loads_in_parts_of_any_order(spark, scratch_dir):
    whole, rejected = quality.clean_sales(spark.createDataFrame(FEED, FEED_SCHEMA))
    row = whole.collect()
    assert len(row) == 1 and float(row[0].revenue) == 12.5 and row[0].orders == 0 and row[0].visitors == 0
    assert row[0].created_at == dt.datetime(2026, 1, 2) and row[0].updated_at == dt.datetime(2026, 1, 3)
    assert sorted(r.reasons[0] for r in rejected.collect()) == ["brand", "channel", "date"]
    late, _ = quality.clean_sales(spark.createDataFrame(FEED[1:], FEED_SCHEMA))
    both, _ = quality.clean_sales(spark.createDataFrame(FEED[:1], FEED_SCHEMA), late)
    assert_same(spark_rows(both), spark_rows(whole))
    spark.createDataFrame(FEED, FEED_SCHEMA).write.parquet(f"{scratch_dir}/brand_daily_sales.parquet")
    ingest.sales_load_job(spark, scratch_dir, f"{scratch_dir}/out")
    ingest.sales_load_job(spark, scratch_dir, f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out_counts").first().asDict() == {"rows_read": 5, "rows_loaded": 2, "rows_rejected": 3}
