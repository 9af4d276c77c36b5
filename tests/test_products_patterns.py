import pytest

from salescope.operators import patterns, products
from salescope.plans import sales
from tests.support import assert_matches_sql

CASES = [
    (sales.product_sales_day, products.PRODUCT_SALES_DAY_SQL, ["product_id"]),
    (sales.product_ranks, products.PRODUCT_RANKS_SQL, ["product_id"]),
    (sales.top_products, products.TOP_PRODUCTS_SQL, ["product_id"]),
    (sales.daily_change, patterns.DAILY_CHANGE_SQL, ["brand", "sale_date"]),
    (sales.moving_average, patterns.MOVING_AVERAGE_SQL, ["brand", "sale_date"]),
    (sales.weekly_revenue, patterns.WEEKLY_REVENUE_SQL, ["brand", "week_end"]),
    (sales.channel_pivot, patterns.CHANNEL_PIVOT_SQL, ["sale_date", "brand"]),
    (sales.sales_profile, patterns.SALES_PROFILE_SQL, ["brand"]),
    (sales.last_n_days, patterns.LAST_N_DAYS_SQL, ["brand", "sale_date"]),
    (sales.channel_mix_shift, patterns.CHANNEL_MIX_SHIFT_SQL, ["brand", "channel"]),
    (sales.weekday_pattern, patterns.WEEKDAY_PATTERN_SQL, ["brand"]),
    (sales.weekday_effect, patterns.WEEKDAY_EFFECT_SQL, ["brand"]),
    (sales.weekday_matrix, patterns.WEEKDAY_MATRIX_SQL, ["brand"]),
    (sales.smoothed_channel_mix, patterns.SMOOTHED_CHANNEL_MIX_SQL, ["brand", "sale_date", "channel"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key)
