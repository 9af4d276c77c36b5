"""Text snippets for the DuckDB reference queries that test the Spark jobs.

DuckDB divides decimals as doubles, so the reference queries round ratios in
integers (money as whole cents) to state the exact half-up result.
"""

from __future__ import annotations


def half_up(num: str, den: str, k: int) -> str:
    """SQL for round(num / den, k), half away from zero; num and den are integer expressions."""
    scale = 10**k
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) / {scale} END)"
    )


def cents(expr: str) -> str:
    """A decimal money expression as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def current(table: str, key: str, version: str) -> str:
    """Rows of ``table`` reduced to the newest ``version`` per ``key``."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {version} DESC) = 1)"


CURRENT_SALES = current("brand_daily_sales", "sale_date, brand, channel", "updated_at")
CURRENT_PRODUCT_SALES = current("product_daily_sales", "sale_date, product_id", "loaded_at")
CURRENT_TRENDS = current("search_trends", "trend_date, brand, product_group, keyword, source", "collected_at")
BEST_RANK_LISTINGS = (
    "(SELECT * FROM market_competitors QUALIFY row_number() OVER (PARTITION BY crawl_date, source, product_name "
    "ORDER BY ranking ASC NULLS LAST, category NULLS LAST, brand NULLS LAST, price NULLS LAST, "
    "review_count NULLS LAST, avg_rating NULLS LAST) = 1)"
)
