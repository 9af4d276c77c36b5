"""Reports callable from SQL: ``SELECT * FROM brand_kpis(DATE '2026-02-13')``.

``register(spark, base)`` makes seven reports table functions of the session.
Their arguments and defaults are those of the jobs of the same name
(``weekly_summary`` and ``monthly_summary`` are the weekly and monthly report
jobs). Most functions select from a view that holds the report of every day;
Spark fills in the arguments before it plans, so the filter on the day reaches
the file scan and only the requested days are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.expressions import register_half_up_ratio
from salescope.operators import competitors, kpis, products, trends
from salescope.plans import loaders

_KPI_COLUMNS = """brand, total_revenue, total_orders, total_quantity, total_visitors, total_ad_spend,
       avg_conversion_rate, avg_roas, channel_breakdown"""


def _summary(c0: str, c1: str, p0: str, p1: str, best_worst: str = "") -> str:
    """Query comparing the sales of [c0, c1] with those of [p0, p1] per brand."""
    return f"""
SELECT brand, revenue, orders, ad_spend,
       CAST(CASE WHEN ad_spend > 0 THEN salescope_half_up_ratio(revenue, ad_spend, 2) ELSE 0 END AS DECIMAL(20,2)) AS roas,
       prev_revenue, prev_orders,
       try_cast(CASE WHEN prev_revenue > 0 THEN salescope_half_up_ratio((revenue - prev_revenue) * 100, prev_revenue, 1) ELSE 0 END
                AS DECIMAL(10,1)) AS revenue_change_pct,
       try_cast(CASE WHEN prev_orders > 0 THEN salescope_half_up_ratio((orders - prev_orders) * 100, prev_orders, 1) ELSE 0 END
                AS DECIMAL(10,1)) AS order_change_pct,
       {best_worst}
       transform(array_sort(channels), x -> named_struct('channel', x.channel, 'revenue', x.revenue, 'share_pct', x.share_pct)) AS breakdown
FROM (
  SELECT brand, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue, sum(orders) AS orders, CAST(sum(ad_spend) AS DECIMAL(22,2)) AS ad_spend,
         CAST(sum(prev_revenue) AS DECIMAL(24,2)) AS prev_revenue, sum(prev_orders) AS prev_orders,
         collect_list(CASE WHEN revenue > 0 THEN named_struct(
           'position', -revenue, 'channel', channel, 'revenue', CAST(revenue AS DECIMAL(24,2)),
           'share_pct', try_cast(salescope_half_up_ratio(revenue * 100, brand_revenue, 1) AS DECIMAL(5,1))) END) AS channels,
         min_by(channel, CASE WHEN revenue > 0 THEN struct(revenue, channel) END) AS worst
  FROM (
    SELECT *, sum(revenue) OVER (PARTITION BY brand) AS brand_revenue, max(is_current) OVER (PARTITION BY brand) AS has_current
    FROM (
      SELECT brand, channel, max(is_current) AS is_current,
             sum(CASE WHEN is_current THEN revenue ELSE 0 END) AS revenue,
             sum(CASE WHEN is_current THEN orders ELSE 0 END) AS orders,
             sum(CASE WHEN is_current THEN coalesce(ad_spend, 0) ELSE 0 END) AS ad_spend,
             sum(CASE WHEN is_current THEN 0 ELSE revenue END) AS prev_revenue,
             sum(CASE WHEN is_current THEN 0 ELSE orders END) AS prev_orders
      FROM (SELECT *, sale_date >= {c0} AS is_current FROM salescope_current_sales WHERE sale_date BETWEEN {p0} AND {c1})
      GROUP BY brand, channel))
  WHERE has_current GROUP BY brand)"""


_MONTH = "make_date(year, month, 1)"

FUNCTIONS = {
    "brand_kpis": (
        f"as_of DATE DEFAULT DATE '{kpis.DEFAULT_AS_OF}'",
        f"SELECT {_KPI_COLUMNS} FROM salescope_daily_brand_kpis WHERE sale_date = date_sub(as_of, 1)",
    ),
    "brand_kpis_last_week": (
        f"as_of DATE DEFAULT DATE '{kpis.DEFAULT_AS_OF}'",
        f"SELECT {_KPI_COLUMNS} FROM salescope_daily_brand_kpis WHERE sale_date = date_sub(as_of, 8)",
    ),
    "top_products": (
        f"as_of DATE DEFAULT DATE '{products.DEFAULT_AS_OF}', k INT DEFAULT 5",
        """SELECT product_id, brand, product_name, revenue, quantity_sold, orders, avg_rating, review_count, share_pct, revenue_rank
FROM salescope_daily_product_ranks WHERE sale_date = date_sub(as_of, 1) AND revenue_rank <= k""",
    ),
    "competitor_changes": (
        f"as_of DATE DEFAULT DATE '{competitors.DEFAULT_AS_OF}'",
        """SELECT source, product_name, category, brand, current_price, prev_price, price_change, price_change_pct, current_ranking,
       prev_ranking, ranking_change, current_reviews, review_growth, current_rating, prev_rating, is_own
FROM salescope_weekly_listing_changes WHERE crawl_date = date_sub(as_of, 1)""",
    ),
    "trend_sales_daily": (
        f"as_of DATE DEFAULT DATE '{trends.DEFAULT_AS_OF}', days INT DEFAULT 30",
        "SELECT * FROM salescope_trend_sales_daily WHERE trend_date >= date_sub(as_of, days)",
    ),
    "weekly_summary": (
        f"end_date DATE DEFAULT DATE '{kpis.DEFAULT_DAY}'",
        _summary(
            "date_sub(end_date, 6)",
            "end_date",
            "date_sub(end_date, 13)",
            "date_sub(end_date, 7)",
            "coalesce(get(array_sort(channels), 0).channel, '') AS best_channel, coalesce(worst, '') AS worst_channel,",
        ),
    ),
    "monthly_summary": (
        "year INT DEFAULT 2026, month INT DEFAULT 1",
        _summary(_MONTH, f"last_day({_MONTH})", f"add_months({_MONTH}, -1)", f"date_sub({_MONTH}, 1)"),
    ),
}


def register(spark: SparkSession, base: str) -> list[str]:
    """Make the reports over the tables under ``base`` functions of the session; returns their names."""
    register_half_up_ratio()
    sales = loaders.sales(spark, base)
    views = {
        "salescope_current_sales": sales,
        "salescope_daily_brand_kpis": kpis.daily_brand_kpis(sales),
        "salescope_daily_product_ranks": products.daily_product_ranks(loaders.product_sales(spark, base), loaders.products(spark, base)),
        "salescope_weekly_listing_changes": competitors.weekly_listing_changes(loaders.listings(spark, base)),
        "salescope_trend_sales_daily": trends.trend_sales_daily(loaders.trends(spark, base), sales, days=None),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for name, (arguments, query) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE RETURN {query}")
    return list(FUNCTIONS)


#: What the overview shows of each report: item, source, day and amount.
_OVERVIEW = {
    "brand_kpis": ("brand", "NULL", "NULL", "total_revenue"),
    "brand_kpis_last_week": ("brand", "NULL", "NULL", "total_revenue"),
    "top_products": ("CAST(product_id AS STRING)", "NULL", "NULL", "revenue"),
    "competitor_changes": ("product_name", "source", "NULL", "current_price"),
    "trend_sales_daily": ("brand", "source", "trend_date", "revenue"),
    "weekly_summary": ("brand", "NULL", "NULL", "revenue"),
    "monthly_summary": ("brand", "NULL", "NULL", "revenue"),
}


def sql_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every row that the seven functions return at their defaults, as (report, item, source, day, amount)."""
    register(spark, base)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS report, {item} AS item, CAST({source} AS STRING) AS source, CAST({day} AS DATE) AS day, "
            f"CAST({amount} AS DECIMAL(24,2)) AS amount FROM {name}()"
            for name, (item, source, day, amount) in _OVERVIEW.items()
        )
    )
