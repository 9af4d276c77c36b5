"""Current sales kept in buckets by brand, for reports that follow each brand through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.sqltext import CURRENT_SALES
from salescope.operators import patterns
from salescope.plans import loaders
from salescope.plans.published import Buckets, publish_buckets
from salescope.plans.sinks import job_output

#: A brand has one row for each channel and day, so none of them fills a bucket.
BY_BRAND = Buckets(("brand",), ("sale_date",), 64)


def brand_history(sales: DataFrame) -> DataFrame:
    """Each brand's daily revenue with the change from its day before and the trailing mean of seven days."""
    changes = patterns.daily_change(sales)
    return changes.join(patterns.moving_average(sales).select("brand", "sale_date", "moving_avg"), ["brand", "sale_date"])


def brand_history_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the current sales in buckets at ``out`` and report every brand's history from them, without another shuffle."""
    return brand_history(publish_buckets(loaders.sales(spark, base), out or job_output(spark, "brand_history_job", base), BY_BRAND))


BRAND_HISTORY_SQL = f"""
WITH d AS (SELECT brand, sale_date, sum(revenue) AS revenue FROM {CURRENT_SALES} c GROUP BY ALL)
SELECT brand, sale_date, revenue, lag(revenue) OVER w AS prev_revenue, revenue - lag(revenue) OVER w AS change,
       avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d WINDOW w AS (PARTITION BY brand ORDER BY sale_date)
"""
