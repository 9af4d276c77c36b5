"""Search-trend analytics: alignment with sales, correlation, lead-lag and peaks.

Inputs are current trend rows (see :func:`salescope.operators.current.trend_latest`)
and current sales rows. Both sides are aggregated to one value per
(brand[, source], date) *before* they are joined, so revenue is counted once
however many keywords a brand tracks, and no join ever sees raw rows.
Correlations are grouped aggregates (``covar_samp``, ``stddev_samp``), one
group per brand and source; lags join the two daily series by brand and
block of days.

Calendar-day logic (pairs, lags, peak gaps) uses dates, never row positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date, round_ratio
from salescope.functions.sqltext import CURRENT_SALES, CURRENT_TRENDS
from salescope.functions.stats import corr_p_value

DEFAULT_AS_OF = "2026-02-13"


def _since(df: DataFrame, date_col: str, as_of: str | dt.date | None, days: int | None) -> DataFrame:
    if days is None or as_of is None:
        return df
    return df.filter(F.col(date_col) >= F.lit(as_date(as_of) - dt.timedelta(days=days)))


def daily_sums(trends: DataFrame) -> DataFrame:
    """Current trend values added up per (brand, source, date), with their number as ``value_count``.

    The functions here that work on daily means give the same results from
    these sums as from the current rows, and a brand's keywords no longer count
    towards their size.
    """
    rows = trends.filter(F.col("trend_value").isNotNull())
    return rows.groupBy("brand", "source", "trend_date").agg(F.sum("trend_value").alias("trend_value"), F.count("trend_value").alias("value_count"))


def daily_trend(trends: DataFrame, by_source: bool) -> DataFrame:
    """Mean current trend value per (brand[, source], date), nulls ignored; ``trends`` may be :func:`daily_sums`."""
    keys = ["brand", "source", "trend_date"] if by_source else ["brand", "trend_date"]
    rows = trends.filter(F.col("trend_value").isNotNull())
    values = F.sum("value_count") if "value_count" in trends.columns else F.count("trend_value")
    # a quotient of whole numbers (hundredths), so equal means are equal doubles and stay ties in a ranking
    mean = (F.sum("trend_value") * 100).cast("double") / (values * 100)
    return rows.groupBy(*keys).agg(mean.alias("x")).withColumnRenamed("trend_date", "date")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (brand, date) over all channels."""
    return sales.groupBy("brand", F.col("sale_date").alias("date")).agg(F.sum("revenue").cast("double").alias("y"))


def align_series(trends: DataFrame, sales: DataFrame, by_source: bool = True, lag: int = 0) -> DataFrame:
    """Pairs of mean trend at day t and revenue at t + lag, on dates present in both."""
    x = daily_trend(trends, by_source)
    y = daily_revenue(sales)
    if lag:
        y = y.withColumn("date", F.date_sub("date", lag))
    return x.join(y, ["brand", "date"], "inner")


def common_dates(trends: DataFrame, sales: DataFrame) -> DataFrame:
    """(brand, date) pairs present in both the trend and the sales series."""
    x = daily_trend(trends, by_source=False).select("brand", "date")
    y = daily_revenue(sales).select("brand", "date")
    return x.intersect(y)


def trend_sales_daily(
    trends: DataFrame, sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Daily mean search index per (brand, date, source) from as_of - days on, beside that day's brand revenue and orders."""
    rows = _since(trends, "trend_date", as_of, days).filter(F.col("trend_value").isNotNull())
    x = rows.groupBy("brand", "trend_date", "source").agg(
        round_ratio(F.sum("trend_value"), F.count("trend_value"), 2, "decimal(8,2)").alias("avg_trend")
    )
    y = sales.groupBy("brand", F.col("sale_date").alias("trend_date")).agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
    out = x.join(y, ["brand", "trend_date"], "left")
    return out.select(
        "brand",
        "trend_date",
        "source",
        "avg_trend",
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(24,2)")).alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r, null when either side is constant (no division by zero under ANSI)."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx == 0) | (sy == 0), F.lit(None).cast("double")).otherwise(F.covar_samp(x, y) / (sx * sy))


def pearson_by_group(pairs: DataFrame, keys: list[str], min_n: int = 3) -> DataFrame:
    """Pearson r, two-sided p and n per group of (x, y) pairs, for groups with at least ``min_n`` pairs."""
    agg = pairs.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    agg = agg.filter(F.col("n") >= min_n).withColumn("p", corr_p_value("r", "n"))
    return agg.select(
        *keys,
        "n",
        "r",
        "p",
        F.coalesce(F.col("p") < 0.01, F.lit(False)).alias("sig_01"),
        F.coalesce(F.col("p") < 0.05, F.lit(False)).alias("sig_05"),
    )


def midrank(value: str, keys: list[str]) -> Column:
    """Rank within the group with ties taking the average rank."""
    w = Window.partitionBy(*keys).orderBy(value)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*keys, value))
    return F.rank().over(w) + (ties - 1) / 2.0


def spearman_by_group(pairs: DataFrame, keys: list[str], min_n: int = 3) -> DataFrame:
    """Spearman rho (Pearson r of midranks) and its two-sided p per group."""
    counted = pairs.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).filter(F.col("_n") >= min_n)
    ranked = counted.select(*keys, midrank("x", keys).alias("x"), midrank("y", keys).alias("y"))
    out = pearson_by_group(ranked, keys, min_n)
    return out.select(*keys, "n", F.col("r").alias("rho"), "p")


def lag_correlations(trends: DataFrame, sales: DataFrame, max_lag: int = 7, min_days: int = 5, min_pairs: int = 3) -> DataFrame:
    """Pearson r per brand between search index at t and revenue at t + lag, lag in [-max_lag, max_lag] days.

    Days meet in blocks of ``4 * max_lag + 1`` days. Each day of sales is sent
    to the one or two blocks that hold days within ``max_lag`` of it, so the
    join moves neither series once for every lag.
    """
    days = F.count(F.lit(1)).over(Window.partitionBy("brand"))
    x = daily_trend(trends, by_source=False).withColumn("_days", days).filter(F.col("_days") >= min_days)
    y = daily_revenue(sales).withColumn("_days", days).filter(F.col("_days") >= min_days)
    day, size = F.unix_date("date"), 4 * max_lag + 1
    reached = F.sequence(F.floor((day - max_lag) / size), F.floor((day + max_lag) / size))
    x = x.select("brand", "date", "x", F.floor(day / size).alias("_block"))
    y = y.select("brand", F.col("date").alias("_sold"), "y", F.explode(reached).alias("_block"))
    pairs = x.join(y, ["brand", "_block"]).withColumn("lag", F.datediff("_sold", "date")).filter(F.abs("lag") <= max_lag)
    agg = pairs.groupBy("brand", "lag").agg(F.count(F.lit(1)).cast("bigint").alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    return agg.filter(F.col("n") >= min_pairs).select("brand", F.col("lag").cast("int").alias("lag"), "n", "r")


def best_lag(lags: DataFrame) -> DataFrame:
    """Per brand, the lag with the largest |r| (lowest lag on ties), ignoring undefined r."""
    best = lags.filter(F.col("r").isNotNull()).groupBy("brand").agg(
        F.min(F.struct((-F.abs(F.col("r"))).alias("k"), F.col("lag"), F.col("r"), F.col("n"))).alias("b")
    )
    return best.select("brand", F.col("b.lag").alias("best_lag"), F.col("b.r").alias("r"), F.col("b.n").alias("n"))


def peak_days(trends: DataFrame, q: float = 0.75) -> DataFrame:
    """Days whose pooled mean index is strictly above the brand's linearly interpolated q-quantile.

    ``percentile`` is exact and interpolates; it holds one value per brand
    date, a calendar-bounded list.
    """
    daily = daily_trend(trends, by_source=False)
    thresholds = daily.groupBy("brand").agg(F.percentile(F.col("x"), F.lit(q)).alias("threshold"))
    out = daily.join(thresholds, "brand").filter(F.col("x") > F.col("threshold"))
    return out.select("brand", F.col("date").alias("trend_date"), F.col("x").alias("avg_trend"), "threshold")


def peak_periods(trends: DataFrame, q: float = 0.75, max_gap: int = 2) -> DataFrame:
    """Peak days merged into periods when at most ``max_gap`` days apart; mean index over every observed day in the span.

    One ordered pass over each brand's daily series: a running count of
    period starts numbers the periods, and a day belongs to a period when the
    last peak at or before it and the first peak at or after it share a number.
    No day is paired with any period it is not in.
    """
    daily = daily_trend(trends, by_source=False).filter(F.col("brand").isNotNull())
    order = Window.partitionBy("brand").orderBy("date")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = daily.withColumn("is_peak", F.col("x") > F.percentile(F.col("x"), F.lit(q)).over(whole))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    prev_peak = F.last(F.when(F.col("is_peak"), F.col("date")), ignorenulls=True).over(before)
    starts = F.col("is_peak") & (prev_peak.isNull() | (F.datediff(F.col("date"), prev_peak) > max_gap))
    days = days.withColumn("_start", starts.cast("int"))
    days = days.withColumn("_island", F.sum("_start").over(upto))
    days = days.withColumn("_next_island", F.first(F.when(F.col("is_peak"), F.col("_island")), ignorenulls=True).over(after))
    inside = days.filter((F.col("_island") > 0) & (F.col("_island") == F.col("_next_island")))
    out = inside.groupBy("brand", "_island").agg(
        F.min(F.when(F.col("is_peak"), F.col("date"))).alias("start_date"),
        F.max(F.when(F.col("is_peak"), F.col("date"))).alias("end_date"),
        F.avg("x").alias("avg_trend"),
    )
    return out.select(
        "brand",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        "avg_trend",
    )


def trend_momentum(trends: DataFrame, sales: DataFrame, n: int = 3) -> DataFrame:
    """Rising when the mean index of the brand's last n aligned days exceeds its overall aligned mean."""
    aligned = align_series(trends, sales, by_source=False)
    latest = Window.partitionBy("brand").orderBy(F.col("date").desc())
    ranked = aligned.withColumns({"_rn": F.row_number().over(latest), "_low": F.min("x").over(Window.partitionBy("brand"))})
    # Means of what exceeds the lowest value: exactly 0 for a series that never changes.
    above = F.col("x") - F.col("_low")
    agg = ranked.groupBy("brand").agg(F.min("_low").alias("_low"), F.avg(F.when(F.col("_rn") <= n, above)).alias("_recent"), F.avg(above).alias("_overall"))
    return agg.select(
        "brand",
        (F.col("_low") + F.col("_recent")).alias("recent"),
        (F.col("_low") + F.col("_overall")).alias("overall"),
        F.when(F.col("_recent") > F.col("_overall"), "rising").otherwise("falling").alias("momentum"),
    )


def trend_profile(trends: DataFrame) -> DataFrame:
    """Current rows (nulls included) and the mean non-null index (1 dp) per (brand, source)."""
    agg = trends.groupBy("brand", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("trend_value").alias("_s"),
        F.count("trend_value").alias("_n"),
    )
    return agg.select("brand", "source", "row_count", round_ratio("_s", "_n", 1, "decimal(7,1)").alias("avg_value"))


def trend_recommendations(corr: DataFrame, lags: DataFrame, periods: DataFrame, min_days: int = 3) -> DataFrame:
    """Advertise where search and sales move together, time promotions to a lead, stock up before a long peak."""
    advertise = corr.filter((F.col("r") > 0.5) & (F.col("p") < 0.05)).select(
        "brand", F.lit("advertise").alias("rule"), "source", F.col("r").alias("value"), F.lit(None).cast("date").alias("start_date")
    )
    timing = lags.filter((F.col("best_lag") >= 2) & (F.col("r") > 0.3)).select(
        "brand",
        F.lit("time_promotion").alias("rule"),
        F.lit(None).cast("string").alias("source"),
        F.col("best_lag").cast("double").alias("value"),
        F.lit(None).cast("date").alias("start_date"),
    )
    stock = _first_long_peak(periods, min_days).select(
        "brand",
        F.lit("stock_up").alias("rule"),
        F.lit(None).cast("string").alias("source"),
        F.col("days").cast("double").alias("value"),
        "start_date",
    )
    return advertise.unionByName(timing).unionByName(stock)


def _first_long_peak(periods: DataFrame, min_days: int) -> DataFrame:
    first = periods.filter(F.col("days") >= min_days).groupBy("brand").agg(F.min(F.struct("start_date", "days")).alias("f"))
    return first.select("brand", "f.start_date", "f.days")


def trend_signals(lags: DataFrame, periods: DataFrame, min_days: int = 3) -> DataFrame:
    """Leading (search leads sales), coincident and seasonal signals per brand."""
    signal = F.when((F.col("best_lag") > 0) & (F.col("r") > 0.3), "leading").when(F.col("best_lag") == 0, "coincident")
    timing = lags.select("brand", signal.alias("signal"), F.col("best_lag").cast("double").alias("value")).filter(F.col("signal").isNotNull())
    seasonal = _first_long_peak(periods, min_days).select(
        "brand", F.lit("seasonal").alias("signal"), F.col("days").cast("double").alias("value")
    )
    return timing.unionByName(seasonal)


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) at the default parameters. Correlation p-values
# are tested against Python.

TREND_LATEST_SQL = f"SELECT * FROM {CURRENT_TRENDS} t"

TREND_SALES_DAILY_SQL = f"""
WITH x AS (
  SELECT brand, trend_date, source, CAST(SUM(trend_value) * 100 AS HUGEINT) AS s, COUNT(trend_value) AS n
  FROM {CURRENT_TRENDS} t WHERE trend_date >= DATE '2026-01-14' AND trend_value IS NOT NULL GROUP BY ALL
),
y AS (SELECT brand, sale_date AS trend_date, SUM(revenue) AS revenue, SUM(orders)::BIGINT AS orders FROM {CURRENT_SALES} c GROUP BY ALL)
SELECT x.brand, x.trend_date, x.source, ((2 * s + n) // (2 * n)) / 100 AS avg_trend,
       COALESCE(y.revenue, 0) AS revenue, COALESCE(y.orders, 0)::BIGINT AS orders
FROM x LEFT JOIN y USING (brand, trend_date)
"""

_SERIES = f"""
x AS (SELECT brand, trend_date AS d, avg(trend_value)::DOUBLE AS x FROM {CURRENT_TRENDS} t WHERE trend_value IS NOT NULL GROUP BY ALL),
y AS (SELECT brand, sale_date AS d, SUM(revenue)::DOUBLE AS y FROM {CURRENT_SALES} c GROUP BY ALL)"""

LAG_CORRELATIONS_SQL = f"""
WITH {_SERIES},
xo AS (SELECT * FROM x WHERE brand IN (SELECT brand FROM x GROUP BY brand HAVING count(*) >= 5)),
yo AS (SELECT * FROM y WHERE brand IN (SELECT brand FROM y GROUP BY brand HAVING count(*) >= 5)),
p AS (
  SELECT xo.brand, l.lag, xo.x, yo.y FROM xo CROSS JOIN range(-7, 8) l(lag)
  JOIN yo ON yo.brand = xo.brand AND yo.d = xo.d + l.lag::INT
)
SELECT brand, lag::INT AS lag, count(*)::BIGINT AS n,
       CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM p GROUP BY brand, lag HAVING count(*) >= 3
"""

BEST_LAG_SQL = f"""
WITH l AS ({LAG_CORRELATIONS_SQL})
SELECT brand, arg_min(lag, (-abs(r), lag)) AS best_lag, arg_min(r, (-abs(r), lag)) AS r, arg_min(n, (-abs(r), lag)) AS n
FROM l WHERE r IS NOT NULL GROUP BY brand
"""

PEAK_DAYS_SQL = f"""
WITH {_SERIES},
t AS (SELECT brand, quantile_cont(x, 0.75) AS threshold FROM x GROUP BY brand)
SELECT x.brand, x.d AS trend_date, x.x AS avg_trend, t.threshold FROM x JOIN t USING (brand) WHERE x.x > t.threshold
"""

PEAK_PERIODS_SQL = f"""
WITH {_SERIES},
t AS (SELECT brand, quantile_cont(x, 0.75) AS threshold FROM x GROUP BY brand),
pk AS (SELECT x.brand, x.d FROM x JOIN t USING (brand) WHERE x.x > t.threshold),
g AS (SELECT *, CASE WHEN lag(d) OVER (PARTITION BY brand ORDER BY d) IS NULL OR d - lag(d) OVER (PARTITION BY brand ORDER BY d) > 2 THEN 1 ELSE 0 END AS s FROM pk),
i AS (SELECT *, sum(s) OVER (PARTITION BY brand ORDER BY d) AS island FROM g),
per AS (SELECT brand, island, min(d) AS start_date, max(d) AS end_date FROM i GROUP BY brand, island)
SELECT per.brand, per.start_date, per.end_date, (per.end_date - per.start_date + 1)::INT AS days,
       (SELECT avg(x.x) FROM x WHERE x.brand = per.brand AND x.d BETWEEN per.start_date AND per.end_date) AS avg_trend
FROM per
"""

TREND_MOMENTUM_SQL = f"""
WITH {_SERIES},
a AS (SELECT x.brand, x.d, x.x, row_number() OVER (PARTITION BY x.brand ORDER BY x.d DESC) AS rn FROM x JOIN y USING (brand, d))
SELECT brand, avg(x) FILTER (WHERE rn <= 3) AS recent, avg(x) AS overall,
       CASE WHEN avg(x) FILTER (WHERE rn <= 3) > avg(x) THEN 'rising' ELSE 'falling' END AS momentum
FROM a GROUP BY brand
"""

TREND_PROFILE_SQL = f"""
SELECT brand, source, count(*)::BIGINT AS row_count,
       CASE WHEN count(trend_value) = 0 THEN NULL
            ELSE ((2 * CAST(SUM(trend_value) * 100 AS HUGEINT) + 10 * count(trend_value)) // (20 * count(trend_value))) / 10 END AS avg_value
FROM {CURRENT_TRENDS} t GROUP BY brand, source
"""
