"""Time patterns of brand sales: daily changes, moving averages, weekly totals,
weekday effects and channel-mix movement.

Inputs are current sales rows. Windows are partitioned by brand only after
the rows are aggregated to one per (brand, day) or (brand, week), so the
largest brand sorts at most one row per calendar day, however many channel
rows it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date, week_start
from salescope.functions.sqltext import CURRENT_SALES
from salescope.schemas import CHANNEL_CODES

MONEY = "decimal(24,2)"
DEFAULT_START = "2026-01-14"
DEFAULT_END = "2026-02-12"


def daily_brand_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per (brand, sale_date)."""
    return sales.groupBy("brand", "sale_date").agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def daily_change(sales: DataFrame) -> DataFrame:
    """Daily brand revenue with the previous recorded day's revenue and the difference."""
    w = Window.partitionBy("brand").orderBy("sale_date")
    daily = daily_brand_revenue(sales)
    prev = F.lag("revenue").over(w)
    return daily.select(
        "brand",
        "sale_date",
        "revenue",
        prev.alias("prev_revenue"),
        (F.col("revenue") - prev).cast("decimal(25,2)").alias("change"),
    )


def moving_average(sales: DataFrame, n: int = 7) -> DataFrame:
    """Mean daily brand revenue over this and the n - 1 preceding recorded days (rows, not calendar days)."""
    w = Window.partitionBy("brand").orderBy("sale_date").rowsBetween(-(n - 1), 0)
    daily = daily_brand_revenue(sales)
    return daily.select("brand", "sale_date", "revenue", F.avg(F.col("revenue")).over(w).cast("double").alias("moving_avg"))


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Brand revenue per Monday-to-Sunday week, labelled by its Sunday; empty weeks in between are 0."""
    weekly = sales.groupBy("brand", (F.date_add(week_start("sale_date"), 6)).alias("week_end")).agg(
        F.sum("revenue").alias("revenue")
    )
    spine = weekly.groupBy("brand").agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    spine = spine.select("brand", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    out = spine.join(weekly, ["brand", "week_end"], "left")
    return out.select("brand", "week_end", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def channel_pivot(sales: DataFrame, channels: tuple[str, ...] = CHANNEL_CODES) -> DataFrame:
    """One revenue column per listed channel for each (sale_date, brand), zero-filled.

    The channel list is explicit, so the pivot is a set of conditional sums in
    one aggregation (no extra job to discover the values).
    """
    sums = [
        F.coalesce(F.sum(F.when(F.col("channel") == F.lit(c), F.col("revenue"))), F.lit(0)).cast(MONEY).alias(c)
        for c in channels
    ]
    return sales.groupBy("sale_date", "brand").agg(*sums)


def sales_profile(sales: DataFrame) -> DataFrame:
    """Coverage per brand and overall (brand null): date range, distinct counts, rows and totals.

    A brand's days are bits of a bitmap for each 32,768 days (about 90 years),
    its channels a set. Both can be merged: brands' figures are added up to the
    overall ones, and no row is copied to count distinct values.
    """
    day = F.unix_date("sale_date")
    parts = sales.groupBy("brand", F.bitmap_bucket_number(day).alias("_years")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("_days"),
        F.collect_set("channel").alias("_channels"),
        *_profile_sums(F.min("sale_date"), F.max("sale_date"), F.count(F.lit(1))),
    )
    added = _profile_sums(F.min("first_date"), F.max("last_date"), F.sum("row_count"))
    days = F.sum(F.bitmap_count("_days")).cast("bigint").alias("days")
    channels = F.size(F.array_distinct(F.flatten(F.collect_list("_channels")))).cast("bigint")
    brands = parts.groupBy("brand").agg(days, F.lit(1).cast("bigint").alias("brands"), channels.alias("channels"), *added)
    years = parts.groupBy("_years").agg(F.bitmap_or_agg("_days").alias("_days"), *added)
    overall = (
        years.groupBy(F.lit(None).cast("string").alias("brand"))
        .agg(days, *added)
        .withColumns(
            {
                "brands": parts.agg(F.count_distinct("brand")).scalar(),
                "channels": parts.select(F.explode("_channels").alias("channel")).agg(F.count_distinct("channel")).scalar(),
            }
        )
    )
    columns = ["brand", "first_date", "last_date", "days", "brands", "channels", "row_count", F.col("revenue").cast(MONEY), "orders"]
    return brands.select(*columns).unionByName(overall.select(*columns))


def _profile_sums(first: Column, last: Column, rows: Column) -> list[Column]:
    return [
        first.alias("first_date"),
        last.alias("last_date"),
        rows.cast("bigint").alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    ]


def last_n_days(sales: DataFrame, n: int = 7) -> DataFrame:
    """Each brand's n latest daily totals scaled by their maximum (or by 1 if that is not positive)."""
    daily = daily_brand_revenue(sales)
    latest = Window.partitionBy("brand").orderBy(F.col("sale_date").desc())
    brand = Window.partitionBy("brand")
    head = daily.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n)
    head = head.withColumns({"_max": F.max("revenue").over(brand), "_cnt": F.count(F.lit(1)).over(brand)})
    scale = F.when(F.col("_max") > 0, F.col("_max").cast("double")).otherwise(F.lit(1.0))
    return head.filter(F.col("_cnt") >= 2).select(
        "brand", "sale_date", "revenue", (F.col("revenue").cast("double") / scale).alias("scaled")
    )


def channel_mix_shift(sales: DataFrame, min_shift: float = 0.5, large_shift: float = 3.0) -> DataFrame:
    """Channel share movement between each brand's two newest weeks with sales.

    Weeks are ordered by their Monday, so a January week follows week 52.
    """
    rows = sales.filter(F.col("revenue") > 0).withColumn("week_start", week_start("sale_date"))
    per_channel = rows.groupBy("brand", "week_start", "channel").agg(F.sum("revenue").alias("revenue"))
    weeks = per_channel.groupBy("brand", "week_start").agg(F.sum("revenue").alias("week_revenue"))
    weeks = weeks.withColumn("_wr", F.row_number().over(Window.partitionBy("brand").orderBy(F.col("week_start").desc())))
    weeks = weeks.filter(F.col("_wr") <= 2)
    pair = weeks.groupBy("brand").agg(
        F.max("week_start").alias("cur_week"), F.min("week_start").alias("prev_week"), F.count(F.lit(1)).alias("_nw")
    )
    pair = pair.filter(F.col("_nw") == 2)
    shares = per_channel.join(weeks, ["brand", "week_start"]).withColumn(
        "share", F.lit(100.0) * F.col("revenue").cast("double") / F.col("week_revenue").cast("double")
    )
    shares = shares.join(pair, "brand")
    out = shares.groupBy("brand", "channel", "cur_week", "prev_week").agg(
        F.coalesce(F.sum(F.when(F.col("week_start") == F.col("prev_week"), F.col("share"))), F.lit(0.0)).alias("share_prev"),
        F.coalesce(F.sum(F.when(F.col("week_start") == F.col("cur_week"), F.col("share"))), F.lit(0.0)).alias("share_cur"),
    )
    out = out.withColumn("shift", F.col("share_cur") - F.col("share_prev")).filter(F.abs("shift") > min_shift)
    return out.select(
        "brand",
        "channel",
        F.col("cur_week").alias("week_start"),
        F.col("prev_week").alias("prev_week_start"),
        "share_prev",
        "share_cur",
        "shift",
        (F.abs("shift") > large_shift).alias("is_large"),
    )


def _weekday_sums(sales: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    lo, hi = as_date(start), as_date(end)
    rows = sales.filter(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
    return rows.groupBy("brand", F.weekday("sale_date").cast("int").alias("weekday")).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")
    )


def weekday_pattern(sales: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Per brand: best and worst weekday by summed revenue, best order weekday, and weekend lift.

    The sums favour weekdays that occur more often in the period; they are
    sums, not daily averages.
    """
    sums = _weekday_sums(sales, start, end)
    wd = F.col("weekday")
    weekend = wd >= 5
    rev = F.col("revenue").cast("double")
    agg = sums.groupBy("brand").agg(
        F.min(F.struct((-F.col("revenue")).alias("k"), wd.alias("d"))).alias("_best"),
        F.min(F.struct(F.col("revenue").alias("k"), wd.alias("d"))).alias("_worst"),
        F.min(F.struct((-F.col("orders")).alias("k"), wd.alias("d"))).alias("_best_orders"),
        F.avg(F.when(weekend, rev)).alias("_we"),
        F.avg(F.when(~weekend, rev)).alias("_wd"),
    )
    lift = F.when(F.col("_we").isNull() | F.col("_wd").isNull() | (F.col("_wd") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("_we") / F.col("_wd") - 1)
    )
    return agg.select(
        "brand",
        F.col("_best.d").alias("best_day"),
        F.col("_worst.d").alias("worst_day"),
        F.col("_best_orders.d").alias("best_order_day"),
        lift.alias("weekend_lift"),
    )


def weekday_effect(
    sales: DataFrame, weekday: int = 2, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END, strong_pct: float = 10.0
) -> DataFrame:
    """One weekday's revenue sum against the mean of the other weekday sums, per brand."""
    sums = _weekday_sums(sales, start, end)
    is_day = F.col("weekday") == F.lit(weekday)
    agg = sums.groupBy("brand").agg(
        F.sum(F.when(is_day, F.col("revenue"))).cast(MONEY).alias("day_revenue"),
        F.avg(F.when(~is_day, F.col("revenue").cast("double"))).alias("others_mean"),
        F.max(is_day).alias("_has_day"),
        F.count(F.when(~is_day, F.lit(1))).alias("_others"),
    )
    agg = agg.filter(F.col("_has_day") & (F.col("_others") > 0))
    effect = F.when(F.col("others_mean") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("day_revenue").cast("double") / F.col("others_mean") - 1)
    )
    return agg.select("brand", "day_revenue", "others_mean", effect.alias("effect_pct")).withColumn(
        "is_strong", F.col("effect_pct") > F.lit(strong_pct)
    )


def weekday_matrix(sales: DataFrame) -> DataFrame:
    """Mean revenue per input row (one channel-day) by brand and weekday, d0 = Monday, zero-filled."""
    wd = F.weekday("sale_date")
    rev = F.col("revenue").cast("double")
    cells = [F.coalesce(F.avg(F.when(wd == i, rev)), F.lit(0.0)).alias(f"d{i}") for i in range(7)]
    return sales.groupBy("brand").agg(*cells)


def smoothed_channel_mix(sales: DataFrame, n: int = 3) -> DataFrame:
    """Daily channel shares on each brand's grid of dates × channels, with a trailing n-date mean.

    A channel missing on a date, or a date with zero brand revenue, has share
    0. The grid is the output itself: each brand's recorded dates times the
    channels seen for it.
    """
    per_channel = sales.groupBy("brand", "sale_date", "channel").agg(F.sum("revenue").alias("revenue"))
    dates = per_channel.groupBy("brand", "sale_date").agg(F.sum("revenue").alias("day_revenue"))
    channels = per_channel.select("brand", "channel").distinct()
    grid = dates.join(channels, "brand").join(per_channel, ["brand", "sale_date", "channel"], "left")
    share = F.when(
        (F.col("day_revenue") != 0) & F.col("revenue").isNotNull(),
        F.lit(100.0) * F.col("revenue").cast("double") / F.col("day_revenue").cast("double"),
    ).otherwise(F.lit(0.0))
    w = Window.partitionBy("brand", "channel").orderBy("sale_date").rowsBetween(-(n - 1), 0)
    grid = grid.withColumn("share", share)
    return grid.select("brand", "sale_date", "channel", "share", F.avg("share").over(w).alias("smoothed"))


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) at the default parameters.

_DAILY = f"(SELECT brand, sale_date, SUM(revenue) AS revenue FROM {CURRENT_SALES} c GROUP BY brand, sale_date)"

DAILY_CHANGE_SQL = f"""
SELECT brand, sale_date, revenue, lag(revenue) OVER w AS prev_revenue, revenue - lag(revenue) OVER w AS change
FROM {_DAILY} d WINDOW w AS (PARTITION BY brand ORDER BY sale_date)
"""

MOVING_AVERAGE_SQL = f"""
SELECT brand, sale_date, revenue,
       avg(revenue::DOUBLE) OVER (PARTITION BY brand ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM {_DAILY} d
"""

WEEKLY_REVENUE_SQL = f"""
WITH w AS (
  SELECT brand, (date_trunc('week', sale_date) + INTERVAL 6 DAY)::DATE AS week_end, SUM(revenue) AS revenue
  FROM {CURRENT_SALES} c GROUP BY ALL
),
s AS (
  SELECT brand, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w GROUP BY brand
)
SELECT s.brand, s.week_end, COALESCE(w.revenue, 0) AS revenue FROM s LEFT JOIN w USING (brand, week_end)
"""

CHANNEL_PIVOT_SQL = f"""
SELECT sale_date, brand,
{", ".join(f"COALESCE(SUM(revenue) FILTER (WHERE channel = '{c}'), 0) AS {c}" for c in CHANNEL_CODES)}
FROM {CURRENT_SALES} c GROUP BY sale_date, brand
"""

SALES_PROFILE_SQL = f"""
SELECT brand, min(sale_date) AS first_date, max(sale_date) AS last_date, COUNT(DISTINCT sale_date) AS days,
       COUNT(DISTINCT brand) AS brands, COUNT(DISTINCT channel) AS channels, COUNT(*) AS row_count,
       SUM(revenue) AS revenue, SUM(orders)::BIGINT AS orders
FROM {CURRENT_SALES} c GROUP BY ROLLUP (brand)
"""

LAST_N_DAYS_SQL = f"""
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY sale_date DESC) AS rn FROM {_DAILY} d
),
k AS (
  SELECT *, max(revenue) OVER (PARTITION BY brand) AS mx, count(*) OVER (PARTITION BY brand) AS cnt FROM h WHERE rn <= 7
)
SELECT brand, sale_date, revenue, revenue::DOUBLE / (CASE WHEN mx > 0 THEN mx::DOUBLE ELSE 1.0 END) AS scaled
FROM k WHERE cnt >= 2
"""

CHANNEL_MIX_SHIFT_SQL = f"""
WITH r AS (SELECT brand, channel, date_trunc('week', sale_date)::DATE AS wk, revenue FROM {CURRENT_SALES} c WHERE revenue > 0),
ch AS (SELECT brand, wk, channel, SUM(revenue) AS revenue FROM r GROUP BY ALL),
wk AS (
  SELECT brand, wk, SUM(revenue) AS total, row_number() OVER (PARTITION BY brand ORDER BY wk DESC) AS rn FROM ch GROUP BY brand, wk
),
pr AS (SELECT brand, max(wk) AS cur, min(wk) AS prev FROM wk WHERE rn <= 2 GROUP BY brand HAVING count(*) = 2),
sh AS (
  SELECT ch.brand, ch.channel, ch.wk, 100.0 * ch.revenue::DOUBLE / wk.total::DOUBLE AS share
  FROM ch JOIN wk USING (brand, wk) WHERE wk.rn <= 2
),
g AS (
  SELECT sh.brand, sh.channel, pr.cur AS week_start, pr.prev AS prev_week_start,
         COALESCE(SUM(share) FILTER (WHERE sh.wk = pr.prev), 0) AS share_prev,
         COALESCE(SUM(share) FILTER (WHERE sh.wk = pr.cur), 0) AS share_cur
  FROM sh JOIN pr USING (brand) GROUP BY ALL
)
SELECT *, share_cur - share_prev AS shift, abs(share_cur - share_prev) > 3 AS is_large FROM g
WHERE abs(share_cur - share_prev) > 0.5
"""

_WEEKDAY_SUMS = f"""
s AS (
  SELECT brand, isodow(sale_date) - 1 AS wd, SUM(revenue) AS revenue, SUM(orders) AS orders
  FROM {CURRENT_SALES} c WHERE sale_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-12' GROUP BY ALL
)"""

WEEKDAY_PATTERN_SQL = f"""
WITH {_WEEKDAY_SUMS},
a AS (
  SELECT brand, arg_min(wd, (-revenue, wd))::INT AS best_day, arg_min(wd, (revenue, wd))::INT AS worst_day,
         arg_min(wd, (-orders, wd))::INT AS best_order_day,
         avg(revenue::DOUBLE) FILTER (WHERE wd >= 5) AS we, avg(revenue::DOUBLE) FILTER (WHERE wd < 5) AS wdm
  FROM s GROUP BY brand
)
SELECT brand, best_day, worst_day, best_order_day,
       CASE WHEN we IS NULL OR wdm IS NULL OR wdm = 0 THEN NULL ELSE 100.0 * (we / wdm - 1) END AS weekend_lift
FROM a
"""

WEEKDAY_EFFECT_SQL = f"""
WITH {_WEEKDAY_SUMS},
a AS (
  SELECT brand, SUM(revenue) FILTER (WHERE wd = 2) AS day_revenue, avg(revenue::DOUBLE) FILTER (WHERE wd <> 2) AS others_mean,
         bool_or(wd = 2) AS has_day, count(*) FILTER (WHERE wd <> 2) AS others
  FROM s GROUP BY brand
)
SELECT brand, day_revenue, others_mean,
       CASE WHEN others_mean = 0 THEN NULL ELSE 100.0 * (day_revenue::DOUBLE / others_mean - 1) END AS effect_pct,
       CASE WHEN others_mean = 0 THEN NULL ELSE 100.0 * (day_revenue::DOUBLE / others_mean - 1) END > 10 AS is_strong
FROM a WHERE has_day AND others > 0
"""

WEEKDAY_MATRIX_SQL = f"""
SELECT brand,
{", ".join(f"COALESCE(avg(revenue::DOUBLE) FILTER (WHERE isodow(sale_date) = {i + 1}), 0) AS d{i}" for i in range(7))}
FROM {CURRENT_SALES} c GROUP BY brand
"""

SMOOTHED_CHANNEL_MIX_SQL = f"""
WITH ch AS (SELECT brand, sale_date, channel, SUM(revenue) AS revenue FROM {CURRENT_SALES} c GROUP BY ALL),
d AS (SELECT brand, sale_date, SUM(revenue) AS day_revenue FROM ch GROUP BY ALL),
c AS (SELECT DISTINCT brand, channel FROM ch),
g AS (
  SELECT d.brand, d.sale_date, c.channel,
         CASE WHEN d.day_revenue <> 0 AND ch.revenue IS NOT NULL THEN 100.0 * ch.revenue::DOUBLE / d.day_revenue::DOUBLE ELSE 0 END AS share
  FROM d JOIN c USING (brand) LEFT JOIN ch USING (brand, sale_date, channel)
)
SELECT *, avg(share) OVER (PARTITION BY brand, channel ORDER BY sale_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smoothed FROM g
"""

