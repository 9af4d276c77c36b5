"""Brand and channel KPIs over current sales rows.

All functions take *current* sales rows (see
:func:`salescope.operators.current.latest_brand_sales`) and a report date, and
return lazy DataFrames. Comparisons of two periods read both in one scan with
conditional sums instead of joining two aggregates, so each report is one
shuffle on its grouping key. Stored rates are never averaged: ROAS and
conversion are recomputed as ratios of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import (
    as_date,
    pct_change,
    period_bounds,
    round_ratio,
    round_ratio_or_zero,
    rounded_pct_change,
    sum0,
)
from salescope.functions.sqltext import CURRENT_SALES, cents, half_up

DEFAULT_AS_OF = "2026-02-13"
DEFAULT_DAY = "2026-02-12"
MONEY = "decimal(24,2)"
SPEND = "decimal(22,2)"


def _yesterday(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """The report's day (as_of - 1) and its comparison day (as_of - 8)."""
    d = as_date(as_of)
    return d - dt.timedelta(days=1), d - dt.timedelta(days=8)


def _in(c: str, lo: dt.date, hi: dt.date) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


def _breakdown(channels: Column, total: Column, with_orders: bool) -> Column:
    """Sort a collected array of channel structs by revenue desc, channel asc, and add share_pct."""

    def order(a: Column, b: Column) -> Column:
        return (
            F.when(a["revenue"] > b["revenue"], -1)
            .when(a["revenue"] < b["revenue"], 1)
            .when(a["channel"] < b["channel"], -1)
            .when(a["channel"] > b["channel"], 1)
            .otherwise(0)
        )

    def shaped(x: Column) -> Column:
        fields = [x["channel"].alias("channel"), x["revenue"].cast(MONEY).alias("revenue")]
        if with_orders:
            fields.append(x["orders"].cast("bigint").alias("orders"))
        fields.append(round_ratio(x["revenue"] * F.lit(100), total, 1, "decimal(5,1)", inline=True).alias("share_pct"))
        return F.struct(*fields)

    return F.coalesce(F.transform(F.array_sort(channels, order), shaped), F.array())


def channel_breakdown(sales: DataFrame, start: str | dt.date, end: str | dt.date, with_orders: bool = True) -> DataFrame:
    """Per brand, its channels with positive revenue in [start, end], largest first, with shares.

    Brands whose channels are all non-positive get an empty array.
    """
    lo, hi = as_date(start), as_date(end)
    per_channel = (
        sales.filter(_in("sale_date", lo, hi))
        .groupBy("brand", "channel")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    item = F.struct("channel", "revenue", "orders")
    per_brand = per_channel.groupBy("brand").agg(
        F.sum("revenue").alias("total"), F.collect_list(F.when(F.col("revenue") > 0, item)).alias("channels")
    )
    return per_brand.select("brand", _breakdown(F.col("channels"), F.col("total"), with_orders).alias("channel_breakdown"))


def _day_kpis(day_rows: DataFrame, with_breakdown: bool, by: tuple[str, ...] = ("brand",)) -> DataFrame:
    """Totals per ``by`` of one day's rows, channel-level first so the breakdown needs no second scan."""
    per_channel = day_rows.groupBy(*by, "channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("quantity_sold").alias("quantity"),
        sum0("visitors", "bigint").alias("visitors"),
        sum0("ad_spend", SPEND).alias("ad_spend"),
    )
    aggs = [
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("visitors").cast("bigint").alias("total_visitors"),
        F.sum("ad_spend").cast(SPEND).alias("total_ad_spend"),
    ]
    if with_breakdown:
        item = F.struct("channel", "revenue", "orders")
        aggs.append(F.collect_list(F.when(F.col("revenue") > 0, item)).alias("_channels"))
    out = per_channel.groupBy(*by).agg(*aggs)
    out = out.withColumns(
        {
            "avg_conversion_rate": round_ratio_or_zero(F.col("total_orders") * 100, "total_visitors", 2, "decimal(10,2)"),
            "avg_roas": round_ratio_or_zero("total_revenue", "total_ad_spend", 2, "decimal(20,2)"),
        }
    )
    if with_breakdown:
        out = out.withColumn(
            "channel_breakdown", _breakdown(F.col("_channels"), F.col("total_revenue"), with_orders=True)
        ).drop("_channels")
    return out


def brand_kpis(sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per brand KPIs for as_of - 1, with a revenue-ordered channel breakdown, largest brand first."""
    y, _ = _yesterday(as_of)
    out = _day_kpis(sales.filter(F.col("sale_date") == F.lit(y)), with_breakdown=True)
    return out.select(
        "brand",
        "total_revenue",
        "total_orders",
        "total_quantity",
        "total_visitors",
        "total_ad_spend",
        "avg_conversion_rate",
        "avg_roas",
        "channel_breakdown",
    )


def daily_brand_kpis(sales: DataFrame) -> DataFrame:
    """:func:`brand_kpis` of every day, keyed by (sale_date, brand); a filter on the day reaches the scan."""
    return _day_kpis(sales, with_breakdown=True, by=("sale_date", "brand"))


def brand_kpis_last_week(sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """:func:`brand_kpis` for the comparison day, as_of - 8."""
    return brand_kpis(sales, as_date(as_of) - dt.timedelta(days=7))


def brand_kpis_with_total(sales: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Brand KPIs for one day plus a ``'total'`` row, which exists even for an empty day.

    ``rollup`` would drop the grand total on empty input, so the total is a
    separate global aggregate (always one row) unioned with the brand rows.
    """
    d = as_date(day)
    rows = sales.filter(F.col("sale_date") == F.lit(d))
    brands = _day_kpis(rows, with_breakdown=False).withColumn("is_total", F.lit(False))
    total = rows.agg(
        sum0("revenue", MONEY).alias("total_revenue"),
        sum0("orders", "bigint").alias("total_orders"),
        sum0("quantity_sold", "bigint").alias("total_quantity"),
        sum0("visitors", "bigint").alias("total_visitors"),
        sum0("ad_spend", SPEND).alias("total_ad_spend"),
    )
    total = total.withColumns(
        {
            "brand": F.lit("total"),
            "is_total": F.lit(True),
            "avg_conversion_rate": round_ratio_or_zero(F.col("total_orders") * 100, "total_visitors", 2, "decimal(10,2)"),
            "avg_roas": round_ratio_or_zero("total_revenue", "total_ad_spend", 2, "decimal(20,2)"),
        }
    )
    cols = [
        "brand",
        "is_total",
        "total_revenue",
        "total_orders",
        "total_quantity",
        "total_visitors",
        "total_ad_spend",
        "avg_conversion_rate",
        "avg_roas",
    ]
    return brands.select(cols).unionByName(total.select(cols))


def _two_day_brand_sums(sales: DataFrame, y: dt.date, c: dt.date) -> DataFrame:
    """One scan of both days: per brand sums on y and on c, plus presence flags."""
    on_y = F.col("sale_date") == F.lit(y)
    on_c = F.col("sale_date") == F.lit(c)
    spend = F.coalesce(F.col("ad_spend"), F.lit(0).cast("decimal(12,2)"))
    return (
        sales.filter(F.col("sale_date").isin(F.lit(y), F.lit(c)))
        .groupBy("brand")
        .agg(
            F.max(on_y).alias("on_y"),
            F.max(on_c).alias("on_c"),
            F.sum(F.when(on_y, F.col("revenue"))).cast(MONEY).alias("revenue"),
            F.sum(F.when(on_c, F.col("revenue"))).cast(MONEY).alias("prev_revenue"),
            F.sum(F.when(on_y, F.col("orders"))).cast("bigint").alias("orders"),
            F.sum(F.when(on_c, F.col("orders"))).cast("bigint").alias("prev_orders"),
            F.sum(F.when(on_y, spend)).cast(SPEND).alias("spend"),
            F.sum(F.when(on_c, spend)).cast(SPEND).alias("prev_spend"),
        )
        .filter(F.col("on_y"))
    )


def brand_wow(sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each brand's revenue, orders and ROAS on as_of - 1 against as_of - 8.

    Change percentages are unrounded and null on a zero or missing base.
    """
    y, c = _yesterday(as_of)
    sums = _two_day_brand_sums(sales, y, c)
    roas = round_ratio_or_zero("revenue", "spend", 2, "decimal(20,2)").cast("double")
    prev_roas = F.coalesce(round_ratio_or_zero("prev_revenue", "prev_spend", 2, "decimal(20,2)"), F.lit(0)).cast("double")
    out = sums.withColumns(
        {
            "revenue_change_pct": pct_change("revenue", "prev_revenue"),
            "order_change_pct": pct_change("orders", "prev_orders"),
            "roas": roas,
            "prev_roas": prev_roas,
        }
    ).withColumn("roas_diff", F.col("roas") - F.col("prev_roas"))
    return out.select(
        "brand",
        "revenue",
        "prev_revenue",
        "orders",
        "prev_orders",
        "revenue_change_pct",
        "order_change_pct",
        "roas",
        "prev_roas",
        "roas_diff",
    )


DEFAULT_REVENUE_THRESHOLD = -20.0
DEFAULT_ORDER_THRESHOLD = -15.0


def kpi_alerts(
    wow: DataFrame,
    overrides: DataFrame | None = None,
    revenue_threshold: float = DEFAULT_REVENUE_THRESHOLD,
    order_threshold: float = DEFAULT_ORDER_THRESHOLD,
) -> DataFrame:
    """One row per fired rule: a revenue drop (critical) or an order drop (warning).

    Per-brand thresholds come from ``overrides`` (brand, revenue_threshold,
    order_threshold), else the defaults. Comparisons are strict on unrounded
    changes, and a null change never fires.
    """
    base = wow.select("brand", "revenue_change_pct", "order_change_pct")
    if overrides is not None:
        base = base.join(overrides.select("brand", "revenue_threshold", "order_threshold"), "brand", "left")
    else:
        base = base.withColumns({"revenue_threshold": F.lit(None).cast("double"), "order_threshold": F.lit(None).cast("double")})
    rt = F.coalesce(F.col("revenue_threshold"), F.lit(revenue_threshold))
    ot = F.coalesce(F.col("order_threshold"), F.lit(order_threshold))

    def rule(name: str, severity: str, change: str, threshold: Column) -> Column:
        fired = F.struct(
            F.lit(name).alias("rule"),
            F.lit(severity).alias("severity"),
            F.col(change).alias("change_pct"),
            threshold.cast("double").alias("threshold"),
        )
        return F.when(F.col(change) < threshold, fired)

    fired = F.array_compact(
        F.array(rule("revenue_drop", "critical", "revenue_change_pct", rt), rule("order_drop", "warning", "order_change_pct", ot))
    )
    return base.select("brand", F.explode(fired).alias("a")).select("brand", "a.rule", "a.severity", "a.change_pct", "a.threshold")


def channel_performance(sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per channel (all brands pooled), yesterday against a week earlier, with a revenue rank."""
    y, c = _yesterday(as_of)
    on_y = F.col("sale_date") == F.lit(y)
    on_c = F.col("sale_date") == F.lit(c)
    spend = F.coalesce(F.col("ad_spend"), F.lit(0).cast("decimal(12,2)"))
    visitors = F.coalesce(F.col("visitors"), F.lit(0).cast("bigint"))

    def s(cond: Column, value: Column, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(dtype)

    sums = (
        sales.filter(F.col("sale_date").isin(F.lit(y), F.lit(c)))
        .groupBy("channel")
        .agg(
            s(on_y, F.col("revenue"), MONEY).alias("revenue"),
            s(on_c, F.col("revenue"), MONEY).alias("prev_revenue"),
            s(on_y, spend, SPEND).alias("spend"),
            s(on_c, spend, SPEND).alias("prev_spend"),
            s(on_y, F.col("orders"), "bigint").alias("orders"),
            s(on_c, F.col("orders"), "bigint").alias("prev_orders"),
            s(on_y, visitors, "bigint").alias("visitors"),
            s(on_c, visitors, "bigint").alias("prev_visitors"),
        )
        .filter(F.col("revenue") > 0)
    )
    out = sums.withColumns(
        {
            "roas": round_ratio_or_zero("revenue", "spend", 2, "decimal(20,2)"),
            "prev_roas": round_ratio_or_zero("prev_revenue", "prev_spend", 2, "decimal(20,2)"),
            "conversion_rate": round_ratio_or_zero(F.col("orders") * 100, "visitors", 2, "decimal(10,2)"),
            "prev_conversion_rate": round_ratio_or_zero(F.col("prev_orders") * 100, "prev_visitors", 2, "decimal(10,2)"),
            "revenue_change_pct": rounded_pct_change("revenue", "prev_revenue", 1, "decimal(10,1)"),
        }
    )
    # one row per channel: the global window sorts a handful of aggregated rows
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    out = out.withColumns(
        {
            "roas_change": (F.col("roas") - F.col("prev_roas")).cast("decimal(20,2)"),
            "conversion_change": (F.col("conversion_rate") - F.col("prev_conversion_rate")).cast("decimal(10,2)"),
            "revenue_rank": rank.cast("bigint"),
        }
    )
    return out.select(
        "channel",
        "revenue",
        "prev_revenue",
        "roas",
        "prev_roas",
        "conversion_rate",
        "prev_conversion_rate",
        "revenue_change_pct",
        "roas_change",
        "conversion_change",
        "revenue_rank",
    )


def portfolio_totals(sales: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All-brand revenue, orders and ROAS on as_of - 1 against as_of - 8 (exactly one row).

    The comparison base counts only brands present yesterday, so a brand that
    stopped reporting does not show up as a drop.
    """
    y, c = _yesterday(as_of)
    per_brand = _two_day_brand_sums(sales, y, c)
    tot = per_brand.agg(
        sum0("revenue", MONEY).alias("revenue"),
        sum0("prev_revenue", MONEY).alias("prev_revenue"),
        sum0("orders", "bigint").alias("orders"),
        sum0("prev_orders", "bigint").alias("prev_orders"),
        sum0("spend", SPEND).alias("spend"),
        F.count(F.lit(1)).cast("bigint").alias("brand_count"),
    )
    return tot.select(
        "revenue",
        "prev_revenue",
        "orders",
        "prev_orders",
        pct_change("revenue", "prev_revenue").alias("revenue_change_pct"),
        pct_change("orders", "prev_orders").alias("order_change_pct"),
        F.when(F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double")).alias("roas"),
        "brand_count",
    )


def _channel_sums(sales: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return sales.filter(_in("sale_date", lo, hi)).groupBy("brand", "channel").agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def top_channels(sales: DataFrame, start: str | dt.date = DEFAULT_DAY, end: str | dt.date = DEFAULT_DAY, k: int = 2) -> DataFrame:
    """The k leading channels of each brand by revenue in [start, end], with their share."""
    sums = _channel_sums(sales, as_date(start), as_date(end))
    by_brand = Window.partitionBy("brand")
    ordered = Window.partitionBy("brand").orderBy(F.col("revenue").desc(), F.col("channel"))
    out = sums.withColumn("brand_revenue", F.sum("revenue").over(by_brand)).filter(F.col("revenue") > 0)
    out = out.withColumn("position", F.row_number().over(ordered).cast("int")).filter(F.col("position") <= k)
    return out.select(
        "brand",
        "position",
        "channel",
        "revenue",
        round_ratio(F.col("revenue") * 100, "brand_revenue", 1, "decimal(5,1)").alias("share_pct"),
    )


def channel_share(
    sales: DataFrame,
    start: str | dt.date = "2026-01-14",
    end: str | dt.date = DEFAULT_DAY,
    min_pct: float | None = None,
) -> DataFrame:
    """Each channel's share of its brand's revenue over [start, end] (1 dp; null on a zero brand total)."""
    sums = _channel_sums(sales, as_date(start), as_date(end))
    out = sums.withColumn("brand_revenue", F.sum("revenue").over(Window.partitionBy("brand")))
    out = out.select(
        "brand",
        "channel",
        "revenue",
        round_ratio(F.col("revenue") * 100, "brand_revenue", 1, "decimal(5,1)").alias("share_pct"),
    )
    if min_pct is not None:
        out = out.filter(F.col("share_pct") > F.lit(min_pct))
    return out


def _best_worst(revenue: Column, channel: Column) -> list[Column]:
    """Aggregates picking the highest and lowest positive channel, ties to the smallest name."""
    positive = revenue > 0
    best = F.min(F.when(positive, F.struct((-revenue).alias("k"), channel.alias("channel"), revenue.alias("revenue"))))
    worst = F.min(F.when(positive, F.struct(revenue.alias("k"), channel.alias("channel"), revenue.alias("revenue"))))
    return [best.alias("_best"), worst.alias("_worst")]


def best_worst_channel(sales: DataFrame, start: str | dt.date = "2026-02-06", end: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """The highest and lowest positive-revenue channel of each brand in [start, end]; '' if none."""
    sums = _channel_sums(sales, as_date(start), as_date(end))
    out = sums.groupBy("brand").agg(*_best_worst(F.col("revenue"), F.col("channel")))
    return out.select(
        "brand",
        F.coalesce(F.col("_best.channel"), F.lit("")).alias("best_channel"),
        F.col("_best.revenue").cast(MONEY).alias("best_revenue"),
        F.coalesce(F.col("_worst.channel"), F.lit("")).alias("worst_channel"),
        F.col("_worst.revenue").cast(MONEY).alias("worst_revenue"),
    )


def period_summary(
    sales: DataFrame,
    cur: tuple[dt.date, dt.date],
    prev: tuple[dt.date, dt.date],
    with_best_worst: bool,
) -> DataFrame:
    """One brand row per brand present in ``cur``: sums, ROAS, comparison with ``prev`` and channel mix.

    One scan of both periods, grouped by (brand, channel) with conditional
    sums, then by brand. Change percentages are 0 without a positive base.
    """
    in_cur = _in("sale_date", *cur)
    in_prev = _in("sale_date", *prev)
    spend = F.coalesce(F.col("ad_spend"), F.lit(0).cast("decimal(12,2)"))
    lo, hi = min(cur[0], prev[0]), max(cur[1], prev[1])
    per_channel = (
        sales.filter(_in("sale_date", lo, hi))
        .groupBy("brand", "channel")
        .agg(
            F.max(in_cur).alias("in_cur"),
            F.sum(F.when(in_cur, F.col("revenue"))).alias("revenue"),
            F.sum(F.when(in_cur, F.col("orders"))).alias("orders"),
            F.sum(F.when(in_cur, spend)).alias("ad_spend"),
            F.sum(F.when(in_prev, F.col("revenue"))).alias("prev_revenue"),
            F.sum(F.when(in_prev, F.col("orders"))).alias("prev_orders"),
        )
    )
    item = F.struct("channel", "revenue")
    aggs = [
        F.max("in_cur").alias("in_cur"),
        sum0("revenue", MONEY).cast(MONEY).alias("revenue"),
        sum0("orders", "bigint").cast("bigint").alias("orders"),
        sum0("ad_spend", SPEND).cast(SPEND).alias("ad_spend"),
        sum0("prev_revenue", MONEY).cast(MONEY).alias("prev_revenue"),
        sum0("prev_orders", "bigint").cast("bigint").alias("prev_orders"),
        F.collect_list(F.when(F.col("revenue") > 0, item)).alias("_channels"),
    ]
    if with_best_worst:
        aggs += _best_worst(F.col("revenue"), F.col("channel"))
    out = per_channel.groupBy("brand").agg(*aggs).filter(F.col("in_cur"))
    out = out.withColumns(
        {
            "roas": round_ratio_or_zero("revenue", "ad_spend", 2, "decimal(20,2)"),
            "revenue_change_pct": rounded_pct_change("revenue", "prev_revenue", 1, "decimal(10,1)", zero_base="zero"),
            "order_change_pct": rounded_pct_change("orders", "prev_orders", 1, "decimal(10,1)", zero_base="zero"),
            "breakdown": _breakdown(F.col("_channels"), F.col("revenue"), with_orders=False),
        }
    )
    cols = [
        "brand",
        "revenue",
        "orders",
        "ad_spend",
        "roas",
        "prev_revenue",
        "prev_orders",
        "revenue_change_pct",
        "order_change_pct",
    ]
    if with_best_worst:
        out = out.withColumns(
            {
                "best_channel": F.coalesce(F.col("_best.channel"), F.lit("")),
                "worst_channel": F.coalesce(F.col("_worst.channel"), F.lit("")),
            }
        )
        cols += ["best_channel", "worst_channel"]
    return out.select(*cols, "breakdown")


def weekly_summary(sales: DataFrame, end: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Per brand, [end-6, end] against [end-13, end-7], with best and worst channel and channel mix."""
    c0, c1, p0, p1 = period_bounds(end, "week")
    return period_summary(sales, (c0, c1), (p0, p1), with_best_worst=True)


def monthly_summary(sales: DataFrame, year: int = 2026, month: int = 1) -> DataFrame:
    """Per brand, one calendar month against the whole previous month (not prorated), with channel mix."""
    c0, c1, p0, p1 = period_bounds(dt.date(year, month, 1), "month")
    return period_summary(sales, (c0, c1), (p0, p1), with_best_worst=False)


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) stating what the reports return at their defaults.
# Tables are registered as views under their own names.

_RATE = half_up("100 * SUM(orders)", "SUM(COALESCE(visitors, 0))", 2)
_ROAS = half_up(cents("SUM(revenue)"), cents("SUM(COALESCE(ad_spend, 0))"), 2)

BRAND_KPIS_SQL = f"""
WITH cur AS {CURRENT_SALES},
day AS (SELECT * FROM cur WHERE sale_date = DATE '2026-02-12'),
ch AS (SELECT brand, channel, SUM(revenue) AS revenue, SUM(orders) AS orders FROM day GROUP BY brand, channel),
tot AS (
  SELECT brand, SUM(revenue) AS total_revenue, SUM(orders)::BIGINT AS total_orders,
         SUM(quantity_sold)::BIGINT AS total_quantity, COALESCE(SUM(visitors), 0)::BIGINT AS total_visitors,
         COALESCE(SUM(ad_spend), 0) AS total_ad_spend,
         CASE WHEN COALESCE(SUM(visitors), 0) > 0 THEN {_RATE} ELSE 0 END AS avg_conversion_rate,
         CASE WHEN COALESCE(SUM(ad_spend), 0) > 0 THEN {_ROAS} ELSE 0 END AS avg_roas
  FROM day GROUP BY brand
)
SELECT t.brand, t.total_revenue, t.total_orders, t.total_quantity, t.total_visitors, t.total_ad_spend,
       t.avg_conversion_rate, t.avg_roas,
       COALESCE((SELECT list({{'channel': ch.channel, 'revenue': ch.revenue, 'orders': ch.orders::BIGINT,
                               'share_pct': {half_up(cents("100 * ch.revenue"), cents("t.total_revenue"), 1)}}}
                             ORDER BY ch.revenue DESC, ch.channel)
                 FROM ch WHERE ch.brand = t.brand AND ch.revenue > 0), []) AS channel_breakdown
FROM tot t
"""

BRAND_KPIS_WITH_TOTAL_SQL = f"""
WITH day AS (SELECT * FROM {CURRENT_SALES} c WHERE sale_date = DATE '2026-02-12')
SELECT brand, FALSE AS is_total, SUM(revenue) AS total_revenue, SUM(orders)::BIGINT AS total_orders,
       SUM(quantity_sold)::BIGINT AS total_quantity, COALESCE(SUM(visitors), 0)::BIGINT AS total_visitors,
       COALESCE(SUM(ad_spend), 0) AS total_ad_spend,
       CASE WHEN COALESCE(SUM(visitors), 0) > 0 THEN {_RATE} ELSE 0 END AS avg_conversion_rate,
       CASE WHEN COALESCE(SUM(ad_spend), 0) > 0 THEN {_ROAS} ELSE 0 END AS avg_roas
FROM day GROUP BY brand
UNION ALL
SELECT 'total', TRUE, COALESCE(SUM(revenue), 0), COALESCE(SUM(orders), 0)::BIGINT, COALESCE(SUM(quantity_sold), 0)::BIGINT,
       COALESCE(SUM(visitors), 0)::BIGINT, COALESCE(SUM(ad_spend), 0),
       CASE WHEN COALESCE(SUM(visitors), 0) > 0 THEN {_RATE} ELSE 0 END,
       CASE WHEN COALESCE(SUM(ad_spend), 0) > 0 THEN {_ROAS} ELSE 0 END
FROM day
"""

_WOW_BASE = f"""
cur AS {CURRENT_SALES},
b AS (
  SELECT brand,
         SUM(revenue) FILTER (WHERE sale_date = DATE '2026-02-12') AS revenue,
         SUM(revenue) FILTER (WHERE sale_date = DATE '2026-02-05') AS prev_revenue,
         SUM(orders) FILTER (WHERE sale_date = DATE '2026-02-12')::BIGINT AS orders,
         SUM(orders) FILTER (WHERE sale_date = DATE '2026-02-05')::BIGINT AS prev_orders,
         COALESCE(SUM(ad_spend) FILTER (WHERE sale_date = DATE '2026-02-12'), 0) AS spend,
         COALESCE(SUM(ad_spend) FILTER (WHERE sale_date = DATE '2026-02-05'), 0) AS prev_spend,
         bool_or(sale_date = DATE '2026-02-12') AS on_y
  FROM cur WHERE sale_date IN (DATE '2026-02-12', DATE '2026-02-05') GROUP BY brand
)"""

BRAND_WOW_SQL = f"""
WITH {_WOW_BASE},
w AS (
  SELECT brand, revenue, prev_revenue, orders, prev_orders,
         CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
              ELSE 100.0 * (revenue::DOUBLE - prev_revenue::DOUBLE) / prev_revenue::DOUBLE END AS revenue_change_pct,
         CASE WHEN prev_orders IS NULL OR prev_orders = 0 THEN NULL
              ELSE 100.0 * (orders - prev_orders)::DOUBLE / prev_orders END AS order_change_pct,
         CASE WHEN spend > 0 THEN {half_up(cents("revenue"), cents("spend"), 2)} ELSE 0 END::DOUBLE AS roas,
         CASE WHEN prev_spend > 0 THEN {half_up(cents("prev_revenue"), cents("prev_spend"), 2)} ELSE 0 END::DOUBLE AS prev_roas
  FROM b WHERE on_y
)
SELECT *, roas - prev_roas AS roas_diff FROM w
"""

KPI_ALERTS_SQL = f"""
WITH {_WOW_BASE},
w AS (
  SELECT b.brand,
         CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
              ELSE 100.0 * (revenue::DOUBLE - prev_revenue::DOUBLE) / prev_revenue::DOUBLE END AS rc,
         CASE WHEN prev_orders IS NULL OR prev_orders = 0 THEN NULL
              ELSE 100.0 * (orders - prev_orders)::DOUBLE / prev_orders END AS oc,
         COALESCE(o.revenue_threshold, -20.0) AS rt, COALESCE(o.order_threshold, -15.0) AS ot
  FROM b LEFT JOIN alert_overrides o ON o.brand = b.brand WHERE on_y
)
SELECT brand, 'revenue_drop' AS rule, 'critical' AS severity, rc AS change_pct, rt AS threshold FROM w WHERE rc < rt
UNION ALL
SELECT brand, 'order_drop', 'warning', oc, ot FROM w WHERE oc < ot
"""

CHANNEL_PERFORMANCE_SQL = f"""
WITH cur AS {CURRENT_SALES},
s AS (
  SELECT channel,
         COALESCE(SUM(revenue) FILTER (WHERE sale_date = DATE '2026-02-12'), 0) AS revenue,
         COALESCE(SUM(revenue) FILTER (WHERE sale_date = DATE '2026-02-05'), 0) AS prev_revenue,
         COALESCE(SUM(COALESCE(ad_spend, 0)) FILTER (WHERE sale_date = DATE '2026-02-12'), 0) AS spend,
         COALESCE(SUM(COALESCE(ad_spend, 0)) FILTER (WHERE sale_date = DATE '2026-02-05'), 0) AS prev_spend,
         COALESCE(SUM(orders) FILTER (WHERE sale_date = DATE '2026-02-12'), 0) AS orders,
         COALESCE(SUM(orders) FILTER (WHERE sale_date = DATE '2026-02-05'), 0) AS prev_orders,
         COALESCE(SUM(COALESCE(visitors, 0)) FILTER (WHERE sale_date = DATE '2026-02-12'), 0) AS visitors,
         COALESCE(SUM(COALESCE(visitors, 0)) FILTER (WHERE sale_date = DATE '2026-02-05'), 0) AS prev_visitors
  FROM cur WHERE sale_date IN (DATE '2026-02-12', DATE '2026-02-05') GROUP BY channel
),
m AS (
  SELECT channel, revenue, prev_revenue,
         CASE WHEN spend > 0 THEN {half_up(cents("revenue"), cents("spend"), 2)} ELSE 0 END AS roas,
         CASE WHEN prev_spend > 0 THEN {half_up(cents("prev_revenue"), cents("prev_spend"), 2)} ELSE 0 END AS prev_roas,
         CASE WHEN visitors > 0 THEN {half_up("100 * orders", "visitors", 2)} ELSE 0 END AS conversion_rate,
         CASE WHEN prev_visitors > 0 THEN {half_up("100 * prev_orders", "prev_visitors", 2)} ELSE 0 END AS prev_conversion_rate,
         {half_up(cents("100 * (revenue - prev_revenue)"), cents("prev_revenue"), 1)} AS revenue_change_pct
  FROM s WHERE revenue > 0
)
SELECT *, roas - prev_roas AS roas_change, conversion_rate - prev_conversion_rate AS conversion_change,
       rank() OVER (ORDER BY revenue DESC)::BIGINT AS revenue_rank
FROM m
"""

PORTFOLIO_TOTALS_SQL = f"""
WITH {_WOW_BASE},
t AS (
  SELECT COALESCE(SUM(revenue), 0) AS revenue, COALESCE(SUM(prev_revenue), 0) AS prev_revenue,
         COALESCE(SUM(orders), 0)::BIGINT AS orders, COALESCE(SUM(prev_orders), 0)::BIGINT AS prev_orders,
         COALESCE(SUM(spend), 0) AS spend, COUNT(*)::BIGINT AS brand_count
  FROM b WHERE on_y
)
SELECT revenue, prev_revenue, orders, prev_orders,
       CASE WHEN prev_revenue = 0 THEN NULL ELSE 100.0 * (revenue::DOUBLE - prev_revenue::DOUBLE) / prev_revenue::DOUBLE END AS revenue_change_pct,
       CASE WHEN prev_orders = 0 THEN NULL ELSE 100.0 * (orders - prev_orders)::DOUBLE / prev_orders END AS order_change_pct,
       CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS roas, brand_count
FROM t
"""

TOP_CHANNELS_SQL = f"""
WITH s AS (
  SELECT brand, channel, SUM(revenue) AS revenue FROM {CURRENT_SALES} c
  WHERE sale_date BETWEEN DATE '2026-02-12' AND DATE '2026-02-12' GROUP BY brand, channel
),
r AS (
  SELECT *, SUM(revenue) OVER (PARTITION BY brand) AS brand_revenue FROM s
)
SELECT brand, position, channel, revenue, share_pct FROM (
  SELECT brand, channel, revenue,
         row_number() OVER (PARTITION BY brand ORDER BY revenue DESC, channel)::INT AS position,
         {half_up(cents("100 * revenue"), cents("brand_revenue"), 1)} AS share_pct
  FROM r WHERE revenue > 0
) WHERE position <= 2
"""

CHANNEL_SHARE_SQL = f"""
WITH s AS (
  SELECT brand, channel, SUM(revenue) AS revenue FROM {CURRENT_SALES} c
  WHERE sale_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-12' GROUP BY brand, channel
)
SELECT brand, channel, revenue,
       {half_up(cents("100 * revenue"), cents("SUM(revenue) OVER (PARTITION BY brand)"), 1)} AS share_pct
FROM s
"""

BEST_WORST_CHANNEL_SQL = f"""
WITH s AS (
  SELECT brand, channel, SUM(revenue) AS revenue FROM {CURRENT_SALES} c
  WHERE sale_date BETWEEN DATE '2026-02-06' AND DATE '2026-02-12' GROUP BY brand, channel
)
SELECT brand,
       COALESCE(arg_min(channel, (-revenue, channel)) FILTER (WHERE revenue > 0), '') AS best_channel,
       max(revenue) FILTER (WHERE revenue > 0) AS best_revenue,
       COALESCE(arg_min(channel, (revenue, channel)) FILTER (WHERE revenue > 0), '') AS worst_channel,
       min(revenue) FILTER (WHERE revenue > 0) AS worst_revenue
FROM s GROUP BY brand
"""


def _summary_sql(c0: str, c1: str, p0: str, p1: str, best_worst: bool) -> str:
    bw = (
        """,
       COALESCE(arg_min(channel, (-revenue, channel)) FILTER (WHERE revenue > 0), '') AS best_channel,
       COALESCE(arg_min(channel, (revenue, channel)) FILTER (WHERE revenue > 0), '') AS worst_channel"""
        if best_worst
        else ""
    )
    return f"""
WITH cur AS {CURRENT_SALES},
ch AS (
  SELECT brand, channel, bool_or(sale_date BETWEEN DATE '{c0}' AND DATE '{c1}') AS in_cur,
         COALESCE(SUM(revenue) FILTER (WHERE sale_date BETWEEN DATE '{c0}' AND DATE '{c1}'), 0) AS revenue,
         COALESCE(SUM(orders) FILTER (WHERE sale_date BETWEEN DATE '{c0}' AND DATE '{c1}'), 0) AS orders,
         COALESCE(SUM(COALESCE(ad_spend, 0)) FILTER (WHERE sale_date BETWEEN DATE '{c0}' AND DATE '{c1}'), 0) AS ad_spend,
         COALESCE(SUM(revenue) FILTER (WHERE sale_date BETWEEN DATE '{p0}' AND DATE '{p1}'), 0) AS prev_revenue,
         COALESCE(SUM(orders) FILTER (WHERE sale_date BETWEEN DATE '{p0}' AND DATE '{p1}'), 0) AS prev_orders
  FROM cur WHERE sale_date BETWEEN DATE '{p0}' AND DATE '{c1}' GROUP BY brand, channel
),
b AS (
  SELECT brand, SUM(revenue) AS revenue, SUM(orders)::BIGINT AS orders, SUM(ad_spend) AS ad_spend,
         SUM(prev_revenue) AS prev_revenue, SUM(prev_orders)::BIGINT AS prev_orders{bw}
  FROM ch GROUP BY brand HAVING bool_or(in_cur)
)
SELECT b.*,
       CASE WHEN ad_spend > 0 THEN {half_up(cents("revenue"), cents("ad_spend"), 2)} ELSE 0 END AS roas,
       CASE WHEN prev_revenue > 0 THEN {half_up(cents("100 * (revenue - prev_revenue)"), cents("prev_revenue"), 1)} ELSE 0 END AS revenue_change_pct,
       CASE WHEN prev_orders > 0 THEN {half_up("100 * (orders - prev_orders)", "prev_orders", 1)} ELSE 0 END AS order_change_pct,
       COALESCE((SELECT list({{'channel': ch.channel, 'revenue': ch.revenue,
                               'share_pct': {half_up(cents("100 * ch.revenue"), cents("b.revenue"), 1)}}}
                             ORDER BY ch.revenue DESC, ch.channel)
                 FROM ch WHERE ch.brand = b.brand AND ch.revenue > 0), []) AS breakdown
FROM b
"""


WEEKLY_SUMMARY_SQL = _summary_sql("2026-02-06", "2026-02-12", "2026-01-30", "2026-02-05", True)
MONTHLY_SUMMARY_SQL = _summary_sql("2026-01-01", "2026-01-31", "2025-12-01", "2025-12-31", False)
