"""Rule-based actions from channel mix, weekday pattern, channel ROAS and search trends.

Each rule is evaluated for every brand from one per-brand evidence row, and
fired rules are exploded into typed rows (brand, rule, value). Wording is left
to the report layer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.expressions import as_date
from salescope.functions.sqltext import CURRENT_SALES
from salescope.operators.patterns import weekday_pattern
from salescope.operators.ranking import rank_desc


@dataclass(frozen=True)
class ChannelRoles:
    """Which channel codes play the own-store, marketplace and TV-shopping roles."""

    own_store: str = "own_mall"
    marketplace: str = "open_market"
    tv: str = "tv_home"


DEFAULT_END = "2026-02-12"
DEFAULT_START = "2026-01-14"


def brand_channel_evidence(sales: DataFrame, start: str | dt.date, end: str | dt.date, roles: ChannelRoles) -> DataFrame:
    """Per brand: total revenue, top channel, and revenue and ROAS of the role channels.

    ROAS here uses only rows with spend > 0.
    """
    lo, hi = as_date(start), as_date(end)
    rows = sales.filter(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
    spent = F.col("ad_spend") > 0
    per_channel = rows.groupBy("brand", "channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(spent, F.col("revenue"))).alias("spent_revenue"),
        F.sum(F.when(spent, F.col("ad_spend"))).alias("spend"),
    )
    roas = F.when(F.col("spend") > 0, F.col("spent_revenue").cast("double") / F.col("spend").cast("double"))
    per_channel = per_channel.withColumn("roas", roas)

    def role(name: str, value: str) -> Column:
        return F.max(F.when(F.col("channel") == F.lit(name), F.col(value)))

    return per_channel.groupBy("brand").agg(
        F.sum("revenue").alias("brand_revenue"),
        F.min(F.struct((-F.col("revenue")).alias("k"), F.col("channel").alias("channel"))).alias("_top"),
        role(roles.marketplace, "revenue").alias("market_revenue"),
        role(roles.marketplace, "roas").alias("market_roas"),
        role(roles.tv, "revenue").alias("tv_revenue"),
        role(roles.own_store, "revenue").alias("own_revenue"),
        role(roles.own_store, "roas").alias("own_roas"),
    )


def sales_recommendations(
    sales: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    roles: ChannelRoles = ChannelRoles(),
    limit: int | None = 5,
) -> DataFrame:
    """Four sales rules per brand with non-zero revenue; the first ``limit`` rows by (brand, rule), or all without one."""
    ev = brand_channel_evidence(sales, start, end, roles).filter(F.col("brand_revenue") != 0)
    days = weekday_pattern(sales, start, end).select("brand", "best_order_day")
    ev = ev.join(days, "brand", "left")
    share = F.lit(100.0) * F.col("market_revenue").cast("double") / F.col("brand_revenue").cast("double")

    def rule(name: str, fired: Column, value: Column) -> Column:
        return F.when(fired, F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value")))

    rules = F.array_compact(
        F.array(
            rule(
                "marketplace_push",
                (F.col("_top.channel") == F.lit(roles.marketplace)) & (share > 35) & (F.col("market_roas") > 5),
                share,
            ),
            rule("weekday_promo", F.col("best_order_day").between(0, 4), F.greatest(F.lit(0), F.col("best_order_day") - 1)),
            rule("tv_retarget", (F.col("tv_revenue") > 0) & (F.col("own_revenue") > 0), F.col("tv_revenue")),
            rule("own_store_grow", F.col("own_roas") > 7, F.col("own_roas")),
        )
    )
    out = ev.select("brand", F.explode(rules).alias("r")).select("brand", "r.rule", "r.value")
    return out if limit is None else out.orderBy("brand", "rule").limit(limit)


def action_evidence(
    sales: DataFrame,
    trend_corr: DataFrame,
    momentum: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    roles: ChannelRoles = ChannelRoles(),
) -> DataFrame:
    """Dashboard action cards with their supporting figures.

    Rows are (brand, action, target, metric, value): the marketplace push,
    where it is the brand's top channel with over 35% of its revenue,
    with its ROAS rank among all units, mean stored conversion rate, CPC and
    expected monthly gain; the best order weekday with its order share and
    weekly revenue run rate; own-store growth with its revenue share and
    mean orders; and a trend action where search and revenue correlate
    (r > 0.5, p < 0.05, sources pooled) with the brand's momentum. ROAS here
    is over all rows. Run rates are per week over all of the brand's days.
    """
    lo, hi = as_date(start), as_date(end)
    rows = sales.filter(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
    spend = F.coalesce(F.col("ad_spend"), F.lit(0))
    units = rows.groupBy("brand", "channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(spend).alias("spend"),
        F.sum(F.coalesce(F.col("visitors"), F.lit(0))).alias("visitors"),
        F.avg(F.col("conversion_rate").cast("double")).alias("mean_conversion"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("orders").cast("double")).alias("mean_orders"),
    )
    units = units.withColumn("roas", F.when(F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double")))
    units = units.withColumn("cpc", F.when(F.col("visitors") > 0, F.col("spend").cast("double") / F.col("visitors")))
    units = rank_desc(units, "roas", out="roas_position")
    brand_rev = units.groupBy("brand").agg(
        F.sum("revenue").alias("brand_revenue"), F.min(F.struct((-F.col("revenue")).alias("k"), "channel")).alias("top")
    )
    units = units.join(brand_rev, "brand")
    market = units.filter((F.col("channel") == roles.marketplace) & (F.col("roas") > 5) & (F.col("top.channel") == roles.marketplace))
    market = market.filter((F.col("brand_revenue") > 0) & (F.col("revenue") * 100 > F.col("brand_revenue") * 35))
    market_cards = market.select(
        "brand",
        F.lit("marketplace_push").alias("action"),
        F.col("channel").alias("target"),
        F.explode(
            F.map_from_arrays(
                F.array(F.lit("roas"), F.lit("roas_position"), F.lit("mean_conversion"), F.lit("cpc"), F.lit("monthly_gain")),
                F.array(
                    F.col("roas"),
                    F.col("roas_position").cast("double"),
                    F.col("mean_conversion"),
                    F.col("cpc"),
                    F.lit(0.12) * F.col("mean_revenue") * 30,
                ),
            )
        ).alias("metric", "value"),
    )
    own = units.filter((F.col("channel") == roles.own_store) & (F.col("roas") > 7))
    own_cards = own.select(
        "brand",
        F.lit("own_store_grow").alias("action"),
        F.col("channel").alias("target"),
        F.explode(
            F.map_from_arrays(
                F.array(F.lit("roas"), F.lit("revenue_share"), F.lit("mean_orders")),
                F.array(
                    F.col("roas"),
                    F.lit(100.0) * F.col("revenue").cast("double") / F.col("brand_revenue").cast("double"),
                    F.col("mean_orders"),
                ),
            )
        ).alias("metric", "value"),
    )
    wd = rows.groupBy("brand", F.weekday("sale_date").alias("weekday")).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.count_distinct("sale_date").alias("days")
    )
    best = wd.groupBy("brand").agg(
        F.min(F.struct((-F.col("orders")).alias("k"), "weekday", "orders", "revenue")).alias("b"),
        F.sum("days").alias("all_days"),
        F.sum("orders").alias("all_orders"),
    )
    best = best.filter(F.col("b.weekday") <= 4)
    weekday_cards = best.select(
        "brand",
        F.lit("weekday_promo").alias("action"),
        F.col("b.weekday").cast("string").alias("target"),
        F.explode(
            F.map_from_arrays(
                F.array(F.lit("order_share"), F.lit("weekly_revenue"), F.lit("weekly_orders")),
                F.array(
                    F.when(F.col("all_orders") > 0, F.lit(100.0) * F.col("b.orders") / F.col("all_orders")),
                    F.col("b.revenue").cast("double") / F.col("all_days") * 7,
                    F.col("b.orders").cast("double") / F.col("all_days") * 7,
                ),
            )
        ).alias("metric", "value"),
    )
    trend = trend_corr.filter((F.col("r") > 0.5) & (F.col("p") < 0.05)).join(momentum, "brand", "left")
    trend_cards = trend.select(
        "brand",
        F.lit("trend_advertise").alias("action"),
        F.coalesce(F.col("momentum"), F.lit("unknown")).alias("target"),
        F.explode(F.map_from_arrays(F.array(F.lit("r"), F.lit("p")), F.array(F.col("r"), F.col("p")))).alias("metric", "value"),
    )
    return market_cards.unionByName(own_cards).unionByName(weekday_cards).unionByName(trend_cards)


def trend_pooled_correlation(pairs: DataFrame) -> DataFrame:
    """Per brand correlation of the pooled daily index with revenue (helper for the trend card)."""
    from salescope.operators.trends import pearson_by_group

    return pearson_by_group(pairs, ["brand"])


# ---------------------------------------------------------------------------
# Reference query (DuckDB) at the default parameters.

SALES_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT * FROM {CURRENT_SALES} x WHERE sale_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-12'),
ch AS (
  SELECT brand, channel, SUM(revenue) AS revenue,
         CASE WHEN SUM(ad_spend) FILTER (WHERE ad_spend > 0) > 0
              THEN SUM(revenue) FILTER (WHERE ad_spend > 0)::DOUBLE / SUM(ad_spend) FILTER (WHERE ad_spend > 0)::DOUBLE END AS roas
  FROM c GROUP BY brand, channel
),
b AS (
  SELECT brand, SUM(revenue) AS total, arg_min(channel, (-revenue, channel)) AS top,
         max(revenue) FILTER (WHERE channel = 'open_market') AS mk, max(roas) FILTER (WHERE channel = 'open_market') AS mk_roas,
         max(revenue) FILTER (WHERE channel = 'tv_home') AS tv, max(revenue) FILTER (WHERE channel = 'own_mall') AS own,
         max(roas) FILTER (WHERE channel = 'own_mall') AS own_roas
  FROM ch GROUP BY brand HAVING SUM(revenue) <> 0
),
wd AS (
  SELECT brand, arg_min(wd, (-orders, wd)) AS best FROM (
    SELECT brand, isodow(sale_date) - 1 AS wd, SUM(orders) AS orders FROM c GROUP BY ALL
  ) GROUP BY brand
),
r AS (
  SELECT brand, 'marketplace_push' AS rule, 100.0 * mk::DOUBLE / total::DOUBLE AS value FROM b
  WHERE top = 'open_market' AND 100.0 * mk::DOUBLE / total::DOUBLE > 35 AND mk_roas > 5
  UNION ALL SELECT b.brand, 'weekday_promo', greatest(0, best - 1)::DOUBLE FROM b JOIN wd USING (brand) WHERE best BETWEEN 0 AND 4
  UNION ALL SELECT brand, 'tv_retarget', tv::DOUBLE FROM b WHERE tv > 0 AND own > 0
  UNION ALL SELECT brand, 'own_store_grow', own_roas FROM b WHERE own_roas > 7
)
SELECT * FROM r ORDER BY brand, rule LIMIT 5
"""
