"""Advertising efficiency, budget reallocation and growth opportunities.

A *unit* is one (brand, channel) pair. Unit metrics come from one grouped
aggregate over the period's current sales rows; portfolio-wide figures
(totals and means over units) are scalar subqueries, evaluated once and
broadcast as values, instead of a window over all units in one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date
from salescope.functions.sqltext import CURRENT_SALES

DEFAULT_START = "2026-01-14"
DEFAULT_END = "2026-02-12"
UNIT = ["brand", "channel"]


def _div0(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def grade(roas: Column) -> Column:
    """S at ROAS >= 7, A at >= 5.5, B at >= 4, else C."""
    return F.when(roas >= 7, "S").when(roas >= 5.5, "A").when(roas >= 4, "B").otherwise("C")


def ad_efficiency(sales: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> DataFrame:
    """Per unit: mean daily revenue, spend, visitors and orders, total spend, ROAS, CPC, ROI and grade."""
    lo, hi = as_date(start), as_date(end)
    rows = sales.filter(F.col("sale_date").between(F.lit(lo), F.lit(hi)))
    spend = F.coalesce(F.col("ad_spend"), F.lit(0).cast("decimal(12,2)"))
    visitors = F.coalesce(F.col("visitors"), F.lit(0).cast("bigint"))
    sums = rows.groupBy(*UNIT).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("revenue").alias("_revenue"),
        F.sum(spend).cast("decimal(22,2)").alias("total_ad_spend"),
        F.sum(visitors).alias("_visitors"),
        F.sum("orders").alias("_orders"),
    )
    # Ratios come from the exact sums: means of decimals are rounded, and a ratio of 7 could miss its grade.
    revenue, spent, visited = (F.col(c).cast("double") for c in ("_revenue", "total_ad_spend", "_visitors"))
    roas = _div0(revenue, spent)
    return sums.select(
        *UNIT,
        "days",
        (revenue / F.col("days")).alias("avg_revenue"),
        (spent / F.col("days")).alias("avg_ad_spend"),
        (visited / F.col("days")).alias("avg_visitors"),
        (F.col("_orders").cast("double") / F.col("days")).alias("avg_orders"),
        "total_ad_spend",
        roas.alias("roas"),
        _div0(spent, visited).alias("cpc"),
        _div0(F.lit(100.0) * (F.col("_revenue") - F.col("total_ad_spend")).cast("double"), spent).alias("roi"),
        grade(roas).alias("grade"),
    )


def budget_reallocation(eff: DataFrame, floor: float = 0.10) -> DataFrame:
    """ROAS-weighted shares of the total budget, floored at ``floor`` before renormalising.

    w = max(roas, 0.1) / Σ max(roas, 0.1); s = max(w, floor); share = s / Σ s.
    The floor is applied before renormalising, so a final share can end below
    it; units without spend still receive budget.
    """
    total = eff.agg(F.sum(F.col("total_ad_spend").cast("double"))).scalar()
    weight_sum = eff.agg(F.sum(F.greatest(F.col("roas"), F.lit(0.1)))).scalar()
    w = F.greatest(F.col("roas"), F.lit(0.1)) / weight_sum
    floored = eff.withColumn("_s", F.greatest(w, F.lit(floor)))
    floored_sum = floored.agg(F.sum("_s")).scalar()
    t = F.coalesce(total, F.lit(0.0))
    out = floored.withColumns(
        {
            "current_share": F.when(t == 0, F.lit(0.0)).otherwise(F.col("total_ad_spend").cast("double") / t),
            "share": F.col("_s") / floored_sum,
        }
    )
    out = out.withColumns({"budget": t * F.col("share")}).withColumns(
        {"expected_revenue": F.col("budget") * F.col("roas"), "change_share": F.col("share") - F.col("current_share")}
    )
    return out.select(*UNIT, "roas", "current_share", "share", "budget", "expected_revenue", "change_share")


def budget_impact(eff: DataFrame, allocation: DataFrame) -> DataFrame:
    """Total budget, current revenue of spending units, expected revenue and change % (one row)."""
    cur = eff.agg(
        F.coalesce(F.sum(F.col("total_ad_spend").cast("double")), F.lit(0.0)).alias("total_budget"),
        F.coalesce(
            F.sum(
                F.when(
                    F.col("avg_ad_spend") > 0,
                    F.col("avg_revenue") * F.col("total_ad_spend").cast("double") / F.col("avg_ad_spend"),
                )
            ),
            F.lit(0.0),
        ).alias("current_revenue"),
    )
    expected = allocation.agg(F.coalesce(F.sum(F.col("budget") * F.col("roas")), F.lit(0.0))).scalar()
    out = cur.withColumn("expected_revenue", expected)
    change = F.when(F.col("current_revenue") > 0, F.lit(100.0) * (F.col("expected_revenue") / F.col("current_revenue") - 1)).otherwise(
        F.lit(0.0)
    )
    return out.select("total_budget", "current_revenue", "expected_revenue", change.alias("change_pct"))


def _conversion(eff: DataFrame) -> Column:
    return F.when(F.col("avg_visitors") > 0, F.lit(100.0) * F.col("avg_orders") / F.col("avg_visitors")).otherwise(F.lit(0.0))


def growth_opportunities(eff: DataFrame) -> DataFrame:
    """Label each unit scale_up, improve, reduce or maintain (first match), with conversion upside for improve."""
    spend = F.col("total_ad_spend").cast("double")
    mean_spend = eff.agg(F.avg(F.col("total_ad_spend").cast("double"))).scalar()
    total_spend = eff.agg(F.sum(F.col("total_ad_spend").cast("double"))).scalar()
    units = eff.withColumn("conversion_rate", _conversion(eff))
    mean_conv = units.agg(F.avg("conversion_rate")).scalar()
    roas = F.col("roas")
    label = (
        F.when((roas >= 7) & (spend < mean_spend), "scale_up")
        .when((roas < 4) & (spend > mean_spend), "improve")
        .when(roas < 4, "reduce")
        .otherwise("maintain")
    )
    units = units.withColumn("label", label)
    extra = F.when(
        F.col("label") == "improve",
        F.col("avg_visitors") * F.greatest(F.lit(0.0), mean_conv - F.col("conversion_rate")) / 100.0,
    ).otherwise(F.lit(0.0))
    share = F.when(F.coalesce(total_spend, F.lit(0.0)) > 0, F.lit(100.0) * spend / total_spend).otherwise(F.lit(0.0))
    return units.select(*UNIT, "label", "roas", share.alias("spend_share"), "conversion_rate", extra.alias("extra_orders"))


def opportunity_quadrants(eff: DataFrame) -> DataFrame:
    """Quadrants at mean ROAS and mean total spend; a value equal to a mean counts as high."""
    spend = F.col("total_ad_spend").cast("double")
    mean_roas = eff.agg(F.avg("roas")).scalar()
    mean_spend = eff.agg(F.avg(F.col("total_ad_spend").cast("double"))).scalar()
    high_roas = F.col("roas") >= mean_roas
    high_spend = spend >= mean_spend
    quadrant = (
        F.when(high_roas & ~high_spend, "scale_up")
        .when(high_roas & high_spend, "maintain")
        .when(~high_roas & high_spend, "improve")
        .otherwise("reduce")
    )
    return eff.select(*UNIT, "roas", "total_ad_spend", quadrant.alias("quadrant"))


def ad_signals(eff: DataFrame) -> DataFrame:
    """The highest-ROAS scale-up unit and improve unit, judged on mean daily spend against its mean."""
    mean_avg_spend = eff.agg(F.avg("avg_ad_spend")).scalar()
    roas, spend = F.col("roas"), F.col("avg_ad_spend")
    signal = F.when((roas >= 7) & (spend < mean_avg_spend), "scale_up").when((roas < 4) & (spend > mean_avg_spend), "improve")
    labelled = eff.withColumn("signal", signal).filter(F.col("signal").isNotNull())
    best = labelled.groupBy("signal").agg(F.min(F.struct((-F.col("roas")).alias("k"), "brand", "channel", "roas")).alias("b"))
    return best.select("signal", "b.brand", "b.channel", "b.roas")


def top_roas_units(eff: DataFrame, k: int = 10) -> DataFrame:
    """The k units with the highest ROAS, ties by (brand, channel); a distributed top-k, then positions."""
    head = eff.orderBy(F.col("roas").desc(), "brand", "channel").limit(k)
    order = Window.orderBy(F.col("roas").desc(), "brand", "channel")
    return head.select(F.row_number().over(order).cast("int").alias("position"), *UNIT, "roas", "grade")


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) at the default parameters.

_EFF = f"""
e0 AS (
  SELECT brand, channel, count(*)::BIGINT AS days, avg(revenue::DOUBLE) AS avg_revenue,
         avg(COALESCE(ad_spend, 0)::DOUBLE) AS avg_ad_spend, avg(COALESCE(visitors, 0)::DOUBLE) AS avg_visitors,
         avg(orders::DOUBLE) AS avg_orders, SUM(COALESCE(ad_spend, 0)) AS total_ad_spend
  FROM {CURRENT_SALES} c WHERE sale_date BETWEEN DATE '2026-01-14' AND DATE '2026-02-12' GROUP BY brand, channel
),
e1 AS (
  SELECT *, CASE WHEN avg_ad_spend = 0 THEN 0 ELSE avg_revenue / avg_ad_spend END AS roas,
         CASE WHEN avg_visitors = 0 THEN 0 ELSE avg_ad_spend / avg_visitors END AS cpc,
         CASE WHEN avg_ad_spend = 0 THEN 0 ELSE 100.0 * (avg_revenue - avg_ad_spend) / avg_ad_spend END AS roi
  FROM e0
),
eff AS (
  SELECT *, CASE WHEN roas >= 7 THEN 'S' WHEN roas >= 5.5 THEN 'A' WHEN roas >= 4 THEN 'B' ELSE 'C' END AS grade FROM e1
)"""

AD_EFFICIENCY_SQL = f"WITH {_EFF} SELECT * FROM eff"

_ALLOC = f"""{_EFF},
w AS (SELECT *, greatest(roas, 0.1) / SUM(greatest(roas, 0.1)) OVER () AS w FROM eff),
s AS (SELECT *, greatest(w, 0.10) AS s, SUM(total_ad_spend::DOUBLE) OVER () AS t FROM w),
alloc AS (
  SELECT brand, channel, roas, CASE WHEN t = 0 THEN 0 ELSE total_ad_spend::DOUBLE / t END AS current_share,
         s / SUM(s) OVER () AS share, t
  FROM s
)"""

BUDGET_REALLOCATION_SQL = f"""
WITH {_ALLOC}
SELECT brand, channel, roas, current_share, share, t * share AS budget, t * share * roas AS expected_revenue,
       share - current_share AS change_share
FROM alloc
"""

BUDGET_IMPACT_SQL = f"""
WITH {_ALLOC},
x AS (
  SELECT (SELECT COALESCE(SUM(total_ad_spend::DOUBLE), 0) FROM eff) AS total_budget,
         (SELECT COALESCE(SUM(avg_revenue * total_ad_spend::DOUBLE / avg_ad_spend) FILTER (WHERE avg_ad_spend > 0), 0) FROM eff) AS current_revenue,
         (SELECT COALESCE(SUM(t * share * roas), 0) FROM alloc) AS expected_revenue
)
SELECT *, CASE WHEN current_revenue > 0 THEN 100.0 * (expected_revenue / current_revenue - 1) ELSE 0 END AS change_pct FROM x
"""

GROWTH_OPPORTUNITIES_SQL = f"""
WITH {_EFF},
c AS (SELECT *, CASE WHEN avg_visitors > 0 THEN 100.0 * avg_orders / avg_visitors ELSE 0 END AS conversion_rate FROM eff),
m AS (SELECT *, avg(total_ad_spend::DOUBLE) OVER () AS ms, avg(conversion_rate) OVER () AS mc,
             SUM(total_ad_spend::DOUBLE) OVER () AS ts FROM c),
l AS (
  SELECT *, CASE WHEN roas >= 7 AND total_ad_spend::DOUBLE < ms THEN 'scale_up'
                 WHEN roas < 4 AND total_ad_spend::DOUBLE > ms THEN 'improve'
                 WHEN roas < 4 THEN 'reduce' ELSE 'maintain' END AS label
  FROM m
)
SELECT brand, channel, label, roas, CASE WHEN ts > 0 THEN 100.0 * total_ad_spend::DOUBLE / ts ELSE 0 END AS spend_share,
       conversion_rate, CASE WHEN label = 'improve' THEN avg_visitors * greatest(0, mc - conversion_rate) / 100.0 ELSE 0 END AS extra_orders
FROM l
"""

OPPORTUNITY_QUADRANTS_SQL = f"""
WITH {_EFF},
m AS (SELECT *, avg(roas) OVER () AS mr, avg(total_ad_spend::DOUBLE) OVER () AS ms FROM eff)
SELECT brand, channel, roas, total_ad_spend,
       CASE WHEN roas >= mr AND total_ad_spend::DOUBLE < ms THEN 'scale_up'
            WHEN roas >= mr THEN 'maintain'
            WHEN total_ad_spend::DOUBLE >= ms THEN 'improve' ELSE 'reduce' END AS quadrant
FROM m
"""

AD_SIGNALS_SQL = f"""
WITH {_EFF},
m AS (SELECT *, avg(avg_ad_spend) OVER () AS ma FROM eff),
s AS (
  SELECT *, CASE WHEN roas >= 7 AND avg_ad_spend < ma THEN 'scale_up' WHEN roas < 4 AND avg_ad_spend > ma THEN 'improve' END AS signal
  FROM m
)
SELECT signal, arg_min(brand, (-roas, brand, channel)) AS brand, arg_min(channel, (-roas, brand, channel)) AS channel, max(roas) AS roas
FROM s WHERE signal IS NOT NULL GROUP BY signal
"""

TOP_ROAS_UNITS_SQL = f"""
WITH {_EFF}
SELECT row_number() OVER (ORDER BY roas DESC, brand, channel)::INT AS position, brand, channel, roas, grade
FROM eff ORDER BY roas DESC, brand, channel LIMIT 10
"""
