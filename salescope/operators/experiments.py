"""A/B test statistics over daily per-arm totals.

Observations are days, not visitors. ``control`` is arm A and ``treatment``
arm B; variances are sample variances. Every statistic is computed for every
``test_id`` at once: per-arm moments are conditional aggregates grouped by
test, so a test is one group however many days it ran, and the p-values are
evaluated on the aggregated rows only.

Inputs are distinct rows of the results table (exact repeats count once).
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import round_ratio
from salescope.functions.stats import chi2_1df_upper_tail, normal_upper_tail, t_two_sided
from salescope.functions.sqltext import half_up

CONTROL = "control"
TREATMENT = "treatment"
Z95 = 1.96
Z_POWER = 0.842


def _is_a() -> Column:
    return F.col("variant") == F.lit(CONTROL)


def _is_b() -> Column:
    return F.col("variant") == F.lit(TREATMENT)


def daily_conversion(ab: DataFrame) -> Column:
    return F.when(F.col("visitors") != 0, F.lit(100.0) * F.col("conversions") / F.col("visitors"))


def ab_summary(ab: DataFrame) -> DataFrame:
    """Per (test_id, variant): days, visitors, conversions, rate, revenue, mean order value and bounce."""
    agg = ab.groupBy("test_id", "variant").agg(
        F.count_distinct("test_date").cast("bigint").alias("days"),
        F.sum("visitors").cast("bigint").alias("visitors"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("avg_order_value").alias("_aov_sum"),
        F.count("avg_order_value").alias("_aov_n"),
        F.sum("bounce_rate").alias("_br_sum"),
        F.count("bounce_rate").alias("_br_n"),
    )
    return agg.select(
        "test_id",
        "variant",
        "days",
        "visitors",
        "conversions",
        round_ratio(F.col("conversions") * 100, "visitors", 2, "decimal(10,2)").alias("conversion_rate"),
        "revenue",
        round_ratio("_aov_sum", "_aov_n", 0, "decimal(14,0)").alias("avg_order_value"),
        round_ratio("_br_sum", "_br_n", 1, "decimal(9,1)").alias("avg_bounce_rate"),
    )


def ab_daily_rates(ab: DataFrame) -> DataFrame:
    """Daily conversion % per arm, the arm's unweighted mean of daily rates, and a weekend flag."""
    arm = Window.partitionBy("test_id", "variant")
    rows = ab.withColumn("rate", daily_conversion(ab))
    return rows.select(
        "test_id",
        "variant",
        "test_date",
        "rate",
        F.avg("rate").over(arm).alias("arm_mean"),
        (F.weekday("test_date") >= 5).alias("is_weekend"),
    )


def _pooled(ab: DataFrame) -> DataFrame:
    return ab.groupBy("test_id").agg(
        F.sum(F.when(_is_a(), F.col("visitors"))).alias("visitors_a"),
        F.sum(F.when(_is_b(), F.col("visitors"))).alias("visitors_b"),
        F.sum(F.when(_is_a(), F.col("conversions"))).alias("conv_a"),
        F.sum(F.when(_is_b(), F.col("conversions"))).alias("conv_b"),
        F.count_distinct(F.when(_is_a(), F.col("test_date"))).alias("control_days"),
    )


def ab_lift(ab: DataFrame) -> DataFrame:
    """Pooled rates per arm, relative lift of B over A, and each arm's normal 95% interval."""
    p = _pooled(ab).filter((F.col("visitors_a") > 0) & (F.col("visitors_b") > 0))
    pa = F.col("conv_a") / F.col("visitors_a")
    pb = F.col("conv_b") / F.col("visitors_b")
    p = p.withColumns({"p_a": pa.cast("double"), "p_b": pb.cast("double")})

    def half(pc: str, vc: str) -> Column:
        return F.lit(Z95) * F.sqrt(F.col(pc) * (1 - F.col(pc)) / F.col(vc))

    return p.select(
        "test_id",
        "p_a",
        "p_b",
        F.when(F.col("p_a") == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * (F.col("p_b") / F.col("p_a") - 1)).alias("lift_pct"),
        (F.col("p_a") - half("p_a", "visitors_a")).alias("ci_low_a"),
        (F.col("p_a") + half("p_a", "visitors_a")).alias("ci_high_a"),
        (F.col("p_b") - half("p_b", "visitors_b")).alias("ci_low_b"),
        (F.col("p_b") + half("p_b", "visitors_b")).alias("ci_high_b"),
    )


def ab_sample_size(ab: DataFrame, mde: float = 0.15, min_days: int = 14) -> DataFrame:
    """Visitors per arm needed to detect a relative lift of ``mde`` (two-sided 5%, 80% power)."""
    agg = _pooled(ab)
    p = F.try_divide(F.col("conv_a"), F.col("visitors_a"))
    q = p * (1 + mde)
    m = (p + q) / 2
    n = F.pow(F.lit(Z95) * F.sqrt(2 * m * (1 - m)) + F.lit(Z_POWER) * F.sqrt(p * (1 - p) + q * (1 - q)), 2) / F.pow(q - p, 2)
    required = F.when(p.isNull() | (p == 0), F.lit(None)).otherwise(F.ceil(n)).cast("bigint")
    out = agg.withColumn("required", required)
    return out.select(
        "test_id",
        "required",
        F.col("visitors_a").cast("bigint").alias("visitors_a"),
        F.col("visitors_b").cast("bigint").alias("visitors_b"),
        ((F.col("visitors_a") >= F.col("required")) & (F.col("visitors_b") >= F.col("required"))).alias("sufficient"),
        F.col("control_days").cast("bigint").alias("control_days"),
        (F.col("control_days") >= min_days).alias("duration_ok"),
    )


def ab_sample_ratio(ab: DataFrame, expected: float = 0.5, alpha: float = 0.05) -> DataFrame:
    """Chi-squared test (1 df, no continuity correction) that visitors split as ``expected``: control."""
    agg = _pooled(ab).select(
        "test_id",
        F.coalesce(F.col("visitors_a"), F.lit(0)).cast("bigint").alias("visitors_a"),
        F.coalesce(F.col("visitors_b"), F.lit(0)).cast("bigint").alias("visitors_b"),
    )
    total = (F.col("visitors_a") + F.col("visitors_b")).cast("double")
    ea, eb = F.lit(expected) * total, F.lit(1 - expected) * total
    chi2 = F.pow(F.col("visitors_a") - ea, 2) / ea + F.pow(F.col("visitors_b") - eb, 2) / eb
    out = agg.filter(total > 0).withColumn("chi2", chi2).withColumn("p", chi2_1df_upper_tail("chi2"))
    return out.select("test_id", "visitors_a", "visitors_b", "chi2", "p", (F.col("p") > alpha).alias("passes"))


def _moments(obs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: count, mean and sample variance of ``value`` in each arm."""
    v = F.col(value)
    return obs.groupBy(*keys).agg(
        F.count(F.when(_is_a(), v)).alias("n_a"),
        F.count(F.when(_is_b(), v)).alias("n_b"),
        F.avg(F.when(_is_a(), v)).alias("mean_a"),
        F.avg(F.when(_is_b(), v)).alias("mean_b"),
        F.var_samp(F.when(_is_a(), v)).alias("v_a"),
        F.var_samp(F.when(_is_b(), v)).alias("v_b"),
    )


def _conversion_moments(ab: DataFrame) -> DataFrame:
    obs = ab.withColumn("x", daily_conversion(ab)).filter(F.col("x").isNotNull())
    return _moments(obs, ["test_id"], "x").filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2))


def ab_welch(ab: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of B - A on daily conversion % and on daily bounce rate (nulls dropped)."""
    conv = ab.select("test_id", "variant", F.lit("conversion").alias("metric"), daily_conversion(ab).alias("x"))
    bounce = ab.select("test_id", "variant", F.lit("bounce").alias("metric"), F.col("bounce_rate").cast("double").alias("x"))
    obs = conv.unionByName(bounce).filter(F.col("x").isNotNull())
    m = _moments(obs, ["test_id", "metric"], "x").filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    sa, sb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    se2 = sa + sb
    both_zero = (F.col("v_a") == 0) & (F.col("v_b") == 0)
    diff = F.col("mean_b") - F.col("mean_a")
    t = F.when(both_zero, F.lit(None).cast("double")).otherwise(diff / F.sqrt(se2))
    df = F.when(both_zero, F.lit(None).cast("double")).otherwise(
        F.pow(se2, 2) / (F.pow(sa, 2) / (F.col("n_a") - 1) + F.pow(sb, 2) / (F.col("n_b") - 1))
    )
    out = m.withColumns({"diff": diff, "t": t, "df": df})
    out = out.withColumn("p", t_two_sided("t", "df"))
    significant = F.coalesce(F.col("p") < alpha, F.lit(False))
    better = F.when(F.col("metric") == "bounce", F.col("diff") < 0).otherwise(F.col("diff") > 0)
    return out.select(
        "test_id",
        "metric",
        "mean_a",
        "mean_b",
        "diff",
        "t",
        "df",
        "p",
        significant.alias("significant"),
        (significant & better).alias("improved"),
    )


def ab_diff_interval(ab: DataFrame) -> DataFrame:
    """Normal 95% interval of the difference of mean daily conversion rates (percentage points)."""
    m = _conversion_moments(ab)
    diff = F.col("mean_b") - F.col("mean_a")
    half = F.lit(Z95) * F.sqrt(F.col("v_a") / F.col("n_a") + F.col("v_b") / F.col("n_b"))
    return m.select("test_id", diff.alias("diff"), (diff - half).alias("low"), (diff + half).alias("high"))


def ab_effect_size(ab: DataFrame) -> DataFrame:
    """Cohen's d of the daily conversion-rate difference, labelled small, medium or large."""
    m = _conversion_moments(ab)
    pooled = F.sqrt((F.col("v_a") + F.col("v_b")) / 2)
    d = F.when(pooled == 0, F.lit(0.0)).otherwise((F.col("mean_b") - F.col("mean_a")) / pooled)
    size = F.when(F.abs(F.col("d")) < 0.5, "small").when(F.abs(F.col("d")) < 0.8, "medium").otherwise("large")
    return m.select("test_id", d.alias("d")).withColumn("size", size)


def ab_mann_whitney(ab: DataFrame, small_n: int = 8) -> DataFrame:
    """One-sided Mann-Whitney test that B's daily revenue is greater; asymptotic with tie and continuity corrections.

    Midranks come from counts per distinct revenue value: the values of a test
    are sorted once, and each value's midrank is the rows below it plus
    (ties + 1) / 2.
    """
    per_value = ab.groupBy("test_id", "revenue").agg(
        F.count(F.lit(1)).alias("t"), F.count(F.when(_is_b(), F.lit(1))).alias("t_b")
    )
    below = F.coalesce(
        F.sum("t").over(Window.partitionBy("test_id").orderBy("revenue").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    per_value = per_value.withColumn("midrank", below + (F.col("t") + 1) / 2.0)
    agg = per_value.groupBy("test_id").agg(
        F.sum("t").alias("n"),
        F.sum("t_b").alias("n_b"),
        F.sum(F.col("t_b") * F.col("midrank")).alias("rank_sum_b"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"),
    )
    agg = agg.withColumn("n_a", F.col("n") - F.col("n_b")).filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
    n, na, nb = F.col("n").cast("double"), F.col("n_a").cast("double"), F.col("n_b").cast("double")
    u = F.col("rank_sum_b") - nb * (nb + 1) / 2
    sigma = F.sqrt(na * nb / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    z = F.when(sigma == 0, F.lit(None).cast("double")).otherwise((u - na * nb / 2 - 0.5) / sigma)
    out = agg.select("test_id", u.alias("u"), z.alias("z"), (F.least(F.col("n_a"), F.col("n_b")) <= small_n).alias("small_sample"))
    return out.withColumn("p", normal_upper_tail("z")).select("test_id", "u", "z", "p", "small_sample")


def ab_roi(ab: DataFrame, cost: float = 5_000_000.0) -> DataFrame:
    """Daily, monthly and annual revenue uplift of B over A, ROI on ``cost`` (not subtracted) and payback days."""
    agg = ab.groupBy("test_id").agg(
        (F.avg(F.when(_is_b(), F.col("revenue"))) - F.avg(F.when(_is_a(), F.col("revenue")))).cast("double").alias("daily_uplift")
    )
    u = F.col("daily_uplift")
    return agg.select(
        "test_id",
        "daily_uplift",
        (u * 30).alias("monthly_uplift"),
        (u * 365).alias("annual_uplift"),
        (F.lit(100.0) * u * 365 / F.lit(float(cost))).alias("roi_pct"),
        F.when(u > 0, F.lit(float(cost)) / u).alias("payback_days"),
    )


def ab_decision(ab: DataFrame, cost: float = 5_000_000.0, mde: float = 0.15) -> DataFrame:
    """GO when at least two of pB > pA, uplift > 0 and ROI > 100% hold, else HOLD.

    The verdict is a business rule; the sample-size and sample-ratio checks
    are reported beside it, not folded in.
    """
    tests = ab.select("test_id").distinct()
    lift = ab_lift(ab).select("test_id", "p_a", "p_b")
    roi = ab_roi(ab, cost).select("test_id", "daily_uplift", "roi_pct")
    size = ab_sample_size(ab, mde).select("test_id", "sufficient")
    srm = ab_sample_ratio(ab).select("test_id", F.col("passes").alias("srm_passes"))
    j = tests.join(lift, "test_id", "left").join(roi, "test_id", "left").join(size, "test_id", "left").join(srm, "test_id", "left")

    def holds(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    passed = holds(F.col("p_b") > F.col("p_a")) + holds(F.col("daily_uplift") > 0) + holds(F.col("roi_pct") > 100)
    return j.select(
        "test_id",
        passed.cast("int").alias("passed"),
        F.when(passed >= 2, "GO").otherwise("HOLD").alias("decision"),
        "sufficient",
        "srm_passes",
    )


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) at the default parameters. Statistics whose
# p-values need an incomplete beta or erf are tested against Python instead.

_AB = "(SELECT DISTINCT * FROM ab_test_results)"

AB_SUMMARY_SQL = f"""
SELECT test_id, variant, COUNT(DISTINCT test_date)::BIGINT AS days, SUM(visitors)::BIGINT AS visitors,
       SUM(conversions)::BIGINT AS conversions, {half_up("100 * SUM(conversions)", "SUM(visitors)", 2)} AS conversion_rate,
       SUM(revenue) AS revenue,
       {half_up("CAST(SUM(avg_order_value) * 100 AS HUGEINT)", "100 * COUNT(avg_order_value)", 0)} AS avg_order_value,
       {half_up("CAST(SUM(bounce_rate) * 100 AS HUGEINT)", "100 * COUNT(bounce_rate)", 1)} AS avg_bounce_rate
FROM {_AB} a GROUP BY test_id, variant
"""

AB_DAILY_RATES_SQL = f"""
SELECT test_id, variant, test_date, CASE WHEN visitors <> 0 THEN 100.0 * conversions / visitors END AS rate,
       avg(CASE WHEN visitors <> 0 THEN 100.0 * conversions / visitors END) OVER (PARTITION BY test_id, variant) AS arm_mean,
       isodow(test_date) >= 6 AS is_weekend
FROM {_AB} a
"""

_POOLED = f"""
p AS (
  SELECT test_id, SUM(visitors) FILTER (WHERE variant = 'control') AS va, SUM(visitors) FILTER (WHERE variant = 'treatment') AS vb,
         SUM(conversions) FILTER (WHERE variant = 'control') AS ca, SUM(conversions) FILTER (WHERE variant = 'treatment') AS cb,
         COUNT(DISTINCT test_date) FILTER (WHERE variant = 'control') AS control_days
  FROM {_AB} a GROUP BY test_id
)"""

AB_LIFT_SQL = f"""
WITH {_POOLED},
r AS (SELECT test_id, va, vb, ca::DOUBLE / va AS p_a, cb::DOUBLE / vb AS p_b FROM p WHERE va > 0 AND vb > 0)
SELECT test_id, p_a, p_b, CASE WHEN p_a = 0 THEN NULL ELSE 100.0 * (p_b / p_a - 1) END AS lift_pct,
       p_a - 1.96 * sqrt(p_a * (1 - p_a) / va) AS ci_low_a, p_a + 1.96 * sqrt(p_a * (1 - p_a) / va) AS ci_high_a,
       p_b - 1.96 * sqrt(p_b * (1 - p_b) / vb) AS ci_low_b, p_b + 1.96 * sqrt(p_b * (1 - p_b) / vb) AS ci_high_b
FROM r
"""

AB_SAMPLE_SIZE_SQL = f"""
WITH {_POOLED},
q AS (SELECT *, ca::DOUBLE / va AS pp, ca::DOUBLE / va * 1.15 AS qq FROM p),
n AS (
  SELECT *, CASE WHEN pp IS NULL OR pp = 0 THEN NULL
            ELSE ceil(pow(1.96 * sqrt(2 * ((pp + qq) / 2) * (1 - (pp + qq) / 2)) + 0.842 * sqrt(pp * (1 - pp) + qq * (1 - qq)), 2)
                      / pow(qq - pp, 2))::BIGINT END AS required
  FROM q
)
SELECT test_id, required, va::BIGINT AS visitors_a, vb::BIGINT AS visitors_b, va >= required AND vb >= required AS sufficient,
       control_days::BIGINT AS control_days, control_days >= 14 AS duration_ok
FROM n
"""

_MOMENTS = f"""
x AS (SELECT test_id, variant, CASE WHEN visitors <> 0 THEN 100.0 * conversions / visitors END AS x FROM {_AB} a),
m AS (
  SELECT test_id, count(x) FILTER (WHERE variant = 'control') AS na, count(x) FILTER (WHERE variant = 'treatment') AS nb,
         avg(x) FILTER (WHERE variant = 'control') AS ma, avg(x) FILTER (WHERE variant = 'treatment') AS mb,
         var_samp(x) FILTER (WHERE variant = 'control') AS va, var_samp(x) FILTER (WHERE variant = 'treatment') AS vb
  FROM x WHERE x IS NOT NULL GROUP BY test_id HAVING na >= 2 AND nb >= 2
)"""

AB_DIFF_INTERVAL_SQL = f"""
WITH {_MOMENTS}
SELECT test_id, mb - ma AS diff, mb - ma - 1.96 * sqrt(va / na + vb / nb) AS low, mb - ma + 1.96 * sqrt(va / na + vb / nb) AS high FROM m
"""

AB_EFFECT_SIZE_SQL = f"""
WITH {_MOMENTS},
d AS (SELECT test_id, CASE WHEN sqrt((va + vb) / 2) = 0 THEN 0 ELSE (mb - ma) / sqrt((va + vb) / 2) END AS d FROM m)
SELECT test_id, d, CASE WHEN abs(d) < 0.5 THEN 'small' WHEN abs(d) < 0.8 THEN 'medium' ELSE 'large' END AS size FROM d
"""

AB_ROI_SQL = f"""
WITH u AS (
  SELECT test_id, (avg(revenue) FILTER (WHERE variant = 'treatment') - avg(revenue) FILTER (WHERE variant = 'control'))::DOUBLE AS d
  FROM {_AB} a GROUP BY test_id
)
SELECT test_id, d AS daily_uplift, d * 30 AS monthly_uplift, d * 365 AS annual_uplift, 100.0 * d * 365 / 5000000.0 AS roi_pct,
       CASE WHEN d > 0 THEN 5000000.0 / d END AS payback_days
FROM u
"""

