import math
import os

import pandas as pd
import pytest

from salescope.operators import experiments as ex
from salescope.plans import experiments as jobs
from tests.support import assert_matches_sql, assert_same, spark_rows

CASES = [
    (jobs.ab_summary, ex.AB_SUMMARY_SQL, ["test_id", "variant"]),
    (jobs.ab_daily_rates, ex.AB_DAILY_RATES_SQL, ["test_id", "variant", "test_date"]),
    (jobs.ab_lift, ex.AB_LIFT_SQL, ["test_id"]),
    (jobs.ab_sample_size, ex.AB_SAMPLE_SIZE_SQL, ["test_id"]),
    (jobs.ab_diff_interval, ex.AB_DIFF_INTERVAL_SQL, ["test_id"]),
    (jobs.ab_effect_size, ex.AB_EFFECT_SIZE_SQL, ["test_id"]),
    (jobs.ab_roi, ex.AB_ROI_SQL, ["test_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key)


# --- brute-force references for the tests that need distribution tails -------


def _betacf(a, b, x):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a, b, x):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_p(t, df):
    return betainc(df / 2, 0.5, df / (df + t * t))


def _ab(base):
    return pd.read_parquet(os.path.join(base, "ab_test_results.parquet")).drop_duplicates()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_welch_matches_python(spark, request, scale):
    base = request.getfixturevalue(scale)
    ab = _ab(base)
    ab["conversion"] = [100.0 * c / v if v else None for c, v in zip(ab.conversions, ab.visitors)]
    ab["bounce"] = ab.bounce_rate.astype(float)
    want = []
    for (tid,), g in ab.groupby(["test_id"]):
        for metric in ("conversion", "bounce"):
            a = g[g.variant == "control"][metric].dropna().astype(float)
            b = g[g.variant == "treatment"][metric].dropna().astype(float)
            if len(a) < 2 or len(b) < 2:
                continue
            va, vb = a.var(ddof=1), b.var(ddof=1)
            diff = b.mean() - a.mean()
            if va == 0 and vb == 0:
                t = df = p = None
            else:
                se2 = va / len(a) + vb / len(b)
                t = diff / math.sqrt(se2)
                df = se2**2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
                p = t_p(t, df)
            sig = p is not None and p < 0.05
            better = diff < 0 if metric == "bounce" else diff > 0
            want.append((float(tid), metric, a.mean(), b.mean(), diff, t, df, p, sig, sig and better))
    got = spark_rows(jobs.ab_welch(spark, base))
    assert_same(got, want, [0, 1], tol=1e-7)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sample_ratio_and_mann_whitney_match_python(spark, request, scale):
    base = request.getfixturevalue(scale)
    ab = _ab(base)
    srm, mw = [], []
    for tid, g in ab.groupby("test_id"):
        va = int(g[g.variant == "control"].visitors.sum())
        vb = int(g[g.variant == "treatment"].visitors.sum())
        n = va + vb
        if n > 0:
            chi2 = (va - n / 2) ** 2 / (n / 2) + (vb - n / 2) ** 2 / (n / 2)
            p = math.erfc(math.sqrt(chi2 / 2))
            srm.append((float(tid), float(va), float(vb), chi2, p, p > 0.05))
        a = g[g.variant == "control"].revenue.astype(float).tolist()
        b = g[g.variant == "treatment"].revenue.astype(float).tolist()
        if a and b:
            pooled = sorted(a + b)
            ranks = {}
            i = 0
            while i < len(pooled):
                j = i
                while j < len(pooled) and pooled[j] == pooled[i]:
                    j += 1
                ranks[pooled[i]] = (i + 1 + j) / 2.0
                i = j
            ties = sum((pooled.count(v) ** 3 - pooled.count(v)) for v in set(pooled))
            nn = len(pooled)
            u = sum(ranks[x] for x in b) - len(b) * (len(b) + 1) / 2
            sigma = math.sqrt(len(a) * len(b) / 12 * (nn + 1 - ties / (nn * (nn - 1))))
            z = (u - len(a) * len(b) / 2 - 0.5) / sigma if sigma else None
            pz = math.erfc(z / math.sqrt(2)) / 2 if z is not None else None
            mw.append((float(tid), u, z, pz, min(len(a), len(b)) <= 8))
    assert_same(spark_rows(jobs.ab_sample_ratio(spark, base)), srm, [0], tol=1e-9)
    assert_same(spark_rows(jobs.ab_mann_whitney(spark, base)), mw, [0], tol=1e-9)


def test_decision_counts_conditions(spark, sf001):
    rows = jobs.ab_decision(spark, sf001).collect()
    lift = {r.test_id: r for r in jobs.ab_lift(spark, sf001).collect()}
    roi = {r.test_id: r for r in jobs.ab_roi(spark, sf001).collect()}
    for r in rows:
        conds = [
            r.test_id in lift and lift[r.test_id].p_b > lift[r.test_id].p_a,
            r.test_id in roi and roi[r.test_id].daily_uplift is not None and roi[r.test_id].daily_uplift > 0,
            r.test_id in roi and roi[r.test_id].roi_pct is not None and roi[r.test_id].roi_pct > 100,
        ]
        assert r.passed == sum(conds)
        assert r.decision == ("GO" if sum(conds) >= 2 else "HOLD")


def test_known_tails(spark):
    from pyspark.sql import functions as F

    from salescope.functions import stats

    df = spark.createDataFrame([(2.0, 10.0, 3.841458820694124, 1.6448536269514722)], "t double, df double, c double, z double")
    r = df.select(
        stats.t_two_sided("t", "df").alias("tp"), stats.chi2_1df_upper_tail("c").alias("cp"), stats.normal_upper_tail("z").alias("zp")
    ).first()
    assert abs(r.tp - t_p(2.0, 10.0)) < 1e-12
    assert abs(r.cp - 0.05) < 1e-9
    assert abs(r.zp - 0.05) < 1e-9
    assert df.select(stats.corr_p_value(F.lit(1.0), F.lit(5)).alias("p")).first().p == 0.0
