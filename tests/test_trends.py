import datetime as dt
import math
import os
from decimal import Decimal

import pandas as pd
import pytest

from salescope.operators import trends as tr
from salescope.plans import trends as jobs
from tests.support import assert_matches_sql, assert_same, spark_rows
from tests.test_experiments import t_p

CASES = [
    (jobs.trend_latest, tr.TREND_LATEST_SQL, ["trend_date", "brand", "product_group", "keyword", "source"]),
    (jobs.trend_sales_daily, tr.TREND_SALES_DAILY_SQL, ["brand", "trend_date", "source"]),
    (jobs.lag_correlations, tr.LAG_CORRELATIONS_SQL, ["brand", "lag"]),
    (jobs.best_lag, tr.BEST_LAG_SQL, ["brand"]),
    (jobs.peak_days, tr.PEAK_DAYS_SQL, ["brand", "trend_date"]),
    (jobs.peak_periods, tr.PEAK_PERIODS_SQL, ["brand", "start_date"]),
    (jobs.trend_momentum, tr.TREND_MOMENTUM_SQL, ["brand"]),
    (jobs.trend_profile, tr.TREND_PROFILE_SQL, ["brand", "source"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key, tol=1e-7)


def _pairs(base):
    t = pd.read_parquet(os.path.join(base, "search_trends.parquet"))
    t = t.sort_values("collected_at").groupby(["trend_date", "brand", "product_group", "keyword", "source"]).tail(1)
    t = t[t.trend_value.notna()]
    x = t.groupby(["brand", "source", "trend_date"]).trend_value.apply(lambda v: float(sum(v) / len(v))).rename("x").reset_index()
    s = pd.read_parquet(os.path.join(base, "brand_daily_sales.parquet"))
    s = s.sort_values("updated_at").groupby(["sale_date", "brand", "channel"]).tail(1)
    y = s.groupby(["brand", "sale_date"]).revenue.apply(lambda v: float(sum(v))).rename("y").reset_index().rename(columns={"sale_date": "trend_date"})
    return x.merge(y, on=["brand", "trend_date"])


def _corr(a, b):
    if a.std() == 0 or b.std() == 0:
        return None
    return float(a.corr(b))


def _p(r, n):
    if r is None:
        return None
    if abs(r) >= 1:
        return 0.0
    return t_p(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_correlations_match_pandas(spark, request, scale):
    base = request.getfixturevalue(scale)
    pairs = _pairs(base)
    pearson, spearman = [], []
    for (b, s), g in pairs.groupby(["brand", "source"]):
        n = len(g)
        if n < 3:
            continue
        r = _corr(g.x, g.y)
        p = _p(r, n)
        pearson.append((b, s, float(n), r, p, p is not None and p < 0.01, p is not None and p < 0.05))
        rho = _corr(g.x.rank(), g.y.rank())
        spearman.append((b, s, float(n), rho, _p(rho, n)))
    assert_same(spark_rows(jobs.pearson_by_group(spark, base)), pearson, [0, 1], tol=1e-7)
    assert_same(spark_rows(jobs.spearman_by_group(spark, base)), spearman, [0, 1], tol=1e-7)


def test_planted_lag_is_recovered(spark):
    # made-up series: sales copy the search index three days later
    start = dt.date(2026, 1, 1)
    vals = [10, 30, 20, 50, 40, 45, 5, 60, 35, 25, 70, 15, 55, 65, 12, 48, 33, 22]
    trends = spark.createDataFrame(
        [(start + dt.timedelta(days=i), "b1", "g", "k", "src", float(v)) for i, v in enumerate(vals)],
        "trend_date date, brand string, product_group string, keyword string, source string, trend_value double",
    )
    sales = spark.createDataFrame(
        [(start + dt.timedelta(days=i + 3), "b1", "c", float(v * 1000)) for i, v in enumerate(vals)],
        "sale_date date, brand string, channel string, revenue double",
    )
    best = tr.best_lag(tr.lag_correlations(trends, sales)).first()
    assert best.best_lag == 3 and abs(best.r - 1.0) < 1e-9


def test_constant_series_gives_null_r_and_two_days_no_row(spark):
    d = dt.date(2026, 1, 1)
    pairs = spark.createDataFrame(
        [("a", "s", 1.0, 5.0), ("a", "s", 1.0, 6.0), ("a", "s", 1.0, 7.0), ("b", "s", 1.0, 2.0), ("b", "s", 2.0, 3.0)],
        "brand string, source string, x double, y double",
    )
    rows = {r.brand: r for r in tr.pearson_by_group(pairs, ["brand", "source"]).collect()}
    assert set(rows) == {"a"} and rows["a"].r is None and rows["a"].p is None and rows["a"].sig_05 is False
    assert d


def test_peak_periods_bridge_gaps(spark):
    # made-up index: peaks on days 1, 3 and 6 of ten
    start = dt.date(2026, 3, 1)
    values = {1: 90, 3: 95, 6: 99}
    rows = [(start + dt.timedelta(days=i), "b", "g", "k", "s", float(values.get(i, 10 + i))) for i in range(1, 11)]
    trends = spark.createDataFrame(rows, "trend_date date, brand string, product_group string, keyword string, source string, trend_value double")
    got = sorted((r.start_date, r.end_date, r.days, r.avg_trend) for r in tr.peak_periods(trends).collect())
    assert got == [
        (start + dt.timedelta(days=1), start + dt.timedelta(days=3), 3, (90 + 12 + 95) / 3),
        (start + dt.timedelta(days=6), start + dt.timedelta(days=6), 1, 99.0),
    ]


TREND_ROWS = "trend_date date, brand string, product_group string, keyword string, source string, trend_value decimal(6,2), collected_at timestamp"
SALES_ROWS = "sale_date date, brand string, channel string, revenue decimal(14,2), updated_at timestamp"


def _odd_feeds(spark):
    """Made-up current rows of two brands, with null brands, sources, dates, values and revenue."""
    at = dt.datetime(2026, 2, 1)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    trends = [
        (d, b, "g", k, s, None if (i + j) % 5 == 0 else Decimal(7 * i * i % 31 + j * i % 13), at)
        for i, d in enumerate([*days, None])
        for b in ("b1", "b2", None)
        for j, (k, s) in enumerate([("k1", "s1"), ("k2", "s1"), ("k1", "s2"), ("k1", None)])
    ]
    sales = [
        (d, b, c, None if i == 4 else Decimal(100 * (7 * i * i % 31) + 9 * i), at)
        for i, d in enumerate([*days, None])
        for b in ("b1", "b2", None)
        for c in ("c1", "c2")
        if b != "b2" or i % 3
    ]
    return spark.createDataFrame(trends, TREND_ROWS), spark.createDataFrame(sales, SALES_ROWS)


def test_daily_sums_stand_in_for_current_rows(spark):
    trends, sales = _odd_feeds(spark)
    sums = tr.daily_sums(trends)
    for by_source in (True, False):
        assert_same(spark_rows(tr.daily_trend(sums, by_source)), spark_rows(tr.daily_trend(trends, by_source)), tol=0)
    assert_same(spark_rows(tr.lag_correlations(sums, sales)), spark_rows(tr.lag_correlations(trends, sales)), [0, 1])
    assert_same(spark_rows(tr.peak_periods(sums)), spark_rows(tr.peak_periods(trends)))


def test_recommendations_reduce_each_feed_once(spark, scratch_dir):
    trends, sales = _odd_feeds(spark)
    trends.write.parquet(f"{scratch_dir}/search_trends.parquet")
    sales.write.parquet(f"{scratch_dir}/brand_daily_sales.parquet")
    found = jobs.trend_recommendations(spark, scratch_dir)
    assert not found.inputFiles()  # all three rules read the stored daily figures, none the feeds again
    corr = tr.pearson_by_group(tr.align_series(trends, sales), ["brand", "source"])
    want = tr.trend_recommendations(corr, tr.best_lag(tr.lag_correlations(trends, sales)), tr.peak_periods(trends))
    assert want.count() and {r.rule for r in want.collect()} >= {"advertise", "stock_up"}
    assert_same(spark_rows(found), spark_rows(want))


def test_lags_pair_days_within_a_brand_in_one_join(spark):
    trends, sales = _odd_feeds(spark)
    xs, ys = tr.daily_trend(trends, by_source=False).collect(), tr.daily_revenue(sales).collect()
    assert {None} < {r.brand for r in xs} and {None} < {r.date for r in xs} & {r.date for r in ys} and None in {r.y for r in ys}
    want = []
    for brand in ("b1", "b2"):
        x, y = ({r.date: r[2] for r in rows if r.brand == brand} for rows in (xs, ys))
        for lag in range(-7, 8):
            pairs = [(x[d], y[d + dt.timedelta(days=lag)]) for d in x if d and d + dt.timedelta(days=lag) in y]
            if len(pairs) >= 3:
                want.append((brand, lag, len(pairs)))
    found = tr.lag_correlations(trends, sales)
    assert sorted((r.brand, r.lag, r.n) for r in found.collect()) == sorted(want)
    assert {r.lag for r in tr.lag_correlations(trends, sales, max_lag=0).collect()} == {0}
    # days without a date count towards the days that a brand needs: b1 has 13 with the undated one
    assert {r.brand for r in tr.lag_correlations(trends, sales, min_days=13).collect()} == {"b1"}
    signals = tr.trend_signals(tr.best_lag(found), tr.peak_periods(trends))
    assert signals._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # both daily series, for all signals


def test_signals_of_leads_and_coincidence(spark):
    lags = spark.createDataFrame(
        [("a", 2, 0.5, 9), ("b", 2, 0.3, 9), ("c", 0, -0.9, 9), ("d", -1, 0.9, 9), (None, 0, 0.1, 9)], "brand string, best_lag int, r double, n bigint"
    )
    periods = spark.createDataFrame([], "brand string, start_date date, days int")
    got = {(r.brand, r.signal, r.value) for r in tr.trend_signals(lags, periods).collect()}
    assert got == {("a", "leading", 2.0), ("c", "coincident", 0.0), (None, "coincident", 0.0)}
