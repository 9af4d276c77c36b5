import pytest

from salescope.operators import advertising as ads
from salescope.plans import advertising as jobs
from tests.support import assert_matches_sql

CASES = [
    (jobs.ad_efficiency, ads.AD_EFFICIENCY_SQL, ["brand", "channel"]),
    (jobs.budget_reallocation, ads.BUDGET_REALLOCATION_SQL, ["brand", "channel"]),
    (jobs.budget_impact, ads.BUDGET_IMPACT_SQL, None),
    (jobs.growth_opportunities, ads.GROWTH_OPPORTUNITIES_SQL, ["brand", "channel"]),
    (jobs.opportunity_quadrants, ads.OPPORTUNITY_QUADRANTS_SQL, ["brand", "channel"]),
    (jobs.ad_signals, ads.AD_SIGNALS_SQL, ["signal"]),
    (jobs.top_roas_units, ads.TOP_ROAS_UNITS_SQL, ["position"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key)


def test_budget_is_conserved(spark, sf001):
    from pyspark.sql import functions as F

    alloc = jobs.budget_reallocation(spark, sf001)
    row = alloc.agg(F.sum("share").alias("s"), F.sum("budget").alias("b")).first()
    total = jobs.ad_efficiency(spark, sf001).agg(F.sum(F.col("total_ad_spend").cast("double"))).first()[0]
    assert abs(row.s - 1.0) < 1e-9
    assert abs(row.b - total) < 1e-6 * max(1.0, total)


def test_grade_boundaries(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(7.0,), (5.5,), (4.0,), (3.99,), (0.0,)], "roas double")
    assert [r.g for r in df.select(ads.grade(F.col("roas")).alias("g")).collect()] == ["S", "A", "B", "C", "C"]
