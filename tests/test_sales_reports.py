import pytest

from salescope.operators import kpis
from salescope.plans import sales
from tests.support import assert_matches_sql

CASES = [
    (sales.brand_kpis, kpis.BRAND_KPIS_SQL, ["brand"]),
    (sales.brand_kpis_with_total, kpis.BRAND_KPIS_WITH_TOTAL_SQL, ["brand"]),
    (sales.brand_wow, kpis.BRAND_WOW_SQL, ["brand"]),
    (sales.kpi_alerts, kpis.KPI_ALERTS_SQL, ["brand", "rule"]),
    (sales.channel_performance, kpis.CHANNEL_PERFORMANCE_SQL, ["channel"]),
    (sales.portfolio_totals, kpis.PORTFOLIO_TOTALS_SQL, None),
    (sales.top_channels, kpis.TOP_CHANNELS_SQL, ["brand", "position"]),
    (sales.channel_share, kpis.CHANNEL_SHARE_SQL, ["brand", "channel"]),
    (sales.best_worst_channel, kpis.BEST_WORST_CHANNEL_SQL, ["brand"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key)
