import random

import pytest

from salescope.operators import brand_tags, competitors
from salescope.plans import competitors as jobs
from tests.support import assert_matches_sql

CASES = [
    (jobs.competitor_changes, competitors.COMPETITOR_CHANGES_SQL, ["source", "product_name"]),
    (jobs.competitor_alerts, competitors.COMPETITOR_ALERTS_SQL, ["source", "product_name", "rule"]),
    (jobs.snapshot_diff, competitors.SNAPSHOT_DIFF_SQL, ["source", "product_name"]),
    (jobs.review_growth, competitors.REVIEW_GROWTH_SQL, ["product_name"]),
    (jobs.latest_snapshot, competitors.LATEST_SNAPSHOT_SQL, ["product_name"]),
    (jobs.price_history, competitors.PRICE_HISTORY_SQL, ["product_name"]),
    (jobs.discount_window, competitors.DISCOUNT_WINDOW_SQL, ["source", "product_name"]),
    (jobs.discount_calendar, competitors.DISCOUNT_CALENDAR_SQL, ["source", "product_name", "crawl_date"]),
    (jobs.price_drift, competitors.PRICE_DRIFT_SQL, ["source", "product_name"]),
    (jobs.rank_drift, competitors.RANK_DRIFT_SQL, ["source", "product_name"]),
    (jobs.snapshot_profile, competitors.SNAPSHOT_PROFILE_SQL, ["crawl_date"]),
    (jobs.tag_listing_brands, competitors.TAG_LISTING_BRANDS_SQL, ["product_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql, key):
    base = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, base), sql, base, key)


def test_tagging_earlier_rule_wins_and_repeated_keyword(spark):
    rules = spark.createDataFrame(
        [(1, "Alpha", "A"), (2, "Beta", "B"), (3, "Alpha", "Z"), (4, "pha B", "C")], "priority long, keyword string, brand string"
    )
    names = spark.createDataFrame([("Beta and Alpha",), ("alpha lower",), ("xAlpha Beta",), ("Gamma",)], "product_name string")
    got = {r.product_name: r.tagged_brand for r in brand_tags.tag_brands(names, rules).collect()}
    assert got == {"Beta and Alpha": "A", "alpha lower": "other", "xAlpha Beta": "A", "Gamma": "other"}


@pytest.mark.parametrize("limits", [{}, {"keyword_bytes": 300, "name_bytes": 500}], ids=["sent out", "dealt into parts"])
def test_tagging_equals_trying_every_rule(spark, limits):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abAB가나 .%") for _ in range(n))
    rules = [(k, word(rng.randrange(0, 5)), f"brand{k % 7}") for k in range(120)]
    names = [word(rng.randrange(0, 14)) for _ in range(400)] + [None, "", "long " * 200 + rules[-1][1]]
    want = {n: next((b for _, k, b in rules if k and k in n), "other") for n in names if n is not None}
    got = brand_tags.tag_brands(
        spark.createDataFrame([(n,) for n in names], "product_name string"), spark.createDataFrame(rules, "priority long, keyword string, brand string"), **limits
    ).collect()
    assert {r.product_name: r.tagged_brand for r in got} == want and len(got) == len(want)


def test_tagging_without_rules(spark):
    names = spark.createDataFrame([("a",), ("a",)], "product_name string")
    rules = spark.createDataFrame([], "priority long, keyword string, brand string")
    assert [tuple(r) for r in brand_tags.tag_brands(names, rules).collect()] == [("a", "other")]
