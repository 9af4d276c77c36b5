from salescope.llm import url_rules as op
from tests.support import assert_matches_sql


def test_whole_table_matches_sql(spark, sf01):
    assert_matches_sql(op.judged_pages(spark, sf01), op.JUDGED_PAGES_SQL, sf01, key=["page_id"])


def test_longest_rule_wins_and_odd_urls_pass(spark):
    urls = {
        1: "HTTP://A.Example.ORG/es/x", 2: "http://example.org/es", 3: "http://example.org/en/12?q=://", 4: "http://example.org", 5: "http://notexample.org/es/",
        6: None, 7: "example.org/es/", 8: "x://com/de/#a", 9: "x://org?/", 10: "://", 11: "http://example.org//es/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in op.judge_urls(pages, op.CRAWL_RULES).collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/es", "org/", "allow"), 3: ("example.org", "/en/12", "example.org/en/1", "block"),
        4: ("example.org", "", None, "allow"), 5: ("notexample.org", "/es/", "org/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("com", "/de/", "com/de/", "block"), 9: ("org", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("example.org", "//es/", "org/", "allow"),
    }
    assert op.judge_urls(pages.limit(0), op.CRAWL_RULES).count() == 0


def test_equal_rules_block():
    trie = op.build_trie([("block", "a.b", ""), ("allow", "a.b", "")])
    assert op.longest_match(trie, "x.a.b", "") == ("a.b", "block")
    assert op.longest_match(trie, "b", "/") is None
