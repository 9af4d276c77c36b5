"""Allow and block rules for URLs, in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salescope.llm.support import read_input

#: Rules that the pages of a crawl are judged by: (verdict, host, start of the path).
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


class Match(NamedTuple):
    """A rule's text and verdict."""

    rule: str
    verdict: str


class Node(dict):
    """Children by label or segment. ``ends`` has the rules that end here, by the start of the next segment."""

    def __init__(self) -> None:
        self.paths: Node | None = None
        self.ends: dict[str, Match] = {}


def build_trie(rules: list[tuple[str, str, str]]) -> Node:
    """File each rule under its host's labels from the right, then under the whole segments of its path."""
    root = Node()
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, Node())
        if node.paths is None:
            node.paths = Node()
        *whole, start = path.split("/")
        node = node.paths
        for segment in whole:
            node = node.setdefault(segment, Node())
        if start not in node.ends or verdict == "block":
            node.ends[start] = Match(host.lower() + path, verdict)
    return root


def longest_match(trie: Node, host: str, path: str) -> Match | None:
    """The longest rule that fits the host or a parent domain, and the start of the path."""
    best = None
    segments = path.split("/")
    node: Node | None = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            for start, match in at.ends.items():
                if segment.startswith(start) and (best is None or len(match.rule) > len(best.rule)):
                    best = match
            at = at.get(segment)
    return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Allow or block each page by the longest rule that fits its URL.

    A rule (verdict, host, path) fits its host and all subdomains if the URL's
    path starts with the rule's. Of equal rules the blocking one counts; a URL
    that no rule fits, null and malformed ones included, gets ``otherwise``.
    The rules are a configuration and are sent to every task. Returns
    ``page_id, host, path, rule, verdict``; other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = build_trie(trie.value)
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [longest_match(tree, *part) if part[0] else None for part in parts]
            columns = [[p[0] for p in parts], [p[1] for p in parts], [f and f.rule for f in found], [f.verdict if f else otherwise for f in found]]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)], ["page_id", "host", "path", "rule", "verdict"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url").mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every URL of the ``pages`` table judged by the crawl rules."""
    return judge_urls(read_input(spark, base, "pages"), CRAWL_RULES)


#: The same verdicts by comparing each URL with each rule.
JUDGED_PAGES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fits AS (
    SELECT u.page_id, r.host || r.path AS rule, r.verdict
    FROM urls u JOIN rules r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY u.page_id ORDER BY length(r.host || r.path) DESC) = 1
)
SELECT u.page_id, u.host, u.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN fits f USING (page_id)
"""
