"""Listing rows from stored search pages (HTML) and shop API responses (JSON).

HTML pages are parsed in Python inside ``mapInPandas`` (the pages are not
well-formed XML, so Spark's XPath functions reject them); each task parses its
own pages with the standard library's ``html.parser``. JSON responses are
parsed on the JVM with ``from_json`` and ``posexplode``.

Both parsers emit every item with a ``failed`` flag, so a load can be audited
(:func:`salescope.operators.quality.load_audit`); the listing functions keep
the items that parsed.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_KEYS = ["crawl_date", "source", "category", "page"]
MAX_NAME = 200
#: Prices from here on do not fit the listing table's price column.
MAX_PRICE = Decimal(10) ** 10

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("crawl_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("ranking", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("avg_rating", T.DecimalType(3, 2)),
        T.StructField("review_count", T.LongType()),
        T.StructField("failed", T.BooleanType()),
    ]
)

# Field selectors of one result item: (tag, class) paths in the page markup.
_NAME = (("div", "name"),)
_PRICE = (("strong", "price-value"),)
_SALE_PRICE = (("em", "sale"), ("strong", None))
_RATING = (("em", "rating"),)
_COUNT = (("span", "rating-total-count"),)
_COUNT_ALT = (("span", "count"),)
_FIELDS = {"name": _NAME, "price": _PRICE, "sale_price": _SALE_PRICE, "rating": _RATING, "count": _COUNT, "count_alt": _COUNT_ALT}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _ItemParser(HTMLParser):
    """Collects ``li`` result items and the text of their fields, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.items: list[dict] = []
        self.stack: list[tuple[str, set[str]]] = []
        self.item_depth: int | None = None
        self.capture: list[tuple[str, int, list[str]]] = []

    def handle_starttag(self, tag, attrs):
        classes = ""
        for k, v in attrs:
            if k == "class" and v:
                classes = v
        tokens = set(classes.split())
        if tag == "li" and self.item_depth is not None and "search-product" in classes:
            # an item left unclosed ends where the next one starts
            self._close_to(self.item_depth)
        if tag == "li" and self.item_depth is None and "search-product" in classes:
            self.items.append({"token": "search-product" in tokens, "fields": {}})
            self.item_depth = len(self.stack) + 1
        if tag in _VOID:
            return
        self.stack.append((tag, tokens))
        if self.item_depth is not None:
            fields = self.items[-1]["fields"]
            for name, path in _FIELDS.items():
                if name not in fields and self._matches(path):
                    fields[name] = None
                    self.capture.append((name, len(self.stack), []))

    def _matches(self, path) -> bool:
        tag, cls = path[-1]
        top_tag, top_cls = self.stack[-1]
        if top_tag != tag or (cls is not None and cls not in top_cls):
            return False
        if len(path) == 1:
            return True
        outer_tag, outer_cls = path[0]
        start = self.item_depth or 0
        return any(t == outer_tag and outer_cls in c for t, c in self.stack[start:-1])

    def _close_to(self, depth: int) -> None:
        """Close every open element at ``depth`` or deeper."""
        for name, _, parts in [c for c in self.capture if c[1] >= depth]:
            self.items[-1]["fields"][name] = "".join(parts)
        self.capture = [c for c in self.capture if c[1] < depth]
        del self.stack[depth - 1 :]
        if self.item_depth is not None and depth <= self.item_depth:
            self.item_depth = None

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i + 1)
                break

    def handle_data(self, data):
        for _, _, parts in self.capture:
            parts.append(data)


_NUMBER = re.compile(r"^\d+(\.\d+)?$")


def _number(text: str | None) -> tuple[bool, str | None]:
    """(ok, digits) of a displayed number: commas, the currency suffix and parentheses removed."""
    if text is None:
        return True, None
    cleaned = text.replace(",", "").replace("원", "").replace("(", "").replace(")", "").strip()
    if cleaned == "":
        return True, None
    return (bool(_NUMBER.match(cleaned)), cleaned)


def parse_page(html: str, top_n: int = 10, max_name: int | None = MAX_NAME) -> list[tuple]:
    """Items of one page: (ranking, name, price, rating, reviews, failed)."""

    parser = _ItemParser()
    parser.feed(html or "")
    parser.close()
    items = [i for i in parser.items if i["token"]] or parser.items
    out = []
    for rank, item in enumerate(items[:top_n], start=1):
        f = item["fields"]
        name = f.get("name")
        name = name.strip()[:max_name] if name is not None else None
        price_text = f.get("price") if f.get("price") is not None else f.get("sale_price")
        price_ok, price = _number(price_text)
        if price_ok and price is not None:
            price = Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)
            price_ok = price < MAX_PRICE
        count_text = f.get("count") if f.get("count") is not None else f.get("count_alt")
        count_ok, count = _number(count_text)
        count_ok = count_ok and (count is None or Decimal(count) < 1 << 63)
        rating_ok, rating = _number(f.get("rating"))
        failed = not name or not price_ok or not count_ok or not rating_ok
        out.append(
            (
                rank,
                name or None,
                price if price_ok and price is not None else (Decimal(0) if price_ok else None),
                Decimal(rating).quantize(Decimal("0.01")) if rating_ok and rating is not None and Decimal(rating) < 10 else None,
                int(Decimal(count)) if count_ok and count is not None else (0 if count_ok else None),
                failed,
            )
        )
    return out


def _page_items(top_n: int, max_name: int | None):
    def run(batches):
        import pandas as pd

        cols = [f.name for f in ITEM_SCHEMA.fields]
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                for item in parse_page(rec.html, top_n, max_name):
                    rows.append((rec.crawl_date, rec.source, rec.category, rec.page, *item))
            yield pd.DataFrame(rows, columns=cols)

    return run


def html_items(pages: DataFrame, top_n: int = 10, max_name: int | None = MAX_NAME) -> DataFrame:
    """Every one of the first ``top_n`` result items of each page, parsed or flagged as failed.

    Names are cut to ``max_name`` characters (None: left whole).
    """
    return pages.select(*PAGE_KEYS, "html").mapInPandas(_page_items(top_n, max_name), ITEM_SCHEMA)


def html_listings(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Ranked listing rows from stored search pages; ranks keep gaps where items were dropped."""
    return html_items(pages, top_n).filter(~F.col("failed")).drop("failed")


SHOP_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("title", T.StringType()),
                        T.StructField("link", T.StringType()),
                        T.StructField("lprice", T.StringType()),
                        T.StructField("hprice", T.StringType()),
                        T.StructField("mallName", T.StringType()),
                        T.StructField("productId", T.StringType()),
                        T.StructField("productType", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def clean_title(title, max_name: int | None = MAX_NAME) -> F.Column:
    """Title without ``<b>`` tags, outer white space trimmed, at most ``max_name`` characters (None: whole)."""
    bare = F.regexp_replace(title, "</?b>", "")
    trimmed = F.regexp_replace(bare, r"^\s+|\s+$", "")
    return trimmed if max_name is None else F.substring(trimmed, 1, max_name)


def json_items(responses: DataFrame, max_name: int | None = MAX_NAME) -> DataFrame:
    """Every item of every response, with ``failed`` set for an unusable price; unparsable bodies give one failed row.

    A body may repeat a key. Titles are cut to ``max_name`` characters (None: left whole).
    """
    valid = F.get_json_object("body", "$").isNotNull()
    parsed = responses.select(*PAGE_KEYS, valid.alias("_valid"), F.from_json("body", SHOP_BODY).alias("b"))
    bad = parsed.filter(~F.col("_valid")).select(
        *PAGE_KEYS,
        F.lit(None).cast("bigint").alias("ranking"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("decimal(12,2)").alias("price"),
        F.lit(None).cast("bigint").alias("review_count"),
        F.lit(None).cast("decimal(3,2)").alias("avg_rating"),
        F.lit(None).cast("string").alias("mall"),
        F.lit(True).alias("failed"),
    )
    items = parsed.filter(F.col("_valid")).select(*PAGE_KEYS, F.posexplode("b.items").alias("pos", "it"))
    price = F.regexp_replace(F.col("it.lprice"), r"^\s+|\s+$", "").try_cast("decimal(12,2)")
    good = items.select(
        *PAGE_KEYS,
        (F.col("pos") + 1).cast("bigint").alias("ranking"),
        clean_title(F.col("it.title"), max_name).alias("product_name"),
        price.alias("price"),
        F.lit(0).cast("bigint").alias("review_count"),
        F.lit(None).cast("decimal(3,2)").alias("avg_rating"),
        F.col("it.mallName").alias("mall"),
    ).withColumn("failed", F.col("price").isNull())
    return good.unionByName(bad)


def json_listings(responses: DataFrame) -> DataFrame:
    """Ranked listing rows from stored shop API responses; items with an unusable price are dropped."""
    return json_items(responses).filter(~F.col("failed")).drop("failed")


# ---------------------------------------------------------------------------
# Reference queries (DuckDB).

JSON_LISTINGS_SQL = r"""
WITH v AS (SELECT * FROM shop_responses WHERE json_valid(body)),
i AS (
  SELECT crawl_date, source, category, page, unnest(range(1::BIGINT, COALESCE(json_array_length(body, '$.items'), 0)::BIGINT + 1)) AS ranking, body FROM v
),
e AS (
  SELECT crawl_date, source, category, page, ranking,
         json_extract_string(body, '$.items[' || (ranking - 1) || '].title') AS title,
         json_extract_string(body, '$.items[' || (ranking - 1) || '].lprice') AS lprice,
         json_extract_string(body, '$.items[' || (ranking - 1) || '].mallName') AS mall
  FROM i
)
SELECT crawl_date, source, category, page, ranking::BIGINT AS ranking,
       substr(regexp_replace(regexp_replace(title, '</?b>', '', 'g'), '^\s+|\s+$', '', 'g'), 1, 200) AS product_name,
       TRY_CAST(trim(lprice) AS DECIMAL(12,2)) AS price, 0::BIGINT AS review_count, NULL::DECIMAL(3,2) AS avg_rating, mall
FROM e WHERE TRY_CAST(trim(lprice) AS DECIMAL(12,2)) IS NOT NULL
"""


def parse_display_number(text) -> F.Column:
    """A displayed number as decimal: commas, the currency suffix and parentheses removed; null if not a number."""
    cleaned = F.regexp_replace(F.regexp_replace(text, r"[,()원]", ""), r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(r"^\d+(\.\d+)?$"), cleaned.try_cast("decimal(20,2)"))


def clean_listing_fields(raw: DataFrame) -> DataFrame:
    """Clean raw string listing fields: title without ``<b>`` tags, trimmed and cut to 200 characters;
    price and review count parsed from display text (missing or empty as 0, malformed as null)."""
    price = F.when(F.coalesce(F.trim(F.col("price")), F.lit("")) == "", F.lit(0)).otherwise(parse_display_number(F.col("price")))
    reviews = F.when(F.coalesce(F.trim(F.col("review_count")), F.lit("")) == "", F.lit(0)).otherwise(
        parse_display_number(F.col("review_count"))
    )
    return raw.withColumns(
        {
            "product_name": clean_title(F.col("product_name")),
            "price": price.cast("decimal(12,2)"),
            "review_count": reviews.cast("bigint"),
        }
    )
