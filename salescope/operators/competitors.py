"""Competitor listing analytics over marketplace snapshots.

Inputs are listing rows reduced to one per (crawl_date, source, product_name)
at the best rank (see :func:`salescope.operators.current.best_rank_listings`),
except :func:`snapshot_profile`, which profiles the raw rows. Listings are
matched across snapshots by exact (source, product_name). Per-listing series
are short (one point per crawl), so windows partitioned by listing are cheap
and never skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date, round_ratio, week_start
from salescope.functions.sqltext import BEST_RANK_LISTINGS, CURRENT_PRODUCT_SALES, cents, half_up
from salescope.operators.ranking import number_rows
from salescope.operators.trends import pearson

DEFAULT_AS_OF = "2026-02-13"
DEFAULT_SOURCE = "dealmarket"
DEFAULT_OWN_MARKER = "Velmora"
LISTING = ["source", "product_name"]


def flag_own_brand(brand: Column, marker: str | None = None, own_brands: list[str] | None = None) -> Column:
    """True for the retailer's own listings: by substring marker or by set membership."""
    if own_brands is not None:
        return brand.isin(own_brands)
    return brand.contains(marker or DEFAULT_OWN_MARKER)


def competitor_changes(listings: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, marker: str = DEFAULT_OWN_MARKER) -> DataFrame:
    """Price, rank and review changes of every listing on as_of - 1 against as_of - 8.

    Both sides are filtered to their crawl date before the left join. A new
    listing has changes of 0; a null current rank gives a null rank change.
    """
    y = as_date(as_of) - dt.timedelta(days=1)
    both = listings.filter(F.col("crawl_date").isin(F.lit(y), F.lit(y - dt.timedelta(days=7))))
    return weekly_listing_changes(both, marker).filter(F.col("crawl_date") == F.lit(y)).drop("crawl_date")


def weekly_listing_changes(listings: DataFrame, marker: str = DEFAULT_OWN_MARKER) -> DataFrame:
    """:func:`competitor_changes` of every crawl date against the crawl seven days before, keyed by crawl_date too."""
    cur = listings
    prev = listings.select(
        F.date_add("crawl_date", 7).alias("crawl_date"),
        *LISTING,
        F.col("price").alias("prev_price"),
        F.col("ranking").alias("prev_ranking"),
        F.col("review_count").alias("prev_reviews"),
        F.col("avg_rating").alias("prev_rating"),
    )
    j = cur.join(prev, ["crawl_date", *LISTING], "left")
    has_prev = F.col("prev_price").isNotNull()
    change = F.when(has_prev, F.col("price") - F.col("prev_price")).otherwise(F.lit(0))
    pct = F.when(has_prev & (F.col("prev_price") > 0), round_ratio(change * 100, F.col("prev_price"), 1)).otherwise(F.lit(0))
    rank_change = (
        F.when(F.col("ranking").isNull(), F.lit(None))
        .when(F.col("prev_ranking").isNull(), F.lit(0))
        .otherwise(F.col("prev_ranking") - F.col("ranking"))
    )
    return j.select(
        "crawl_date",
        "source",
        "product_name",
        "category",
        "brand",
        F.col("price").alias("current_price"),
        "prev_price",
        change.cast("decimal(13,2)").alias("price_change"),
        pct.cast("decimal(10,1)").alias("price_change_pct"),
        F.col("ranking").alias("current_ranking"),
        "prev_ranking",
        rank_change.cast("bigint").alias("ranking_change"),
        F.col("review_count").alias("current_reviews"),
        (F.col("review_count") - F.coalesce(F.col("prev_reviews"), F.col("review_count"))).cast("bigint").alias("review_growth"),
        F.col("avg_rating").alias("current_rating"),
        "prev_rating",
        flag_own_brand(F.col("brand"), marker).alias("is_own"),
    )


def competitor_alerts(changes: DataFrame, min_rank_move: int = 2) -> DataFrame:
    """One alert per fired rule: a rank move of at least ``min_rank_move`` places, or any price change."""

    def alert(rule: str, fired: Column, value: Column) -> Column:
        body = F.struct(
            F.lit(rule).alias("rule"),
            F.when(value > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
            value.cast("double").alias("value"),
        )
        return F.when(fired, body)

    rc, pc = F.col("ranking_change"), F.col("price_change")
    fired = F.array_compact(F.array(alert("rank", F.abs(rc) >= min_rank_move, rc), alert("price", pc != 0, pc)))
    return changes.select(*LISTING, F.explode(fired).alias("a")).select(*LISTING, "a.rule", "a.direction", "a.value")


def _two_newest(listings: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries for the newest and second-newest crawl date of ``listings``."""
    newest = listings.agg(F.max("crawl_date")).scalar()
    second = listings.filter(F.col("crawl_date") < newest).agg(F.max("crawl_date")).scalar()
    return newest, second


def snapshot_diff(listings: DataFrame, crawls: DataFrame | None = None) -> DataFrame:
    """Changes of listings present on both of the two newest crawl dates of the table.

    ``crawls`` may give the rows that ``listings`` were reduced from: finding
    the newest dates there reads one column and reduces nothing.
    """
    c, p = _two_newest(listings if crawls is None else crawls)
    cur = listings.filter(F.col("crawl_date") == c)
    prev = listings.filter(F.col("crawl_date") == p).select(
        *LISTING, F.col("price").alias("prev_price"), F.col("ranking").alias("prev_ranking"), F.col("review_count").alias("prev_reviews")
    )
    j = cur.join(prev, LISTING, "inner")
    change = F.col("price") - F.col("prev_price")
    rank_change = F.when(F.col("ranking").isNull() | F.col("prev_ranking").isNull(), F.lit(0)).otherwise(
        F.col("prev_ranking") - F.col("ranking")
    )
    return j.select(
        "source",
        "product_name",
        "brand",
        "price",
        "prev_price",
        change.cast("decimal(13,2)").alias("price_change"),
        F.when(F.col("prev_price") > 0, F.lit(100.0) * change.cast("double") / F.col("prev_price").cast("double")).alias(
            "price_change_pct"
        ),
        rank_change.cast("bigint").alias("rank_change"),
        (F.col("review_count") - F.col("prev_reviews")).cast("bigint").alias("review_change"),
    )


def review_growth(listings: DataFrame, source: str = DEFAULT_SOURCE, crawls: DataFrame | None = None) -> DataFrame:
    """Review growth of one source's listings present in both of its two newest snapshots, largest first.

    ``crawls``: as for :func:`snapshot_diff`.
    """
    of_source = F.col("source") == F.lit(source)
    rows = listings.filter(of_source)
    c, p = _two_newest(rows if crawls is None else crawls.filter(of_source))
    cur = rows.filter(F.col("crawl_date") == c).select("product_name", "brand", F.col("review_count").alias("reviews"))
    prev = rows.filter(F.col("crawl_date") == p).select("product_name", F.col("review_count").alias("prev_reviews"))
    j = cur.join(prev, "product_name", "inner").withColumn("growth", (F.col("reviews") - F.col("prev_reviews")).cast("bigint"))
    ranked = number_rows(j, [F.col("growth").desc(), F.col("product_name")])
    return ranked.select("product_name", "brand", "reviews", "prev_reviews", "growth", F.col("position").cast("int"))


def latest_snapshot(listings: DataFrame, source: str = DEFAULT_SOURCE, crawls: DataFrame | None = None) -> DataFrame:
    """One source's listings on the newest crawl date of the whole table, in rank order (nulls last).

    ``crawls``: as for :func:`snapshot_diff`.
    """
    newest = (listings if crawls is None else crawls).agg(F.max("crawl_date")).scalar()
    rows = listings.filter((F.col("crawl_date") == newest) & (F.col("source") == F.lit(source)))
    return number_rows(rows, [F.col("ranking").asc_nulls_last(), F.col("product_name")]).select(
        "product_name",
        "category",
        "brand",
        "price",
        "ranking",
        "review_count",
        "avg_rating",
        F.col("position").cast("int"),
    )


def price_history(listings: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Date-ordered (crawl_date, price) series of each listing of one source."""
    rows = listings.filter(F.col("source") == F.lit(source))
    agg = rows.groupBy("product_name").agg(
        F.sort_array(F.collect_list(F.struct("crawl_date", "price"))).alias("prices"),
    )
    return agg.select(
        "product_name",
        "prices",
        F.size("prices").cast("int").alias("n_points"),
        F.col("prices")[0]["crawl_date"].alias("first_date"),
        F.element_at("prices", -1)["crawl_date"].alias("last_date"),
    )


def _with_price_band(listings: DataFrame, depth: float) -> DataFrame:
    """Per-listing price range columns and the discount threshold max - depth · range."""
    w = Window.partitionBy(*LISTING)
    out = listings.withColumns(
        {
            "min_price": F.min("price").over(w),
            "max_price": F.max("price").over(w),
            "snapshots": F.count(F.lit(1)).over(w),
        }
    )
    rng = F.col("max_price") - F.col("min_price")
    return out.withColumns({"price_range": rng, "_threshold": F.col("max_price") - F.lit(depth) * rng})


def discount_window(listings: DataFrame, depth: float = 0.3, min_snapshots: int = 3) -> DataFrame:
    """Listings whose price varied: range, first date at the minimum, and the span priced below max - depth · range."""
    banded = _with_price_band(listings, depth).filter((F.col("snapshots") >= min_snapshots) & (F.col("price_range") > 0))
    below = F.col("price") < F.col("_threshold")
    agg = banded.groupBy(*LISTING).agg(
        F.first("min_price").alias("min_price"),
        F.first("max_price").alias("max_price"),
        F.first("price_range").alias("price_range"),
        F.min(F.struct("price", "crawl_date")).alias("_at_min"),
        F.min(F.when(below, F.col("crawl_date"))).alias("discount_start"),
        F.max(F.when(below, F.col("crawl_date"))).alias("discount_end"),
        F.first("snapshots").alias("snapshots"),
    )
    return agg.select(
        *LISTING,
        "min_price",
        "max_price",
        F.col("price_range").cast("decimal(13,2)").alias("price_range"),
        F.col("_at_min.crawl_date").alias("min_date"),
        "discount_start",
        "discount_end",
        F.col("snapshots").cast("bigint").alias("snapshots"),
    )


def discount_calendar(listings: DataFrame, depth: float = 0.3, min_snapshots: int = 3) -> DataFrame:
    """Per listing, each crawl date priced in its discount band, with the depth below the maximum."""
    banded = _with_price_band(listings, depth).filter((F.col("snapshots") >= min_snapshots) & (F.col("price_range") > 0))
    rows = banded.filter(F.col("price") < F.col("_threshold"))
    return rows.select(
        *LISTING,
        "crawl_date",
        "price",
        (F.lit(100.0) * (F.lit(1.0) - F.col("price").cast("double") / F.col("max_price").cast("double"))).alias("depth_pct"),
    )


def price_drift(listings: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Net price change from each listing's first to last snapshot; flags a net cut."""
    agg = listings.groupBy(*LISTING).agg(
        F.min(F.struct("crawl_date", "price")).alias("_first"),
        F.max(F.struct("crawl_date", "price")).alias("_last"),
        F.count_distinct("crawl_date").alias("snapshots"),
    )
    agg = agg.filter(F.col("snapshots") >= min_snapshots)
    drift = F.col("_last.price") - F.col("_first.price")
    return agg.select(
        *LISTING,
        F.col("_first.price").alias("first_price"),
        F.col("_last.price").alias("last_price"),
        drift.cast("decimal(13,2)").alias("drift"),
        (drift < 0).alias("is_cut"),
        F.col("snapshots").cast("bigint").alias("snapshots"),
    )


def rank_drift(listings: DataFrame, own_brands: DataFrame, min_snapshots: int = 2) -> DataFrame:
    """Rank movement of the retailer's own listings from first to last ranked snapshot.

    ``own_brands`` has a ``brand`` column naming the own brands (exact match).
    """
    own = listings.join(own_brands.select("brand").distinct(), "brand", "left_semi").filter(F.col("ranking").isNotNull())
    agg = own.groupBy(*LISTING).agg(
        F.min(F.struct("crawl_date", "ranking", "brand")).alias("_first"),
        F.max(F.struct("crawl_date", "ranking")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    agg = agg.filter(F.col("_n") >= min_snapshots)
    return agg.select(
        *LISTING,
        F.col("_first.brand").alias("brand"),
        F.col("_first.ranking").alias("first_rank"),
        F.col("_last.ranking").alias("last_rank"),
        (F.col("_first.ranking") - F.col("_last.ranking")).cast("bigint").alias("rank_gain"),
    )


def snapshot_profile(raw_listings: DataFrame) -> DataFrame:
    """Per crawl date over raw rows: row count, distinct brands, and the price range."""
    return raw_listings.groupBy("crawl_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("brand").cast("bigint").alias("brands"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


# ---------------------------------------------------------------------------
# Reference queries (DuckDB) at the default parameters.

COMPETITOR_CHANGES_SQL = f"""
WITH l AS {BEST_RANK_LISTINGS},
c AS (SELECT * FROM l WHERE crawl_date = DATE '2026-02-12'),
p AS (SELECT * FROM l WHERE crawl_date = DATE '2026-02-05')
SELECT c.source, c.product_name, c.category, c.brand, c.price AS current_price, p.price AS prev_price,
       COALESCE(c.price - p.price, 0) AS price_change,
       CASE WHEN p.price > 0 THEN {half_up(cents("100 * (c.price - p.price)"), cents("p.price"), 1)} ELSE 0 END AS price_change_pct,
       c.ranking AS current_ranking, p.ranking AS prev_ranking,
       CASE WHEN c.ranking IS NULL THEN NULL WHEN p.ranking IS NULL THEN 0 ELSE p.ranking - c.ranking END AS ranking_change,
       c.review_count AS current_reviews, c.review_count - COALESCE(p.review_count, c.review_count) AS review_growth,
       c.avg_rating AS current_rating, p.avg_rating AS prev_rating, contains(c.brand, 'Velmora') AS is_own
FROM c LEFT JOIN p USING (source, product_name)
"""

COMPETITOR_ALERTS_SQL = f"""
WITH ch AS ({COMPETITOR_CHANGES_SQL})
SELECT source, product_name, 'rank' AS rule, CASE WHEN ranking_change > 0 THEN 'up' ELSE 'down' END AS direction,
       ranking_change::DOUBLE AS value FROM ch WHERE abs(ranking_change) >= 2
UNION ALL
SELECT source, product_name, 'price', CASE WHEN price_change > 0 THEN 'up' ELSE 'down' END, price_change::DOUBLE
FROM ch WHERE price_change <> 0
"""

SNAPSHOT_DIFF_SQL = f"""
WITH l AS {BEST_RANK_LISTINGS},
d AS (SELECT DISTINCT crawl_date FROM l ORDER BY crawl_date DESC LIMIT 2),
c AS (SELECT * FROM l WHERE crawl_date = (SELECT max(crawl_date) FROM d)),
p AS (SELECT * FROM l WHERE crawl_date = (SELECT min(crawl_date) FROM d) AND (SELECT count(*) FROM d) = 2)
SELECT c.source, c.product_name, c.brand, c.price, p.price AS prev_price, c.price - p.price AS price_change,
       CASE WHEN p.price > 0 THEN 100.0 * (c.price - p.price)::DOUBLE / p.price::DOUBLE END AS price_change_pct,
       CASE WHEN c.ranking IS NULL OR p.ranking IS NULL THEN 0 ELSE p.ranking - c.ranking END AS rank_change,
       c.review_count - p.review_count AS review_change
FROM c JOIN p USING (source, product_name)
"""

REVIEW_GROWTH_SQL = f"""
WITH l AS (SELECT * FROM {BEST_RANK_LISTINGS} x WHERE source = 'dealmarket'),
d AS (SELECT DISTINCT crawl_date FROM l ORDER BY crawl_date DESC LIMIT 2),
c AS (SELECT * FROM l WHERE crawl_date = (SELECT max(crawl_date) FROM d)),
p AS (SELECT * FROM l WHERE crawl_date = (SELECT min(crawl_date) FROM d) AND (SELECT count(*) FROM d) = 2)
SELECT c.product_name, c.brand, c.review_count AS reviews, p.review_count AS prev_reviews,
       c.review_count - p.review_count AS growth,
       row_number() OVER (ORDER BY c.review_count - p.review_count DESC, c.product_name)::INT AS position
FROM c JOIN p USING (product_name)
"""

LATEST_SNAPSHOT_SQL = f"""
WITH l AS {BEST_RANK_LISTINGS}
SELECT product_name, category, brand, price, ranking, review_count, avg_rating,
       row_number() OVER (ORDER BY ranking ASC NULLS LAST, product_name)::INT AS position
FROM l WHERE source = 'dealmarket' AND crawl_date = (SELECT max(crawl_date) FROM market_competitors)
"""

PRICE_HISTORY_SQL = f"""
SELECT product_name, list({{'crawl_date': crawl_date, 'price': price}} ORDER BY crawl_date) AS prices,
       count(*)::INT AS n_points, min(crawl_date) AS first_date, max(crawl_date) AS last_date
FROM {BEST_RANK_LISTINGS} l WHERE source = 'dealmarket' GROUP BY product_name
"""

_BANDED = f"""
b AS (
  SELECT *, min(price) OVER w AS min_price, max(price) OVER w AS max_price, count(*) OVER w AS snapshots
  FROM {BEST_RANK_LISTINGS} l WINDOW w AS (PARTITION BY source, product_name)
),
f AS (SELECT * FROM b WHERE snapshots >= 3 AND max_price - min_price > 0)"""

DISCOUNT_WINDOW_SQL = f"""
WITH {_BANDED}
SELECT source, product_name, min(min_price) AS min_price, max(max_price) AS max_price,
       max(max_price) - min(min_price) AS price_range, arg_min(crawl_date, (price, crawl_date)) AS min_date,
       min(crawl_date) FILTER (WHERE price < max_price - 0.3 * (max_price - min_price)) AS discount_start,
       max(crawl_date) FILTER (WHERE price < max_price - 0.3 * (max_price - min_price)) AS discount_end,
       max(snapshots)::BIGINT AS snapshots
FROM f GROUP BY source, product_name
"""

DISCOUNT_CALENDAR_SQL = f"""
WITH {_BANDED}
SELECT source, product_name, crawl_date, price, 100.0 * (1 - price::DOUBLE / max_price::DOUBLE) AS depth_pct
FROM f WHERE price < max_price - 0.3 * (max_price - min_price)
"""

PRICE_DRIFT_SQL = f"""
SELECT source, product_name, arg_min(price, crawl_date) AS first_price, arg_max(price, crawl_date) AS last_price,
       arg_max(price, crawl_date) - arg_min(price, crawl_date) AS drift,
       arg_max(price, crawl_date) - arg_min(price, crawl_date) < 0 AS is_cut, count(DISTINCT crawl_date)::BIGINT AS snapshots
FROM {BEST_RANK_LISTINGS} l GROUP BY source, product_name HAVING count(DISTINCT crawl_date) >= 3
"""

RANK_DRIFT_SQL = f"""
WITH o AS (
  SELECT * FROM {BEST_RANK_LISTINGS} l
  WHERE ranking IS NOT NULL AND brand IN (SELECT brand FROM brand_keywords WHERE is_own)
)
SELECT source, product_name, arg_min(brand, crawl_date) AS brand, arg_min(ranking, crawl_date) AS first_rank,
       arg_max(ranking, crawl_date) AS last_rank, arg_min(ranking, crawl_date) - arg_max(ranking, crawl_date) AS rank_gain
FROM o GROUP BY source, product_name HAVING count(*) >= 2
"""

SNAPSHOT_PROFILE_SQL = """
SELECT crawl_date, count(*) AS row_count, count(DISTINCT brand) AS brands, min(price) AS min_price, max(price) AS max_price
FROM market_competitors GROUP BY crawl_date
"""

TAG_LISTING_BRANDS_SQL = """
WITH n AS (SELECT DISTINCT product_name FROM market_competitors WHERE product_name IS NOT NULL),
m AS (
  SELECT n.product_name, arg_min(k.brand, k.priority) AS brand
  FROM n JOIN brand_keywords k ON contains(n.product_name, k.keyword) GROUP BY n.product_name
)
SELECT n.product_name, COALESCE(m.brand, 'other') AS tagged_brand FROM n LEFT JOIN m USING (product_name)
"""


def price_sales_correlation(
    listings: DataFrame, own_brands: DataFrame, fact: DataFrame, products: DataFrame, source: str = DEFAULT_SOURCE, min_weeks: int = 3
) -> DataFrame:
    """Whether a brand's weekly revenue in a category moves with the competitors' mean price there.

    ``listings`` are raw snapshots of all sources, ``fact`` current product
    sales. A listing counts once per crawl date, name and price. Both sides
    are reduced to one row per week before they meet, so the join is small.
    Pairs of brand and category with fewer than ``min_weeks`` common weeks
    are left out; ``r`` is null when either series is constant.
    """
    rivals = listings.filter((F.col("source") == source) & (F.col("price") > 0)).join(own_brands.select("brand").distinct(), "brand", "left_anti")
    offers = rivals.select("category", "crawl_date", "product_name", "price").distinct()
    prices = offers.groupBy("category", week_start("crawl_date").alias("week")).agg(
        # a quotient of whole numbers, so equal means are equal doubles
        ((F.sum("price") * 100).cast("double") / (F.count("price") * 100)).alias("x")
    )
    known = products.filter(F.col("category").isNotNull()).select("product_id", "brand", "category")
    own = fact.join(known, "product_id").groupBy("brand", "category", week_start("sale_date").alias("week")).agg(
        F.sum("revenue").cast("double").alias("y")
    )
    pairs = own.join(prices, ["category", "week"])
    return (
        pairs.groupBy("brand", "category")
        .agg(F.count(F.lit(1)).alias("weeks"), pearson(F.col("x"), F.col("y")).alias("r"), F.avg("x").alias("mean_price"))
        .filter(F.col("weeks") >= min_weeks)
    )


PRICE_SALES_CORRELATION_SQL = f"""
WITH offers AS (
  SELECT DISTINCT category, crawl_date, product_name, price FROM market_competitors
  WHERE source = 'dealmarket' AND price > 0 AND brand NOT IN (SELECT brand FROM brand_keywords WHERE is_own)
),
x AS (SELECT category, date_trunc('week', crawl_date) AS week, sum(price)::DOUBLE / count(*) AS x FROM offers GROUP BY ALL),
y AS (
  SELECT brand, category, date_trunc('week', sale_date) AS week, sum(revenue)::DOUBLE AS y
  FROM {CURRENT_PRODUCT_SALES} f JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT brand, category, count(*) AS weeks,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r, avg(x) AS mean_price
FROM x JOIN y USING (category, week) GROUP BY brand, category HAVING count(*) >= 3
"""
