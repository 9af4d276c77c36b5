"""The full market run: new listings into the listing table, then what changed since the crawl before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import brand_tags, quality
from salescope.operators.current import LISTING_KEY
from salescope.plans import loaders
from salescope.plans.ingest import listing_items
from salescope.plans.published import publish
from salescope.plans.sinks import job_output, write_table
from salescope.schemas import MARKET_COMPETITORS
from salescope.sources.listings import MAX_NAME

COLUMNS = [field.name for field in MARKET_COMPETITORS.fields]


def new_listings(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Parsed items as listing rows, with the brand of the first rule that the whole title matches, else the mall's name."""
    good = items.filter(~F.col("failed"))
    tagged = good.join(brand_tags.tag_brands(good, rules, fallback=""), "product_name", "left")
    brand = F.coalesce(F.nullif("tagged_brand", F.lit("")), F.nullif("mall", F.lit("")), F.lit("other"))
    return tagged.withColumns({"brand": brand, "product_name": F.substring("product_name", 1, MAX_NAME)}).select(*COLUMNS)


def _place(*columns: str) -> Column:
    """Order by the columns, nulls last."""
    return F.struct(*(field for c in columns for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def merge_listings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each (crawl_date, source, product_name): a new one before a stored one, then the best ranked.

    A listing that was stored keeps its category. Merging the same rows again
    changes nothing.
    """
    both = stored.select(*COLUMNS, F.lit(1).alias("_stored")).unionByName(new.select(*COLUMNS, F.lit(0).alias("_stored")))
    order = _place("ranking", "price", "review_count", "brand", "avg_rating", "category")
    found = both.groupBy(*LISTING_KEY).agg(
        F.min(F.struct("_stored", order.alias("row"))).alias("best"), F.min(F.when(F.col("_stored") == 1, order)).alias("old")
    )
    values = {c: F.col(f"best.row.{c}") for c in COLUMNS if c not in LISTING_KEY}
    values["category"] = F.coalesce("old.category", values["category"])
    return found.select(*(values[c].alias(c) if c in values else F.col(c) for c in COLUMNS))


def changes_since_last_crawl(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """The newest crawl's listings beside the same ones of the crawl before."""
    dates = [r[0] for r in listings.select("crawl_date").distinct().orderBy(F.desc("crawl_date")).limit(2).collect()]
    newest, before = [*dates, None, None][:2]
    now = listings.filter(F.col("crawl_date") == F.lit(newest))
    last = listings.filter(F.col("crawl_date") == F.lit(before)).select(
        "source", "product_name", F.col("price").alias("_price"), F.col("ranking").alias("_ranking"), F.col("review_count").alias("_reviews"), F.lit(True).alias("_seen")
    )
    own = rules.filter("is_own").select("brand", F.lit(True).alias("is_own")).distinct()
    return (
        now.join(last, ["source", "product_name"], "left")
        .join(own, "brand", "left")
        .select(
            "source",
            "product_name",
            "brand",
            F.coalesce("is_own", F.lit(False)).alias("is_own"),
            "price",
            "ranking",
            "review_count",
            (F.col("price") - F.col("_price")).cast("decimal(13,2)").alias("price_change"),
            F.when(F.col("_seen"), F.coalesce(F.col("_ranking") - F.col("ranking"), F.lit(0).cast("bigint"))).alias("rank_change"),
            (F.col("review_count") - F.col("_reviews")).alias("review_growth"),
        )
    )


def market_refresh_job(spark: SparkSession, base: str, out: str | None = None, source: str | None = None, top_n: int = 10) -> DataFrame:
    """Load the collected pages and responses, then report every current listing with its changes.

    The merged listing table is published at ``out``; how many items were loaded
    and how many failed is written to ``<out>_counts``. ``source`` limits the
    load to one of the feeds.
    """
    out = (out or job_output(spark, "market_refresh_job", base)).rstrip("/")
    items = listing_items(spark, base, top_n)
    if source is not None:
        items = items.filter(F.col("source") == source)
    items = items.checkpoint(eager=True)
    rules = loaders.brand_keywords(spark, base)
    table = publish(merge_listings(loaders.raw_listings(spark, base), new_listings(items, rules)), out, "crawl_date")
    write_table(quality.load_audit(items), f"{out}_counts")
    return changes_since_last_crawl(table, rules)
