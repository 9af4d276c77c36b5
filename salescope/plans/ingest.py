"""Collection and data-quality jobs: parse stored payloads, merge them into tables, audit loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salescope.operators import brand_tags, quality
from salescope.plans import loaders
from salescope.plans.published import publish
from salescope.plans.sinks import job_output, write_table, write_whole
from salescope.sources import listings as src
from salescope.sources import trend_payloads as tp
from salescope.sources.tables import read_table, table_path


def html_listings(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    return src.html_listings(read_table(spark, base, "search_pages"), top_n)


def json_listings(spark: SparkSession, base: str) -> DataFrame:
    return src.json_listings(read_table(spark, base, "shop_responses"))


def flatten_trends(spark: SparkSession, base: str) -> DataFrame:
    return tp.flatten_trends(read_table(spark, base, "trend_responses"), read_table(spark, base, "keyword_catalog"))


def trend_collect_counts(spark: SparkSession, base: str) -> DataFrame:
    """Results parsed, matched to the keyword catalog and dropped, per source."""
    return tp.result_counts(read_table(spark, base, "trend_responses"), read_table(spark, base, "keyword_catalog"))


def trend_collect_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the flattened trend responses into the trend table on its five-column key.

    The merged table is published partitioned by trend_date at ``out`` (by
    default a folder in the shared working folder) and read back. How many
    results were parsed, matched and dropped is written beside it.
    """
    merged = tp.merge_trends(read_table(spark, base, "search_trends"), flatten_trends(spark, base))
    out = out or job_output(spark, "trend_collect_job", base)
    table = publish(merged, out, "trend_date")
    write_table(trend_collect_counts(spark, base), f"{out.rstrip('/')}_counts")
    return table


def listing_items(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """Parsed items of both feeds with their whole names and failure flag, in the listing layout (brand not yet tagged)."""
    html = src.html_items(read_table(spark, base, "search_pages"), top_n, max_name=None).withColumn("mall", F.lit(None).cast("string"))
    js = src.json_items(read_table(spark, base, "shop_responses"), max_name=None)
    return html.unionByName(js)


def load_audit(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    return quality.load_audit(listing_items(spark, base, top_n))


def tagged_listings(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Brand-tagged listing rows of parsed items; an untagged shop item falls back to its mall name.

    Brands are looked for in the whole name, which is cut to the listing table's length afterwards.
    """
    items = items.filter(~F.col("failed"))
    tags = brand_tags.tag_brands(items, rules)
    tagged = items.join(tags, "product_name", "left")
    brand = F.when((F.col("tagged_brand") == "other") & F.col("mall").isNotNull(), F.col("mall")).otherwise(F.col("tagged_brand"))
    return tagged.select(
        "crawl_date", "source", "category", F.substring("product_name", 1, src.MAX_NAME).alias("product_name"), brand.alias("brand"), "price", "ranking", "review_count", "avg_rating"
    )


def listing_collect_job(spark: SparkSession, base: str, out: str | None = None, top_n: int = 10) -> DataFrame:
    """The weekly collection run: parse both feeds, tag brands, drop invalid rows and upsert into the listing table.

    The upserted listing table is published partitioned by crawl_date at ``out``
    (by default a folder in the shared working folder), the load audit beside
    it, and read back.
    """
    items = listing_items(spark, base, top_n).checkpoint(eager=True)
    new = tagged_listings(items, loaders.brand_keywords(spark, base)).filter(
        F.col("product_name").isNotNull() & F.col("price").isNotNull() & F.col("crawl_date").isNotNull()
    )
    out = out or job_output(spark, "listing_collect_job", base)
    table = publish(quality.upsert_listings(loaders.raw_listings(spark, base), new), out, "crawl_date")
    write_table(quality.load_audit(items), f"{out.rstrip('/')}_audit")
    return table


def sales_load_job(spark: SparkSession, base: str, out: str | None = None, loaded: str | None = None) -> DataFrame:
    """Load the raw sales feed into the clean sales table: defaults filled, invalid rows rejected, newest version per key.

    The table is published partitioned by sale_date at ``out``, the rejected
    rows with their reasons to ``<out>_rejected`` and the numbers of rows read,
    loaded and rejected to ``<out>_counts``. ``loaded`` names the table of an
    earlier load to merge with, in a folder other than ``out``.
    """
    out = (out or job_output(spark, "sales_load_job", base)).rstrip("/")
    # read with the file's own types: a feed may carry text columns
    feed = spark.read.parquet(table_path(base, "brand_daily_sales"))
    table, _ = quality.clean_sales(feed, spark.read.parquet(loaded) if loaded else None)
    table = publish(table, out, "sale_date")
    # Rows are counted while the rejected ones are written: one stage without a shuffle, whose tasks count once, whatever fails.
    read, kept_out = Observation(), Observation()
    _, rejected = quality.clean_sales(feed.observe(read, F.count(F.lit(1)).alias("rows")))
    write_table(rejected.observe(kept_out, F.count(F.lit(1)).alias("rows")), f"{out}_rejected")
    counts = (read.get["rows"], read.get["rows"] - kept_out.get["rows"], kept_out.get["rows"])
    write_table(spark.createDataFrame([counts], "rows_read long, rows_loaded long, rows_rejected long"), f"{out}_counts")
    return table


def sales_constraint_violations(spark: SparkSession, base: str, quarantine_out: str | None = None) -> DataFrame:
    """Violations per table and rule; the violating rows are written to a quarantine table partitioned by table and rule."""
    counts, quarantine = quality.sales_constraint_violations(
        read_table(spark, base, "brand_daily_sales"), read_table(spark, base, "product_daily_sales"), read_table(spark, base, "products")
    )
    write_whole(quarantine, quarantine_out or job_output(spark, "sales_quarantine", base), "table_name", "rule", rebalance=False)
    rows = [(name, rule, found.get[rule], found.get["rows"]) for name, found in counts.items() for rule in quality.RULES[name]]
    return spark.createDataFrame(rows, "table_name string, rule string, violations long, row_count long")
