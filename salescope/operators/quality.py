"""Data-quality rules, load audits and keyed upserts of listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.shaping import coerce_types
from salescope.schemas import BRAND_DAILY_SALES, CHANNEL_CODES

SALES_MEASURES = ["revenue", "orders", "quantity_sold", "visitors", "conversion_rate", "ad_spend", "roas"]
SALES_KEY = ["sale_date", "brand", "channel"]
PRODUCT_SALES_KEY = ["sale_date", "product_id"]


def with_repeated_flag(df: DataFrame, key: list[str], out: str = "_dup") -> DataFrame:
    """Add ``out`` = the row's key occurs more than once.

    Counts per key are a partial-plus-final aggregate (repeats collapse
    map-side); only repeated keys are joined back, and adaptive execution
    splits the join if one key holds a large share of the rows.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*key, F.lit(True).alias(out))
    return df.join(repeated, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def sales_violations(sales: DataFrame) -> DataFrame:
    """Raw sales rows tagged with the rules they break (``rules`` array; empty when clean)."""
    tagged = with_repeated_flag(sales, SALES_KEY).select(*sales.columns, "_dup")
    rules = F.array_compact(
        F.array(
            F.when(~F.col("channel").isin(list(CHANNEL_CODES)), F.lit("channel_enum")),
            F.when(F.greatest(*[F.col(c).isNull() for c in ["visitors", "ad_spend", "conversion_rate", "roas"]]), F.lit("null_measure")),
            F.when(F.coalesce(F.greatest(*[F.col(c) < 0 for c in SALES_MEASURES]), F.lit(False)), F.lit("negative")),
            F.when(F.col("_dup"), F.lit("duplicate_key")),
        )
    )
    return tagged.withColumn("rules", rules).drop("_dup")


def product_sales_violations(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Raw product sales rows tagged with orphan and duplicate-key rules."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    tagged = with_repeated_flag(fact, PRODUCT_SALES_KEY).join(known, "product_id", "left")
    rules = F.array_compact(
        F.array(
            F.when(F.col("_known").isNull(), F.lit("orphan_product")),
            F.when(F.col("_dup"), F.lit("duplicate_key")),
        )
    )
    return tagged.withColumn("rules", rules).drop("_known", "_dup").select(*fact.columns, "rules")


def product_violations(products: DataFrame) -> DataFrame:
    tagged = with_repeated_flag(products, ["sku"]).select(*products.columns, "_dup")
    return tagged.withColumn("rules", F.array_compact(F.array(F.when(F.col("_dup"), F.lit("duplicate_sku"))))).drop("_dup")


RULES = {
    "brand_daily_sales": ["channel_enum", "null_measure", "negative", "duplicate_key"],
    "product_daily_sales": ["orphan_product", "duplicate_key"],
    "products": ["duplicate_sku"],
}


def sales_constraint_violations(sales: DataFrame, fact: DataFrame, products: DataFrame) -> tuple[dict[str, Observation], DataFrame]:
    """(counts per table, rows to quarantine as (table_name, rule, row JSON)).

    The counts are there once the quarantined rows have been written: ``rows``
    of the table, and the rows that break each of its ``RULES``.
    """
    tagged = {
        "brand_daily_sales": sales_violations(sales),
        "product_daily_sales": product_sales_violations(fact, products),
        "products": product_violations(products),
    }
    counts = {name: Observation() for name in tagged}
    quarantine = None
    for name, df in tagged.items():
        broken = [F.count(F.when(F.array_contains("rules", rule), F.lit(1))).alias(rule) for rule in RULES[name]]
        seen = df.observe(counts[name], F.count(F.lit(1)).alias("rows"), *broken)
        payload = F.to_json(F.struct(*[F.col(x) for x in df.columns if x != "rules"]))
        q = seen.filter(F.size("rules") > 0).select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule"), payload.alias("row"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    return counts, quarantine


MAX_BRAND = 20


def clean_sales(feed: DataFrame, loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean sales table, rejected rows with their ``reasons``) of a raw sales feed, whose columns may be text.

    Measures that are missing or cannot be read become 0. A row is rejected
    when a date cannot be read, its channel is not a listed code or its brand
    is missing or too long. Of a key's valid rows the newest gives all
    measures; ``created_at`` is the earliest load stamp. ``loaded`` is the
    table of an earlier load to merge with: parts may come in any order, and
    more than once.
    """
    raw = F.to_json(F.struct(*[F.col(c) for c in feed.columns]))
    typed = coerce_types(feed.withColumn("_raw", raw), T.StructType([*BRAND_DAILY_SALES.fields, T.StructField("_raw", T.StringType())]))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("sale_date").isNull() | F.col("updated_at").isNull(), F.lit("date")),
            F.when(~F.coalesce(F.col("channel").isin(list(CHANNEL_CODES)), F.lit(False)), F.lit("channel")),
            F.when(F.coalesce(F.length("brand") > MAX_BRAND, F.lit(True)), F.lit("brand")),
        )
    )
    measures = [F.coalesce(F.col(c), F.lit(0)).cast(BRAND_DAILY_SALES[c].dataType).alias(c) for c in SALES_MEASURES]
    checked = typed.withColumn("reasons", reasons)
    # rejected rows are kept as they arrived
    rejected = checked.filter(F.size("reasons") > 0).select("reasons", F.col("_raw").alias("row"))
    valid = checked.filter(F.size("reasons") == 0).select(*SALES_KEY, *measures, F.col("updated_at").alias("created_at"), "updated_at")
    if loaded is not None:
        valid = valid.unionByName(loaded.select(valid.columns))
    newest = [F.max_by(c, "updated_at").alias(c) for c in SALES_MEASURES]
    table = valid.groupBy(*SALES_KEY).agg(*newest, F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
    return table, rejected


CLEAN_SALES_SQL = f"""
SELECT sale_date, brand, channel, arg_max(revenue, updated_at) AS revenue, arg_max(orders, updated_at) AS orders,
       arg_max(quantity_sold, updated_at) AS quantity_sold, arg_max(COALESCE(visitors, 0), updated_at) AS visitors,
       arg_max(COALESCE(conversion_rate, 0), updated_at) AS conversion_rate, arg_max(COALESCE(ad_spend, 0), updated_at) AS ad_spend,
       arg_max(COALESCE(roas, 0), updated_at) AS roas, min(updated_at) AS created_at, max(updated_at) AS updated_at
FROM brand_daily_sales
WHERE channel IN ({", ".join(f"'{c}'" for c in CHANNEL_CODES)}) AND length(brand) <= {MAX_BRAND}
GROUP BY sale_date, brand, channel
"""


def load_audit(items: DataFrame) -> DataFrame:
    """Per (source, crawl_date): items parsed, items failed, total, and whether the load is good (no failures)."""
    agg = items.groupBy("source", "crawl_date").agg(
        F.count(F.when(~F.col("failed"), F.lit(1))).cast("bigint").alias("parsed"),
        F.count(F.when(F.col("failed"), F.lit(1))).cast("bigint").alias("failed"),
    )
    return agg.withColumns({"total": F.col("parsed") + F.col("failed"), "good": F.col("failed") == 0}).select(
        "source", "crawl_date", "parsed", "failed", "total", "good"
    )


LISTING_KEY = ["crawl_date", "source", "product_name"]
LISTING_UPDATES = ["brand", "price", "ranking", "review_count", "avg_rating"]


def upsert_listings(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new listing keys and update existing ones.

    Updates are first reduced to one per key (best rank, nulls last). A
    matched key takes brand, price, ranking, review_count and avg_rating from
    the update (a new null overwrites) and keeps its category. Keys are
    (crawl_date, source, product_name); the table is reduced the same way, so
    applying the same updates twice gives the same table.
    """
    from salescope.operators.current import best_rank_listings

    cols = ["crawl_date", "source", "category", "product_name", "brand", "price", "ranking", "review_count", "avg_rating"]
    new = best_rank_listings(updates.select(*cols))
    old = best_rank_listings(target.select(*cols))
    joined = old.alias("o").join(new.alias("n"), LISTING_KEY, "full_outer")
    matched = F.col("n.price").isNotNull() | F.col("n.brand").isNotNull()
    out = [F.coalesce(F.col("o.category"), F.col("n.category")).alias("category")]
    for c in LISTING_UPDATES:
        out.append(F.when(matched, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return joined.select(*LISTING_KEY, *out).select(*cols)


SALES_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY sale_date, brand, channel) AS k FROM brand_daily_sales),
p AS (SELECT *, count(*) OVER (PARTITION BY sale_date, product_id) AS k,
             product_id IN (SELECT product_id FROM products) AS known FROM product_daily_sales),
q AS (SELECT *, count(*) OVER (PARTITION BY sku) AS k FROM products)
SELECT 'brand_daily_sales' AS table_name, 'channel_enum' AS rule,
       count(*) FILTER (WHERE channel NOT IN ({", ".join(f"'{c}'" for c in CHANNEL_CODES)}))::BIGINT AS violations, count(*)::BIGINT AS row_count FROM s
UNION ALL SELECT 'brand_daily_sales', 'null_measure',
       count(*) FILTER (WHERE visitors IS NULL OR ad_spend IS NULL OR conversion_rate IS NULL OR roas IS NULL), count(*) FROM s
UNION ALL SELECT 'brand_daily_sales', 'negative',
       count(*) FILTER (WHERE COALESCE(revenue < 0 OR orders < 0 OR quantity_sold < 0 OR visitors < 0 OR conversion_rate < 0
                                        OR ad_spend < 0 OR roas < 0, FALSE)), count(*) FROM s
UNION ALL SELECT 'brand_daily_sales', 'duplicate_key', count(*) FILTER (WHERE k > 1), count(*) FROM s
UNION ALL SELECT 'product_daily_sales', 'orphan_product', count(*) FILTER (WHERE NOT known), count(*) FROM p
UNION ALL SELECT 'product_daily_sales', 'duplicate_key', count(*) FILTER (WHERE k > 1), count(*) FROM p
UNION ALL SELECT 'products', 'duplicate_sku', count(*) FILTER (WHERE k > 1), count(*) FROM q
"""
