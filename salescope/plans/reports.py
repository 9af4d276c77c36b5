"""Scheduled report jobs: the daily digest, weekly and monthly brand reports, and report text.

Each job writes its rows keyed by its report date as a partition and overwrites that partition dynamically: a rerun for the same
date replaces its rows and never duplicates them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import formatting as fmt
from salescope.functions.expressions import as_date
from salescope.operators import competitors, kpis, products
from salescope.operators.ranking import number_rows
from salescope.plans import loaders
from salescope.plans.sinks import job_output, write_report

DEFAULT_AS_OF = kpis.DEFAULT_AS_OF


def daily_digest(
    sales: DataFrame,
    fact: DataFrame,
    product_dim: DataFrame,
    listings: DataFrame,
    overrides: DataFrame | None,
    as_of: str | dt.date = DEFAULT_AS_OF,
    top_k: int = 5,
    kpi_alerts: DataFrame | None = None,
    comp_alerts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(digest row, KPI alert rows, competitor alert rows) of the daily run.

    The digest is one row: portfolio totals and changes, both alert counts
    (not capped), ``has_anomaly``, ``has_data``, the sorted brands present
    yesterday and the top product ids. Each part is an aggregate attached as
    a scalar subquery, so the row exists (with zeros and empty arrays) even
    for an empty day. Alert rows already computed (for example, read back
    from the alert tables) can be passed in so they are not recomputed.
    """
    d = as_date(as_of)
    y = d - dt.timedelta(days=1)
    totals = kpis.portfolio_totals(sales, d)
    if kpi_alerts is None:
        kpi_alerts = kpis.kpi_alerts(kpis.brand_wow(sales, d), overrides)
    if comp_alerts is None:
        comp_alerts = competitors.competitor_alerts(competitors.competitor_changes(listings, d))
    top = products.top_products(fact, product_dim, d, top_k)
    n_kpi = kpi_alerts.agg(F.count(F.lit(1))).scalar()
    n_comp = comp_alerts.agg(F.count(F.lit(1))).scalar()
    brands = sales.filter(F.col("sale_date") == F.lit(y)).agg(F.array_sort(F.collect_set("brand"))).scalar()
    top_ids = top.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("revenue_rank", "product_id"))), lambda x: x["product_id"])
    ).scalar()
    digest = totals.select(
        F.lit(d).alias("as_of"),
        (F.col("brand_count") > 0).alias("has_data"),
        "revenue",
        "prev_revenue",
        "orders",
        "prev_orders",
        "revenue_change_pct",
        "order_change_pct",
        n_kpi.cast("bigint").alias("kpi_alert_count"),
        n_comp.cast("bigint").alias("competitor_alert_count"),
        ((n_kpi > 0) | (n_comp > 0)).alias("has_anomaly"),
        brands.alias("brands"),
        F.coalesce(top_ids, F.array().cast("array<bigint>")).alias("top_product_ids"),
    )
    return digest, kpi_alerts, comp_alerts


def daily_report_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The scheduled daily run condensed into one digest row.

    The two alert tables are written first under ``out`` (by default a folder
    in the shared working folder), partitioned by as_of; the digest counts the
    written alert rows instead of recomputing them, is written beside them and
    read back.
    """
    d = as_date(as_of)
    sales = loaders.sales(spark, base)
    listings = loaders.listings(spark, base)
    overrides = loaders.alert_overrides(spark, base)
    root = (out or job_output(spark, "daily_report_job", base)).rstrip("/")
    kpi_alerts = kpis.kpi_alerts(kpis.brand_wow(sales, d), overrides)
    comp_alerts = competitors.competitor_alerts(competitors.competitor_changes(listings, d))
    written_kpi = write_report(kpi_alerts, f"{root}/kpi_alerts", as_of=d)
    written_comp = write_report(comp_alerts, f"{root}/competitor_alerts", as_of=d)
    digest, _, _ = daily_digest(
        sales,
        loaders.product_sales(spark, base),
        loaders.products(spark, base),
        listings,
        overrides,
        d,
        kpi_alerts=written_kpi,
        comp_alerts=written_comp,
    )
    written = write_report(digest.drop("as_of"), f"{root}/digest", as_of=d)
    return written.withColumn("as_of", F.lit(d)).select(*digest.columns)


def weekly_report_job(spark: SparkSession, base: str, end: str = kpis.DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """This week against the week before per brand, written keyed by end date (reruns replace)."""
    report = kpis.weekly_summary(loaders.sales(spark, base), end)
    out = out or job_output(spark, "weekly_report_job", base)
    return write_report(report, out, end_date=as_date(end))


def monthly_report_job(spark: SparkSession, base: str, year: int = 2026, month: int = 1, out: str | None = None) -> DataFrame:
    """One calendar month against the previous one per brand, written keyed by year and month (reruns replace)."""
    report = kpis.monthly_summary(loaders.sales(spark, base), year, month)
    out = out or job_output(spark, "monthly_report_job", base)
    return write_report(report, out, year=year, month=month)


def _numbered(parts: tuple[DataFrame, ...]) -> DataFrame:
    """Stack the lines and number them within each (report, section) by their key ``k``, a number or a text."""
    lines = None
    for part in parts:
        textual = dict(part.dtypes)["k"] == "string"
        keyed = part.select(
            "report",
            "section",
            "text",
            (F.lit(None) if textual else F.col("k")).cast("decimal(38,2)").alias("number_key"),
            (F.col("k") if textual else F.lit(None)).cast("string").alias("text_key"),
        )
        lines = keyed if lines is None else lines.unionByName(keyed)
    order = [F.col("number_key"), F.col("text_key"), F.col("text")]
    return number_rows(lines, order, ["report", "section"]).select("report", "section", F.col("position").cast("int"), "text")


def report_lines(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily, weekly and monthly report text as (report, section, position, text) lines.

    Daily: a headline with portfolio totals, one line per brand against last
    week, KPI alerts, competitor alerts, and the top products. Weekly (ending as_of - 1) and monthly (the month before
    as_of's month): one line per brand with change, ROAS and leading channels.
    """
    d = as_date(as_of)
    sales = loaders.sales(spark, base)
    digest, kpi_alerts, comp_alerts = daily_digest(
        sales,
        loaders.product_sales(spark, base),
        loaders.products(spark, base),
        loaders.listings(spark, base),
        loaders.alert_overrides(spark, base),
        d,
    )
    headline = digest.select(
        F.lit("daily").alias("report"),
        F.lit("summary").alias("section"),
        F.concat_ws(
            " ",
            F.lit("Revenue"),
            fmt.won_units("revenue"),
            fmt.signed_pct("revenue_change_pct"),
            F.lit("| Orders"),
            fmt.thousands("orders"),
            fmt.signed_pct("order_change_pct"),
            F.lit("| Alerts"),
            (F.col("kpi_alert_count") + F.col("competitor_alert_count")).cast("string"),
        ).alias("text"),
        F.lit(0).alias("k"),
    )
    wow = kpis.brand_wow(sales, d)
    breakdown = kpis.brand_kpis(sales, d).select("brand", "channel_breakdown")
    brand_lines = wow.join(breakdown, "brand", "left").select(
        F.lit("daily").alias("report"),
        F.lit("brands").alias("section"),
        F.concat_ws(
            " ",
            F.col("brand"),
            fmt.won_units("revenue"),
            fmt.arrow("revenue_change_pct"),
            fmt.signed_pct("revenue_change_pct"),
            F.concat(F.lit("ROAS "), F.format_number(F.col("roas"), 2)),
            F.concat(F.lit("("), fmt.breakdown_text("channel_breakdown", 2), F.lit(")")),
        ).alias("text"),
        (-F.col("revenue")).alias("k"),
    )
    alert_lines = kpi_alerts.select(
        F.lit("daily").alias("report"),
        F.lit("kpi_alerts").alias("section"),
        F.concat_ws(" ", F.upper("severity"), F.col("brand"), F.col("rule"), fmt.signed_pct("change_pct")).alias("text"),
        F.concat_ws("|", "brand", "rule").alias("k"),
    )
    comp_lines = comp_alerts.select(
        F.lit("daily").alias("report"),
        F.lit("competitor_alerts").alias("section"),
        F.concat_ws(" ", F.col("source"), F.col("product_name"), F.col("rule"), F.col("direction"), F.col("value").cast("string")).alias(
            "text"
        ),
        F.concat_ws("|", "source", "product_name", "rule").alias("k"),
    )
    top = products.top_products(loaders.product_sales(spark, base), loaders.products(spark, base), d)
    top_lines = top.select(
        F.lit("daily").alias("report"),
        F.lit("top_products").alias("section"),
        F.concat_ws(
            " ",
            F.concat(F.col("revenue_rank").cast("string"), F.lit(".")),
            F.col("product_name"),
            fmt.won_units("revenue"),
            F.concat(F.col("share_pct").cast("string"), F.lit("%")),
        ).alias("text"),
        F.col("revenue_rank").alias("k"),
    )
    week = kpis.weekly_summary(sales, d - dt.timedelta(days=1))
    week_lines = week.select(
        F.lit("weekly").alias("report"),
        F.lit("brands").alias("section"),
        F.concat_ws(
            " ",
            F.col("brand"),
            fmt.won_units("revenue"),
            fmt.signed_pct("revenue_change_pct"),
            F.concat(F.lit("ROAS "), F.col("roas").cast("string")),
            F.concat(F.lit("best "), F.col("best_channel")),
            F.concat(F.lit("worst "), F.col("worst_channel")),
            F.concat(F.lit("("), fmt.breakdown_text("breakdown", 3), F.lit(")")),
        ).alias("text"),
        (-F.col("revenue")).alias("k"),
    )
    prev_month = d.replace(day=1) - dt.timedelta(days=1)
    month = kpis.monthly_summary(sales, prev_month.year, prev_month.month)
    month_lines = month.select(
        F.lit("monthly").alias("report"),
        F.lit("brands").alias("section"),
        F.concat_ws(
            " ",
            F.col("brand"),
            fmt.won_units("revenue"),
            fmt.signed_pct("revenue_change_pct"),
            F.concat(F.lit("ROAS "), F.col("roas").cast("string")),
            F.concat(F.lit("("), fmt.breakdown_text("breakdown", 3), F.lit(")")),
        ).alias("text"),
        (-F.col("revenue")).alias("k"),
    )
    return _numbered((headline, brand_lines, alert_lines, comp_lines, top_lines, week_lines, month_lines))
