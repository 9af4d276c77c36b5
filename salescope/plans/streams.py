"""Streaming jobs over the feeds under ``base``, keeping their tables in the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import loaders
from salescope.session import work_dir
from salescope.sources.tables import table_path
from salescope.streaming import incremental


def _folder(spark: SparkSession, job: str, base: str) -> str:
    tag = hashlib.sha1(base.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


def incremental_listing_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the listing feed incrementally; reruns resume from the stream checkpoint."""
    root = folder or _folder(spark, "incremental_listing_ingest", base)
    return incremental.incremental_listing_ingest(
        spark, table_path(base, "market_competitors"), f"{root}/table", f"{root}/checkpoint"
    )


def incremental_alerts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Maintain current sales rows and daily alert rows incrementally; reruns resume from the stream checkpoint."""
    root = folder or _folder(spark, "incremental_alerts", base)
    return incremental.incremental_alerts(
        spark,
        table_path(base, "brand_daily_sales"),
        f"{root}/current",
        f"{root}/alerts",
        f"{root}/checkpoint",
        loaders.alert_overrides(spark, base),
    )
