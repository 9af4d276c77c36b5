"""Table shaping used by loads and reports: windows of recent days, period
filters, type coercion, defaults, leaderboards and unions of feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salescope.functions.expressions import as_date


def recent_window(df: DataFrame, date_col: str, days: int, end: str | dt.date | None = None) -> DataFrame:
    """Rows of the last ``days`` days ending at ``end`` (inclusive).

    Without ``end`` the newest date of the table is used, as a scalar
    subquery, so the bound is computed once and pushed down as a predicate.
    """
    if end is not None:
        hi = F.lit(as_date(end))
    else:
        hi = df.agg(F.max(date_col)).scalar()
    return df.filter((F.col(date_col) <= hi) & (F.col(date_col) >= F.date_sub(hi, days - 1)))


def filter_period(
    df: DataFrame, start: str | dt.date, end: str | dt.date | None = None, positive: str | None = None, date_col: str = "sale_date"
) -> DataFrame:
    """One day (``end`` omitted) or an inclusive range; optionally only rows with ``positive`` > 0."""
    lo = as_date(start)
    hi = as_date(end) if end is not None else lo
    out = df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    if positive:
        out = out.filter(F.col(positive) > 0)
    return out


NULLABLE_MEASURES = ("ranking", "avg_rating", "trend_value", "avg_order_value", "bounce_rate")


def coerce_types(df: DataFrame, schema: T.StructType, keep_null: Sequence[str] = NULLABLE_MEASURES) -> DataFrame:
    """Cast loosely typed columns (e.g. strings from JSON) to ``schema``.

    Dates and timestamps are parsed; a numeric value that does not parse
    becomes 0, except the columns in ``keep_null`` (rank, rating and other
    optional measures), which stay null. Missing columns are added as null.
    """
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name).try_cast(field.dataType)
        numeric = isinstance(field.dataType, (T.DecimalType, T.LongType, T.IntegerType, T.DoubleType))
        if numeric and field.name not in keep_null:
            value = F.coalesce(value, F.lit(0).cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, schema: T.StructType, now: dt.datetime | None = None, no_default: Sequence[str] = ("price",)) -> DataFrame:
    """Fill omitted or null measures with 0 and stamp ``created_at`` and ``updated_at``.

    Numeric columns default to 0 except those in ``no_default``. Existing
    ``created_at`` values are kept; ``updated_at`` is always refreshed.
    """
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    out = df
    for field in schema.fields:
        numeric = isinstance(field.dataType, (T.DecimalType, T.LongType, T.IntegerType, T.DoubleType))
        if field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
        if numeric and field.name not in no_default:
            out = out.withColumn(field.name, F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType)))
    created = F.coalesce(F.col("created_at"), stamp) if "created_at" in out.columns else stamp
    return out.withColumns({"created_at": created.cast("timestamp"), "updated_at": stamp.cast("timestamp")})


def leaderboard(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k), numbered 1 to k.

    Give null order explicitly (``asc_nulls_last`` and so on) where nulls can occur.
    """
    head = df.orderBy(*order).limit(k)
    # at most k rows remain: numbering them in one task is cheap
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Concatenate normalised records of several feeds by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
