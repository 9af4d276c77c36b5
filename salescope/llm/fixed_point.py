"""Vectors as whole numbers, on which sums and products are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def fixed_point(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and the ``embedding`` as ``vector`` of whole numbers floor(scale * x) + shift.

    Vectors that are null or empty, hold null or non-finite components, or are of
    another length than most are left out.
    """
    values = F.col("embedding").cast("array<double>")
    whole = vectors.select("vec_id", values.alias("vector")).where(complete(F.col("vector")))
    lengths = whole.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    rows = whole.where(F.size("vector") == (lengths.length if lengths else 0))
    return rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale) + F.lit(shift).cast("long")).alias("vector"))
