"""Typed scans of the input tables.

Tables are stored as Parquet under one folder, ``<base>/<name>.parquet``
(a file or a directory of part files, possibly partitioned). Each scan applies
the explicit schema from :mod:`salescope.schemas`; Catalyst then prunes
columns and pushes date predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema.

    ``fmt`` may be ``parquet``, ``json`` or ``csv``; the schema is the same.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    if fmt == "json":
        return reader.json(f"{base.rstrip('/')}/{name}.json")
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{base.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {fmt!r}")


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None) -> DataFrame:
    """Read a table from a database and conform it to the declared schema."""
    from pyspark.sql import functions as F

    schema = schemas.TABLES[name]
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
