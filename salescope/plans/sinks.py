"""Table writes: partitioned overwrites and keyed replacement.

Parquet has no MERGE, so a job that must replace the rows of one report key
writes that key as its own partition and overwrites partitions dynamically:
a rerun for the same key replaces it, other keys stay untouched. This assumes
one writer per table, as scheduled jobs have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, *partition_cols: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    With ``mode='overwrite'`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), so reruns are idempotent.

    Rows are rebalanced on the partition columns first: adaptive execution
    then writes few files per partition value, and still splits a partition
    value that holds a large share of the rows across several tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_report(df: DataFrame, path: str, **key) -> DataFrame:
    """Write ``df`` as the whole report of one key, and read it back.

    The report has a folder of its own (``<path>/<name>=<value>/...``), so a
    rerun replaces all of its rows, also when it has none to write.
    """
    folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in key.items())])
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_whole(df: DataFrame, path: str, *partition_cols: str, rebalance: bool = True) -> None:
    """Write ``df`` as the whole partitioned table: partitions that it lacks are gone afterwards.

    Without ``rebalance``, rows are written by the tasks that compute them, so that these can count them too.
    """
    (df.hint("rebalance", *partition_cols) if rebalance else df).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Create, replace or append to a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def job_output(spark, job: str, base: str) -> str:
    """Default output folder of ``job`` over the tables under ``base``: inside the shared working folder."""
    import hashlib

    from salescope.session import work_dir

    return f"{work_dir(spark)}/{job}/{hashlib.sha1(base.encode()).hexdigest()[:12]}"
