"""Scans, stored intermediate tables and Arrow batch helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import work_dir

#: Bytes of text that a task holds as one block of arrays.
BLOCK_BYTES = 2 << 20


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The column's whole text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


#: Bytes of rows that Spark hands to a Python worker at once. Its own default holds tens of MB several times over in each task.
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of ``BATCH_BYTES`` from now on, unless the session's own setting was changed."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) in ("64MB", "67108864", "67108864b"):
        spark.conf.set(name, str(BATCH_BYTES))


#: Tables written inside ``passing_tables``, for each block that is open.
_passing: list[list[str]] = []


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before, and several readers share one computation. ``keep`` leaves the
    table when the block of ``passing_tables`` around it ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    use_small_batches(spark)
    df.write.parquet(path)
    if _passing and not keep:
        _passing[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when it ends; what is computed from them must be written by then."""
    _passing.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _passing.pop()):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a number in column ``key`` that is unique to each row and the same in every scan.

    It is the row's place in its file. Rows that don't come straight from files
    are stored first.
    """
    use_small_batches(docs.sparkSession)
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.withColumns({f"{key}_file": place["file_path"], f"{key}_place": place["row_index"]})
    except AnalysisException:
        return keyed(stored(docs, "keyed-rows"), key)
    # One row for each file.
    paths = sorted(r[0] for r in placed.select(f"{key}_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), f"{key}_number long, {key}_file string")
    number = F.shiftleft(F.col(f"{key}_number"), 40) + F.col(f"{key}_place")
    return placed.join(F.broadcast(files), f"{key}_file").select(*(F.col(f"`{c}`") for c in docs.columns), number.alias(key))


def bucket_count(spark: SparkSession) -> int:
    """How many buckets packed rows are dealt into: several for each shuffle partition."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of rows of about ``limit`` bytes: (first row, texts)."""
    texts = batch.column(column)
    first, held, size = 0, [], 0
    for i in range(batch.num_rows):
        text = texts[i].as_py()
        held.append(text)
        size += len(text)
        if size >= limit:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
