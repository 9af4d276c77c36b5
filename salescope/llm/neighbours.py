"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (sign flips and Hadamard transforms) turns each unit
vector, and its bucket is the nearest signed axis. Several such tables are
kept. A query looks into the buckets of its nearest few axes in every table
(multiprobe), and the vectors found there are ranked by exact distance.

Directions alone don't tell which of two vectors of different length is nearer, so
buckets hold vectors of similar length (a band) only. A query first looks into its
own band. The last distance found there tells which other bands can hold nearer
vectors, and how close in direction those must be: where they must be close, their
buckets are probed in the same way, else all buckets of one table are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.support import read_input, stored

TABLES = 16
PROBES = 5
ROTATIONS = 3
#: The longest vectors of a band are this many times as long as its shortest.
BAND_RATIO = 1.25
#: Cosine with the query from which on the probed buckets find most vectors.
NEAR_COSINE = 0.3
#: Bucket numbers of a band are below two to this power.
BAND_SHIFT = 40
#: Vectors of one bucket that a task compares at once; larger buckets are dealt into several parts.
PART_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def length(vector: Column) -> Column:
    """The Euclidean length, without overflow of squares."""
    return F.aggregate(vector, F.lit(0.0), F.hypot)


def least_cosine(size: Column, band: Column, distance: Column) -> Column:
    """The smallest cosine that a vector of the band has with a query of length ``size`` if it is within ``distance``; over 1 if none can be."""
    shortest, longest = (F.pow(F.lit(BAND_RATIO), band + half) / size for half in (-0.5, 0.5))
    reach = distance / size
    at = F.least(F.greatest(F.sqrt(F.greatest(1 - reach * reach, F.lit(0.0))), shortest), longest)
    return (1 + at * at - reach * reach) / (2 * at)


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation, up to scale; the width must be a power of two."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, vectors.shape[1]))
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(vectors), -1)
            step *= 2
    return vectors


def buckets(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Numbers of the nearest ``probes`` buckets of each vector in each table, one row for each vector."""
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = np.pad(unit / np.linalg.norm(unit, axis=1, keepdims=True), ((0, 0), (0, width - vectors.shape[1])))
    out = []
    for table in range(tables):
        turned = rotate(unit, table)
        axes = np.concatenate([turned, -turned], axis=1)
        out.append(np.argsort(-axes, axis=1, kind="stable")[:, :probes] + table * 2 * width)
    return np.concatenate(out, axis=1)


def _deal(tables: int, probes: int, parts: int, everywhere: bool):
    """Rows of (bucket, part, id, vector): one part of a bucket for a candidate, all parts for a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids = batch.column("vec_id").slice(at, 1000).to_numpy()
                vectors = np.array(batch.column("vector").slice(at, 1000).to_pylist(), np.float64)
                found = buckets(vectors, tables, probes)
                found += batch.column("band").slice(at, 1000).to_numpy()[:, None] << BAND_SHIFT
                data = np.array([v.tobytes() for v in vectors], object)
                row = np.repeat(np.arange(len(ids)), found.shape[1] * (parts if everywhere else 1))
                bucket = np.repeat(found.ravel(), parts) if everywhere else found.ravel()
                part = np.tile(np.arange(parts), found.size) if everywhere else ids[row] % parts
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array(bucket, pa.int64()), "part": pa.array(part, pa.int64()), "vec_id": pa.array(ids[row], pa.int64()), "vector": pa.array(data[row], pa.binary())}
                )

    return run


def _rank(count: int):
    """The nearest ``count`` candidates of each query in one part of a bucket."""

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        return ids, np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(len(ids), -1)

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            (asked, wanted), (ids, vectors) = matrix(queries), matrix(candidates)
            for query, vector in zip(asked, wanted):
                distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                if len(ids) > count:
                    near = np.flatnonzero(distance <= np.partition(distance, count)[count])
                else:
                    near = np.arange(len(ids))
                near = near[np.lexsort((ids[near], distance[near]))][:count]
                near = near[ids[near] != query]
                out.append((np.full(len(near), query), ids[near], distance[near]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def search(vectors: DataFrame, queries: DataFrame, count: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The nearest ``count`` rows of ``vectors`` found for each row of ``queries``, other than the query itself.

    Both have ``vec_id`` and ``embedding``. Nearness is the smallest Euclidean
    distance in double precision, ties going to the smaller id. Vectors that are
    null, zero, of another width than most, or hold null or non-finite components
    take no part. Queries that find too few vectors in their own buckets are
    compared with all. Returns ``query_id, rank, vec_id, score``.
    """
    band = F.round(F.log(F.col("length")) / float(np.log(BAND_RATIO))).cast("long")

    def flat(df: DataFrame) -> DataFrame:
        whole = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        return whole.withColumn("length", length(F.col("vector"))).withColumn("band", band)

    rows, sought = flat(vectors), flat(queries)
    # One row for each width and band, of which doubles allow a few thousand.
    groups = rows.groupBy(F.size("vector").alias("width"), "band").agg(F.count("*").alias("n")).collect()
    totals: dict[int, int] = {}
    for group in groups:
        totals[group.width] = totals.get(group.width, 0) + group.n
    width, total = min(totals.items(), key=lambda item: (-item[1], item[0]), default=(1, 0))
    bands = sorted(group.band for group in groups if group.width == width)
    rows, sought = rows.where(F.size("vector") == width), sought.where(F.size("vector") == width)
    axes = 2 << max(0, (width - 1).bit_length())
    parts = max(1, -(-total // (PART_ROWS * max(1, axes // 4))))
    schema = "bucket long, part long, vec_id long, vector binary"

    def find(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        columns = ["vec_id", "vector", "band"]
        dealt = asked.select(columns).mapInArrow(_deal(tables, probes, parts, True), schema).groupBy("bucket", "part")
        held = rows.select(columns).mapInArrow(_deal(tables, 1, parts, False), schema).groupBy("bucket", "part")
        return dealt.cogroup(held).applyInArrow(_rank(count), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

    found = stored(best(find(sought, tables, probes)), "neighbours")
    last = found.where(F.col("rank") == min(count, max(1, total - 1))).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
    elsewhere = (
        sought.withColumnRenamed("band", "own")
        .join(last, "vec_id", "left")
        .withColumn("band", F.explode(F.lit(bands).cast("array<long>")))
        .where((F.col("band") != F.col("own")) | F.col("last").isNull())
        .withColumn("cosine", F.when(F.col("last").isNull(), -1.0).otherwise(least_cosine(F.col("length"), F.col("band"), F.col("last"))))
        .where(F.col("cosine") <= 1 + 1e-9)
    )
    elsewhere = stored(elsewhere.select("vec_id", "vector", "band", "cosine"), "neighbours-elsewhere")
    near = F.col("cosine") >= NEAR_COSINE
    more = [find(asked, *how) for asked, how in ((elsewhere.where(near), (tables, probes)), (elsewhere.where(~near), (1, axes))) if not asked.isEmpty()]
    for part in more:
        found = found.select("query_id", "vec_id", "score").unionByName(part)
    return best(found) if more else found


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth one."""
    vectors = read_input(spark, base, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
