"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are dealt into buckets by falling length. The longest ones give each
query a first list of results, and so a score that others must reach. With the
longest vector of a bucket, this score becomes a threshold for the cosine
between query and candidate. A bucket whose threshold exceeds 1 is skipped. In
others, the threshold bounds single coordinates of the candidates (found in
sorted lists) or, where that leaves too many, their length. What remains is
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.fixed_point import fixed_point
from salescope.llm.support import read_input, stored

#: Bytes of a bucket's vectors, and of the queries that are compared with it at once.
BUCKET_BYTES = 4 << 20
QUERY_BYTES = 1 << 19
#: Query blocks that one task compares with a bucket; more are dealt over several copies of the bucket.
BLOCKS_PER_TASK = 64
#: Coordinates by which candidates are chosen: those where the query is largest.
FOCUS = 3
#: Candidates by length are multiplied in one matrix product, those by coordinates one query at a time, which costs so many times as much each.
COORDINATE_COST = 20
#: Relative slack of bounds in floating point.
SLACK = 1e-9
#: Whole numbers below this are exact in floating point.
LARGEST = 2.0**53
BLOCK_SCHEMA = "block long, longest double, ids binary, vectors binary"
FOUND_SCHEMA = "query_row long, query_id long, vec_id long, vec_row long, score long"
KEYS = np.dtype([("row", "<i8"), ("id", "<i8")])


class Bucket:
    """Vectors from the longest to the shortest, with sorted lists of their directions' coordinates."""

    def __init__(self, keys: bytes, vectors: bytes):
        self.keys = np.frombuffer(keys, KEYS)
        self.vectors = np.frombuffer(vectors, "<f8").reshape(len(self.keys), -1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0).T.copy()
        self.lists = np.take_along_axis(unit.T, self.order, axis=1)

    def long_enough(self, least: np.ndarray) -> np.ndarray:
        """How many vectors have at least each length."""
        return np.searchsorted(-self.lengths, -least, side="right")

    def in_range(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Candidates whose coordinates allow the cosine with the unit vector ``query``, from the shortest of a few lists."""
        best = None
        for f in np.argpartition(-np.abs(query), min(FOCUS, len(query)) - 1)[:FOCUS]:
            q = query[f]
            reach = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - q * q))) + SLACK
            low = q * cosine - reach if q > -cosine else -2.0
            high = q * cosine + reach if q < cosine else 2.0
            a, b = np.searchsorted(self.lists[f], [low, high])
            if best is None or b - a < len(best):
                best = self.order[f, a:b]
        return best


class Found(NamedTuple):
    query: np.ndarray
    place: np.ndarray
    score: np.ndarray


def best_of(found: Found, bucket: Bucket, count: int) -> Found:
    """The best ``count`` of each query, ties going to the smaller id."""
    keys = bucket.keys[found.place]
    order = np.lexsort((keys["row"], keys["id"], -found.score, found.query))
    query = found.query[order]
    rank = np.arange(len(order)) - np.searchsorted(query, query)
    return Found(*(column[order[rank < count]] for column in found))


def search_bucket(bucket: Bucket, keys: np.ndarray, queries: np.ndarray, least: np.ndarray, count: int) -> Found:
    """Each query's best ``count`` vectors of a bucket that score at least ``least``, without the query's own row."""
    lengths = np.linalg.norm(queries, axis=1)
    bounded = least > 0
    with np.errstate(divide="ignore"):
        shortest = np.where(bounded, least / lengths * (1 - SLACK), 0)
    prefix = bucket.long_enough(shortest)
    cosine = np.where(bounded, shortest / max(bucket.lengths[0], 1e-300), 0)
    none = np.zeros(0, np.int64)
    parts = [Found(none, none, np.zeros(0))]
    together = []
    for k in np.flatnonzero(prefix):
        places = bucket.in_range(queries[k] / lengths[k], min(cosine[k], 1.0)) if bounded[k] else None
        if places is None or len(places) * COORDINATE_COST > prefix[k]:
            together.append(k)
            continue
        places = places[places < prefix[k]]
        scores = bucket.vectors[places] @ queries[k]
        good = scores >= least[k]
        parts.append(Found(np.full(good.sum(), k), places[good], scores[good]))
    if together:
        rows = np.array(together)
        scores = queries[rows] @ bucket.vectors[: prefix[rows].max()].T
        floor = least[rows]
        if scores.shape[1] > count + 1:  # one more, as the query's own row may be among them
            floor = np.maximum(floor, np.partition(scores, -count - 1, axis=1)[:, -count - 1])
        at, place = np.nonzero(scores >= floor[:, None])
        parts.append(Found(rows[at], place, scores[at, place]))
    found = Found(*map(np.concatenate, zip(*parts)))
    others = bucket.keys["row"][found.place] != keys["row"][found.query]
    return best_of(Found(*(column[others] for column in found)), bucket, count)


def pack(rows_per_block: int):
    """Pack a task's rows (``row, vec_id, vector, length``) into blocks in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, vectors, longest = TaskContext.get().partitionId() << 32, [], [], []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [block], "longest": [max(map(np.max, longest))], "ids": pa.array([b"".join(keys)], pa.binary()), "vectors": pa.array([b"".join(vectors)], pa.binary())})

        held = 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, rows_per_block - held)
                own = np.empty(part.num_rows, KEYS)
                own["row"], own["id"] = part.column("row").to_numpy(), part.column("vec_id").to_numpy()
                keys.append(own.tobytes())
                vectors.append(part.column("vector").flatten().to_numpy().astype("<f8").tobytes())
                longest.append(part.column("length").to_numpy())
                at, held = at + part.num_rows, held + part.num_rows
                if held == rows_per_block:
                    yield packed()
                    block, keys, vectors, longest, held = block + 1, [], [], [], 0
        if held:
            yield packed()

    return run


def _rows(found: Found, keys: np.ndarray, bucket: Bucket) -> pa.RecordBatch:
    asked, got = keys[found.query], bucket.keys[found.place]
    columns = [asked["row"], asked["id"], got["id"], got["row"], found.score.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [f.split()[0] for f in FOUND_SCHEMA.split(", ")])


def _compare(count: int):
    """Search the bucket of each row for the queries of that row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = None, None
        for batch in batches:
            for name, ids, vectors, asked, queries, least in zip(*(batch.column(c) for c in ("block", "ids", "vectors", "asked", "queries", "least"))):
                if name.as_py() != held:
                    held, bucket = name.as_py(), Bucket(ids.as_py(), vectors.as_py())
                keys = np.frombuffer(asked.as_py(), KEYS)
                found = search_bucket(bucket, keys, np.frombuffer(queries.as_py(), "<f8").reshape(len(keys), -1), np.frombuffer(least.as_py(), "<f8"), count)
                yield _rows(found, keys, bucket)

    return run


def _first_scores(longest: Broadcast, buckets: list[tuple[int, float]], count: int):
    """Search the bucket of the longest vectors for each block of queries.

    Returns the block with the score that each query's results must reach, and
    the buckets with vectors long enough for that.
    """
    names, lengths = np.array([b[0] for b in buckets], np.int64), np.array([b[1] for b in buckets])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = None
        for batch in batches:
            for part, ids, vectors in zip(*(batch.column(c) for c in ("block", "ids", "vectors"))):
                bucket = bucket or Bucket(*longest.value)
                keys = np.frombuffer(ids.as_py(), KEYS)
                queries = np.frombuffer(vectors.as_py(), "<f8").reshape(len(keys), -1)
                found = search_bucket(bucket, keys, queries, np.full(len(keys), -np.inf), count)
                least = np.full(len(keys), -np.inf)
                last = np.flatnonzero(np.bincount(found.query, minlength=len(keys)) == count)
                least[last] = found.score[np.searchsorted(found.query, last, side="right") - 1]
                reach = -1.0 if (least <= 0).any() else (least / np.linalg.norm(queries, axis=1)).min() * (1 - SLACK)
                needed = names[lengths >= reach]
                yield pa.RecordBatch.from_pydict({"part": [part.as_py()], "least": pa.array([least.tobytes()], pa.binary()), "needed": pa.array([needed.tolist()], pa.list_(pa.int64()))})

    return run


def largest_products(rows: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query, other than the query's own row.

    Both have ``row`` (unique), ``vec_id`` and ``vector`` (whole numbers, all of
    one length), and queries are among the rows. Ties go to the smaller id.
    Returns ``query_id, rank, vec_id, score``; with fewer rows, all of them.
    """
    spark = rows.sparkSession
    sized = lambda df: df.select("row", "vec_id", "vector", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("length"))
    total, asked = rows.count(), queries.count()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = 8 * rows.select(F.size("vector")).first()[0]
    in_bucket, in_block = max(64, BUCKET_BYTES // width), max(16, QUERY_BYTES // width)
    by_length = sized(rows).repartitionByRange(-(-total // in_bucket), F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row")
    buckets = stored(by_length.mapInArrow(pack(in_bucket), BLOCK_SCHEMA), "length-buckets")
    blocks = stored(sized(queries).repartition(-(-asked // in_block)).mapInArrow(pack(in_block), BLOCK_SCHEMA), "query-blocks")
    # A name and a length for each bucket, and the vectors of one bucket.
    lengths = [(b.block, b.longest) for b in buckets.select("block", "longest").orderBy(F.desc("longest"), "block").collect()]
    if lengths[0][1] ** 2 >= LARGEST:
        raise ValueError("components are too large for exact products")
    longest = buckets.where(F.col("block") == lengths[0][0]).first()
    shared = spark.sparkContext.broadcast((bytes(longest.ids), bytes(longest.vectors)))
    bounds = stored(blocks.mapInArrow(_first_scores(shared, lengths, count), "part long, least binary, needed array<long>"), "score-bounds")
    copies = -(-asked // (in_block * BLOCKS_PER_TASK))
    pairs = bounds.select("part", "least", F.explode("needed").alias("block")).withColumn("copy", F.pmod(F.xxhash64("part"), F.lit(copies)))
    asking = blocks.select(F.col("block").alias("part"), F.col("ids").alias("asked"), F.col("vectors").alias("queries"))
    held = buckets.select("block", "ids", "vectors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"))
    found = pairs.join(asking, "part").join(held, ["block", "copy"]).select("block", "ids", "vectors", "asked", "queries", "least").mapInArrow(_compare(count), FOUND_SCHEMA)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def largest_inner_products(spark: SparkSession, base: str, count: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The highest scoring of all ``embeddings`` for every twentieth one, in fixed point.

    Vectors that are null or empty, or hold null or non-finite components, take no
    part, nor do rows without an id. Zero vectors do, with a score of 0. Rows that
    repeat an id are candidates for each other.
    """
    vectors = read_input(spark, base, "embeddings").where("vec_id is not null")
    rows = stored(fixed_point(vectors, scale).withColumn("row", F.monotonically_increasing_id()), "fixed-point-vectors")
    return largest_products(rows, rows.where(F.col("vec_id") % every == 0), count)
