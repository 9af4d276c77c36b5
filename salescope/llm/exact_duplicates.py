"""Exact duplicates by two Bloom-filter passes.

The first pass sets each text digest's bits in a filter, and in a second filter
the bits that were already set. Only rows whose bits are all in the second
filter can have an equal text; only these are shuffled and compared. All other
rows pass straight through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.support import read_input, stored, text_bytes

#: Filter bits for each row, up to the largest filter (64 MB) that is sent to the executors.
BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 29
SEGMENT_BITS = 1 << 16
#: A text is common if it makes up more than one in so many rows.
MOST_COMMON = 1000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.lower() changes A-Z alone.
        sha = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sha, pa.binary())], ["doc_id", "sha"])


def _positions(column: pa.Array, bits: int) -> np.ndarray:
    """Two filter positions for each digest, one row each."""
    words = np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)
    at = (words[:, :2] & np.uint64(bits - 1)).astype(np.int64)
    at[at[:, 0] == at[:, 1], 1] ^= 1
    return at


def _is_set(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each place's bit is set; the first bit of a byte is its highest."""
    return (packed[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def _set(packed: np.ndarray, places: np.ndarray) -> None:
    """Set the bits at ``places``, which rise."""
    if len(places):
        touched, first = np.unique(places >> 3, return_index=True)
        packed[touched] |= np.bitwise_or.reduceat(np.uint8(128) >> (places & 7).astype(np.uint8), first)


def _seen_twice(bits: int):
    """Filter pass over one task's digests: bits seen, and bits seen again, by segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            places, counts = np.unique(_positions(batch.column("sha"), bits), return_counts=True)
            _set(twice, places[(counts > 1) | _is_set(once, places)])
            _set(once, places)
        for segment in range(max(1, bits // SEGMENT_BITS)):
            part = slice(segment * SEGMENT_BITS // 8, (segment + 1) * SEGMENT_BITS // 8)
            if once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([segment], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]}
                )

    return run


def _merge_segments(parts: pd.DataFrame) -> pd.DataFrame:
    once = twice = None
    for seen, again in zip(parts["once"], parts["twice"]):
        seen, again = np.frombuffer(seen, np.uint8), np.frombuffer(again, np.uint8)
        if once is None:
            once, twice = seen.copy(), again.copy()
        else:
            twice |= again | (once & seen)
            once |= seen
    return pd.DataFrame({"segment": [parts["segment"].iloc[0]], "twice": [twice.tobytes()]})


def repeated_filter(digests: DataFrame, max_bits: int = MAX_FILTER_BITS) -> tuple[int, bytes]:
    """Size and bits of the filter of digests seen more than once.

    Its size follows the number of rows up to ``max_bits``; beyond that more
    rows count as possibly repeated, which costs a shuffle but changes no result.
    """
    rows = digests.count()
    bits = min(max_bits, 1 << max(10, (BITS_PER_ROW * rows - 1).bit_length() if rows else 10))
    merged = (
        digests.select("sha")
        .mapInArrow(_seen_twice(bits), "segment int, once binary, twice binary")
        .groupBy("segment")
        .applyInPandas(_merge_segments, "segment int, twice binary")
    )
    width = min(bits, SEGMENT_BITS) // 8
    out = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        out[row.segment * width : (row.segment + 1) * width] = row.twice
    return bits, bytes(out)


def find_exact_duplicates(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest ``doc_id`` stays; of rows that repeat this
    id one stays, and a null id loses to any other. Returns ``doc_id, keep_id,
    group_size, kept, text_sha256``. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    digests = stored(
        docs.select("doc_id", text_bytes().alias("text"))
        .mapInArrow(_digests, "doc_id long, sha binary")
        .withColumn("row_no", F.monotonically_increasing_id()),
        "text-digests",
    )
    bits, seen = repeated_filter(digests, max_filter_bits)
    shared = spark.sparkContext.broadcast(seen)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            hit = _is_set(twice, _positions(batch.column("sha"), bits)).all(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit)], [*batch.schema.names, "maybe_repeated"])

    tested = digests.mapInArrow(test, "doc_id long, sha binary, row_no long, maybe_repeated boolean")
    single = tested.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    maybe = tested.where("maybe_repeated")
    groups = stored(maybe.groupBy("sha").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_no")).alias("best")), "text-groups")
    # At most MOST_COMMON groups are this large. Sent out, they spare one task all copies of a text.
    common = F.col("group_size") * MOST_COMMON > digests.count()
    largest = F.broadcast(groups.where(common))
    compared = maybe.join(largest, "sha").unionByName(maybe.join(largest, "sha", "left_anti").join(groups.where(~common), "sha")).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row_no") == F.col("best.row_no")).alias("kept"), "sha"
    )
    return single.unionByName(compared).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return find_exact_duplicates(read_input(spark, base, "documents"))


#: The same result by a window over the normalised text.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY t)
"""
