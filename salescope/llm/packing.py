"""Pack tokenised documents into fixed-length sequences, shortest pack first.

Documents are cut at every full sequence. What remains is packed by the
histogram of lengths alone: lengths are placed longest first, each into the
shortest pack that it fits, updating how often each packing pattern is used.
The patterns are then joined back to the documents by rank within each length.
"""

from __future__ import annotations

import bisect
import itertools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.byte_bpe import SPLIT_PATTERN, Encoder, load_ranks, task_encoder
from salescope.llm.support import read_input, stored, text_bytes

SEQUENCE = 1024
END_ID = 0
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, together long"


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Packing patterns (lengths in order) and how often each is used, for ``counts`` pieces of each length.

    The work depends on the number of different lengths, not on that of pieces.
    """
    open_packs: dict[int, list[tuple[list[int], int]]] = {}  # by filled length
    filled: list[int] = []  # its keys, sorted
    done: list[tuple[list[int], int]] = []

    def put(pattern: list[int], total: int, times: int) -> None:
        if total == size:
            done.append((pattern, times))
            return
        if total not in open_packs:
            bisect.insort(filled, total)
        open_packs.setdefault(total, []).append((pattern, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not filled or filled[0] + length > size:
                # A new pack is the shortest one for the next pieces too, until it is full.
                most = size // length
                for pieces, times in ((most, left // most), (left % most, 1)):
                    if pieces and times:
                        put([length] * pieces, length * pieces, times)
                break
            total = filled[0]
            pattern, times = open_packs[total].pop()
            used = min(times, left)
            left -= used
            if times > used:
                open_packs[total].append((pattern, times - used))
            if not open_packs[total]:
                del open_packs[total]
                filled.pop(0)
            put([*pattern, length], total + length, used)
    return done + [pack for packs in open_packs.values() for pack in packs]


def slots(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by their rank in it: (length, first rank, end rank, first sequence, offset, pieces of it side by side)."""
    ranks: dict[int, int] = {}
    out, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, run in itertools.groupby(pattern):
            first, together = ranks.get(length, 0), len(list(run))
            ranks[length] = first + times * together
            out.append((length, first, ranks[length], sequence, offset, together))
            offset += length * together
        sequence += times
    return out


def cut_documents(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], size: int = SEQUENCE) -> DataFrame:
    """Tokenise every text, end it with ``END_ID`` and cut it into pieces of at most ``size`` ids.

    ``encoder()`` runs in the task and gives a function from a text to its ids,
    packed as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py().decode()) + np.array([END_ID], "<u4").tobytes()
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` (1 to ``size``).

    Pieces are ranked within their length in several parts, so a length that
    very many pieces share is not ranked in one task.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).select("length", "part", "before")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = spark.createDataFrame(slots(pack_histogram(counts, size)), SLOT_SCHEMA)
    ranked = (
        dealt.withColumn("row", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")))
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("row") - 1)
    )
    # At most a few slots for each of ``size`` lengths.
    return (
        ranked.join(F.broadcast(where), (ranked["length"] == where["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .withColumn("sequence_id", F.col("first_sequence") + F.expr("place div together"))
        .withColumn("offset", F.col("first_offset") + F.expr("place % together") * ranked["length"])
        .select(*(ranked[c] for c in pieces.columns), "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], size: int = SEQUENCE) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``size`` tokens.

    Returns one row for each piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. A null or empty text is one piece with
    just the end id. Other columns are ignored.
    """
    return pack_pieces(stored(cut_documents(docs, encoder, size), "token-pieces"), size)


def library_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """The tokenizer library's encoder, which reads special tokens as ordinary text."""
    import tiktoken

    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def vocabulary_encoder(docs: DataFrame, tokenizer_dir: str | None = None) -> Callable[[], Callable[[str], bytes]]:
    """An encoder for :func:`cut_documents` from the byte-level vocabulary in ``tokenizer_dir``.

    A worker process keeps the vocabulary. The words that a task has met go with
    the task: hundreds of MB on an executor, which other steps need.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    return lambda: Encoder(task_encoder("library", shared.value, library_encoder).encode_text).encode


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 tokens."""
    docs = read_input(spark, base, "documents")
    return pack_documents(docs, vocabulary_encoder(docs))
