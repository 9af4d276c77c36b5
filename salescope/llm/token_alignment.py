"""Align the tokens that two tokenizers make of the same text, by diagonal run skipping.

Each tokenizer's tokens are told by the byte offsets where they end. As long as
both end together one by one, the two arrays are equal at a fixed index shift:
such a stretch is jumped by comparing longer and longer slices. Where they
differ, the tokens up to the next common end form an irregular group, which is
walked token by token and gives the shift from there on.

Links between tokens are counted over the corpus by pair of ids. Documents are
held in chunks of a few MB, and each chunk asks for the counts of its different
pairs only.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.byte_bpe import load_ranks
from salescope.llm.packing import library_encoder
from salescope.llm.support import read_input, stored, text_bytes

#: Text that is aligned at once, and text whose pairs are counted together.
BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20
#: Words whose ids a task keeps.
MAX_WORDS = 600_000
#: Tokens compared first where a one-to-one stretch begins.
FIRST_STEP = 4
#: A space after another character, where both tokenizers begin a new token.
WORD_START = re.compile(r"(?<=\S) (?!\Z)")
#: More white space than single spaces between words.
WIDE_SPACE = re.compile(r"\s |\A | \Z")
ALIGNED_SCHEMA = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, pairs binary"
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Alignment(NamedTuple):
    """Links of two token sequences, and which tokens end where a token of the other ends too."""

    link_a: np.ndarray
    link_b: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two sequences of rising end offsets over the same bytes."""
    a, b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    at_a, at_b = ends_a.tolist(), ends_b.tolist()
    link_a: list[int] = []
    link_b: list[int] = []
    open_a: list[int] = []
    open_b: list[int] = []
    i, shift, n = 0, 0, len(at_a)
    while i < n:
        step, growing = FIRST_STEP, True
        while step:
            low, high = 4 * i, 4 * (i + step)
            if i + step <= n and a[low:high] == b[low + 4 * shift : high + 4 * shift]:
                i += step
                step = 2 * step if growing else step // 2
            else:
                growing = False
                step //= 2
        if i == n:
            break
        j = i + shift
        end_a, end_b = at_a[i], at_b[j]
        while True:
            link_a.append(i)
            link_b.append(j)
            if end_a < end_b:
                open_a.append(i)
                i += 1
                end_a = at_a[i]
            elif end_b < end_a:
                open_b.append(j)
                j += 1
                end_b = at_b[j]
            else:
                break
        i += 1
        shift = j + 1 - i
    regular_a, regular_b = np.ones(n, bool), np.ones(len(at_b), bool)
    closes_a, closes_b = regular_a.copy(), regular_b.copy()
    regular_a[link_a] = regular_b[link_b] = False
    closes_a[open_a] = closes_b[open_b] = False
    # Outside irregular groups the k-th token of one belongs to the k-th of the other.
    return Alignment(
        np.concatenate([np.array(link_a, np.int64), np.flatnonzero(regular_a)]),
        np.concatenate([np.array(link_b, np.int64), np.flatnonzero(regular_b)]),
        closes_a,
        closes_b,
    )


class Tokenizer(NamedTuple):
    """The ids of each of several words with a space before it, and the bytes of each id."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    tokens: list[bytes]


def byte_level(ranks: dict[bytes, int]) -> Tokenizer:
    """A byte-level BPE vocabulary; special tokens are plain text."""
    encode = library_encoder(ranks)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Tokenizer(lambda words: [encode(" " + word) for word in words], tokens)


def piece_level(model: bytes) -> Tokenizer:
    """A sentence-piece model, which puts a space before a text by itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Tokenizer(lambda words: pieces.encode(words, num_threads=1), tokens)


class WordIds:
    """One tokenizer's ids of numbered words, end to end."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.ids, self.ends, self.broken = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, words: list[str]) -> None:
        found = [array("I", ids) for ids in self.tokenizer.encode(words)]
        token = self.tokenizer.tokens.__getitem__
        broken = [b"".join(map(token, ids)) != (" " + word).encode() for word, ids in zip(words, found)]
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        self.broken = np.concatenate([self.broken, broken])

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the numbered words in this order."""
        ends = self.ends[numbers]
        sizes = ends - np.where(numbers > 0, self.ends[numbers - 1], 0)
        return self.ids[np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)]


class Words(dict):
    """Numbers words as they are met, and keeps both tokenizers' ids of each.

    No token reaches over a space that follows a word, so texts are put
    together from the ids of their words.
    """

    def __init__(self, *tokenizers: Tokenizer):
        super().__init__()
        self.sides = [WordIds(t) for t in tokenizers]
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def numbers(self, text: str) -> list[np.ndarray]:
        """The words of " " + ``text`` in parts of about ``BLOCK_BYTES``; none for an empty text."""
        words = [] if not text else WORD_START.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        step = max(1, BLOCK_BYTES * len(words) // (4 * len(text) + 1))
        return [np.fromiter(map(self.__getitem__, words[first : first + step]), np.int64) for first in range(0, len(words), step)]

    def encode(self, texts: list[list[np.ndarray]]) -> list[list[tuple[np.ndarray, ...]]]:
        """Each numbered text's ids on each side, part by part; no parts where a tokenizer doesn't give the text's bytes back.

        Numbers are good for one call, as the table begins anew when it is full.
        """
        if self.new:
            for side in self.sides:
                side.add(self.new)
            self.new = []
        out = [[] if any(side.broken[part].any() for part in parts for side in self.sides) else [tuple(side.of(part) for side in self.sides) for part in parts] for parts in texts]
        if len(self) > MAX_WORDS:
            self.clear()
            for side in self.sides:
                side.clear()
        return out


class Aligner:
    """Aligns texts of one task in blocks, and lists their links by chunk."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.words = Words(a, b)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        width = max(map(len, self.lengths))
        #: An id with what follows it: another id of its side, the other side, the next group.
        self.written = [f"{i}{mark}" for i in range(width) for mark in ",|;"]

    def block(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        """For each part: tokens of both, groups, links, the groups as text, and the linked pairs of ids."""
        sizes_a, sizes_b = (np.array([len(p[k]) for p in parts]) for k in (0, 1))
        ids_a, ids_b = (np.concatenate([p[k] for p in parts]).astype(np.int64) for k in (0, 1))
        link_a, link_b, closes_a, closes_b = align(np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b]))
        # Each group is written as its tokens of one side, then those of the other.
        before_b = np.concatenate([[0], np.flatnonzero(closes_b) + 1])[np.cumsum(closes_a) - closes_a]
        before_a = (np.flatnonzero(closes_a) + 1)[np.cumsum(closes_b) - closes_b]
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + before_b] = 3 * ids_a + closes_a
        order[np.arange(len(ids_b)) + before_a] = 3 * ids_b + 2 * closes_b
        owner = np.repeat(np.arange(len(parts)), sizes_a)
        groups = np.bincount(owner[closes_a], minlength=len(parts))
        links = np.bincount(owner[link_a], minlength=len(parts))
        pairs = ((ids_a[link_a] << 32) | ids_b[link_b])[np.argsort(owner[link_a], kind="stable")]
        ends, link_ends = np.cumsum(sizes_a + sizes_b), np.cumsum(links)
        for k in range(len(parts)):
            text = "".join(map(self.written.__getitem__, order[ends[k] - sizes_a[k] - sizes_b[k] : ends[k]].tolist()))
            yield int(sizes_a[k]), int(sizes_b[k]), int(groups[k]), int(links[k]), text, pairs[link_ends[k] - links[k] : link_ends[k]]

    def documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, list]]:
        """(doc_id, bytes of text, [n_a, n_b, n_groups, n_links, digest, pairs]) of every row in order."""
        waiting: list[tuple[int | None, int, list[np.ndarray]]] = []
        held = 0

        def flush() -> Iterator[tuple[int | None, int, list]]:
            encoded = self.words.encode([w[2] for w in waiting])
            parts = [part for doc in encoded for part in doc]
            done = self.block(parts) if parts else iter(())
            for (doc, size, _), own in zip(waiting, encoded):
                sums, digest, pairs, tail = np.zeros(4, np.int64), hashlib.sha256(), [], ""
                for *counts, text, linked in (next(done) for _ in own):
                    sums += counts
                    digest.update((tail + text[:-1]).encode())
                    tail = text[-1]
                    pairs.append(linked)
                yield doc, size, [*sums.tolist(), digest.hexdigest() if own else "", np.concatenate(pairs) if own else np.zeros(0, np.int64)]

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_py()
                waiting.append((doc, len(data), self.words.numbers(data.decode())))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield from flush()
                    waiting, held = [], 0
        yield from flush()


def chunk_rows(chunk: int, docs: list[tuple[int | None, list]]) -> pa.RecordBatch:
    """A chunk's documents with their links as (place in the chunk's list of pairs, how often); the first row has that list and its counts."""
    sizes = [len(d[1][5]) for d in docs]
    pairs, places, counts = np.unique(np.concatenate([d[1][5] for d in docs]), return_inverse=True, return_counts=True)
    owned, often = np.unique((np.repeat(np.arange(len(docs)), sizes) << 32) | places, return_counts=True)
    cuts = np.searchsorted(owned >> 32, np.arange(len(docs) + 1))
    packed = np.stack([owned & 0xFFFFFFFF, often]).astype("<u4")
    links = [packed[:, cuts[k] : cuts[k + 1]].tobytes() for k in range(len(docs))]
    lists = [np.stack([pairs, counts]).tobytes()] + [None] * (len(docs) - 1)
    columns = [[chunk] * len(docs), [d[0] for d in docs], *([d[1][k] for d in docs] for k in range(5)), links, lists]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary()])], [f.split()[0] for f in ALIGNED_SCHEMA.split(", ")])


def _chunk_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different pair of a chunk."""
    for batch in batches:
        for chunk, packed in zip(batch.column("chunk").to_pylist(), batch.column("pairs")):
            pairs, counts = np.frombuffer(packed.as_py(), np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(np.full(len(pairs), chunk)), "place": pa.array(np.arange(len(pairs))), "pair": pa.array(pairs), "n": pa.array(counts)})


def _add_up(docs: pa.Table, counted: pa.Table) -> pa.Table:
    """Sums over each document's links, from the counts of its chunk's pairs."""
    order = np.argsort(counted.column("place").to_numpy())
    total, best = counted.column("total").to_numpy()[order], counted.column("best").to_numpy()[order]
    sums, bests = [], []
    for packed in docs.column("links"):
        place, often = np.frombuffer(packed.as_py(), "<u4").reshape(2, -1).astype(np.int64)
        sums.append(int((total[place] * often).sum()))
        bests.append(int(often[best[place]].sum()))
    added = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    added = added.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))
    return added.select([f.split()[0] for f in RESULT_SCHEMA.split(", ")])


def align_documents(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align every text's tokens of a byte-level vocabulary (A) with those of a sentence-piece model (B).

    Returns two tables. The first has a row for each row of ``docs``: counts of
    tokens, groups and links, links to the A token that its B token is linked
    with most often in the corpus (``n_best``, ties included), the sum of all
    links' corpus counts, and a digest of the groups. The second has the corpus
    counts: ``a``, ``b``, ``total`` and whether that is the highest of ``b``.

    Texts are taken with a space before them. A null or empty text, and one
    that a tokenizer doesn't give back byte by byte, has no tokens: zeros and an
    empty digest. Rows that repeat an id or have none are aligned each for
    itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, list]] = []
        size, chunk = 0, TaskContext.get().partitionId() << 32
        for doc, length, found in task_aligner(*shared.value).documents(batches):
            held.append((doc, found))
            size += length
            if size >= CHUNK_BYTES:
                yield chunk_rows(chunk, held)
                held, size, chunk = [], 0, chunk + 1
        if held:
            yield chunk_rows(chunk, held)

    aligned = stored(docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, ALIGNED_SCHEMA), "aligned-tokens")
    pairs = aligned.where("pairs is not null").select("chunk", "pairs").mapInArrow(_chunk_pairs, "chunk long, place long, pair long, n long")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    counts = stored(totals.join(highest, "b").select("pair", F.shiftright("pair", 32).alias("a"), "b", "total", (F.col("total") == F.col("highest")).alias("best")), "token-links")
    asked = pairs.join(counts, "pair").select("chunk", "place", "total", "best")
    result = aligned.drop("pairs").groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(_add_up, RESULT_SCHEMA)
    return result, counts.drop("pair")


def task_aligner(ranks: dict[bytes, int], model: bytes) -> Aligner:
    """The worker process's aligner; later tasks with the same vocabularies find its words known."""
    key = (hashlib.sha256(model).digest(), len(ranks), hash(frozenset(ranks.items())))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level(ranks), piece_level(model))
    return _aligners[key]


_aligners: dict[tuple, Aligner] = {}


def aligned_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every text of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return align_documents(read_input(spark, base, "documents"), load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), model.read())[0]
