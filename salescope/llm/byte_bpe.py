"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The merge ranks are compiled into a transducer while it runs. Its states are the
tokens: being in one means that it was the last token. An edge leads to each
token that can come next, which the ranks decide when the edge is first asked
for. The encoder looks ahead along the longest token that matches and shortens
it where no edge leads on, so what it emits is the only sequence of edges over
the whole input, which is its BPE encoding.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salescope.llm.support import read_input, text_bytes

#: How a text is split before its parts are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_EDGES = 500_000
MAX_WORDS = 500_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes byte strings by merge ranks."""

    def __init__(self, ranks: dict[bytes, int], max_edges: int = MAX_EDGES):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.start = max(ranks.values()) + 1
        self.length = {i: len(token) for token, i in ranks.items()}
        #: For every beginning of a token, the longest token that it begins with.
        self.longest: dict[bytes, int | None] = {}
        #: The longest token that each token begins with, other than itself.
        self.shorter: dict[int, int | None] = {}
        for token, i in ranks.items():
            found = None
            for end in range(1, len(token)):
                found = self.longest[token[:end]] = ranks.get(token[:end], found)
            self.longest[token] = i
            self.shorter[i] = found
        self.max_edges = max_edges
        self.edges: dict[int, bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short string by definition: merge the lowest-ranked neighbours until none can be."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, key: int, state: int, token: int) -> bool:
        """Build the edge from ``state`` to ``token``: whether the two together are encoded as just these."""
        want = [token] if state == self.start else [state, token]
        if len(self.edges) >= self.max_edges:
            self.edges.clear()
        known = self.edges[key] = self.merge(b"".join(self.bytes_of[t] for t in want)) == want
        return known

    def encode(self, data: bytes) -> list[int]:
        """Ids of one part of a split text."""
        longest, shorter, length, edges, width = self.longest, self.shorter, self.length, self.edges, self.start + 1
        n, at, state = len(data), 0, self.start
        out: list[int] = []
        closed = set()  # places from which no edges lead to the end
        while at < n:
            end = at + 1
            token = None
            while end <= n and (seen := data[at:end]) in longest:
                token = longest[seen]
                end += 1
            while True:
                if token is None:  # no edge leads on: go back and shorten the token before
                    closed.add(at)
                    token = out.pop()
                    at -= length[token]
                    state = out[-1] if out else self.start
                elif (end := at + length[token]) not in closed:
                    key = state * width + token
                    known = edges.get(key)
                    if known or known is None and self._edge(key, state, token):
                        break
                token = shorter[token]
            out.append(token)
            at, state = end, token
        return out


class Known(dict):
    """Results by string, worked out when first met and dropped together when there are too many."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, text: str):
        result = self.work_out(text)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[text] = result
        return result


class PartEncoder:
    """Splits a text into parts and encodes each by a transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.parts = Known(lambda part: self.transducer.encode(part.encode()))

    def __call__(self, text: str) -> list[int]:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            # one part, which the caller remembers as a word: it needs no second place here
            return self.parts.get(text) or self.transducer.encode(text.encode())
        return self._whole(text)

    def _whole(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.parts.__getitem__, self.split(text))))


class Encoder:
    """Encodes whole texts to ids, packed as little-endian 32-bit integers.

    ``encode_text`` gives a text's ids; it is asked once for each word that is
    still known.
    """

    def __init__(self, encode_text: Callable[[str], list[int]]):
        self.encode_text = encode_text
        self.words = Known(self._word)

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        if not word or word[-1].isspace():
            raise ValueError("white space before a space belongs to one part with it")
        return array("I", self.encode_text(" " + word)).tobytes()

    def encode(self, text: str) -> bytes:
        """A part always begins at a space that follows a word, so words are looked up one by one; other texts are encoded whole."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return array("I", self.encode_text(first)).tobytes() + b"".join(map(self.words.__getitem__, rest))
            except ValueError:
                pass
        return array("I", self.encode_text(text)).tobytes()


class Utf8Stream:
    """Decodes ids to text as they come, holding back the bytes of an unfinished character.

    The state is how many continuation bytes are missing and the range allowed
    for the next one. Bytes that can't be part of a character give U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.held = b""
        self.missing, self.low, self.high = 0, 0x80, 0xBF

    def feed(self, ids: list[int]) -> str:
        out: list[str] = []
        for byte in b"".join(self.tokens[i] for i in ids):
            if self.missing and not self.low <= byte <= self.high:
                out.append("�")
                self.held, self.missing = b"", 0
            if self.missing:
                self.held += bytes([byte])
                self.missing -= 1
                self.low, self.high = 0x80, 0xBF
                if not self.missing:
                    out.append(self.held.decode())
                    self.held = b""
            elif byte < 0x80:
                out.append(chr(byte))
            elif 0xC2 <= byte <= 0xF4:
                self.held = bytes([byte])
                self.missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                self.low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
                self.high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
            else:
                out.append("�")
        return "".join(out)

    def end(self) -> str:
        """What an unfinished character at the end decodes to."""
        out = "�" if self.missing else ""
        self.held, self.missing = b"", 0
        return out


def task_encoder(name: str, ranks: dict[bytes, int], encode_text: Callable[[dict[bytes, int]], Callable[[str], list[int]]]) -> Encoder:
    """The worker process's encoder; later tasks with the same vocabulary find its words known."""
    key = (name, len(ranks), hash(frozenset(ranks.items())))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(encode_text(ranks))
    return _encoders[key]


_encoders: dict[tuple, Encoder] = {}


def spelled(ids: list[bytes], words: pa.BinaryArray) -> pa.BinaryArray:
    """The joined ``words`` of each row's packed ids."""
    found = words.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
    if not len(found):
        return pa.array([b""] * len(ids), pa.binary())
    # the words found lie one behind another, so a row's are the bytes from its first to its last
    starts = np.frombuffer(found.buffers()[1], np.int32)
    rows = np.cumsum([0, *(len(packed) // 4 for packed in ids)])
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[rows]), found.buffers()[2]])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, ``ids`` (packed little-endian 32-bit integers) and
    ``decoded`` (bytes), one row for each row of ``docs``; a null text is empty.
    Other columns are ignored. The rank file is read by the caller and sent to
    the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder("transducer", shared.value, PartEncoder)
        bytes_of = encoder.encode_text.transducer.bytes_of
        tokens = pa.array([bytes_of.get(i) for i in range(max(bytes_of) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py().decode()) for text in part.column("text")]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary()), "decoded": spelled(ids, tokens)})

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of ids and decoded bytes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = pa.array([], pa.binary())
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            largest = max((int(np.frombuffer(packed, "<u4").max()) for packed in ids if packed), default=-1)
            if largest >= len(decimal):
                decimal = pa.array([b"%d " % i for i in range(largest + 1)], pa.binary())
            counts = [len(packed) // 4 for packed in ids]
            digests = [hashlib.sha256(row.as_py()[:-1]).hexdigest() for row in spelled(ids, decimal)]
            decoded = [hashlib.sha256(d.as_py()).hexdigest() for d in batch.column("decoded")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, with a round trip through the decoder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(encode_documents(read_input(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken")))
