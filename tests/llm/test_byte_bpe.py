import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from salescope.llm import byte_bpe as op
from salescope.llm.support import read_input

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return op.load_ranks(RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=op.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "\n\n  x", "it's we'll DON'T", "x  y", "日本語 テキスト ２３", "🙂🙂 👩‍👩‍👧", "½ ² ٣", "aaaaaaaaaaaaaaaaaaaaaaaaa",
    "<|endoftext|> x", "tab\t\tx \t y", "----------------------------------------", "\x00\x01", "étude", "1234567 89.01,23",
]


def made_up_texts(seed):
    rng = random.Random(seed)
    parts = ["the", "tion", "é", " ", "  ", "\n", "'s", "123", "##", "ing", "日", "🙂", "Z", "q", "ß", "\t", ".", "zzz"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]


def test_ids_equal_the_library(ranks, library):
    encoder = op.Encoder(op.PartEncoder(ranks))
    for text in [*ODD, *made_up_texts(1)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_dropped_edges_change_nothing(ranks, library):
    small = op.Transducer(ranks, max_edges=50)
    for text in made_up_texts(2)[:200]:
        for part in small_parts(text):
            assert small.encode(part.encode()) == library.encode_ordinary(part)


def small_parts(text):
    import regex

    return regex.findall(op.SPLIT_PATTERN, text)


def test_streaming_decoder_equals_replacement_decoding():
    tokens = {i: bytes([i]) for i in range(256)}
    rng = random.Random(3)
    for _ in range(3000):
        data = bytes(rng.choice([rng.randrange(256), *"é日🙂a".encode()]) for _ in range(rng.randrange(9)))
        stream = op.Utf8Stream(tokens)
        got = "".join(stream.feed([b]) for b in data) + stream.end()
        assert got == data.decode(errors="replace"), data


def test_whole_table_equals_the_library(spark, sf001, library):
    docs = read_input(spark, sf001, "documents")
    want = {}
    for r in docs.collect():
        ids = library.encode_ordinary(r.text or "")
        want[r.doc_id] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in op.encoded_documents(spark, sf001).collect()}
    assert got == want


def test_null_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a", "y")], "doc_id long, text string, ids string")
    assert sorted((r.doc_id or 0, bytes(r.ids), bytes(r.decoded)) for r in op.encode_documents(docs, RANKS).collect()) == [(0, b"\x40\x00\x00\x00", b"a"), (1, b"", b"")]
    assert op.encode_documents(docs.limit(0), RANKS).count() == 0


def test_words_of_letters_are_remembered_once(ranks):
    encoder = op.Encoder(op.PartEncoder(ranks))
    encoder.encode("these words are of letters only")
    assert len(encoder.words) == 5 and not encoder.encode_text.parts


def test_rows_without_ids_spell_nothing():
    words = pa.array([b"a", b"", b"bcd"], pa.binary())
    rows = [np.array(ids, "<u4").tobytes() for ids in ([], [2, 0], [], [1], [0, 1, 2, 2])]
    assert op.spelled(rows, words).to_pylist() == [b"", b"bcda", b"", b"", b"abcdbcd"]
    assert op.spelled(rows[:1], words).to_pylist() == [b""] and op.spelled([], words).to_pylist() == []
