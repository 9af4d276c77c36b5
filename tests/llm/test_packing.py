import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from salescope.llm import packing as op
from salescope.llm.support import read_input


def check_sequences(rows, size):
    """Every sequence is gapless and not too long; returns the share of padding."""
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    padding = total = 0
    for pieces in by.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
        total += at
        padding += 0 if at & (at - 1) == 0 else size - at
    return padding / max(1, total)


def test_histogram_places_every_piece():
    rng = random.Random(5)
    counts = {rng.randrange(1, 65): rng.randrange(1, 500) for _ in range(50)}
    patterns = op.pack_histogram(counts, 64)
    placed = {}
    for lengths, times in patterns:
        assert sum(lengths) <= 64
        for n in lengths:
            placed[n] = placed.get(n, 0) + times
    assert placed == counts


def test_equal_lengths_share_packs():
    for counts, size in (({300: 9000}, 1024), ({10: 10_000}, 1024), ({700: 50, 300: 90, 7: 1000}, 1024)):
        patterns = op.pack_histogram(counts, size)
        filled = sum(length * n for length, n in counts.items())
        assert sum(times for _, times in patterns) * size < filled * 1.16
        where, seen = op.slots(patterns), {}
        for length, first, end, *_ in where:
            seen.setdefault(length, []).append((first, end))
        for length, n in counts.items():
            ranges = sorted(seen[length])
            assert ranges[0][0] == 0 and ranges[-1][1] == n and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))


def test_many_short_documents(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two three' AS text")
    rows = op.pack_documents(docs, op.vocabulary_encoder(docs), 64).collect()
    assert len(rows) == 4000 and check_sequences(rows, 64) < 0.05


def test_ids_equal_the_tokenizer_and_padding_is_small(spark, sf001):
    docs = read_input(spark, sf001, "documents")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    rows = op.packed_documents(spark, sf001).collect()
    seen = {}
    for r in rows:
        ids = want[r.doc_id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
    assert seen == {doc: len(ids) for doc, ids in want.items()}
    assert check_sequences(rows, 1024) < 0.05


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (2, "", 7), (None, "a b", 7)], "doc_id long, text string, length int")
    rows = op.pack_documents(docs, op.vocabulary_encoder(docs), 4).collect()
    assert sorted((r.doc_id or 0, r.start, r.length) for r in rows) == [(0, 0, 3), (1, 0, 1), (2, 0, 1), (2, 0, 1)]
    check_sequences(rows, 4)
    assert op.pack_documents(docs.limit(0), op.vocabulary_encoder(docs)).count() == 0


def test_words_of_a_task_are_not_kept_after_it(spark, sf001):
    encoder = op.vocabulary_encoder(read_input(spark, sf001, "documents"))
    encode = encoder()
    encode("words that only this task has met")
    assert encode.__self__.words and not encoder().__self__.words
