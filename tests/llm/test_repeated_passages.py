import hashlib
import random
from collections import Counter

import pytest

from salescope.llm import repeated_passages as op
from salescope.llm.support import read_input


def brute_force(rows, length):
    """Count every window of the corpus; a byte goes if a repeated window covers it."""
    texts = {doc: (text or "").encode() for doc, text in rows}
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = []
    for doc, t in texts.items():
        gone = [False] * len(t)
        until = 0
        for i in range(len(t)):
            if i + length <= len(t) and count[t[i : i + length]] > 1:
                until = i + length
            gone[i] = i < until
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def summary(df):
    return sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


def made_up_texts(seed):
    """Random texts that share passages of many lengths, and periodic ones."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    passages = [word(rng.randrange(10, 90)) for _ in range(12)]
    texts = [None, "", "ab" * 60, "a" * 90, "x" + "ab" * 40, word(19), word(20)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts.append(rng.choice([word(rng.randrange(30)), p, p[a:], p[:a]]))
        texts.append("".join(parts))
    return list(enumerate(texts + texts[-3:]))


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_equal_brute_force(spark, monkeypatch, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert summary(op.remove_repeats(docs, length=20, gram=6)) == brute_force(rows, 20)


def test_no_task_compares_all_stretches_of_a_frequent_gram(spark, monkeypatch):
    compare = op.compare_bytes

    def watched(length):
        def run(batches):
            held = list(batches)
            grams = Counter(g for b in held for g in b.column("gram").to_pylist())
            assert max(grams.values(), default=0) <= 5
            yield from compare(length)(iter(held))

        return run

    monkeypatch.setattr(op, "TOGETHER", 5, raising=False)
    monkeypatch.setattr(op, "compare_bytes", watched)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = word(50)
    rows = made_up_texts(4) + [(1000 + i, word(30) + passage + word(30)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert summary(op.remove_repeats(docs, length=20, gram=6)) == brute_force(rows, 20)


def test_long_texts_are_cut_into_overlapping_pieces():
    text = bytes(range(256)) * 3
    op_piece = op.PIECE
    try:
        op.PIECE = 256
        pieces = list(op._pieces(text, 20))
    finally:
        op.PIECE = op_piece
    windows = {start + i for start, piece in pieces for i in range(len(piece) - 19)}
    assert windows == set(range(len(text) - 19))


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcabcd-yabcabce-zabca"
    tails = [text[i:] for i in range(len(text))]
    found = {(text[g[0] : g[0] + n], tuple(sorted(g))) for n, g in op.maximal_repeats(tails, [None, *text[:-1]], 3)}
    assert found == {(b"abcabc", (1, 10)), (b"abca", (1, 10, 19)), (b"abc", (1, 4, 10, 13, 19))}


def test_whole_table_equals_brute_force(spark, sf001):
    rows = [tuple(r) for r in read_input(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in op.repeated_passages(spark, sf001).collect()) == brute_force(rows, 200)


def test_rows_without_an_id_are_documents_of_their_own(spark):
    shared = "a passage that two of the rows share"
    rows = [(0, "short, and own"), (None, "first: " + shared), (None, "second one> " + shared), (7, "own text of a repeated id"), (7, "another text of that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id is None, r.kept.decode()) for r in op.remove_repeats(docs, length=20, gram=6).collect())
    assert got == [(False, "another text of that id"), (False, "own text of a repeated id"), (False, "short, and own"), (True, "first:"), (True, "second one>")]


def test_empty_table(spark):
    assert op.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
