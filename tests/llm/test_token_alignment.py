import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salescope.llm import token_alignment as op
from salescope.llm.support import read_input


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def character_bytes():
    """The byte that each character of a byte-level vocabulary entry stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def by_definition(rows, libraries):
    """Every document's figures from whole-text encodings and all overlapping byte ranges."""
    a, b = libraries
    to_byte = character_bytes()
    docs, counts = [], Counter()
    for doc, text in rows:
        tokens = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends = [np.cumsum([len(t) for t in side]) for side in (bytes_a, bytes_b)]
                tokens = [[(int(e) - len(t), int(e), i) for e, t, i in zip(ends[k], side, ids)] for k, (side, ids) in enumerate([(bytes_a, ids_a), (bytes_b, ids_b)])]
        if not tokens:
            docs.append((doc, 0, 0, [], []))
            continue
        both = sorted({t[1] for t in tokens[0]} & {t[1] for t in tokens[1]})
        groups = [[[t[2] for t in side if low < t[1] <= high] for side in tokens] for low, high in zip([0, *both], both)]
        links = [(x[2], y[2]) for x in tokens[0] for y in tokens[1] if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        docs.append((doc, len(tokens[0]), len(tokens[1]), groups, links))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    out = []
    for doc, n_a, n_b, groups, links in docs:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((doc, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return out


# Made up for the test: text that tokenizers cut in different ways.
ODD_TEXTS = [
    None, "", " ", "  two  spaces   here ", "line\n\nbreak \n and\ttab", "ends in space ", "\n", "literal ▁ mark", "<|endoftext|> and </s> <s> <0x41>",
    "naïve café 東京タワー 🙂🙂 ﬁne", "a b　 c", "same words same words", "same words same words", "12345 67,890.12 !!??!!", "\x00 zero \x1c x", "word " * 400 + "lastunusualwordqzx",
]


def test_equals_all_overlaps_of_whole_encodings(spark, libraries, monkeypatch):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no id"), (3, "same id")]
    docs = spark.createDataFrame([(d, t, 7, "x") for d, t in rows], "doc_id long, text string, chunk int, pairs string").repartition(3)
    ranks = op.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        result, counts = op.align_documents(docs, ranks, model.read())
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r) for r in result.collect()) == order(by_definition(rows, libraries))
    assert counts.where("best").select("b").distinct().count() == counts.select("b").distinct().count()
    assert op.align_documents(docs.limit(0), ranks, b"")[0].count() == 0


def test_table_equals_the_definition(spark, sf001, libraries):
    rows = [tuple(r) for r in read_input(spark, sf001, "documents").select("doc_id", "text").collect()]
    short = [r for r in by_definition([(d, t if t and len(t) < 1500 else "") for d, t in rows], libraries) if r[1]]
    got = {r.doc_id: r for r in op.aligned_documents(spark, sf001).collect()}
    assert len(got) == len(rows) and len(short) > 20
    for doc, n_a, n_b, n_groups, n_links, _, _, digest in short:
        assert got[doc][1:5] == (n_a, n_b, n_groups, n_links) and got[doc].groups_sha256 == digest


def test_long_texts_are_cut_without_a_trace(libraries, monkeypatch):
    ranks = op.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        a, b = op.byte_level(ranks), op.piece_level(model.read())
    text = "Überaus  lange Sätze,\nmit   Lücken. Qzxv! " * 40
    words = op.Words(a, b)
    whole = words.encode([words.numbers(text)])[0]
    monkeypatch.setattr(op, "BLOCK_BYTES", 256)
    parts = words.encode([words.numbers(text)])[0]
    assert len(whole) == 1 and len(parts) > 5
    for side in (0, 1):
        assert np.array_equal(np.concatenate([p[side] for p in parts]), whole[0][side])
    assert whole[0][0].tolist() == libraries[0].encode(" " + text, add_special_tokens=False).ids
    assert whole[0][1].tolist() == libraries[1].encode(text)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=80))
def test_alignment_of_any_cuts(cuts):
    """Every byte may end a token of either side; the last ends one of both."""
    marks = [*cuts, (True, True)]
    ends = [np.array([k + 1 for k, m in enumerate(marks) if m[side]]) for side in (0, 1)]
    got = op.align(*ends)
    starts = [np.concatenate([[0], e[:-1]]) for e in ends]
    want = {(i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]}
    assert sorted(zip(got.link_a.tolist(), got.link_b.tolist())) == sorted(want)
    assert np.array_equal(got.closes_a, np.isin(ends[0], ends[1])) and np.array_equal(got.closes_b, np.isin(ends[1], ends[0]))
