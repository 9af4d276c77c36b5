import itertools
import random
import re

import numpy as np
import pytest

from salescope.llm import shingle_join as op
from salescope.llm.support import read_input


def brute_force(rows, words, percent):
    """Components from comparing every two documents."""
    sets, root = {}, {}
    for doc, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        root[doc] = doc

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return sorted((d, len(sets[d]), find(d)) for d in sets)


def made_up_texts(seed, n=160):
    """Random texts of 0 to 120 words, copies with a few changed words, and a line that many share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "One", "one", "a b", "A b", "a b c"]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.6:
            w = rng.choice(texts[8:]).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                i = rng.randrange(len(w) + 1)
                w[i : i + rng.choice([0, 1])] = [rng.choice(vocabulary)] if rng.random() < 0.7 else []
        else:
            w = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 15, 30, 60, 120]))]
            if rng.random() < 0.5:
                w += "all rights are reserved by the many authors of this text".split()
        texts.append(" ".join(w) or "x")
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed,words,percent,group_rows", [(1, 4, 85, 20000), (2, 5, 80, 20000), (3, 2, 60, 3)])
def test_components_equal_brute_force(spark, seed, words, percent, group_rows):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(tuple(r) for r in op.link_similar(docs, words, percent, group_rows).collect())
    assert got == brute_force(rows, words, percent)


def test_whole_table_equals_brute_force(spark, sf001):
    rows = [tuple(r) for r in read_input(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in op.similar_documents(spark, sf001).select("doc_id", "n_shingles", "component_id").collect()) == brute_force(rows, 4, 85)


def test_empty_table_and_null_ids(spark):
    assert op.link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(op.link_similar(docs).collect(), key=str) == [(1, 2, 1), (1, 2, 1), (None, 2, None)]


def test_a_passage_that_few_share_comes_last_in_the_order(spark):
    # made-up texts: 10 of 12,000 share a passage, the rest of each is its own
    text = "concat(if(id < 10, 'one passage that ten texts share ', ''), 'own', id, ' own', id, 'a own', id, 'b own', id, 'c own', id, 'd')"
    docs = spark.range(12_000).selectExpr("id AS doc_id", f"CAST({text} AS BINARY) AS text").repartition(1)
    assert len(op.frequent_shingles(docs, 4)) == 3


@pytest.mark.parametrize("times", [3, 4.5, 200])
def test_repeated_values_are_counted_in_place(times):
    values = np.random.default_rng(1).integers(0, 40, 150).astype(np.uint64)
    every, counts = np.unique(values, return_counts=True)
    found = op.repeated(values, times)
    assert [a.tolist() for a in found] == [every[counts > times].tolist(), counts[counts > times].tolist()]
    assert (values[1:] >= values[:-1]).all()
