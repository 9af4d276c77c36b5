import numpy as np
import pytest

from salescope.llm import neighbours as op
from salescope.llm.support import read_input


def brute_force(rows, queries, count=10):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float64)
    out = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:count]
        out[q] = [(int(ids[i]), distance[i]) for i in order]
    return out


def by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_the_whole_table(spark, sf01):
    rows = [tuple(r) for r in read_input(spark, sf01, "embeddings").select("vec_id", "embedding").collect()]
    want = brute_force(rows, [i for i, _ in rows if i % 100 == 0])
    got = by_query(op.nearest_vectors(spark, sf01))
    assert set(got) == set(want)
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.9
    assert all(len(g) == 10 for g in got.values())


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_recall_with_vectors_of_varied_length(spark, spread):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 64))
    vectors *= np.exp(draw.normal(size=(3000, 1)) * spread) / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(rows, range(0, 3000, 50))
    got = by_query(op.search(table, table.where("vec_id % 50 = 0")))
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.9


def test_few_vectors_ties_and_unusable_ones(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [-2.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.5])]
    odd = [(5, None), (6, [0.0, 0.0, 0.0]), (7, [nan, 1.0, 0.0]), (8, [inf, 1.0, 0.0]), (9, [None, 1.0, 0.0]), (None, [1.0, 1.0, 1.0]), (10, []), (11, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    assert by_query(op.search(vectors, vectors)) == brute_force(rows, range(5))
    assert by_query(op.search(vectors, vectors, count=2)) == brute_force(rows, range(5), 2)
    assert op.search(vectors.limit(0), vectors.limit(0)).count() == 0
