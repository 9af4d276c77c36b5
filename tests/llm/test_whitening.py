import numpy as np
import pytest

from salescope.llm import whitening as op
from salescope.llm.support import read_input


@pytest.mark.parametrize("rank", [1, 3, 7, 8])
def test_factors_give_back_the_matrix(rank):
    half = np.random.default_rng(rank).normal(size=(8, rank)) * np.geomspace(1, 1e-3, rank)
    matrix = half @ half.T
    factor, order = op.pivoted_cholesky(matrix)
    assert factor.shape == (8, rank) and np.allclose(np.triu(factor, 1), 0)
    assert np.allclose(factor @ factor.T, matrix[np.ix_(order, order)], atol=1e-14)
    values, vectors = op.principal(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_equal_eigenvalues_and_zeros():
    values, vectors = op.principal(np.eye(5) * 3)
    assert np.allclose(values, 3) and np.allclose(np.abs(vectors).sum(axis=0), 1)
    assert len(op.principal(np.zeros((4, 4)))[0]) == 0


def test_table_against_a_library_solution(spark, sf01):
    given = {r.vec_id: r.embedding for r in read_input(spark, sf01, "embeddings").select("vec_id", "embedding").collect()}
    x = np.floor(64 * np.array(list(given.values()), np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    got = op.whitened_vectors(spark, sf01).collect()
    assert len(got) == 32 * n and {r.n for r in got} == {n}
    white = np.zeros((n, 32))
    place = {v: k for k, v in enumerate(given)}
    for r in got:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == int(((n * x[place[r.vec_id]] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    want = centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-7)


def test_unusable_repeated_and_flat_vectors(spark, scratch_dir):
    inf, nan = float("inf"), float("nan")
    odd = [(5, None), (6, []), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0])]
    rows = [(1, [0.5, 2.0]), (1, [0.5, 2.0]), (None, [1.5, 4.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, component string")
    table.write.parquet(f"{scratch_dir}/a/embeddings.parquet")
    got = op.whitened_vectors(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 1, 1, 3]  # all lie on one line
    assert sum(r.whitened for r in got) == pytest.approx(0) and sum(r.whitened**2 for r in got) == pytest.approx(4)
    table.where("vec_id = 1").write.parquet(f"{scratch_dir}/b/embeddings.parquet")
    assert op.whitened_vectors(spark, f"{scratch_dir}/b").count() == 0
    table.limit(0).write.parquet(f"{scratch_dir}/c/embeddings.parquet")
    assert op.whitened_vectors(spark, f"{scratch_dir}/c").count() == 0
