import numpy as np
import pytest

from salescope.llm import inner_products as op
from salescope.llm.support import read_input


def by_definition(rows, asked, count):
    """Results of each query row by all products, as sorted (query_id, rank, vec_id, score)."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.int64).reshape(len(rows), -1)
    out = []
    for k in asked:
        scores = vectors @ vectors[k]
        order = [i for i in np.lexsort((ids, -scores)) if i != k][:count]
        out += [(int(ids[k]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    return sorted(out)


def found(spark, rows, every, count):
    table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "row long, vec_id long, vector array<long>")
    return sorted(tuple(r) for r in op.largest_products(table, table.where(f"vec_id % {every} = 0"), count).collect())


@pytest.mark.parametrize("lengths", ["alike", "varied", "clustered", "equal vectors"])
def test_equals_all_products(spark, monkeypatch, lengths):
    monkeypatch.setattr(op, "BUCKET_BYTES", 8 * 12 * 90)
    monkeypatch.setattr(op, "QUERY_BYTES", 8 * 12 * 20)
    monkeypatch.setattr(op, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(len(lengths))
    x = rng.normal(size=(900, 12))
    if lengths == "clustered":
        x = x[rng.integers(0, 25, 900)] + rng.normal(size=(900, 12)) / 10
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths == "varied":
        x *= rng.lognormal(0, 1.5, (900, 1))
    if lengths == "equal vectors":
        x[: 400] = x[0]
    rows = [(k, v) for k, v in enumerate(np.floor(1000 * x).astype(int).tolist())]
    assert found(spark, rows, 7, 10) == by_definition(rows, range(0, 900, 7), 10)


def test_coordinate_ranges_lose_nothing():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 6))
    keys = np.zeros(500, op.KEYS)
    bucket = op.Bucket(keys.tobytes(), x.tobytes())
    for query in x[:50] / np.linalg.norm(x[:50], axis=1, keepdims=True):
        cosines = x @ query / np.linalg.norm(x, axis=1)
        for least in (0.05, 0.5, 0.9, 1.0):
            places = bucket.in_range(query, least)
            assert set(np.flatnonzero(cosines >= least)) <= set(places)
        assert len(bucket.in_range(query, 0.9)) < 250


def test_zero_negative_and_repeated_rows(spark):
    rows = [(0, [0, 0]), (0, [3, 4]), (2, [-3, -4]), (4, [3, 4]), (4, [3, 4]), (5, [-1, 0])]
    asked = [k for k, r in enumerate(rows) if r[0] % 2 == 0]
    assert found(spark, rows, 2, 3) == by_definition(rows, asked, 3)
    assert found(spark, rows, 2, 20) == by_definition(rows, asked, 20)
    assert found(spark, rows[:1], 2, 3) == []
    assert found(spark, rows[5:], 2, 3) == []
    with pytest.raises(ValueError, match="too large"):
        found(spark, [(0, [1 << 40, 0]), (1, [1 << 40, 1])], 2, 3)


def test_whole_table_and_unusable_vectors(spark, sf01, scratch_dir):
    given = [(r.vec_id, np.floor(64 * np.array(r.embedding, np.float64)).astype(np.int64).tolist()) for r in read_input(spark, sf01, "embeddings").collect()]
    want = by_definition(given, [k for k, r in enumerate(given) if r[0] % 20 == 0], 20)
    assert sorted(tuple(r) for r in op.largest_inner_products(spark, sf01).collect()) == want
    inf, nan = float("inf"), float("nan")
    odd = [(0, None), (20, []), (40, [nan, 1.0]), (60, [inf, 1.0]), (80, [None, 1.0]), (None, [9.0, 9.0]), (100, [0.5, 1.0]), (1, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1) for r in odd], "vec_id long, embedding array<float>, row int")
    table.write.parquet(f"{scratch_dir}/a/embeddings.parquet")
    assert [tuple(r) for r in op.largest_inner_products(spark, f"{scratch_dir}/a").collect()] == [(100, 1, 1, 32 * 64 + 64 * 128)]
    table.limit(0).write.parquet(f"{scratch_dir}/b/embeddings.parquet")
    assert op.largest_inner_products(spark, f"{scratch_dir}/b").count() == 0
