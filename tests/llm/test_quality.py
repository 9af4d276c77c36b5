import os

import numpy as np
from pyspark.sql import functions as F

from salescope.llm import quality as op
from salescope.llm.support import read_input


def test_held_out_grades(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, ratings = read_input(spark, base, "documents"), op.ratings_from_labels(read_input(spark, base, "labels"))
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 0
    graded = op.grade(docs, op.train(docs, ratings.where(learned)))
    rows = graded.join(ratings.where(~learned), "doc_id").collect()
    good = np.array([r.grade == op.GOOD for r in rows])
    tail = np.array([r.tail_probability for r in rows])
    assert len(rows) > 600
    # The chance that a good document is ranked over another one.
    assert (tail[good][:, None] > tail[~good][None]).mean() > 0.9
    assert all(0 <= r.expected_grade <= 2 for r in rows)


def test_thresholds_are_ordered_and_grades_follow_the_words():
    texts = [w * n for w in (b"bad ", b"fair ", b"fine ", b"great ") for n in (1, 2, 3, 4, 5)]
    grades = np.repeat(np.arange(4), 5)
    model = op.fit(op.features(texts), grades)
    assert (np.diff(model.thresholds) > 0).all()
    scores = [model.weights[f].sum() for f in op.features(texts)]
    assert ((np.array(scores)[:, None] > model.thresholds).sum(axis=1) == grades).all()


def test_repetition_counts_at_every_length():
    line = b"one two three four five six seven eight nine ten "
    short, long, very_long = op.features([line * 199, line * 201, line * 5000])
    assert (short == long).all() and (short == very_long).all()
    # The same words in ever new order are no repetition.
    rng = np.random.default_rng(1)
    words = [b"w%s" % bytes(rng.integers(97, 123, 3).astype(np.uint8)) for _ in range(3000)]
    mixed, repeated = op.features([b" ".join(words), b" ".join(words[:1500] * 2)])
    only = op.features([b" ".join(words[:1500])])[0]
    assert len(np.setdiff1d(repeated, only)) == 1 and len(np.setdiff1d(repeated, mixed)) == 1


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (None, "a", 3)], "doc_id long, text string, grade int")
    ratings = spark.createDataFrame([(1, None), (2, 2), (2, 0)], "doc_id long, grade int")
    rows = {r.doc_id: r.expected_grade for r in op.grade(docs, op.train(docs, ratings)).collect()}
    assert len(rows) == 3 and rows[1] == rows[2]
    for rated in (ratings.limit(0), ratings.where("grade = 0")):
        model = op.train(docs, rated)
        assert op.grade(docs.limit(0), model).count() == 0
        assert op.grade(docs, model).count() == 3


def test_registered_job_grades_every_document(spark, sf001):
    rows = op.graded_documents(spark, sf001).collect()
    assert len(rows) == read_input(spark, sf001, "documents").count()
    assert all(0 <= r.tail_probability <= 1 and r.kept == (r.tail_probability >= 0.5) for r in rows)


def test_fit_beats_any_other_weights_nearby():
    """The fitted model is a maximum of the penalised likelihood, written out from its definition."""
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 60)
    rows = [np.unique(rng.integers(0, 5, 3) + 5 * (g if rng.random() < 0.7 else rng.integers(0, 3))) for g in grades]
    model = op.fit(rows, grades)

    def loss(weights, thresholds):
        total = op.PENALTY * (weights**2).sum() / 2
        for own, g in zip(rows, grades):
            passed = [1.0, *(1 / (1 + np.exp(t - weights[own].sum())) for t in thresholds), 0.0]
            total -= np.log(passed[g] - passed[g + 1])
        return total

    best = loss(model.weights.astype(float), model.thresholds)
    for k in range(15):
        for step in (-0.3, 0.3):
            changed = model.weights.astype(float)
            changed[k] += step
            assert loss(changed, model.thresholds) > best
    for k in range(2):
        for step in (-0.2, 0.2):
            changed = model.thresholds.copy()
            changed[k] += step
            assert loss(model.weights.astype(float), changed) > best
