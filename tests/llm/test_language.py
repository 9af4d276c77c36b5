import numpy as np

from salescope.llm import language as op
from salescope.llm.support import read_input


def test_held_out_accuracy(spark, sf01):
    truth = {r.doc_id: r.lang for r in read_input(spark, sf01, "documents").select("doc_id", "lang").collect()}
    rows = [r for r in op.document_languages(spark, sf01).collect()]
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(tested) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_without_a_model(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 1), (2, "der Hund und die Katze", "de", 1), (3, None, "en", 1), (4, "12 _ !", None, 1), (5, "", "de", 1), (None, "und die Hunde", None, 1), (6, "² ½ Ⅷ ٣", "en", 1)],
        "doc_id long, text string, lang string, score int",
    )
    got = {r.doc_id: r.lang_pred for r in op.classify(docs, op.train(docs)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und", None: "de"}
    empty = docs.limit(0)
    assert op.classify(empty, op.train(empty)).count() == 0
    assert {r.lang_pred for r in op.classify(docs, op.train(empty)).collect()} == {"und"}


def test_kernel_and_ridge_equal_their_definitions():
    texts = [b"the cat sat", b"a dog ran", b"der Hund lief", b"die Katze", b"le chat noir", b"un chien court"]
    languages = ["en", "en", "de", "de", "fr", "fr"]
    grams = [{(n, t.lower()[i : i + n]) for n in op.GRAMS for i in range(len(t) - n + 1)} for t in texts]
    shared = op.presence(texts) @ op.presence(texts).T
    for i, a in enumerate(grams):
        for j, b in enumerate(grams):
            assert abs(shared[i, j] - len(a & b) / np.sqrt(len(a) * len(b))) < 0.08  # hashed grams may collide
    model = op.fit(texts, languages)
    # With every text as a landmark, the weights solve kernel ridge regression.
    kernel = shared.astype(float)
    target = np.array([[name == own for name in model.languages] for own in languages], float)
    fitted = kernel @ np.linalg.solve(kernel @ kernel + op.RIDGE * (kernel + np.eye(6)), kernel @ target)
    assert np.allclose((op.presence(texts) @ model.landmarks.T) @ model.weights, fitted, atol=1e-3)
