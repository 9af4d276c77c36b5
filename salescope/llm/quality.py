"""Quality grades of texts by ordinal regression.

Graded ratings are fitted with a cumulative-link model: one weight for each
hashed text feature, shared by all grades, and ordered thresholds between the
grades. A text gets its expected grade and the probability of reaching the top
grades, by which a corpus can be selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.hashing import mix, shingle_hashes, word_hashes
from salescope.llm.support import blocks, read_input, text_bytes

FEATURE_BITS = 18
#: The model is fitted on at most so many rated documents, drawn evenly.
RATED_DOCUMENTS = 20_000
STEPS = 150
#: Words in a run that counts as repeated. Single words recur the more, the longer a text is; runs hardly do by chance.
REPEATED_WORDS = 3
#: Weight penalty over all rows together, as from a normal prior: it matters less the more rows there are.
PENALTY = 0.2
#: Grades of rated documents.
HARMFUL, POOR, GOOD = 0, 1, 2

_SPACE = b" "[0]
#: Keeps letters (A-Z as a-z) and bytes of other scripts, all else being white space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256))
#: Keeps runs of symbols, with digits alike.
SYMBOLS = bytes(_SPACE if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 or b <= 32 else 48 if 48 <= b <= 57 else b for b in range(256))
UPPER = np.array([65 <= b <= 90 for b in range(256)])


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashed features of each text: its words, its runs of symbols, and coarse shares of symbols, capitals, repeated runs of words and doubled words."""
    words, word_at = word_hashes([t.translate(LETTERS) for t in texts])
    runs, run_at = word_hashes([t.translate(SYMBOLS) for t in texts])
    out = []
    for i, text in enumerate(texts):
        mine, marks = words[word_at[i] : word_at[i + 1]], runs[run_at[i] : run_at[i + 1]]
        distinct, repeatable = np.unique(mine), shingle_hashes(mine, REPEATED_WORDS)
        n = max(1, len(mine))
        shares = (
            len(marks) / n,
            UPPER[np.frombuffer(text, np.uint8)].sum() / max(1, len(text)),
            1 - len(np.unique(repeatable)) / len(repeatable) if len(repeatable) else 0,
            (mine[1:] == mine[:-1]).sum() / n,
        )
        coarse = np.array([1000 * (k + 1) + int(min(20, 20 * s)) for k, s in enumerate(shares)], np.uint64)
        hashed = np.concatenate([distinct, mix(np.unique(marks) + np.uint64(1)), mix(coarse)])
        out.append(np.unique(hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return out


def _cumulative(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(rows: list[np.ndarray], grades: np.ndarray, top: int = GOOD) -> Model:
    """Maximum likelihood with a small penalty on the weights, by Adam over all rows.

    P(grade > k) is the logistic function of (weights - threshold k). The
    thresholds are a first one and positive steps, so they stay in order. There
    is one for each grade up to ``top``, also for those that no row has.
    """
    top = int(grades.max(initial=top))
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(rows):
        return Model(weights, np.zeros(top))
    at = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    reached = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(reached / (1 - reached))
    raw = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    values = np.concatenate([weights, raw])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    index = np.arange(len(rows))
    for step in range(1, STEPS + 1):
        weights, raw = values[:-top], values[-top:]
        thresholds = raw[0] + np.concatenate([[0], np.cumsum(np.exp(raw[1:]))])
        score = np.bincount(owner, weights[at], len(rows))
        # Chances of passing each threshold, with certain ends; a grade's chance is a difference of two.
        passed = np.column_stack([np.ones(len(rows)), _cumulative(score[:, None] - thresholds), np.zeros(len(rows))])
        slope = passed * (1 - passed)
        chance = np.maximum(passed[index, grades] - passed[index, grades + 1], 1e-12)
        by_score = (slope[index, grades + 1] - slope[index, grades]) / chance
        by_threshold = np.zeros((len(rows), top + 2))
        by_threshold[index, grades] += slope[index, grades] / chance
        by_threshold[index, grades + 1] -= slope[index, grades + 1] / chance
        each = by_threshold[:, 1:-1].mean(axis=0)
        by_raw = np.concatenate([[each.sum()], [each[k:].sum() * np.exp(raw[k]) for k in range(1, top)]])
        gradient = np.concatenate([(np.bincount(at, by_score[owner], len(weights)) + PENALTY * weights) / len(rows), by_raw])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    raw = values[-top:]
    return Model(values[:-top].astype(np.float32), raw[0] + np.concatenate([[0], np.cumsum(np.exp(raw[1:]))]))


def train(docs: DataFrame, ratings: DataFrame, limit: int = RATED_DOCUMENTS) -> Model:
    """Fit on at most ``limit`` rated documents; ``ratings`` has ``doc_id`` and ``grade`` (0 upwards, nulls aside)."""
    drawn = ratings.where("grade is not null").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for _, texts in blocks(batch) for f in features(texts)]
            yield pa.RecordBatch.from_pydict({"grade": batch.column("grade"), "features": pa.array(found, pa.binary())})

    # The drawn ratings are bounded by ``limit``: one scan of the texts picks their documents.
    rated = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(drawn), "doc_id").select("text", F.col("grade").cast("int").alias("grade"))
    rows = rated.mapInArrow(run, "grade int, features binary").collect()
    return fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], np.int64))


def grade(docs: DataFrame, model: Model, least: int = GOOD, chance: float = 0.5) -> DataFrame:
    """Grade every whole text.

    Returns ``doc_id, expected_grade, tail_probability`` (of reaching ``least``)
    and ``kept`` (whether that is ``chance`` or more). A null text is graded as
    an empty one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            scores = np.array([weights[f].sum(dtype=np.float64) for _, texts in blocks(batch) for f in features(texts)])
            passed = _cumulative(scores[:, None] - thresholds)
            tail = passed[:, least - 1]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "expected_grade": pa.array(passed.sum(axis=1)), "tail_probability": pa.array(tail), "kept": pa.array(tail >= chance)})

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from the quality and toxicity flags: harmful texts lowest, then poor ones, then good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, HARMFUL).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD).alias("grade"))


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Grades of the whole ``documents`` table by a model fitted on the labelled ones."""
    docs = read_input(spark, base, "documents")
    return grade(docs, train(docs, ratings_from_labels(read_input(spark, base, "labels"))))
