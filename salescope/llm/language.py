"""Language identification with a string kernel.

Two texts are as alike as the n-grams present in both, for several n at once (a
blended spectrum of presence features). The kernel is taken against a few
landmark texts (Nyström), and one ridge regression for each language scores
texts from these similarities, in batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.support import blocks, read_input, text_bytes

UNKNOWN = "und"
GRAMS = (1, 2, 3, 4)
FEATURES = 1 << 13
#: The model is fitted on at most so many labelled texts of each language, some of them being landmarks.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-2


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: list[bytes]) -> np.ndarray:
    """Which hashed n-grams each lower-cased text has, scaled to unit length; one row for each text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    data = np.frombuffer(b"".join(t.lower() for t in texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        if n in GRAMS:
            inside = np.arange(n, len(data) + 1) <= ends[owner[: len(gram)]]
            place = ((gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - 13)).astype(np.int64)
            out[owner[: len(gram)][inside], place[inside]] = 1
    return out / np.maximum(np.sqrt(out.sum(axis=1, keepdims=True)), 1)


def fit(texts: list[bytes], languages: list[str]) -> Model:
    """Kernel ridge regression on the landmarks' similarities, one language against the rest."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((0, FEATURES), np.float32), np.zeros((0, 0), np.float32))
    features, given = presence(texts), np.array(languages)
    chosen = np.concatenate([np.flatnonzero(given == name)[:LANDMARKS_PER_LANGUAGE] for name in names])
    landmarks = features[chosen]
    similar = (features @ landmarks.T).astype(np.float64)
    target = (given[:, None] == np.array(names)[None]).astype(np.float64)
    among = similar[chosen]
    weights = np.linalg.solve(similar.T @ similar + RIDGE * (among + np.eye(len(chosen))), similar.T @ target)
    return Model(names, landmarks, weights.astype(np.float32))


def train(docs: DataFrame) -> Model:
    """Fit on ``TEXTS_PER_LANGUAGE`` whole texts of each language of ``docs``, drawn evenly; null languages and texts aside."""
    labelled = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labelled.select("doc_id", "lang").withColumn("row", F.row_number().over(order)).where(F.col("row") <= TEXTS_PER_LANGUAGE)
    # The drawn ids are few, whatever the corpus: one scan picks their texts.
    rows = labelled.select("doc_id", text_bytes().alias("text")).join(F.broadcast(drawn), "doc_id").orderBy("lang", "row").collect()
    return fit([bytes(r.text) for r in rows], [r.lang for r in rows])


def _predict(texts: list[bytes], model: Model) -> Iterator[tuple[str, float]]:
    """Language and score of each text."""
    languages, landmarks, weights = model
    for at in range(0, len(texts), 256):
        part = texts[at : at + 256]
        spoken = [bool(languages) and any(map(str.isalpha, t.decode())) for t in part]
        values = (presence(part) @ landmarks.T) @ weights if languages else np.zeros((len(part), 1))
        for v, best, s in zip(values, values.argmax(axis=1), spoken):
            yield (languages[best], float(min(1, max(0, v[best])))) if s else (UNKNOWN, 0.0)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of each whole text, from the text alone.

    Returns ``doc_id, lang_pred, score`` (0 to 1). A text that is null or has no
    letter gets ``und`` and 0, as does every text if the model has seen none.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for _, texts in blocks(batch, limit=1 << 20) for f in _predict(texts, shared.value)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())})

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language by ``model``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text).cast(pa.binary()).fill_null(b"")], ["text"])
            found = [language != UNKNOWN for _, part in blocks(texts, limit=1 << 20) for language, _ in _predict(part, shared.value)]
            yield batch.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out quarter."""
    docs = read_input(spark, base, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return classify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
