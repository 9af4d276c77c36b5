"""A training corpus from raw documents: known languages, no copies, no repeated passages, packed.

``STAGES`` lists the steps in order. Each takes the documents that the step
before kept and returns them with the same columns; the last returns packed
token pieces. ``run`` applies them, writing each result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import exact_duplicates, language, packing, repeated_passages, shingle_join
from salescope.llm.support import free_name, keyed, passing_tables, read_input, stored


class Rows:
    """Documents with a key unique to each row while a stage decides which rows go; ids may be null or repeated."""

    def __init__(self, docs: DataFrame):
        self.columns = docs.columns
        self.key = free_name(docs, "row")
        self.keyed = keyed(docs, self.key)

    def named_by_key(self) -> DataFrame:
        """The rows with their key in place of the id, for operators that name documents by ``doc_id``."""
        return self.keyed.drop("doc_id").withColumnRenamed(self.key, "doc_id")

    def one_of_each(self, groups: DataFrame, largest: bool) -> DataFrame:
        """The row with the largest or smallest id of each group, a null id losing to any other. ``groups`` has a row's key and its group."""
        place = F.struct(F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull(), "doc_id", self.key)
        sets = groups.toDF(self.key, "group_").join(self.keyed.select(self.key, "doc_id"), self.key)
        best = sets.groupBy("group_").agg((F.max if largest else F.min)(place).alias("best"))
        return self.keyed.join(best.select(f"best.{self.key}"), self.key, "left_semi").select(self.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; those without a letter go."""
    texts = Rows(docs).named_by_key()
    model = language.train(texts)
    if not model.languages:
        # Without any label all texts count as one language, so that still only those without a letter go.
        model = language.train(texts.withColumn("lang", F.lit("any")))
    return language.with_language(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    rows = Rows(docs)
    return rows.one_of_each(exact_duplicates.find_exact_duplicates(rows.named_by_key()).select("doc_id", "keep_id"), largest=True)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id: five-word shingles, similarity 0.8 or more."""
    rows = Rows(docs)
    return rows.one_of_each(shingle_join.link_similar(rows.named_by_key(), words=5, percent=80).select("doc_id", "component_id"), largest=False)


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that occur elsewhere too."""
    found = repeated_passages.remove_repeats(docs, as_text=True)
    values = {c: F.col("other")[c] for c in docs.columns} | {"doc_id": F.col("doc_id"), "text": F.col("kept")}
    cleaned = found.select(*(value.alias(c) for c, value in values.items()))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, packing.vocabulary_encoder(docs))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("repeated passages", own_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return STAGES[-1][1](spark, docs, sf_dir)
