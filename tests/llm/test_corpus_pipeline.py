import os

import corpus_pipeline
from salescope.llm.support import keyed, read_input, stored
from salescope.session import work_dir


def test_stages_keep_columns_and_reduce(spark, sf001):
    docs = read_input(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "stage-test")
        assert docs.columns == columns, name
        after = docs.count()
        assert 0 < after <= before
        before = after
    packed = corpus_pipeline.packed_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_irregular_documents(spark):
    long = "These are many words that make up a passage which several of the documents repeat, long enough to be found as one. " * 2
    rows = [
        (1, "An own text of a few words, unlike any other.", "en"), (2, "an own text of a few words, unlike any other.", "en"), (2, "an own text of a few words, unlike any other.", "en"),
        (3, None, None), (4, "...", "en"), (5, "Eins. " + long, "de"), (6, "Something else entirely comes first here, and then this follows: " + long, "en"), (None, "No id, but words.", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage-test")
    got = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(got) == 4
    assert set(got) == {2, 5, 6, None} and got[5] == "Eins." or got[5] == "Eins"
    assert corpus_pipeline.packed_sequences(spark, docs, "").count() == 4
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        empty = stored(stage(spark, empty, ""), "stage-test") if stage is not corpus_pipeline.packed_sequences else stage(spark, empty, "")
    assert empty.count() == 0


def test_rows_with_null_or_repeated_ids_stay(spark):
    rows = [
        (None, "The first text without an id is about rivers.", "en"), (None, "Another one describes how bread is baked.", "en"), (None, "...", "en"),
        (4, "Number four tells of ships and harbours.", "en"), (4, "The same number, yet a text on mountains.", "en"), (5, "Another one describes how bread is baked.", "en"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage-test")
    assert {tuple(r) for r in docs.collect()} == {rows[0], rows[3], rows[4], rows[5]} and docs.count() == 4


def test_corpus_without_language_labels_stays(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, "1, 2, 3", None), (3, None, None), (4, "Слова", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_columns_of_any_name_and_marks_of_broken_text_stay(spark):
    passage = "é" * 150  # an odd number of bytes before it makes a cut fall inside a character
    rows = [(1, f"One � begins with its own words. {passage}a", 1, 2, 3, 4), (2, f"Another is quite unlike the first. �{passage}", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _ int, row int, none int, _metadata int")
    got = {r.doc_id: r for r in corpus_pipeline.own_passages(spark, docs, "").collect()}
    assert got[1][2:] == (1, 2, 3, 4) and got[1].text == "One � begins with its own words. a" and got[2].text == "Another is quite unlike the first. �"
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        assert sorted(tuple(r) for r in stage(spark, docs, "").collect()) == rows


def test_row_keys_are_the_same_in_every_scan(spark, scratch_dir):
    spark.range(1000).repartition(7).write.parquet(f"{scratch_dir}/rows")
    rows = keyed(spark.read.parquet(f"{scratch_dir}/rows"), "key")
    first = {r.id: r.key for r in rows.collect()}
    assert len(set(first.values())) == 1000
    assert first == {r.id: r.key for r in rows.where("id >= 0").repartition(3).collect()}


def test_run_leaves_only_its_results(spark, sf001):
    folder = work_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert corpus_pipeline.run(spark, sf001).count() > 0
    names = {n.rsplit("-", 1)[0] for n in set(os.listdir(folder)) - before}
    assert names == {"language", "exact-copies", "near-copies", "repeated-passages", "token-pieces"}
