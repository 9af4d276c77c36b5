from salescope.llm import exact_duplicates as op
from tests.support import assert_matches_sql


def test_whole_table_matches_sql(spark, sf001):
    assert_matches_sql(op.exact_duplicates(spark, sf001), op.EXACT_DUPLICATES_SQL, sf001, key=["doc_id"])


def rows(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in df.collect())


def test_nulls_repeats_and_a_full_filter(spark):
    docs = spark.createDataFrame(
        [(1, "Aa", "x"), (2, "aA", "x"), (3, None, "x"), (4, "", "x"), (5, "É", "x"), (6, "é", "x"), (7, "b", "x"), (7, "b", "x"), (None, "aa", "x")],
        "doc_id long, text string, kept string",
    )
    want = [
        (False, 1, 2, 3, False), (False, 2, 2, 3, True), (False, 3, 4, 2, False), (False, 4, 4, 2, True), (False, 5, 5, 1, True),
        (False, 6, 6, 1, True), (False, 7, 7, 2, False), (False, 7, 7, 2, True), (True, 0, 2, 3, False),
    ]
    assert rows(op.find_exact_duplicates(docs)) == want
    assert rows(op.find_exact_duplicates(docs, max_filter_bits=64)) == want


def test_common_and_rare_texts_side_by_side(spark):
    # 3,000 rows: a third one text, pairs that are too rare to be common, and single ones
    text = lambda i: "same" if i % 3 == 0 else f"pair {i // 6}" if i % 3 == 1 else f"single {i}"
    docs = spark.createDataFrame([(i, text(i)) for i in range(3000)], "doc_id long, text string")
    groups = {}
    for i in range(3000):
        groups.setdefault(text(i), []).append(i)
    want = [(False, i, max(groups[text(i)]), len(groups[text(i)]), i == max(groups[text(i)])) for i in range(3000)]
    assert rows(op.find_exact_duplicates(docs)) == want


def test_empty_table(spark):
    assert op.find_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
