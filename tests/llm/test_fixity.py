import hashlib

from pyspark.sql import functions as F

from salescope.llm import fixity as op
from salescope.llm.support import read_input


def test_records_are_laid_out_end_to_end(spark):
    pages = spark.createDataFrame([(1, "http://a/", "é", 5), (2, None, None, 5), (None, "u", "x", 5), (1500, "u", "", 5)], "page_id long, url string, html string, size int")
    rows = {r.record_id: r for r in op.archive_records(pages).collect()}
    record = (
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: text/html\r\nWARC-Record-ID: <urn:page:1>\r\n"
        "WARC-Target-URI: http://a/\r\nContent-Length: 2\r\n\r\né\r\n\r\n"
    ).encode()
    assert (rows[1].start, rows[1].size, rows[1].digest) == (0, len(record), hashlib.sha256(record).hexdigest())
    assert rows[2].start == len(record) and rows[2].archive == 0
    assert rows[None].archive == -1 and rows[1500].archive == 1


def test_damage_is_located(spark, sf001):
    """The damage is made up for the test: some records changed, dropped or added."""
    good = op.archive_records(read_input(spark, sf001, "pages"), per_archive=40)
    bad = good.where("record_id % 17 <> 3").withColumn("digest", F.when(F.col("record_id") % 19 == 4, F.lit("x")).otherwise(F.col("digest")))
    extra = spark.createDataFrame([(999, 10, 5, 1, "y")], good.schema)
    found = {(r.archive, r.record_id, r.state) for r in op.audit(good, bad.unionByName(extra)).collect()}
    ids = {r.record_id: r.archive for r in good.collect()}
    want = {(a, i, "missing") for i, a in ids.items() if i % 17 == 3} | {(a, i, "changed") for i, a in ids.items() if i % 17 != 3 and i % 19 == 4}
    assert found == want | {(999, 1, "extra")} and len(want) > 5


def test_equal_and_empty_replicas(spark, sf001):
    good = op.archive_records(read_input(spark, sf001, "pages"))
    assert op.audit(good, good).count() == 0
    assert op.audit(good.limit(0), good.limit(0)).count() == 0
    assert op.audit(good, good.limit(0)).where("state = 'missing'").count() == good.count()
