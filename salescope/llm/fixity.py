"""Fixity audit of WARC archives by Merkle trees.

Each record is hashed with its place in the archive. Ordered offset ranges of an
archive are the leaves of a tree; each node hashes its children in order. Two
replicas agree if their roots do; where they don't, only the branches that
differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.support import stored

#: Bytes of an archive under one leaf, and children of a node, both as powers of two.
RANGE_BITS = 18
BRANCH_BITS = 4
PAGES_PER_ARCHIVE = 1000


def warc_record(url: Column, record_id: Column, body: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """The bytes of a WARC 1.1 resource record; a null body is empty."""
    body = F.coalesce(body.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def archive_records(pages: DataFrame, per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """Lay pages out as records of archives, ``per_archive`` consecutive ids each.

    Returns ``archive, start, size, record_id, digest``; pages without an id are
    in archive -1.
    """
    record = warc_record(F.col("url").cast("string"), F.col("page_id"), F.col("html"))
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).cast("long").alias("archive"),
        F.col("page_id").alias("record_id"),
        F.octet_length(record).cast("long").alias("size"),
        F.sha2(record, 256).alias("digest"),
    )
    order = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0).cast("long"))).select("archive", "start", "size", "record_id", "digest")


def _hash_in_order(*columns: str) -> Column:
    """One hash of all rows of a group, sorted."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*columns)))), 256)


def merkle_tree(records: DataFrame, levels: int) -> DataFrame:
    """Nodes ``copy, archive, level, node, hash`` of every archive's tree; level 0 has the offset ranges."""
    level = records.groupBy("copy", "archive", F.shiftright("start", RANGE_BITS).alias("node")).agg(_hash_in_order("start", "size", "digest").alias("hash"))
    tree = level.withColumn("level", F.lit(0))
    for i in range(1, levels):
        level = level.groupBy("copy", "archive", F.shiftright("node", BRANCH_BITS).alias("parent")).agg(_hash_in_order("node", "hash").alias("hash")).withColumnRenamed("parent", "node")
        tree = tree.unionByName(level.withColumn("level", F.lit(i)))
    return tree


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which the replica of a set of archives differs from the original.

    Both have ``archive, start, size, record_id, digest``. Returns ``archive,
    start, record_id, state, expected, found``, the state being ``changed``,
    ``missing`` (only in the original) or ``extra``. Of repeated records at one
    place the largest digest counts.
    """
    columns = ["archive", "start", "size", "record_id", "digest"]
    records = stored(
        original.select(F.lit(0).alias("copy"), *columns).unionByName(replica.select(F.lit(1).alias("copy"), *columns)), "archive-records"
    )
    last = records.agg(F.max("start")).first()[0] or 0
    levels = 1 + -(-(last >> RANGE_BITS).bit_length() // BRANCH_BITS)
    tree = stored(merkle_tree(records, levels), "archive-trees")
    differing = None
    for i in reversed(range(levels)):
        nodes = tree.where(F.col("level") == i)
        if differing is not None:
            parents = differing.select("archive", F.col("node").alias("parent"))
            nodes = nodes.withColumn("parent", F.shiftright("node", BRANCH_BITS)).join(parents, ["archive", "parent"], "left_semi")
        sides = [F.max(F.when(F.col("copy") == c, F.col("hash"))) for c in (0, 1)]
        differing = nodes.groupBy("archive", "node").agg(sides[0].alias("a"), sides[1].alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))
    suspect = records.withColumn("node", F.shiftright("start", RANGE_BITS)).join(differing, ["archive", "node"], "left_semi")
    side = lambda c: F.max(F.when(F.col("copy") == c, F.struct("digest", "size")))
    return (
        suspect.groupBy("archive", "start")
        .agg(F.max("record_id").alias("record_id"), side(0).alias("a"), side(1).alias("b"))
        .where(~F.col("a").eqNullSafe(F.col("b")))
        .select(
            "archive",
            "start",
            "record_id",
            F.when(F.col("a").isNull(), "extra").when(F.col("b").isNull(), "missing").otherwise("changed").alias("state"),
            F.col("a.digest").alias("expected"),
            F.col("b.digest").alias("found"),
        )
    )
