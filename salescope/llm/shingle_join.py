"""Jaccard self-join of documents on word shingles, heavy sets apart from light ones.

Two documents link when their shingle sets are similar enough. Such sets must
share a number of shingles in a short prefix of a common order. Small sets are
keyed by every pair of prefix shingles (fixed-size subsets), large sets by each
prefix shingle, whose inverted lists are then scanned; the boundary is where a
set's subsets cost more than its lists. Frequent shingles come last in the
order, so lists stay short. Documents that meet in a list go to the group of
the list's smallest id, where their whole sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.hashing import mix, shingle_hashes, word_hashes
from salescope.llm.support import blocks, bucket_count, read_input, stored, text_bytes

#: Shingles in more than this share of the documents come last in the order. At most
#: (mean set size / share) shingles can be so frequent, whatever the corpus size. Documents
#: that share a shingle just below it are compared in pairs, so the share must be small.
FREQUENT_SHARE = 0.0001
#: Shingles of whole texts that a task counts at once.
COUNTED = 1 << 22
#: Cost of scanning one inverted list, in keys written.
SCAN_COST = 4
#: Documents compared in one group; larger groups are cut into blocks and compared block by block.
GROUP_ROWS = 20_000
#: Counters in a set's sketch, by which most unlike sets are told apart without their texts.
SKETCH = 256
POSTING = np.dtype([("key", "<u8"), ("doc", "<i8"), ("size", "<i4")])


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any set it links to, at least."""
    return -(-percent * n // 100)


def boundary(percent: int, scan_cost: int = SCAN_COST) -> int:
    """Largest set size for which keying pairs of prefix shingles costs less than scanning their lists."""
    n = 1
    while True:
        prefix = n + 1 - least_overlap(n + 1, percent) + 1
        if prefix * (prefix + 1) // 2 > prefix * (1 + scan_cost):
            return n
        n += 1


def join_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int, light: int) -> np.ndarray:
    """Keys of one set; linked sets share one. ``shingles`` and ``frequent`` are sorted."""
    n = len(shingles)
    if len(frequent):
        at = np.searchsorted(frequent, shingles)
        common = frequent[np.minimum(at, len(frequent) - 1)] == shingles
        shingles = np.concatenate([shingles[~common], shingles[common]])
    spare = n - least_overlap(n, percent)
    keys = []
    if n == 1:
        return shingles
    if n * percent <= light * 100:  # also sets that a light set can link to
        first, second = np.triu_indices(min(n, spare + 2), 1)
        low, high = np.minimum(shingles[first], shingles[second]), np.maximum(shingles[first], shingles[second])
        keys.append(mix(mix(low) + high))
    if n > light:
        keys.append(shingles[: spare + 1])
    return np.concatenate(keys)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each row's text."""
    for first, texts in blocks(batch):
        hashes, starts = word_hashes([t.lower() for t in texts])
        for i in range(len(texts)):
            yield first + i, np.unique(shingle_hashes(hashes[starts[i] : starts[i + 1]], words))


def repeated(values: np.ndarray, times: float) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than ``times`` times, and how often. ``values`` are sorted in place, which spares copies of them."""
    values.sort()
    apart = int(times)
    many = np.unique(values[apart:][values[apart:] == values[: max(0, len(values) - apart)]])
    return many, np.searchsorted(values, many, "right") - np.searchsorted(values, many)


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted shingles of more than ``FREQUENT_SHARE`` of all documents, counted over every text.

    A task reports what reaches that share in some run of ``COUNTED`` shingles; what
    is frequent overall reaches it in some. The order needs no more precision.
    """

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        documents = len(sets)
        held = np.concatenate([np.zeros(0, np.uint64), *sets])
        sets.clear()  # the sorted copy is all that is held from here on
        values, counts = repeated(held, max(3, FREQUENT_SHARE * documents))
        return pa.RecordBatch.from_pydict({"shingle": pa.array(values.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for _, shingles in _sets(batch, words):
                sets.append(shingles)
                held += len(shingles)
                if held >= COUNTED:
                    yield often(sets)
                    held = 0
        yield often(sets)

    total = docs.count()
    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") > max(3, FREQUENT_SHARE * total)).select("shingle").toPandas()
    return np.sort(frequent["shingle"].to_numpy(np.int64).view(np.uint64))


def pack_postings(buckets: int):
    """Deal each document's keys into buckets, packed per task batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.frombuffer(k.as_py(), "<u8") for k in batch.column("keys")]
            sizes = np.array([len(k) for k in keys])
            rows = np.empty(sizes.sum(), POSTING)
            if not len(rows):
                continue
            rows["key"] = np.concatenate(keys)
            rows["doc"] = np.repeat(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), sizes)
            rows["size"] = np.repeat(batch.column("n_shingles").to_numpy(), sizes)
            yield packed(rows, rows["key"], buckets)

    return run


def packed(rows: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row of bytes for each bucket that ``rows`` fall in by ``keys``."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(rows)])]
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts], pa.int32()), "rows": pa.array(parts, pa.binary())})


def scan_lists(percent: int):
    """Scan a bucket's inverted lists: each document with the smallest id of every list it is in."""

    def run(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), POSTING)
        rows = rows[np.lexsort((rows["size"], rows["key"]))]
        # A list ends where the key changes, or where sizes are too far apart to link.
        same = (rows["key"][1:] == rows["key"][:-1]) & (rows["size"][:-1].astype(np.int64) * 100 >= rows["size"][1:].astype(np.int64) * percent)
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        lengths = np.diff(np.append(starts, len(rows)))
        leader = np.repeat(np.minimum.reduceat(rows["doc"], starts), lengths)
        shared = np.repeat(lengths > 1, lengths)
        pairs = np.unique(np.stack([rows["doc"][shared], leader[shared]]), axis=1)
        return pa.table({"doc_id": pa.array(pairs[0], pa.int64()), "leader": pa.array(pairs[1], pa.int64())})

    return run


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect each component of the group; further links inside a component are left out."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mine = [tokens[starts[i] : starts[i + 1]] for i in range(len(sets))]
    left = np.ones(len(sets), bool)
    out = []
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed] = False
        front = [seed]
        while front and left.any():
            at = front.pop()
            if 2 * left[owner].sum() < len(owner):
                keep = left[owner]
                owner, tokens = owner[keep], tokens[keep]
            mark = np.zeros(len(values), bool)
            mark[mine[at]] = True
            both = np.bincount(owner[mark[tokens]], minlength=len(sets))
            near = np.flatnonzero(left & (100 * both >= percent * (sizes + sizes[at] - both)))
            left[near] = False
            front.extend(near.tolist())
            out.extend((int(ids[at]), int(ids[i])) for i in near)
    return out


def sketch(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall on each counter (255: that many or more)."""
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=SKETCH), 255).astype(np.uint8).tobytes()


def split_groups(percent: int):
    """Cut groups into those documents that may link, directly or by others; the rest are left out.

    Two sets share at most the sum of the smaller of their counters, so no link
    is lost. A full counter says nothing, and counts as the other set's.
    """

    def split(ids: np.ndarray, sizes: np.ndarray, counters: np.ndarray) -> Iterator[tuple[int, int]]:
        left = np.argsort(ids, kind="stable")
        while len(left) > 1:
            root, front, left = ids[left[0]], [left[0]], left[1:]
            members = [root]
            while front and len(left):
                at = front.pop()
                both = np.minimum(counters[left], counters[at])
                most = both.sum(axis=1, dtype=np.int64)
                if (full := counters[at] == 255).any():
                    most = np.where((both[:, full] == 255).any(axis=1), np.minimum(sizes[left], sizes[at]), most)
                near = 100 * most >= percent * (sizes[left] + sizes[at] - most)
                front.extend(left[near])
                members.extend(ids[left[near]])
                left = left[~near]
            if len(members) > 1:
                yield from ((int(m), int(root)) for m in members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []

        def flush() -> pa.RecordBatch:
            found = list(split(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(-1, SKETCH))) if len(rows) > 1 else []
            return pa.RecordBatch.from_pydict({"doc_id": pa.array([f[0] for f in found], pa.int64()), "leader": pa.array([f[1] for f in found], pa.int64())})

        for batch in batches:
            for group, *row in zip(*(batch.column(c).to_pylist() for c in ("group", "doc_id", "n_shingles", "sketch"))):
                if group != held:
                    if len(rows) > 1:
                        yield flush()
                    held, rows = group, []
                rows.append(row)
        yield flush()

    return run


def in_blocks(met: DataFrame, group_rows: int) -> DataFrame:
    """Name the ``group`` of each (doc_id, leader). Groups above the limit are cut into blocks; every two blocks meet in one smaller group."""
    large = met.groupBy("leader").agg(F.count("*").alias("n")).where(F.col("n") > group_rows).select("leader", F.ceil(F.col("n") / group_rows).cast("int").alias("parts"))
    return (
        met.join(large, "leader", "left")
        .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), "parts")).cast("int"))
        .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
        .select("doc_id", F.xxhash64("leader", F.least("part", "other"), F.greatest("part", "other")).alias("group"))
    )


def compare_groups(words: int, percent: int):
    """Compare the whole sets of each group; a partition holds its groups' rows together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = linked(np.array(ids), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

        for batch in batches:
            keys, docs = batch.column("group").to_pylist(), batch.column("doc_id").to_pylist()
            for row, shingles in _sets(batch, words):
                if keys[row] != held:
                    if len(ids) > 1:
                        yield links()
                    held, ids, sets = keys[row], [], []
                ids.append(docs[row])
                sets.append(shingles)
        yield links()

    return run


def without_inner_groups(met: DataFrame) -> DataFrame:
    """Leave out groups whose members all meet in the group of a smaller leader too.

    ``met`` has ``doc_id`` and ``leader``. The group to compare with is that of
    the smallest leader which the group's own leader has met.
    """
    outer = met.groupBy(F.col("doc_id").alias("leader")).agg(F.min("leader").alias("outer")).where("outer < leader")
    also = met.select("doc_id", F.col("leader").alias("outer"), F.lit(1).alias("also"))
    inner = met.join(outer, "leader").join(also, ["doc_id", "outer"], "left").groupBy("leader").agg(F.count("*").alias("n"), F.count("also").alias("there")).where("n = there")
    return met.join(inner, "leader", "left_anti")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a null or empty text has none and links with nothing.
    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable by
    links), one row for each row of ``docs``; rows that repeat an id count as
    one document, and a null id stays alone. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    spark = docs.sparkSession
    light = boundary(percent)
    texts = docs.select("doc_id", text_bytes().alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Set sizes and join keys; a set equal to an earlier one of the task only names it."""
        seen: dict[bytes, int] = {}
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            sizes, twins, keys, sketches = [], [], [], []
            for row, shingles in _sets(batch, words):
                mark = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                lone = not len(shingles) or ids[row] is None
                twin = None if lone else seen.setdefault(mark, ids[row])
                new = not lone and twin == ids[row]
                sizes.append(len(shingles))
                twins.append(twin)
                keys.append(join_keys(shingles, frequent.value, percent, light).tobytes() if new else b"")
                sketches.append(sketch(shingles) if new else b"")
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "twin": pa.array(twins, pa.int64()),
                    "keys": pa.array(keys, pa.binary()),
                    "sketch": pa.array(sketches, pa.binary()),
                }
            )

    described = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, twin long, keys binary, sketch binary"), "shingle-keys")
    met = stored(
        described.select("doc_id", "n_shingles", "keys")
        .mapInArrow(pack_postings(bucket_count(spark)), "bucket int, rows binary")
        .groupBy("bucket")
        .applyInArrow(scan_lists(percent), "doc_id long, leader long")
        .distinct(),
        "shingle-meetings",
    )
    sketches = described.where(F.octet_length("keys") > 0).select("doc_id", "n_shingles", "sketch")
    likely = stored(
        in_blocks(met, group_rows)
        .join(sketches, "doc_id")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(split_groups(percent), "doc_id long, leader long")
        .distinct(),
        "shingle-groups",
    )
    groups = in_blocks(without_inner_groups(likely), group_rows).groupBy("doc_id").agg(F.collect_set("group").alias("groups"))
    # Texts travel better than their sets: they compress, and hashing them again is cheap.
    # The groups grow with the corpus, so this join is planned as a shuffle at every size.
    links = (
        texts.join(groups.hint("merge"), "doc_id")
        .select(F.explode("groups").alias("group"), "doc_id", "text")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare_groups(words, percent), "a long, b long")
    )
    twins = described.where("twin <> doc_id").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    components = connected_components(links.unionByName(twins)).withColumnRenamed("id", "doc_id")
    return described.select("doc_id", "n_shingles").join(components, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: four-word shingles, similarity 0.85."""
    return link_similar(read_input(spark, base, "documents"), words=4, percent=85)
