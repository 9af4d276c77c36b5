"""Byte passages that occur more than once in a corpus, and texts without them.

Every 200-byte window is filed under the smallest hash of the 32-byte grams in
it, so equal windows are filed alike wherever they lie. Neighbouring windows
with the same gram form one stretch. Most stretches have a gram seen nowhere
else and are done with; stretches that are equal as a whole repeat as a whole.
Only the rest, where repeats begin or end, has its bytes compared (or, where very
many stretches share a gram, its windows counted over all tasks): the windows
that recur and can't be extended to the left alike form an enhanced suffix
array, and a stack scan over its common prefixes outputs the tree of maximal
repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.llm.hashing import running_sums, stretch_hashes
from salescope.llm.support import blocks, bucket_count, free_name, keyed, read_input, stored, text_bytes
from salescope.llm.shingle_join import packed

LENGTH = 200
GRAM = 32
#: Longest run of bytes hashed at once; positions in it take the low bits of a gram's rank.
PIECE = 1 << 21
#: Stretches of one gram whose bytes are compared in one task. Those of a more frequent gram have their windows counted instead.
TOGETHER = 4096
#: A stretch of windows: its gram, the hash of its bytes, and where it lies. ``known`` marks stretches already found to repeat.
STRETCH = np.dtype([("gram", "<u8"), ("bytes", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("windows", "<u2"), ("known", "?")])


def stretches(texts: list[bytes], length: int, gram: int) -> np.ndarray:
    """All stretches of windows of ``texts``, ``doc`` being the text's position in the list."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n = len(data) - length + 1
    if n < 1:
        return np.empty(0, STRETCH)
    sums = running_sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = stretch_hashes(sums, at, at + gram)
    low = np.uint64(PIECE - 1)
    # The smallest rank in each window: minima over doubled widths, then one overlapping pair.
    best, width, wanted = (grams & ~low) | at.astype(np.uint64), 1, length - gram + 1
    while 2 * width <= wanted:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < wanted:
        best = np.minimum(best[: len(best) - (wanted - width)], best[wanted - width :])
    whole = np.ones(n + length, bool)
    for end in ends[:-1]:
        whole[max(0, end - length + 1) : end] = False
    windows = np.flatnonzero(whole[:n])
    if not len(windows):
        return np.empty(0, STRETCH)
    best = best[windows]
    cuts = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1] + 1) | (best[1:] != best[:-1])]))
    first, last = windows[cuts], windows[np.append(cuts[1:], len(windows)) - 1]
    out = np.zeros(len(cuts), STRETCH)
    out["gram"] = grams[(best[cuts] & low).astype(np.int64)]
    out["bytes"] = stretch_hashes(sums, first, last + length)
    out["doc"] = np.searchsorted(ends, first, side="right")
    out["start"] = first - np.concatenate([[0], ends])[out["doc"]]
    out["windows"] = last - first + 1
    return out


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Cut a very long text into pieces that overlap by one byte less than a window."""
    step = PIECE // 2
    for start in range(0, max(1, len(text) - length + 1), step):
        yield start, text[start : start + step + length - 1]


def deal_stretches(length: int, gram: int, buckets: int):
    """Deal stretches into buckets by gram. Of those that repeat within a batch one is dealt; all are output as spans (bucket -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for first, texts in blocks(batch, limit=PIECE // 4):
                cut = [(first + i, start, piece) for i, text in enumerate(texts) for start, piece in _pieces(text, length)]
                groups = [cut] if sum(len(t) for t in texts) < PIECE else [[c] for c in cut]
                for group in groups:
                    part = stretches([c[2] for c in group], length, gram)
                    part["start"] += np.array([c[1] for c in group])[part["doc"]]
                    part["doc"] = ids[np.array([c[0] for c in group])[part["doc"]]]
                    found.append(part)
            rows = np.concatenate(found) if found else np.empty(0, STRETCH)
            if not len(rows):
                continue
            rows = rows[np.lexsort((rows["bytes"], rows["gram"]))]
            new = np.concatenate([[True], (rows["gram"][1:] != rows["gram"][:-1]) | (rows["bytes"][1:] != rows["bytes"][:-1])])
            again = np.repeat(np.diff(np.append(np.flatnonzero(new), len(rows))) > 1, np.diff(np.append(np.flatnonzero(new), len(rows))))
            rows["known"] = again
            yield packed(rows[new], rows["gram"][new], buckets)
            spare = rows[again & ~new]
            # Spans already known only pass through, spread over the buckets by place.
            if len(spare):
                yield packed(spare, spare["bytes"] + spare["start"].astype(np.uint64) + spare["doc"].astype(np.uint64), buckets)

    return run


def sort_out(length: int):
    """Tell a bucket's stretches that repeat as a whole from those whose bytes must be compared."""

    def run(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), STRETCH)
        rows = rows[np.lexsort((rows["bytes"], rows["gram"]))]
        new_gram = np.concatenate([[True], rows["gram"][1:] != rows["gram"][:-1]])
        new = new_gram | np.concatenate([[True], rows["bytes"][1:] != rows["bytes"][:-1]])
        count = np.diff(np.append(np.flatnonzero(new), len(rows)))
        repeats = np.repeat(count > 1, count) | rows["known"]
        # A gram needs its bytes compared if it has several kinds of stretches, and one of them was seen once.
        group = np.cumsum(new_gram) - 1
        kinds = np.bincount(group, new)
        once = np.bincount(group, ~repeats)
        compare = new & (kinds > 1)[group] & (once > 0)[group]
        spans, open_ = rows[repeats], rows[compare]
        return pa.table(
            {
                "doc_id": pa.array(np.concatenate([spans["doc"], open_["doc"]]), pa.int64()),
                "start": pa.array(np.concatenate([spans["start"], open_["start"]]), pa.int64()),
                "size": pa.array(np.concatenate([spans["windows"], open_["windows"]]).astype(np.int64) + length - 1, pa.int64()),
                "gram": pa.array(np.concatenate([np.zeros(len(spans), np.int64), open_["gram"].view(np.int64)]), pa.int64(), mask=np.arange(len(spans) + len(open_)) < len(spans)),
            }
        )

    return run


def common_prefix(a: bytes, b: bytes) -> int:
    """Bytes that ``a`` and ``b`` share at their start."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def maximal_repeats(suffixes: list[bytes], before: list[int | None], length: int) -> Iterator[tuple[int, list[int]]]:
    """(size, occurrences) of each repeat of ``length`` bytes or more that can be extended neither way.

    ``before`` has the byte left of each suffix, or None where nothing precedes
    it. The suffixes are sorted; a stack holds the open intervals of common
    prefixes, and an interval is output when it closes if its occurrences have
    different bytes on their left. Occurrences of an inner interval are also
    those of the intervals around it.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack: list[tuple[int, int]] = []  # (common prefix, first position in the order)
    for i in range(1, len(order) + 1):
        shared = common_prefix(suffixes[order[i - 1]], suffixes[order[i]]) if i < len(order) else 0
        first = i - 1
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            inside = order[first:i]
            left = {before[k] for k in inside}
            if size >= length and (len(left) > 1 or None in left):
                yield size, inside
        if shared >= length and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def compare_bytes(length: int, hold: int = 4 << 20):
    """Find the repeats among stretches that share a gram; a partition holds each gram's stretches together."""

    def spans(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(h[2] for h in held), np.uint8)
        sizes = np.array([len(h[2]) for h in held])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(held)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[owner] + offset
        sums = running_sums(data)
        _, kind, times = np.unique(stretch_hashes(sums, at, at + length), return_inverse=True, return_counts=True)
        times = times[kind]
        # A window that recurs as often together with the byte before it extends to the left alike everywhere.
        again, inner = times > 1, np.flatnonzero((times > 1) & (offset > 0))
        _, wider, wider_times = np.unique(stretch_hashes(sums, at[inner] - 1, at[inner] + length), return_inverse=True, return_counts=True)
        again[inner[wider_times[wider] == times[inner]]] = False
        picked = np.flatnonzero(again)
        by_kind = picked[np.argsort(kind[picked], kind="stable")]
        found: set[tuple[int, int, int]] = set()
        cuts = np.flatnonzero(np.diff(kind[by_kind], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(by_kind)]):
            places = [(int(owner[k]), int(offset[k])) for k in by_kind[a:b]]
            longest = [0] * len(places)
            tails = [held[i][2][j:] for i, j in places]
            for size, inside in maximal_repeats(tails, [held[i][2][j - 1] if j else None for i, j in places], length):
                for k in inside:
                    longest[k] = max(longest[k], size)
            found.update((held[i][0], held[i][1] + j, size) for (i, j), size in zip(places, longest) if size)
        return pa.RecordBatch.from_pydict({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("doc_id", "start", "size"))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for gram, doc, start, data in zip(*(batch.column(c).to_pylist() for c in ("gram", "doc_id", "start", "stretch"))):
                if gram != last and size >= hold:
                    yield spans(held)
                    held, size = [], 0
                last = gram
                held.append((doc, start, data))
                size += len(data)
        if held:
            yield spans(held)

    return run


def window_places(length: int):
    """Every window of the stretches: its gram, the hash of its bytes, and where it lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = part.column("stretch").to_pylist()
                sizes = np.array([len(t) for t in texts])
                counts = sizes - length + 1
                owner = np.repeat(np.arange(len(texts)), counts)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = (np.cumsum(sizes) - sizes)[owner] + offset
                hashes = stretch_hashes(running_sums(np.frombuffer(b"".join(texts), np.uint8)), first, first + length)
                gram, doc, start = (part.column(c).to_numpy(zero_copy_only=False)[owner] for c in ("gram", "doc_id", "start"))
                yield pa.RecordBatch.from_pydict({"gram": pa.array(gram), "window": pa.array(hashes.view(np.int64)), "doc_id": pa.array(doc), "start": pa.array(start + offset)})

    return run


def recurring_windows(cut: DataFrame, length: int, together: int) -> DataFrame:
    """``doc_id, start, size`` of each window that occurs more than once among the stretches ``cut``.

    Counts are summed up in each task first. Windows with more than ``together``
    places are few and go to all tasks, so no task gets all places of one.
    """
    places = cut.mapInArrow(window_places(length), "gram long, window long, doc_id long, start long")
    again = stored(places.groupBy("gram", "window").agg(F.count("*").alias("n")).where("n > 1"), "passage-windows")
    key = ["gram", "window"]
    frequent = F.broadcast(again.where(F.col("n") > together).select(key))
    found = places.join(frequent, key, "left_semi").unionByName(places.join(frequent, key, "left_anti").join(again.where(F.col("n") <= together), key, "left_semi"))
    return found.select("doc_id", "start", F.lit(length).cast("long").alias("size"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Stretches ``doc_id, start, size`` (in bytes) whose every window of ``length`` bytes also starts elsewhere.

    Spans of one document may overlap. ``docs`` has the bytes ``text`` and a
    ``doc_id`` that is unique and never null.
    """
    spark = docs.sparkSession
    sorted_out = stored(
        docs.mapInArrow(deal_stretches(length, gram, bucket_count(spark)), "bucket int, rows binary")
        .groupBy("bucket")
        .applyInArrow(sort_out(length), "doc_id long, start long, size long, gram long"),
        "passage-stretches",
    )
    unsettled = sorted_out.where("gram is not null")
    # One gram at most for every ``TOGETHER`` stretches.
    crowded = unsettled.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > TOGETHER).select("gram", F.lit(True).alias("crowded"))
    wanted = (
        unsettled.join(F.broadcast(crowded), "gram", "left")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size", "gram", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
                text = text.as_py() if places else b""
                out.extend((p["gram"], doc, p["start"], text[p["start"] : p["start"] + p["size"]], p["crowded"]) for p in places or ())
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([o[k] for o in out], kind) for k, (name, kind) in enumerate((("gram", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stretch", pa.binary()), ("crowded", pa.bool_())))}
            )

    cut = stored(docs.join(wanted, "doc_id", "left").mapInArrow(cut_out, "gram long, doc_id long, start long, stretch binary, crowded boolean"), "passage-edges")
    compared = (
        cut.where("not crowded")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(compare_bytes(length), "doc_id long, start long, size long")
    )
    return sorted_out.where("gram is null").select("doc_id", "start", "size").unionByName(compared).unionByName(recurring_windows(cut.where("crowded"), length, TOGETHER))


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted (start, end) of the runs that the spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, as_text: bool = False) -> DataFrame:
    """Each document's text without the bytes covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Texts are compared as UTF-8 bytes; null counts as empty; matches never cross
    documents, and overlapping matches count. Returns ``doc_id, n_bytes, spans``
    (sorted, disjoint ``start, end``), ``kept`` (the remaining bytes) and
    ``other`` (all other columns of ``docs`` as a struct), one row for each row
    of ``docs``. Each row is a document of its own, whatever its id: ids may be
    null or repeated. With ``as_text``, ``kept`` is text instead of bytes, without
    the rest of characters that a cut has split.
    """
    other = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    row = free_name(docs, "row")
    # A struct needs a field, also where there are no other columns.
    texts = keyed(docs, row).select(F.col(row).alias("row"), "doc_id", text_bytes().alias("text"), F.struct(*other, F.lit(None).cast("boolean").alias(free_name(docs, "none"))).alias("other"))
    found = repeated_spans(texts.select(F.col("row").alias("doc_id"), "text"), length, gram)
    spans = found.groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                runs = merge_spans(found or [])
                edges = [0, *(x for run in runs for x in run), len(text)]
                sizes.append(len(text))
                gone.append([{"start": a, "end": b} for a, b in runs])
                parts = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append("".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(gone, kind), "kept": pa.array(kept, pa.string() if as_text else pa.binary()), "other": batch.column("other")})

    schema = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept " + ("string" if as_text else "binary")).add(texts.schema["other"])
    return texts.join(spans, "row", "left").mapInArrow(remove, schema)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What repeated passages of 200 bytes or more take from every document of the whole table."""
    return remove_repeats(read_input(spark, base, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
