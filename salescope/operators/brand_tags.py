"""Brand tagging of listing names by an automaton over all keywords.

An Aho-Corasick automaton finds every keyword in one pass over a name, however
many keywords there are. It is built in the tasks from the list of keywords,
which is sent to all of them while it is small. A larger list is dealt into
parts by keyword, and every part meets every name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of keywords in one automaton, and of names that one task searches with it.
KEYWORD_BYTES = 8 << 20
NAME_BYTES = 64 << 20
FOUND = "product_name string, priority bigint, brand string"


def build_automaton(rules: Iterable[tuple[str, int, str]]) -> ahocorasick.Automaton:
    """An automaton over (keyword, priority, brand); each match gives its (priority, brand)."""
    automaton = ahocorasick.Automaton()
    for keyword, priority, brand in rules:
        automaton.add_word(keyword, (priority, brand))
    automaton.make_automaton()
    return automaton


def first_matches(names: pa.Array, automaton: ahocorasick.Automaton) -> pa.Table:
    """Each name with the priority and brand of its first matching rule, null without one."""
    none = (None, None)
    ready = len(automaton) > 0
    best = [min((match for _, match in automaton.iter(name)), default=none) if ready else none for name in names.to_pylist()]
    columns = [names, pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())]
    return pa.Table.from_arrays([pa.chunked_array([c]) if isinstance(c, pa.Array) else c for c in columns], ["product_name", "priority", "brand"])


def _rule_rows(rules: pa.Table) -> Iterator[tuple[str, int, str]]:
    return zip(*(rules.column(c).to_pylist() for c in ("keyword", "priority", "brand")))


def tag_brands(names: DataFrame, rules: DataFrame, fallback: str = "other", keyword_bytes: int = KEYWORD_BYTES, name_bytes: int = NAME_BYTES) -> DataFrame:
    """Tag each distinct ``product_name`` with the brand of its first matching rule.

    ``rules`` has (priority, keyword, brand); the matching keyword with the
    smallest priority wins (substring, case-sensitive, whole name). Empty
    keywords match nothing, and null names are left out.
    """
    best = (
        rules.filter(F.length("keyword") > 0)
        .groupBy("keyword")
        .agg(F.min("priority").cast("bigint").alias("priority"), F.min_by("brand", "priority").alias("brand"))
    )
    titles = names.select("product_name").filter(F.col("product_name").isNotNull()).distinct()
    size = best.agg(F.coalesce(F.sum(F.octet_length("keyword") + F.octet_length("brand") + 8), F.lit(0))).first()[0]
    if size <= keyword_bytes:
        known = names.sparkSession.sparkContext.broadcast([tuple(r) for r in best.select("keyword", "priority", "brand").collect()])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(known.value)
            for batch in batches:
                yield from first_matches(batch.column("product_name"), automaton).to_batches()

        found = titles.mapInArrow(search, FOUND)
    else:
        parts = -(-size // keyword_bytes)
        length = titles.agg(F.coalesce(F.sum(F.octet_length("product_name")), F.lit(0))).first()[0]
        slices = max(1, -(-length // name_bytes))

        def dealt(df: DataFrame, text: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
            """Rows in the part (or slice) that their text falls in, once for each slice (or part)."""
            numbers = F.sequence(F.lit(0), F.lit(other_count - 1))
            return df.withColumns({own: F.pmod(F.xxhash64(text), F.lit(own_count)).cast("int"), other: F.explode(numbers)})

        def search_part(own: pa.Table, rules: pa.Table) -> pa.Table:
            return first_matches(own.column("product_name").combine_chunks(), build_automaton(_rule_rows(rules)))

        sought = dealt(titles, "product_name", "slice", slices, "part", parts).groupBy("part", "slice")
        matches = sought.cogroup(dealt(best, "keyword", "part", parts, "slice", slices).groupBy("part", "slice")).applyInArrow(search_part, FOUND)
        found = matches.groupBy("product_name").agg(F.min("priority").alias("priority"), F.min_by("brand", "priority").alias("brand"))
    return found.select("product_name", F.coalesce("brand", F.lit(fallback)).alias("tagged_brand"))
