"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.support import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has ids ``a`` and ``b``; direction, repeats and self-links do not
    matter. Returns (id, component_id) for every id in a link to another one.
    Each step hangs an id's neighbours on the smallest of them and is written
    to the shared folder; the number of steps grows with the logarithm of the
    longest chain. Hubs are grouped with partial aggregation and joined, so
    Spark can split them.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Large star: every larger neighbour moves to the smallest id around.
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Small star: the smaller neighbours and the id itself hang on the smallest neighbour.
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        edges = stored(small, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        before = state
