"""Connected components of large graphs as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node in ``edges``.

    ``edges`` has two columns, the ends of undirected edges; null ends and self-loops link
    nothing. Each round points the larger neighbours of every node at its smallest one, then
    the smaller ones too, until every component is a star around its smallest node. The number
    of edges never grows, and the rounds needed grow with the logarithm of the longest path.
    Each round's edges are written to the shared work folder, so a lost executor repeats one
    round at most."""
    a, b = edges.columns
    stars = written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = written(small.union(least).distinct(), "edges")
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
