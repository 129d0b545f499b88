"""Connected components of an edge table by alternating star contraction.

Every step is a grouped minimum and a join, so no component is ever gathered in
one task. Each round's edges are written to the shared work folder, which cuts
the lineage and lets a lost executor's work be redone from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import written


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another; ``root`` is its component's least node, left out itself.

    ``edges`` has two bigint columns, ``a`` and ``b``; repeated edges, loops
    and either direction are fine, and edges with a NULL end are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "components")
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        last, seen = seen, _digest(edges)
        if seen == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
