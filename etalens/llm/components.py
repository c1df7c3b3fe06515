"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for the edges (``a``, ``b``).

    In each round every node takes the name of the neighbour that comes first in a random order
    of the round, and edges within one name vanish.  Each round leaves a fraction of the names,
    so their number grows with the logarithm of the graph.  Minima are combined before they are
    shuffled, so a node with very many neighbours needs no task of its own.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    names: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = F.xxhash64("b", F.lit(len(names)))
        first = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("name"))).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(len(names))).alias("rank"), F.col("a").alias("name"))
        renamed = stored(first.select("a", F.least("near", own)["name"].alias("name")), "names")
        names.append(renamed)
        edges = stored(
            edges.join(renamed.withColumnRenamed("name", "a2"), "a")
            .join(renamed.select(F.col("a").alias("b"), F.col("name").alias("b2")), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
            .filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "edges",
        )
    if not names:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = names[0].select(F.col("a").alias("node"), "name")
    for later in names[1:]:
        found = found.join(later.select(F.col("a").alias("name"), F.col("name").alias("next")), "name", "left").select(
            "node", F.coalesce("next", "name").alias("name")
        )
    found = stored(found, "components")
    roots = found.groupBy("name").agg(F.min(F.least("node", "name")).alias("root"))
    return found.join(roots, "name").select("node", "root")
