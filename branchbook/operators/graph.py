"""Connected components of an undirected graph held as DataFrames.

Every vertex points to a smaller vertex of its component, or to itself.  Each
round lets a vertex and its parent take the smallest grandparent among its
neighbours, and replaces every pointer by its pointer's pointer, so chains
shorten by half and the number of rounds grows with the logarithm of the
longest chain.  It ends when a round changes nothing; there is no limit on
rounds.  A round is a few joins and one grouped minimum (combined before the
shuffle), so no vertex's neighbourhood is gathered in one place.  Pointers are
checkpointed to the session's reliable checkpoint folder every round: the plan
does not grow, and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that an edge (``src``, ``dst``) links to another."""
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    ).checkpoint()
    parents = (
        both.groupBy("src").agg(F.min("dst").alias("near"))
        .select(F.col("src").alias("id"), F.least("src", "near").alias("component"))
    ).checkpoint()
    while True:
        up = parents.select(F.col("id").alias("component"), F.col("component").alias("grand"))
        known = parents.join(up, "component").select("id", F.col("component").alias("parent"), "grand")
        seen = both.join(known.select(F.col("id").alias("dst"), F.col("grand").alias("offer")), "dst")
        best = seen.groupBy("src").agg(F.min("offer").alias("offer"))
        offers = known.join(best, known.id == best.src).select(
            "id", "parent", F.least("grand", "offer").alias("offer")
        )
        updated = (
            offers.select(F.explode(F.array(
                F.struct("id", F.col("parent").alias("old"), F.col("offer").alias("new")),
                F.struct(F.col("parent").alias("id"), F.lit(None).cast("long").alias("old"), F.col("offer").alias("new")),
            )).alias("o"))
            .groupBy("o.id")
            .agg(F.max("o.old").alias("old"), F.min("o.new").alias("component"))
        ).checkpoint()
        parents = updated.select("id", "component")
        if updated.where(F.col("component") < F.col("old")).isEmpty():
            return parents


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id reachable from id.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (direction is ignored, self-links are allowed).
    """
    return (
        vertices.select("id").distinct().join(component_roots(edges), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
