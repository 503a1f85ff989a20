"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Components become integers first, so distances, sums and centroids are the same
whatever the order in which rows are added up.  The centroids are literals of the
query: every row finds its nearest one by itself, and a round's result is one sum
for each component and cluster.  Nothing but these sums reaches the driver.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, stored

SCALE = 1024
LARGEST = 2**27  # keeps every squared distance within 64 bits


def whole_vectors(
    vectors: DataFrame, dimensions: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, vector, square): usable vectors with whole components, and their squared length.

    Vectors of another length and those with null or non-finite components are left
    out.  A component x becomes ``floor(1024 * x)``; beyond 131072 it counts as that.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = (F.size(value) == dimensions) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(
        value, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), SCALE * x)))
    )
    return vectors.where(usable).select(F.col(id_column).alias("id"), whole.alias("vector")).withColumn(
        "square", _sum_of_products(F.col("vector"), F.col("vector"))
    )


def _sum_of_products(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0).cast("bigint"), lambda total, x: total + x)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded id has the smallest digests; equal ids stand in order of their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(r.vector) for r in vectors.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; of several, the one with the smallest number.

    The squared distance is worked out as ``v*v - 2*v*c + c*c``.
    """
    options = [
        F.struct(
            (F.col("square") - 2 * _sum_of_products(F.col("vector"), F.lit(c).cast("array<bigint>"))
             + F.lit(sum(x * x for x in c)).cast("bigint")).alias("distance"),
            F.lit(number).alias("cluster"),
        )
        for number, c in enumerate(centroids)
    ]
    return F.array_min(F.array(*options))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: the rounded-down mean of their vectors; empty clusters stay."""
    dimensions = len(centroids[0])
    sums = vectors.select(nearest(centroids).alias("near"), "vector").groupBy("near.cluster").agg(
        F.count("*").alias("n"), *[F.sum(F.get("vector", F.lit(k))).alias(f"c{k}") for k in range(dimensions)]
    )
    after = list(centroids)
    for row in sums.collect():
        after[row.cluster] = [row[f"c{k}"] // row.n for k in range(dimensions)]
    return after


def clustered(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    ``distance`` is the squared distance to the vector's centroid, ``cluster_inertia``
    and ``inertia`` its sums over the cluster and over all vectors, null beyond 64 bits.  Repeated rows are
    vectors of their own.  With fewer vectors than ``clusters``, each starts a cluster;
    without usable vectors the result is empty.  Other columns are ignored.
    """
    whole = stored(whole_vectors(vectors, dimensions, id_column, vector_column), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    placed = whole.select("id", nearest(centroids).alias("near")).select("id", "near.cluster", "near.distance")
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    totals = inertia.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    return placed.join(totals, "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"),
    )


def run_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector in the folder."""
    return clustered(read_table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")
