"""Age bucket expressions built from the bucket edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchbook.config import AgeBuckets


def bucket_order(age: Column, buckets: AgeBuckets) -> Column:
    """1-based position of the right-closed bucket holding ``age``; null for no bucket.

    Edges are tested in increasing order, so each edge is compared once.
    """
    edges = list(buckets.edges)
    below = age < F.lit(edges[0]) if buckets.include_lowest else age <= F.lit(edges[0])
    expr = F.when(age.isNull() | below, F.lit(None))
    for i, upper in enumerate(edges[1:]):
        expr = expr.when(age <= F.lit(upper), F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges))).cast("int")


def label_of(order: Column, buckets: AgeBuckets) -> Column:
    """Label of a bucket position (null stays null)."""
    expr = None
    for i, label in enumerate(buckets.labels):
        cond = order == F.lit(i + 1)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_label(age: Column, buckets: AgeBuckets) -> Column:
    """Label of the right-closed bucket holding ``age``; null for no bucket."""
    return label_of(bucket_order(age, buckets), buckets)


def with_age_bucket(df, age_col: str, buckets: AgeBuckets, drop_unbucketed: bool = True):
    """Add ``bucket_order`` and ``age_bucket``; drop ages in no bucket by default.

    Ages in no bucket are exactly those at or below the first edge (or
    missing), so the drop is a plain comparison on the age.
    """
    if drop_unbucketed:
        lowest = F.lit(buckets.edges[0])
        age = F.col(age_col)
        df = df.where(age >= lowest if buckets.include_lowest else age > lowest)
    out = df.withColumn("bucket_order", bucket_order(F.col(age_col), buckets))
    return out.withColumn("age_bucket", label_of(F.col("bucket_order"), buckets))

