"""Branch scope: which locations are reported as branches, and their prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.config import Branch
from branchbook.functions.sqltext import case_when, ident, literal


def branch_prefix(location: str, branches: Sequence[Branch]) -> Column:
    """Prefix of the branch at column ``location``; null for other locations."""
    return F.expr(
        case_when([(f"{ident(location)} = {literal(b.location_id)}", literal(b.prefix)) for b in branches])
    )


def branch_scope(df: DataFrame, branches: Sequence[Branch], location_col: str = "location_id") -> DataFrame:
    """Keep lines at branch locations and tag each with its branch ``prefix``.

    One scan serves every branch: the id list becomes an ``IN`` filter that
    reaches the Parquet reader (or the database), and the prefix is a literal
    lookup evaluated in the same code-generated stage, with no join.
    """
    ids = [b.location_id for b in branches]
    return df.where(F.col(location_col).isin(ids)).withColumn("prefix", branch_prefix(location_col, branches))


def branch_frame(spark: SparkSession, branches: Sequence[Branch]) -> DataFrame:
    """The branch list as a small DataFrame (location_id, prefix)."""
    return spark.createDataFrame(
        [(b.location_id, b.prefix) for b in branches], "location_id bigint, prefix string"
    )


def line_counts_by_branch(
    spark: SparkSession, lines: DataFrame, branches: Sequence[Branch], report: str
) -> DataFrame:
    """Lines per branch, including branches with none (``is_empty``)."""
    counts = (
        lines.where(F.col("location_id").isin([b.location_id for b in branches]))
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return (
        branch_frame(spark, branches)
        .join(counts, "location_id", "left")
        .select(
            F.lit(report).alias("report"),
            "location_id",
            "prefix",
            n.alias("n_rows"),
            (n == 0).alias("is_empty"),
        )
    )


def union_extracts(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack extracts read separately (for example one per branch) by column name, keeping repeats.

    A column missing from some part is null there.  When the branches share
    one table, ``branch_scope`` over a single scan replaces this.
    """
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
