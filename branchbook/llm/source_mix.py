"""Mixing sources to target shares by systematic sampling.

Each source gets a target number of words.  A document's expected number of
copies is its source's target divided by the source's size.  These numbers are
summed up along the source, one random offset is added, and a document is taken
once for each whole number that its stretch of the sum crosses.  Documents stand
in order of size, so every length is sampled at the same rate and the words taken
stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.positions import joined_by_row, numbered, row_key, word_count
from branchbook.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """(source_key, source_size, target) from (source_key, size), a row for each document.

    ``weights`` go to the sources in order of ``source_key`` and repeat.  The
    targets add up to ``share`` of all sizes.  A target stops at ``most`` times its
    source's size; what is over goes to the other sources by weight.  Sources are
    few, one row each.
    """
    every = Window.partitionBy()
    by_key = Window.orderBy("source_key")
    fullest = Window.orderBy("room", "source_key")
    place = (F.row_number().over(by_key) - 1) % len(weights)
    sources = (
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(every))
    )
    # In order of room, the first source that stays below its limit when all before it are full sets the level.
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    whole = fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), ignorenulls=True).over(whole))
        .select(
            "source_key", "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"),
        )
    )


def sampled_copies(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """(id, row_key, size, source_size, target, copies): one row for each document.

    ``size`` counts words.  Sources follow each other by code point and documents
    without one form the last source.  No document is taken more than ``most``
    times, rounded up.  The same rows and seed give the same copies.  Null and
    empty texts have size 0; repeated rows are documents of their own.
    """
    source = F.col(source_column)
    sizes = stored(
        documents.select(
            F.col(id_column).alias("id"), row_key(documents).alias("row_key"),
            F.concat(F.when(source.isNull(), "1").otherwise("0"), F.coalesce(source, F.lit(""))).alias("source_key"),
            word_count(text_column).alias("size"),
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, share, most)
    lengths = sizes.withColumn("length_rank", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    placed = numbered(lengths, ["source_key", "length_rank"], ["size", "row_key"]).join(targets, "source_key")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(4096)) / 4096
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor((F.col("position") + 1) * rate + offset) - F.floor(F.col("position") * rate + offset)
    return placed.select(
        "id", "row_key", "size", "source_size", "target", F.least(copies, F.ceil(rate)).alias("copies")
    )


def mixed_sources(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix: each as many times as it is taken, with its own columns."""
    taken = sampled_copies(documents, **settings).where("copies > 0")
    return (
        joined_by_row(documents, taken)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("details.copies").cast("int"))))
        .select("document.*")
    )


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    copies = sampled_copies(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return copies.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
