"""Word counts and row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(rows: DataFrame, group: list[str], order: list[str], share: int = 100_000) -> DataFrame:
    """``rows`` with ``position``: 0, 1, 2 ... within each group.

    ``group`` names columns without nulls; the first of them is the group, the
    others are coarse ranks whose values come one after another.  A rank of more than
    ``share`` rows is dealt into parts by a hash of ``order``, and each part is numbered
    by itself from where the parts before it end, so no task sorts a whole group.
    Positions follow from the rows and ``share`` alone, not from the session's settings.
    ``rows`` should be a stored table: it is read twice.
    """
    counts = rows.groupBy(*group).agg(F.count("*").alias("rank_rows"))
    dealt = rows.join(counts, group).withColumn(
        "part", F.pmod(F.xxhash64(*order), F.ceil(F.col("rank_rows") / share)).cast("int")
    ).drop("rank_rows")
    before = Window.partitionBy(group[0]).orderBy(*group[1:], "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*group, "part").agg(F.count("*").alias("part_rows")).select(
        *group, "part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy(*group, "part").orderBy(*order)
    return (
        dealt.join(offsets, [*group, "part"])
        .withColumn("position", F.col("offset") + F.row_number().over(within) - 1)
        .drop("part", "offset")
    )


def row_key(documents: DataFrame) -> Column:
    """A hash of the whole row."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])


def joined_by_row(documents: DataFrame, details: DataFrame) -> DataFrame:
    """(document, details): each row with one row of ``details`` of the same ``row_key``.

    Rows that repeat each other are told apart by number, so each gets its own.
    """
    left = documents.select(F.struct("*").alias("document"), row_key(documents).alias("row_key"))
    right = details.select("row_key", F.struct("*").alias("details"))
    number = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0))).alias("twin")
    return left.select("*", number).join(right.select("*", number), ["row_key", "twin"]).select("document", "details")
