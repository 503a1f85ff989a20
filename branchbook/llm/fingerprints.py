"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint is the ``SIZE`` smallest distinct 48-bit hashes of the text's runs of
five words, in ascending order.  Fingerprints of parts merge into that of the
whole.  Two fingerprints estimate how alike their texts are (shared shingles among
all shingles) and how much of one the other contains, and one alone estimates how
many distinct shingles its text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table

SIZE = 128
SHINGLE = 5
SPACE = r"[\x20\x09-\x0D]+"
_LAST_ID = 2**63 - 1  # rows with a null id stand after all others


def fingerprint(text: str | Column, size: int = SIZE) -> Column:
    """The fingerprint of a text, as an array.

    Upper-case A-Z count as lower case.  A text of fewer words than a shingle is
    one shingle; null, empty and blank texts have an empty fingerprint.
    """
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(F.coalesce(lowered, F.lit("")), SPACE), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(codes: Column) -> Column:
        starts = F.when(F.size(codes) > 0, F.sequence(F.lit(0), F.greatest(F.size(codes) - SHINGLE, F.lit(0)))).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(
            starts, lambda k: F.shiftrightunsigned(F.xxhash64(*[F.get(codes, k + j) for j in range(SHINGLE)]), 16)
        )

    # The one-element array names the hashed words, so that they are computed once.
    every = F.flatten(F.transform(F.array(hashed), shingles))
    return F.slice(F.sort_array(F.array_distinct(every)), 1, size)


def merged(left: str | Column, right: str | Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together (shingles across their border left out)."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: str | Column, right: str | Column, size: int = SIZE) -> Column:
    """Estimated share of shingles in both among those in either; 1 for two texts without words."""
    both = F.array_intersect(left, right)
    least = merged(left, right, size)
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(least, both)) / F.size(least))


def distinct_shingles(sketch: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    sketch = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) * float(2**48) / F.element_at(sketch, -1)
    )


def containment(part: str | Column, whole: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has."""
    union = distinct_shingles(merged(part, whole, size), size)
    shared = resemblance(part, whole, size) * union
    own = distinct_shingles(part, size)
    return F.when(own == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / own))


def as_text(sketch: str | Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def from_text(sketch: str | Column) -> Column:
    return F.transform(
        F.filter(F.split(sketch, " "), lambda h: h != ""), lambda h: F.conv(h, 16, 10).cast("bigint")
    )


def with_next(rows: DataFrame, order: str, values: list[str]) -> DataFrame:
    """``rows`` with a column ``next``: the ``values`` of the row that follows by ``order``.

    The last row is followed by the first.  Rows are dealt into ranges of ``order``
    whose bounds are values that occur; the first row of each range is also sent to
    the range before it, so one shuffle is enough and no task sees all rows.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / ranges for k in range(1, ranges)]
    found = rows.agg(F.min(order), F.percentile_approx(order, steps, 100 * ranges)).first()
    bounds = sorted({found[0], *(found[1] or [])} - {None}) or [0]
    ladder = F.lit(bounds).cast("array<bigint>")
    halves = [2**k for k in range(len(bounds).bit_length(), -1, -1)]
    place = F.aggregate(  # binary search for the last bound that is not above the row
        F.lit(halves), F.lit(0),
        lambda low, step: F.when(
            (low + step < len(bounds)) & (F.get(ladder, low + step) <= F.col(order)), low + step
        ).otherwise(low),
    )
    before = F.pmod(F.col("range") - 1, F.lit(len(bounds)))
    copies = F.when(
        F.get(ladder, F.col("range")) == F.col(order),
        F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("extra")),
                F.struct(before.alias("range"), F.lit(True).alias("extra"))),
    ).otherwise(F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("extra"))))
    following = Window.partitionBy("seat.range").orderBy("seat.extra", order, F.xxhash64(*values))
    return (
        rows.withColumn("range", place).withColumn("seat", F.explode(copies))
        .withColumn("next", F.lead(F.struct(*values)).over(following))
        .where("not seat.extra").drop("range", "seat")
    )


def run_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likenesses.

    The edited version has the last quarter of its characters replaced by the first
    as many of the next document.
    """
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("place"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = with_next(documents.withColumn("sketch", fingerprint("text")), "place", ["text", "sketch"])
    n_chars = F.length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = rows.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"),
        F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next.text", F.lit(1), changed)).alias("edited"),
    ).withColumn("edited_sketch", fingerprint("edited"))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
    )
