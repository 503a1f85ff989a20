"""Batches of documents of like length, with as little padding as possible.

Every document of a batch is padded to its bucket's length.  One histogram of all
lengths goes to the driver, where dynamic programming finds the bucket bounds
that need the least padding in total.  Within a bucket, documents are dealt into
batches that fit the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.positions import joined_by_row, numbered, row_key, word_count
from branchbook.llm.tables import read_table, stored


def _with_one_more(lengths: list[int], upto: list[int], cost: list[int]) -> tuple[list[int], list[int]]:
    """The least cost up to each length with one more bucket, and the bound before it (-1 for none).

    As a function of the next bound, the cost after each earlier bound is a line.
    Bounds ascend and slopes fall, so the cheapest line only moves forward, and each
    length is handled once.
    """
    later, choice = cost.copy(), [-1] * len(cost)
    lines: list[int] = []  # earlier bounds whose lines are somewhere the lowest
    at = 0
    for k in range(1, len(lengths)):
        new = k - 1
        while len(lines) > 1:
            a, b = lines[-2:]
            if (cost[new] - cost[a]) * (upto[b] - upto[a]) > (cost[b] - cost[a]) * (upto[new] - upto[a]):
                break
            lines.pop()
        lines.append(new)
        at = min(at, len(lines) - 1)
        while at + 1 < len(lines) and (
            cost[lines[at + 1]] - lengths[k] * upto[lines[at + 1]] < cost[lines[at]] - lengths[k] * upto[lines[at]]
        ):
            at += 1
        best = lines[at]
        total = cost[best] + lengths[k] * (upto[k] - upto[best])
        if total < later[k]:
            later[k], choice[k] = total, best
    return later, choice


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` ascend.  The cost of a bucket is its bound times its documents; the
    documents' own tokens are the same for every choice.
    """
    lengths, upto = lengths.tolist(), np.cumsum(counts).tolist()
    cost = [length * documents for length, documents in zip(lengths, upto, strict=True)]
    choices = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, choice = _with_one_more(lengths, upto, cost)
        choices.append(choice)
    bounds, k = [lengths[-1]], len(lengths) - 1
    for choice in reversed(choices):
        if choice[k] >= 0:
            k = choice[k]
            bounds.append(lengths[k])
    return bounds[::-1]


def length_batches(
    documents: DataFrame, buckets: int = 16, budget: int = 65_536, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, row_key, n_words, padded_length, batch, slot): one row for each document.

    A batch holds documents of one bucket, ``slot`` 0, 1, 2 ..., and its padded
    documents fill at most ``budget`` words; a document longer than the budget is a
    batch of its own.  Batches take a bucket's documents in an order that looks
    random but stays the same.  Null and empty texts have length 0 and are padded
    to the shortest bucket.  Repeated rows are documents of their own.
    """
    lengths = stored(
        documents.select(
            F.col(id_column).alias("id"), row_key(documents).alias("row_key"), word_count(text_column).alias("n_words")
        ),
        "lengths",
    )
    histogram = (
        lengths.groupBy(F.col("n_words").alias("length")).agg(F.count("*").alias("n")).orderBy("length").toPandas()
    )
    bounds = best_bounds(histogram["length"].to_numpy(), histogram["n"].to_numpy(), buckets) if len(histogram) else [0]
    ladder = F.lit(bounds).cast("array<bigint>")
    padded = lengths.withColumn("padded_length", F.array_min(F.filter(ladder, lambda b: b >= F.col("n_words"))))
    capacity = F.greatest(F.lit(1), F.floor(budget / F.greatest("padded_length", F.lit(1))))
    return numbered(padded, ["padded_length"], ["row_key"]).select(
        "id", "row_key", "n_words", "padded_length",
        F.concat_ws(
            "-", F.col("padded_length").cast("string"), F.floor(F.col("position") / capacity).cast("string")
        ).alias("batch"),
        (F.col("position") % capacity).cast("int").alias("slot"),
    )


def batched_documents(documents: DataFrame, **settings) -> DataFrame:
    """The documents in a column ``document``, each with its batch, slot, length and padded length."""
    return joined_by_row(documents, length_batches(documents, **settings)).select(
        "details.batch", "details.slot", "details.n_words", "details.padded_length", "document"
    )


def run_length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch and slot of every document, with its length in words before and after padding."""
    batches = length_batches(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return batches.select(F.col("id").alias("doc_id"), "n_words", "padded_length", "batch", "slot")
