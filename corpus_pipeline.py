"""From raw documents to training batches, in five stages.

``run(spark, folder)`` reads ``documents`` and ``labels`` from the folder and returns
the batches.  Every stage takes all documents that the one before it kept, is
written to the session's shared checkpoint folder and read back, so a lost executor
costs no more than the stage that was running.  All stages but the last return the
columns of ``documents``.  Null and empty texts are documents without words: the
quality classifier judges them like any others, they are nobody's near copies, and the
mix takes none of them.  An empty table gives no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.length_batches import batched_documents
from branchbook.llm.near_copies import one_of_each
from branchbook.llm.repeated_passages import without_repeats
from branchbook.llm.source_mix import mixed_sources
from branchbook.llm.tables import read_table, stored
from branchbook.llm.text_quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its 5-word shingles."""
    return one_of_each(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that an earlier document has, and counts characters anew."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's target share asks for."""
    return mixed_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into batches of like length.

    Adds ``batch``, ``slot``, ``n_words`` and ``padded_length``.  Where documents have a
    column of that name (in any case), theirs stays and the new one ends in ``_``.
    """
    taken = {name.lower() for name in docs.columns}
    added = []
    for name in ("batch", "slot", "n_words", "padded_length"):
        free = name
        while free in taken:
            free += "_"
        added.append(F.col(name).alias(free))
    return batched_documents(docs).select(*added, "document.*")


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches made of all documents in the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
