"""Merkle manifests of document collections, kept as append logs.

Every document is a leaf, the SHA-256 digest of its fields.  Each source has a tree
of its own: as long as several nodes remain, every three neighbours become their
digest.  The trees' roots form one more tree in the same way, so a single digest
stands for the whole collection.

A log holds a tree's nodes in the order in which they are completed, children before
their parent.  A node's place in the log follows from the sizes of the subtrees that
are complete before it, so a proof finds its siblings without any pointers.  The
leaves are dealt into aligned blocks of ``3 ** BLOCK_LEVELS``; one task writes the
log of each block, and the blocks' roots are the leaves of the next tier.  No task
ever holds more than one block of a tree, whatever the size of its source.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, stored

FANOUT = 3
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- one block's log


def subtree_size(level: int) -> int:
    """Nodes of a full subtree whose root is ``level`` steps above its leaves."""
    return (FANOUT ** (level + 1) - 1) // (FANOUT - 1)


def log_position(last_leaf: int, level: int) -> int:
    """Place in the log of the node at ``level`` whose last leaf is ``last_leaf``.

    The leaves before it split into full subtrees, one for each unit of a digit of
    their number; the nodes below it that end with the same leaf come right before it.
    """
    position, rest, size_level = level, last_leaf, 0
    while rest:
        rest, digit = divmod(rest, FANOUT)
        position += digit * subtree_size(size_level)
        size_level += 1
    return position


def run_positions(node: int, level: int, leaf_count: int) -> list[int]:
    """Places of the children of the ``node``-th node at ``level``, left to right."""
    width = FANOUT ** (level - 1)
    first = node * FANOUT
    ends = [min((child + 1) * width, leaf_count) for child in range(first, first + FANOUT) if child * width < leaf_count]
    return [log_position(end - 1, level - 1) for end in ends]


def completion_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a block in order of completion; the last one is its root."""
    log: list[str] = []
    for last, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, height + 1):
            if last + 1 < len(leaves) and (last + 1) % FANOUT**level:
                break
            log.append(digest(*[log[p] for p in run_positions(last // FANOUT**level, level, len(leaves))]))
    return log


def leaves_in(log: Sequence[str], height: int) -> int:
    """How many leaves a block's log has."""
    return 1 + bisect_left(range(FANOUT**height), len(log) - 1, key=lambda last: log_position(last, height))


def proof_steps(log: Sequence[str], height: int, above: Sequence[str]) -> list[list[str]]:
    """For each leaf of a block, what stands left and right of it and of each node above it.

    ``above`` are the steps from the block's root upwards.
    """
    leaf_count = leaves_in(log, height)
    steps = [list(above)]
    for level in range(height, 0, -1):
        below = []
        for node, onward in enumerate(steps):
            run = [log[p] for p in run_positions(node, level, leaf_count)]
            below += [["".join(run[:k]), "".join(run[k + 1 :]), *onward] for k in range(len(run))]
        steps = below
    return steps


def folded(leaf: str, steps: Sequence[str]) -> str:
    """The root that follows from a leaf and the siblings along its way."""
    for left, right in zip(steps[::2], steps[1::2], strict=True):
        leaf = digest(left, leaf, right)
    return leaf


# ---------------------------------------------------------------- trees over tables


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of the fields: each its UTF-8 byte count, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def in_order(leaves: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """``leaves`` stored with ``place`` (0, 1, ... within each ``tree``) and ``leaf_count``; and the largest count.

    Rows are sorted in ranges that cut through large trees, so no task sorts a whole
    one.  Only the number of rows per tree and range is added up afterwards.
    """
    ranges = F.shiftrightunsigned("row", 33).alias("part")
    rows = stored(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id()),
        name,
    )
    before = Window.partitionBy("tree").orderBy("part")
    counts = rows.groupBy("tree", ranges).agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    offsets = counts.select(
        "tree", "part",
        (F.coalesce(F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first_row"))
        .alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaf_count"),
    )
    largest = offsets.agg(F.max("leaf_count")).first()[0] or 0
    placed = rows.withColumn("part", ranges).join(offsets, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"), largest


def block_logs(leaves: DataFrame, levels: int, name: str) -> DataFrame:
    """The log of each block of (tree, place, leaf_count, leaf, ...), stored.

    One row for each block: (tree, block, height, nodes) and an array for each other
    column of its leaves.
    """
    width = FANOUT**levels
    others = [c for c in leaves.columns if c not in ("tree", "place", "leaf_count", "leaf")]
    blocks = leaves.groupBy("tree", F.floor(F.col("place") / width).alias("block"), "leaf_count").agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", *others))).alias("rows")
    ).select("tree", "block", *[F.col(f"rows.{c}").alias(c) for c in others], "leaf_count", F.col("rows.leaf").alias("leaf"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # A tree that ends in this block ends as soon as one node is left.
            heights = [next((h for h in range(levels) if FANOUT**h >= n), levels) for n in frame["leaf_count"]]
            logs = [completion_log(leaf, height) for leaf, height in zip(frame["leaf"], heights, strict=True)]
            yield frame.drop(columns=["leaf_count", "leaf"]).assign(height=heights, nodes=logs)

    kept = [f"`{c}` array<string>" for c in others]
    return stored(
        blocks.mapInPandas(write, ", ".join(["tree string, block bigint", *kept, "height int, nodes array<string>"])), name
    )


def forest_logs(leaves: DataFrame, order: Sequence[str | Column], name: str, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """The logs of all trees in (tree, leaf, ...), tier by tier; the last tier has one block for each tree.

    All columns of ``leaves`` are text.
    """
    placed, largest = in_order(leaves, order, f"{name}-leaves")
    tiers = [block_logs(placed, levels, f"{name}-log")]
    while largest > FANOUT**levels:
        largest = -(-largest // FANOUT**levels)
        roots = tiers[-1].select("tree", F.col("block").alias("place"), F.element_at("nodes", -1).alias("leaf"))
        counts = roots.groupBy("tree").agg(F.count("*").alias("leaf_count"))
        tiers.append(block_logs(roots.join(counts, "tree"), levels, f"{name}-log"))
    return tiers


def tree_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """(tree, root)."""
    return tiers[-1].select("tree", F.element_at("nodes", -1).alias("root"))


def with_steps(tiers: Sequence[DataFrame], above: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The lowest tier's blocks with ``steps``: what stands beside the way from the block's root to the top.

    ``above`` has (tree, steps) for the way from each tree's root upwards.
    """

    def descend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tree, block, height, nodes, steps in frame.itertuples(index=False):
                found = proof_steps(nodes, height, steps)
                first = block * FANOUT**levels
                yield pd.DataFrame({"tree": tree, "block": range(first, first + len(found)), "steps": found})

    steps = above.select("tree", F.lit(0).cast("bigint").alias("block"), "steps")
    for tier in reversed(tiers[1:]):
        blocks = tier.join(steps, ["tree", "block"]).select("tree", "block", "height", "nodes", "steps")
        steps = blocks.mapInPandas(descend, "tree string, block bigint, steps array<string>")
    return tiers[0].join(steps, ["tree", "block"])


def verified_documents(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    received: Mapping[str, str] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Checks a copy of every document against the manifest of the originals.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified), one row for
    each document.  ``received`` names, for some of the ``fields``, the columns that
    hold them in the copy; all other fields are taken as unchanged.  ``proof_sha256``
    is the digest of all siblings on the way to the root.  ``folded_root`` is worked
    out from the copy and these siblings, and ``verified`` says whether it is the root.

    Documents of a source stand in order of their id, null first, then of their
    digest.  Sources stand in order of their UTF-8 bytes, null first.  Nulls in any
    field and empty texts have digests of their own, repeated rows are leaves of
    their own, and an empty table gives no rows.  Other columns are ignored.
    """
    received = received or {}
    source = F.col(source_column)
    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    leaves = documents.select(
        F.concat(F.when(source.isNull(), "0").otherwise("1"), F.coalesce(source, F.lit(""))).alias("tree"),
        F.col(id_column).cast("string").alias("id"), leaf_digest(fields).alias("leaf"),
        leaf_digest([received.get(f, f) for f in fields]).alias("copy_leaf"),
    )
    tiers = forest_logs(leaves, [F.col("id").cast(id_type), "leaf"], "manifest", levels)
    subroots = tree_roots(tiers).select(F.lit("all").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf"))
    top = forest_logs(subroots, ["source"], "manifest-top", levels)
    root = tree_roots(top)

    def to_sources(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for sources, height, nodes, steps, root in frame.itertuples(index=False):
                subroots = [nodes[log_position(k, 0)] for k in range(len(sources))]
                found = proof_steps(nodes, height, steps)
                yield pd.DataFrame({"tree": sources, "steps": found, "subroot": subroots, "root": root})

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, copies, height, nodes, steps, subroot, root in frame.itertuples(index=False):
                proofs = proof_steps(nodes, height, steps)
                ends = [folded(leaf, proof) for leaf, proof in zip(copies, proofs, strict=True)]
                yield pd.DataFrame({
                    "id": ids, "leaf": [nodes[log_position(k, 0)] for k in range(len(copies))], "subroot": subroot,
                    "root": root, "proof_sha256": [digest(*proof) for proof in proofs], "folded_root": ends,
                    "verified": [end == root for end in ends],
                })

    whole = with_steps(top, root.select("tree", F.array().cast("array<string>").alias("steps")), levels).join(root, "tree")
    by_source = stored(
        whole.select("source", "height", "nodes", "steps", "root")
        .mapInPandas(to_sources, "tree string, steps array<string>, subroot string, root string"),
        "manifest-sources",
    )
    blocks = with_steps(tiers, by_source.select("tree", "steps"), levels).join(by_source.drop("steps"), "tree")
    checked = blocks.select("id", "copy_leaf", "height", "nodes", "steps", "subroot", "root").mapInPandas(
        check,
        "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
    return checked.withColumn("id", F.col("id").cast(id_type))


def run_verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the folder checked against the manifest of the same documents."""
    return verified_documents(read_table(spark, source_dir, "documents"))
