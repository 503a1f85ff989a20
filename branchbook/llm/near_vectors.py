"""Near copies among embedding vectors by cross-polytope hashing.

A vector is rotated at random, by sign flips and fast Hadamard transforms, and its
bucket is the axis that it then lies closest to.  ``HASHES`` such axes together
name a bucket of one table, and there are ``TABLES`` tables.  A vector also goes to
the buckets that it misses most narrowly.

Only ids and sketches of 128 bits travel to the buckets.  The sketches of two vectors
differ in about as many bits as their angle is wide, so they tell which vectors of a
bucket may be near each other.  Such a party often meets in many buckets; it is named
after its members and so counts once.  Its vectors are then fetched, and all pairs of
the party are compared by cosine in double precision.  Only counts and a few links for
each vector leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.tables import group_bounds, read_table, stored, whole_groups
from branchbook.llm.text_arrays import mixed
from branchbook.operators.graph import component_roots

TABLES, HASHES, PROBES = 10, 2, 2
ROTATIONS = 3
BLOCK = 1024  # a crowded bucket is cut into blocks of about so many vectors, compared two at a time
SKETCH_BITS = 128


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Random rotation of the rows, padded to a power of two."""
    size = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (ROTATIONS, size))
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    for flips in signs:
        x *= flips
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """(rows, TABLES, 1 + PROBES) bucket numbers: the own bucket and the nearest misses."""
    length, n = vectors.shape[1], np.arange(len(vectors))
    out = np.empty((len(vectors), TABLES, 1 + PROBES), np.uint64)
    for table in range(TABLES):
        axes, gaps = [], []
        for k in range(HASHES):
            x = rotated(vectors, 1000 * table + k)
            far = np.argsort(-np.abs(x), axis=1, kind="stable")[:, : 1 + PROBES]
            far = np.pad(far, ((0, 0), (0, 1 + PROBES - far.shape[1])), mode="edge")
            reach = np.abs(x[n[:, None], far])
            axes.append((2 * far + (x[n[:, None], far] < 0)).astype(np.uint64))
            gaps.append(reach[:, :1] - reach[:, 1:])
        # Each probe replaces one axis by its runner-up; the smallest gaps are taken.
        order = np.argsort(np.concatenate(gaps, axis=1), axis=1, kind="stable")[:, :PROBES]
        for probe in range(1 + PROBES):
            code = np.full(len(vectors), length * TABLES + table, np.uint64)
            for k in range(HASHES):
                rank = np.zeros(len(vectors), int)
                if probe:
                    choice = order[:, probe - 1]
                    rank = np.where(choice // PROBES == k, choice % PROBES + 1, 0)
                code = code * np.uint64(2 * x.shape[1]) + axes[k][n, rank]
            out[:, table, probe] = code
    return out


def sketches(vectors: np.ndarray) -> np.ndarray:
    """(rows, 2) numbers whose bits tell on which side of random planes a vector lies."""
    planes = np.random.Generator(np.random.PCG64(vectors.shape[1])).standard_normal((vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def most_differing_bits(least: float) -> int:
    """Vectors of cosine ``least`` differ in more bits once in 300,000 pairs."""
    share = np.arccos(np.clip(least, -1, 1)) / np.pi
    return int(np.ceil(SKETCH_BITS * share + 4.5 * np.sqrt(SKETCH_BITS * share * (1 - share))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, same in frame.groupby(frame["vector"].map(len)):
            x = _unit(np.stack(same["vector"].to_list()).astype(float))
            left, right = sketches(x).T
            yield same[["id", "copies", "key", "second_key"]].assign(
                vector=[v.tobytes() for v in same["vector"]], codes=list(buckets(x).reshape(len(x), -1).view(np.int64)),
                left=left, right=right,
            )


def _first_reached(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows, the first row that it reaches over the pairs."""
    first = np.arange(n)
    while True:
        lower = first.copy()
        np.minimum.at(lower, left, first[right])
        np.minimum.at(lower, right, first[left])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _parties(most: int):
    """The vectors of each cell that may be near another one there, under the name of their party."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["bucket", "row", "column"]):
            bits, ids = frame[["left", "right"]].to_numpy().astype(np.uint64), frame["id"].to_numpy()
            end = np.concatenate([np.full(b - a, b) for a, b in group_bounds(frame, ["bucket", "row", "column"])])
            rows, step, pairs = np.arange(len(frame)), 1, []
            while len(rows := rows[rows + step < end[rows]]):
                near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]).sum(axis=1) <= most]
                pairs.append((near, near + step))
                step += 1
            if not pairs:
                continue
            left, right = map(np.concatenate, zip(*pairs, strict=True))
            first = _first_reached(left, right, len(frame))
            inside = np.union1d(left, right)
            name = np.zeros(len(frame), np.uint64)
            np.add.at(name, first[inside], mixed(ids[inside].astype(np.uint64)))
            yield pd.DataFrame({"party": name[first[inside]].view(np.int64), "id": ids[inside]})

    return meet


def _met_before(parties: pd.Series, party: int) -> np.ndarray:
    """Which pairs of members also meet in a party of a smaller number, where they are counted."""
    numbers, member = np.concatenate(parties.to_list()), np.repeat(np.arange(len(parties)), parties.map(len))
    met = np.zeros((len(parties), len(parties)), bool)
    earlier = np.flatnonzero(numbers < party)
    earlier = earlier[np.argsort(numbers[earlier], kind="stable")]
    for group in np.split(member[earlier], np.flatnonzero(np.diff(numbers[earlier])) + 1):
        if len(group) > 1:
            met[np.ix_(group, group)] = True
    return met


def _linked(least: float, dtype: str):
    """For each member of a party: how many vectors it links with, and the smallest id reached there."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["party", "bytes"]):
            for start, end in group_bounds(frame, ["party", "bytes"]):
                part = frame.iloc[start:end]
                x = _unit(np.frombuffer(b"".join(part["vector"]), dtype).reshape(len(part), -1).astype(float))
                near = x @ x.T >= least
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                ids = part["id"].to_numpy()
                root = ids[_first_reached(*np.nonzero(np.triu(near)), len(part))]
                near &= ~_met_before(part["parties"], part["party"].iloc[0])
                yield pd.DataFrame({"id": ids, "links": near @ part["copies"].to_numpy(), "root": root})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept): one row for each row of ``vectors``.

    Vectors of equal length are linked at a cosine of ``least`` or more.  Equal
    vectors are compared once and count as often as they occur.  ``component_id``
    is the smallest id reachable over links, ``kept`` marks that vector.  Vectors
    that are null, empty, all zero or hold null or non-finite components have no
    links, nor have rows with a null id, which are kept.
    """
    kind = "float" if dict(vectors.dtypes)[vector_column] == "array<float>" else "double"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(f"array<{kind}>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    sound = F.coalesce(finite & F.exists("vector", lambda v: v != 0) & F.col("id").isNotNull(), F.lit(False))
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("second_key")]
    hashed = stored(
        rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", "copies", "vector", *keys)
        .mapInPandas(
            _hashed,
            "id long, copies long, key long, second_key long, vector binary, codes array<long>, left long, right long",
        ),
        "hashed-vectors",
    )
    placed = hashed.select("id", "left", "right", F.explode(F.array_distinct("codes")).alias("bucket"))
    crowded = stored(
        placed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
        "crowded-buckets",
    )
    # Blocks of a crowded bucket meet two at a time, which also brings the vectors of each block together.
    cells = (
        placed.join(crowded, "bucket", "left").withColumn("own", F.coalesce(F.pmod(F.xxhash64("id"), "blocks"), F.lit(0)).cast("int"))
        .withColumn("other", F.explode(F.expr("if(blocks is null, array(0), array_remove(sequence(0, blocks - 1), own))")))
        .select("id", "left", "right", "bucket", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )
    cell = ["bucket", "row", "column"]
    parties = stored(
        cells.repartition(*cell).sortWithinPartitions(*cell)
        .mapInPandas(_parties(most_differing_bits(least)), "party long, id long").distinct()
        .groupBy("id").agg(F.collect_list("party").alias("parties")),
        "vector-parties",
    )
    found = stored(
        hashed.select("id", "copies", "vector", F.octet_length("vector").alias("bytes")).join(parties, "id")
        .withColumn("party", F.explode("parties"))
        .repartition("party", "bytes").sortWithinPartitions("party", "bytes", "id")
        .mapInPandas(_linked(least, "f4" if kind == "float" else "f8"), "id long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_roots(stored(found.select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct(), "vector-edges"))
    classes = (
        hashed.select("id", "copies", "key", "second_key").join(links, "id", "left").join(roots, "id", "left")
        .select(
            "key", "second_key", F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        rows.select("id", *[F.when(sound, key).alias(name) for key, name in zip(keys, ("key", "second_key"), strict=True)])
        .join(classes, ["key", "second_key"], "left")
        .select(
            F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def run_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector with its number of near copies, its group and whether it is kept."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
