"""Near copies of texts by MinHash bands and odd sketches.

1. Each text becomes its set of 5-word shingles.  Texts with equal sets form
   one class, so thousands of copies cost one entry from here on.
2. MinHash samples of a set are cut into bands; sets that agree on a band are
   candidates.  The same samples are folded into an *odd sketch*: each sample
   flips one bit, so two sketches' XOR has few bits set when the sets are
   alike, and its population count estimates a high similarity closely.
3. In each band every set is first compared with the band's smallest id only.
   Candidates whose sketches rule the threshold out are dropped; the others
   are confirmed on their full shingle sets.
4. The links found make components.  Bands that still hold several components
   are then searched completely, pair by pair on the sketches inside tasks of
   bounded size.  Each such task gets the texts that have a close sketch in another
   component, once each, and confirms the links between components itself.

So no pairs are written for copies already known to be linked, nor for the many
texts of one template that stay just below the threshold, and no link between
different components is given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.llm.tables import group_bounds, read_table, stored, whole_groups
from branchbook.llm.text_arrays import mixed, shingle_set
from branchbook.operators.graph import component_roots

BANDS, BAND_ROWS = 25, 5  # two sets of similarity 0.85 miss each other in all bands once in 2 million
SAMPLES = 512  # for the sketches; the bands use the first of them
SKETCH_BITS = 2048
SLACK = 0.08  # four standard errors of the estimate, for similarities of 0.8 and more
PARTNERS = 256  # sets compared with one other set in one go
BLOCK = 512  # sets of a band compared with each other in one go
CELL = ["band", "row", "column"]

_random = np.random.Generator(np.random.PCG64(85))
_FACTORS = _random.integers(1, 2**63, (SAMPLES, 1), dtype=np.uint64) | np.uint64(1)
_BAND_SEEDS = _random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """For each random order of all shingles, the smallest of the set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS * shingles[k : k + 1024]).min(axis=1), out=least)
    return mixed(least + np.arange(SAMPLES, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bits hit by an odd number of samples, as 64-bit numbers."""
    hits = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(hits & 1).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """XOR bits up to which two sketches may belong to sets of this similarity."""
    differing = 2 * SAMPLES * (1 - max(0.0, similarity - SLACK))
    return int(np.ceil(SKETCH_BITS * (1 - np.exp(-2 * differing / SKETCH_BITS)) / 2))


def _sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            samples = min_samples(shingles)
            bands = (samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _BAND_SEEDS).sum(axis=1, dtype=np.uint64)
            places = np.arange(len(shingles), dtype=np.uint64)
            identity = np.array([mixed(shingles + places).sum(), mixed(shingles ^ ~places).sum()])
            rows.append((len(shingles), identity.tobytes(), mixed(bands).view(np.int64), odd_sketch(samples)))
        counts, sets, bands, odd = zip(*rows, strict=True)
        yield pd.DataFrame({
            "id": frame["id"], "text_key": frame["text_key"],
            "n_shingles": counts, "set_key": sets, "bands": bands, "odd": odd,
        })


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * shared >= percent * all, for two sorted sets."""
    least, most = sorted((len(left), len(right)))
    if 100 * least < percent * most:
        return False
    both = least + most - len(np.union1d(left, right))
    return 100 * both >= percent * (least + most - both)


def _confirmed(percent: int):
    """Pairs whose full shingle sets reach the threshold; each cell holds one set and its partners."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["hub", "block"]):
            found = []
            for start, end in group_bounds(frame, ["hub", "block"]):
                texts, ids = frame["text"].to_list()[start:end], frame["id"].to_list()[start:end]
                own = [shingle_set(x) for x in {t for t, i in zip(texts, ids, strict=True) if i == ids[0]}]
                for text, other in zip(texts, ids, strict=True):
                    if other != ids[0] and any(alike(hub, shingle_set(text), percent) for hub in own):
                        found.append((ids[0], other))
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return check


def _close_pairs(part: pd.DataFrame, most_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a band's block with the rows of other components whose sketches are close.

    A pair that shares several bands is given only in the first of them.
    """
    sketches = np.stack(part["odd"].to_list()).view(np.uint64)
    bands, place = np.stack(part["bands"].to_list()), part["place"].iloc[0]
    components, second = part["component"].to_numpy(), part["second"].to_numpy()
    across = part["row"].iloc[0] != part["column"].iloc[0]
    for k in np.flatnonzero(~second) if across else range(len(part) - 1):
        rest = np.flatnonzero(second) if across else np.arange(k + 1, len(part))
        rest = rest[components[rest] != components[k]]
        if len(rest):
            rest = rest[np.bitwise_count(sketches[rest] ^ sketches[k]).sum(axis=1) <= most_bits]
            rest = rest[(bands[rest] == bands[k]).argmax(axis=1) == place]
        if len(rest):
            yield k, rest


def _promising(most_bits: int):
    """The rows of each block that have a close sketch in another component."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, CELL):
            for start, end in group_bounds(frame, CELL):
                part = frame.iloc[start:end]
                wanted = np.zeros(len(part), bool)
                for k, rest in _close_pairs(part, most_bits):
                    wanted[k] = True
                    wanted[rest] = True
                yield part[wanted]

    return compare


def _linked_in_blocks(most_bits: int, percent: int):
    """Links between components, confirmed on the full shingle sets of each block's texts.

    Every text is cut into shingles once.  A link that joins two components already
    joined in the block adds nothing and is left out.
    """

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, CELL):
            found = []
            for start, end in group_bounds(frame, CELL):
                part = frame.iloc[start:end].reset_index(drop=True)
                sets = [shingle_set(text) for text in part["text"]]
                sizes = np.array([len(x) for x in sets])
                begins = np.cumsum(sizes) - sizes
                _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                own = np.zeros(numbers.max() + 1, bool)
                ids, component = part["id"].to_numpy(), part["component"].to_numpy().copy()
                for k, rest in _close_pairs(part, most_bits):
                    mine = numbers[begins[k] : begins[k] + sizes[k]]
                    own[mine] = True
                    both = np.add.reduceat(own[numbers], begins)[rest]
                    own[mine] = False
                    for other in rest[100 * both >= percent * (sizes[k] + sizes[rest] - both)]:
                        if component[other] != component[k]:
                            found.append((ids[k], ids[other]))
                            component[component == component[other]] = component[k]
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return check


def _numbered(sets: DataFrame) -> DataFrame:
    """``sets`` with a number of their own, ``id``, that ascends with ``doc`` and ``text_key``.

    Documents of different texts may share an id, so that alone doesn't name a set.
    """
    return (
        sets.repartitionByRange("doc", "text_key").sortWithinPartitions("doc", "text_key")
        .withColumn("id", F.monotonically_increasing_id())
    )


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) confirmed on whole texts."""
    blocks = pairs.groupBy("src").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, "src").select(
        F.col("src").alias("hub"), F.pmod(F.xxhash64("dst"), "blocks").cast("int").alias("block"), "src", "dst"
    )
    wanted = (
        dealt.select("hub", "block", F.col("src").alias("id")).distinct()
        .unionByName(dealt.select("hub", "block", F.col("dst").alias("id")))
        .join(sets.select("id", "doc", "text_key"), "id")
    )
    return (
        texts.withColumnRenamed("id", "doc").join(wanted, ["doc", "text_key"])
        .select("hub", "block", "id", "text")
        .repartition("hub", "block")
        .sortWithinPartitions("hub", "block", F.col("id") != F.col("hub"))
        .mapInPandas(_confirmed(percent), "src long, dst long")
    )


def _text_key(text_column: str) -> Column:
    return F.xxhash64(F.col(text_column).cast("binary"))


def _components(documents: DataFrame, percent: int, id_column: str, text_column: str) -> DataFrame:
    """(id, text_key, n_shingles, first): one row for each row of ``documents``.

    ``first`` is the (doc, text_key) with the smallest id in the row's component;
    null for rows without an id or shingles.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"),
        _text_key(text_column).alias("text_key"),
    )
    sketched = stored(
        texts.mapInPandas(
            _sketched, "id long, text_key long, n_shingles long, set_key binary, bands array<long>, odd array<long>"
        ),
        "sketches",
    )
    named = sketched.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    sets = stored(
        _numbered(named.groupBy("set_key").agg(
            F.min_by(F.struct(F.col("id").alias("doc"), "text_key", "bands", "odd"), F.struct("id", "text_key")).alias("s")
        ).select("set_key", "s.*")),
        "shingle-sets",
    )

    banded = sets.select("id", F.posexplode("bands").alias("place", "value")).select(
        "id", "place", F.xxhash64("place", "value").alias("band")
    )
    shared = stored(
        banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").join(banded, "band").select("band", "place", "first", "id"),
        "shared-bands",
    )
    most_bits = most_differing_bits(percent / 100)
    odd = sets.select("id", "odd")
    pairs = (
        shared.where("id > first").select(F.col("first").alias("src"), F.col("id").alias("dst")).distinct()
        .join(odd.select(F.col("id").alias("src"), F.col("odd").alias("src_odd")), "src")
        .join(odd.select(F.col("id").alias("dst"), F.col("odd").alias("dst_odd")), "dst")
        .where(_differing_bits("src_odd", "dst_odd") <= most_bits)
        .select("src", "dst")
    )
    first_links = stored(_links(pairs, sets, texts, percent), "links")
    roots = component_roots(first_links)

    placed = shared.select("band", "place", "id").join(roots, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = (
        placed.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        ).where("low < high").select("band", "blocks")
    )
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    cells = (
        placed.join(several, "band").join(sets.select("id", "odd", "bands"), "id").withColumn("own", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            "band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"),
            (F.col("own") > F.col("other")).alias("second"), "place", "id", "component", "odd", "bands",
        )
    )
    promising = stored(
        cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(_promising(most_bits), cells.schema),
        "promising-sets",
    )
    rest = (
        promising.join(sets.select("id", "doc", "text_key"), "id")
        .join(texts.withColumnRenamed("id", "doc").dropDuplicates(["doc", "text_key"]), ["doc", "text_key"])
        .select(*promising.columns, "text").repartition(*CELL).sortWithinPartitions(*CELL)
        .mapInPandas(_linked_in_blocks(most_bits, percent), "src long, dst long")
    )
    links = first_links.unionByName(rest)
    final = component_roots(stored(links, "all-links"))

    roots = sets.select(F.col("id").alias("component"), F.struct("doc", "text_key").alias("first"))
    by_set = (
        sets.join(final, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
        .join(roots, "component").select("set_key", "first")
    )
    return (
        sketched.select("id", "text_key", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
        .join(by_set, "set_key", "left").drop("set_key")
    )


def near_copies(
    documents: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept): one row for each row of ``documents``.

    Two texts are linked if 100 * shared shingles >= ``percent`` * all their
    shingles.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document.  Null, empty and blank texts have no shingles
    and no links.  Repeated rows each get their row, and different texts that share
    an id are linked each by itself.  A row with a null id is linked with nothing:
    its ``component_id`` is null and it is kept.
    """
    return _components(documents, percent, id_column, text_column).select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("first.doc", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def _differing_bits(left: str, right: str) -> Column:
    """Population count of the XOR of two sketches."""
    bits = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def one_of_each(documents: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each component the smallest id stays.

    A row goes only for its own text: different texts that share an id all stay.
    Of rows that repeat both id and text, one stays.  Rows with a null id all stay.
    """
    gone = (
        _components(documents, percent, id_column, text_column)
        .where(F.struct(F.col("id").alias("doc"), "text_key") != F.col("first"))
        .select("id", "text_key").distinct()
    )
    own = documents.select(
        F.struct("*").alias("document"), F.col(id_column).cast("long").alias("id"), _text_key(text_column).alias("text_key")
    )
    order = Window.partitionBy("id", "text_key").orderBy(F.lit(0))
    return (
        own.join(gone, ["id", "text_key"], "left_anti").withColumn("place", F.row_number().over(order))
        .where("place = 1 or id is null").select("document.*")
    )


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shingle count, its group of near copies and whether it is kept."""
    return near_copies(read_table(spark, source_dir, "documents"))
