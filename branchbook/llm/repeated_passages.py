"""Removal of passages that already stand earlier in the collection.

A byte goes if a string of ``width`` bytes around it also starts earlier: in a
document of smaller id, or before it in the same document.  This is what a
suffix array of all texts would show; it is found by refining buckets instead
of sorting every suffix.

1. Every window of ``width`` bytes names one of its ``GRAM``-byte strings (the
   one with the least hash, the leftmost of equals), so equal windows name equal
   strings at equal places.  These strings are the initial buckets.  Neighbouring
   windows mostly name the same one; such a run of windows is one row.
2. Sorting a bucket by the identifier of the bytes that its runs span refines it:
   of runs with equal bytes, all but the earliest repeat.  Copies are settled
   here, a whole run at a time, and first of all inside each input batch.  Tasks take
   ranges of the sorted runs, so a bucket of any size is dealt over as many tasks as
   it fills; what lies at the ends of a range is settled by grouping instead.
3. Where a bucket holds runs of different bytes, as at the ends of a shared
   passage, its windows are refined one by one in the bucket's task.  Sorting gives
   each string of 25 bytes a bucket number.  Sorting by the numbers of two offsets
   gives those of 50 bytes theirs, and these give the numbers of 100 bytes.  Of
   windows with equal numbers, all but the earliest repeat.  A bucket of more than
   ``crowded`` kinds is spread over tasks instead, by identifiers of its windows that
   are built in the same way from hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, stored, whole_groups
from branchbook.llm.text_arrays import RangeHasher, as_bytes, mixed

GRAM = 32
_PLACE = np.uint64(0xFFFFFFFF)
_LATER = np.uint64(0xD6E8FEB86659FD93)
_LAST_ID = 2**63 - 1  # rows with a null id stand after all others
#: The bytes of ``text`` outside ``repeated_spans``.
_KEPT = """
    if(size(repeated_spans) = 0, text, cast(array_join(transform(
        sequence(0, size(repeated_spans)),
        k -> cast(substring(text,
            if(k = 0, 0, get(repeated_spans, k - 1).end) + 1,
            if(k = size(repeated_spans), octet_length(text), get(repeated_spans, k).start)
                - if(k = 0, 0, get(repeated_spans, k - 1).end)) as string)
    ), '') as binary))"""


def _least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring keys, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    return keys


def bucket_numbers(data: np.ndarray, width: int) -> np.ndarray:
    """The number of each window's bucket; equal windows, and only they, share one.

    Buckets of short strings come first.  Sorting a window by its own bucket number and
    that of a later offset refines them to strings of up to twice the length, and the
    new numbers serve the next step.
    """
    have = max(1, width // 4)
    _, numbers = np.unique(RangeHasher(data).windows(have), return_inverse=True)
    while have < width:
        step = min(have, width - have)
        _, numbers = np.unique(numbers[:-step] * len(data) + numbers[step:], return_inverse=True)
        have += step
    return numbers


def refined_codes(data: np.ndarray, width: int) -> np.ndarray:
    """An identifier of each window of ``width`` bytes, from shorter ones at later offsets."""
    have = max(1, width // 4)
    codes = RangeHasher(data).windows(have)
    while have < width:
        step = min(have, width - have)
        codes = mixed(codes[:-step] * _LATER + codes[step:])
        have += step
    return codes


def window_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that name the same string: (its hash, hash of the run's bytes, first start, windows)."""
    hasher = RangeHasher(data)
    grams = hasher.windows(GRAM)
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    named = (_least_in_window(keys, width - GRAM + 1) & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.diff(named, prepend=-1))
    ends = np.append(starts[1:], len(named))
    anchors = named[starts]
    shape = ((anchors - starts) * width + ends - starts).astype(np.uint64)
    return grams[anchors], mixed(hasher.ranges(starts, ends + width - 1) + shape), starts, ends - starts


def _runs(width: int):
    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, parts = [], []
            for k, text in enumerate(frame["text"]):
                data = as_bytes(text)
                if len(data) >= width:
                    parts.append(window_runs(data, width))
                    rows.append(np.full(len(parts[-1][0]), k))
            if not parts:
                continue
            row = np.concatenate(rows)
            gram, span, start, count = map(np.concatenate, zip(*parts, strict=True))
            ids, texts = frame["id"].to_numpy()[row], frame["text_key"].to_numpy()[row]
            order = np.lexsort((start, texts, ids, span, gram))
            repeats = np.zeros(len(order), bool)
            repeats[order] = _after_first((gram[order], span[order]), (ids[order], texts[order], start[order]))
            # Neighbouring runs that repeat go on as one.
            new = np.append(True, ~(repeats[1:] & repeats[:-1]) | (row[1:] != row[:-1]))
            count = np.add.reduceat(count, np.flatnonzero(new))
            gram, span, start, ids, texts, repeats = (part[new] for part in (gram, span, start, ids, texts, repeats))
            gram = np.where(repeats, mixed(texts.astype(np.uint64) + start.astype(np.uint64)), gram)
            yield pd.DataFrame({
                "gram": gram.view(np.int64), "span": span.view(np.int64), "id": ids, "text_key": texts,
                "start": start, "count": count, "repeats": repeats,
            })

    return emit


def _after_first(group: tuple[np.ndarray, ...], place: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which sorted rows stand at another place than the first of their group."""
    new = np.append(True, np.logical_or.reduce([g[1:] != g[:-1] for g in group]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return np.logical_or.reduce([p != p[first] for p in place])


def _settled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs that repeat, and the earliest of each kind where a bucket holds several kinds (``open``).

    The first and the last bucket of a task may go on in another one.  Their runs
    are passed on with their bucket and kind (``span``), to be settled there.
    """
    first, held = None, None

    def settle(frame: pd.DataFrame, last: int | None) -> pd.DataFrame:
        gram, span = frame["gram"].to_numpy(), frame["span"].to_numpy()
        known = frame["repeats"].to_numpy()
        cut = ((gram == first) | (gram == last if last is not None else False)) & ~known
        repeats = known | _after_first((gram, span), tuple(frame[c].to_numpy() for c in ("id", "text_key", "start")))
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new_kind = (new_gram | np.append(True, span[1:] != span[:-1])) & ~known
        bucket = np.cumsum(new_gram) - 1
        kinds = np.bincount(bucket, weights=new_kind)[bucket].astype(np.int64)
        return frame[["gram", "span", "id", "text_key", "start", "count"]].assign(
            open=~repeats, kinds=kinds, cut=cut
        )[repeats | cut | (kinds > 1)]

    for frame in whole_groups(frames, ["gram"]):
        if held is None:
            first = frame["gram"].iloc[0]
        else:
            yield settle(held, None)
        held = frame
    if held is not None:
        yield settle(held, held["gram"].iloc[-1])


def _settled_runs(runs: DataFrame) -> DataFrame:
    """(gram, id, text_key, start, count, open, kinds) of the runs that repeat or are open."""
    order = ["gram", "span", "id", "text_key", "start"]
    settled = stored(
        runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            _settled,
            "gram long, span long, id long, text_key long, start int, count int, open boolean, kinds long, cut boolean",
        ),
        "settled-runs",
    )
    place = F.struct("id", "text_key", "start")
    cut = settled.where("cut").drop("open", "kinds")
    firsts = stored(cut.groupBy("gram", "span").agg(F.min(place).alias("first")), "first-runs")
    kinds = firsts.groupBy("gram").agg(F.count("*").alias("kinds"))
    joined = (
        cut.join(firsts, ["gram", "span"]).withColumn("open", place == F.col("first"))
        .join(kinds, "gram").where("kinds > 1 or not open")
    )
    columns = ["gram", "id", "text_key", "start", "count", "open", "kinds"]
    return settled.where("not cut").select(columns).unionByName(joined.select(columns))


def _opened(width: int):
    """The open runs with their bytes; those of crowded buckets window by window, without."""

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for row, (text, gram, start, count, crowded) in enumerate(
                zip(*(frame[c] for c in ("text", "gram", "start", "count", "crowded")), strict=True)
            ):
                few, crowd = ~crowded, np.flatnonzero(crowded)
                ends = start + count - 1 + width
                pieces = [text[a:b] for a, b in zip(start[few].tolist(), ends[few].tolist(), strict=True)]
                parts.append((np.full(len(pieces), row), gram[few], start[few], count[few], pieces))
                if len(crowd):
                    places = np.concatenate([np.arange(start[k], start[k] + count[k]) for k in crowd])
                    codes = refined_codes(as_bytes(text), width)[places].view(np.int64)
                    ones = np.ones(len(places), int)
                    parts.append((ones * row, codes, places, ones, [None] * len(places)))
            if parts:
                row, code, start, count = (np.concatenate(part) for part in list(zip(*parts, strict=True))[:4])
                yield pd.DataFrame({
                    "code": code, "id": frame["id"].to_numpy()[row], "text_key": frame["text_key"].to_numpy()[row],
                    "start": start, "count": count, "piece": [piece for part in parts for piece in part[4]],
                })

    return emit


def _compared(width: int):
    """Of the equal windows in each bucket, all but the earliest, as runs."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["code"]):
            count = frame["count"].to_numpy()
            begin = np.cumsum(np.append(0, count + width - 1))[:-1]
            run = np.repeat(np.arange(len(frame)), count)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            numbers = bucket_numbers(as_bytes(b"".join(frame["piece"])), width)[begin[run] + offset]
            bucket = frame["code"].to_numpy()[run]
            place = (frame["id"].to_numpy()[run], frame["text_key"].to_numpy()[run], frame["start"].to_numpy()[run] + offset)
            order = np.lexsort((*place[::-1], numbers, bucket))
            late = np.zeros(len(run), bool)
            late[order] = _after_first((bucket[order], numbers[order]), tuple(p[order] for p in place))
            found = np.flatnonzero(late)
            if len(found):
                new = np.append(True, (np.diff(found) > 1) | (np.diff(run[found]) > 0))
                first = found[new]
                yield pd.DataFrame({
                    "id": place[0][first], "text_key": place[1][first], "start": place[2][first],
                    "count": np.diff(np.append(np.flatnonzero(new), len(found))),
                })

    return compare


def _merged(width: int):
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def merge(starts: pd.Series, counts: pd.Series) -> pd.Series:
        """Byte ranges covered by the windows of all runs, as disjoint spans."""
        out = []
        for start, count in zip(starts, counts, strict=True):
            order = np.argsort(start, kind="stable")
            start = start[order]
            reach = np.maximum.accumulate(start + count[order] - 1 + width)
            new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
            ends = reach[np.append(new[1:] - 1, len(reach) - 1)]
            out.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), ends.tolist(), strict=True)])
        return pd.Series(out)

    return merge


def repeated_spans(
    documents: DataFrame, width: int = 100, crowded: int = 1000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(document, repeated_spans, kept_text): a row for each row of ``documents``, held in ``document``.

    ``repeated_spans`` lists the byte ranges (from, to) that repeat earlier
    strings; ``kept_text`` is what is left, joined, as binary.  Strings are judged
    on the input, not on what is left, and never cross documents.  A null text
    counts as empty; texts shorter than ``width`` bytes repeat nothing.  Rows with
    a null id stand after all others.  Rows with the same id stand in the order of
    a hash of their texts; rows that repeat both id and text count as one document
    and lose the same spans.
    """
    own = documents.select(
        F.struct("*").alias("document"),
        F.col(text_column).cast("binary").alias("text"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"),
    ).withColumn("text_key", F.xxhash64("text"))
    texts = own.select("id", "text_key", "text")
    settled = _settled_runs(texts.mapInPandas(
        _runs(width), "gram long, span long, id long, text_key long, start int, count int, repeats boolean"
    ))
    unsettled = settled.where("open").withColumn("crowded", F.col("kinds") > crowded).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("gram", "start", "count", "crowded")).alias("runs")
    ).select("id", "text_key", "runs.gram", "runs.start", "runs.count", "runs.crowded")
    opened = stored(
        texts.join(unsettled, ["id", "text_key"]).mapInPandas(
            _opened(width), "code long, id long, text_key long, start int, count int, piece binary"
        ),
        "open-runs",
    )
    late = (
        opened.where("piece is not null").repartition("code").sortWithinPartitions("code")
        .mapInPandas(_compared(width), "id long, text_key long, start int, count int")
    )
    windows, place = opened.where("piece is null"), F.struct("id", "text_key", "start")
    earliest = windows.groupBy("code").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    late_windows = windows.join(earliest.where("first < last"), "code").where(place > F.col("first"))
    spans = (
        settled.where("not open").select("id", "text_key", "start", "count").unionByName(late)
        .unionByName(late_windows.select("id", "text_key", "start", "count"))
        .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
        .select("id", "text_key", _merged(width)("runs.start", "runs.count").alias("repeated_spans"))
    )
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return (
        own.join(spans, ["id", "text_key"], "left")
        .withColumn("repeated_spans", F.coalesce("repeated_spans", nothing))
        .withColumn("text", F.coalesce("text", F.lit(b"")))
        .select("document", "repeated_spans", F.expr(_KEPT).alias("kept_text"))
    )


def _whole_characters(text: str, spans: str) -> Column:
    """The spans widened to take in the whole of each UTF-8 character they cut into."""

    def inside(place: Column) -> Column:
        """Whether the byte at ``place`` continues a character."""
        return F.substring(text, place + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def steps(place: Column, way: int) -> Column:
        return F.when(~inside(place), 0).when(~inside(place + way), 1).when(~inside(place + 2 * way), 2).otherwise(3)

    return F.transform(spans, lambda s: F.struct(
        (s["start"] - steps(s["start"], -1)).alias("start"), (s["end"] + steps(s["end"], 1)).alias("end")
    ))


def without_repeats(documents: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts.

    A character that a cut would split goes as a whole; the rest of the text stays
    as it is.  Texts without repeats, null ones included, stay unchanged; one that
    repeats wholly becomes empty.
    """
    found = repeated_spans(documents, width, id_column=id_column, text_column=text_column)
    cut = found.select("document", F.col("document")[text_column].cast("binary").alias("text"), "repeated_spans").withColumn(
        "repeated_spans", _whole_characters("text", "repeated_spans")
    )
    left = F.when(F.size("repeated_spans") == 0, F.col("document")[text_column]).otherwise(F.expr(_KEPT).cast("string"))
    return cut.select(*[
        (left if name == text_column else F.col("document")[name]).alias(name) for name in documents.columns
    ])


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier 100-byte strings, and a digest of what is left."""
    found = repeated_spans(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeated_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "document.doc_id",
        F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
