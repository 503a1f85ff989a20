"""Streaming tables: files arriving in batches, restarts, and repeats across batches."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from branchbook.config import WEEKLY
from branchbook.plans import sales
from branchbook.sinks.store import RunStore
from branchbook.sources.loader import ErpSource
from branchbook.sources.schemas import MissingColumnError
from branchbook.streaming import tables


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"arrival-{i}")
        chunks.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(staged, folder):
    """Move one staged file into the watched folder (as a new arrival)."""
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, os.path.basename(staged) + ".parquet"))


def test_order_aging_stream_restarts_without_loss_or_double_count(spark, data_root, scratch):
    src = ErpSource(spark, os.path.join(data_root, "sf0.01"))
    lines = src.table("order_lines")
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    watched = os.path.join(base, "incoming")
    staged = _split(lines, os.path.join(base, "staging"), 4)
    os.makedirs(watched)
    state = os.path.join(base, "state")
    for s in staged[:2]:
        _arrive(s, watched)
    first = tables.order_aging_stream(spark, watched, state, WEEKLY, max_files_per_trigger=1)
    assert first.count() > 0
    # One file per trigger: the table was published after each of the two batches.
    store = RunStore(spark, state, "order_aging")
    assert store.commits().where(F.col("run_key") == tables.CURRENT).count() == 2
    for s in staged[2:]:
        _arrive(s, watched)
    # A new query over the same state folder resumes after the files already counted.
    final = tables.order_aging_stream(spark, watched, state, WEEKLY, max_files_per_trigger=1)
    batch = sales.order_aging(lines, WEEKLY)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_open_transfer_stream_counts_a_transfer_once_across_batches(spark, data_root, scratch):
    src = ErpSource(spark, os.path.join(data_root, "odd"))
    hdr = src.table("transfer_hdr")
    base = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    watched = os.path.join(base, "incoming")
    os.makedirs(watched)
    # The same headers arrive twice, in two different batches.
    for i in range(2):
        hdr.coalesce(1).write.parquet(os.path.join(base, f"s{i}"))
        _arrive(os.path.join(base, f"s{i}"), watched)
    got = tables.open_transfer_stream(spark, watched, os.path.join(base, "state"), max_files_per_trigger=1)
    open_hdr = hdr.where((F.col("delete_flag") != "Y") & (F.col("complete_flag") != "Y")).dropDuplicates(["transfer_no"])
    expected = open_hdr.groupBy("from_location_id", "to_location_id").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.count(F.when(F.col("shipped_flag") == "Y", 1)).alias("shipped_count"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_quote_value_stream_by_hand(spark, data_root, scratch):
    """Rows made up for the test, stored as a folder of part files; then the folder's files are replaced."""
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    template = ErpSource(spark, os.path.join(data_root, "sf0.001")).table("quote_lines")

    def lines(rows):
        made = spark.createDataFrame(rows, "location_id long, day string, value string")
        known = {"location_id": F.col("location_id"), "order_date": F.col("day").cast("timestamp_ntz"),
                 "open_value": F.col("value").cast("decimal(19,4)")}
        return made.select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in template.schema])

    rows = [(1, "2024-12-31 00:00:00", "1.5"), (1, "2024-12-01 00:00:00", None), (1, "2025-01-01 00:00:00", "-2.25"), (None, None, "4")]
    lines(rows).repartition(3).write.parquet(f"{folder}/quote_lines.parquet")

    def streamed():
        result = tables.quote_value_stream(spark, f"{folder}/quote_lines*.parquet", f"{folder}/state")
        return sorted([(*r[:4], float(r[4])) for r in result.collect()], key=str)

    expected = [(1, 2024, 12, 2, 1.5), (1, 2025, 1, 1, -2.25), (None, None, None, 1, 4.0)]
    assert streamed() == expected
    assert streamed() == expected
    lines(rows[:1]).write.mode("overwrite").parquet(f"{folder}/quote_lines.parquet")
    assert streamed() == [(1, 2024, 12, 1, 1.5)]


def test_stream_names_a_missing_column(spark, data_root, scratch):
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    ErpSource(spark, os.path.join(data_root, "sf0.001")).table("order_lines").drop("open_value").write.parquet(f"{folder}/a")
    with pytest.raises(MissingColumnError, match="open_value"):
        tables.order_aging_stream(spark, f"{folder}/a", f"{folder}/state")


def test_stream_over_a_folder_of_extracts_equals_batch(spark, data_root, scratch):
    folder = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    lines = ErpSource(spark, os.path.join(data_root, "odd")).table("order_lines")
    lines.repartition(4).write.parquet(f"{folder}/order_lines.parquet")
    got = tables.run_order_aging_stream(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sales.order_aging(lines, WEEKLY).collect()))
