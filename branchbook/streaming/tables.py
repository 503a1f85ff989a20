"""Report tables kept current while extract files arrive.

Each job reads new Parquet files of one extract from a folder as a stream,
keeps exact running totals in Spark's state store, and after every
micro-batch publishes the complete current table through a
:class:`~branchbook.sinks.store.RunStore` (each publication is a new
attempt plus a commit-log row, so a batch replayed after a failure never
shows half-written output).  Progress lives in the checkpoint folder:
restarting from it neither loses nor double counts a file.

Ages are measured against the fixed run time of the settings, never the
processing clock, so the streamed table ends equal to the batch report.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings
from branchbook.functions.buckets import with_age_bucket
from branchbook.functions.dates import elapsed_days
from branchbook.functions.numeric import whole_units
from branchbook.operators.lookups import is_exactly, is_not_exactly
from branchbook.plans.sales import branch_order_lines
from branchbook.session import output_root
from branchbook.sinks.store import RunStore
from branchbook.sources.loader import conform
from branchbook.sources.schemas import declared_schema

CURRENT = "current"


def extract_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one extract, read with its declared schema.

    ``path`` may hold wildcards and match files as well as folders of part files.
    A required column that the files lack is an error, as in batch reads.
    """
    conform(spark.read.parquet(path), table)
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files present now, without their contents."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def run_to_completion(spark: SparkSession, path: str, totals: DataFrame, finish, state_dir: str, name: str) -> RunStore:
    """Process every file present now, publishing the finished table after each batch.

    ``totals`` is the streaming aggregate; ``finish`` turns its complete
    result into the published table (for example rounding the totals).  If a file
    counted earlier has since been changed or removed, the totals are built anew
    from all files.
    """
    store = RunStore(spark, state_dir, name)
    counted = RunStore(spark, state_dir, f"{name}_files")
    present = _files(spark, path)
    earlier = counted.latest(CURRENT)
    progress = earlier["label"] if earlier else uuid.uuid4().hex
    if earlier and not counted.read("files", CURRENT).join(present, present.columns, "left_anti").isEmpty():
        progress = uuid.uuid4().hex
    files = counted.begin(CURRENT, label=progress)
    files.write("files", present)
    files.commit()

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = store.begin(CURRENT, label=f"batch {batch_id}")
        attempt.write(name, finish(batch))
        attempt.commit()

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/{name}/_checkpoint/{progress}")
        .trigger(availableNow=True)
        .queryName(f"{name}_{hashlib.sha1(state_dir.encode()).hexdigest()[:8]}")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store


def order_aging_totals(lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Exact open value per sales location and age bucket (streaming or batch)."""
    branch = branch_order_lines(lines, settings)
    aged = with_age_bucket(
        branch.withColumn("age_days", elapsed_days("order_date", settings.as_of)), "age_days", settings.buckets
    )
    return (
        aged.where(F.col("sales_location").isNotNull())
        .groupBy("sales_location", "age_bucket", "bucket_order")
        .agg(F.sum("open_value").alias("open_value_exact"))
    )


def finish_order_aging(totals: DataFrame) -> DataFrame:
    return totals.select(
        "sales_location", "age_bucket", "bucket_order",
        whole_units(F.coalesce(F.col("open_value_exact"), F.lit(0))).alias("open_value"),
    )


def order_aging_stream(
    spark: SparkSession, path: str, state_dir: str, settings: ReportSettings = WEEKLY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    lines = extract_stream(spark, path, "order_lines", max_files_per_trigger)
    store = run_to_completion(spark, path, order_aging_totals(lines, settings), finish_order_aging, state_dir, "order_aging")
    return store.read("order_aging", CURRENT)


def quote_value_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "location_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("line_count"), F.sum("open_value").alias("open_value_exact"))


def finish_quote_value(totals: DataFrame) -> DataFrame:
    return totals.select(
        "location_id", "year", "month", "line_count",
        F.coalesce(F.col("open_value_exact"), F.lit(0)).cast("decimal(29,4)").alias("open_value"),
    )


def quote_value_stream(
    spark: SparkSession, path: str, state_dir: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    lines = extract_stream(spark, path, "quote_lines", max_files_per_trigger)
    store = run_to_completion(spark, path, quote_value_totals(lines), finish_quote_value, state_dir, "quote_value")
    return store.read("quote_value", CURRENT)


def open_transfer_totals(headers: DataFrame) -> DataFrame:
    """Open transfers per route, each transfer number counted once across all batches.

    The deduplication state holds every open transfer number seen so far;
    at large scale use the RocksDB state store provider so it lives on disk.
    """
    open_hdr = headers.where(is_not_exactly("delete_flag", "Y") & is_not_exactly("complete_flag", "Y"))
    once = open_hdr.dropDuplicates(["transfer_no"])
    return once.groupBy("from_location_id", "to_location_id").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.count(F.when(is_exactly("shipped_flag", "Y"), F.lit(1))).alias("shipped_count"),
    )


def open_transfer_stream(
    spark: SparkSession, path: str, state_dir: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    headers = extract_stream(spark, path, "transfer_hdr", max_files_per_trigger)
    store = run_to_completion(spark, path, open_transfer_totals(headers), lambda df: df, state_dir, "open_transfers")
    return store.read("open_transfers", CURRENT)


def order_book_totals(history: DataFrame) -> DataFrame:
    """The newest known row of every order, whatever the order in which its rows arrive.

    A later row takes the place of the one before it, so the order's old value no longer
    counts, at its old branch either.  The state holds one small row for each order; at
    large scale use the RocksDB state store provider.
    """
    return history.groupBy("order_no").agg(
        F.max(F.struct("as_of", "location_id", F.coalesce("open_value", F.lit(0)).alias("value"))).alias("last")
    )


def finish_order_book(orders: DataFrame) -> DataFrame:
    """Open and finished orders per branch: those of the newest run, and those last seen before it."""
    by_run = orders.groupBy("last.location_id", "last.as_of").agg(F.count(F.lit(1)).alias("orders"), F.sum("last.value").alias("value"))
    is_open = F.col("as_of") == F.max("as_of").over(Window.partitionBy())
    parts = {
        f"{state}_{name}": F.coalesce(F.sum(F.when(F.col("is_open") == (state == "open"), F.col(name))), F.lit(0))
        for state in ("open", "finished") for name in ("orders", "value")
    }
    return by_run.withColumn("is_open", is_open).groupBy("location_id").agg(*[part.alias(name) for name, part in parts.items()])


def order_book_stream(
    spark: SparkSession, path: str, state_dir: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    history = extract_stream(spark, path, "order_history", max_files_per_trigger)
    store = run_to_completion(spark, path, order_book_totals(history), finish_order_book, state_dir, "order_book")
    return store.read("order_book", CURRENT)


# ---------------------------------------------------------------- jobs over a folder of extracts


def _state_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return output_root(spark, "streams", name, hashlib.sha1(source_dir.encode()).hexdigest()[:12])


def run_order_aging_stream(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Stream the ``order_lines`` file(s) of ``source_dir`` into the order aging table."""
    return order_aging_stream(
        spark, f"{source_dir}/order_lines*.parquet", _state_dir(spark, source_dir, "order_aging"), settings
    )


def run_quote_value_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_value_stream(
        spark, f"{source_dir}/quote_lines*.parquet", _state_dir(spark, source_dir, "quote_value")
    )


def run_open_transfer_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_transfer_stream(
        spark, f"{source_dir}/transfer_hdr*.parquet", _state_dir(spark, source_dir, "open_transfers")
    )


def run_order_book_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_book_stream(
        spark, f"{source_dir}/order_history*.parquet", _state_dir(spark, source_dir, "order_book")
    )
