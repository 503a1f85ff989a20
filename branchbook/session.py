"""Where jobs write: the shared folder the session names.

Reports write their tables under an output root.  A caller can pass one
explicitly; otherwise the root is taken from the session setting
``spark.branchbook.outputDir`` or, failing that, from a folder below the
cluster's shared checkpoint directory (``spark.checkpoint.dir``), which every
executor can reach.  A machine-local temporary folder is never chosen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "spark.branchbook.outputDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def output_root(spark: SparkSession, *parts: str) -> str:
    """Folder for the job's output tables, below the configured shared root."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        base = checkpoint_dir(spark)
        if not base:
            raise RuntimeError(
                f"no output folder: set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared path"
            )
        root = base.rstrip("/") + "/branchbook"
    return "/".join([root.rstrip("/"), *parts])


# Settings for large runs: adaptive execution picks partition counts from
# runtime sizes, splits skewed join partitions (a branch or location that
# holds a third of the rows) and turns joins into broadcasts only when the
# measured side is small.  Apply them with ``SparkSession.builder.config``.
LARGE_RUN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
