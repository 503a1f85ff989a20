"""Report tables kept per run, published only when a run completes.

A run writes every table into a folder of its own attempt, then appends one
row to the report's commit log.  Readers only see the latest committed
attempt of each run key, so:

* a rerun for the same key replaces the whole set of tables at once, stale
  branch partitions included (the new attempt simply does not have them);
* a run stopped part-way never becomes visible, and never mixes with a
  finished one;
* other run keys (earlier weeks) are never touched.

Nothing is deleted: superseded attempts stay on disk until an operator
removes them.  Layout::

    <root>/<report>/run=<key>/attempt=<id>/<table>/...   table data (Parquet)
    <root>/<report>/_commits/                             commit log (Parquet, append only)
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType(), False),
        T.StructField("attempt_id", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("tables", T.StringType(), False),
    ]
)


class RunStore:
    def __init__(self, spark: SparkSession, root: str, report: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{report}"
        self.commit_path = f"{self.base}/_commits"

    def begin(self, run_key: str, label: str | None = None) -> "RunAttempt":
        return RunAttempt(self, run_key, label)

    def commits(self) -> DataFrame | None:
        """The commit log: one row per published attempt (None before the first)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
        except Exception as exc:  # no run has committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def published(self) -> dict[str, dict]:
        """For each run key, its latest committed attempt: id, label and table schemas."""
        commits = self.commits()
        if commits is None:
            return {}
        newest = F.max_by(F.struct("attempt_id", "label", "tables"), F.struct("committed_at", "attempt_id"))
        rows = commits.groupBy("run_key").agg(newest.alias("last")).orderBy("run_key").collect()
        return {
            r.run_key: {"attempt_id": r.last.attempt_id, "label": r.last.label, "tables": json.loads(r.last.tables)}
            for r in rows
        }

    def latest(self, run_key: str) -> dict | None:
        """The latest committed attempt of ``run_key``: id, label and table schemas."""
        return self.published().get(run_key)

    def run_keys(self) -> list[str]:
        return list(self.published())

    def superseded(self) -> DataFrame | None:
        """(run_key, attempt_id, path) of published attempts that a later one replaced."""
        commits = self.commits()
        if commits is None:
            return None
        newest = Window.partitionBy("run_key").orderBy(F.desc("committed_at"), F.desc("attempt_id"))
        path = F.concat(F.lit(f"{self.base}/run="), "run_key", F.lit("/attempt="), "attempt_id")
        return (
            commits.withColumn("place", F.row_number().over(newest)).where("place > 1")
            .select("run_key", "attempt_id", path.alias("path"))
        )

    def table_path(self, run_key: str, attempt_id: str, table: str) -> str:
        return f"{self.base}/run={run_key}/attempt={attempt_id}/{table}"

    def read(self, table: str, run_key: str, commit: dict | None = None) -> DataFrame:
        """The published copy of ``table`` for ``run_key``; pass ``commit`` if it is known already."""
        commit = commit or self.latest(run_key)
        if commit is None or table not in commit["tables"]:
            raise KeyError(f"no published table {table!r} for run {run_key!r} in {self.base}")
        schema = T.StructType.fromJson(json.loads(commit["tables"][table]))
        return self.spark.read.schema(schema).parquet(self.table_path(run_key, commit["attempt_id"], table))


class RunAttempt:
    """One attempt of a run: tables written here stay invisible until ``commit``."""

    def __init__(self, store: RunStore, run_key: str, label: str | None):
        self.store = store
        self.run_key = run_key
        self.label = label
        self.attempt_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self.schemas: dict[str, str] = {}

    def path(self, table: str) -> str:
        return self.store.table_path(self.run_key, self.attempt_id, table)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        max_records_per_file: int = 5_000_000,
    ) -> DataFrame:
        """Write ``table`` into this attempt and return it read back from storage.

        Partitioned tables are rebalanced by the partition columns first: small
        partitions come together in one file, and adaptive execution splits a
        large one over several tasks.
        """
        writer_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = writer_df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self.schemas[table] = df.schema.json()
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """A table of this attempt, read back (cuts the lineage to the sources)."""
        schema = T.StructType.fromJson(json.loads(self.schemas[table]))
        return self.store.spark.read.schema(schema).parquet(self.path(table))

    def commit(self) -> None:
        """Publish the attempt: one append to the commit log."""
        row = (
            self.run_key,
            self.attempt_id,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            self.label,
            json.dumps(self.schemas),
        )
        spark = self.store.spark
        spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.store.commit_path
        )


def row_counts(tables: Sequence[tuple[str, DataFrame]], name_col: str = "table_name") -> DataFrame:
    """One row per named table with its row count, in the given order, as one lazy plan.

    A global count always yields one row, so an empty table reports 0.
    """
    out = None
    for i, (name, df) in enumerate(tables):
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("__pos"), F.lit(name).alias(name_col), "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out.orderBy("__pos").drop("__pos")
