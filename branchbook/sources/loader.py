"""Read ERP extracts as typed DataFrames, from Parquet files or over JDBC.

Both readers check the required columns of each table when the plan is
built, cast declared columns to their declared types, and pass other
columns through.  Nothing is read until an action runs, so filters and
column selections of the reports reach the Parquet scan (or the database).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from branchbook.operators.scope import union_extracts
from branchbook.sources.schemas import REQUIRED, MissingColumnError, declared_schema


def wall_clock(column: str, zone: str) -> Column:
    """The clock time that an instant has in ``zone``, whatever the session's time zone."""
    day = F.lit(86_400_000_000)
    in_day = F.pmod(F.unix_micros(column), day)
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        days=((F.unix_micros(column) - in_day) / day).cast("int"), secs=(in_day / 1_000_000).cast("decimal(18,6)")
    )
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def conform(df: DataFrame, table: str, zone: str = "UTC") -> DataFrame:
    """Check required columns and cast declared ones; keep extra columns.

    Instants (timestamps with a time zone) become the clock time of ``zone``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for name in REQUIRED.get(table, ()):
        if name not in actual:
            raise MissingColumnError(f"source table {table!r} lacks required column {name!r}")
    declared = {f.name: f.dataType for f in declared_schema(table).fields}
    if all(declared.get(n, t) == t for n, t in actual.items()):
        return df
    return df.select(
        [
            F.col(n) if declared.get(n, t) == t
            else wall_clock(n, zone).alias(n) if (t, declared[n]) == (TimestampType(), TimestampNTZType())
            else F.col(n).cast(declared[n]).alias(n)
            for n, t in actual.items()
        ]
    )


class ErpSource:
    """The ERP extracts stored as ``<root>/<table>.parquet`` (file or folder)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.fmt}"

    def table(self, table: str) -> DataFrame:
        df = self.spark.read.format(self.fmt).load(self.path(table))
        return conform(df, table)

    def __getattr__(self, name: str) -> DataFrame:
        if name in REQUIRED:
            return self.table(name)
        raise AttributeError(name)


class TableSource:
    """Extracts that are already DataFrames, e.g. landed tables or test rows."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def table(self, table: str) -> DataFrame:
        return conform(self._tables[table], table)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._tables:
            return self.table(name)
        raise AttributeError(name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    source_relation: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read one extract from a relational database.

    Large tables are read in parallel: either ``num_partitions`` ranges of a
    numeric ``partition_column``, or one partition per SQL predicate (for
    example one per branch).  Filters the reports apply later are pushed
    into the database's WHERE clause by Spark.
    """
    relation = source_relation or table
    props = {"preferTimestampNTZ": "true"} | dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, relation, predicates=list(predicates), properties=props)
    elif partition_column is not None:
        df = spark.read.jdbc(
            url,
            relation,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, relation, properties=props)
    # Databases fold identifier case; reports use lower-case names.
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, table)


class JdbcSource:
    """The ERP extracts read from a relational database.

    ``ranges`` maps a table to ``(column, lower, upper, partitions)`` so that
    large tables are read in parallel key ranges; ``relations`` maps a table
    to the database relation (or parenthesised query) that holds it;
    ``predicates`` maps a table to SQL conditions read in parallel, such as one
    for each branch.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        ranges: Mapping[str, tuple[str, int, int, int]] | None = None,
        predicates: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.relations = dict(relations or {})
        self.ranges = dict(ranges or {})
        self.predicates = dict(predicates or {})

    def table(self, table: str) -> DataFrame:
        kwargs = {}
        if table in self.predicates:
            kwargs = dict(predicates=self.predicates[table])
        elif table in self.ranges:
            column, lower, upper, parts = self.ranges[table]
            kwargs = dict(partition_column=column, lower_bound=lower, upper_bound=upper, num_partitions=parts)
        return read_jdbc(
            self.spark, self.url, table, self.relations.get(table, table), self.properties, **kwargs
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in REQUIRED:
            return self.table(name)
        raise AttributeError(name)


class BranchExtracts:
    """Another source whose ``tables`` are read as one extract for each location, then stacked.

    Databases answer many small queries better than one that spans all locations, and
    locations that aren't listed are never read.  All other tables are read as usual.
    """

    def __init__(self, source, locations: Sequence[int], tables: Sequence[str] = ("quote_lines", "order_lines")):
        self.source = source
        self.locations = list(locations)
        self.tables = set(tables)

    def table(self, table: str) -> DataFrame:
        if table not in self.tables:
            return self.source.table(table)
        return union_extracts([self.source.table(table).where(F.col("location_id") == n) for n in self.locations])


def open_source(spark: SparkSession, source):
    """``source`` itself if it offers tables, else the extracts in the folder that it names."""
    return ErpSource(spark, source) if isinstance(source, str) else source
