"""Compare a Spark result with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from branchbook.sources.schemas import HISTORY, TABLES

# DuckDB type names that correspond to each Spark type name.
_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*TABLES, *HISTORY):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck_type(t: str) -> str:
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t.lower())


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    rel = con.sql(sql)
    duck_rows = rel.fetchall()
    duck_schema = [(n, _duck_type(str(t))) for n, t in zip(rel.columns, rel.types)]
    spark_schema = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    if duck_schema != spark_schema:
        return False, f"schema differs:\n spark {spark_schema}\n duck  {duck_schema}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        return False, (
            f"rows differ: spark {sum(got.values())} duck {sum(want.values())}\n"
            f" only in spark: {extra}\n only in duck: {missing}"
        )
    return True, f"{sum(got.values())} rows"
