"""Lookups against the address table and small literal code lists.

No join side is broadcast by hint.  The address list is a few hundred rows,
so Spark's size check (``spark.sql.autoBroadcastJoinThreshold``, re-checked
at run time by adaptive execution) broadcasts it and the fact table is not
shuffled for a lookup; should it ever grow past the threshold, the same
plan falls back to a shuffle join.  Only ``id`` and ``name`` are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def names(address: DataFrame, alias: str = "name") -> DataFrame:
    """(``id``, name) pairs of the address table."""
    return address.select(F.col("id").alias(f"{alias}__id"), F.col("name").alias(alias))


def with_address_name(
    df: DataFrame, address: DataFrame, id_col: str, out_col: str, how: str = "left"
) -> DataFrame:
    """Add ``out_col`` = address name of ``id_col``.

    ``how="left"`` keeps unknown ids with a null name; ``"inner"`` drops them.
    """
    look = names(address, out_col)
    return df.join(look, F.col(id_col) == F.col(f"{out_col}__id"), how).drop(f"{out_col}__id")


def with_address_flag(df: DataFrame, address: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add a boolean ``out_col``: the id is in the address table."""
    ids = address.select(F.col("id").alias(f"{out_col}__id")).distinct()
    return (
        df.join(ids, F.col(id_col) == F.col(f"{out_col}__id"), "left")
        .withColumn(out_col, F.col(f"{out_col}__id").isNotNull())
        .drop(f"{out_col}__id")
    )


def code_name(code: Column, codes: Sequence[tuple[int, str]], default: str | None = None) -> Column:
    """Description of a code from a short literal list; ``default`` otherwise."""
    expr = None
    for value, text in codes:
        cond = code == F.lit(value)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def is_not_exactly(c: str | Column, value: str) -> Column:
    """SQL ``c <> value``: true only for a non-null value other than ``value``."""
    col = F.col(c) if isinstance(c, str) else c
    return col != F.lit(value)


def is_exactly(c: str | Column, value: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == F.lit(value), F.lit(False))


def normalize_flag(c: str | Column, yes: str = "Y", no: str = "N") -> Column:
    """``Y`` for exactly ``Y``; ``N`` for anything else, null included."""
    return F.when(is_exactly(c, yes), F.lit(yes)).otherwise(F.lit(no))
