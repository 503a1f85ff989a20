"""Grouped summaries and crosstabs.

``grouped_summary`` follows the report convention that a line with a missing
key belongs to no group, so a summary can total less than its detail.
Crosstabs are aggregated in long form first (one row per key and year),
which is small, and only then spread into one column per measure and year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.sqltext import ident, literal


def grouped_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``; lines with a null key drop out."""
    if not keep_null_keys:
        df = df.dropna(subset=list(keys))
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def spread_years(
    long_df: DataFrame,
    key: str,
    year_col: str,
    measures: Sequence[str],
    years: Sequence[int],
) -> DataFrame:
    """Spread a long (key, year, measures...) table into ``<measure>_<year>`` columns.

    The long table has one row per key and year, so each cell takes that
    row's value; years without a row give 0.  Rows of other years drop, and
    only keys with at least one row in the listed years remain.
    """
    year = ident(year_col)
    cells = [
        F.expr(
            f"CAST(COALESCE(SUM(CASE WHEN {year} = {literal(y)} THEN {ident(m)} END), 0) AS BIGINT)"
        ).alias(f"{m}_{y}")
        for m in measures
        for y in years
    ]
    return long_df.where(F.col(year_col).isin(list(years))).groupBy(key).agg(*cells)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Rows ranked 1..n within each group.

    A rank filter over a window lets Spark apply the limit to each input
    partition before the shuffle, so a group with many rows never reaches
    one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)
