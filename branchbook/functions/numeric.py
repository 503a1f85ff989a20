"""Money and count expressions: exact totals, rounding, ratios, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: str | Column, precision: int = 29, scale: int = 4) -> Column:
    """Exact decimal sum, 0 when all values are null.

    Decimal inputs stay decimal, so the total does not depend on the order in
    which partitions are added.
    """
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(f"decimal({precision},{scale})")


def whole_units(value: Column) -> Column:
    """Round half to even to a whole unit (2.5 gives 2, -2.5 gives -2) as a long."""
    return F.bround(value, 0).cast("long")


def count_few(column: str) -> Column:
    """Distinct non-null values of a column that has few, such as locations.

    Collecting them lets one other distinct count share the aggregation, where two
    ``countDistinct`` would multiply the input rows.
    """
    return F.size(F.collect_set(column)).cast("long")


def rounded_total(c: str | Column) -> Column:
    """Exact sum (0 when all null), then rounded half to even to a long."""
    return whole_units(F.coalesce(F.sum(_col(c)), F.lit(0)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator / denominator)


def thousands_text(value: str | Column) -> Column:
    """Whole number as text with a comma between groups of three: ``-1,234``."""
    return F.format_number(_col(value).cast("long"), 0)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
