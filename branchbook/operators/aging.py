"""Ages of lines at a series of run times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.dates import day_offsets, elapsed_days, ts_literal


def ages_at_runs(
    df: DataFrame, ts_col: str, run_times: list[dt.datetime], key_cols: list[str], value_col: str
) -> DataFrame:
    """Exact value totals per key and 24-hour age, at each run time, as (as_of, keys, age_days, value).

    When the run times lie whole days apart, a line's age at run ``k`` is its
    age at the first run plus the day offset of ``k``, so lines are first
    reduced to one total per key and age at the first run; only that small
    table is repeated once per run time.  Otherwise lines are reduced per
    key and exact timestamp.
    """
    offsets = day_offsets(run_times)
    runs = F.array(
        *[F.struct(ts_literal(t).alias("as_of"), F.lit(o if offsets else 0).alias("offset"))
          for t, o in zip(run_times, offsets or [0] * len(run_times))]
    )
    if offsets is not None:
        reduced = df.groupBy(*key_cols, elapsed_days(ts_col, run_times[0]).alias("age0")).agg(
            F.sum(value_col).alias(value_col)
        )
        per_run = reduced.withColumn("run", F.explode(runs))
        age = F.col("age0") + F.col("run.offset")
    else:
        reduced = df.groupBy(*key_cols, ts_col).agg(F.sum(value_col).alias(value_col))
        per_run = reduced.withColumn("run", F.explode(runs))
        age = elapsed_days(ts_col, F.col("run.as_of"))
    return per_run.select(F.col("run.as_of").alias("as_of"), *key_cols, age.alias("age_days"), value_col)
