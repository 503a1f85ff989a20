"""Reading inputs, storing intermediate tables and walking sorted groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from branchbook.session import output_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder."""
    return output_root(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to the shared folder and read back.

    Later steps read only the columns they use, and a lost executor costs no
    more than the step that was running.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_groups(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``key`` cut anew, so that none ends inside a group.

    Holds one incoming frame and one group at a time.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = np.logical_and.reduce([(frame[k] == frame[k].iloc[-1]).to_numpy() for k in key])
        begin = int(np.argmax(last))
        if begin == 0 and held and all(held[-1][k].iloc[-1] == frame[k].iloc[0] for k in key):
            held.append(frame)
            continue
        done = [*held, frame.iloc[:begin]]
        held = [frame.iloc[begin:]]
        if sum(map(len, done)):
            yield pd.concat(done, ignore_index=True)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(frame: pd.DataFrame, key: list[str]) -> list[tuple[int, int]]:
    """Start and end of each group of a sorted frame."""
    new = np.zeros(len(frame), bool)
    new[0] = True
    for k in key:
        values = frame[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(frame)], strict=True))
