"""Intermediate tables, size-checked joins and sorted groups for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import fresh_path

#: A table of ids is broadcast up to this many rows (at most a few dozen MB); beyond it, joins shuffle.
BROADCAST_ROWS = 1_000_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the step it was working on.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if a count shows that it is small."""
    return F.broadcast(small) if small.count() <= limit else small


def group_slices(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one key after another, from a partition sorted by that key.

    Only the rows of the current key are held.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def per_group(df: DataFrame, key: str, function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each value of an integer ``key``; groups must be of bounded size."""

    def run(batches):
        for table in group_slices(batches, key):
            out = function(table)
            if out is not None and out.num_rows:
                yield out

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
