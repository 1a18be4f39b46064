"""Pairwise work inside groups of any size: bounded blocks, whole groups per batch, written tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.session import new_work_dir


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """Have the session hand text to Python in small Arrow batches, which bounds what a worker holds at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_block_pairs(members: DataFrame, blocks: Column, member: str) -> DataFrame:
    """Deal each group's members into ``blocks`` blocks and send each to every pair of blocks it is in.

    Adds ``own`` (the member's block) and ``low`` <= ``high`` (the pair). All pairs of members
    meet within some (group, low, high), none of which holds more than two blocks.
    """
    return (members.withColumn("blocks", F.greatest(F.lit(1), blocks.cast("int")))
            .withColumn("own", F.pmod(F.xxhash64(member), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("blocks", "other"))


def run_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Rows at which the values of the key columns change, the first row included."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) \
            else table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Recut batches that are sorted by the keys so that no group is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(run_starts(batch, keys)[-1])
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if last or (held and not same):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def binary_rows(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """A binary column without nulls as one array of numbers and the bounds of each row in it."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = array.chunk(0)
    wide = pa.types.is_large_binary(array.type)
    offsets = np.frombuffer(array.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[array.offset: array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return np.ascontiguousarray(data).view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


class Forest:
    """Union-find over the rows of one table; ``labels`` is the root of each row as of the last ``settle``."""

    def __init__(self, rows: int) -> None:
        self.labels = np.arange(rows)
        self._changed = False

    def _root(self, row: int) -> int:
        while (up := int(self.labels[row])) != row:
            self.labels[row] = self.labels[up]
            row = up
        return row

    def join(self, a: int, b: int) -> bool:
        """Put both rows in one tree; tell whether they were in two."""
        a, b = self._root(a), self._root(b)
        self.labels[max(a, b)] = min(a, b)
        self._changed |= a != b
        return a != b

    def settle(self) -> None:
        while self._changed:
            above = self.labels[self.labels]
            self._changed = not np.array_equal(above, self.labels)
            self.labels = above
