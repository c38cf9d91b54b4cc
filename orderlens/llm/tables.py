"""Small helpers shared by the operators: result columns, Arrow columns and scratch tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import materialize
from orderlens.llm.word_hashing import text_buffer


def beside_other_columns(*own: str):
    """For an operator that knows only the columns ``own`` of its input: all others pass under neutral names.

    So no input column, whatever its name, meets a column that the operator
    makes on its way. Only a column that the result adds replaces an input
    column of its name (in any case).
    """
    def wrap(operator):
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            given = {name.lower() if name.lower() in own else f"other_column_{i}": name for i, name in enumerate(docs.columns)}
            result = operator(docs.select(*[quoted(name).alias(alias) for alias, name in given.items()]), *args, **kwargs)
            added = {c.lower() for c in result.columns if c not in given}
            return result.select(*[F.col(c).alias(given.get(c, c)) for c in result.columns
                                   if c not in given or given[c].lower() not in added])
        return run
    return wrap


def quoted(name: str):
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_result_columns(docs: DataFrame, added: str) -> tuple[DataFrame, T.StructType]:
    """``docs`` without columns that the result adds anew, and the schema of the result.

    ``added`` lists the new columns as DDL. An input column of the same name
    (in any case) gives way to the result.
    """
    new = T.StructType.fromDDL(added)
    taken = {field.name.lower() for field in new}
    kept = docs.select(*[quoted(c) for c in docs.columns if c.lower() not in taken])
    return kept, T.StructType([*kept.schema.fields, *new.fields])


def append_columns(batch: pa.RecordBatch, *columns) -> pa.RecordBatch:
    """The batch with further columns; their names come from the task's declared schema."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    names = [*batch.schema.names, *[f"_{i}" for i in range(len(arrays))]]
    return pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=names)


def named(batch: pa.RecordBatch, schema: T.StructType) -> pa.RecordBatch:
    """The batch under the names of ``schema``, which Spark matches columns by."""
    return pa.RecordBatch.from_arrays(batch.columns, names=schema.names)


def one_array(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """A column in one piece."""
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose cells hold the raw values between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray | pa.Array, dtype=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The values of all cells of a binary column in a row, and the bounds of the cells."""
    data, offsets = text_buffer(one_array(column))
    values = np.frombuffer(data[offsets[0]:offsets[-1]].tobytes(), dtype=dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grouped(step) -> Callable:
    """``step(key, rows)`` as a function for ``groupBy(key).applyInArrow``."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return step(key[0].as_py(), rows)
    return run


def cogrouped(step) -> Callable:
    """``step(key, left, right)`` as a function for a cogroup's ``applyInArrow``; the key may be on one side only."""
    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        return step(key[0].as_py(), left, right)
    return run


def by_cell(rows: DataFrame, cell: str, parts: int, step, schema: str, most: int = 50_000, weight: str | None = None) -> DataFrame:
    """``step(table)`` over tables of whole cells, for cells dealt to ``parts`` tasks.

    Spark sorts the rows of a task by ``cell`` and spills if it must. The task's
    Python process then holds one table at a time: a single cell, or several
    small ones of up to ``most`` rows (or units of the column ``weight``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, cell, most, weight):
            yield from step(table).to_batches()
    return rows.repartition(parts, cell).sortWithinPartitions(cell).mapInArrow(run, schema)


def _whole_cells(batches: Iterator[pa.RecordBatch], cell: str, most: int, weight: str | None) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    load = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column(cell).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(names[1:] != names[:-1]) + 1
        if not held or held[-1].column(cell)[-1].as_py() != names[0]:
            starts = np.append(0, starts)
        loads = batch.column(weight).to_numpy() if weight else np.ones(len(names), np.int64)
        before = np.concatenate([[0], np.cumsum(loads)])
        taken = 0
        for start, end in zip(starts, np.append(starts[1:], len(names))):
            # A table ends before the cell that would make it too large.
            if (held or start > taken) and load + before[end] - before[taken] > most:
                if start > taken:
                    held.append(batch.slice(taken, start - taken))
                yield pa.Table.from_batches(held)
                held, load, taken = [], 0, start
        held.append(batch.slice(taken))
        load += before[-1] - before[taken]
    if held:
        yield pa.Table.from_batches(held)
