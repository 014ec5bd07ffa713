"""Utilities for running NumPy code over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so slice it to limit memory use.
SLICE_SIZE = 1 << 21

Batches = Iterator[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location to ``PYTHONPATH`` so local Python workers can import it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with this library on the workers' import path."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batch slices with about ``SLICE_SIZE`` elements in ``column``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Iterable], output_ddl: str
) -> DataFrame:
    """Replace ``column`` with the ``output_ddl`` columns, which ``func`` derives from it row-wise.

    Other columns pass through unless they share a name with an output column.
    """
    output_fields = StructType.fromDDL(output_ddl).fields
    replaced_names = {column.lower(), *(field.name.lower() for field in output_fields)}
    passthrough_idx = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    schema = StructType([df.schema[i] for i in passthrough_idx] + output_fields)

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [*(batch.column(i) for i in passthrough_idx), *func(batch[column])]
        return pa.record_batch(columns, names=schema.names)

    return map_slices(df, column, transform_batch, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Batches:
    """Slice batches at row boundaries, about every ``size`` bytes or list elements of a column."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_func(values).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(counts_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Batches]:
    """Yield an iterator of batch slices per group. The input must be sorted by the integer keys."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_run_offsets(*key_columns)):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield (batch_slice for _, batch_slice in group)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: a prefix sum with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a byte array and offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Nulls are treated as empty lists."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(counts)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
