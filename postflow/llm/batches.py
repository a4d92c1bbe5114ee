"""Process DataFrame text with NumPy in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
ROW_BYTES = 64

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

# Number of keys a task buffers before merging and flushing its partial counts.
MAX_PENDING_KEYS = 1 << 21


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the user has configured a size.

    Each batch is held off-heap in both the JVM and Python. Spark reads the setting at execution
    time, so it stays set for the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``SLICE_BYTES`` in ``column``, not counting each slice's first row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(column))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        slice_ids = np.cumsum(sizes + ROW_BYTES) // SLICE_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            if end > start:
                yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    keep_cols: Sequence[str],
    new_cols_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    source: str = "text",
) -> DataFrame:
    """Apply ``compute`` to slices of the ``source`` column and return ``keep_cols`` plus its outputs.

    ``new_cols_ddl`` is the DDL schema of the new columns. They replace kept columns of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(new_cols_ddl)
    new_names = {name.lower() for name in new_fields.names}
    keep_cols = [name for name in keep_cols if name.lower() not in new_names]
    arrow_types = to_arrow_schema(new_fields).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, source):
            outputs = [
                pa.array(values).cast(dtype)
                for values, dtype in zip(compute(batch.column(source)), arrow_types)
            ]
            yield pa.record_batch(
                [*(batch.column(name) for name in keep_cols), *outputs],
                names=[*keep_cols, *new_fields.names],
            )

    input_df = df.select(*[f"`{name}`" for name in dict.fromkeys([*keep_cols, source])])
    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in keep_cols), *new_fields]),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values``, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting ``flatten_bytes``. ``offsets`` are in elements of ``data``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Segments may be empty."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    return np.unique(keys, return_counts=True)


def merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(
        np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])
    )
    return keys[group_starts], sums(counts[order], np.append(group_starts, len(keys)))


def combine_partial_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Combine counts map-side so that a task emits fewer rows for frequent keys."""
    pending, num_pending_keys = [], 0
    for partial in partial_counts:
        pending.append(partial)
        num_pending_keys += len(partial[0])
        if num_pending_keys >= MAX_PENDING_KEYS:
            yield merge_counts(pending)
            pending, num_pending_keys = [], 0
    if pending:
        yield merge_counts(pending)
