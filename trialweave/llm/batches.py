"""Arrow helpers that limit per-task memory usage, even for batches of long texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slices, unless it is already configured.

    Spark's default 64 MB batch is copied several times off-heap for each running task.
    """
    if spark.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONFIG_KEY, str(4 * SLICE_BYTES))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of about ``SLICE_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + SLICE_BYTES, side="right")
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts):
                yield func(texts[batch_slice])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_to_slices, result_type)(text)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets plus the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
