"""Helpers for processing Arrow data as flat NumPy arrays, in batches that bound task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

BATCH_BYTES = 1 << 20

# 2**64 divided by the golden ratio, the usual multiplier for hashing integers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a UDF that applies ``func`` to batches of whole texts. Nulls become empty strings."""

    @arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield func(texts[batch_slice])

    return lambda text: apply_in_batches(coalesce(text, lit("")))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to less than ``limit`` plus one item."""
    offsets = np.cumsum(sizes) - sizes
    bounds = [*run_starts(offsets // limit).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into consecutive slices with about ``batch_bytes`` bytes in ``column``."""
    for batch in batches:
        for batch_slice in batch_slices(
            pc.binary_length(batch[column]).to_numpy(), batch_bytes
        ):
            yield batch[batch_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item ``sizes`` to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based position."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )


def run_flags(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    flags = np.zeros(len(columns[0]), bool)
    flags[:1] = True
    for column in columns:
        flags[1:] |= column[1:] != column[:-1]
    return flags


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_flags(*columns))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``offsets`` must cover all of ``values``."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the integer ``columns``."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        for _ in range(2):
            hashes *= _GOLDEN_RATIO_64
            hashes ^= hashes >> np.uint64(32)
    return hashes
