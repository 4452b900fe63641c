"""Executor-side helpers for converting between Arrow string batches and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MEGABYTE = 1 << 20
# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Minimum size counted per row, even for empty text, which bounds the number of rows in a batch.
_MIN_ROW_BYTES = 128


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless a size is already configured.

    Spark stores each batch off-heap and only reuses buffers this small. With the 64 MB default, an
    executor running two tasks needs about 300 MB more memory and does not release all of it.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(MEGABYTE))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most ``max_bytes`` of ``column`` per batch, not counting its last row."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().clip(_MIN_ROW_BYTES)
        )
        batch_ids, byte_offsets = np.divmod(
            pending_bytes + lengths_to_offsets(sizes), max_bytes
        )
        boundaries = [0, *np.flatnonzero(np.diff(batch_ids)) + 1]
        for start, end in pairwise(boundaries):
            yield pa.concat_batches([*pending, batch.slice(start, end - start)])
            pending = []
        if boundaries[-1] < len(batch):
            pending.append(batch.slice(boundaries[-1]))
        pending_bytes = byte_offsets[-1]
    if pending:
        yield pa.concat_batches(pending)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def append_trailing_space(texts: pa.Array) -> pa.Array:
    """Append a space to each string so that words never span string boundaries."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(texts.fill_null(""), empty, space)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's offset. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's offset. Strings must not be null."""
    utf32_bytes = to_bytes(texts)[0].tobytes().decode("utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from code points; the inverse of ``to_code_points``."""
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    lead_bytes = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return from_bytes(data, lead_bytes[offsets])


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split strings before each byte where ``split_mask`` is set and dictionary-encode the tokens.

    Returns the tokens in order and each string's token offset. Words repeat so often that
    processing only the dictionary saves most of the work.
    """
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    boundaries = np.flatnonzero(split_mask)
    return from_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
