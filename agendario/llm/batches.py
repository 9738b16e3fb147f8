"""Arrow and NumPy utilities for code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName

T = TypeVar("T")

MAX_SLICE_BYTES = 2 << 20
MAX_CACHE_BYTES = 128 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Overhead added to the size of each cache entry. This bounds the number of entries a lookup scans.
_CACHE_ENTRY_OVERHEAD_BYTES = 110

# The cache grows one chunk at a time and is compacted when it exceeds this many chunks.
_MAX_CACHE_CHUNKS = 256


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "object" not in state:
            state["object"] = self._build(*state["arguments"])
            _release_memory()
        return state["object"]


class MemoCache:
    """A cache that memoizes ``compute`` over byte strings and is cleared when full.

    Every Python worker on an executor retains one, even while idle. Entries are therefore stored
    in Arrow arrays, which use a fraction of the memory of a dict for short strings.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = _build_cache_entries([], [])
        self._bytes = 0

    def lookup(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct strings, and each input string's index into them."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = _build_cache_entries([], []), 0
        encoded = strings.dictionary_encode()
        keys = encoded.dictionary.cast(pa.large_binary())
        key_indices = pc.index_in(self._known["key"], keys)
        values = self._known["value"].filter(key_indices.is_valid()).chunks
        hits = key_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(keys)), hits)
        if len(misses):
            values += self._learn(keys.take(misses)).chunks
        key_order = pc.inverse_permutation(np.concatenate([hits, misses]))
        values = pa.chunked_array(values, pa.large_binary()).combine_chunks()
        return values.take(key_order), encoded.indices.to_numpy()

    def _learn(self, keys: pa.Array) -> pa.ChunkedArray:
        new_entries = _build_cache_entries(
            keys, self._compute(keys.to_numpy(zero_copy_only=False).tolist())
        )
        self._bytes += sum(
            pc.sum(pc.binary_length(column)).as_py() for column in new_entries.columns
        )
        self._bytes += len(new_entries) * _CACHE_ENTRY_OVERHEAD_BYTES
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["key"].num_chunks > _MAX_CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        return new_entries["value"]


def _build_cache_entries(keys: Any, values: list[bytes]) -> pa.Table:
    schema = pa.schema(dict.fromkeys(("key", "value"), pa.large_binary()))
    return pa.table({"key": keys, "value": values}, schema)


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Convert the text to valid UTF-8, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in one slice, unless the session already sets a limit.

    A slice keeps its whole batch in memory, and the JVM holds additional off-heap copies. At
    Spark's default of 64 MB, that far exceeds the memory needed to process a slice. The setting is
    read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        # Leave headroom, because a batch includes the row that exceeds the limit.
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES // 2)


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of at most ``MAX_SLICE_BYTES``, or to a single oversized value."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # The worker outlives the task and would otherwise retain the freed memory while idle.
        _release_memory()

    return apply_to_slices(values)


def _release_memory() -> None:
    """Return memory freed by Arrow to the OS, plus that freed by NumPy and tokenizers on glibc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_slices(values: T) -> Iterator[T]:
    """Split an Arrow array or batch into slices of up to ``MAX_SLICE_BYTES`` or one oversized row."""
    if len(values) < 2 or values.nbytes <= MAX_SLICE_BYTES:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit each one."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte strings between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
