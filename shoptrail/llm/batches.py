"""Executor-side Arrow batch utilities: size-bounded chunking, word splitting, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 * 2**20
CHUNK_ROWS = 2048

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``CHUNK_BYTES``, unless the session already configures a batch size.

    The default of 64 MB is buffered several times per task outside the JVM heap, where executor memory is limited.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom for that row.
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES * 15 // 16)


def bounded_slices(
    sizes: np.ndarray, max_size: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1
        stop = int(np.clip(max_stop, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of a text or binary column to bound task memory."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        ):
            yield batch[row_slice]


def equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Return one slice per run of equal consecutive keys."""
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return map(slice, bounds[:-1], bounds[1:]) if len(keys) else iter(())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(column: pa.BinaryArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary column into a flat numeric array and per-row element counts."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts: ordered ``codes`` into ``distinct``, and per-text word counts.

    Most words repeat, so it is much cheaper to compute once per distinct word and look up the results by code.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one word list per text, dropping empty strings."""
        flat_words = word_lists.flatten()
        non_empty_mask = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.filter(non_empty_mask).dictionary_encode()
        counts = np.diff(
            sizes_to_offsets(non_empty_mask)[word_lists.offsets.to_numpy()]
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
