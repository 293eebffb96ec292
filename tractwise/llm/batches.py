"""Vectorized text processing on Arrow batches of a few megabytes, with no per-word Python loop."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per word, so the batch size bounds task memory.
BATCH_BYTES = 2 << 20

_WHITESPACE = b" \t\n\v\f\r"
_WORD_BYTE_MASK = bytes(byte not in _WHITESPACE for byte in range(256))
# The two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def map_text_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``batch_fn``, which returns columns by name, to batches of bounded ``text`` size.

    A text that exceeds the limit is never split. Row order is preserved.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BATCH_BYTES
            )
            boundaries = [
                *np.flatnonzero(np.diff(chunk_ids, prepend=-1)),
                batch.num_rows,
            ]
            for first, end in pairwise(boundaries):
                columns = batch_fn(batch.slice(first, end - first))
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and the offsets of a string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the byte buffer ``data`` and its ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


class WordBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and is at index ``position[i]`` within text
    ``owner[i]``. Text ``t`` has ``counts[t]`` words, from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, self.text_offsets = pack_strings(
            pc.binary_join_element_wise(texts, space, empty)
        )
        self.data = data.tobytes()
        self._in_word = np.frombuffer(self.data.translate(_WORD_BYTE_MASK), bool)
        self.starts, self.ends = runs(self._in_word)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self.owner)) - self.bounds[self.owner]

    def passage(self, first: int, end: int) -> bytes:
        """Return the text from word ``first`` (inclusive) to word ``end`` (exclusive)."""
        return self.data[self.starts[first] : self.ends[end - 1]]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        encoded = unpack_strings(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return self.position + width <= self.counts[self.owner]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single 64-bit hash."""
    mixed = left * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = combine_hashes
) -> np.ndarray:
    """Reduce the ``width`` values starting at each index with ``combine``, by repeated doubling.

    Subwindows may overlap, which is safe for hashes and minima. The input is zero-padded at the end.
    """
    values = np.concatenate([values, np.zeros(width - 1, values.dtype)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
