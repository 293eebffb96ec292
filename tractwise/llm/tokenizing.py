"""Cached tokenization that encodes each distinct chunk of text once instead of per occurrence.

Texts are split only where the tokenizer is guaranteed to start a new pre-token regardless of
context, so concatenating the per-chunk results gives exactly the result for the whole text.
"""

import json
import os
import pickle
import string
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tractwise.llm.batches import hash_strings, pack_strings, unpack_strings

# Size limit for each Python worker's cache of chunks and results: about a million typical words.
MAX_CACHE_BYTES = 48 << 20

# The two pre-tokenizer configurations with known safe split points: byte-level with its
# built-in regex, and word-level with the pattern and normalizers below.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_PRETOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkedTokenizer(ABC):
    """Splits texts into chunks and applies ``translate`` to them, caching results across calls."""

    def __init__(self, file: str, memory_bytes: int = MAX_CACHE_BYTES):
        self._definition = Path(file).read_text("utf-8")
        config = json.loads(self._definition)
        self.splitting = _detect_split_mode(config)
        self._cuts = (
            _build_safe_split_table(config)
            if self.splitting
            else np.zeros(1 << 16, np.uint8)
        )
        self._memory_bytes = memory_bytes
        self._forget()

    @abstractmethod
    def translate(self, chunks: list[str]) -> list[bytes]:
        """Tokenize each chunk independently and return its result as bytes."""

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast this instance, so executors need no file and the cache survives across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def added_tokens(self) -> set[str]:
        """The added-token strings, which encode as a single token in any context."""
        return {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize whole texts and return the concatenated result bytes and per-text offsets."""
        data, text_offsets = pack_strings(texts)
        split_rules = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: len(split_rules)] = split_rules == _CUT_BEFORE
        # Ignore byte pairs that span the boundary between two texts.
        is_split[text_offsets - 1] = False
        is_split[1 : len(split_rules) + 1] |= split_rules == _CUT_BETWEEN
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        chunks = unpack_strings(data, split_offsets).dictionary_encode()
        encoded, offsets = pack_strings(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return encoded, offsets[np.searchsorted(split_offsets, text_offsets)]

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each distinct chunk, computing and caching any cache misses.

        Entries are looked up by hash, then compared byte for byte to guard against collisions.
        """
        if self._chunks.nbytes + self._results.nbytes > self._memory_bytes:
            self._forget()
        hashes = hash_strings(chunks)
        order = np.argsort(hashes)
        hashes, chunks = hashes[order], chunks.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        cache_rows = self._rows[positions]
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(cache_rows), chunks))
        uncached = chunks.take(misses)
        results = self.translate(
            [chunk.decode() for chunk in uncached.to_numpy(zero_copy_only=False)]
        )

        cache_rows[misses] = self._chunks.add(uncached)
        self._results.add(pa.array(results, pa.large_binary()))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], cache_rows[misses])
        return self._results.take(cache_rows[np.argsort(order)])

    def _forget(self) -> None:
        # Store the empty chunk under the maximum hash as a sentinel, so searches stay in bounds.
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._chunks, self._results = _ByteStringPool(), _ByteStringPool()


class _ByteStringPool:
    """Append-only byte strings in a data and an offsets buffer. Index 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def add(self, strings: pa.Array) -> np.ndarray:
        """Append the strings and return their indices."""
        data, offsets = pack_strings(strings)
        start_index = len(self._offsets) - 1
        self._offsets.frombytes((len(self._data) + offsets[1:]).tobytes())
        self._data += data.tobytes()
        return start_index + np.arange(len(strings))

    def take(self, indices: np.ndarray) -> pa.Array:
        return unpack_strings(self._data, np.frombuffer(self._offsets, np.int64)).take(
            indices
        )


class _PickleByValue:
    """Serializes a value and its class code with cloudpickle, and unpickles as that value."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table giving each byte pair's rule: split before it, inside it, or never."""
    split_table = np.zeros((256, 256), np.uint8)
    non_space_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in _UNICODE_SPACE_LEAD_BYTES
    ]
    split_table[np.ix_(list(b" \n"), non_space_bytes)] = _CUT_BEFORE
    letters = string.ascii_letters.encode()
    punctuation = string.punctuation.encode()
    split_table[np.ix_(list(letters), list(punctuation))] = _CUT_BETWEEN
    for token in config["added_tokens"]:
        token_bytes = token["content"].encode()
        split_table[list(b" \n"), token_bytes[0]] = 0
        for pair in pairwise(token_bytes):
            split_table[pair] = 0
    return split_table.ravel()


def _detect_split_mode(config: dict) -> str | None:
    """Return 'bytes' or 'words' for a known configuration, or None if texts must not be split."""

    def get_steps(section: str, key: str) -> list[dict]:
        step = config.get(section)
        steps = step.get(key, [step]) if step else []
        return [
            {k: v for k, v in step.items() if k != "trim_offsets"} for step in steps
        ]

    for token in config["added_tokens"]:
        content = token["content"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            content.split() != [content]
            or content.isalpha()
            or any(map(token.get, options))
        ):
            return None
    pipeline = get_steps("normalizer", "normalizers"), get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    supported = {
        "bytes": ([], _BYTE_PRETOKENIZERS),
        "words": (_WORD_NORMALIZERS, _WORD_PRETOKENIZERS),
    }
    return next(
        (mode for mode, expected in supported.items() if expected == pipeline), None
    )
