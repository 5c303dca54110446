"""Vectorized word tokenization and n-gram hashing of Arrow text batches, run with NumPy inside Spark tasks."""

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wardlight.llm.corpus import WORD_PATTERN, sanitize_utf8
from wardlight.llm.runtime import ship_package
from wardlight.llm.worker_memory import release_memory

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def runs(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split items into contiguous slices totaling about ``target_weight`` each, to bound per-slice memory use."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // target_weight)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
        if start < stop
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return runs(pc.binary_length(texts).to_numpy(), target_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Nulls are passed as empty strings."""
    ship_package(SparkSession.active())

    def per_batch(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [
                pa.array([], return_type),
                *(func(texts[chunk]) for chunk in slice_by_bytes(texts)),
            ]
        )

    return arrow_udf(per_batch, from_arrow_type(return_type))(sanitize_utf8(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


@cache
def _build_byte_lookup(pattern: str) -> bytes:
    return bytes(re.fullmatch(pattern, chr(byte)) is not None for byte in range(256))


class Words:
    """The flattened words of a batch of texts. Text ``i`` has the words in ``offsets[i]:offsets[i + 1]``.

    ``pattern`` must be a repeated character class that matches all non-ASCII characters and excludes the space.
    """

    def __init__(self, texts: pa.Array, pattern: str = WORD_PATTERN):
        self._data = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        self._inside = np.frombuffer(
            self._data.translate(_build_byte_lookup(pattern)), bool
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._inside]
        byte_offsets = lengths_to_offsets(self._lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self._starts), pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])

        hashes = (
            hash_chunks(self._starts, self._lengths)
            + self._lengths.astype(np.uint64) * _MIX_1
        )
        long_words = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * (
            1
            + np.arange(len(word_idx))
            - np.repeat(lengths_to_offsets(tail_counts)[:-1], tail_counts)
        )
        tail_hashes = hash_chunks(
            self._starts[word_idx] + tail_offsets,
            self._lengths[word_idx] - tail_offsets,
        )
        np.add.at(hashes, word_idx, mix(tail_hashes + tail_offsets.astype(np.uint64)))
        return hashes


class Ngrams(NamedTuple):
    """Text ``i`` has the n-grams ``values[starts[i]:stops[i]]``. Values between these ranges cross text boundaries."""

    values: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the n-grams of the text at ``text_idx``."""
        return self.values[self.starts[text_idx] : self.stops[text_idx]]

    def means(self, lookup_table: np.ndarray) -> np.ndarray:
        """Return the mean ``lookup_table`` value over each text's n-grams, or 0 for a text with none."""
        sums = np.add.reduceat(
            lookup_table.take(self.values),
            np.column_stack([self.starts, self.stops]).ravel(),
        )[::2]
        counts = self.stops - self.starts
        return np.where(counts > 0, sums, 0) / np.maximum(counts, 1)


def hash_ngrams(tokens: np.ndarray, offsets: np.ndarray, n: int) -> Ngrams:
    """Compute a 64-bit hash of every ``n`` consecutive tokens (word hashes or code points)."""
    values = np.full(len(tokens) + 1, n * int(_MIX_2) % 2**64, np.uint64)
    for shift in range(n):
        shifted = tokens[shift:]
        values[: len(shifted)] += shifted
        values *= _GOLDEN
    return Ngrams(values, offsets[:-1], np.maximum(offsets[1:] - n + 1, offsets[:-1]))
