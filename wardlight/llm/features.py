"""Hashed word and character n-gram features for the quality models."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.batches import (
    Ngrams,
    Words,
    hash_ngrams,
    lengths_to_offsets,
    slice_by_bytes,
)

_REPEATED_WORD_HASH = np.uint64(1 << 32)


class SparseVector(NamedTuple):
    """Sparse feature vector: distinct hash ``buckets`` and the normalized n-gram frequency of each."""

    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps a text to normalized n-gram frequencies in ``2 ** bits`` buckets.

    All n-gram sizes are weighted equally. A word that repeats the previous word is replaced with a sentinel hash,
    so repetition produces the same feature regardless of the word. Character n-grams are case-sensitive and span
    spaces.
    """

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (2, 3)
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of hash buckets, which is the feature dimension."""
        return 1 << self.bits

    def average(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``, without building the vectors."""
        return np.mean(
            [ngrams.means(weights) for ngrams in self._families(texts)], axis=0
        )

    def vectors(self, texts: pa.Array) -> Iterator[SparseVector]:
        """Yield the sparse feature vector of each text."""
        for chunk in slice_by_bytes(texts):
            ngram_groups = list(self._families(texts[chunk]))
            for text_idx in range(chunk.stop - chunk.start):
                text_ngrams = [ngrams.of(text_idx) for ngrams in ngram_groups]
                counts = np.array([len(bucket_ids) for bucket_ids in text_ngrams])
                buckets, inverse = np.unique(
                    np.concatenate(text_ngrams), return_inverse=True
                )
                frequencies = np.bincount(
                    inverse,
                    np.repeat(1 / (len(text_ngrams) * np.maximum(counts, 1)), counts),
                )
                yield SparseVector(
                    buckets.astype(np.int32), frequencies.astype(np.float32)
                )

    def _families(self, texts: pa.Array) -> Iterator[Ngrams]:
        words = Words(texts)
        hashes = words.hashes()
        is_repeat = np.zeros(len(hashes) + 1, bool)
        is_repeat[1:-1] = hashes[1:] == hashes[:-1]
        is_repeat[words.offsets] = False
        hashes[is_repeat[:-1]] = _REPEATED_WORD_HASH
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        for tokens, offsets, sizes in (
            (hashes, words.offsets, self.word_sizes),
            (
                code_points,
                lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
                self.character_sizes,
            ),
        ):
            for size in sizes:
                ngrams = hash_ngrams(tokens, offsets, size)
                yield ngrams._replace(
                    values=(ngrams.values >> np.uint64(64 - self.bits)).view(np.int64)
                )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margin))
