"""Vectorized word tokenization and rolling k-gram hashing for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from blackspot.llm.batches import lengths_to_offsets, concat_ranges, mix64

# Sized so that the arrays for one batch of text fit in a CPU core's cache.
BYTES_PER_BATCH = 2**18


def build_normalization_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes(0x20 if value in separators else value for value in range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], normalization_table: bytes) -> "Words":
        # Pad with trailing spaces so that every word can be read in full 8-byte chunks.
        data = b" ".join([b"", *texts, b" " * 8]).translate(normalization_table)
        in_word = np.frombuffer(data, dtype=np.uint8) != 0x20
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2].copy()
        return cls(
            data,
            starts,
            word_boundaries[1::2],
            starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts])),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelled(self, start: int, end: int) -> list[bytes]:
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start:end].tolist(), self.ends[start:end].tolist()
            )
        ]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_offsets).astype(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=1
        )
        word_chunks = uint64_view[chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.concatenate(
            [
                np.zeros(1, dtype=np.uint64),
                mix64(word_chunks ^ mix64(remaining_bytes)).cumsum(),
            ]
        )
        return np.diff(prefix_sums[lengths_to_offsets(n_chunks)])

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word shingles, and the offsets that delimit the texts."""
        counts = np.maximum(self.counts - size + 1, 0)
        return rolling_hashes(self.hashes, size)[
            concat_ranges(self.bounds[:-1], counts)
        ], lengths_to_offsets(counts)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``size`` values."""
    window_hashes = hashes + np.uint64(size)
    for step in range(1, size):
        window_hashes = (
            window_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        )
    return mix64(window_hashes)
