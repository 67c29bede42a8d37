"""Shingling, b-bit MinHash signatures (Li and König, 2010), and join keys for a multi-index Hamming join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from blackspot.llm.batches import batch_by_size, mix64, sorted_distinct
from blackspot.llm.words import (
    BYTES_PER_BATCH,
    Words,
    rolling_hashes,
    build_normalization_table,
)

SYMBOL_TYPE = np.dtype("<u2")
_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")
_SHINGLES_PER_BATCH = 1024
_SMALL_PAIR_COUNT = 4096


def shingle_sets(texts: Iterable[bytes], shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces a single shingle. A blank text produces none.
    """
    for text_batch in batch_by_size(texts, BYTES_PER_BATCH):
        words = Words.of(text_batch, _NORMALIZATION_TABLE)
        shingles = rolling_hashes(words.hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                yield rolling_hashes(words.hashes[start:end], end - start)
            else:
                yield sorted_distinct(shingles[start : end - shingle_size + 1])


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over signatures split into chunks of 16-bit symbols.

    By the pigeonhole principle, two signatures that differ in at most :attr:`radius` symbols must have a chunk with
    at most ``chunk_errors`` mismatches. Each chunk produces one key per combination of ``chunk_errors`` omitted
    symbols, so the two signatures are guaranteed to share a key.

    With the defaults, up to 47 of 120 symbols may differ. Sets with a Jaccard similarity of 0.75 differ in 30 symbols
    on average and exceed the radius with probability 2e-4. At a similarity of 0.8, the probability is 3e-7.
    """

    n_chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set, keeping 16 bits of each hash function's minimum."""
        # Multiplying by an odd factor permutes the odd values and never gives zero, which would always be the minimum.
        values = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.n_symbols, np.iinfo(np.uint32).max, dtype=np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            hashed = self._factors * values[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(SYMBOL_TYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's join keys: one hash per chunk and combination of omitted symbols."""
        keys = mix64(np.arange(1, len(self._key_symbols) + 1, dtype=np.uint64))
        for symbol_indices in self._key_symbols.T:
            keys = mix64(keys ^ signatures[:, symbol_indices])
        return keys.view(np.int64)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Convert a binary column of signatures to a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(signatures.to_pylist()), dtype=SYMBOL_TYPE
        ).reshape(-1, self.n_symbols)

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) signature pairs within the Hamming radius."""
        distances = np.zeros(
            (len(left), len(right)), dtype=np.min_scalar_type(self.n_symbols)
        )
        if distances.size <= _SMALL_PAIR_COUNT:
            return np.count_nonzero(left[:, None] != right, axis=2) <= self.radius
        for left_symbols, right_symbols in zip(left.T, np.ascontiguousarray(right.T)):
            distances += left_symbols[:, None] != right_symbols
        return distances <= self.radius

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.n_symbols + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )[:, None]

    @cached_property
    def _key_symbols(self) -> np.ndarray:
        chunks = np.arange(self.n_symbols).reshape(self.n_chunks, self.chunk_size)
        return np.array(
            [
                subset
                for chunk in chunks
                for subset in combinations(chunk, self.chunk_size - self.chunk_errors)
            ]
        )
