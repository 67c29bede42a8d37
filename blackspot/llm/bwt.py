"""Find repeated substrings in a block of strings using the Burrows-Wheeler transform (Beller et al., 2013)."""

from collections.abc import Sequence

import numpy as np

from blackspot.llm.batches import lengths_to_offsets, run_start_mask

# Two ranks and a position are packed into one 63-bit sort key.
_INDEX_BITS = 21
MAX_SYMBOLS = 2**_INDEX_BITS - 1
_SENTINEL = 0


def find_repeat_starts(
    strings: Sequence[bytes], counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the starts of ``length``-byte substrings that occur at least twice, weighting each string by ``counts``.

    Returns a mask over the concatenated strings, each followed by a sentinel position, and their offsets into it.
    """
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    symbols = _encode_symbols(strings, offsets)
    suffix_array = build_suffix_array(symbols)
    # Suffixes that share their first `length` bytes form one interval of the suffix array.
    interval_ids = np.cumsum(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )
    occurrences = np.bincount(
        interval_ids, weights=np.repeat(counts, np.diff(offsets))[suffix_array]
    )
    is_repeated = np.zeros(len(symbols), dtype=bool)
    is_repeated[suffix_array[occurrences[interval_ids] > 1]] = True
    fits_in_string = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols)) > length
    )
    return is_repeated & fits_in_string, offsets


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Iteration ``depth`` processes the intervals of suffixes that share ``depth + 1`` symbols. If no earlier iteration
    visited the end of such an interval, the LCP there is exactly ``depth``. Only those intervals are extended
    backwards by one symbol, so each position is assigned once. Iteration stops at ``max_lcp``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), dtype=np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    # Treat each sentinel as a distinct symbol so that matches never cross string boundaries.
    first_symbols = bwt.take(symbol_order)
    starts = np.flatnonzero(
        run_start_mask(first_symbols) | (first_symbols == _SENTINEL)
    ).astype(np.int32)
    ends = np.append(starts[1:], np.int32(size))
    prev_occurrence[symbol_order[1:]], next_occurrence[symbol_order[:-1]] = (
        symbol_order[:-1],
        symbol_order[1:],
    )
    prev_occurrence[symbol_order[starts]], next_occurrence[symbol_order[ends - 1]] = (
        -1,
        size,
    )

    lcp = np.full(size + 1, max_lcp, dtype=np.min_scalar_type(max_lcp))
    lcp[0] = 0
    for depth in range(max_lcp):
        (unvisited,) = (lcp.take(ends) == max_lcp).nonzero()
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp.put(ends, depth)
        # A symbol's first and last occurrences in an interval map to the bounds of the interval extended by it.
        sizes = ends - starts
        lower, upper, shift = (
            np.stack([starts, ends, ends - sizes.cumsum(dtype=np.int32)], 1)
            .repeat(sizes, 0)
            .T
        )
        positions = shift + np.arange(len(shift))
        lf_positions = lf_mapping.take(positions)
        starts = np.sort(lf_positions.compress(prev_occurrence.take(positions) < lower))
        ends = (
            np.sort(lf_positions.compress(next_occurrence.take(positions) >= upper)) + 1
        )
    return lcp[:size]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007). Sentinels sort by position."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"a block holds {size} symbols, but at most {MAX_SYMBOLS} can be sorted"
        )
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = 2 * _INDEX_BITS // symbol_bits
    padded = np.append(symbols, np.zeros(depth, dtype=symbols.dtype))
    keys = np.zeros(size, dtype=np.int64)
    before_sentinel = np.ones(size, dtype=bool)
    for step in range(depth):
        before_sentinel &= padded[step : step + size] != _SENTINEL
        keys <<= symbol_bits
        keys |= padded[step : step + size] * before_sentinel

    rank = np.empty(size, dtype=np.int32)
    slots = np.arange(size)
    packed = np.sort(keys << _INDEX_BITS | slots)
    is_group_start = run_start_mask(packed >> _INDEX_BITS) | ~before_sentinel.take(
        packed & MAX_SYMBOLS
    )
    while len(slots):
        suffixes = packed & MAX_SYMBOLS
        groups = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = groups
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        packed = (
            groups.take(tied) << _INDEX_BITS | rank.take(suffixes + depth)
        ) << _INDEX_BITS | suffixes
        packed.sort()
        is_group_start = run_start_mask(packed >> _INDEX_BITS)
        depth = 2 * depth
    suffix_array = np.empty(size, dtype=np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def _encode_symbols(strings: Sequence[bytes], offsets: np.ndarray) -> np.ndarray:
    """Encode bytes as dense symbol IDs starting at 1, with a sentinel after each string."""
    data = np.frombuffer(b" ".join([*strings, b""]), dtype=np.uint8)
    symbols = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)[data]
    symbols[offsets[1:] - 1] = _SENTINEL
    return symbols
