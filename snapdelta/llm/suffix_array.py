"""Suffix array construction and vectorised multi-pattern search over a sequence of symbols."""

import numpy as np

from snapdelta.llm.batches import ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by at least the first `depth` symbols of each suffix.

    Uses a variant of prefix doubling where each pass packs as many ranks as fit into a 64-bit key with the position.
    """
    position_bits = len(symbols).bit_length()
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = max((63 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        if ranks_per_key * rank_bits + position_bits <= 63:
            # Sorting packed values is several times faster than argsort.
            keys = np.sort(keys << position_bits | np.arange(len(keys)))
            suffix_array = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        if (prefix_length := ranks_per_key * prefix_length) >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys, prepend=0) != 0)


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each [low, high) range of `suffix_array` for the first index whose symbol is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of all matches and their pattern indices. Symbols must be non-negative.

    Pattern i is the first `lengths[i]` symbols of row i. Empty patterns never match.
    """
    depth = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, depth)
    padded = np.concatenate([symbols, np.full(depth, -1, symbols.dtype)])
    low = np.zeros(len(patterns), np.int64)
    high = np.where(lengths > 0, len(symbols), 0)
    for offset in range(depth):
        active = np.flatnonzero((lengths > offset) & (low < high))
        # Deduplicate searches for patterns with a common prefix.
        targets = patterns[active, offset]
        _, first, inverse = np.unique(
            low[active] << 32 | targets, return_index=True, return_inverse=True
        )
        starts = _lower_bound(
            padded[offset:],
            suffix_array,
            low[active[first]],
            high[active[first]],
            targets[first],
        )
        ends = _lower_bound(
            padded[offset:],
            suffix_array,
            starts,
            high[active[first]],
            targets[first] + 1,
        )
        low[active], high[active] = starts[inverse], ends[inverse]
    matches = suffix_array[ranges(low, high - low)] << 32 | np.repeat(
        np.arange(len(patterns)), high - low
    )
    matches.sort()
    return matches >> 32, matches & 0xFFFFFFFF
