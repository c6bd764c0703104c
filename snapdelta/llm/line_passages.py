"""Bucket keys from a line's passages (character n-grams), which near-duplicates share even if no SimHash block matches.

A passage is at most a third as long as the shorter of two lines. Edits within any one third of that line therefore
leave the prefix or the suffix passage intact, and both are used as keys. To handle scattered edits, the passages with
the smallest hashes are also used, regardless of position (bottom-k MinHash; Broder, 1997).
"""

import numpy as np
import pyarrow as pa

from snapdelta.llm.batches import lengths_to_offsets, to_list_array, ranges

_WIDTHS = np.array([1, 2, 3, 4, 6, 8, 10, 13, 16, 20, 25, 32])
_NUM_MIN_HASHES = 16
# Sort only about this many hashes per line, falling back to a full sort if too few of them are distinct.
_SHORTLIST_SIZE = 32
_LINES_PER_BATCH = 128
_KEY_BITS = 56
_HASH_BASE = 0x9E3779B97F4A7C15


def _width_index(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_WIDTHS, np.maximum(lengths // 3, 1), "right") - 1


def _hash_passages(text: str, width: int) -> np.ndarray:
    """Hash the window of `width` code points at each position by repeatedly combining hashes of shorter windows."""
    hashes = np.frombuffer(
        (text + " " * (width - 1)).encode("utf-32-le"), "<u4"
    ) + np.uint64(width << 32)
    hashes *= _HASH_BASE
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= _HASH_BASE
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    hashes >>= 64 - _KEY_BITS
    return hashes


def _sorted_unique(entries: np.ndarray) -> np.ndarray:
    entries.sort()
    is_new = np.ones(len(entries), bool)
    np.not_equal(entries[1:], entries[:-1], out=is_new[1:])
    return entries[is_new]


def _keys_for_width(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the line indices and keys of the prefix, suffix and MinHash passages of the given width."""
    lengths = np.array([len(line) for line in lines])
    line_bits = np.arange(len(lines) + 1, dtype=np.uint64) << _KEY_BITS
    hashes = _hash_passages("".join(lines), width)
    offsets = lengths_to_offsets(lengths)
    prefix_starts = offsets[:-1]
    suffix_starts = offsets[1:] - width
    boundary_entries = [
        hashes[prefix_starts] | line_bits[:-1],
        hashes[suffix_starts] | line_bits[:-1],
    ]
    # Replace passages that cross into the next line with the line's suffix passage.
    hashes[suffix_starts[:, None] + np.arange(width)] = hashes[suffix_starts][:, None]
    thresholds = ((_SHORTLIST_SIZE << _KEY_BITS) // (lengths - width + 1)).astype(
        np.uint64
    )
    shortlist = np.flatnonzero(hashes < thresholds.repeat(lengths))
    shortlist_sizes = np.diff(np.searchsorted(shortlist, offsets))
    entries = _sorted_unique(hashes[shortlist] | line_bits[:-1].repeat(shortlist_sizes))
    fallback_indices = np.flatnonzero(
        (np.diff(np.searchsorted(entries, line_bits)) < _NUM_MIN_HASHES)
        & (shortlist_sizes < lengths)
    )
    if len(fallback_indices):
        fallback_entries = [
            _sorted_unique(hashes[offsets[idx] : offsets[idx + 1]]) | line_bits[idx]
            for idx in fallback_indices
        ]
        entries = _sorted_unique(np.concatenate([entries, *fallback_entries]))
    starts = np.searchsorted(entries, line_bits)
    min_hash_entries = entries[
        ranges(starts[:-1], np.minimum(np.diff(starts), _NUM_MIN_HASHES))
    ]
    selected = _sorted_unique(
        np.concatenate([*boundary_entries, min_hash_entries])
    ).view(np.int64)
    return selected >> _KEY_BITS, selected & (1 << _KEY_BITS) - 1


def passage_keys(lines: list[str], min_percent: int) -> pa.ListArray:
    """Return the passage keys of each line. Lines must not be empty.

    A line gets keys for its own passage width and for that of any shorter line with at least `min_percent` of its length.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    min_width_idx = _width_index(-(-lengths * min_percent // 100))
    max_width_idx = _width_index(lengths)
    results = [(np.empty(0, np.int64),) * 2]
    for width_idx, width in enumerate(_WIDTHS.tolist()):
        eligible_indices = np.flatnonzero(
            (min_width_idx <= width_idx) & (width_idx <= max_width_idx)
        )
        for start in range(0, len(eligible_indices), _LINES_PER_BATCH):
            batch_indices = eligible_indices[start : start + _LINES_PER_BATCH]
            line_indices, keys = _keys_for_width(
                [lines[idx] for idx in batch_indices], width
            )
            results.append((batch_indices[line_indices], keys))
    line_indices, keys = map(np.concatenate, zip(*results))
    return to_list_array(
        lengths_to_offsets(np.bincount(line_indices, minlength=len(lines))),
        keys[np.argsort(line_indices, kind="stable")],
    )
