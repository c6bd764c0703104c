"""Levenshtein distance threshold checks, with a fast path for near-duplicate strings."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, batched

import numpy as np

from snapdelta.llm.edit_bounds import BandedLineMatcher

_ANCHOR_LENGTH = 8
_MIN_BATCH_CANDIDATES = 3
_CANDIDATES_PER_BATCH = 64
_COLUMNS_PER_BATCH = 128
# Above this limit, the few slowest pairs are faster to check individually than in a batch.
_MAX_BOUNDED_LIMIT = 200
# At or above this limit, anchored alignment is faster than the batched check for lines with similar character counts.
_ALIGNMENT_THRESHOLD = 150


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    min_len = min(len(left), len(right))
    prefix_len = 0
    suffix_len = 0
    if left[:1] == right[:1]:
        prefix_len = bisect_left(
            range(1, min_len + 1), True, key=lambda n: left[:n] != right[:n]
        )
    if left[-1:] == right[-1:]:
        suffix_len = bisect_left(
            range(1, min_len - prefix_len + 1),
            True,
            key=lambda n: left[-n:] != right[-n:],
        )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _nearest(text: str, anchor: str, position: int, slack: int) -> int:
    """Return the index of the `anchor` occurrence closest to `position`, or -1 if none is within `slack` of it."""
    after = text.find(anchor, position, position + slack + len(anchor))
    before = text.rfind(
        anchor,
        max(position - slack if after < 0 else 2 * position - after, 0),
        position + len(anchor),
    )
    return after if before < 0 else before


def _within_anchored_distance(left: str, right: str, limit: int) -> bool:
    """Check whether splitting both strings at shared anchors and replacing the rest takes at most `limit` edits."""
    # Split the longest segment first, and stop once the remaining edit budget covers all unaligned segments.
    unaligned = max(len(left), len(right))
    pending = [(-unaligned, left, right)]
    while 0 <= limit < unaligned:
        _, left, right = heappop(pending)
        unaligned -= max(len(left), len(right))
        left, right = _strip_common_affixes(left, right)
        slack = abs(len(left) - len(right)) + 4 * _ANCHOR_LENGTH + len(left) // 64
        for split in range(
            len(left) // 2, len(left) - _ANCHOR_LENGTH, _ANCHOR_LENGTH + len(left) // 16
        ):
            anchor = left[split : split + _ANCHOR_LENGTH + min(len(left) // 64, 24)]
            # Use the nearest match: in a repetitive line, any other would misalign the two halves.
            if (
                match := _nearest(right, anchor, split * len(right) // len(left), slack)
            ) >= 0:
                for segment_pair in (left[:split], right[:match]), (
                    left[split:],
                    right[match:],
                ):
                    unaligned += (size := max(map(len, segment_pair)))
                    heappush(pending, (-size, *segment_pair))
                break
        else:
            limit -= max(len(left), len(right))
    return limit >= 0


def _places(rows: str, text: str) -> dict[str, int]:
    """Map each character of `text` to a bitmask of its positions in `rows`."""
    code_points = np.frombuffer(rows.encode("utf-32-le"), "<u4")
    return {
        character: int.from_bytes(
            np.packbits(code_points == ord(character), bitorder="little").tobytes(),
            "little",
        )
        for character in set(text)
    }


def _last_column(
    places: Mapping[str, int],
    ones: int,
    tops: int,
    text: str,
    first: tuple[int, int] | None = None,
) -> tuple[int, int]:
    """Return bit vectors of the +1 (`vp`) and -1 (`vn`) vertical deltas in the DP matrix's last column (Myers, 1999).

    `ones` has one bit set per row, and `places` maps each character to its match bitmask. Matrices can be stacked
    with a zero bit between them; `tops` marks their first rows. `first` is an optional column to resume from.
    """
    vp, vn = first or (ones, 0)
    for character in text:
        match_mask = places.get(character, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp = (vn | ones ^ (d0 | vp)) << 1 | tops
        vp = ((vp & d0) << 1 | ones ^ (d0 | hp)) & ones
        vn = hp & d0 & ones
    return vp, vn


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    left, right = _strip_common_affixes(left, right)
    match_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    vp, vn = _last_column(match_masks, (1 << len(left)) - 1, 1, right)
    return len(right) + vp.bit_count() - vn.bit_count()


def edit_distances(text: str, candidates: Sequence[str]) -> list[int]:
    """Compute the edit distance from `text` to each candidate in a single pass over `text`."""
    starts = list(accumulate((len(other) + 1 for other in candidates), initial=0))
    masks = [(1 << len(other)) - 1 << start for other, start in zip(candidates, starts)]
    row_mask = sum(masks)
    match_masks = {
        character: bits & row_mask
        for character, bits in _places(" ".join(candidates), text).items()
    }
    vp, vn = _last_column(
        match_masks, row_mask, sum(1 << start for start in starts), text
    )
    return [
        len(text) + (vp & mask).bit_count() - (vn & mask).bit_count() for mask in masks
    ]


def _within_banded_distance(longer: str, shorter: str, limit: int) -> bool:
    """Check whether the distance is at most `limit`, using only the band of reachable diagonals (Ukkonen, 1985)."""
    length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    num_rows = length_diff + 2 * slack + _COLUMNS_PER_BATCH
    match_masks = _places(longer, shorter)
    row_mask = (1 << num_rows) - 1
    diagonal_mask = (1 << slack + length_diff) - 1
    # The window starts with padding rows above the matrix, whose values count upwards from its top row.
    top_score, vn = slack, (1 << slack) - 1
    vp = row_mask ^ vn
    for start in range(0, len(shorter), _COLUMNS_PER_BATCH):
        text = shorter[start : start + _COLUMNS_PER_BATCH]
        window_masks = {
            character: match_masks[character] << slack >> start & row_mask
            for character in set(text)
        }
        vp, vn = _last_column(window_masks, row_mask, 1, text, (vp, vn))
        shift_mask = (1 << len(text)) - 1
        top_score += (
            len(text) + (vp & shift_mask).bit_count() - (vn & shift_mask).bit_count()
        )
        vp = (vp | shift_mask << num_rows) >> len(text)
        vn = vn >> len(text)
        if (
            top_score
            + (vp & diagonal_mask).bit_count()
            - (vn & diagonal_mask).bit_count()
            > limit
        ):
            return False
    return True


def within_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the distance is at most `limit`, trying a fast anchored alignment before the banded check."""
    if abs(len(left) - len(right)) > limit:
        return False
    return _within_anchored_distance(left, right, limit) or _within_banded_distance(
        *sorted((left, right), key=len, reverse=True), limit
    )


def batch_within_distance(
    text: str, candidates: Sequence[str], limits: Sequence[int]
) -> list[bool]:
    """Evaluate `within_distance` for each candidate and its limit. One pass over prefixes prunes most non-matches."""
    lower_bounds = [0] * len(candidates)
    if len(candidates) >= _MIN_BATCH_CANDIDATES:
        trim = max(min(len(text) - 2 * min(limits), *map(len, candidates)), 0)
        lower_bounds = edit_distances(
            text[: len(text) - trim],
            [other[: len(other) - trim] for other in candidates],
        )
    return [
        bound <= limit and within_distance(text, other, limit)
        for other, bound, limit in zip(candidates, lower_bounds, limits)
    ]


def _is_latin_1(text: str) -> bool:
    return len(text.encode("latin-1", "ignore")) == len(text)


def pairs_within_distance(
    lines: Sequence[str],
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    matcher: BandedLineMatcher | None = None,
) -> np.ndarray:
    """Evaluate `within_distance` for each pair of line indices and its limit. Most pairs are checked in batches.

    Pass a `matcher` to reuse it across calls on the same lines.
    """
    matcher = matcher or BandedLineMatcher(lines)
    lower_bounds = matcher.unmatched(left, right)
    (accepted, byte_match), rejected = (
        np.zeros((2, len(limits)), bool),
        lower_bounds > limits,
    )

    def align_pairs(mask: np.ndarray) -> None:
        pairs = zip(*(values[mask].tolist() for values in (left, right, limits)))
        accepted[mask] = [
            _within_anchored_distance(lines[i], lines[j], limit)
            for i, j, limit in pairs
        ]

    likely_match = (limits >= _ALIGNMENT_THRESHOLD) & (lower_bounds <= limits // 4)
    align_pairs(likely_match)
    pending = ~(accepted | rejected)
    byte_match[pending], rejected[pending] = matcher.decide(
        left[pending], right[pending], limits[pending], every_pair=False
    )
    align_pairs(~(byte_match | rejected | likely_match))
    pending = ~(accepted | byte_match | rejected) & (limits <= _MAX_BOUNDED_LIMIT)
    byte_match[pending], rejected[pending] = matcher.decide(
        left[pending], right[pending], limits[pending], every_pair=True
    )
    is_latin_1 = np.zeros(len(lines), bool)
    line_ids = np.union1d(left[byte_match], right[byte_match])
    is_latin_1[line_ids] = [
        _is_latin_1(lines[line_id]) for line_id in line_ids.tolist()
    ]
    accepted |= byte_match & is_latin_1[left] & is_latin_1[right]
    pairs_by_line = defaultdict(list)
    for pair_id in np.flatnonzero(~(accepted | rejected)):
        pairs_by_line[left[pair_id]].append(pair_id)
    for line_id, pair_ids in pairs_by_line.items():
        for batch in map(list, batched(pair_ids, _CANDIDATES_PER_BATCH)):
            candidates = [lines[other_id] for other_id in right[batch]]
            accepted[batch] = batch_within_distance(
                lines[line_id], candidates, limits[batch].tolist()
            )
    return accepted
