"""Vectorised banded Levenshtein checks for thousands of line pairs at a time.

An alignment within a distance limit spans roughly that many diagonals of the dynamic programming (DP) matrix
(Ukkonen, 1985). Only a window of rows around this band is computed, using bit vectors (Myers, 1999), and the window
slides down every few columns. Values on the diagonal ending in the last cell never decrease, so a pair is pruned as
soon as that diagonal exceeds the limit. Characters are compared by the low byte of their code point, which is exact
for Latin-1 and gives a lower bound on the distance for other text.

An edit removes at most one character and adds at most one, so pairs whose character counts differ by more than the
limit are rejected without computing the matrix (Bartolini, Ciaccia and Patella, 2002).

Bit vectors use the standard notation: `vp` and `vn` mark vertical deltas of +1 and -1, `hp` and `hn` mark the
horizontal equivalents, and `d0` marks diagonal deltas of zero.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from snapdelta.llm.batches import lengths_to_offsets

_WORD_BITS = 64
_STEP = 16
_WORDS_PER_BATCH = 24_000
# Below this many words, NumPy call overhead dominates, so narrower windows are widened to fill the batch.
_SMALL_BATCH_WORDS = 1500
# Below these counts, checking pairs individually is cheaper. Near-duplicates have a fast path, so their cutoff is higher.
_FEW_PAIRS, _FEW_NEAR_COPIES = 16, 48
# Characters are binned by their low five bits, which is enough to distinguish the Latin letters and the space.
_NUM_CHARACTER_BINS = 32
_COUNT_BATCH_SIZE = 1 << 16


def _low_bit_masks(counts: np.ndarray, num_words: int) -> np.ndarray:
    """For each count, build a mask with that many low bits set, split across `num_words` words."""
    bits_in_word = np.clip(
        counts - _WORD_BITS * np.arange(num_words)[:, None], 0, _WORD_BITS
    )
    return ~(~np.uint64(0) << bits_in_word.astype(np.uint64))


def _sum_vertical_deltas(
    vp: np.ndarray, vn: np.ndarray, rows: np.ndarray | int
) -> np.ndarray:
    return (
        np.bitwise_count(vp & rows).astype(np.int64) - np.bitwise_count(vn & rows)
    ).sum(axis=0)


def _next_columns(
    all_rises: np.ndarray, all_falls: np.ndarray, matches: np.ndarray
) -> None:
    """Advance the windows `_STEP` columns in place. Each word needs the previous word's carry, so it lags by one."""
    num_words = len(all_rises)
    # Entry i + 1 is the carry out of word i. The row above a window increases by one in every column.
    hp_carry, hn_carry = np.zeros((2, num_words + 1, all_rises.shape[1]), np.uint64)
    hp_carry[0] = 1
    for wavefront in range(_STEP + num_words - 1):
        start = max(wavefront - _STEP + 1, 0)
        end = min(wavefront + 1, num_words)
        vp = all_rises[start:end]
        vn = all_falls[start:end]
        hn_carry_in = hn_carry[start:end]
        match_mask = matches[::-1].diagonal(wavefront - _STEP + 1, 0, 2).T.copy()
        match_mask |= hn_carry_in
        d0 = match_mask & vp
        d0 += vp
        d0 ^= vp
        d0 |= match_mask
        d0 |= vn
        hp = np.bitwise_or(d0, vp, out=match_mask)
        np.invert(hp, out=hp)
        hp |= vn
        vp &= d0
        np.add(hp, hp, out=vn)
        vn |= hp_carry[start:end]
        np.right_shift(hp, _WORD_BITS - 1, out=hp_carry[start + 1 : end + 1])
        hn = np.add(vp, vp, out=hp)
        hn |= hn_carry_in
        np.right_shift(vp, _WORD_BITS - 1, out=hn_carry[start + 1 : end + 1])
        np.invert(np.bitwise_or(d0, vn, out=vp), out=vp)
        vp |= hn
        vn &= d0


def _shift_window(words: np.ndarray, fill_bits: int) -> np.ndarray:
    shifted = words >> _STEP
    shifted[:-1] |= words[1:] << _WORD_BITS - _STEP
    shifted[-1] |= fill_bits << _WORD_BITS - _STEP
    return shifted


def _character_histograms(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the binned character counts for each segment of `characters`."""
    counts = np.empty((len(offsets) - 1, _NUM_CHARACTER_BINS), np.int32)
    lengths = np.diff(offsets)
    for start, end in pairwise(
        [
            *np.flatnonzero(np.diff(offsets[:-1] // _COUNT_BATCH_SIZE, prepend=-1)),
            len(counts),
        ]
    ):
        bin_ids = np.repeat(
            np.arange(end - start) * _NUM_CHARACTER_BINS, lengths[start:end]
        )
        bin_ids += characters[offsets[start] : offsets[end]] & _NUM_CHARACTER_BINS - 1
        counts[start:end] = np.bincount(
            bin_ids, minlength=(end - start) * _NUM_CHARACTER_BINS
        ).reshape(-1, _NUM_CHARACTER_BINS)
    return counts


class BandedLineMatcher:
    """Preprocessed lines that support batched edit distance checks between arbitrary pairs."""

    def __init__(self, lines: Sequence[str]):
        # Padding both lines with the same suffix preserves their distance and lets every matrix end on a full step.
        padded = bytes(_STEP).join([*map(_to_low_bytes, lines), b""])
        alphabet = bytes(range(256)).translate(
            None, bytes(range(256)).translate(None, padded)
        )
        self._symbols = np.frombuffer(
            padded.translate(bytes.maketrans(alphabet, bytes(range(len(alphabet))))),
            np.uint8,
        )
        self._num_symbols = len(alphabet)
        self._lengths = np.array([len(line) for line in lines], np.int64)
        self._starts = lengths_to_offsets(self._lengths + _STEP)
        self._counts = _character_histograms(
            np.frombuffer(padded, np.uint8), self._starts
        )

    def unmatched(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of line indices, count the longer line's characters with no same-bin match in the other."""
        l1_distances = np.empty(len(left), np.int64)
        batch_size = _COUNT_BATCH_SIZE // _NUM_CHARACTER_BINS
        for start in range(0, len(left), batch_size):
            left_hist, right_hist = (
                self._counts.take(lines[start : start + batch_size], axis=0)
                for lines in (left, right)
            )
            l1_distances[start : start + batch_size] = np.abs(
                left_hist - right_hist
            ).sum(axis=1)
        return (l1_distances + np.abs(self._lengths[left] - self._lengths[right])) // 2

    def decide(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray, every_pair: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the line index pairs that are within and beyond their limit, comparing low bytes only.

        Unless `every_pair` is set, the slowest pairs are left unresolved (false in both masks) once only a few remain.
        """
        swapped = self._lengths[left] < self._lengths[right]
        longer = np.where(swapped, right, left)
        shorter = np.where(swapped, left, right)
        length_diff = self._lengths[longer] - self._lengths[shorter]
        slack = (limits - length_diff) // 2
        padding = -(-slack // _STEP) * _STEP
        accepted = np.zeros(len(limits), bool)
        rejected = length_diff > limits
        widths = -(-(padding + _STEP + length_diff + slack) // _WORD_BITS)
        pending = np.argsort(longer - (widths << 32))
        pending = pending[~rejected[pending]]
        while len(pending):
            num_words = int(widths[pending[0]])
            num_same_width = (
                widths[pending[: _WORDS_PER_BATCH // num_words + 1]] == num_words
            ).sum()
            batch, pending = np.split(
                pending, [max(num_same_width, _SMALL_BATCH_WORDS // num_words)]
            )
            result = self._sweep(
                longer[batch],
                shorter[batch],
                limits[batch],
                padding[batch],
                num_words,
                every_pair,
            )
            accepted[batch], rejected[batch] = result
        return accepted, rejected

    def _sweep(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        limits: np.ndarray,
        padding: np.ndarray,
        num_words: int,
        every_pair: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate one `decide` batch with windows of `num_words` starting `padding` rows above the main diagonal."""
        accepted, rejected = np.zeros((2, len(limits)), bool)
        pair_ids = np.arange(len(limits))
        column_starts = self._starts[shorter]
        num_columns = self._lengths[shorter]
        # Padding rows count upwards from the matrix's top row, which keeps that row correct regardless of their matches.
        vn = _low_bit_masks(padding, num_words)
        top_score = padding
        vp = ~vn
        diagonal_mask = _low_bit_masks(
            padding + self._lengths[longer] - num_columns, num_words
        )
        row_starts, window_ids = np.unique(
            self._starts[longer] - padding, return_inverse=True
        )
        match_masks = self._places(row_starts, num_words * _WORD_BITS).view("<u8")

        position = 0
        is_active = np.ones(len(pair_ids), bool)
        pair_cutoff, near_duplicate_cutoff = (
            (0, 0) if every_pair else (_FEW_PAIRS, _FEW_NEAR_COPIES)
        )
        while (
            is_active.sum() > near_duplicate_cutoff
            or (is_active & (position < 2 * limits)).sum() > pair_cutoff
        ):
            symbols = self._symbols.take(
                column_starts + np.arange(position, position + _STEP)[:, None],
                mode="clip",
            )
            indices = symbols + window_ids * self._num_symbols
            _next_columns(
                vp,
                vn,
                match_masks.reshape(-1, num_words).take(indices, axis=0, mode="clip"),
            )
            position = position + _STEP
            top_score = (
                top_score
                + _STEP
                + _sum_vertical_deltas(vp[:1], vn[:1], (1 << _STEP) - 1)
            )
            vp = _shift_window(vp, (1 << _STEP) - 1)
            vn = _shift_window(vn, 0)
            edit_budget = (
                limits - top_score - _sum_vertical_deltas(vp, vn, diagonal_mask)
            )
            over_limit = edit_budget < 0
            within_limit = edit_budget >= np.maximum(num_columns - position, 0)
            (
                rejected[pair_ids[is_active & over_limit]],
                accepted[pair_ids[is_active & within_limit]],
            ) = (True, True)
            is_active &= ~(over_limit | within_limit)
            if len(active_indices := np.flatnonzero(is_active)) < 0.85 * len(pair_ids):
                state = (
                    pair_ids,
                    column_starts,
                    num_columns,
                    limits,
                    top_score,
                    vp,
                    vn,
                    diagonal_mask,
                    is_active,
                )
                (
                    pair_ids,
                    column_starts,
                    num_columns,
                    limits,
                    top_score,
                    vp,
                    vn,
                    diagonal_mask,
                    is_active,
                ) = (values.take(active_indices, axis=-1) for values in state)
                active_windows, window_ids = np.unique(
                    window_ids[active_indices], return_inverse=True
                )
                row_starts = row_starts[active_windows]
                match_masks = match_masks[active_windows]
            step_masks = match_masks.view("<u2")
            step_masks.reshape(-1)[:-1] = step_masks.reshape(-1)[1:]
            step_masks[..., -1:] = self._places(
                row_starts + num_words * _WORD_BITS - _STEP + position, _STEP
            )
        return accepted, rejected

    def _places(self, starts: np.ndarray, num_rows: int) -> np.ndarray:
        """Build match bitmasks for the `num_rows` rows from each of `starts`, indexed by start, symbol and step."""
        rows = np.arange(num_rows)
        num_steps = num_rows // _STEP
        match_masks = np.zeros((len(starts), self._num_symbols, num_steps), "<u2")
        symbols = self._symbols.take(starts[:, None] + rows, mode="clip")
        indices = (
            symbols + np.arange(len(starts))[:, None] * self._num_symbols
        ) * num_steps + rows // _STEP
        np.add.at(
            match_masks.reshape(-1),
            indices.ravel(),
            np.tile((1 << rows % _STEP).astype("<u2"), len(starts)),
        )
        return match_masks


def _to_low_bytes(line: str) -> bytes:
    encoded = line.encode("latin-1", "ignore")
    return encoded if len(encoded) == len(line) else line.encode("utf-32-le")[::4]
