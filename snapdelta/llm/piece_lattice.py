"""Viterbi segmentation over the lattice of all piece occurrences.

Edges are found with a suffix array, sorted by position and relaxed. For a unigram model, an edge's score is its
piece's score. A BPE model has no such scores, but its output is the only path on which every pair of adjacent pieces
would remain separate if encoded in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). An
edge therefore scores zero if it is compatible with the previous piece, and negative infinity otherwise.
"""

import numpy as np

from snapdelta.llm.batches import lengths_to_offsets, ranges
from snapdelta.llm.piece_model import BPE, NORMAL, PieceModel
from snapdelta.llm.suffix_array import find_occurrences

# Subtracted from a unigram model's minimum piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_000_003


class _UnigramScorer:
    def __init__(self, model: PieceModel, ids: dict[str, int]):
        self.usable = ids
        self._scores = np.array(model.scores)
        self._scores[model.unknown_id] = (
            self._scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )

    def __call__(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class _BpeMergeScorer:
    """Scores adjacent pieces by replaying their BPE merges to check whether any merge crosses the boundary."""

    def __init__(self, model: PieceModel, ids: dict[str, int]):
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "every character of a BPE model's pieces must be a piece too"
            )
        self._size = len(model.pieces)
        shape = (len(model.pieces), max(map(len, ids)))
        # Per piece and merge step: the score of the next merge, and the first and last symbols before it is applied.
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first_part, self._last_part = np.full(
            (2, *shape), model.unknown_id, np.int32
        )
        self.usable = {
            piece: token_id
            for piece, token_id in ids.items()
            if self._record_merges(model, ids, piece)
        }

        merges = sorted(
            (
                ids[piece[:split]] * self._size + ids[piece[split:]],
                model.scores[token_id],
            )
            for piece, token_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._join_pairs = np.array([*(pair for pair, _ in merges), self._size**2])
        self._join_scores = np.array(
            [*(score for _, score in merges), -np.inf], np.float32
        )
        self._verdicts: np.ndarray | None = None

    def _record_merges(
        self, model: PieceModel, ids: dict[str, int], piece: str
    ) -> bool:
        """Record a piece's merges, highest score first and leftmost on ties. Return whether they produce the piece."""
        token_id, symbols = ids[piece], list(piece)
        for step in range(len(piece)):
            self._first_part[token_id, step], self._last_part[token_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            bigrams = enumerate(
                left + right for left, right in zip(symbols, symbols[1:])
            )
            candidates = [
                (model.scores[ids[bigram]], -idx)
                for idx, bigram in bigrams
                if bigram in ids
            ]
            if not candidates:
                break
            self._next_score[token_id, step], neg_idx = max(candidates)
            symbols[-neg_idx : 2 - neg_idx] = [symbols[-neg_idx] + symbols[1 - neg_idx]]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        active_idx = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active_idx):
            boundary_pairs = (
                self._last_part[left, left_step] * np.int64(self._size)
                + self._first_part[right, right_step]
            )
            merge_idx = np.searchsorted(self._join_pairs, boundary_pairs)
            boundary_score = np.where(
                self._join_pairs[merge_idx] == boundary_pairs,
                self._join_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[active_idx[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            state = (
                active_idx,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            active_idx, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible

    def __call__(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        # Direct-mapped cache: each slot stores the last pair that hashed to it, with the result in the lowest bit.
        pairs = prev_pieces * np.int64(self._size) + pieces
        entries = self._verdicts[pairs % _PAIR_CACHE_SIZE]
        cache_misses = entries >> 1 != pairs
        if cache_misses.any():
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, self._size)
            )
            self._verdicts[new_pairs % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return np.where(entries & 1, 0.0, -np.inf)


class PieceLattice:
    """Segments sequences of code points into a model's pieces."""

    def __init__(self, model: PieceModel):
        self._gains = (_BpeMergeScorer if model.algorithm == BPE else _UnigramScorer)(
            model, model.ids_of(NORMAL)
        )
        self._unknown = model.unknown_id
        self._patterns = np.zeros(
            (len(model.pieces), max(map(len, self._gains.usable))), np.int32
        )
        self._pattern_lengths = np.zeros(len(model.pieces), np.int32)
        for piece, token_id in self._gains.usable.items():
            self._patterns[token_id, : len(piece)] = [*map(ord, piece)]
            self._pattern_lengths[token_id] = len(piece)
        self._lengths = np.maximum(self._pattern_lengths, 1)

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best path's piece ids and end positions. Out-of-vocabulary characters get the unknown id."""
        starts, pieces = self._edges(code_points)
        ends = starts + self._lengths[pieces]
        num_positions = len(code_points) + 1
        out_degrees = np.bincount(starts)
        edge_offsets = lengths_to_offsets(out_degrees)
        # Every path visits the positions that no edge crosses, so the spans between them can be relaxed in parallel.
        is_boundary = np.append(0, np.maximum.accumulate(ends))[
            edge_offsets
        ] == np.arange(num_positions)
        boundaries = np.flatnonzero(is_boundary)

        best_scores = np.full(num_positions, -np.inf)
        best_pieces = np.full(num_positions, self._unknown)
        positions = boundaries[:-1]
        path_scores = np.zeros(len(positions))
        while len(positions):
            counts = out_degrees[positions]
            edges = ranges(edge_offsets[positions], counts)
            end, piece = ends[edges], pieces[edges]
            score = np.repeat(path_scores, counts) + self._gains(
                np.repeat(best_pieces[positions], counts), piece
            )
            improved = np.flatnonzero(score > best_scores[end])
            best_scores[end[improved]], best_pieces[end[improved]] = (
                score[improved],
                piece[improved],
            )
            positions = positions[~is_boundary[positions + 1]] + 1
            path_scores = best_scores[positions]

        on_path = np.zeros(num_positions, bool)
        backtrack_positions = boundaries[1:]
        while len(backtrack_positions):
            on_path[backtrack_positions] = True
            backtrack_positions = (
                backtrack_positions - self._lengths[best_pieces[backtrack_positions]]
            )
            backtrack_positions = backtrack_positions[~is_boundary[backtrack_positions]]
        return best_pieces[on_path], np.flatnonzero(on_path)

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every edge, sorted by start. Every character has an edge of length one."""
        starts, pieces = find_occurrences(
            code_points, self._patterns, self._pattern_lengths
        )
        is_unknown = np.ones(len(code_points), bool)
        is_unknown[starts[self._lengths[pieces] == 1]] = False
        unknown_starts = np.flatnonzero(is_unknown)
        insert_idx = np.searchsorted(starts, unknown_starts)
        return np.insert(starts, insert_idx, unknown_starts), np.insert(
            pieces, insert_idx, self._unknown
        )
