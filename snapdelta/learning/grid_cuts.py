"""Greedy partitioning of one source's grid of row and request counts. Runs inside Spark tasks.

The counts have nine layers: one for each of the eight corners of the request bounding boxes, ordered as in
`product((min, max), repeat=3)`, and one for row counts. A box is a (start, stop) bin range per axis.
"""

from itertools import product

import numpy as np
import pandas as pd

ROW_LAYER = 8

# A short request log predicts future requests poorly, so add synthetic requests as a prior. They cover the same
# date ranges as the real ones. Most target the location of a random row; WHOLE_MAP_SHARE of them cover the whole map.
IMAGINED_REQUESTS = 200
WHOLE_MAP_SHARE = 0.1


class GridPartitioner:
    """Partitions a grid of `shape` (latitude, longitude, date) bins into at most `max_chunks` boxes."""

    def __init__(self, shape: list[int], max_chunks: int):
        self.whole = [(0, num_bins) for num_bins in shape]
        self.max_chunks = max_chunks

    def chunk_of_each_cell(self, counts: pd.DataFrame) -> pd.DataFrame:
        """Assign cells to chunks, mapping (source, layer, three bins, count) to (source, three bins, `chunk_no`)."""
        source_col, layer_col, *bin_cols, count_col = counts.columns
        prefix_sums = np.zeros([ROW_LAYER + 1, *[stop + 1 for _, stop in self.whole]])
        prefix_sums[(counts[layer_col], *[counts[name] + 1 for name in bin_cols])] = (
            counts[count_col]
        )
        prefix_sums = prefix_sums.cumsum(1).cumsum(2).cumsum(3)

        boxes = [(*self._best_cut(prefix_sums, self.whole), self.whole)]
        while len(boxes) < self.max_chunks and max(boxes)[0] > 0:
            boxes.sort()
            _, children, _ = boxes.pop()
            boxes += [
                (*self._best_cut(prefix_sums, child), child) for child in children
            ]

        chunk_numbers = np.zeros([stop for _, stop in self.whole], dtype=np.int32)
        for chunk_no, box in enumerate(sorted(box for _, _, box in boxes)):
            chunk_numbers[tuple(slice(*span) for span in box)] = chunk_no
        cells = counts.loc[counts[layer_col] == ROW_LAYER, [source_col, *bin_cols]]
        return cells.assign(
            chunk_no=chunk_numbers[tuple(cells[name] for name in bin_cols)]
        )

    def _best_cut(self, prefix_sums: np.ndarray, box: list) -> tuple[float, list]:
        """Return the read cost reduction and child boxes of the best split of `box`. Both children must have rows."""
        best_split = (0.0, [])
        for axis, (start, stop) in enumerate(box):
            split_points = np.arange(start + 1, stop)
            low, high = _split_box(box, axis, split_points)
            gains = (
                self._reading(prefix_sums, box)
                - self._reading(prefix_sums, low)
                - self._reading(prefix_sums, high)
            )
            gains *= (_rows(prefix_sums, low) > 0) & (_rows(prefix_sums, high) > 0)
            if gains.size and gains.max() > best_split[0]:
                best_split = (
                    float(gains.max()),
                    _split_box(box, axis, int(split_points[gains.argmax()])),
                )
        return best_split

    def _reading(self, prefix_sums: np.ndarray, box: list) -> np.ndarray:
        """Estimate the read cost of `box`: the number of rows scanned by real and synthetic requests."""
        spatial_share = _rows(prefix_sums, [*box[:2], self.whole[2]]) / max(
            _rows(prefix_sums, self.whole), 1
        )
        temporal_share = (
            _count_overlapping_requests(prefix_sums, [*self.whole[:2], box[2]]) + 1
        ) / (_count_overlapping_requests(prefix_sums, self.whole) + 1)
        num_synthetic = (
            IMAGINED_REQUESTS
            * temporal_share
            * (WHOLE_MAP_SHARE + (1 - WHOLE_MAP_SHARE) * spatial_share)
        )
        return _rows(prefix_sums, box) * (
            _count_overlapping_requests(prefix_sums, box) + num_synthetic
        )


def _split_box(box: list, axis: int, split_point) -> list:
    start, stop = box[axis]
    return [
        [*box[:axis], span, *box[axis + 1 :]]
        for span in ((start, split_point), (split_point, stop))
    ]


def _prefix_sum_corners(box: list):
    """Yield (layer, sign, index) for the eight prefix sums that give the total over `box` by inclusion-exclusion."""
    for layer, sides in enumerate(product((0, 1), repeat=3)):
        yield layer, (-1) ** sum(sides), tuple(
            span[1 - side] for span, side in zip(box, sides)
        )


def _rows(prefix_sums: np.ndarray, box: list) -> np.ndarray:
    return sum(
        sign * prefix_sums[ROW_LAYER][index]
        for _, sign, index in _prefix_sum_corners(box)
    )


def _count_overlapping_requests(prefix_sums: np.ndarray, box: list) -> np.ndarray:
    """Count the requests that overlap `box`.

    On each axis, count the requests that begin before the box's stop and subtract those that end before its start.
    """
    return sum(
        sign * prefix_sums[layer][index]
        for layer, sign, index in _prefix_sum_corners(box)
    )
