"""Link lines that share a bucket without materializing candidate pairs as DataFrame rows.

Lines are assigned to tiles of bounded size. Within a tile, a task compares either the left side with the right side or
all pairs. A small bucket is a single tile. Members of a large bucket are first compared only with its pivot, which is
enough to connect a cluster of near-duplicates. If several components remain, the bucket is split by line length. Each
pair of splits forms a tile unless both belong to the largest component, and a line is assigned to that tile only if
the other split overlaps its candidate length range. No edge is lost: a pair is skipped only if it is already
connected, fails the length filter, or is also compared in a bucket with a smaller key.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.batches import lengths_to_offsets, ranges
from snapdelta.llm.components import COMPONENT, label_components
from snapdelta.llm.line_buckets import PIVOT, TAG
from snapdelta.llm.linking import BUCKET
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import materialize_and_count

# Tiles in the same group share most of their lines, so they should be colocated in one task.
TILE_GROUP = "venue"
LENGTH = "length"
BUCKETS = "buckets"

_TILE, _SIDE, _GRADE = "tile", "side", "grade"
_LEFT, _BOTH, _RIGHT = -1, 0, 1
# Approximate cap on a split's total line length. The per-line overhead also bounds its line count.
_PART_LENGTH, _LINE_SURCHARGE = 600_000, 200
# Lines in the same bin differ in length by less than 5 percent. Lengths fit in 31 bits.
_LENGTH_BINS_PER_DOUBLING = 16
_NUM_LENGTH_BINS = 31 * _LENGTH_BINS_PER_DOUBLING
_PAIRS_PER_BATCH = 500_000
_PROBE_THRESHOLD = 20_000


def _assign_tiles(
    members: DataFrame, side: Column, *split_cols: Column | str
) -> DataFrame:
    tile_group, tile_id = (F.xxhash64(name, *split_cols) for name in (PIVOT, BUCKET))
    return members.select(
        tile_group.alias(TILE_GROUP),
        tile_id.alias(_TILE),
        side.alias(_SIDE),
        BUCKET,
        TAG,
    )


def _total_length(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(LENGTH) + _LINE_SURCHARGE))


def add_bucket_splits(members: DataFrame) -> DataFrame:
    """Add the bucket's pivot and split count (`num_parts`) to each large-bucket member. Requires a `length` column."""
    # Round up to a power of two so that similar buckets are split the same way.
    num_splits = F.pow(
        2,
        F.ceil(F.log2(F.greatest(_total_length(F.lit(True)) / _PART_LENGTH, F.lit(1)))),
    ).cast("bigint")
    agg_exprs = F.min(TAG).alias(PIVOT), num_splits.alias("num_parts")
    buckets, num_buckets = materialize_and_count(
        members.groupBy(BUCKET).agg(*agg_exprs)
    )
    return lookup_join(members, buckets, [BUCKET], [TAG], "inner", num_buckets)


def assign_small_bucket_tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each small bucket to a single all-pairs tile."""
    return _assign_tiles(members, F.lit(_BOTH))


def assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare each large bucket's members with its pivot. Expects `add_bucket_splits` output."""
    is_pivot = F.col(TAG) == F.col(PIVOT)
    num_splits = F.col("num_parts")
    split_ids = F.when(is_pivot, F.sequence(F.lit(0), num_splits - 1)).otherwise(
        F.array(F.pmod(TAG, num_splits))
    )
    assignments = members.withColumn("part", F.explode(split_ids))
    return _assign_tiles(
        assignments,
        F.when(is_pivot, _LEFT).otherwise(_RIGHT),
        F.nullif("part", F.lit(0)),
    )


def _build_length_index(members: DataFrame, min_percent: int) -> DataFrame:
    """Build two length-ordered indexes per bucket: `outer` for lines flagged `outside` and `inner` for the rest.

    Each entry holds a length bin's `start` offset and `size`, plus the `begin` and `end` offsets of its candidate bins.
    """
    bin_radius = (
        int(_LENGTH_BINS_PER_DOUBLING * math.log2(100 / min_percent)) + 1
        if min_percent > 0
        else _NUM_LENGTH_BINS
    )
    window = Window.partitionBy(BUCKET).orderBy(_GRADE)

    def build_entry(name: str) -> Column:
        frame_ends = {"start": -1, "begin": -bin_radius - 1, "end": bin_radius}
        frames = {
            field: window.rangeBetween(Window.unboundedPreceding, end)
            for field, end in frame_ends.items()
        }
        offsets = [
            F.coalesce(F.sum(name).over(frame), F.lit(0)).alias(field)
            for field, frame in frames.items()
        ]
        return F.struct(F.col(name).alias("size"), *offsets).alias(name)

    is_outside = F.col("outside")
    sizes = _total_length(is_outside).alias("outer"), _total_length(~is_outside).alias(
        "inner"
    )
    return (
        members.groupBy(BUCKET, _GRADE)
        .agg(*sizes)
        .select(BUCKET, _GRADE, build_entry("outer"), build_entry("inner"))
    )


def assign_cross_component_tiles(members: DataFrame, min_percent: int) -> DataFrame:
    """Assign tiles that compare members `outside` a bucket's largest component with all its members of similar length.

    Lengths are similar if the shorter is at least `min_percent` of the longer. Splits of the largest component are
    numbered down from -1 and the others up from 0. A bucket that fits in one split is a single tile.
    """

    def get_split_id(offset: Column) -> Column:
        return F.floor(offset / _PART_LENGTH)

    def assign_split(entry: Column) -> Column:
        return get_split_id(entry["start"] + F.pmod(TAG, entry["size"]))

    def find_candidate_splits(
        entry: Column, encode_id: Callable[[Column], Column] = F.positive
    ) -> Column:
        split_ids = F.sequence(
            encode_id(get_split_id(entry["begin"])),
            encode_id(get_split_id(entry["end"] - 1)),
        )
        return F.when(entry["begin"] < entry["end"], split_ids).otherwise(F.array())

    is_split = F.col("num_parts") > 1
    length_bin = F.when(
        is_split, F.floor(_LENGTH_BINS_PER_DOUBLING * F.log2(LENGTH))
    ).otherwise(0)
    binned = members.withColumns(
        {_GRADE: length_bin, "outside": F.col("outside") | ~is_split}
    )
    length_index, num_entries = materialize_and_count(
        _build_length_index(binned, min_percent)
    )
    is_outside = F.col("outside")
    outer = F.col("outer")
    inner = F.col("inner")
    candidates = F.concat(
        find_candidate_splits(outer),
        F.when(is_outside, find_candidate_splits(inner, F.bitwise_not)).otherwise(
            F.array()
        ),
    )
    assignments = (
        lookup_join(binned, length_index, [BUCKET, _GRADE], [TAG], "inner", num_entries)
        .withColumn(
            "part",
            F.when(is_outside, assign_split(outer)).otherwise(
                F.bitwise_not(assign_split(inner))
            ),
        )
        .withColumn("facing", F.explode(candidates))
    )
    side = F.signum(F.col("part") - F.col("facing")).cast("int")
    return _assign_tiles(
        assignments, side, F.least("part", "facing"), F.greatest("part", "facing")
    )


def _earlier_bucket_masks(
    line_buckets: pa.ListArray, tile_ids: np.ndarray, bucket_keys: np.ndarray
) -> np.ndarray:
    """Return a bitmask per assignment. Masks in a tile overlap only if both lines share a bucket with a smaller key."""
    row_idx = line_buckets.value_parent_indices().to_numpy()
    encoded = line_buckets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_earlier = encoded.dictionary.to_numpy()[codes] < bucket_keys[row_idx]
    keys, key_idx, counts = np.unique(
        tile_ids[row_idx[is_earlier]] << 32 | codes[is_earlier],
        return_inverse=True,
        return_counts=True,
    )
    # Only a tile's 64 most frequent buckets get a bit. Pairs that share only other buckets are compared twice.
    rank = np.empty(len(keys), np.uint64)
    rank[np.lexsort((-counts, keys >> 32))] = np.arange(len(keys)) - np.searchsorted(
        keys, keys >> 32 << 32
    )
    masks = np.zeros(len(tile_ids), np.uint64)
    np.bitwise_or.at(masks, row_idx[is_earlier], np.uint64(1) << rank[key_idx])
    return masks


def _placed(assignments: pa.Table, lines: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the assignments with a `line` row index, and their sort keys (`tile_id << 32 | length`)."""
    line_lookup = pa.table({TAG: lines[TAG], "line": np.arange(len(lines))})
    assignments = assignments.join(
        line_lookup, TAG, join_type="inner", use_threads=False
    )
    tile_ids = (
        assignments[_TILE]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    return (
        assignments,
        tile_ids << 32 | lines[LENGTH].to_numpy()[assignments["line"].to_numpy()],
    )


def _min_candidate_sort_keys(sort_keys: np.ndarray, min_percent: int) -> np.ndarray:
    return sort_keys >> 32 << 32 | -(
        -(sort_keys & 0xFFFFFFFF) * max(min_percent, 0) // 100
    )


def filter_lines_with_candidates(
    assignments: pa.Table, lines: pa.Table, min_percent: int
) -> pa.Table:
    """Filter a task's `lines` to those that share a tile with another line of similar length."""
    assignments, sort_keys = _placed(assignments.select([_TILE, TAG]), lines)
    order = np.argsort(sort_keys)
    line_idx = assignments["line"].to_numpy()[order]
    sort_keys = sort_keys[order]
    in_range = sort_keys[:-1] >= _min_candidate_sort_keys(sort_keys[1:], min_percent)
    has_candidate = np.zeros(len(lines), bool)
    has_candidate[line_idx[:-1][in_range]] = has_candidate[line_idx[1:][in_range]] = (
        True
    )
    return lines.filter(has_candidate)


def _iter_candidate_pairs(
    assignments: pa.Table, lines: pa.Table, min_percent: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of candidate row index pairs into `lines`. Pairs with a tile's minimum tag come first."""
    assignments, sort_keys = _placed(assignments, lines)
    order = np.argsort(sort_keys)
    line_idx, sides, bucket_keys, tags = (
        assignments[name].to_numpy()[order] for name in ("line", _SIDE, BUCKET, TAG)
    )
    sort_keys, tile_ids = sort_keys[order], sort_keys[order] >> 32
    bucket_masks = _earlier_bucket_masks(
        lines[BUCKETS].combine_chunks().take(line_idx), tile_ids, bucket_keys
    )

    # Assignments are sorted by length, so the shorter lines that pass a line's length filter form a contiguous range.
    min_sort_keys = _min_candidate_sort_keys(sort_keys, min_percent)
    side_order = np.argsort(sides, kind="stable")
    starts = np.empty_like(order)
    counts = np.empty_like(order)
    for side in (_LEFT, _BOTH, _RIGHT):
        query_idx = np.flatnonzero(sides == side)
        candidate_idx = np.flatnonzero(sides == -side)
        lower_bounds = np.searchsorted(
            sort_keys[candidate_idx], min_sort_keys[query_idx]
        )
        starts[query_idx] = lower_bounds + (sides < -side).sum()
        counts[query_idx] = np.maximum(
            np.searchsorted(candidate_idx, query_idx) - lower_bounds, 0
        )

    min_tags = np.minimum.reduceat(tags, np.flatnonzero(np.diff(tile_ids, prepend=-1)))
    tile_pivots = np.empty(len(min_tags), np.int64)
    is_pivot = tags == min_tags[tile_ids]
    tile_pivots[tile_ids[is_pivot]] = np.flatnonzero(is_pivot)
    pivot_idx = tile_pivots[tile_ids]
    yield np.stack([line_idx, line_idx[pivot_idx]])[
        :, (sides == -sides[pivot_idx]) & (bucket_masks & bucket_masks[pivot_idx] == 0)
    ]

    buffer, batch_ids = [], lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(line_idx)]
    ):
        left = np.arange(start, end).repeat(counts[start:end])
        right = side_order[ranges(starts[start:end], counts[start:end])]
        new_idx = np.flatnonzero(bucket_masks[left] & bucket_masks[right] == 0)
        buffer.append(np.stack([line_idx[left[new_idx]], line_idx[right[new_idx]]]))
        if (
            end == len(line_idx)
            or sum(pairs.shape[1] for pairs in buffer) >= _PAIRS_PER_BATCH
        ):
            yield np.hstack(buffer)
            buffer = []


def merge_tile_components(
    assignments: pa.Table,
    lines: pa.Table,
    min_percent: int,
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge components linked by similar pairs in a task's tiles and return each line's minimum connected `component`.

    Each row of `lines` has a tag, a `length` and the `buckets` in which it is guaranteed to be paired with every other
    member. `is_similar` compares pairs of row indices and must reject those where one line's length is less than
    `min_percent` of the other's.
    """
    component_ids, labels = np.unique(lines[COMPONENT].to_numpy(), return_inverse=True)

    def merge_labels(pairs: np.ndarray) -> np.ndarray:
        return label_components(
            len(component_ids), *labels[pairs[:, is_similar(*pairs)]]
        )[labels]

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(labels[pairs[0]] != labels[pairs[1]], axis=1)

    for pairs in _iter_candidate_pairs(assignments, lines, min_percent):
        pair_keys = np.sort(_encode_pairs(drop_connected(pairs)))
        pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
        pairs = np.stack([pair_keys >> 32, pair_keys & 0xFFFFFFFF])
        # When many pairs span the same two components, probe one first: a match makes the rest redundant.
        component_pairs = _encode_pairs(labels[pairs])
        if (np.diff(np.sort(component_pairs)) == 0).sum() >= _PROBE_THRESHOLD:
            probe_idx = np.unique(component_pairs, return_index=True)[1]
            labels = merge_labels(pairs[:, probe_idx])
            pairs = drop_connected(np.delete(pairs, probe_idx, axis=1))
        labels = merge_labels(pairs)
    return component_ids[labels]


def _encode_pairs(pairs: np.ndarray) -> np.ndarray:
    return np.maximum(*pairs) << 32 | np.minimum(*pairs)
