"""Split rows into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass computes exact byte and row counts below a set of candidate split points, then refines only the split
points that are still out of tolerance. These passes read only keys and sizes. Full rows are then shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.documents import (
    DOC_ID,
    get_shuffle_partitions,
    unique_column_name,
    text_or_empty,
)
from snapdelta.scratch import staged

SHARD = "shard"
SLOT = "slot"

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16

# Number of additional hex digits of the key to bin by in the first pass and in later passes.
_FIRST_DIGITS, _LATER_DIGITS = 3, 1


class SplitPoint(NamedTuple):
    """A boundary between keys, with exact row and byte totals for all smaller keys."""

    key: str
    rows_below: int
    bytes_below: int


class _HistogramBin(NamedTuple):
    """The key range from `start.key` to `last_key`, with its lower and upper split points."""

    start: SplitPoint
    end: SplitPoint
    last_key: str


def document_size() -> Column:
    """Return the text size in UTF-8 bytes (0 if null) plus the row overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def content_sort_key() -> Column:
    """Return a sort key that orders documents pseudo-randomly while keeping identical texts adjacent."""
    return F.unhex(
        F.concat(
            *[
                F.lpad(F.hex(F.xxhash64(column)), 16, "0")
                for column in (text_or_empty(), F.col(DOC_ID))
            ]
        )
    )


def _find_boundary_index(boundaries: Sequence[str], key: Column) -> Column:
    """Binary search sorted `boundaries` for the index of the last one <= `key`, or 0 if there is none."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    strides = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _build_histogram(
    keys_df: DataFrame, ranges: dict[str, SplitPoint], num_digits: int
) -> list[_HistogramBin]:
    """Bin each key range by its next `num_digits` digits. `ranges` maps each range's key prefix to its start."""
    prefixes = sorted(ranges)
    prefix = F.split(F.lit(",".join(prefixes)), ",")[
        _find_boundary_index(prefixes, F.col("key"))
    ]
    bin_stats_df = (
        keys_df.withColumn("prefix", prefix)
        .filter(F.startswith("key", "prefix"))
        .groupBy("prefix", F.left("key", F.length("prefix") + num_digits))
        .agg(F.min("key").alias("first"), F.max("key"), F.count("*"), F.sum("size"))
    )
    bins, running_totals = [], dict(ranges)
    for range_prefix, _, first_key, last_key, num_rows, num_bytes in sorted(
        bin_stats_df.collect(), key=lambda row: row.first
    ):
        start = running_totals[range_prefix]._replace(key=first_key)
        # "!" sorts before every hex digit, so this boundary falls immediately after the last key.
        running_totals[range_prefix] = SplitPoint(
            f"{last_key}!", start.rows_below + num_rows, start.bytes_below + num_bytes
        )
        bins.append(_HistogramBin(start, running_totals[range_prefix], last_key))
    return bins


def find_split_points(
    keys_df: DataFrame, targets: Sequence[tuple[float, float]]
) -> list[SplitPoint]:
    """Return a split point for each (quantile, tolerance) target, both given as fractions of the total bytes.

    `keys_df` has a hexadecimal `key` and a `size`. If a single key holds too many bytes to meet the tolerance, the
    split falls on the nearer side of that key. Each pass collects at most 4096 bins, or 16 per unresolved target.
    """
    origin = SplitPoint("", 0, 0)
    bins = _build_histogram(keys_df, {"": origin}, _FIRST_DIGITS)
    if not bins:
        return [origin] * len(targets)
    total_bytes = bins[-1].end.bytes_below
    split_points = {}
    while True:
        ranges_to_refine = {}
        for target in set(targets) - split_points.keys():
            target_bytes, tolerance = (fraction * total_bytes for fraction in target)
            target_bin = bins[
                bisect_right(
                    bins,
                    target_bytes,
                    key=lambda candidate: candidate.start.bytes_below,
                )
                - 1
            ]
            nearest = min(
                target_bin.start,
                target_bin.end,
                key=lambda point: abs(point.bytes_below - target_bytes),
            )
            if (
                abs(nearest.bytes_below - target_bytes) <= tolerance
                or target_bin.start.key == target_bin.last_key
            ):
                split_points[target] = nearest
            else:
                ranges_to_refine[
                    commonprefix([target_bin.start.key, target_bin.last_key])
                ] = target_bin.start
        if not ranges_to_refine:
            return [split_points[target] for target in targets]
        bins = _build_histogram(keys_df, ranges_to_refine, _LATER_DIGITS)


def shard_by_bytes(
    rows: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within the shard (consecutive from 0), both ascending by `key`.

    `key` (string or binary, null as empty) defaults to `content_sort_key` and `size` (null as 0) to `document_size`.
    Each shard's size is within `tolerance` of the mean, or as close as possible without splitting a key: rows with
    equal keys share a shard, in arbitrary order, and some shards are empty if there are too few keys. Existing
    `shard` and `slot` columns are overwritten. Each shard is sorted by multiple tasks if the session has more
    shuffle partitions than shards.
    """
    if num_shards < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "there must be a shard, and the tolerance must be a share of it"
        )
    key = F.coalesce(
        F.hex((content_sort_key() if key is None else key).cast("binary")), F.lit("")
    )
    size = F.coalesce(
        (document_size() if size is None else size).cast("bigint"), F.lit(0)
    )
    partitions_per_shard = math.ceil(get_shuffle_partitions(rows) / num_shards)
    num_partitions = num_shards * partitions_per_shard
    shard_targets = [
        (shard / num_shards, tolerance / 2 / num_shards)
        for shard in range(1, num_shards)
    ]
    partition_targets = [
        (i / num_partitions, 0.25 / num_partitions)
        for i in range(num_partitions)
        if i % partitions_per_shard
    ]
    with staged(rows.select(key.alias("key"), size.alias("size"))) as keys_df:
        split_points = [
            SplitPoint("", 0, 0),
            *find_split_points(keys_df, shard_targets + partition_targets),
        ]

    shard_starts = sorted(split_points[:num_shards])
    partition_starts = sorted(set(split_points))
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in partition_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(partition_starts, shard_ids)
    ]

    sort_key_col = unique_column_name(rows, "sort_key")
    partition_col = unique_column_name(rows, "part")
    keyed_df = rows.withColumn(sort_key_col, key)
    assigned_df = keyed_df.withColumn(
        partition_col,
        _find_boundary_index(
            [start.key for start in partition_starts], F.col(sort_key_col)
        ),
    )
    window = Window.partitionBy(partition_col).orderBy(sort_key_col)
    slot = F.lit(slot_offsets)[F.col(partition_col)].cast(
        "bigint"
    ) + F.row_number().over(window)
    repartitioned_df = assigned_df.repartitionById(len(partition_starts), partition_col)
    return repartitioned_df.withColumns(
        {SHARD: F.lit(shard_ids)[F.col(partition_col)], SLOT: slot - 1}
    ).drop(sort_key_col, partition_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `shard_by_bytes` output to a new directory, partitioned by shard, with files and rows in slot order."""
    sharded_df.sortWithinPartitions(SHARD, SLOT).write.partitionBy(SHARD).parquet(
        output_dir
    )
