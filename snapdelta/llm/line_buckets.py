"""Find the bucket keys shared by multiple lines.

A line has about 30 keys, and nearly all are unique to it. Keys are therefore shuffled as packed binary arrays, one
per hash range, and only the shared keys are expanded into rows.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.batches import lengths_to_offsets, pack_segments, unpack_segments
from snapdelta.llm.linking import BUCKET
from snapdelta.scratch import staged

# Half of a line's digest. If two lines' tags collide, each also becomes a member of the other's buckets.
TAG = "digest_0"
BLOCKS, PASSAGES = "blocks", "passages"
PIVOT = "pivot"
# Hashes and distinct lines rarely repeat, so Parquet dictionary encoding would be wasted work.
NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}

_MAX_SMALL_BUCKET_SIZE = 32
_LINES_PER_RANGE = 40_000
# With fewer lines, task startup costs about as much as packing their keys.
_LINES_PER_TASK = 200_000
# Shuffle half of the keys per pass to halve peak shuffle disk usage.
_NUM_PASSES = 2
_PASS_FIELDS = [f"turn_{pass_idx}" for pass_idx in range(_NUM_PASSES)]
PASSAGES_TYPE = f"struct<{', '.join(f'{name}: binary' for name in _PASS_FIELDS)}>"
_ENTRY_DTYPE = np.dtype([(BUCKET, "<i8"), (TAG, "<i8")])
_PREFILTER_BITS = 22


def _fibonacci_hash(keys: np.ndarray, num_bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - num_bits).view(np.int64)


def _find_repeated_keys(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return the keys that occur at least `min_count` times. `min_count` must be 2 or more."""
    sorted_keys = np.sort(keys)
    return np.unique(
        sorted_keys[min_count - 1 :][
            sorted_keys[min_count - 1 :] == sorted_keys[: 1 - min_count]
        ]
    )


def pack_keys_by_pass(keys: pa.ListArray) -> pa.StructArray:
    """Pack each line's passage keys into one binary field per pass, so that each pass reads only its own keys."""
    offsets = keys.offsets.to_numpy()
    values = keys.values.to_numpy()
    pass_ids = values.astype(np.uint8) % _NUM_PASSES
    indices_by_pass = (
        np.flatnonzero(pass_ids == pass_idx) for pass_idx in range(_NUM_PASSES)
    )
    return pa.StructArray.from_arrays(
        [
            pack_segments(np.searchsorted(indices, offsets), values[indices])
            for indices in indices_by_pass
        ],
        _PASS_FIELDS,
    )


def _entries(lines: pa.RecordBatch, turn: int) -> np.ndarray:
    """Return the distinct lines' (bucket, tag) entries for pass `turn`.

    Each 32-bit fingerprint block is prefixed with its position to form a bucket key.
    """
    tags, first_indices = np.unique(lines[TAG].to_numpy(), return_index=True)
    blocks = unpack_segments(lines[BLOCKS], "<u4")[1].reshape(len(lines), -1)
    blocks = (blocks[first_indices] + (np.arange(blocks.shape[1]) << 32))[
        :, turn::_NUM_PASSES
    ]
    offsets, passages = unpack_segments(lines[PASSAGES].take(first_indices), "<i8")
    entries = np.empty(blocks.size + len(passages), _ENTRY_DTYPE)
    np.concatenate([blocks.ravel(), passages], out=entries[BUCKET])
    np.concatenate(
        [tags.repeat(blocks.shape[1]), tags.repeat(np.diff(offsets))], out=entries[TAG]
    )
    return entries


def _partition_entries(
    turn: int, num_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_large_bucket_size = _MAX_SMALL_BUCKET_SIZE + 1
    for lines in filter(len, batches):
        entries = _entries(lines, turn)
        range_ids = _fibonacci_hash(entries[BUCKET], 31) * num_ranges >> 31
        # Limit skew by moving most of a hot key's entries to another range. Both get enough to detect a large bucket.
        for hot_key in _find_repeated_keys(entries[BUCKET], 2 * min_large_bucket_size):
            overflow_indices = np.flatnonzero(entries[BUCKET] == hot_key)[
                min_large_bucket_size:
            ]
            range_ids[overflow_indices] = (
                hot_key ^ entries[TAG][overflow_indices].sum()
            ) % num_ranges
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(num_ranges)), kind="stable"
        )
        sizes = np.bincount(range_ids)
        nonempty_ranges = np.flatnonzero(sizes)
        yield pa.record_batch(
            [
                nonempty_ranges,
                pack_segments(
                    lengths_to_offsets(sizes[nonempty_ranges]), entries.take(order)
                ),
            ],
            ["range", "pack"],
        )


def _find_shared_bucket_members(packs: pa.Table) -> pa.Table:
    _, entries = unpack_segments(packs["pack"].combine_chunks(), _ENTRY_DTYPE)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    bit_mask = (1 << _PREFILTER_BITS) - 1
    prefilter[_find_repeated_keys(entries[BUCKET], 2) & bit_mask] = True
    entries = entries.take(np.flatnonzero(prefilter[entries[BUCKET] & bit_mask]))
    rows = pa.table({name: entries[name] for name in _ENTRY_DTYPE.names})
    rows = rows.group_by([BUCKET, TAG], use_threads=False).aggregate([])
    buckets = rows.group_by(BUCKET, use_threads=False).aggregate(
        [(TAG, "count"), (TAG, "min")]
    )
    sizes = buckets[f"{TAG}_count"].to_numpy()
    pivots = pa.array(
        buckets[f"{TAG}_min"].to_numpy(), mask=sizes > _MAX_SMALL_BUCKET_SIZE
    )
    shared = pa.table({BUCKET: buckets[BUCKET], PIVOT: pivots}).filter(sizes > 1)
    return rows.join(
        shared, BUCKET, join_type="inner", use_threads=False
    ).combine_chunks()


@contextmanager
def shared_buckets(lines: DataFrame) -> Iterator[DataFrame]:
    """Stage the members of all buckets with more than one member for the duration of a `with` block.

    `lines` is a materialized table of tags, packed `blocks` and `passages` from `pack_keys_by_pass`, and may contain
    duplicates. Each output row has a `bucket`, a tag and the bucket's minimum tag as `pivot`. In large buckets,
    `pivot` is null and members may be duplicated.
    """
    num_lines = lines.count()
    num_ranges = num_lines // _LINES_PER_RANGE + 1
    num_tasks = max(
        num_lines // _LINES_PER_TASK, lines.sparkSession.sparkContext.defaultParallelism
    )
    with ExitStack() as stack:
        pass_results = []
        for pass_idx, field in enumerate(_PASS_FIELDS):
            keys = lines.select(
                TAG, BLOCKS, F.col(PASSAGES)[field].alias(PASSAGES)
            ).coalesce(num_tasks)
            packs = keys.mapInArrow(
                partial(_partition_entries, pass_idx, num_ranges),
                "range bigint, pack binary",
            )
            members = packs.groupBy("range").applyInArrow(
                _find_shared_bucket_members,
                f"{BUCKET} bigint, {TAG} bigint, {PIVOT} bigint",
            )
            pass_results.append(
                stack.enter_context(staged(members, NO_DICTIONARY_ENCODING))
            )
        yield reduce(DataFrame.union, pass_results)
