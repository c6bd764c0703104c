"""Split oversized buckets into chunks without sorting their rows.

Chunk boundaries are computed from just the distinct keys and their counts. Each row is then assigned to a chunk by
binary search over the boundaries, without a shuffle. Only rows whose key spans multiple chunks need to be ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import CHUNK_SEQ, NUM_ROWS
from snapdelta.functions.names import quoted
from snapdelta.layout import Layout
from snapdelta.operators.ordering import (
    GROUP_SIZE_COL,
    POSITION_COL,
    number_rows,
    with_prefix_aggregates,
)
from snapdelta.operators.skew import Measure, null_safe_join
from snapdelta.scratch import checkpoint

BUCKET_CHUNKS = "bucket_chunks"


def find_chunk_boundaries(
    bucketed_df: DataFrame,
    layout: Layout,
    group_cols: Sequence[str],
    oversized_buckets_df: DataFrame,
) -> DataFrame:
    """Return a checkpointed DataFrame with one `_cut` per key that starts or ends a chunk of an oversized bucket.

    `oversized_buckets_df` lists those buckets, keyed by `group_cols`, with their `num_rows`. Each `_cut` struct holds
    the bucket and key (`place`), the number of preceding rows in the bucket (`before`), the last chunk containing the
    key (`last`) and the bucket size (`bucket_rows`). The boundaries are sent to every task, so the caller must check
    that there are few enough chunks to broadcast them.
    """
    chunk_size = layout.max_chunk_length
    sizes_df = F.broadcast(oversized_buckets_df.select(*group_cols, NUM_ROWS))
    key_counts_df = (
        null_safe_join(
            bucketed_df.select(*group_cols, *map(quoted, layout.keys)),
            sizes_df,
            group_cols,
        )
        .groupBy(*group_cols, *map(quoted, layout.keys), NUM_ROWS)
        .agg(F.count("*").alias("_copies"))
    )
    offsets_df = with_prefix_aggregates(
        key_counts_df,
        group_cols,
        layout.sort_order(),
        _before=Measure(F.sum, F.col("_copies")),
    )
    start_offset = F.coalesce("_before", F.lit(0))
    end_offset = start_offset + F.col("_copies")
    last_chunk = F.expr(f"(coalesce(_before, 0) + _copies - 1) div {chunk_size}")
    boundary = F.struct(
        _place(layout, group_cols).alias("place"),
        start_offset.alias("before"),
        last_chunk.alias("last"),
        F.col(NUM_ROWS).alias("bucket_rows"),
    )
    is_boundary = (
        (last_chunk * chunk_size >= start_offset)
        | (end_offset % chunk_size == 0)
        | (end_offset == F.col(NUM_ROWS))
    )
    return checkpoint(offsets_df.filter(is_boundary).select(boundary.alias("_cut")))


def _place(layout: Layout, group_cols: Sequence[str]) -> Column:
    return F.struct(
        F.struct(*group_cols).alias("bucket"),
        F.struct(*map(quoted, layout.keys)).alias("keys"),
    )


def get_boundary_labels(boundaries_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the first and last `_label` of every chunk, each with its bucket, `chunk_seq` and `num_rows`."""
    chunk_size = layout.max_chunk_length
    exploded_df = boundaries_df.withColumn(
        CHUNK_SEQ,
        F.explode(F.expr(f"sequence(_cut.before div {chunk_size}, _cut.last)")),
    )
    num_rows = F.expr(
        f"least({chunk_size}, _cut.bucket_rows - {CHUNK_SEQ} * {chunk_size})"
    ).alias(NUM_ROWS)
    return exploded_df.select(
        "_cut.place.bucket.*",
        CHUNK_SEQ,
        num_rows,
        F.col("_cut.place.keys").alias("_label"),
    )


def split_into_chunks(
    bucketed_df: DataFrame,
    layout: Layout,
    group_cols: Sequence[str],
    boundaries_df: DataFrame,
) -> DataFrame:
    """Add each row's `chunk_seq` and its bucket's chunk count. A bucket without boundaries is a single chunk."""
    num_boundaries = boundaries_df.count()
    sort_key = _place(layout, group_cols)
    chunk_size = layout.max_chunk_length
    sorted_boundaries = checkpoint(
        boundaries_df.agg(
            F.sort_array(F.collect_list("_cut"), asc=not layout.descending)
        )
    ).scalar()
    search_df = bucketed_df.withColumns({"_place": sort_key, "_index": F.lit(0)})
    index = F.col("_index")
    for stride in [
        1 << power for power in reversed(range(num_boundaries.bit_length()))
    ]:
        probe = F.get(sorted_boundaries, index + stride)["place"]
        should_advance = (
            probe >= F.col("_place") if layout.descending else probe <= F.col("_place")
        )
        search_df = search_df.withColumn(
            "_index", F.when(should_advance, index + stride).otherwise(index)
        )
    # explode() blocks predicate pushdown, so downstream filters do not re-evaluate the binary search.
    indexed_df = search_df.drop("_place").withColumn(
        "_index", F.explode(F.array(index))
    )
    with_boundary_df = indexed_df.withColumn(
        "_cut", F.get(sorted_boundaries, index)
    ).drop("_index")
    boundary = F.when(F.col("_cut.place.bucket") == sort_key["bucket"], F.col("_cut"))
    spans_chunks = (F.col("_cut.place") == sort_key) & (
        F.col("_cut.before") < F.col("_cut.last") * chunk_size
    )

    ranked_df = number_rows(
        checkpoint(bucketed_df.join(F.broadcast(boundaries_df), spans_chunks)),
        ["_cut"],
        [F.col("_cut.last")],
        num_boundaries,
    )
    spanning_df = ranked_df.withColumn(
        CHUNK_SEQ, F.expr(f"(_cut.before + {POSITION_COL}) div {chunk_size}")
    )
    non_spanning_df = with_boundary_df.filter(~spans_chunks).withColumn(
        CHUNK_SEQ, F.coalesce(boundary["last"], F.lit(0))
    )
    chunked_df = non_spanning_df.unionByName(
        spanning_df.drop(POSITION_COL, GROUP_SIZE_COL)
    )
    return chunked_df.withColumn(
        BUCKET_CHUNKS,
        F.coalesce(F.ceil(boundary["bucket_rows"] / chunk_size), F.lit(1)),
    ).drop("_cut")
