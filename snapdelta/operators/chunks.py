"""Bucket rows by a layout, split the buckets into chunks and label the chunks.

Throughout this module, `scope` lists the columns that distinguish logical tables within one DataFrame, such as
the source or the version. A label is a struct of the layout's keys, in key order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import CHUNK_SEQ, FIRST_LABEL, LAST_LABEL, NUM_ROWS
from snapdelta.functions.names import quoted
from snapdelta.layout import Layout
from snapdelta.operators.cuts import (
    BUCKET_CHUNKS,
    get_boundary_labels,
    split_into_chunks,
    find_chunk_boundaries,
)
from snapdelta.operators.ordering import GROUP_SIZE_COL, POSITION_COL, number_rows
from snapdelta.operators.skew import can_broadcast, null_safe_join
from snapdelta.scratch import checkpoint


def is_null_or_nan(rows: DataFrame, key: str) -> Column:
    """Check whether a key column is null or NaN."""
    column = quoted(key)
    return (
        F.isnull(column) | F.isnan(column)
        if dict(rows.dtypes)[key] in ("double", "float")
        else F.isnull(column)
    )


def has_missing_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Check whether any key is null or NaN, in which case no layout on these keys can bucket the row."""
    return reduce(or_, [is_null_or_nan(rows, key) for key in keys])


def drop_missing_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN key. Unlike `dropna`, the filter is pushed down to Parquet."""
    return rows.filter(~has_missing_key(rows, keys))


def assign_buckets(rows: DataFrame, layout: Layout) -> DataFrame:
    """Drop rows with missing keys and add the layout's bucket columns."""
    bucket_cols = [bucket.value().alias(bucket.name) for bucket in layout.buckets]
    return drop_missing_keys(rows, layout.keys).select("*", *bucket_cols)


def bucket_sizes(rows: DataFrame, layout: Layout, scope: Sequence[str]) -> DataFrame:
    """Return one row per bucket with its `num_rows`."""
    return (
        assign_buckets(rows, layout)
        .groupBy(*scope, *layout.bucket_names)
        .agg(F.count("*").alias(NUM_ROWS))
    )


def label_aggregates(
    layout: Layout, min_label: Column, max_label: Column
) -> list[Column]:
    """Build the `first_label` and `last_label` aggregates from each input row's minimum and maximum label."""
    first, last = (
        (F.max(max_label), F.min(min_label))
        if layout.descending
        else (F.min(min_label), F.max(max_label))
    )
    return [first.alias(FIRST_LABEL), last.alias(LAST_LABEL)]


def label_groups(
    rows: DataFrame, layout: Layout, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with `num_rows` and the keys of its first and last row in layout order.

    Min and max over a struct require a sort aggregate in Spark. To shrink its input, a hash aggregate first
    collapses one key, preferably a date or timestamp, leaving one row per location instead of one per measurement.
    """
    dtypes = dict(rows.dtypes)
    time_keys = [
        key for key in layout.keys if dtypes[key].startswith(("date", "timestamp"))
    ]
    aggregated_key = (time_keys or layout.keys)[-1]

    def build_label(bound_col: str) -> Column:
        return F.struct(
            *[
                F.col(bound_col if key == aggregated_key else quoted(key)).alias(key)
                for key in layout.keys
            ]
        )

    return (
        rows.groupBy(
            *group_cols, *[quoted(key) for key in layout.keys if key != aggregated_key]
        )
        .agg(
            F.count("*").alias(NUM_ROWS),
            F.min(quoted(aggregated_key)).alias("_low"),
            F.max(quoted(aggregated_key)).alias("_high"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            *label_aggregates(layout, build_label("_low"), build_label("_high")),
        )
    )


def label_buckets(rows: DataFrame, layout: Layout, scope: Sequence[str]) -> DataFrame:
    """Label each bucket as a whole, regardless of its size."""
    return label_groups(
        assign_buckets(rows, layout), layout, [*scope, *layout.bucket_names]
    )


def flat_labels(keys: Sequence[str]) -> list[Column]:
    """Flatten the two label structs into `first_<key>` and `last_<key>` columns."""
    return [
        F.col(label)[key].alias(f"{prefix}_{key}")
        for prefix, label in (("first", FIRST_LABEL), ("last", LAST_LABEL))
        for key in keys
    ]


class _BucketStats(NamedTuple):
    """Row and bucket counts, overall and for oversized buckets (those larger than one chunk)."""

    num_rows: int
    num_buckets: int
    num_long: int
    rows_in_long: int


def _collect_bucket_stats(sizes_df: DataFrame, layout: Layout) -> _BucketStats:
    is_oversized = F.col(NUM_ROWS) > layout.max_chunk_length
    totals_df = sizes_df.agg(
        F.sum(NUM_ROWS),
        F.count("*"),
        F.count_if(is_oversized),
        F.sum(F.when(is_oversized, F.col(NUM_ROWS))),
    )
    return _BucketStats(*[total or 0 for total in totals_df.first()])


def with_position_in_bucket(
    rows: DataFrame, layout: Layout, scope: Sequence[str]
) -> DataFrame:
    """Add the bucket columns and each row's 1-based `position` within its bucket, in layout order.

    Only buckets that fit in one chunk use a window function, so no task sorts more than a chunk's worth of one bucket.
    Oversized buckets use distributed ranking, as do the small ones when they do not justify a separate scan.
    """
    group_cols = [*scope, *layout.bucket_names]
    bucketed_df = assign_buckets(rows, layout)
    sizes_df = checkpoint(bucket_sizes(rows, layout, scope))
    stats = _collect_bucket_stats(sizes_df, layout)

    def rank_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*layout.sort_order())
        return df.withColumn(POSITION_COL, F.row_number().over(window).cast("bigint"))

    def rank_distributed(df: DataFrame, num_buckets: int) -> DataFrame:
        ranked_df = number_rows(df, group_cols, layout.sort_order(), num_buckets)
        return ranked_df.withColumn(POSITION_COL, F.col(POSITION_COL) + 1).drop(
            GROUP_SIZE_COL
        )

    if not stats.num_long:
        return rank_with_window(bucketed_df)
    if 2 * stats.rows_in_long > stats.num_rows or not can_broadcast(stats.num_long):
        return rank_distributed(bucketed_df, stats.num_buckets)
    oversized_buckets_df = F.broadcast(
        sizes_df.filter(F.col(NUM_ROWS) > layout.max_chunk_length).select(*group_cols)
    )
    small_df, oversized_df = (
        null_safe_join(bucketed_df, oversized_buckets_df, group_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return rank_with_window(small_df).unionByName(
        rank_distributed(oversized_df, stats.num_long)
    )


@dataclass(frozen=True)
class ChunkedRows:
    """The result of chunking: `num_rows` bucketed rows, each with its `chunk_seq` and its bucket's chunk count."""

    rows: DataFrame
    num_rows: int
    bucket_sizes: DataFrame
    num_buckets: int
    cuts: DataFrame | None


def assign_chunks(
    rows: DataFrame,
    layout: Layout,
    scope: Sequence[str],
    sizes_df: DataFrame | None = None,
) -> ChunkedRows:
    """Split each bucket into consecutive chunks of exactly `layout.max_chunk_length` rows; the last may be smaller.

    Pass `sizes_df` to reuse precomputed bucket sizes.
    """
    chunk_size = layout.max_chunk_length
    group_cols = [*scope, *layout.bucket_names]
    bucketed_df = assign_buckets(rows, layout)
    sizes_df = (
        checkpoint(bucket_sizes(rows, layout, scope)) if sizes_df is None else sizes_df
    )
    stats = _collect_bucket_stats(sizes_df, layout)
    boundaries_df = None
    if not stats.num_long:
        chunked_df = bucketed_df.withColumns(
            {CHUNK_SEQ: F.lit(0).cast("bigint"), BUCKET_CHUNKS: F.lit(1)}
        )
    elif can_broadcast(2 * (stats.rows_in_long // chunk_size + stats.num_long)):
        boundaries_df = find_chunk_boundaries(
            bucketed_df,
            layout,
            group_cols,
            sizes_df.filter(F.col(NUM_ROWS) > chunk_size),
        )
        chunked_df = split_into_chunks(bucketed_df, layout, group_cols, boundaries_df)
    else:
        # Too many boundaries to broadcast, so fall back to ranking the rows. This produces the same chunks.
        ranked_df = number_rows(
            bucketed_df, group_cols, layout.sort_order(), stats.num_buckets
        )
        chunk_exprs = {
            CHUNK_SEQ: f"{POSITION_COL} div {chunk_size}",
            BUCKET_CHUNKS: f"({GROUP_SIZE_COL} - 1) div {chunk_size} + 1",
        }
        chunked_df = ranked_df.withColumns(
            {name: F.expr(expr) for name, expr in chunk_exprs.items()}
        ).drop(POSITION_COL, GROUP_SIZE_COL)
    return ChunkedRows(
        chunked_df, stats.num_rows, sizes_df, stats.num_buckets, boundaries_df
    )


def assign_and_label_chunks(
    rows: DataFrame, layout: Layout, scope: Sequence[str]
) -> tuple[ChunkedRows, DataFrame]:
    """Return the result of `assign_chunks` and a DataFrame with each chunk's `num_rows` and labels.

    A single pass over the keys finds the oversized buckets and labels all the others.
    """
    buckets_df = checkpoint(label_buckets(rows, layout, scope))
    chunked = assign_chunks(rows, layout, scope, buckets_df)
    single_chunk_labels_df = buckets_df.filter(
        F.col(NUM_ROWS) <= layout.max_chunk_length
    ).withColumn(CHUNK_SEQ, F.lit(0))
    chunk_key_cols = [*scope, *layout.bucket_names, CHUNK_SEQ]
    if chunked.cuts is None:
        multi_chunk_labels_df = label_groups(
            chunked.rows.filter(F.col(BUCKET_CHUNKS) > 1), layout, chunk_key_cols
        )
    else:
        label_aggs = label_aggregates(layout, F.col("_label"), F.col("_label"))
        multi_chunk_labels_df = (
            get_boundary_labels(chunked.cuts, layout)
            .groupBy(*chunk_key_cols, NUM_ROWS)
            .agg(*label_aggs)
        )
    return chunked, multi_chunk_labels_df.unionByName(single_chunk_labels_df)


def label_chunks(rows: DataFrame, layout: Layout, scope: Sequence[str]) -> DataFrame:
    """Return each chunk's bucket, `chunk_seq`, `num_rows` and labels, reading only the scope and key columns."""
    _, labels_df = assign_and_label_chunks(
        rows.select(*scope, *map(quoted, layout.keys)), layout, scope
    )
    return labels_df
