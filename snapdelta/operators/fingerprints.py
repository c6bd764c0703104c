"""Compare chunks by content fingerprint, shuffling one narrow row per chunk instead of its data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, VERSION
from snapdelta.functions.hashing import ROW_FINGERPRINT, row_fingerprint
from snapdelta.layout import Layout
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.diff import require_same_schema
from snapdelta.operators.history import version_number

FINGERPRINT_COL = "fingerprint"
STATUS_COL = "status"

# Summing 22-bit hash segments avoids bigint overflow for buckets of up to two trillion rows.
_HASH_SEGMENT_BITS = 22
_HASH_SUM_EXPRS = {
    f"{name}_from_bit_{start}": f"sum(shiftrightunsigned({name}, {start}) & {2**_HASH_SEGMENT_BITS - 1})"
    for name in ROW_FINGERPRINT
    for start in range(0, 64, _HASH_SEGMENT_BITS)
}


def _sum_hashes_by_bucket(
    rows: DataFrame, layout: Layout, scope_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count and the sum of each row fingerprint segment per bucket.

    Sums are order-independent but sensitive to duplicates. They support map-side aggregation and are
    additive across buckets.
    """
    bucket_cols = [*scope_cols, *layout.bucket_names]
    return (
        assign_buckets(rows, layout)
        .select(
            *bucket_cols,
            *row_fingerprint([name for name in rows.columns if name not in scope_cols]),
        )
        .groupBy(*bucket_cols)
        .agg(
            F.count("*").alias(NUM_ROWS),
            *[F.expr(f"{sql} AS {name}") for name, sql in _HASH_SUM_EXPRS.items()],
        )
    )


def fingerprint_buckets(
    rows: DataFrame, layout: Layout, scope_cols: Sequence[str]
) -> DataFrame:
    """Compute `num_rows` and a `fingerprint` per bucket. Equal multisets of rows have equal fingerprints."""
    fingerprint = F.md5(F.concat_ws(":", NUM_ROWS, *_HASH_SUM_EXPRS))
    return (
        _sum_hashes_by_bucket(rows, layout, scope_cols)
        .withColumn(FINGERPRINT_COL, fingerprint)
        .drop(*_HASH_SUM_EXPRS)
    )


def fingerprint_versions(
    rows: DataFrame, layout: Layout, stamps: Sequence[str]
) -> DataFrame:
    """Fingerprint each version's buckets; `same_as_previous` flags those unchanged since the previous version."""
    version_num = version_number(stamps)
    content_window = Window.partitionBy(*layout.bucket_names, FINGERPRINT_COL).orderBy(
        VERSION
    )
    is_unchanged = F.lag(version_num).over(content_window).eqNullSafe(version_num - 1)
    return fingerprint_buckets(rows, layout, [VERSION]).withColumn(
        "same_as_previous", is_unchanged
    )


def compare_buckets(
    old_df: DataFrame, new_df: DataFrame, layout: Layout, scope_cols: Sequence[str]
) -> DataFrame:
    """Return the `status` (new, removed, unchanged or changed) and new `num_rows` of each bucket in either version."""
    require_same_schema(old_df.schema, new_df.schema)
    join_keys = [*scope_cols, *layout.bucket_names]
    old_fingerprints_df = fingerprint_buckets(old_df, layout, scope_cols).select(
        *join_keys, F.col(FINGERPRINT_COL).alias("_before")
    )
    status = (
        F.when(F.col("_before").isNull(), "new")
        .when(F.col(FINGERPRINT_COL).isNull(), "removed")
        .when(F.col(FINGERPRINT_COL) == F.col("_before"), "unchanged")
        .otherwise("changed")
    )
    return (
        fingerprint_buckets(new_df, layout, scope_cols)
        .join(old_fingerprints_df, join_keys, "full")
        .select(
            *join_keys,
            status.alias(STATUS_COL),
            F.coalesce(NUM_ROWS, F.lit(0)).alias(NUM_ROWS),
        )
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame, layout: Layout) -> bool:
    """Return whether row counts and fingerprints match, considering only rows that are valid for the layout."""
    unbucketed_layout = replace(layout, buckets=())
    return (
        fingerprint_buckets(left_df, unbucketed_layout, []).first()
        == fingerprint_buckets(right_df, unbucketed_layout, []).first()
    )


def count_reuse_by_version(
    rows: DataFrame, layout: Layout, bucketings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the chunks and rows already stored by an earlier version, per bucketing scheme and version.

    Each scheme lists a subset of the layout's bucket columns. Rows are hashed once at the finest
    granularity, and the hash sums are rolled up to the coarser chunks.
    """
    grouping_sets = [
        F.struct(
            F.lit(bucketing).alias("bucketing"),
            *[
                F.when(F.lit(name in bucket_cols), F.col(name)).alias(name)
                for name in layout.bucket_names
            ],
        )
        for bucketing, bucket_cols in bucketings.items()
    ]
    chunk_cols = ["bucketing", *layout.bucket_names]
    content_cols = [NUM_ROWS, *_HASH_SUM_EXPRS]
    chunks_df = (
        _sum_hashes_by_bucket(rows, layout, [VERSION])
        .select(VERSION, *content_cols, F.inline(F.array(*grouping_sets)))
        .groupBy(*chunk_cols, VERSION)
        .agg(*[F.sum(name).alias(name) for name in content_cols])
    )
    is_reused = (
        F.row_number().over(
            Window.partitionBy(*chunk_cols, *content_cols).orderBy(VERSION)
        )
        > 1
    )
    return (
        chunks_df.withColumn("_reused", is_reused)
        .groupBy("bucketing", VERSION)
        .agg(
            F.count("*").alias("n_chunks"),
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            F.count_if("_reused").alias("reused_chunks"),
            F.sum(F.when(F.col("_reused"), F.col(NUM_ROWS)).otherwise(0)).alias(
                "reused_rows"
            ),
        )
    )
