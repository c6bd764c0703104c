"""Bin-pack small adjacent buckets into files with a target row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS
from snapdelta.layout import Layout
from snapdelta.operators.ordering import (
    POSITION_COL,
    number_rows,
    with_prefix_aggregates,
)
from snapdelta.operators.skew import Measure, null_safe_join


def pack_buckets(
    bucket_sizes_df: DataFrame,
    layout: Layout,
    scope_cols: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Assign each bucket a 0-based `file_no`, without gaps, following the layout's bucket order.

    Greedy packing would be sequential. Instead, a prefix sum gives each bucket a row offset, and buckets that
    start in the same interval of 3/4 * `rows_per_file` share a file. The last of them gets its own file if it
    would overflow the shared one. As a result, only single-bucket files can exceed `rows_per_file`, and R rows
    need at most 1 + 8R / (3 * rows_per_file) files.
    """
    stride = -(-3 * rows_per_file // 4)
    order_by = layout.ordered(*layout.bucket_names)
    offsets_df = with_prefix_aggregates(
        bucket_sizes_df, scope_cols, order_by, _start=Measure(F.sum, F.col(NUM_ROWS))
    ).fillna({"_start": 0})

    interval_index = F.expr(f"_start div {stride}")
    is_overflow = (
        F.col("_start") + F.col(NUM_ROWS) > interval_index * stride + rows_per_file
    )
    bucket_slots_df = offsets_df.withColumn(
        "_slot", 2 * interval_index + is_overflow.cast("int")
    ).drop("_start")

    numbered_slots_df = number_rows(
        bucket_slots_df.select(*scope_cols, "_slot").distinct(),
        scope_cols,
        [F.asc("_slot")],
    )
    file_numbers_df = numbered_slots_df.select(
        *scope_cols, "_slot", F.col(POSITION_COL).alias("file_no")
    )
    return null_safe_join(
        bucket_slots_df, file_numbers_df, [*scope_cols, "_slot"]
    ).drop("_slot")
