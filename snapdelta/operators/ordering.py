"""Row numbers and running aggregates over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows instead, so that
a large group spans many partitions, and then propagate one small subtotal per partition to the later ones.
The partitions are checkpointed because range boundaries are sampled and every consumer must see the same ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.operators.skew import Measure, can_broadcast, null_safe_join
from snapdelta.scratch import checkpoint

POSITION_COL = "position"
GROUP_SIZE_COL = "group_size"

_SOURCE_PARTITION_COL = "_origin"
_SLICE_COL = "_slice"
_ROW_ID_COL = "_row_id"
_CARRY_COL = "_carried"


def range_partition(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition rows by `group_cols` and `order_by`, splitting even large runs of identical rows.

    Ties are broken by source partition ID. Unlike a random salt, this is deterministic when a retried
    task reads its rows in a different order.
    """
    salted_df = rows.withColumn(_SOURCE_PARTITION_COL, F.spark_partition_id())
    return salted_df.repartitionByRange(
        *group_cols, *order_by, _SOURCE_PARTITION_COL
    ).drop(_SOURCE_PARTITION_COL)


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    num_groups: int | None = None,
) -> DataFrame:
    """Add each row's 0-based `position` within its group, sorted by `order_by`, and the `group_size`.

    Tied rows get distinct positions. Passing a small `num_groups` enables a broadcast join, avoiding a shuffle.
    """
    sorted_df = checkpoint(
        range_partition(rows, group_cols, order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _ROW_ID_COL: F.monotonically_increasing_id(),
            }
        )
    )
    # Row IDs are consecutive within a partition, so one offset per group and partition converts them to positions.
    id_ranges_df = sorted_df.groupBy(*group_cols, _SLICE_COL).agg(
        F.count("*").alias("_length"), F.min(_ROW_ID_COL).alias("_start")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_length").over(group_window.orderBy(_SLICE_COL)) - F.col(
        "_length"
    )
    offsets_df = id_ranges_df.select(
        *group_cols,
        _SLICE_COL,
        (preceding_count - F.col("_start")).alias("_shift"),
        F.sum("_length").over(group_window).alias(GROUP_SIZE_COL),
    )
    if can_broadcast(num_groups):
        offsets_df = F.broadcast(offsets_df)
    return (
        null_safe_join(sorted_df, offsets_df, [*group_cols, _SLICE_COL])
        .withColumn(POSITION_COL, F.col(_ROW_ID_COL) + F.col("_shift"))
        .drop(_SLICE_COL, _ROW_ID_COL, "_shift")
    )


def with_prefix_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    num_rows: int | None = None,
    **measures: Measure
) -> DataFrame:
    """Add running aggregates over all preceding rows in each group; null for the group's first row.

    Passing `num_rows` skips range partitioning if all rows fit in a single partition.
    """
    values_df = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )

    def build_prefix_exprs(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: measure.combine(F.col(name)).over(preceding_window)
            for name, measure in measures.items()
        }

    if can_broadcast(num_rows):
        return values_df.withColumns(
            build_prefix_exprs(Window.partitionBy(*group_cols).orderBy(*order_by))
        )

    partitioned_df = checkpoint(
        range_partition(values_df, group_cols, order_by).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    # Prepend a carry row to each later partition of a group, holding the aggregates of its preceding partitions.
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COL)
    carry_df = (
        partitioned_df.groupBy(*group_cols, _SLICE_COL)
        .agg(
            *[
                measure.combine(F.col(name)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .withColumns(
            {
                **build_prefix_exprs(group_window),
                _CARRY_COL: F.row_number().over(group_window) > 1,
            }
        )
        .filter(_CARRY_COL)
    )
    partition_window = Window.partitionBy(*group_cols, _SLICE_COL).orderBy(
        F.desc(_CARRY_COL), *order_by
    )
    return (
        partitioned_df.withColumn(_CARRY_COL, F.lit(False))
        .unionByName(carry_df, allowMissingColumns=True)
        .withColumns(build_prefix_exprs(partition_window))
        .filter(~F.col(_CARRY_COL))
        .drop(_SLICE_COL, _CARRY_COL)
    )
