"""Exact statistics on how a layout would partition a table, for choosing key functions and chunk lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS
from snapdelta.functions.geogrid import grid_column, grid_row
from snapdelta.layout import Bucket, Layout
from snapdelta.operators.chunks import bucket_sizes, is_null_or_nan


def profile_bucket_skew(
    rows: DataFrame, layout: Layout, scope: Sequence[str]
) -> DataFrame:
    """Return the min, median, p99 and max bucket size per scope, along with the largest bucket's key.

    The percentiles are exact and computed from a histogram of bucket sizes. N rows produce at most
    sqrt(2N) distinct sizes, so the window stays small regardless of the number of buckets.
    """
    bucket_key = F.struct(*layout.bucket_names)
    histogram = (
        bucket_sizes(rows, layout, scope)
        .groupBy(*scope, F.col(NUM_ROWS).alias("_size"))
        .agg(F.count("*").alias("_buckets"), F.min(bucket_key).alias("_bucket"))
    )
    scope_window = Window.partitionBy(*scope)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("_buckets").over(scope_window.orderBy("_size")),
            "_all": F.sum("_buckets").over(scope_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("_up_to") >= percent * F.col("_all"), F.col("_size"))
        )

    report = cumulative.groupBy(*scope).agg(
        F.sum("_buckets").alias("n_buckets"),
        F.sum(F.col("_buckets") * F.col("_size")).alias(NUM_ROWS),
        F.min("_size").alias("min_rows"),
        percentile(50).alias("median_rows"),
        percentile(99).alias("p99_rows"),
        F.max("_size").alias("max_rows"),
        F.max_by("_bucket", "_size").alias("_largest"),
    )
    return report.select("*", "_largest.*").drop("_largest")


def evaluate_bucketings(
    rows: DataFrame, bucketings: Sequence[Sequence[Bucket]]
) -> DataFrame:
    """Compute `num_rows`, `n_buckets` and `max_bucket_rows` for several bucketings in a single scan.

    `bucketing` is the zero-based index into `bucketings`. Each bucketing skips rows with a null or NaN in
    any of its own keys, and a bucketing with no remaining rows is omitted.
    """
    buckets = list(
        dict.fromkeys(bucket for bucketing in bucketings for bucket in bucketing)
    )
    aliases = {bucket: f"_bucket_{index}" for index, bucket in enumerate(buckets)}
    bucket_values = rows.select(
        *[
            F.when(~is_null_or_nan(rows, b.key), b.value()).alias(name)
            for b, name in aliases.items()
        ]
    )

    def build_bucketing_struct(index: int, bucketing: Sequence[Bucket]) -> Column:
        has_all_keys = F.lit(True)
        for bucket in bucketing:
            has_all_keys &= F.col(aliases[bucket]).isNotNull()
        values = [
            F.when(F.lit(bucket in bucketing), F.col(name)).alias(name)
            for bucket, name in aliases.items()
        ]
        return F.struct(
            F.lit(index).alias("bucketing"), has_all_keys.alias("_placed"), *values
        )

    return (
        bucket_values.select(
            F.inline(
                F.array(
                    *[
                        build_bucketing_struct(index, bucketing)
                        for index, bucketing in enumerate(bucketings)
                    ]
                )
            )
        )
        .filter("_placed")
        .groupBy("bucketing", *aliases.values())
        .agg(F.count("*").alias("_size"))
        .groupBy("bucketing")
        .agg(
            F.sum("_size").alias(NUM_ROWS),
            F.count("*").alias("n_buckets"),
            F.max("_size").alias("max_bucket_rows"),
        )
    )


def build_adaptive_grid(
    rows: DataFrame, scope: Sequence[str], max_rows: int, max_depth: int = 16
) -> DataFrame:
    """Build a quadtree, splitting cells until none exceeds `max_rows` rows or `max_depth` (at most 31) is reached.

    Returns the non-empty leaf cells: `path` (one digit per split: 2 for north plus 1 for east),
    `depth`, `num_rows` and whether the cell is still `oversized`. No iteration is needed: rows are counted
    once at the maximum depth and rolled up to all ancestors, and a cell is a leaf if its parent exceeds
    `max_rows` and it is not split itself.
    """
    row_index = grid_row(F.col("latitude"), max_depth)
    col_index = grid_column(F.col("longitude"), max_depth)
    finest_cells = rows.groupBy(
        *scope, row_index.alias("_north"), col_index.alias("_east")
    ).agg(F.count("*").alias(NUM_ROWS))

    def spread_bits(index_col: str) -> Column:
        return F.conv(F.bin(index_col), 4, 10).cast("bigint")

    full_path = F.lpad(
        F.conv(
            (2 * spread_bits("_north") + spread_bits("_east")).cast("string"), 10, 4
        ),
        max_depth,
        "0",
    )
    cells = (
        finest_cells.withColumn("_full_path", full_path)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
        .groupBy(*scope, F.left("_full_path", "depth").alias("path"), "depth")
        .agg(F.sum(NUM_ROWS).alias(NUM_ROWS))
    )
    depth = F.col("depth")
    is_oversized = F.col(NUM_ROWS) > max_rows
    sibling_window = Window.partitionBy(*scope, depth, F.left("path", depth - 1))
    return (
        cells.withColumn(
            "_exists", (depth == 0) | (F.sum(NUM_ROWS).over(sibling_window) > max_rows)
        )
        .filter(F.col("_exists") & (~is_oversized | (depth == max_depth)))
        .select(*cells.columns, is_oversized.alias("oversized"))
    )
