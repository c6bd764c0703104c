"""Approximate statistics from sketches and samples whose size does not grow with the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, VERSION
from snapdelta.functions.hashing import row_hash
from snapdelta.layout import Layout
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import materialize_and_count

# 2**14 registers or entries per sketch give a standard error of about 0.8 percent.
SKETCH_PRECISION = 14

# With this many sampled keys, the rank error exceeds 1 percent in fewer than 1 in 10**8 runs.
BOUNDARY_SAMPLE_ROWS = 100_000


def profile_versions(rows: DataFrame, entities: Mapping[str, Column]) -> DataFrame:
    """Compute exact `num_rows` and HyperLogLog distinct counts of rows and of each of `entities`, per version.

    `distinct_rows_so_far` is cumulative over the version and all earlier ones. It is a union of their
    sketches, so the window holds one sketch per version.
    """
    content_hash = row_hash([name for name in rows.columns if name != VERSION])
    sketches = rows.groupBy(VERSION).agg(
        F.count("*").alias(NUM_ROWS),
        F.hll_sketch_agg(content_hash, SKETCH_PRECISION).alias("_rows"),
        *[
            F.hll_sketch_agg(entity, SKETCH_PRECISION).alias(name)
            for name, entity in entities.items()
        ],
    )
    cumulative_sketch = F.hll_union_agg("_rows").over(Window.orderBy(VERSION))
    return sketches.select(
        VERSION,
        NUM_ROWS,
        F.hll_sketch_estimate("_rows").alias("distinct_rows"),
        *[F.hll_sketch_estimate(name).alias(name) for name in entities],
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_rows_so_far"),
    )


def estimate_version_similarity(rows: DataFrame) -> DataFrame:
    """Estimate the Jaccard `similarity` of the row sets of each pair of versions, using one theta sketch per version."""
    content_hash = row_hash([name for name in rows.columns if name != VERSION])
    sketches = (
        rows.groupBy(VERSION)
        .agg(F.theta_sketch_agg(content_hash, SKETCH_PRECISION).alias("_sketch"))
        .withColumn("_number", F.row_number().over(Window.orderBy(VERSION)))
    )
    older = sketches.select(
        F.col(VERSION).alias("version_a"), F.col("_sketch").alias("_a"), "_number"
    )
    newer = sketches.select(
        F.col(VERSION).alias("version_b"),
        F.col("_sketch").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.col("_number") - 1)).alias("_number"),
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("_a", "_b", SKETCH_PRECISION + 1)
    )
    return older.join(newer, "_number").select(
        "version_a",
        "version_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"),
    )


def estimate_range_boundaries(
    rows: DataFrame, keys: Sequence[str], scope: Sequence[str], num_ranges: int
) -> DataFrame:
    """Estimate the boundary keys that split each scope into `num_ranges` equal ranges, within 1 percent rank error.

    Quantile sketches support only numeric values, so composite keys are ranked in a fixed-size uniform sample.
    """
    scope_sizes, num_scopes = materialize_and_count(
        rows.groupBy(*scope).agg(F.count("*").alias(NUM_ROWS))
    )
    with_random = rows.select(*scope, *keys, F.rand(seed=0).alias("_draw"))
    sample = lookup_join(
        with_random,
        scope_sizes,
        scope,
        spread_by=keys,
        how="inner",
        num_facts=num_scopes,
    ).filter(F.col("_draw") * F.col(NUM_ROWS) < BOUNDARY_SAMPLE_ROWS)
    scope_window = Window.partitionBy(*scope)
    ranked = sample.select(
        *scope,
        *keys,
        F.row_number().over(scope_window.orderBy(*keys)).alias("_rank"),
        F.count("*").over(scope_window).alias("_all"),
    )
    # Boundary i is the first sampled key whose cumulative fraction of the sample reaches i / num_ranges.
    first_boundary = F.expr(f"(_rank - 1L) * {num_ranges} div _all + 1")
    last_boundary = F.least(
        F.expr(f"_rank * {num_ranges}L div _all"), F.lit(num_ranges - 1)
    )
    return ranked.filter(first_boundary <= last_boundary).select(
        *scope,
        F.explode(
            F.sequence(first_boundary.cast("int"), last_boundary.cast("int"))
        ).alias("boundary_no"),
        *keys,
    )


def _find_frequent_items(
    rows: DataFrame, item: Column, scope: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each numeric or string `_item` found in at least `min_fraction` of its scope's rows, with `est_rows`."""
    max_items_tracked = int(32 / min_fraction)
    top_k = int(2 / min_fraction)
    sketch = F.call_function(
        "approx_top_k", item, F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        rows.groupBy(*scope)
        .agg(sketch.alias("_frequent"), F.count("*").alias(NUM_ROWS))
        .select(*scope, NUM_ROWS, F.inline("_frequent").alias("_item", "est_rows"))
        .filter(F.col("est_rows") >= 0.75 * min_fraction * F.col(NUM_ROWS))
    )


def find_hot_buckets(
    rows: DataFrame, layout: Layout, scope: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the buckets of any layout that hold at least `min_fraction` of their scope's rows, with `est_rows`.

    A frequent-items sketch keeps the error below a quarter of that threshold, so no hot bucket is missed and
    none below half the threshold is reported.
    """
    bucketed = assign_buckets(rows, layout).withColumn(
        "_bucket", F.struct(*layout.bucket_names)
    )
    bucket_key = F.from_json("_item", bucketed.schema["_bucket"].dataType)
    return _find_frequent_items(
        bucketed, F.to_json("_bucket"), scope, min_fraction
    ).select(*scope, F.inline(F.array(bucket_key)), "est_rows")


def find_hot_cells(
    bucketed: DataFrame,
    lat_band_col: str,
    meridian_col: str,
    scope: Sequence[str],
    min_fraction: float,
) -> DataFrame:
    """Like `find_hot_buckets`, for (latitude band, meridian) cells. Each cell is packed into a bigint for the sketch."""
    lat_tenths = F.rint(F.col(lat_band_col) * 10).cast("bigint")
    cell_id = F.shiftleft(lat_tenths, 32).bitwiseOR(
        F.col(meridian_col).cast("bigint").bitwiseAND(0xFFFFFFFF)
    )
    return _find_frequent_items(bucketed, cell_id, scope, min_fraction).select(
        *scope,
        (F.shiftright("_item", 32) / 10).alias(lat_band_col),
        F.shiftright(F.shiftleft("_item", 32), 32).cast("int").alias(meridian_col),
        "est_rows",
    )
