"""Approximate statistics and samples that avoid the cost of a full diff or sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import SOURCE
from snapdelta.operators import bloom, sketches
from snapdelta.operators.chunks import assign_buckets, drop_missing_keys
from snapdelta.operators.sampling import sample_buckets
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    BY_CELL,
    KEYS,
    SPACE_FIRST,
    read_current_air,
    read_air_delivery,
    read_air_versions,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table


def approx_version_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct row, distinct station and cumulative distinct row counts for each weather version.

    The estimates are usually within 2% and do not require shuffling the input rows.
    """
    deliveries_df = read_table(spark, data_dir, "weather_daily")
    return sketches.profile_versions(
        deliveries_df, {"distinct_stations": F.col("station")}
    )


def approx_version_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise similarity of weather versions, to choose between storing a diff and a full snapshot.

    `similarity` is the approximate Jaccard index (intersection over union) of the two versions' rows.
    """
    return sketches.estimate_version_similarity(
        drop_missing_keys(read_weather_deliveries(spark, data_dir), KEYS)
    )


def approx_chunk_boundaries(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Estimate the boundary keys that split each air source into ranges of roughly equal size.

    The rank error is within 1% of the row count, which is enough to plan range partitioning without a full sort.
    """
    return sketches.estimate_range_boundaries(
        drop_missing_keys(read_air_delivery(spark, data_dir), KEYS),
        KEYS,
        [SOURCE],
        num_ranges,
    )


def approx_hot_cells(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the grid cells that contain at least `share` of an air source's rows.

    The buckets for these cells will need splitting. `est_rows` may be off by up to `share / 4` of the source's rows.
    """
    bucketed_df = assign_buckets(read_air_delivery(spark, data_dir), BY_CELL)
    return sketches.find_hot_cells(bucketed_df, *BY_CELL.bucket_names, [SOURCE], share)


def approx_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the current air version and use it to find new rows in the delivery.

    Every returned row is new. Bloom filter false positives cause about 0.1% of new rows to be missed.
    """
    current_df, delivery_df = read_air_versions(spark, data_dir)
    filter_dir = new_folder(spark, "bloom-filter")
    bloom.build_bloom_filter(current_df).write.parquet(filter_dir)
    return bloom.find_definitely_absent_rows(
        delivery_df, spark.read.parquet(filter_dir)
    )


def sample_chunk_previews(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return a deterministic sample of rows from each bucket of the current air version.

    Selecting the rows with the smallest superkeys keeps an unchanged bucket's sample stable across versions.
    """
    return sample_buckets(
        read_current_air(spark, data_dir), SPACE_FIRST, [SOURCE], size
    )


SAMPLE_CHUNK_PREVIEWS_SQL = f"""
SELECT DISTINCT source, {sql.BUCKET_COLUMNS},
    (dense_rank() OVER (PARTITION BY source, {sql.BUCKET_COLUMNS} ORDER BY {sql.AIR_SUPERKEY}))::INT AS sample_no,
    {sql.AIR_COLUMNS}
FROM {sql.with_buckets("air_canon")} QUALIFY sample_no <= 3
"""
