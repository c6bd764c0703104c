"""Bucketing by k-means clustering of row coordinates, as an alternative to the fixed grid."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS
from snapdelta.operators.chunks import drop_missing_keys
from snapdelta.session import collect_metadata
from snapdelta.sources.readers import create_local_dataframe

COORDINATE_COLUMNS = ("latitude", "longitude")
CENTROID_SCHEMA = "bucket_no int, centre_latitude double, centre_longitude double"

MAX_CENTROIDS = 1_000


def count_positions(rows: DataFrame) -> DataFrame:
    """Aggregate rows into one point per position, weighted by `num_rows`. Missing coordinates are dropped."""
    return (
        drop_missing_keys(rows, COORDINATE_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.count("*").alias(NUM_ROWS))
    )


def fit_centroids(
    positions_df: DataFrame, num_centroids: int, seed: int = 0
) -> DataFrame:
    """Fit up to `num_centroids` (must be at least 2) k-means centroids, weighting each position by its row count."""
    centroids = []
    if not positions_df.isEmpty():
        points_df = positions_df.select(
            array_to_vector(F.array(*COORDINATE_COLUMNS)).alias("features"), NUM_ROWS
        )
        model = KMeans(
            k=num_centroids, weightCol=NUM_ROWS, seed=seed, maxIter=50, tol=0.01
        ).fit(points_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return create_local_dataframe(
        positions_df.sparkSession,
        [(i, *coords) for i, coords in enumerate(centroids)],
        CENTROID_SCHEMA,
    )


def assign_nearest_centroid(rows: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the nearest centroid's columns to every row. Centroids are inlined as literals to avoid a join."""
    candidates = [
        F.struct(
            (
                (F.col("latitude") - latitude) ** 2
                + (F.col("longitude") - longitude) ** 2
            ).alias("_distance"),
            *[
                F.lit(value).alias(name)
                for name, value in zip(
                    centroids_df.columns, (bucket_no, latitude, longitude)
                )
            ],
        )
        for bucket_no, latitude, longitude in collect_metadata(
            centroids_df, MAX_CENTROIDS, "centres"
        )
    ]
    nearest = F.array_min(
        F.array(*candidates).cast(f"array<struct<_distance double, {CENTROID_SCHEMA}>>")
    )
    return (
        rows.withColumn("_nearest", nearest)
        .select("*", "_nearest.*")
        .drop("_nearest", "_distance")
    )
