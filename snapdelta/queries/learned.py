"""Buckets, layouts and forecasts learned from the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import VERSION
from snapdelta.learning import centres, change_model
from snapdelta.learning.change_model import CHANGED
from snapdelta.learning.workload_layout import learn_boxes
from snapdelta.operators.history import list_versions
from snapdelta.queries.tables import read_current_air, read_weather_deliveries
from snapdelta.scratch import new_folder, checkpoint
from snapdelta.sources.readers import read_table


def learn_spatial_buckets(
    spark: SparkSession, data_dir: str, num_centres: int = 16
) -> DataFrame:
    """Fit and save bucket centroids for the air coordinates, and assign each position to its nearest centroid.

    The saved centroids keep bucketing consistent for later versions. Returns one row per distinct position.
    """
    positions_df = checkpoint(
        centres.count_positions(read_table(spark, data_dir, "air_daily"))
    )
    centroids_df = centres.fit_centroids(positions_df, num_centres)
    output_dir = new_folder(spark, "centres")
    centroids_df.coalesce(1).write.parquet(output_dir)
    return centres.assign_nearest_centroid(positions_df, centroids_df)


def predict_chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual changes per (station, month) for the latest weather delivery.

    The model is trained only on earlier deliveries and then saved.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    versions = list_versions(deliveries_df)
    labeled_df = checkpoint(
        change_model.label_chunk_changes(deliveries_df, versions, "station").filter(
            F.col(VERSION).isin(versions[:-1])
        )
    )
    is_holdout = F.col(VERSION).isin(versions[-2:-1])
    features_df = change_model.add_features(
        labeled_df.withColumn(CHANGED, F.when(~is_holdout, F.col(CHANGED))), "station"
    )

    model = change_model.train_change_model(features_df)
    model.save(new_folder(spark, "change-model"))
    predictions_df = change_model.predict_changes(
        model, features_df.filter(is_holdout), "station"
    )
    return predictions_df.join(
        labeled_df.filter(is_holdout).select("station", "month", CHANGED),
        ["station", "month"],
    )


def learn_layout_from_requests(
    spark: SparkSession, data_dir: str, before: str = "2020-03-15", max_chunks: int = 64
) -> DataFrame:
    """Learn a layout per air source that reduces rows scanned, based on the requests made prior to `before`.

    Frequently queried regions and date ranges get their own small bounding boxes. Returns one row per box, with
    its size and bounds.
    """
    requests_df = read_table(spark, data_dir, "read_requests")
    past_requests_df = requests_df.filter(
        F.col("requested_at") < F.lit(before).cast("timestamp_ntz")
    )
    return learn_boxes(read_current_air(spark, data_dir), past_requests_df, max_chunks)
