"""Tests for learned buckets, layouts and change predictions on small tables with known optimal results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from snapdelta.learning import centres, change_model
from snapdelta.learning.workload_layout import learn_boxes
from tests.support import NAN, REQUEST_SCHEMA, make_df, collect_tuples


def test_centroids_are_weighted_means_of_well_separated_clusters(spark):
    points = [(0.0, 0.0)] * 3 + [
        (0.0, 4.0),
        (90.0, -180.0),
        (-60.0, 100.0),
        (NAN, 1.0),
        (1.0, None),
    ]
    positions_df = centres.count_positions(
        make_df(spark, points, "latitude double, longitude double")
    )
    assignments_df = centres.assign_nearest_centroid(
        positions_df, centres.fit_centroids(positions_df, 3)
    )
    assert sorted(collect_tuples(assignments_df)) == [
        (-60.0, 100.0, 1, 0, -60.0, 100.0),
        (0.0, 0.0, 3, 1, 0.0, 1.0),
        (0.0, 4.0, 1, 1, 0.0, 1.0),
        (90.0, -180.0, 1, 2, 90.0, -180.0),
    ]


def test_learned_layout_isolates_frequently_queried_site(spark):
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(10)]
    rows = [
        ("a", float(latitude), 5.0, day) for latitude in range(9) for day in days
    ] + [("b", 0.0, 0.0, days[0])] * 3
    hot_site_requests = [
        (request_id, "a", 4.0, 4.0, None, None, None, None)
        for request_id in range(2000)
    ]
    invalid_requests = [
        (-1, "a", NAN, *[None] * 5),
        (-2, "a", 8.0, 0.0, *[None] * 4),
        (-3, "nobody", *[None] * 6),
    ]
    boxes_df = learn_boxes(
        make_df(
            spark, rows, "source string, latitude double, longitude double, date date"
        ),
        make_df(spark, hot_site_requests + invalid_requests, REQUEST_SCHEMA),
        max_chunks=3,
    )
    actual = sorted(
        collect_tuples(
            boxes_df.select("source", "min_latitude", "max_latitude", "num_rows")
        )
    )
    assert actual == [
        ("a", 0.0, 3.0, 40),
        ("a", 4.0, 4.0, 10),
        ("a", 5.0, 8.0, 40),
        ("b", 0.0, 0.0, 3),
    ]


def test_predicts_changes_for_stations_updated_in_every_version(spark):
    versions = [f"20200{month}01-000000" for month in range(1, 6)]
    rows = [
        (
            version_ts,
            f"{station_type} {station_no}",
            day,
            float(version_index) if station_type == "restless" else NAN,
        )
        for version_index, version_ts in enumerate(versions)
        for station_type in ("restless", "calm")
        for station_no in range(5)
        for day in (None, *[date(2019, month, 1) for month in range(1, 5)])
    ]
    # A duplicate row must not count as a change.
    history_df = make_df(
        spark,
        [*rows, rows[-1]],
        "version_ts string, station string, date date, value double",
    )
    features_df = change_model.add_features(
        change_model.label_chunk_changes(history_df, versions, "station"), "station"
    )
    latest_df = features_df.filter(F.col("version_ts") == versions[-1])
    predictions = collect_tuples(
        change_model.predict_changes(
            change_model.train_change_model(features_df), latest_df, "station"
        )
    )

    assert len(predictions) == 40
    for station, _, probability in predictions:
        assert probability == pytest.approx(
            float(station.startswith("restless")), abs=0.05
        )
