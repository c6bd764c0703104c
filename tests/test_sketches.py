"""Tests for sketch accuracy on inputs too large for exact results."""

import pytest
from pyspark.sql import functions as F

from snapdelta import Bucket, Layout
from snapdelta.operators import bloom, sketches, skew
from tests.support import bag, make_df, collect_tuples


def versions(spark):
    id_ranges = {"a": (0, 200_000), "b": (100_000, 400_000), "c": (900_000, 900_010)}
    first_df, *other_dfs = [
        spark.range(*bounds).withColumn("version_ts", F.lit(name))
        for name, bounds in id_ranges.items()
    ]
    return first_df.union(first_df).union(other_dfs[0]).union(other_dfs[1])


def test_profile_counts_rows_and_estimates_cumulative_distinct_rows(spark):
    profile = sorted(collect_tuples(sketches.profile_versions(versions(spark), {})))
    assert [row[1] for row in profile] == [400_000, 300_000, 10]
    assert [row[3] for row in profile] == pytest.approx(
        [200_000, 400_000, 400_010], rel=0.03
    )


def test_estimates_jaccard_similarity_between_versions(spark):
    similarity = {
        (a, b): value
        for a, b, value in collect_tuples(
            sketches.estimate_version_similarity(versions(spark))
        )
    }
    assert similarity == pytest.approx(
        {("a", "b"): 0.25, ("a", "c"): 0, ("b", "c"): 0}, abs=0.02
    )


def test_estimates_range_boundaries_with_hot_key(spark):
    df = spark.range(1_000_000).select(
        F.lit("s").alias("source"), F.greatest("id", F.lit(600_000)).alias("key")
    )
    boundaries = sorted(
        collect_tuples(sketches.estimate_range_boundaries(df, ["key"], ["source"], 4))
    )
    assert [key for *_, key in boundaries] == pytest.approx(
        [600_000, 600_000, 750_000], abs=10_000
    )


def test_finds_hot_buckets_in_high_cardinality_data(spark):
    remainder = F.col("id") % 1000
    key = (
        F.when(remainder < 300, -1)
        .when(remainder < 310, -2)
        .when(remainder < 314, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(500_000).select(F.lit("s").alias("source"), key.alias("key"))
    hot_df = sketches.find_hot_buckets(
        df, Layout("by_key", ("key",), (Bucket("bucket", "key"),)), ["source"], 0.01
    )
    assert {
        bucket: size for _, bucket, size in collect_tuples(hot_df)
    } == pytest.approx({-1: 150_000, -2: 5_000}, abs=1_250)


def test_hot_cells_preserve_coordinates_in_all_quadrants(spark):
    cells = [
        (lat, lng)
        for lat in (-90.0, -0.1, 0.0, 33.3, 90.0)
        for lng in (-180, -1, 0, 180)
    ]
    df = make_df(
        spark,
        [("s", *cell) for cell in cells * 20 + [(1.1, 1)]],
        "source string, band double, meridian int",
    )
    assert bag(
        sketches.find_hot_cells(df, "band", "meridian", ["source"], 0.01)
    ) == bag(("s", *cell, 20) for cell in cells)


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    blocks_df = bloom.build_bloom_filter(spark.range(200_000))
    assert blocks_df.count() <= 200_000 / 30
    absent_df = bloom.find_definitely_absent_rows(
        spark.range(100_000, 300_000), blocks_df
    )
    min_id, num_absent = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 200_000 and num_absent >= 99_700
    assert (
        bloom.find_definitely_absent_rows(
            spark.range(5), bloom.build_bloom_filter(spark.range(0))
        ).count()
        == 5
    )
