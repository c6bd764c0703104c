"""Invariant tests for built-in jobs that have more than one valid result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from snapdelta.queries import (
    chunk_files,
    estimates,
    history,
    layouts,
    learned,
    preparation,
    store_upkeep,
)
from snapdelta.queries import sql_parts as sql
from tests.result_types import run_job
from tests.support import bag, collect_tuples

BUCKETED_AIR_SQL = sql.with_buckets(sql.AIR_DELIVERY)
BUCKETED_WEATHER_SQL = sql.with_buckets(sql.WEATHER_DELIVERIES)


def group_rows(rows, width=1):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if width == 1 else row[:width]].append(row[width:])
    return groups


def test_safe_row_keys_are_unique_per_distinct_row(spark, duck, data_dir):
    rows = collect_tuples(run_job(preparation.safe_row_keys, spark, data_dir))
    expected = duck.sql(
        f"SELECT *, count(*) FROM {sql.AIR_DELIVERY} GROUP BY ALL"
    ).fetchall()
    assert bag(row[:-1] for row in rows) == bag(expected)
    assert len({row[-1] for row in rows}) == len(rows)
    assert {len(row[-1]) for row in rows} == {64}


def test_rows_are_numbered_in_key_order_without_gaps(spark, duck, data_dir):
    rows = collect_tuples(run_job(layouts.chunk_row_order, spark, data_dir))
    expected = duck.sql(
        f"SELECT source, {sql.BUCKET_COLUMNS}, {sql.SPACE_KEYS}, site_num, mean_value FROM {BUCKETED_AIR_SQL}"
    )
    assert bag(row[:4] + row[5:] for row in rows) == bag(expected.fetchall())
    for bucket_rows in group_rows(rows, 4).values():
        bucket_rows.sort(key=lambda row: row[0])
        assert [row[0] for row in bucket_rows] == list(range(1, len(bucket_rows) + 1))
        assert all(prev[1:4] >= curr[1:4] for prev, curr in pairwise(bucket_rows))


def test_small_buckets_are_packed_into_few_files(spark, duck, data_dir):
    rows = collect_tuples(run_job(layouts.pack_small_chunks, spark, data_dir))
    expected = duck.sql(
        f"SELECT source, {sql.BUCKET_COLUMNS}, count(*) FROM {BUCKETED_AIR_SQL} GROUP BY ALL"
    ).fetchall()
    assert bag(row[:-1] for row in rows) == bag(expected)
    for buckets in group_rows(rows).values():
        file_ids = [row[-1] for row in sorted(buckets, reverse=True)]
        assert file_ids[0] == 0 and all(
            curr - prev in (0, 1) for prev, curr in pairwise(file_ids)
        )
        sizes_by_file = group_rows((row[-1], row[-2]) for row in buckets)
        assert all(
            len(sizes) == 1 or sum(size for (size,) in sizes) <= 1000
            for sizes in sizes_by_file.values()
        )
        assert len(sizes_by_file) <= 1 + sum(row[-2] for row in buckets) / 375


def test_write_parquet_chunks_preserves_rows_and_overwrites_previous_output(
    spark, duck, data_dir, tmp_path
):
    run_job(chunk_files.write_parquet_chunks, spark, data_dir, str(tmp_path))
    rows = collect_tuples(
        run_job(chunk_files.write_parquet_chunks, spark, data_dir, str(tmp_path))
    )
    assert bag(row[:-1] for row in rows) == bag(
        duck.sql(f"FROM {sql.AIR_NEXT}").fetchall()
    )
    assert all(row[-1].endswith(".parquet") for row in rows)


def test_file_labels_match_monthly_statistics(spark, duck, data_dir):
    files_df = run_job(chunk_files.label_chunk_files, spark, data_dir)
    expected = duck.sql(
        f"SELECT source, month, 0, {sql.labels(sql.TIME_KEYS)} FROM {BUCKETED_AIR_SQL} GROUP BY 1, 2"
    )
    assert bag(files_df.drop("filename", "size_bytes")) == bag(expected.fetchall())
    assert all(
        name.startswith("part-") and size > 0
        for name, size in collect_tuples(files_df.select("filename", "size_bytes"))
    )


def test_fingerprints_match_if_and_only_if_content_matches(spark, duck, data_dir):
    sql_result = duck.sql(
        f"SELECT version_ts, {sql.BUCKET_COLUMNS}, {sql.WEATHER_COLUMNS} FROM {BUCKETED_WEATHER_SQL}"
    )
    contents = {
        chunk: frozenset(bag(rows).items())
        for chunk, rows in group_rows(sql_result.fetchall(), 4).items()
    }
    prev_versions = dict(
        duck.sql(
            f"SELECT version_ts, previous_version FROM {sql.VERSION_CHAIN}"
        ).fetchall()
    )

    rows = collect_tuples(run_job(history.chunk_fingerprints, spark, data_dir))
    assert sorted(row[:4] for row in rows) == sorted(contents)
    fingerprint_content_pairs = {(row[5], contents[row[:4]]) for row in rows}
    assert (
        len(fingerprint_content_pairs)
        == len({row[5] for row in rows})
        == len(set(contents.values()))
    )
    for version_ts, *bucket, num_rows, _, same_as_previous in rows:
        content = contents[version_ts, *bucket]
        assert num_rows == sum(count for _, count in content)
        assert same_as_previous == (
            contents.get((prev_versions[version_ts], *bucket)) == content
        )


def test_unchanged_chunks_reuse_file_when_at_least_half_its_rows_are_live(
    spark, duck, data_dir
):
    sql_result = duck.sql(
        f"SELECT version_ts, {sql.BUCKET_COLUMNS}, {sql.WEATHER_COLUMNS} FROM {BUCKETED_WEATHER_SQL}"
    )
    contents = {
        chunk: bag(rows) for chunk, rows in group_rows(sql_result.fetchall(), 4).items()
    }
    prev_versions = dict(
        duck.sql(
            f"SELECT version_ts, previous_version FROM {sql.VERSION_CHAIN}"
        ).fetchall()
    )
    rows = run_job(store_upkeep.maintain_chunk_store, spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(contents)

    file_by_chunk = {row[:4]: row.filename for row in rows}
    first_version_by_file = {}
    referenced_rows = Counter()
    live_rows = Counter()
    for row in sorted(rows):
        first_version_by_file.setdefault(row.filename, row.version_ts)
        referenced_rows[row.version_ts, row.filename] += row.num_rows
        if row.unchanged:
            live_rows[
                row.version_ts, file_by_chunk[prev_versions[row.version_ts], *row[1:4]]
            ] += row.num_rows
    file_row_counts = {
        name: referenced_rows[version_ts, name]
        for name, version_ts in first_version_by_file.items()
    }
    retained_files = {
        row.filename for row in rows if row.version_ts in sorted(prev_versions)[-3:]
    }
    for row in rows:
        prev_chunk = (prev_versions[row.version_ts], *row[1:4])
        assert (row.num_rows, row.unchanged) == (
            contents[row[:4]].total(),
            contents.get(prev_chunk) == contents[row[:4]],
        )
        assert (row.file_rows, row.expired) == (
            file_row_counts[row.filename],
            row.filename not in retained_files,
        )
        reuses_file = (
            row.unchanged
            and 2 * live_rows[row.version_ts, file_by_chunk[prev_chunk]]
            >= file_row_counts[file_by_chunk[prev_chunk]]
        )
        assert (
            row.filename == file_by_chunk[prev_chunk]
            if reuses_file
            else first_version_by_file[row.filename] == row.version_ts
        )


def test_approx_version_profile_is_within_tolerance(spark, duck, data_dir):
    versions = group_rows(duck.sql("FROM weather_daily").fetchall())
    seen = set()
    profile = sorted(
        collect_tuples(run_job(estimates.approx_version_profile, spark, data_dir))
    )
    assert [row[0] for row in profile] == sorted(versions)
    for version_ts, num_rows, *estimated in profile:
        distinct = set(bag(versions[version_ts]))
        seen |= distinct
        assert num_rows == len(versions[version_ts])
        assert estimated == pytest.approx(
            [len(distinct), len({row[0] for row in distinct}), len(seen)], rel=0.03
        )


def test_approx_version_similarity_is_within_tolerance_of_exact_jaccard(
    spark, duck, data_dir
):
    rows_by_version = group_rows(duck.sql(f"FROM {sql.WEATHER_VERSIONS}").fetchall())
    versions = {
        version_ts: set(bag(rows)) for version_ts, rows in rows_by_version.items()
    }
    expected = {
        (a, b): len(versions[a] & versions[b]) / len(versions[a] | versions[b])
        for a, b in combinations(sorted(versions), 2)
    }
    estimated = {
        (a, b): value
        for a, b, value in collect_tuples(
            run_job(estimates.approx_version_similarity, spark, data_dir)
        )
    }
    assert estimated == pytest.approx(expected, abs=0.02)


def test_approx_chunk_boundaries_produce_balanced_ranges(spark, duck, data_dir):
    keys = group_rows(
        duck.sql(
            f"SELECT source, {sql.SPACE_KEYS} FROM {sql.AIR_NEXT} ORDER BY ALL"
        ).fetchall()
    )
    boundaries = group_rows(
        sorted(
            collect_tuples(run_job(estimates.approx_chunk_boundaries, spark, data_dir))
        )
    )
    assert boundaries.keys() == keys.keys()
    for source, source_boundaries in boundaries.items():
        assert [boundary[0] for boundary in source_boundaries] == list(range(1, 16))
        for boundary_no, *key in source_boundaries:
            lower_rank, upper_rank = (
                bisect_fn(keys[source], tuple(key)) / len(keys[source])
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.01 <= boundary_no / 16 <= upper_rank + 0.01
            )


def test_approx_hot_cells_reports_all_heavy_hitters(spark, duck, data_dir):
    cell_counts = Counter(
        duck.sql(
            f"SELECT source, lat_bucket, lng_bucket FROM {BUCKETED_AIR_SQL}"
        ).fetchall()
    )
    source_counts = Counter(source for source, *_ in cell_counts.elements())
    reported = {
        row[:3]: row[3]
        for row in collect_tuples(run_job(estimates.approx_hot_cells, spark, data_dir))
    }
    assert {
        cell
        for cell, count in cell_counts.items()
        if count >= 0.01 * source_counts[cell[0]]
    } <= reported.keys()
    for cell, estimate in reported.items():
        assert (
            abs(estimate - cell_counts[cell])
            <= 0.005 * source_counts[cell[0]]
            <= cell_counts[cell]
        )


def test_approx_additions_have_no_false_positives_and_high_recall(
    spark, duck, data_dir
):
    exact_additions = bag(
        duck.sql(f"FROM {sql.AIR_NEXT} EXCEPT FROM air_canon").fetchall()
    )
    approx_additions = bag(run_job(estimates.approx_additions, spark, data_dir))
    assert approx_additions <= exact_additions
    assert approx_additions.total() >= 0.99 * exact_additions.total()


def test_learned_spatial_buckets_use_nearest_centroid_and_have_low_sse(
    spark, duck, data_dir
):
    rows = collect_tuples(run_job(learned.learn_spatial_buckets, spark, data_dir))
    position_counts_sql = "SELECT latitude, longitude, count(*) FROM air_daily WHERE NOT isnan(latitude + longitude) GROUP BY ALL"
    assert bag(row[:3] for row in rows) == bag(duck.sql(position_counts_sql).fetchall())

    assignments = np.array(rows)
    points = assignments[:, :2]
    weights = assignments[:, 2]
    cluster_ids = assignments[:, 3]
    assigned_centroids = assignments[:, 4:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == len(set(cluster_ids)) <= 16
    squared_distances = ((points - assigned_centroids) ** 2).sum(1)
    assert np.allclose(
        squared_distances, ((points[:, None] - centroids) ** 2).sum(2).min(1)
    )

    def compute_weighted_sse(mask):
        mean = np.average(points[mask], axis=0, weights=weights[mask])
        return weights[mask] @ ((points[mask] - mean) ** 2).sum(1)

    assert weights @ squared_distances <= 0.15 * compute_weighted_sse(cluster_ids >= 0)
    assert (
        sum(
            compute_weighted_sse(cluster_ids == cluster_id)
            for cluster_id in set(cluster_ids)
        )
        >= 0.98 * weights @ squared_distances
    )


def test_change_predictions_are_accurate_without_holdout_leakage(
    spark, duck, data_dir, tmp_path
):
    rows = collect_tuples(run_job(learned.predict_chunk_changes, spark, data_dir))
    month_sql = "strftime(date, '%Y_%m')"
    sql_result = duck.sql(
        f"SELECT version_ts, station, {month_sql}, {sql.WEATHER_COLUMNS} FROM {sql.WEATHER_DELIVERIES}"
    )
    chunks = {
        chunk: set(bag(chunk_rows))
        for chunk, chunk_rows in group_rows(sql_result.fetchall(), 3).items()
        if chunk[2]
    }
    *_, scored_version, holdout_version = sorted({chunk[0] for chunk in chunks})
    expected_labels = {
        chunk[1:]: chunks[chunk] != chunks.get((holdout_version, *chunk[1:]))
        for chunk in chunks
        if chunk[0] == scored_version
    }
    assert {row[:2]: row[3] for row in rows} == expected_labels

    scores = np.array([row[2] for row in rows])
    changed = np.array([row[3] for row in rows])
    assert (np.sign(scores[changed][:, None] - scores[~changed]).mean() + 1) / 2 >= 0.7
    assert abs(scores.mean() - changed.mean()) <= 0.1

    perturbed_sql = f"SELECT * REPLACE (if(version_ts = '{holdout_version}', 'other', name) AS name) FROM weather_daily"
    duck.sql(f"COPY ({perturbed_sql}) TO '{tmp_path}/weather_daily.parquet'")
    rerun_scores = {
        row[:2]: row[2]
        for row in collect_tuples(learned.predict_chunk_changes(spark, str(tmp_path)))
    }
    assert rerun_scores == pytest.approx({row[:2]: row[2] for row in rows}, abs=1e-9)
    assert list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("change-model-*/metadata")
    )


def test_learned_layout_halves_rows_scanned_by_holdout_requests(spark, duck, data_dir):
    boxes = group_rows(
        row[:1] + row[2:]
        for row in collect_tuples(
            run_job(learned.learn_layout_from_requests, spark, data_dir)
        )
    )

    def overlaps(box, bounds):
        ranges = zip(box[1::2], box[2::2], bounds[::2], bounds[1::2])
        return all(
            (low is None or low <= box_max) and (high is None or box_min <= high)
            for box_min, box_max, low, high in ranges
        )

    for source, keys in group_rows(
        duck.sql(f"SELECT source, {sql.SPACE_KEYS} FROM air_canon").fetchall()
    ).items():
        box_row_counts = Counter()
        for key, count in Counter(keys).items():
            (box,) = [
                box
                for box in boxes[source]
                if overlaps(box, [value for value in key for _ in range(2)])
            ]
            box_row_counts[box] += count
        assert (
            box_row_counts == {box: box[0] for box in boxes[source]}
            and len(box_row_counts) <= 64
        )

    min_max_sql = ", ".join(
        f"min({key}), max({key})" for key in sql.SPACE_KEYS.split(", ")
    )
    monthly_baseline = duck.sql(
        f"SELECT source, count(*), {min_max_sql} FROM air_canon GROUP BY source, date_trunc('month', date)"
    )
    holdout_requests = [
        (source, bounds)
        for _, request_ts, source, *bounds in duck.sql("FROM read_requests").fetchall()
        if request_ts >= datetime(2020, 3, 15)
        and all(
            None in interval or interval[0] <= interval[1]
            for interval in zip(bounds[::2], bounds[1::2])
        )
    ]

    def count_scanned_rows(layout):
        return sum(
            box[0]
            for source, bounds in holdout_requests
            for box in layout[source]
            if overlaps(box, bounds)
        )

    assert len(holdout_requests) >= 25
    assert (
        count_scanned_rows(boxes)
        <= count_scanned_rows(group_rows(monthly_baseline.fetchall())) / 2
    )
