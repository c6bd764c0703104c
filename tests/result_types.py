"""Expected output schema of each built-in job."""

from pyspark.sql import DataFrame

AIR_SCHEMA = (
    "date date, latitude double, longitude double, datum string, aqi int, parameter_name string, "
    "mean_value double, max_value double, max_hour int, units_of_measure string, event_type string, "
    "observation_count int, observation_percent double, sample_duration string, pollutant_standard string, "
    "method_code string, method_name string, site_num string, local_site_name string, address string, "
    "state_name string, county_name string, city_name string, cbsa_name string, date_last_changed date"
)
WEATHER_SCHEMA = (
    "station string, date date, latitude double, longitude double, elevation double, name string, "
    "temperature double, max_temperature double, min_temperature double, dew_point double, "
    "sea_level_pressure double, station_pressure double, visibility double, wind_speed double, "
    "max_wind_speed_sustained double, max_wind_speed_gust double, precipitation double, snow_depth double, "
    "has_fog boolean, has_rain_or_drizzle boolean, has_snow_or_ice_pellets boolean, has_hail boolean, "
    "has_thunder boolean, has_tornado_or_funnel_cloud boolean"
)
DELIVERED_WEATHER_SCHEMA = (
    "station string, date date, latitude double, longitude double, elevation double, name string, temp double, "
    "temp_attributes int, dewp double, slp double, stp double, visib double, wdsp double, mxspd double, "
    "gust double, max_temp double, min_temp double, prcp double, prcp_attributes string, sndp double, "
    "frshtt string"
)
BUCKET_SCHEMA = "lat_bucket double, lng_bucket int, month string"
LABELS_SCHEMA = (
    "first_latitude double, first_longitude double, first_date date, last_latitude double, last_longitude double, "
    "last_date date"
)

RESULT_SCHEMAS = {
    "adaptive_grid_chunks": "source string, path string, depth int, num_rows bigint, oversized boolean",
    "apply_patches": f"source string, {AIR_SCHEMA}",
    "approx_additions": f"source string, {AIR_SCHEMA}",
    "approx_chunk_boundaries": "source string, boundary_no int, latitude double, longitude double, date date",
    "approx_hot_cells": "source string, lat_bucket double, lng_bucket int, est_rows bigint",
    "approx_version_profile": (
        "version_ts string, num_rows bigint, distinct_rows bigint, distinct_stations bigint, "
        "distinct_rows_so_far bigint"
    ),
    "approx_version_similarity": "version_a string, version_b string, similarity double",
    "archive_current_folders": (
        "object_key string, size_bytes bigint, version_ts string, new_key string, stray boolean"
    ),
    "bucket_columns": (
        "version_ts string, station string, latitude double, longitude double, lat_bucket double, lng_bucket int, "
        "day_bucket date, year_str string, month_str string, month string"
    ),
    "bucket_skew_report": (
        "source string, n_buckets bigint, num_rows bigint, min_rows bigint, median_rows bigint, p99_rows bigint, "
        f"max_rows bigint, {BUCKET_SCHEMA}"
    ),
    "catch_up_mirror": f"{WEATHER_SCHEMA}",
    "changed_regions": (
        "source string, lat_bucket double, lng_bucket int, n_changes bigint, region_cells bigint, "
        "region_lat double, region_lng int"
    ),
    "check_file_headers": "dataset string, file_id bigint, status string, missing_names string, extra_names string",
    "check_patch_chain": "patch_id bigint, version_ts string, source string, problem string, prior_patch_id bigint",
    "chunk_fingerprints": (
        f"version_ts string, {BUCKET_SCHEMA}, num_rows bigint, fingerprint string, same_as_previous boolean"
    ),
    "chunk_labels": f"source string, {BUCKET_SCHEMA}, num_rows bigint, {LABELS_SCHEMA}",
    "chunk_labels_ascending": f"version_ts string, {BUCKET_SCHEMA}, num_rows bigint, {LABELS_SCHEMA}",
    "chunk_reuse_by_version": (
        "bucketing string, version_ts string, n_chunks bigint, num_rows bigint, reused_chunks bigint, "
        "reused_rows bigint"
    ),
    "chunk_row_order": (
        f"source string, {BUCKET_SCHEMA}, position bigint, latitude double, longitude double, date date, site_num string, "
        "mean_value double"
    ),
    "chunk_tags": f"version_ts string, {BUCKET_SCHEMA}, digest string, tag string",
    "column_change_counts": (
        "version_ts string, column_name string, n_compared bigint, n_filled bigint, n_cleared bigint, "
        "n_revised bigint"
    ),
    "custom_key_functions": "source string, lat_bucket double, lng_bucket int, day_bucket date, num_rows bigint",
    "detect_type_drift": "file_id bigint, position int, file_type string, usual_type string, n_values bigint",
    "diff_additions": f"source string, {AIR_SCHEMA}",
    "diff_chunk_tags": (
        f"source string, {BUCKET_SCHEMA}, n_additions bigint, n_deletions bigint, canon_tag string, tag string"
    ),
    "diff_deletions": f"source string, {AIR_SCHEMA}",
    "drop_null_keys": (
        "source string, n_rows bigint, n_kept bigint, n_dropped bigint, n_no_latitude bigint, "
        "n_no_longitude bigint, n_no_date bigint"
    ),
    "expand_weather_flags": f"version_ts string, {WEATHER_SCHEMA}",
    "expire_old_versions": "object_key string, size_bytes bigint, reason string",
    "fetch_chunks_by_tag": f"tag string, source string, {AIR_SCHEMA}",
    "infer_csv_schema": "position int, inferred_type string, n_values bigint, n_nulls bigint",
    "join_air_weather_by_bucket": (
        "source string, lat_bucket double, lng_bucket int, date date, n_air_rows bigint, n_weather_rows bigint, "
        "mean_value double, mean_temp double"
    ),
    "keyed_change_report": (
        "station string, date date, change string, changed_columns string, n_old bigint, n_new bigint"
    ),
    "label_chunk_files": (
        f"source string, month string, file_seq int, filename string, size_bytes bigint, num_rows bigint, {LABELS_SCHEMA}"
    ),
    "learn_layout_from_requests": (
        "source string, chunk_no int, num_rows bigint, min_latitude double, max_latitude double, "
        "min_longitude double, max_longitude double, min_date date, max_date date"
    ),
    "learn_spatial_buckets": (
        "latitude double, longitude double, num_rows bigint, bucket_no int, centre_latitude double, "
        "centre_longitude double"
    ),
    "list_chunk_files": (
        "object_key string, store string, dataset string, source string, layout string, folder string, "
        "filename string, partition_id int, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "load_air_csv": f"file_id bigint, source string, {AIR_SCHEMA}",
    "load_csv_dialects": (
        "file_id bigint, event_id string, event_time timestamp_ntz, latitude double, longitude double, "
        "depth_km double, mag double, mag_type string, n_stations int, place string, reviewed boolean, "
        "updated date"
    ),
    "load_weather_csv_by_header": f"file_id bigint, folder string, {DELIVERED_WEATHER_SCHEMA}",
    "maintain_chunk_store": (
        f"version_ts string, {BUCKET_SCHEMA}, num_rows bigint, unchanged boolean, filename string, file_rows bigint, "
        "expired boolean"
    ),
    "merge_csv_folders": (
        "folder string, merged_path string, n_files bigint, n_rejected bigint, n_records bigint, n_chars bigint"
    ),
    "orphan_diff_chunks": (
        "object_key string, dataset string, source string, layout string, canon_tag string, problem string"
    ),
    "pack_small_chunks": f"source string, {BUCKET_SCHEMA}, num_rows bigint, file_no bigint",
    "parse_chunk_tags": (
        "object_key string, kind string, digest string, canon_tag string, version_ts string, "
        "version_time timestamp_ntz"
    ),
    "predict_chunk_changes": "station string, month string, probability double, changed boolean",
    "project_air_columns": f"source string, {AIR_SCHEMA}",
    "prune_chunks_by_labels": "request_id bigint, layout string, n_chunks bigint, num_rows bigint",
    "publish_air_dataset": (
        f"source string, layout string, {BUCKET_SCHEMA}, chunk_seq int, tag string, num_rows bigint, {LABELS_SCHEMA}"
    ),
    "publish_new_source": f"{BUCKET_SCHEMA}, num_rows bigint, {LABELS_SCHEMA}",
    "publish_next_version": (
        f"source string, {BUCKET_SCHEMA}, archived_rows bigint, current_rows bigint, n_additions bigint, "
        "n_deletions bigint"
    ),
    "publish_schema_change": (
        "version_ts string, source string, date date, latitude double, longitude double, aqi int, "
        "parameter_name string, daily_mean double, max_value double, max_hour int, units_of_measure string, "
        "event_type string, observation_count bigint, observation_percent double, sample_duration string, "
        "pollutant_standard string, method_code string, method_name string, site_num string, "
        "local_site_name string, address string, state_name string, county_name string, city_name string, "
        "cbsa_name string, date_last_changed date, poc int"
    ),
    "publish_version_history": (
        "version_ts string, previous_version string, num_rows bigint, n_buckets bigint, n_additions bigint, "
        "n_deletions bigint"
    ),
    "publish_weather_dataset": f"layout string, {BUCKET_SCHEMA}, chunk_seq int, tag string, num_rows bigint, {LABELS_SCHEMA}",
    "quarantine_bad_records": (
        "dataset string, file_id bigint, line_no bigint, reason string, bad_column string, line string"
    ),
    "range_layout_chunks": f"source string, chunk_seq bigint, num_rows bigint, {LABELS_SCHEMA}",
    "read_current_version": f"version_ts string, {DELIVERED_WEATHER_SCHEMA}",
    "read_stored_range": f"layout string, source string, {AIR_SCHEMA}",
    "read_version_as_of": (
        "as_of date, station string, version_ts string, num_rows bigint, min_date date, max_date date"
    ),
    "refresh_summary_from_diff": (
        f"source string, {BUCKET_SCHEMA}, num_rows bigint, mean_aqi double, max_aqi int, refreshed boolean"
    ),
    "repeated_key_report": (
        "version_ts string, station string, date date, n_rows bigint, n_variants bigint, conflicting boolean"
    ),
    "resume_stopped_publish": (
        "source string, layout string, num_rows bigint, n_buckets bigint, min_date date, max_date date"
    ),
    "rewrite_changed_chunks": f"source string, {BUCKET_SCHEMA}, status string, num_rows bigint, stored_in string",
    "rollback_version": f"restored_version string, {WEATHER_SCHEMA}, action_code int",
    "row_superkeys": "source string, site_num string, date date, mean_value double, row_sha1 string",
    "row_validity_history": f"{WEATHER_SCHEMA}, valid_from string, valid_to string",
    "safe_row_keys": f"source string, {AIR_SCHEMA}, n_copies bigint, row_key string",
    "sample_chunk_previews": f"source string, {BUCKET_SCHEMA}, sample_no int, {AIR_SCHEMA}",
    "sanitize_column_names": (
        "file_table string, raw_name string, clean_name string, n_files bigint, n_clashing_files bigint"
    ),
    "serve_range_requests": "request_id bigint, num_rows bigint, n_positions bigint, first_date date, last_date date",
    "source_load_check": "source string, n_files bigint, n_rows bigint",
    "split_long_chunks": f"source string, lat_bucket double, lng_bucket int, chunk_seq int, num_rows bigint, {LABELS_SCHEMA}",
    "squash_patches": f"source string, {AIR_SCHEMA}, action_code int, version_ts string",
    "station_lineage": "station string, lineage string, n_stations bigint",
    "stream_apply_patches": f"source string, {AIR_SCHEMA}, patched_in string",
    "stream_chunk_labels": f"source string, {BUCKET_SCHEMA}, num_rows bigint, {LABELS_SCHEMA}",
    "stream_first_seen_rows": f"{WEATHER_SCHEMA}",
    "stream_load_csv_files": "file_id bigint, folder string, status string, n_loaded bigint, n_malformed bigint",
    "stream_patch_activity": (
        "source string, window_start timestamp_ntz, n_additions bigint, n_deletions bigint, "
        "oldest_version string, newest_version string"
    ),
    "stream_upload_batches": (
        "source string, first_landed timestamp_ntz, last_landed timestamp_ntz, n_files bigint, n_bytes bigint, "
        "version_ts string"
    ),
    "superkey_collisions": "source string, row_sha1 string, n_variants bigint, n_new bigint, n_canon bigint",
    "three_way_merge": f"source string, {AIR_SCHEMA}, origin string, conflict boolean",
    "transform_several_columns": (
        "source string, monitor_id string, peak_at timestamp_ntz, latitude double, longitude double, "
        "max_value double"
    ),
    "trial_spec_layouts": (
        "source string, layout_no int, layout string, usable boolean, num_rows bigint, n_buckets bigint, "
        "max_bucket_rows bigint"
    ),
    "upsert_weather_days": f"version_ts string, {DELIVERED_WEATHER_SCHEMA}, first_version string",
    "validate_source_specs": (
        "source string, dataset string, bad_ref boolean, spec_source string, n_columns int, n_layouts int, "
        "name_clash boolean, unknown_key boolean, unknown_function boolean, bad_option boolean"
    ),
    "verify_chunks_against_manifest": (
        f"source string, {BUCKET_SCHEMA}, problem string, listed_rows bigint, stored_rows bigint"
    ),
    "version_diff": f"source string, {AIR_SCHEMA}, action_code int",
    "version_diff_by_superkey": "source string, row_sha1 string, action_code int, n_rows bigint",
    "version_diff_copies": f"source string, {AIR_SCHEMA}, old_copies bigint, new_copies bigint, action_code int",
    "weather_version_diffs": f"version_ts string, {WEATHER_SCHEMA}, action_code int",
    "write_csv_chunks": f"source string, {AIR_SCHEMA}",
    "write_nested_manifest": (
        "dataset string, source string, layout string, label_columns string, n_table_columns int, "
        f"n_chunks bigint, num_rows bigint, {LABELS_SCHEMA}"
    ),
    "write_parquet_chunks": f"source string, {AIR_SCHEMA}, filename string",
}


def assert_result_schema(job, result: DataFrame) -> None:
    assert ", ".join(map(" ".join, result.dtypes)) == RESULT_SCHEMAS[job.__name__]


def run_job(job, *args) -> DataFrame:
    """Run a job, assert that its output has the expected schema, and return the result."""
    result = job(*args)
    assert_result_schema(job, result)
    return result
