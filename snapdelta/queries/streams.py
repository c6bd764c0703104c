"""Streaming jobs that process all available data in a table and then stop.

Given the `folder` of an earlier run, a job resumes from its checkpoint and processes only the table's new files.
"""

from pyspark.sql import DataFrame, SparkSession

from snapdelta.columns import FILE_ID, SOURCE
from snapdelta.operators.chunks import drop_missing_keys
from snapdelta.operators.projection import to_published
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    BUCKETS,
    KEYS,
    TIME_FIRST,
    WEATHER,
    read_current_air,
    size_and_labels,
)
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import stream_table
from snapdelta.streaming.base import run_available_now
from snapdelta.streaming.deliveries import DeduplicatedFeed, StreamingManifest
from snapdelta.streaming.landing import CsvLoader, UploadSessionizer
from snapdelta.streaming.patch_feed import PatchActivity, PatchedMirror


def stream_load_csv_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each weather file exactly once as it lands, and return the ingestion log.

    The log has one row per CSV file, with its status (loaded, rejected or empty) and its counts of valid and
    malformed records.
    """
    loader = CsvLoader(
        spark, folder or new_folder(spark, "csv-loader"), WEATHER, [FILE_ID, "folder"]
    )
    run_available_now(loader.writer(stream_table(spark, data_dir, "weather_files")))
    return loader.read()


STREAM_LOAD_CSV_FILES_SQL = f"""
SELECT file_id, folder,
    CASE WHEN header IS NULL THEN 'empty' WHEN header = {sql.string_list_literal(WEATHER.header)} THEN 'loaded'
        ELSE 'rejected' END AS status,
    if(status = 'loaded', coalesce(good, 0), 0) AS n_loaded, if(status = 'loaded', coalesce(bad, 0), 0) AS n_malformed
FROM {sql.csv_files("weather_files")} LEFT JOIN (
    SELECT file_id, count(*) FILTER (well_formed) AS good, count(*) FILTER (NOT well_formed) AS bad
    FROM {sql.checked_records("weather_files", WEATHER.fields)} GROUP BY file_id)
USING (file_id)
"""


def stream_chunk_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the time-first manifest from the air delivery stream, and return it.

    Bucket row counts and labels are available before the delivery is complete. Late rows are never dropped.
    """
    manifest = StreamingManifest(
        spark, folder or new_folder(spark, "live-manifest"), TIME_FIRST, [SOURCE]
    )
    run_available_now(
        manifest.writer(
            to_published(stream_table(spark, data_dir, "air_daily"), AIR, [SOURCE])
        )
    )
    return manifest.read().select(SOURCE, *BUCKETS, *size_and_labels())


STREAM_CHUNK_LABELS_SQL = f"""
SELECT source, {sql.BUCKET_COLUMNS}, {sql.labels(sql.TIME_KEYS)} FROM {sql.with_buckets(sql.AIR_DELIVERY)} GROUP BY ALL
"""


def stream_apply_patches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the patch feed to a mirror of the current air version, and return the mirror's rows.

    Each row's latest patch takes precedence, so late and duplicate patches are safe. `patched_in` is its version.
    """
    mirror = PatchedMirror(
        spark, folder or new_folder(spark, "mirror"), [SOURCE, *AIR.columns]
    )
    mirror.start_from(read_current_air(spark, data_dir))
    run_available_now(mirror.writer(stream_table(spark, data_dir, "air_patches")))
    return mirror.read()


STREAM_APPLY_PATCHES_SQL = f"FROM {sql.AIR_PATCHED}"


def stream_first_seen_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate rows across the full weather deliveries, and return the resulting feed.

    This keeps append-only consumers from receiving the same row with every delivery. A revised row counts as new.
    """
    feed = DeduplicatedFeed(spark, folder or new_folder(spark, "first-seen"))
    run_available_now(
        feed.writer(
            drop_missing_keys(
                to_published(stream_table(spark, data_dir, "weather_daily"), WEATHER),
                KEYS,
            )
        )
    )
    return feed.read()


STREAM_FIRST_SEEN_ROWS_SQL = (
    f"SELECT DISTINCT {sql.WEATHER_COLUMNS} FROM {sql.WEATHER_VERSIONS}"
)


def stream_patch_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the patch feed's additions and deletions per source and hourly `sent_at` window.

    Duplicate patches are counted once. The oldest and newest versions in each window show how far out of order
    the feed is.
    """
    activity = PatchActivity(spark, folder or new_folder(spark, "patch-activity"))
    run_available_now(activity.writer(stream_table(spark, data_dir, "air_patches")))
    return activity.read()


STREAM_PATCH_ACTIVITY_SQL = """
SELECT source, date_trunc('hour', sent_at) AS window_start, count(*) FILTER (action_code = 1) AS n_additions,
    count(*) FILTER (action_code = 0) AS n_deletions,
    min(version_ts) AS oldest_version, max(version_ts) AS newest_version
FROM (SELECT DISTINCT * FROM air_patches) GROUP BY ALL
"""


def stream_upload_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize incoming air files into deliveries, and assign each delivery a version timestamp.

    A gap of more than 30 minutes ends a session. A late-arriving file may merge two sessions.
    """
    sessionizer = UploadSessionizer(
        spark, folder or new_folder(spark, "upload-batches")
    )
    run_available_now(sessionizer.writer(stream_table(spark, data_dir, "air_files")))
    return sessionizer.read()


STREAM_UPLOAD_BATCHES_SQL = """
SELECT source, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS n_files,
    sum(strlen(content))::BIGINT AS n_bytes, strftime(last_landed, '%Y%m%d-%H%M%S') AS version_ts
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY source ORDER BY landed_at) AS delivery
    FROM (
        SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY source ORDER BY landed_at) AS pause
        FROM air_files WHERE file_name LIKE '%.csv'))
GROUP BY source, delivery
"""
