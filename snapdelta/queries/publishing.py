"""Jobs that publish to a table store and report on its resulting state."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import (
    ACTION,
    ADDITION,
    CHUNK_SEQ,
    FIRST_LABEL,
    LAST_LABEL,
    NUM_ROWS,
    SOURCE,
    TAG,
    VERSION,
)
from snapdelta.functions.stamps import next_stamp
from snapdelta.functions.tags import extract_stamp
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.diff import action_counts
from snapdelta.plans import publish, steps
from snapdelta.plans.datasets import publish_dataset
from snapdelta.plans.inspection import get_version_history
from snapdelta.plans.onboarding import NewSourceConfig, onboard_source
from snapdelta.plans.revise import publish_changed_chunks, roll_back
from snapdelta.plans.serving import catch_up
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.csv_loading import LOAD_CSV_DIALECTS_SQL
from snapdelta.queries.diffs import VERSION_DIFF_COPIES_SQL
from snapdelta.queries.tables import (
    AIR,
    BUCKETS,
    CURRENT_VERSION_TS,
    NEXT_VERSION_TS,
    SPACE_FIRST,
    TIME_FIRST,
    WEATHER,
    WEATHER_SOURCE,
    read_air_delivery,
    landed_csv,
    create_store,
    size_and_labels,
    create_store_with_current_air,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.session import run_concurrently
from snapdelta.sources.readers import read_table
from snapdelta.sources.store import TableStore
from snapdelta.spec import Table

QUAKES = NewSourceConfig(
    "quakes",
    "catalogue",
    width=11,
    time_position=2,
    latitude_position=3,
    longitude_position=4,
)


def _publish_landed(
    spark: SparkSession, data_dir: str, dataset: str, landing_table: str
) -> DataFrame:
    files_df = read_table(spark, data_dir, landing_table)
    (published,) = publish_dataset(
        spark, dataset, new_folder(spark, "store"), NEXT_VERSION_TS, files_df
    )
    manifests = [
        published.store.manifest(NEXT_VERSION_TS, layout.name).select(
            SOURCE,
            F.lit(layout.name).alias("layout"),
            *BUCKETS,
            F.col(CHUNK_SEQ).cast("int"),
            TAG,
            *size_and_labels(),
        )
        for layout in published.store.table.layouts
    ]
    return reduce(DataFrame.union, manifests)


def _manifest_sql(table: Table, rows: str) -> str:
    manifest_queries = []
    for layout in table.layouts:
        keys = ", ".join(layout.keys)
        chunk_seq_suffix = "if(chunk_seq > 0, '|chunk_seq:' || chunk_seq, '')"
        digest = sql.digest(
            f"'{table.dataset}.' || source || '.{layout.name}'", keys, chunk_seq_suffix
        )
        manifest_queries.append(
            f"""
            SELECT source, '{layout.name}' AS layout, {sql.BUCKET_COLUMNS}, chunk_seq::INT AS chunk_seq,
                {digest} || '.{NEXT_VERSION_TS}' AS tag, {sql.labels(keys)}
            FROM {sql.with_chunk_seq("loaded", f"source, {sql.BUCKET_COLUMNS}", keys, 250_000)} GROUP BY ALL"""
        )
    return f"WITH loaded AS MATERIALIZED {sql.with_buckets(rows)} {' UNION ALL '.join(manifest_queries)}"


def publish_air_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four air sources from their raw files in both layouts, and return the manifest.

    Runs the full pipeline from landed files to a readable version: validate, cast, rename, hash, partition and tag.
    Returns one row per chunk, with its bucket, tag, size and labels. Rejected files and malformed records are
    reported in the store.
    """
    return _publish_landed(spark, data_dir, "epa_aqs", "air_files")


PUBLISH_AIR_DATASET_SQL = _manifest_sql(
    AIR, sql.loaded_rows("air_files", AIR, "source")
)


def publish_weather_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weather source from its raw files in both layouts, and return the manifest.

    Uses the same pipeline as the air dataset, with a spec that also decodes the weather code into flags. Returns
    one row per chunk.
    """
    return _publish_landed(spark, data_dir, "noaa", "weather_files").drop(SOURCE)


PUBLISH_WEATHER_DATASET_SQL = "SELECT * EXCLUDE (source) FROM ({})".format(
    _manifest_sql(
        WEATHER,
        sql.loaded_rows("weather_files", WEATHER, f"'{WEATHER_SOURCE}' AS source"),
    )
)


def publish_new_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earthquake catalogue, which has no spec yet, and return its buckets with their labels.

    The schema is inferred once and saved, so that later deliveries are hashed and compared consistently. Records
    without a valid time and position are quarantined.
    """
    raw_csv = landed_csv(spark, data_dir, "quake_files")
    store = onboard_source(
        spark, QUAKES, raw_csv, new_folder(spark, "store"), NEXT_VERSION_TS
    ).store
    # Key names come from the CSV headers; the cast renames the struct fields to the standard names.
    label_schema = "struct<date: date, latitude: double, longitude: double>"
    buckets_df = (
        store.manifest()
        .groupBy(*BUCKETS)
        .agg(
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            F.max(FIRST_LABEL).cast(label_schema).alias(FIRST_LABEL),
            F.min(LAST_LABEL).cast(label_schema).alias(LAST_LABEL),
        )
    )
    return buckets_df.select(*BUCKETS, *size_and_labels())


_LOCATED_QUAKES = f"""(
    SELECT *, event_time::DATE AS date FROM ({LOAD_CSV_DIALECTS_SQL})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""
PUBLISH_NEW_SOURCE_SQL = f"""
SELECT {sql.BUCKET_COLUMNS}, {sql.labels(sql.TIME_KEYS)} FROM {sql.with_buckets(_LOCATED_QUAKES)} GROUP BY ALL
"""


def publish_next_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the air delivery as the next version, and return per-bucket row counts for both versions and the diff.

    Counts are read from the store after publishing: `archived_rows` and `current_rows` from the two manifests,
    `n_additions` and `n_deletions` from the diff that mirrors will fetch.
    """
    store = create_store_with_current_air(spark, data_dir, SPACE_FIRST)
    version = publish.publish_version(
        store, read_air_delivery(spark, data_dir), NEXT_VERSION_TS
    )
    bucket_keys = [SOURCE, *BUCKETS]
    archived_df = (
        store.manifest(version.previous)
        .groupBy(*bucket_keys)
        .agg(F.sum(NUM_ROWS).alias("archived_rows"))
    )
    current_df = (
        store.manifest()
        .groupBy(*bucket_keys)
        .agg(F.sum(NUM_ROWS).alias("current_rows"))
    )
    diff_counts_df = (
        assign_buckets(store.read_diff(), SPACE_FIRST)
        .groupBy(*bucket_keys)
        .agg(*action_counts())
    )
    return (
        archived_df.join(current_df, bucket_keys, "full")
        .join(diff_counts_df, bucket_keys, "left")
        .fillna(0)
    )


PUBLISH_NEXT_VERSION_SQL = f"""
SELECT source, {sql.BUCKET_COLUMNS}, count(*) FILTER (part = 'archived') AS archived_rows,
    count(*) FILTER (part = 'current') AS current_rows,
    count(*) FILTER (action_code = 1) AS n_additions, count(*) FILTER (action_code = 0) AS n_deletions
FROM (
    SELECT *, 'archived' AS part FROM {sql.with_buckets("air_canon")}
    UNION ALL BY NAME SELECT *, 'current' AS part FROM {sql.with_buckets(sql.AIR_DELIVERY)}
    UNION ALL BY NAME FROM {sql.with_buckets(sql.AIR_DIFF)})
GROUP BY ALL
"""


def rewrite_changed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the air delivery by writing only changed chunks, and report which version's files store each bucket.

    A bucket with identical rows, including duplicates, reuses its existing files, which avoids most writes when a
    delivery has few changes. `status` is new, changed, unchanged or removed.
    """
    store = create_store_with_current_air(spark, data_dir, SPACE_FIRST)
    (report_df,) = publish_changed_chunks(
        store, read_air_delivery(spark, data_dir), NEXT_VERSION_TS, min_live_share=0
    ).values()
    bucket_keys = [SOURCE, *BUCKETS]
    bucket_versions_df = (
        store.manifest()
        .filter(F.col(CHUNK_SEQ) == 0)
        .select(*bucket_keys, extract_stamp(F.col(TAG)).alias("stored_in"))
    )
    return report_df.join(bucket_versions_df, bucket_keys, "left")


REWRITE_CHANGED_CHUNKS_SQL = f"""
SELECT source, {sql.BUCKET_COLUMNS},
    CASE WHEN archived_rows = 0 THEN 'new' WHEN current_rows = 0 THEN 'removed'
        WHEN differs THEN 'changed' ELSE 'unchanged' END AS status,
    current_rows AS num_rows,
    CASE status WHEN 'unchanged' THEN '{CURRENT_VERSION_TS}' WHEN 'removed' THEN NULL ELSE '{NEXT_VERSION_TS}' END AS stored_in
FROM ({PUBLISH_NEXT_VERSION_SQL})
LEFT JOIN (SELECT DISTINCT source, {sql.BUCKET_COLUMNS}, true AS differs FROM {sql.with_buckets(f"({VERSION_DIFF_COPIES_SQL})")})
USING (source, {sql.BUCKET_COLUMNS})
"""


def resume_stopped_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted publish of the air delivery, resume it, and summarize the stored data.

    The first run completes one layout and writes the files of the other without committing them.
    """
    store = create_store(spark, AIR)
    delivery_df = read_air_delivery(spark, data_dir)
    versioned_df = delivery_df.withColumn(VERSION, F.lit(NEXT_VERSION_TS))
    first_run_steps = {
        SPACE_FIRST: steps.complete_layout,
        TIME_FIRST: steps.write_layout,
    }
    run_concurrently(
        spark,
        [
            partial(step, store, layout, versioned_df, [NEXT_VERSION_TS])
            for layout, step in first_run_steps.items()
        ],
    )

    publish.publish_version(store, delivery_df, NEXT_VERSION_TS)
    summaries = [
        assign_buckets(store.read(layout_name=layout.name), layout)
        .groupBy(SOURCE, F.lit(layout.name).alias("layout"))
        .agg(
            F.count("*").alias(NUM_ROWS),
            F.count_distinct(*BUCKETS).alias("n_buckets"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
        for layout in AIR.layouts
    ]
    return reduce(DataFrame.union, summaries)


RESUME_STOPPED_PUBLISH_SQL = f"""
SELECT source, unnest({sql.string_list_literal([layout.name for layout in AIR.layouts])}) AS layout, count(*) AS num_rows,
    count(DISTINCT ({sql.BUCKET_COLUMNS})) AS n_buckets, min(date) AS min_date, max(date) AS max_date
FROM {sql.with_buckets(sql.AIR_DELIVERY)} GROUP BY source
"""


def _create_store_with_weather_history(
    spark: SparkSession, data_dir: str
) -> TableStore:
    store = create_store(spark, WEATHER.with_layouts(SPACE_FIRST))
    publish.publish_backlog(
        store,
        read_weather_deliveries(spark, data_dir).withColumn(
            SOURCE, F.lit(WEATHER_SOURCE)
        ),
    )
    return store


def publish_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all weather deliveries as successive versions with diffs, and return the version history.

    Returns one row per version, with its predecessor, size and diff counts. The first diff adds every row, so
    any version can be rebuilt from the diffs alone.
    """
    return get_version_history(_create_store_with_weather_history(spark, data_dir))


PUBLISH_VERSION_HISTORY_SQL = f"""
WITH stored AS (
    SELECT version_ts, count(*) AS num_rows, count(DISTINCT ({sql.BUCKET_COLUMNS})) AS n_buckets
    FROM {sql.with_buckets("weather_daily")} GROUP BY ALL),
changed AS (
    SELECT version_ts, count(*) FILTER (action_code = 1) AS n_additions,
        count(*) FILTER (action_code = 0) AS n_deletions
    FROM {sql.WEATHER_CHANGES} GROUP BY ALL)
SELECT version_ts, previous_version, coalesce(COLUMNS('^n(um)?_'), 0)
FROM {sql.VERSION_CHAIN} LEFT JOIN stored USING (version_ts) LEFT JOIN changed USING (version_ts)
"""


def rollback_version(
    spark: SparkSession, data_dir: str, versions_back: int = 2
) -> DataFrame:
    """Roll back the latest weather deliveries by republishing an earlier version, and return the diff for mirrors.

    The store stays append-only: the version `versions_back` before the current one (or the oldest, if the history
    is shorter) is republished with a new timestamp. Action 1 marks restored rows and action 0 marks deleted rows.
    """
    store = _create_store_with_weather_history(spark, data_dir)
    timestamps = store.stamps()
    if not timestamps:
        empty_df = read_weather_deliveries(spark, data_dir)
        return empty_df.withColumnRenamed(VERSION, "restored_version").withColumn(
            ACTION, F.lit(ADDITION)
        )
    target_ts = timestamps[max(len(timestamps) - 1 - versions_back, 0)]
    roll_back(store, target_ts, next_stamp(timestamps[-1]))
    return store.read_diff().select(
        F.lit(target_ts).alias("restored_version"), *WEATHER.columns, ACTION
    )


ROLLBACK_VERSION_SQL = f"""
WITH ends AS (
    SELECT min(version_ts) AS target, max(version_ts) AS newest
    FROM (SELECT DISTINCT version_ts FROM weather_daily ORDER BY version_ts DESC LIMIT 3)),
restored AS (SELECT {sql.WEATHER_COLUMNS} FROM {sql.WEATHER_VERSIONS} WHERE version_ts = (SELECT target FROM ends)),
undone AS (SELECT {sql.WEATHER_COLUMNS} FROM {sql.WEATHER_VERSIONS} WHERE version_ts = (SELECT newest FROM ends))
SELECT (SELECT target FROM ends) AS restored_version, *
FROM (
    SELECT *, 1 AS action_code FROM (FROM restored EXCEPT FROM undone)
    UNION ALL SELECT *, 0 FROM (FROM undone EXCEPT FROM restored))
"""


def catch_up_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a mirror of the oldest weather version by applying the store's diffs.

    Returns the current version's distinct rows without reading that version.
    """
    store = _create_store_with_weather_history(spark, data_dir)
    oldest_ts = min(store.stamps(), default=None)
    if oldest_ts is None:
        return read_weather_deliveries(spark, data_dir).drop(VERSION)
    return catch_up(store, store.read(oldest_ts), oldest_ts).drop(SOURCE)


CATCH_UP_MIRROR_SQL = f"""
SELECT DISTINCT {sql.WEATHER_COLUMNS} FROM {sql.WEATHER_VERSIONS}
WHERE version_ts = (SELECT max(version_ts) FROM weather_daily)
"""


def read_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every weather delivery as is, and read the current version back from its own files.

    The current version has the latest timestamp. Its rows are returned unmodified, including duplicates and null keys.
    """
    store = create_store(spark, WEATHER)
    deliveries_df = read_table(spark, data_dir, "weather_daily")
    publish.archive_deliveries(store, deliveries_df)
    current_ts = store.current_stamp()
    return (
        store.read(current_ts).select(F.lit(current_ts).alias(VERSION), "*")
        if current_ts
        else deliveries_df
    )


READ_CURRENT_VERSION_SQL = f"FROM {sql.LATEST_WEATHER}"
