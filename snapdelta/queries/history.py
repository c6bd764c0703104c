"""Change tracking and version history across successive weather deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, VERSION
from snapdelta.operators.chunks import has_missing_key, drop_missing_keys
from snapdelta.operators.fingerprints import (
    fingerprint_versions,
    count_reuse_by_version,
)
from snapdelta.operators.history import (
    build_change_feed,
    list_versions,
    rows_as_of,
    build_validity_history,
)
from snapdelta.operators.keyed import count_column_changes, diff_by_key
from snapdelta.operators.linkage import link_by_attributes
from snapdelta.plans.upsert import upsert_deliveries
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    BUCKETS,
    BY_CELL,
    BY_MONTH,
    KEYS,
    SPACE_FIRST,
    WEATHER,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table

STATION_DAY = ("station", "date")
MONTH_STARTS = tuple(
    datetime(2019 + month // 12, month % 12 + 1, 1) for month in range(10, 16)
)

_VALUE_COLUMNS = [name for name in WEATHER.columns if name not in STATION_DAY]
_DISTINCT_DATED = (
    f"(SELECT DISTINCT * FROM {sql.WEATHER_DELIVERIES} WHERE date IS NOT NULL)"
)


def _drop_null_dates(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("date").isNotNull())


def weather_version_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the rows added and deleted between consecutive versions.

    The first version has no entries. A row that is deleted and later re-added produces an entry for each change.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    return build_change_feed(
        drop_missing_keys(deliveries_df, KEYS), list_versions(deliveries_df)
    )


WEATHER_VERSION_DIFFS_SQL = f"FROM {sql.WEATHER_CHANGES} WHERE version_ts > (SELECT min(version_ts) FROM weather_daily)"


def row_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all versions into an SCD Type 2 history table with a validity interval for each row.

    Unchanged rows are stored once. To reconstruct a version, select the rows where `valid_from` is at or before
    its timestamp and `valid_to` is after it or null.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    return build_validity_history(
        drop_missing_keys(deliveries_df, KEYS), list_versions(deliveries_df)
    )


ROW_VALIDITY_HISTORY_SQL = f"""
SELECT {sql.WEATHER_COLUMNS}, min(version_ts) AS valid_from, last(next_version ORDER BY version_ts) AS valid_to
FROM (
    SELECT *, version_no - dense_rank() OVER (PARTITION BY {sql.WEATHER_COLUMNS} ORDER BY version_ts) AS run
    FROM {sql.WEATHER_VERSIONS} JOIN {sql.VERSION_CHAIN} USING (version_ts))
GROUP BY {sql.WEATHER_COLUMNS}, run
"""


def keyed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest delivery's inserts, deletes and updates by (station, date), listing the changed columns.

    A full-row diff shows an update as a separate delete and insert; matching on the natural key pairs them.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    versions = list_versions(deliveries_df)
    old_df = (
        _drop_null_dates(deliveries_df)
        .filter(F.col(VERSION).isin(versions[-2:-1]))
        .drop(VERSION)
    )
    new_df = (
        _drop_null_dates(deliveries_df)
        .filter(F.col(VERSION).isin(versions[-1:]))
        .drop(VERSION)
    )
    return diff_by_key(old_df, new_df, STATION_DAY)


KEYED_CHANGE_REPORT_SQL = f"""
WITH keyed AS (
    SELECT version_ts, station, date, count(*) AS n,
        {", ".join(f"list_sort(list(DISTINCT coalesce('=' || {name}, 'null'))) AS {name}" for name in _VALUE_COLUMNS)},
        list_sort(list(to_json(({sql.WEATHER_COLUMNS}))::VARCHAR)) AS whole
    FROM {_DISTINCT_DATED} GROUP BY ALL),
newest AS (FROM {sql.VERSION_CHAIN} WHERE next_version IS NULL),
a AS (FROM keyed WHERE version_ts = (SELECT previous_version FROM newest)),
b AS (FROM keyed WHERE version_ts = (SELECT version_ts FROM newest))
SELECT station, date,
    CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    CASE WHEN change = 'updated'
        THEN concat_ws(',', {", ".join(f"CASE WHEN a.{name} <> b.{name} THEN '{name}' END" for name in _VALUE_COLUMNS)})
    END AS changed_columns,
    coalesce(a.n, 0) AS n_old, coalesce(b.n, 0) AS n_new
FROM a FULL JOIN b USING (station, date) WHERE a.whole IS DISTINCT FROM b.whole
"""


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each delivery filled, cleared or revised per column, to help detect bad deliveries.

    Returns one row per version and column. (station, date) keys with conflicting rows cannot be matched
    one-to-one and are excluded from the comparison.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    return count_column_changes(
        _drop_null_dates(deliveries_df), list_versions(deliveries_df), STATION_DAY
    )


COLUMN_CHANGE_COUNTS_SQL = f"""
WITH single AS MATERIALIZED (FROM {_DISTINCT_DATED} QUALIFY count(*) OVER (PARTITION BY version_ts, station, date) = 1),
pairs AS MATERIALIZED (
    SELECT v.version_ts, a.station IS NOT NULL AS compared, a AS earlier, b AS later
    FROM {sql.VERSION_CHAIN} v LEFT JOIN single b USING (version_ts)
    LEFT JOIN single a ON a.version_ts = v.previous_version AND a.station = b.station AND a.date = b.date
    WHERE previous_version IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT version_ts, '{name}' AS column_name, count(*) FILTER (compared) AS n_compared,
        count(later.{name}) FILTER (compared AND earlier.{name} IS NULL) AS n_filled,
        count(earlier.{name}) FILTER (later.{name} IS NULL) AS n_cleared,
        count(*) FILTER (earlier.{name} <> later.{name}) AS n_revised
    FROM pairs GROUP BY version_ts""" for name in _VALUE_COLUMNS
)


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint per bucket and version, and flag whether it matches the previous version.

    Two stores can compare fingerprints to find the chunks that differ without transferring rows.
    """
    deliveries_df = read_weather_deliveries(spark, data_dir)
    return fingerprint_versions(
        deliveries_df, SPACE_FIRST, list_versions(deliveries_df)
    )


_BUCKETINGS = {
    "cell": BY_CELL.bucket_names,
    "month": BY_MONTH.bucket_names,
    "cell_month": BUCKETS,
}


def chunk_reuse_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much chunk-level deduplication would save per version under three bucketing schemes.

    A chunk counts as reused if any earlier version has the same content. Returns one row per bucketing scheme and
    version.
    """
    return count_reuse_by_version(
        read_weather_deliveries(spark, data_dir), SPACE_FIRST, _BUCKETINGS
    )


CHUNK_REUSE_BY_VERSION_SQL = " UNION ALL ".join(f"""
    SELECT '{bucketing}' AS bucketing, version_ts, count(*) AS n_chunks, sum(n)::BIGINT AS num_rows,
        count(*) FILTER (reused) AS reused_chunks, sum(n * reused::INT)::BIGINT AS reused_rows
    FROM (
        SELECT *, version_ts > min(version_ts) OVER (PARTITION BY content) AS reused
        FROM (
            SELECT version_ts, count(*) AS n, list_sort(list(to_json(({sql.WEATHER_COLUMNS}))::VARCHAR)) AS content
            FROM {sql.with_buckets(sql.WEATHER_DELIVERIES)} GROUP BY version_ts, {", ".join(buckets)}))
    GROUP BY version_ts""" for bucketing, buckets in _BUCKETINGS.items())


def read_version_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Summarize each station's data as of each timestamp in `moments` (time travel).

    Uses the latest version published at or before each timestamp. Returns one row per timestamp and station, with
    its row count and date range.
    """
    deliveries_df = read_table(spark, data_dir, "weather_daily")
    stats_df = deliveries_df.groupBy("station", VERSION).agg(
        F.count("*").alias(NUM_ROWS),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    return rows_as_of(stats_df, list_versions(deliveries_df), moments).select(
        F.col("as_of").cast("date"), *stats_df.columns
    )


READ_VERSION_AS_OF_SQL = """
WITH in_force AS (
    SELECT moment::DATE AS as_of,
        (SELECT max(version_ts) FROM weather_daily WHERE version_ts <= strftime(moment, '%Y%m%d-%H%M%S')) AS version_ts
    FROM generate_series(TIMESTAMP '2019-11-01', TIMESTAMP '2020-04-01', INTERVAL 1 MONTH) moments(moment))
SELECT as_of, station, version_ts, count(*) AS num_rows, min(date) AS min_date, max(date) AS max_date
FROM in_force JOIN weather_daily USING (version_ts) GROUP BY ALL
"""


def upsert_weather_days(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the table at `target_dir`, keeping the latest rows for each (station, date).

    Unlike a snapshot, the table retains keys that later deliveries omit. `first_version` records when each key
    first appeared. Only the affected month partitions are rewritten.
    """
    deliveries_df = _drop_null_dates(read_table(spark, data_dir, "weather_daily"))
    return upsert_deliveries(
        spark,
        target_dir or new_folder(spark, "upserted"),
        deliveries_df,
        STATION_DAY,
        *BY_MONTH.buckets,
    )


UPSERT_WEATHER_DAYS_SQL = """
SELECT DISTINCT *, min(version_ts) OVER station_day AS first_version
FROM weather_daily WHERE date IS NOT NULL
WINDOW station_day AS (PARTITION BY station, date) QUALIFY version_ts = max(version_ts) OVER station_day
"""


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable IDs by linking stations that share a name or coordinates across all versions.

    Without this, a renumbered station would look like one station closing and another opening. `lineage` is the
    smallest station ID in the connected component.
    """
    deliveries_df = read_table(spark, data_dir, "weather_daily")
    is_placeholder = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    has_coordinates = (
        ~has_missing_key(deliveries_df, ["latitude", "longitude"]) & ~is_placeholder
    )
    match_attributes = [
        F.nullif(F.col("name"), F.lit("")),
        F.when(has_coordinates, F.struct("latitude", "longitude")),
    ]
    return link_by_attributes(
        deliveries_df, "station", match_attributes
    ).withColumnRenamed("lineage_size", "n_stations")


STATION_LINEAGE_SQL = """
WITH RECURSIVE seen AS MATERIALIZED (SELECT DISTINCT station, name, latitude, longitude FROM weather_daily),
links AS MATERIALIZED (
    SELECT station, station AS other FROM seen
    UNION SELECT a.station, b.station FROM seen a JOIN seen b USING (name) WHERE name <> ''
    UNION SELECT a.station, b.station FROM seen a JOIN seen b USING (latitude, longitude)
    WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND (latitude <> 0 OR longitude <> 0)),
reached AS (FROM links UNION SELECT r.station, l.other FROM reached r JOIN links l ON r.other = l.station)
SELECT station, min(other) AS lineage, count(*) AS n_stations FROM reached GROUP BY station
"""
