"""Jobs that diff the new air delivery against the current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import CHUNK_SEQ, NUM_ROWS, SOURCE, VERSION
from snapdelta.operators import diff
from snapdelta.operators.chunks import bucket_sizes, label_buckets, assign_buckets
from snapdelta.operators.linkage import find_connected_regions
from snapdelta.operators.manifests import audit_chunks, tag_chunks, tag_diff_chunks
from snapdelta.operators.projection import with_superkey
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    BUCKETS,
    BY_CELL,
    CURRENT_VERSION_TS,
    KEYS,
    NEXT_VERSION_TS,
    SPACE_FIRST,
    read_air_versions,
)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added (action 1) and deleted (action 0) by the delivery.

    Versions are compared as sets of full rows, so an update is a deletion plus an addition and duplicates are ignored.
    """
    return diff.diff(*read_air_versions(spark, data_dir))


VERSION_DIFF_SQL = f"FROM {sql.AIR_DIFF}"


def diff_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the added rows, for append-only consumers."""
    return diff.find_additions(*read_air_versions(spark, data_dir))


DIFF_ADDITIONS_SQL = f"FROM {sql.AIR_NEXT} EXCEPT FROM air_canon"


def diff_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the deleted rows, for retracting records that were removed or updated."""
    return diff.find_deletions(*read_air_versions(spark, data_dir))


DIFF_DELETIONS_SQL = f"FROM air_canon EXCEPT FROM {sql.AIR_NEXT}"

_BOTH_VERSIONS = (
    f"(SELECT *, 1 AS is_new FROM {sql.AIR_NEXT} UNION ALL SELECT *, 0 FROM air_canon)"
)


def version_diff_by_superkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superkeys (row hashes) added and deleted by the delivery, for mirrors that store only keys.

    Changes that do not affect the superkey, such as null becoming an empty string, are not detected.
    """
    old, new = (
        with_superkey(rows, AIR.columns) for rows in read_air_versions(spark, data_dir)
    )
    return diff.diff_superkeys(old, new, [SOURCE])


VERSION_DIFF_BY_SUPERKEY_SQL = f"""
SELECT source, {sql.AIR_SUPERKEY} AS row_sha1, max(is_new) AS action_code, count(*) AS n_rows
FROM {_BOTH_VERSIONS} GROUP BY source, row_sha1 HAVING min(is_new) = max(is_new)
"""


def version_diff_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence count changed, so the delivery can be rebuilt including duplicates.

    Action 1 means the delivery has more copies than the current version; action 0 means it has fewer.
    """
    return diff.diff_copies(*read_air_versions(spark, data_dir))


VERSION_DIFF_COPIES_SQL = f"""
SELECT source, {sql.AIR_COLUMNS}, count(*) FILTER (is_new = 0) AS old_copies,
    count(*) FILTER (is_new = 1) AS new_copies, (new_copies > old_copies)::INT AS action_code
FROM {_BOTH_VERSIONS} GROUP BY source, {sql.AIR_COLUMNS} HAVING old_copies <> new_copies
"""


def diff_chunk_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes per bucket and tag each bucket with the published chunk that it modifies.

    This lets a mirror fetch diffs only for the chunks it stores. `canon_tag` is null for new buckets.
    """
    old, new = read_air_versions(spark, data_dir)

    def as_chunks(buckets: DataFrame, stamp: str) -> DataFrame:
        return buckets.withColumns({VERSION: F.lit(stamp), CHUNK_SEQ: F.lit(0)})

    changes = assign_buckets(
        diff.diff_with_projection(old, new, [SOURCE, *KEYS]), SPACE_FIRST
    )
    change_counts = changes.groupBy(SOURCE, *BUCKETS).agg(*diff.action_counts())
    base_chunks = tag_chunks(
        as_chunks(bucket_sizes(old, SPACE_FIRST, [SOURCE]), CURRENT_VERSION_TS),
        AIR.dataset,
        SPACE_FIRST,
    )
    tagged = tag_diff_chunks(
        as_chunks(change_counts, NEXT_VERSION_TS),
        as_chunks(base_chunks, NEXT_VERSION_TS),
        AIR.dataset,
        SPACE_FIRST,
    )
    return tagged.drop(VERSION, CHUNK_SEQ)


DIFF_CHUNK_TAGS_SQL = f"""
WITH changed AS (
    SELECT source, {sql.BUCKET_COLUMNS}, count(*) FILTER (action_code = 1) AS n_additions,
        count(*) FILTER (action_code = 0) AS n_deletions,
        {sql.digest("'epa_aqs.' || source || '.approxlat_approxlng_yyyy_mm'", sql.SPACE_KEYS)} AS digest
    FROM {sql.with_buckets(sql.AIR_DIFF)} GROUP BY ALL),
canon AS (SELECT DISTINCT source, {sql.BUCKET_COLUMNS}, '{CURRENT_VERSION_TS}' AS stamp FROM {sql.with_buckets("air_canon")})
SELECT changed.* EXCLUDE (digest), digest || '.' || stamp AS canon_tag,
    concat_ws('.', digest, canon_tag, '{NEXT_VERSION_TS}') AS tag
FROM changed LEFT JOIN canon USING (source, {sql.BUCKET_COLUMNS})
"""


def changed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changed grid cells into connected regions for change notifications and cache invalidation.

    Cells are adjacent if they share an edge or a corner. Returns one row per changed cell, with each region
    identified by its minimum cell.
    """
    cells = bucket_sizes(
        diff.diff_with_projection(*read_air_versions(spark, data_dir), [SOURCE, *KEYS]),
        BY_CELL,
        [SOURCE],
    )
    return find_connected_regions(
        cells.withColumnRenamed(NUM_ROWS, "n_changes"), [SOURCE]
    )


CHANGED_REGIONS_SQL = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT source, lat_bucket, lng_bucket, count(*) AS n_changes,
        row_number() OVER (ORDER BY source, lat_bucket, lng_bucket) AS id
    FROM {sql.with_buckets(sql.AIR_DIFF)} GROUP BY source, lat_bucket, lng_bucket),
touching AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM cells a JOIN cells b
    ON a.source = b.source AND abs(a.lat_bucket - b.lat_bucket) < 0.15 AND abs(a.lng_bucket - b.lng_bucket) <= 1),
reached AS (FROM touching UNION SELECT r.id, t.other FROM reached r JOIN touching t ON r.other = t.id)
SELECT c.* EXCLUDE (id), region_cells, smallest.lat_bucket AS region_lat, smallest.lng_bucket AS region_lng
FROM cells c JOIN (SELECT id, min(other) AS other, count(*) AS region_cells FROM reached GROUP BY id) r USING (id)
JOIN cells smallest ON smallest.id = r.other
"""


def verify_chunks_against_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a mirror that is still on the current version against the new delivery's manifest.

    Returns one row per chunk that is missing, unlisted, or has a mismatched row count or labels. The result is
    empty if the mirror matches the manifest.
    """
    actual, expected = (
        label_buckets(rows, SPACE_FIRST, [SOURCE])
        for rows in read_air_versions(spark, data_dir)
    )
    return audit_chunks(expected, actual, [SOURCE, *BUCKETS])


VERIFY_CHUNKS_AGAINST_MANIFEST_SQL = f"""
SELECT source, {sql.BUCKET_COLUMNS}, problem, listed_rows, stored_rows
FROM (
    SELECT source, {sql.BUCKET_COLUMNS}, count(*) FILTER (is_new = 1) AS listed_rows,
        count(*) FILTER (is_new = 0) AS stored_rows,
        CASE WHEN stored_rows = 0 THEN 'missing' WHEN listed_rows = 0 THEN 'unlisted'
            WHEN listed_rows <> stored_rows THEN 'wrong_count'
            WHEN max(label) FILTER (is_new = 1) <> max(label) FILTER (is_new = 0)
                OR min(label) FILTER (is_new = 1) <> min(label) FILTER (is_new = 0) THEN 'wrong_labels' END AS problem
    FROM (SELECT *, ({sql.SPACE_KEYS}) AS label FROM {sql.with_buckets(_BOTH_VERSIONS)}) GROUP BY source, {sql.BUCKET_COLUMNS})
WHERE problem IS NOT NULL
"""
