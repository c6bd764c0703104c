"""Inventory, archiving and clean-up of the object store, planned from its listing."""

from pyspark.sql import DataFrame, SparkSession

from snapdelta.operators import listings
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table

_DIGEST, _STAMP = "[0-9a-f]{32}", r"\d{8}-\d{6}"


def _materialize_plan(plan_df: DataFrame, plan_name: str) -> DataFrame:
    output_dir = new_folder(plan_df.sparkSession, plan_name)
    plan_df.write.parquet(output_dir)
    return plan_df.sparkSession.read.schema(plan_df.schema).parquet(output_dir)


def list_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's data files with their object keys parsed, excluding directory and `_SUCCESS` markers.

    This inventory is the input to the other housekeeping jobs.
    """
    return listings.select_data_files(read_table(spark, data_dir, "store_objects"))


_SEGMENTS = [
    f"split_part(object_key, '/', {n}) AS {name}"
    for n, name in enumerate(listings.KEY_SEGMENTS, 1)
]
LIST_CHUNK_FILES_SQL = rf"""
SELECT object_key, {", ".join(_SEGMENTS)},
    try_cast(regexp_extract(filename, '^part-(\d{{1,9}})-', 1) AS INT) AS partition_id, size_bytes, modified_at
FROM store_objects WHERE filename NOT IN ('', '_SUCCESS')
"""

_TAGGED_FILES = rf"""(
    SELECT *, string_split(filename, '.') AS pieces,
        CASE WHEN regexp_full_match(filename, '{_DIGEST}\.{_STAMP}') THEN 'chunk'
            WHEN regexp_full_match(filename, '{_DIGEST}\.{_DIGEST}\.{_STAMP}\.{_STAMP}') THEN 'diff'
            ELSE 'untagged' END AS kind,
        CASE WHEN kind = 'diff' THEN pieces[2] || '.' || pieces[3] END AS canon_tag
    FROM ({LIST_CHUNK_FILES_SQL}))"""


def parse_chunk_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the digest, base chunk tag and version from each stored file's name.

    This allows inspecting the store from its listing alone. `kind` is chunk, diff or untagged.
    """
    return listings.parse_tags(list_chunk_files(spark, data_dir))


PARSE_CHUNK_TAGS_SQL = f"""
SELECT object_key, kind, CASE WHEN kind <> 'untagged' THEN pieces[1] END AS digest, canon_tag,
    CASE WHEN kind <> 'untagged' THEN pieces[-1] END AS version_ts,
    try_strptime(version_ts, '%Y%m%d-%H%M%S') AS version_time
FROM {_TAGGED_FILES}
"""


def archive_current_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plan of the file moves that archive each CURRENT folder under its version timestamp.

    The moves free CURRENT for the next version. The timestamp is parsed from the file tags, and files that do not
    match it are flagged as `stray`.
    """
    return _materialize_plan(
        listings.plan_archive(list_chunk_files(spark, data_dir)), "archive-moves"
    )


ARCHIVE_CURRENT_FOLDERS_SQL = f"""
SELECT object_key, size_bytes, version_ts,
    concat_ws('/', store, dataset, source, layout) || '/' || version_ts || '/' || filename AS new_key,
    kind <> 'chunk' OR pieces[2] <> version_ts AS stray
FROM (
    SELECT *, right(min(filename) FILTER (kind = 'chunk') OVER (PARTITION BY dataset, source, layout), 15) AS version_ts
    FROM {_TAGGED_FILES} WHERE store = 'chunks' AND folder = 'CURRENT')
"""


def orphan_diff_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diff files whose base chunk is missing or empty.

    A mirror cannot apply these diffs. They indicate a lost upload or an overly aggressive clean-up.
    """
    return listings.find_orphan_diffs(list_chunk_files(spark, data_dir))


_SAME_TABLE_CONDITION = (
    "a.dataset = b.dataset AND a.source = b.source AND a.layout = b.layout"
)
ORPHAN_DIFF_CHUNKS_SQL = f"""
WITH files AS {_TAGGED_FILES}
SELECT a.object_key, a.dataset, a.source, a.layout, a.canon_tag,
    if(count(b.object_key) = 0, 'missing', 'empty') AS problem
FROM files a LEFT JOIN files b ON {_SAME_TABLE_CONDITION} AND b.store = 'chunks' AND b.filename = a.canon_tag
WHERE a.store = 'diffs' AND a.kind = 'diff' GROUP BY ALL HAVING coalesce(max(b.size_bytes), 0) <= 0
"""


def expire_old_versions(
    spark: SparkSession, data_dir: str, keep_versions: int = 2
) -> DataFrame:
    """Write the list of files eligible for deletion under the retention policy.

    Each table retains CURRENT, its latest `keep_versions` archived versions, and any older chunk referenced by a
    retained diff. Temporary files from interrupted writes are always listed. This function deletes nothing.
    """
    return _materialize_plan(
        listings.plan_expiry(list_chunk_files(spark, data_dir), keep_versions),
        "expired-files",
    )


EXPIRE_OLD_VERSIONS_SQL = f"""
WITH files AS (SELECT *, regexp_full_match(folder, '{_STAMP}') AS archived FROM {_TAGGED_FILES}),
cutoffs AS (
    SELECT dataset, source, layout, list(DISTINCT folder ORDER BY folder DESC)[2] AS cutoff
    FROM files WHERE store = 'chunks' AND archived GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN folder = 'TMP1' THEN 'unfinished' WHEN archived AND folder < cutoff THEN 'expired' END AS reason
    FROM files LEFT JOIN cutoffs USING (dataset, source, layout))
SELECT object_key, size_bytes, reason FROM judged a
WHERE reason = 'unfinished' OR (reason = 'expired' AND NOT (store = 'chunks' AND EXISTS (
    FROM judged b WHERE {_SAME_TABLE_CONDITION} AND b.store = 'diffs' AND b.reason IS NULL AND b.canon_tag = a.filename)))
"""
