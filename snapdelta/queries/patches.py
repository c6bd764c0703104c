"""Apply, squash, validate and merge patches to the current air version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import SOURCE, VERSION
from snapdelta.operators.patches import (
    merge_three_ways,
    find_invalid_patches,
    squash_chain,
)
from snapdelta.plans.publish import publish_version
from snapdelta.plans.revise import publish_patched
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    CURRENT_VERSION_TS,
    KEYS,
    NEXT_VERSION_TS,
    SPACE_FIRST,
    read_current_air,
    read_air_versions,
    create_store,
)
from snapdelta.sources.readers import read_table


def _patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_patches")


def apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patched table as a new version on top of the current one, and return its rows.

    Patches are applied in version order, regardless of arrival order. The base version remains readable.
    """
    store = create_store(spark, AIR.with_layouts(SPACE_FIRST))
    patches_df = _patches(spark, data_dir)
    publish_version(store, read_current_air(spark, data_dir), CURRENT_VERSION_TS)
    publish_patched(
        store,
        patches_df,
        patches_df.agg(F.greatest(F.max(VERSION), F.lit(NEXT_VERSION_TS))).first()[0],
    )
    return store.read()


APPLY_PATCHES_SQL = f"SELECT * EXCLUDE (patched_in) FROM {sql.AIR_PATCHED}"


def squash_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squash all patches into a single minimal diff with the same net effect.

    A lagging mirror can fetch this diff instead of the full patch chain. No-op patches and patches that cancel
    out are dropped.
    """
    return squash_chain(read_current_air(spark, data_dir), _patches(spark, data_dir))


_IN_CANON = "EXISTS (FROM air_canon c WHERE {})".format(
    " AND ".join(
        f"c.{name} IS NOT DISTINCT FROM p.{name}" for name in (SOURCE, *AIR.columns)
    )
)
SQUASH_PATCHES_SQL = (
    f"FROM {sql.LATEST_PATCHES} p WHERE (action_code = 1) <> {_IN_CANON}"
)


def check_patch_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid patches that delete a nonexistent row or add a row that already exists.

    These suggest a missing or unrelated diff. `prior_patch_id` identifies the previous patch to the same row.
    """
    return find_invalid_patches(
        read_current_air(spark, data_dir), _patches(spark, data_dir), keep=[SOURCE]
    )


CHECK_PATCH_CHAIN_SQL = f"""
SELECT patch_id, version_ts, source, if(action_code = 1, 'adds_present_row', 'deletes_absent_row') AS problem,
    lag(patch_id) OVER same_row AS prior_patch_id
FROM (SELECT DISTINCT *, {_IN_CANON} AS in_canon FROM air_patches p)
WINDOW same_row AS (PARTITION BY source, {sql.AIR_COLUMNS} ORDER BY version_ts, action_code, patch_id)
QUALIFY action_code = coalesce(lag(action_code) OVER same_row, in_canon::INT)
"""


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new delivery with the patches, flagging conflicting changes to the same site and date.

    Publishing the delivery alone would revert the corrections. `origin` records which side each row came from.
    """
    return merge_three_ways(
        *read_air_versions(spark, data_dir), _patches(spark, data_dir), [SOURCE, *KEYS]
    )


THREE_WAY_MERGE_SQL = f"""
WITH delivery AS {sql.AIR_NEXT}, patched AS ({APPLY_PATCHES_SQL}),
merged AS (
    SELECT *, 'base' AS origin FROM (FROM delivery INTERSECT FROM patched INTERSECT FROM air_canon)
    UNION ALL SELECT *, 'both' FROM ((FROM delivery INTERSECT FROM patched) EXCEPT FROM air_canon)
    UNION ALL SELECT *, 'delivery' FROM (FROM delivery EXCEPT FROM patched EXCEPT FROM air_canon)
    UNION ALL SELECT *, 'patches' FROM (FROM patched EXCEPT FROM delivery EXCEPT FROM air_canon))
SELECT *, origin IN ('delivery', 'patches') AND bool_or(origin = 'delivery') OVER site_day
    AND bool_or(origin = 'patches') OVER site_day AS conflict
FROM merged WINDOW site_day AS (PARTITION BY source, {sql.SPACE_KEYS})
"""
