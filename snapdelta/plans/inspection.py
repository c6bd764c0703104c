"""Inspect a table store: version history, integrity audits, file inventory and cleanup planning."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import CHUNK_SEQ, FILENAME, NUM_ROWS, SOURCE, VERSION
from snapdelta.operators.chunks import (
    label_aggregates,
    label_buckets,
    drop_missing_keys,
)
from snapdelta.operators.diff import action_counts
from snapdelta.operators.fingerprints import STATUS_COL, compare_buckets
from snapdelta.operators.manifests import audit_chunks
from snapdelta.operators.skew import null_safe_join
from snapdelta.scratch import checkpoint
from snapdelta.sources.readers import list_data_files, create_local_dataframe
from snapdelta.sources.store import TableStore, extract_version_folder

LAST_USED_BY_COL = "last_used_by"


def get_version_history(store: TableStore) -> DataFrame:
    """Return one row per version with its previous version and its row, bucket, addition and deletion counts."""
    versions = [store.version(stamp) for stamp in store.stamps()]
    count_cols = [NUM_ROWS, "n_buckets", "n_additions", "n_deletions"]
    stats_dfs = [
        create_local_dataframe(
            store.spark,
            [(version.stamp, version.previous, 0, 0, 0, 0) for version in versions],
            f"{VERSION} string, previous_version string, "
            + ", ".join(f"{name} bigint" for name in count_cols),
        )
    ]
    if versions:
        size_aggs = [
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            F.count_if(F.col(CHUNK_SEQ) == 0).alias("n_buckets"),
        ]
        chunks = store.manifests(
            {version.stamp: version.part() for version in versions}
        )
        stats_dfs.append(chunks.groupBy(VERSION).agg(*size_aggs))
    if versions_with_diff := [version for version in versions if version.diff]:
        stats_dfs.append(
            store.read_diffs(versions_with_diff).groupBy(VERSION).agg(*action_counts())
        )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stats_dfs,
        )
        .groupBy(VERSION)
        .agg(
            F.max("previous_version").alias("previous_version"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )


def audit_version(
    store: TableStore, layout_name: str, stamp: str | None = None
) -> DataFrame:
    """Validate a version's files against its manifest (see `audit_chunks`). Returns no rows if the version is valid.

    Secondary layouts must also contain the first layout's rows. Mismatches are reported as 'layouts_differ'.
    """
    layout = store.table.layout(layout_name)
    first_layout = store.table.layouts[0]
    bucket_cols = [SOURCE, *layout.bucket_names]
    rows = store.read(stamp, layout_name)
    min_label = F.col(layout.lowest_label)
    max_label = F.col(layout.highest_label)
    manifest_stats = (
        store.manifest(stamp, layout_name)
        .groupBy(*bucket_cols)
        .agg(
            F.sum(NUM_ROWS).alias(NUM_ROWS),
            *label_aggregates(layout, min_label, max_label),
        )
    )
    problems = audit_chunks(
        manifest_stats, label_buckets(rows, layout, [SOURCE]), bucket_cols
    )
    if layout.name == first_layout.name:
        return problems
    comparison = compare_buckets(
        store.read(stamp, first_layout.name),
        drop_missing_keys(rows, first_layout.keys),
        layout,
        [SOURCE],
    )
    mismatches = comparison.filter(F.col(STATUS_COL) != "unchanged").select(
        *bucket_cols,
        F.lit("layouts_differ"),
        F.col(NUM_ROWS).alias("listed_rows"),
        F.col(NUM_ROWS).alias("stored_rows"),
    )
    return problems.union(
        null_safe_join(
            mismatches, problems.select(*bucket_cols), bucket_cols, "left_anti"
        )
    )


def _list_data_files(store: TableStore) -> DataFrame:
    """List the `filename` (in manifest format) and `size_bytes` of each chunk or diff file in storage."""

    def list_files(subdir: str) -> DataFrame:
        folder = f"{subdir}/{store.table.dataset}/{store.table.name}"
        filename = F.concat(
            F.lit(f"{folder}/"), F.substring_index("path", f"/{folder}/", -1)
        )
        return list_data_files(store.spark, str(store.root / folder)).select(
            filename.alias(FILENAME), "size_bytes"
        )

    return list_files("chunks").union(list_files("diffs"))


def build_file_inventory(store: TableStore) -> DataFrame:
    """Return each chunk or diff file's `filename`, `size_bytes` and latest referencing version (`last_used_by`).

    `last_used_by` is null for files from an interrupted or in-progress write.
    """
    files = checkpoint(_list_data_files(store))
    versions = [store.version(stamp) for stamp in store.stamps()]
    parts = [
        (version.stamp, part)
        for version in versions
        for part in (*version.layouts.values(), version.diff)
        if part
    ]
    # A part references every file in its own folders. If it reuses files, it also references those in its manifest.
    folder_rows = [(folder, stamp) for stamp, part in parts for folder in part.folders]
    folder_versions = create_local_dataframe(
        store.spark, folder_rows, f"folder string, {VERSION} string"
    )
    reference_dfs = [
        files.join(
            folder_versions, extract_version_folder(F.col(FILENAME)) == F.col("folder")
        )
    ]
    reference_dfs += [
        store.manifests({stamp: part}) for stamp, part in parts if part.reuses_files
    ]
    references = reduce(
        DataFrame.union, [df.select(FILENAME, VERSION) for df in reference_dfs]
    )
    return files.join(
        references.groupBy(FILENAME).agg(F.max(VERSION).alias(LAST_USED_BY_COL)),
        FILENAME,
        "left",
    )


def plan_cleanup(store: TableStore, versions_to_keep: int) -> DataFrame:
    """List the `filename`, `size_bytes` and `reason` of files not used by the latest `versions_to_keep` versions.

    The reason is 'expired' if an older version references the file, and 'abandoned' if no version does. Files of
    pending versions are excluded because a resumed run may use them. Nothing is deleted.
    """
    if versions_to_keep < 1:
        raise ValueError("the current version must be kept")
    retained_stamps = store.stamps()[-versions_to_keep:] or [""]
    file_stamp = F.substring_index(extract_version_folder(F.col(FILENAME)), "=", -1)
    is_abandoned = F.col(LAST_USED_BY_COL).isNull() & (
        file_stamp <= retained_stamps[-1]
    )
    reason = F.when(F.col(LAST_USED_BY_COL) < retained_stamps[0], "expired").when(
        is_abandoned, "abandoned"
    )
    return (
        build_file_inventory(store)
        .select(FILENAME, "size_bytes", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
