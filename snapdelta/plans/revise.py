"""Create new versions from stored data by reusing chunks, applying patches or rolling back."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import (
    ACTION,
    FILE_ROWS,
    FILENAME,
    NUM_ROWS,
    SOURCE,
    SUPERKEY,
    VERSION,
)
from snapdelta.functions.names import quoted
from snapdelta.layout import Layout
from snapdelta.operators.chunks import assign_buckets, drop_missing_keys
from snapdelta.operators.diff import diff
from snapdelta.operators.fingerprints import STATUS_COL, compare_buckets
from snapdelta.operators.manifests import tag_chunks
from snapdelta.operators.patches import PATCHED_IN_COL, apply_chain, squash_chain
from snapdelta.operators.skew import can_broadcast, null_safe_join, lookup_join
from snapdelta.plans import steps
from snapdelta.plans.publish import conform_to_schema, list_unpublished_versions
from snapdelta.scratch import checkpoint, materialize_and_count
from snapdelta.session import run_concurrently
from snapdelta.sources.store import Part, TableStore, Version

MIN_LIVE_RATIO = 0.5


class _BucketSet:
    """A subset of a layout's buckets, used to filter rows and manifest entries."""

    def __init__(self, buckets: DataFrame, layout: Layout):
        self._layout = layout
        self._names = [SOURCE, *layout.bucket_names]
        self._buckets, self._count = materialize_and_count(
            buckets.select(*self._names).distinct()
        )

    def rows_in(self, rows: DataFrame) -> DataFrame:
        bucketed_rows = assign_buckets(rows, self._layout)
        matched_rows = lookup_join(
            bucketed_rows,
            self._buckets,
            self._names,
            list(map(quoted, rows.columns)),
            "left_semi",
            self._count,
        )
        return matched_rows.drop(*self._layout.bucket_names)

    def rows_around(self, rows: DataFrame) -> DataFrame:
        """Return rows in these buckets if the set can be broadcast, otherwise rows in all buckets to avoid a shuffle."""
        return (
            self.rows_in(rows)
            if can_broadcast(self._count)
            else drop_missing_keys(rows, self._layout.keys)
        )

    def chunks_outside(self, manifest: DataFrame) -> DataFrame:
        return null_safe_join(manifest, self._buckets, self._names, "left_anti")


def publish_changed_chunks(
    store: TableStore,
    rows: DataFrame,
    stamp: str,
    min_live_share: float = MIN_LIVE_RATIO,
) -> dict[str, DataFrame]:
    """Publish a full snapshot incrementally, writing its new and changed buckets and reusing the other chunks.

    Buckets are compared by fingerprint to avoid rewriting unchanged ones. The diff compares only the changed
    buckets unless there are too many to broadcast. To limit read amplification, a file is not reused if its
    unchanged chunks hold less than `min_live_share` of its rows; its buckets are rewritten instead.

    Returns each layout's `compare_buckets` report, or an empty dict if the version is already published.
    """
    if not list_unpublished_versions(store, [stamp]):
        return {}
    rows, layouts = conform_to_schema(store, rows), store.table.layouts
    versioned_rows = rows.withColumn(VERSION, F.lit(stamp))
    current_rows = {
        layout.name: store.read(layout_name=layout.name) for layout in layouts
    }
    reports = {
        layout.name: checkpoint(
            compare_buckets(current_rows[layout.name], rows, layout, [SOURCE])
        )
        for layout in layouts
    }
    changed_by_layout = {
        name: report.filter(F.col(STATUS_COL) != "unchanged")
        for name, report in reports.items()
    }

    def write_layout(layout: Layout) -> steps.Parts:
        step = steps.build_layout_step(store, layout, versioned_rows, [stamp])
        rewrite = partial(
            _rewrite_buckets,
            store,
            layout,
            versioned_rows,
            stamp,
            changed_by_layout[layout.name],
            min_live_share,
        )
        return step.complete(lambda _: {stamp: rewrite()})

    changed_buckets = _BucketSet(changed_by_layout[layouts[0].name], layouts[0])
    changes = diff(
        changed_buckets.rows_around(current_rows[layouts[0].name]),
        changed_buckets.rows_around(rows),
    )
    steps.commit_versions(
        store, [write_next_version(store, stamp, changes, write_layout)]
    )
    return reports


def _rewrite_buckets(
    store: TableStore,
    layout: Layout,
    rows: DataFrame,
    stamp: str,
    touched: DataFrame,
    min_live_share: float,
) -> Part:
    """Rewrite the changed buckets and those in sparse files, then write a manifest of the new and reused chunks."""
    bucket_cols = [SOURCE, *layout.bucket_names]
    current_manifest = store.manifests({stamp: store.version().part(layout.name)})
    live_row_count = F.sum(NUM_ROWS).over(Window.partitionBy(FILENAME))
    unchanged_chunks = null_safe_join(
        current_manifest, touched.select(*bucket_cols), bucket_cols, "left_anti"
    ).withColumn("_live_rows", live_row_count)
    sparse_file_chunks = unchanged_chunks.filter(
        F.col("_live_rows") < min_live_share * F.col(FILE_ROWS)
    )
    buckets_to_rewrite = _BucketSet(
        touched.select(*bucket_cols).union(sparse_file_chunks.select(*bucket_cols)),
        layout,
    )

    written = steps.write_chunks(store, layout, buckets_to_rewrite.rows_in(rows))
    chunks = tag_chunks(written.chunks, store.table.dataset, layout).unionByName(
        buckets_to_rewrite.chunks_outside(current_manifest)
    )
    new_part = steps.get_parts_by_version(
        store, written.folder, [stamp], steps.write_manifest(store, layout, chunks)
    )[stamp]
    return replace(new_part, reuses_files=True)


def publish_patched(store: TableStore, patches: DataFrame, stamp: str) -> Version:
    """Apply a chain of patches to the current version and publish the result as version `stamp`.

    The squashed chain is used as the new version's diff, which avoids comparing the two versions.
    """
    if list_unpublished_versions(store, [stamp]):
        base = store.read().drop(SUPERKEY)
        changes = conform_to_schema(
            store, squash_chain(base, patches), besides=(VERSION, ACTION)
        )
        rows = checkpoint(
            conform_to_schema(store, apply_chain(base, patches).drop(PATCHED_IN_COL))
        ).withColumn(VERSION, F.lit(stamp))
        write_layout = partial(steps.complete_layout, store, rows=rows, stamps=[stamp])
        steps.commit_versions(
            store, [write_next_version(store, stamp, changes, write_layout)]
        )
    return store.version(stamp)


def write_next_version(
    store: TableStore,
    stamp: str,
    changes: DataFrame,
    write_layout: Callable[[Layout], steps.Parts],
) -> Version:
    """Write the next version with `changes` as its diff from the current one, calling `write_layout` per layout."""
    current_version = store.version()
    layouts = store.table.layouts
    layout_parts = run_concurrently(
        store.spark, [partial(write_layout, layout) for layout in layouts]
    )
    first_layout_parts = {
        current_version.stamp: current_version.part(layouts[0].name),
        **layout_parts[0],
    }
    step = steps.build_diff_step(
        store, {stamp: current_version.stamp}, first_layout_parts
    )
    diffs = step.complete(
        lambda _: {stamp: steps.write_diff_from_current(store, changes, stamp)}
    )
    parts = {
        layout.name: parts_by_stamp[stamp]
        for layout, parts_by_stamp in zip(layouts, layout_parts)
    }
    return Version(
        stamp, current_version.stamp, current_version.schema, parts, diffs[stamp]
    )


def roll_back(store: TableStore, target_stamp: str, stamp: str) -> Version:
    """Restore version `target_stamp` as a new version `stamp`, which must be later than the current version.

    The new version references the target's files, so only the diff needed by mirrors is written. Rolled-back
    versions remain readable.
    """
    if list_unpublished_versions(store, [stamp]):
        target_version = store.version(target_stamp)
        first_layout_name = store.table.layouts[0].name
        changes = diff(
            store.read(layout_name=first_layout_name),
            store.read(target_stamp, first_layout_name),
        )
        diff_part = steps.write_diff_from_current(store, changes, stamp)
        version = Version(
            stamp,
            store.current_stamp(),
            target_version.schema,
            target_version.layouts,
            diff_part,
            restored_from=target_stamp,
        )
        steps.commit_versions(store, [version])
    return store.version(stamp)
