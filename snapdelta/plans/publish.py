"""Publish full snapshots as versions of a table.

Input rows contain `source` and the published columns. Publishing runs one step per layout and one for the diff
concurrently, then writes the JSON manifest and the version record. To resume an interrupted run, call the same
function again; completed steps are rerun only if the snapshot has changed. Publishing an already published
version is a no-op.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import SUPERKEY, VERSION
from snapdelta.errors import StoreError
from snapdelta.functions.stamps import check_stamp
from snapdelta.operators.chunks import drop_missing_keys
from snapdelta.operators.diff import require_same_schema
from snapdelta.operators.history import build_change_feed, list_versions
from snapdelta.operators.projection import with_superkey
from snapdelta.plans import steps
from snapdelta.session import run_concurrently
from snapdelta.sources.store import AS_DELIVERED, TableStore, Version


def publish_version(store: TableStore, rows: DataFrame, stamp: str) -> Version:
    """Publish a full snapshot in all layouts, with its diff from the current version, and make it current.

    The snapshot is rejected if its columns or types differ from the current version's.
    """
    if list_unpublished_versions(store, [stamp]):
        _publish(
            store,
            rows.withColumn(VERSION, F.lit(stamp)),
            [stamp],
            diff_from_empty=False,
        )
    return store.version(stamp)


def publish_backlog(store: TableStore, rows: DataFrame) -> list[str]:
    """Publish every version in `rows`, identified by `version_ts`, and return the newly published stamps.

    All versions share one write per layout and one shuffle for their diffs. In an empty store, the first
    version's diff contains all its rows, so every version can be rebuilt from the diffs alone.
    """
    if stamps := list_unpublished_versions(store, list_versions(rows)):
        _publish(
            store,
            rows.filter(F.col(VERSION).isin(stamps)),
            stamps,
            diff_from_empty=True,
        )
    return stamps


def archive_deliveries(store: TableStore, rows: DataFrame) -> list[str]:
    """Archive every version in `rows` unmodified and return the newly archived stamps.

    Archived versions have no layouts and are not linked by diffs, so they can arrive in any order.
    """
    stamps = sorted(set(map(check_stamp, list_versions(rows))) - set(store.stamps()))
    if stamps:
        folder = store.new_folder("chunks", AS_DELIVERED)
        rows.filter(F.col(VERSION).isin(stamps)).write.partitionBy(VERSION).parquet(
            str(store.root / folder)
        )
        for stamp, part in steps.get_parts_by_version(store, folder, stamps).items():
            store.commit(
                Version(stamp, None, rows.drop(VERSION).schema, {AS_DELIVERED: part})
            )
    return stamps


def list_unpublished_versions(store: TableStore, stamps: Sequence[str]) -> list[str]:
    """Return the unpublished `stamps`, sorted. Raises `StoreError` if any of them predates the current version."""
    published = store.stamps()
    unpublished = sorted(set(map(check_stamp, stamps)) - set(published))
    if unpublished and published and unpublished[0] < published[-1]:
        raise StoreError(
            f"version {unpublished[0]} is older than the current version {published[-1]}"
        )
    return unpublished


def conform_to_schema(
    store: TableStore, rows: DataFrame, besides: Sequence[str] = (VERSION,)
) -> DataFrame:
    """Add the superkey if the current version has one, then validate `rows` against that version's schema.

    Columns in `besides` are not part of the table and are excluded from the comparison.
    """
    if store.current_stamp() is None:
        return rows
    schema = store.version().schema
    if (
        SUPERKEY in schema.names
        and SUPERKEY not in rows.columns
        and set(store.table.columns) <= set(rows.columns)
    ):
        rows = with_superkey(rows, store.table.columns)
    require_same_schema(schema, rows.drop(*besides).schema)
    return rows


def _publish(
    store: TableStore, rows: DataFrame, stamps: list[str], diff_from_empty: bool
) -> None:
    rows, layouts, current_stamp = (
        conform_to_schema(store, rows),
        store.table.layouts,
        store.current_stamp(),
    )
    previous_stamps = dict(zip(stamps, [current_stamp, *stamps]))
    diff_stamps = stamps if current_stamp or diff_from_empty else stamps[1:]
    layout_steps = [
        steps.build_layout_step(store, layout, rows, stamps) for layout in layouts
    ]

    # A version whose first layout must be written also needs a new diff, and both writes can run concurrently.
    eager_diff_stamps = [
        stamp for stamp in diff_stamps if stamp in layout_steps[0].missing
    ]
    jobs = [
        partial(step.complete, partial(steps.write_layout, store, layout, rows))
        for step, layout in zip(layout_steps, layouts)
    ]
    *layout_parts, eager_diff_chunks = run_concurrently(
        store.spark,
        [*jobs, partial(_write_changes, store, rows, stamps, eager_diff_stamps)],
    )
    first_layout_parts = {
        current_stamp: current_stamp
        and store.version(current_stamp).part(layouts[0].name),
        **layout_parts[0],
    }

    def write_diffs(missing_stamps: list[str]) -> steps.Parts:
        chunks = (
            eager_diff_chunks
            if missing_stamps == eager_diff_stamps
            else _write_changes(store, rows, stamps, missing_stamps)
        )
        return steps.write_diff_manifest(
            store,
            chunks,
            {
                stamp: first_layout_parts[previous_stamps[stamp]]
                for stamp in missing_stamps
            },
        )

    diffs = steps.build_diff_step(
        store,
        {stamp: previous_stamps[stamp] for stamp in diff_stamps},
        first_layout_parts,
    ).complete(write_diffs)
    schema, versions = rows.drop(VERSION).schema, []
    for stamp in stamps:
        parts = {
            layout.name: parts_by_stamp[stamp]
            for layout, parts_by_stamp in zip(layouts, layout_parts)
        }
        versions.append(
            Version(stamp, previous_stamps[stamp], schema, parts, diffs.get(stamp))
        )
    steps.commit_versions(store, versions)


def _write_changes(
    store: TableStore, rows: DataFrame, stamps: list[str], wanted: list[str]
) -> steps.WrittenChunks | None:
    """Write diff chunks for `wanted`, a subset of the new versions (`stamps`) that follow the current version."""
    if not wanted:
        return None
    layout = store.table.layouts[0]
    current_stamp = store.current_stamp()
    snapshots = drop_missing_keys(rows, layout.keys)
    if current_stamp:
        snapshots = snapshots.unionByName(
            store.read(current_stamp, layout.name).withColumn(
                VERSION, F.lit(current_stamp)
            )
        )
    # The superkey is derived from the other columns, so recompute it for the changed rows instead of shuffling it.
    derived_cols = (
        [SUPERKEY] if {SUPERKEY, *store.table.columns} <= set(rows.columns) else []
    )
    change_feed = build_change_feed(
        snapshots.drop(*derived_cols),
        [current_stamp, *stamps] if current_stamp else stamps,
        from_empty=not current_stamp,
    )
    changes = change_feed.filter(F.col(VERSION).isin(wanted))
    return steps.write_diff_chunks(
        store, with_superkey(changes, store.table.columns) if derived_cols else changes
    )
