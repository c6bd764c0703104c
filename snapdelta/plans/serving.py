"""Read APIs for table store clients and mirrors: range queries, chunk lookups, incremental sync and exports."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.columns import SOURCE, SUPERKEY, TAG
from snapdelta.errors import StoreError
from snapdelta.functions.buckets import KEY_FUNCTIONS, ORDER_PRESERVING_KEYS
from snapdelta.functions.names import quoted
from snapdelta.functions.tags import chunk_digest, chunk_tag
from snapdelta.layout import Layout
from snapdelta.operators.chunks import label_groups
from snapdelta.operators.manifests import audit_chunks
from snapdelta.operators.patches import PATCHED_IN_COL, apply_chain
from snapdelta.scratch import checkpoint
from snapdelta.sources.chunk_files import write_csv_files
from snapdelta.sources.manifest_json import (
    build_manifest_documents,
    read_bucket_kinds,
    write_manifest_json,
)
from snapdelta.sources.readers import create_local_dataframe
from snapdelta.sources.store import TableStore


def read_range(
    store: TableStore,
    layout_name: str,
    lower: Mapping[str, Any],
    upper: Mapping[str, Any],
    stamp: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Read a version's rows between the inclusive bounds `lower` and `upper`, optionally filtered by source.

    A missing bound leaves that side unbounded. Files are pruned by chunk bucket and labels, with no limit on the
    number read. Files are clustered by the layout's first key, so choose the layout that starts with the most
    selective key.
    """
    version = store.version(stamp)
    layout = store.table.layout(layout_name)
    lower, upper = _cast_bounds(lower, version.schema), _cast_bounds(
        upper, version.schema
    )
    chunk_end, range_start = _comparable_label_and_bound(
        layout, layout.highest_label, lower
    )
    chunk_start, range_end = _comparable_label_and_bound(
        layout, layout.lowest_label, upper
    )
    ordered_buckets = [
        bucket for bucket in layout.buckets if bucket.kind in ORDER_PRESERVING_KEYS
    ]
    pruning_filters = [
        chunk_end >= range_start,
        chunk_start <= range_end,
        *[lower[name] <= upper[name] for name in lower if name in upper],
        *[
            F.col(bucket.name) >= bucket.function(lower[bucket.key])
            for bucket in ordered_buckets
            if bucket.key in lower
        ],
        *[
            F.col(bucket.name) <= bucket.function(upper[bucket.key])
            for bucket in ordered_buckets
            if bucket.key in upper
        ],
        F.col(SOURCE) == source,
    ]
    chunks = store.manifest(version.stamp, layout_name)
    for condition in pruning_filters:
        chunks = chunks.filter(F.coalesce(condition, F.lit(True)))

    rows = store.read_files_of(chunks, version, layout)
    for name, bound in lower.items():
        rows = rows.filter(F.col(quoted(name)) >= bound)
    for name, bound in upper.items():
        rows = rows.filter(F.col(quoted(name)) <= bound)
    return rows


def _cast_bounds(bounds: Mapping[str, Any], schema: StructType) -> dict[str, Column]:
    return {
        name: F.lit(bound).cast(schema[name].dataType)
        for name, bound in bounds.items()
        if bound is not None
    }


def _comparable_label_and_bound(
    layout: Layout, label: str, bounds: Mapping[str, Column]
) -> tuple[Column, Column]:
    """Return a label and a range bound as comparable structs, both truncated before the first unbounded key."""
    keys = list(takewhile(lambda key: key in bounds, layout.keys))
    return (
        F.struct(*[F.col(label)[key].alias(key) for key in keys]),
        F.struct(*[bounds[key].alias(key) for key in keys]),
    )


def tags_at(
    store: TableStore, layout_name: str, points: DataFrame, stamp: str | None = None
) -> DataFrame:
    """Return the distinct `tag` values of the chunks that cover `points`.

    `points` must have `source` and the layout's label columns. Buckets are computed using the bucket kinds in the
    version's JSON manifest. Joining to the manifest adds each bucket's remaining chunks and the original timestamps
    of reused chunks. A bucket missing from the version gets the tag it would have if it existed.
    """
    version = store.version(stamp)
    layout = store.table.layout(layout_name)
    # A version without chunks has no manifest page, so fall back to the layout's bucket kinds.
    manifest_kinds = read_bucket_kinds(
        store.spark, store.json_manifest(version.stamp), layout_name
    )
    kinds = manifest_kinds or [(bucket.key, bucket.kind) for bucket in layout.buckets]

    def first_chunk_digest(buckets: list[tuple[str, Column]]) -> Column:
        return chunk_digest(
            store.table.dataset, F.col(SOURCE), layout_name, buckets, F.lit(0)
        ).alias("digest")

    requested = points.select(
        first_chunk_digest(
            [(key, KEY_FUNCTIONS[kind](F.col(quoted(key)))) for key, kind in kinds]
        )
    )
    digest = first_chunk_digest(
        [(bucket.key, F.col(bucket.name)) for bucket in layout.buckets]
    )
    joined = requested.distinct().join(
        store.manifest(version.stamp, layout_name).select(digest, TAG), "digest", "left"
    )
    return joined.select(
        F.coalesce(TAG, chunk_tag(F.col("digest"), F.lit(version.stamp))).alias(TAG)
    )


class FetchedChunks(NamedTuple):
    """The fetched `rows`, with `tag` as the first column, and the requested tags not found (`unknown_tags`)."""

    rows: DataFrame
    unknown_tags: DataFrame


def fetch_chunks(
    store: TableStore,
    layout_name: str,
    tags: str | Iterable[str] | DataFrame,
    stamp: str | None = None,
) -> FetchedChunks:
    """Fetch chunks by tag, deduplicating the tags and reading only the files that contain those chunks.

    Raises a StoreError if a chunk's row count or labels do not match the manifest.
    """
    if not isinstance(tags, DataFrame):
        tags = create_local_dataframe(
            store.spark,
            list(zip([tags] if isinstance(tags, str) else tags)),
            f"{TAG} string",
        )
    version = store.version(stamp)
    layout = store.table.layout(layout_name)
    joined = checkpoint(
        tags.select(TAG)
        .distinct()
        .join(store.manifest(version.stamp, layout_name), TAG, "left")
    )
    chunks = joined.filter(F.col(SOURCE).isNotNull())
    rows = store.read_tagged_chunks(chunks, layout, version.schema)
    if mismatch := audit_chunks(
        chunks, label_groups(rows, layout, [TAG]), [TAG]
    ).first():
        raise StoreError(
            f"chunk {mismatch[TAG]} does not match its manifest: {mismatch.problem}"
        )
    return FetchedChunks(rows, joined.filter(F.col(SOURCE).isNull()).select(TAG))


def catch_up(
    store: TableStore, mirror: DataFrame | None = None, mirror_stamp: str | None = None
) -> DataFrame:
    """Apply subsequent diffs to a mirror of version `mirror_stamp` and return the current version's distinct rows.

    Raises an error if the version is not in the store or the diffs span a schema change. If `mirror` and
    `mirror_stamp` are both omitted, does a full load of the current version.
    """
    if (mirror is None) != (mirror_stamp is None):
        raise ValueError("a mirror and the stamp of its version go together")
    if mirror is None:
        return store.read().distinct()
    newer_versions = store.versions_after(mirror_stamp)
    if schema_changes := [
        version.stamp for version in newer_versions if version.schema_change
    ]:
        raise StoreError(
            f"the columns changed with version {schema_changes[-1]}, so the mirror must start anew"
        )
    return (
        apply_chain(mirror, store.read_diffs(newer_versions)).drop(PATCHED_IN_COL)
        if newer_versions
        else mirror.distinct()
    )


def export_csv(store: TableStore, folder: str, stamp: str | None = None) -> None:
    """Write a version's published columns to a new folder as CSV files, sorted by its first layout's keys."""
    unbucketed = replace(store.table.layouts[0], buckets=())
    write_csv_files(store.read(stamp).drop(SUPERKEY), unbucketed, [SOURCE], folder)


def export_manifest(store: TableStore, folder: str, stamp: str | None = None) -> None:
    """Write a version's nested JSON manifest, covering all layouts, to a new folder outside the store."""
    table = store.table
    documents = [
        build_manifest_documents(store.manifest(stamp, layout.name), table, layout)
        for layout in table.layouts
    ]
    write_manifest_json(documents, folder)
