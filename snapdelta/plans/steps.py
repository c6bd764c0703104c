"""Resumable publish steps. Each writes one layout or the diffs for a set of versions to new folders in the store.

Input rows have `source`, `version_ts` and the published columns. A step's output is not visible until a version's
commit record references it. Completed steps are recorded in the store, and a restarted run skips a step only if
its output matches what that run would write. The two can differ if a file lands before the restart.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import FILENAME, SOURCE, VERSION
from snapdelta.layout import Layout
from snapdelta.operators.fingerprints import have_same_rows
from snapdelta.operators.manifests import tag_chunks, tag_diff_chunks
from snapdelta.scratch import checkpoint
from snapdelta.sources.chunk_files import write_packed_chunks
from snapdelta.sources.manifest_json import (
    build_manifest_documents,
    write_manifest_json,
)
from snapdelta.sources.store import Part, TableStore, Version

# Maps each version timestamp to the part that a step wrote for it.
Parts = Mapping[str, Part]


@dataclass(frozen=True)
class WrittenChunks:
    """A `folder` of chunk files and one metadata row per chunk. Paths are relative to the store's root."""

    folder: str
    chunks: DataFrame


def write_chunks(
    store: TableStore, layout: Layout, rows: DataFrame, prefix: str = "chunks"
) -> WrittenChunks:
    """Write rows as the layout's chunks to a new folder under `prefix` in the store."""
    folder = store.new_folder(prefix, layout.name)
    chunks = write_packed_chunks(
        rows, layout, [VERSION, SOURCE], str(store.root / folder)
    )
    return WrittenChunks(
        folder, chunks.withColumn(FILENAME, F.concat(F.lit(f"{folder}/"), FILENAME))
    )


def write_manifest(store: TableStore, layout: Layout, tagged_chunks: DataFrame) -> str:
    """Write a manifest and return its folder."""
    folder = store.new_folder("manifests", layout.name)
    tagged_chunks.write.parquet(str(store.root / folder))
    return folder


def write_layout(
    store: TableStore, layout: Layout, rows: DataFrame, stamps: Sequence[str]
) -> Parts:
    """Write the chunks and the manifest of the given versions in one layout."""
    written = write_chunks(
        store, layout, rows.filter(F.col(VERSION).isin(list(stamps)))
    )
    manifest = write_manifest(
        store, layout, tag_chunks(written.chunks, store.table.dataset, layout)
    )
    return get_parts_by_version(store, written.folder, stamps, manifest)


def write_diff_chunks(store: TableStore, changes: DataFrame) -> WrittenChunks:
    """Write diff rows as chunks of the table's first layout. The diff is checkpointed to avoid recomputation."""
    return write_chunks(store, store.table.layouts[0], checkpoint(changes), "diffs")


def write_diff_manifest(
    store: TableStore, written: WrittenChunks, base_parts: Mapping[str, Part | None]
) -> Parts:
    """Tag written diff chunks with the base chunks they apply to, and write their manifest.

    `base_parts` maps each diff's timestamp to its base version's first layout, or None if it has no base version.
    """
    dataset = store.table.dataset
    layout = store.table.layouts[0]
    existing = {stamp: part for stamp, part in base_parts.items() if part}
    base_chunks = (
        store.manifests(existing)
        if existing
        else tag_chunks(written.chunks, dataset, layout).limit(0)
    )
    manifest = write_manifest(
        store, layout, tag_diff_chunks(written.chunks, base_chunks, dataset, layout)
    )
    return get_parts_by_version(store, written.folder, list(base_parts), manifest)


def write_diff_from_current(store: TableStore, changes: DataFrame, stamp: str) -> Part:
    """Write the diff from the current version to version `stamp`. `changes` must include `action_code`."""
    written = write_diff_chunks(store, changes.withColumn(VERSION, F.lit(stamp)))
    return write_diff_manifest(
        store, written, {stamp: store.version().part(store.table.layouts[0].name)}
    )[stamp]


def get_parts_by_version(
    store: TableStore, folder: str, stamps: Sequence[str], manifest: str | None = None
) -> Parts:
    """Return each version's part of a single write. An empty version has no partition folder."""
    subfolders = set((store.root / folder).names())
    return {
        stamp: Part(
            stamp,
            [f"{folder}/{name}" for name in subfolders & {f"{VERSION}={stamp}"}],
            manifest,
        )
        for stamp in stamps
    }


class PublishStep:
    """A resumable publish step for a set of versions. `names` maps each version timestamp to its step name.

    If `is_reusable` is given, output from a previous run is reused only when `is_reusable(stamp, part)` is true.
    """

    def __init__(
        self,
        store: TableStore,
        names: Mapping[str, str],
        is_reusable: Callable[[str, Part], bool] | None = None,
    ):
        self._store, self._names = store, names
        finished = {
            stamp: store.finished_step(stamp, name) for stamp, name in names.items()
        }
        self._parts = {
            stamp: part
            for stamp, part in finished.items()
            if part and (not is_reusable or is_reusable(stamp, part))
        }

    @property
    def missing(self) -> list[str]:
        """The timestamps of the versions for which this step is still pending."""
        return [stamp for stamp in self._names if stamp not in self._parts]

    def complete(self, write: Callable[[list[str]], Parts]) -> Parts:
        """Call `write` for the pending versions, mark them as finished, and return the parts of all versions."""
        if pending := self.missing:
            self._parts.update(write(pending))
            for stamp in pending:
                self._store.finish_step(stamp, self._names[stamp], self._parts[stamp])
        return self._parts


def build_layout_step(
    store: TableStore, layout: Layout, rows: DataFrame, stamps: Sequence[str]
) -> PublishStep:
    """Build the step that writes one layout. Previous output is reused if its rows match the current delivery."""
    schema = rows.drop(VERSION).schema
    buckets = [(bucket.name, bucket.key, bucket.kind) for bucket in layout.buckets]
    signature = repr(
        [
            schema.simpleString(),
            layout.keys,
            buckets,
            layout.descending,
            layout.max_chunk_length,
        ]
    )

    def is_reusable(stamp: str, part: Part) -> bool:
        delivery = rows.filter(F.col(VERSION) == stamp).drop(VERSION)
        return have_same_rows(
            store.read_part(part, layout.name, schema), delivery, layout
        )

    name = f"layout-{layout.name}-{hashlib.sha256(signature.encode()).hexdigest()[:16]}"
    return PublishStep(store, dict.fromkeys(stamps, name), is_reusable)


def build_diff_step(
    store: TableStore, previous: Mapping[str, str | None], first_layout_parts: Parts
) -> PublishStep:
    """Build the step that writes each version's diff. `previous` maps each version to its base version.

    The step name includes the write IDs of both versions' first layouts, so rewriting either invalidates the diff.
    """

    def write_id(stamp: str | None) -> str:
        return (
            first_layout_parts[stamp].manifest.rpartition("/")[2]
            if stamp
            else "nothing"
        )

    return PublishStep(
        store,
        {
            stamp: f"diff-from-{write_id(base)}-to-{write_id(stamp)}"
            for stamp, base in previous.items()
        },
    )


def complete_layout(
    store: TableStore, layout: Layout, rows: DataFrame, stamps: Sequence[str]
) -> Parts:
    """Run `write_layout`, skipping versions whose layout a previous run already wrote with the same rows."""
    return build_layout_step(store, layout, rows, stamps).complete(
        partial(write_layout, store, layout, rows)
    )


def commit_versions(store: TableStore, versions: Sequence[Version]) -> None:
    """Write the JSON manifests and commit the versions in order. All their parts must already be written."""
    table = store.table
    folder = store.new_folder("json", "manifests")
    documents = [
        build_manifest_documents(
            store.manifests({v.stamp: v.part(layout.name) for v in versions}),
            table,
            layout,
        )
        for layout in table.layouts
        if layout.name in versions[0].layouts
    ]
    write_manifest_json(documents, str(store.root / folder), by_version=True)
    for version in versions:
        version_folder = f"{folder}/stamp={version.stamp}"
        if not (store.root / version_folder).exists():
            (store.root / version_folder / "no-chunks.json").create()
        store.commit(replace(version, json_manifest=version_folder))
