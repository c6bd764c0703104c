"""Schema evolution: publish a version with a new schema and read earlier versions with the current schema."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import SUPERKEY, VERSION
from snapdelta.errors import SchemaMismatchError, SpecError
from snapdelta.functions.names import quoted
from snapdelta.operators.chunks import drop_missing_keys
from snapdelta.operators.diff import diff, require_same_schema
from snapdelta.operators.projection import with_superkey
from snapdelta.plans.publish import list_unpublished_versions
from snapdelta.plans.revise import write_next_version
from snapdelta.plans.steps import commit_versions, complete_layout
from snapdelta.sources.store import TableStore, Version


def publish_schema_change(store: TableStore, rows: DataFrame, stamp: str) -> Version:
    """Publish a full snapshot with the schema changes declared in the spec's `changes`.

    Undeclared schema differences are rejected. Earlier versions keep their files and schemas. The diff compares
    only the columns common to both versions, so a schema change alone produces no additions or deletions.
    """
    change = store.table.changes
    first_layout = store.table.layouts[0]
    if change is None:
        raise SpecError(f"the spec of table {store.table.name!r} declares no changes")
    if list_unpublished_versions(store, [stamp]):
        change.check(store.version().schema)
        changed_cols = {*change.added, *change.renamed.values(), *change.widened}
        if changed_keys := sorted(
            changed_cols
            & {key for layout in store.table.layouts for key in layout.keys}
        ):
            raise SchemaMismatchError(
                f"the layout keys {changed_keys} cannot change, since chunks are named by them"
            )
        old_rows, rows = change.apply(
            store.read(layout_name=first_layout.name)
        ), change.widen(rows)
        if SUPERKEY in old_rows.columns:
            rows = with_superkey(rows, store.table.columns)
        require_same_schema(old_rows.schema, rows.schema)

        changes = diff(
            *[
                df.drop(SUPERKEY, *change.added)
                for df in (old_rows, drop_missing_keys(rows, first_layout.keys))
            ]
        )
        versioned_rows = rows.withColumn(VERSION, F.lit(stamp))
        version = write_next_version(
            store,
            stamp,
            changes,
            lambda layout: complete_layout(store, layout, versioned_rows, [stamp]),
        )
        commit_versions(
            store, [replace(version, schema=rows.schema, schema_change=change)]
        )
    return store.version(stamp)


def read_under_current_schema(store: TableStore, stamp: str) -> DataFrame:
    """Read a version and apply all later schema changes, without rewriting files or recomputing superkeys."""
    rows = store.read(stamp)
    for later_version in [
        store.version(other) for other in store.stamps() if other > stamp
    ]:
        rows = (
            later_version.schema_change.apply(rows)
            if later_version.schema_change
            else rows
        )
    return rows.select(*map(quoted, store.version().schema.names))


def read_all_versions(store: TableStore) -> DataFrame:
    """Union all versions using the current schema, with `version_ts` as the first column."""
    version_dfs = [
        read_under_current_schema(store, stamp).select(F.lit(stamp).alias(VERSION), "*")
        for stamp in store.stamps()
    ]
    return reduce(DataFrame.union, version_dfs)
