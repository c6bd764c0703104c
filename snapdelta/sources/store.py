"""Versioned table store: immutable Parquet folders, referenced by one small JSON commit record per version.

    <root>/chunks/<dataset>/<table>/<layout>/<write id>/version_ts=<stamp>/source=<source>/*.parquet
    <root>/diffs/<dataset>/<table>/<layout>/<write id>/version_ts=<stamp>/source=<source>/*.parquet
    <root>/manifests/<dataset>/<table>/<layout>/<write id>/*.parquet
    <root>/json/<dataset>/<table>/manifests/<write id>/stamp=<stamp>/*.json
    <root>/progress/<dataset>/<table>/<stamp>/<step>/<attempt>.json
    <root>/versions/<dataset>/<table>/<stamp>.json

Every write goes to a new folder, and nothing is ever moved or overwritten. A version is committed once its
record exists, and the version with the greatest stamp is current. Readers locate data only through commit records,
so they never see the output of an interrupted write. Only one publisher per table may run at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.columns import (
    ACTION,
    FILE_ROWS,
    FILENAME,
    NUM_ROWS,
    ROW_OFFSET,
    SOURCE,
    SUPERKEY,
    TAG,
    VERSION,
)
from snapdelta.errors import StoreError
from snapdelta.functions.names import quoted
from snapdelta.functions.stamps import check_stamp
from snapdelta.layout import Layout
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.skew import can_broadcast, null_safe_join
from snapdelta.schema_change import SchemaChange
from snapdelta.scratch import checkpoint, materialize_and_count
from snapdelta.sources.filesystem import RecordLog, StoragePath
from snapdelta.sources.readers import (
    escape_glob,
    restore_empty_partition_values,
    create_local_dataframe,
)
from snapdelta.spec import Table

# Placeholder layout name for rows that are stored as delivered, without a layout.
AS_DELIVERED = "as_delivered"

_MASK_WORDS = 16
_ROW_POSITION_COLUMNS = {"_file": "_metadata.file_name", "_row": "_metadata.row_index"}


@dataclass(frozen=True)
class Part:
    """The storage location of one layout or diff. Paths are relative to the store root.

    `written_for` is the version that wrote the rows; a rollback reuses them in a later version. If `reuses_files`
    is set, the manifest also references chunks in earlier versions' files, which may contain stale chunks too.
    """

    written_for: str
    folders: list[str]
    manifest: str | None = None
    reuses_files: bool = False


@dataclass(frozen=True)
class Version:
    """A published version. `diff` holds the changes since the `previous` version.

    If there is a `schema_change` between the two, the diff contains only their common columns.
    """

    stamp: str
    previous: str | None
    schema: StructType
    layouts: Mapping[str, Part]
    diff: Part | None = None
    restored_from: str | None = None
    schema_change: SchemaChange | None = None
    json_manifest: str | None = None

    def part(self, layout_name: str | None = None) -> Part:
        """Return the part for the given layout, defaulting to the version's first layout."""
        if layout_name is None:
            return next(iter(self.layouts.values()))
        if layout_name not in self.layouts:
            raise StoreError(f"version {self.stamp} has no layout {layout_name!r}")
        return self.layouts[layout_name]

    def diff_part(self) -> Part:
        """Return the part that holds the version's diff."""
        if self.diff is None:
            raise StoreError(f"version {self.stamp} was published without a diff")
        return self.diff

    def diff_schema(self) -> StructType:
        """Return the schema of the version's diff."""
        excluded = [SUPERKEY, *self.schema_change.added] if self.schema_change else []
        return StructType(
            [column for column in self.schema if column.name not in excluded]
        ).add(ACTION, "integer")


def extract_version_folder(filename: Column) -> Column:
    """Extract the version folder, as listed in `Part.folders`, from a manifest entry's filename."""
    return F.regexp_extract(filename, f"^(.*/{VERSION}=[^/]*)/", 1)


class TableStore:
    """Reads and commits the versions of one table under a store root."""

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.table = table
        # Manifests are immutable, so file listing and schema inference only need to run once for each.
        self._read_manifest = cache(
            lambda folder: spark.read.parquet(escape_glob(f"{self.root}/{folder}"))
        )

    def stamps(self) -> list[str]:
        """List the stamps of all published versions, oldest first."""
        return [name.removesuffix(".json") for name in self._area("versions").names()]

    def current_stamp(self) -> str | None:
        """Return the latest stamp, or None if the store is empty."""
        return max(self.stamps(), default=None)

    def version(self, stamp: str | None = None) -> Version:
        """Load a version's commit record, defaulting to the current version."""
        stamp = stamp or self.current_stamp()
        record_path = self._area("versions") / f"{stamp}.json"
        if stamp is None or not record_path.exists():
            raise StoreError(
                f"table {self.table.name!r} has no version {stamp or 'yet'} in {self.root}"
            )
        record = record_path.read_record()
        record["schema"] = StructType.fromJson(record["schema"])
        record["layouts"] = {
            name: Part(**part) for name, part in record["layouts"].items()
        }
        record["diff"] = record["diff"] and Part(**record["diff"])
        record["schema_change"] = record.get("schema_change") and SchemaChange(
            **record["schema_change"]
        )
        return Version(**record)

    def versions_after(self, stamp: str) -> list[Version]:
        """Return the versions after `stamp`, oldest first. `stamp` must exist in the store."""
        stamps = self.stamps()
        if stamp not in stamps:
            raise StoreError(
                f"table {self.table.name!r} has no version {stamp!r} in {self.root}"
            )
        return [self.version(candidate) for candidate in stamps if candidate > stamp]

    def read(
        self, stamp: str | None = None, layout_name: str | None = None
    ) -> DataFrame:
        """Read a version in the given layout, defaulting to its first. Only that version's files are listed."""
        version = self.version(stamp)
        layout_name = layout_name or next(iter(version.layouts))
        return self.read_part(version.part(layout_name), layout_name, version.schema)

    def read_part(self, part: Part, layout_name: str, schema: StructType) -> DataFrame:
        """Read one layout of a version, whether or not the version is published."""
        if part.reuses_files:
            return self.read_chunks(
                self.manifests({part.written_for: part}),
                self.table.layout(layout_name),
                schema,
            )
        return self._scan(part.folders, schema).drop(*_ROW_POSITION_COLUMNS)

    def read_files_of(
        self, chunks: DataFrame, version: Version, layout: Layout
    ) -> DataFrame:
        """Read all of a version's rows from the files that contain the given chunks."""
        file_chunks = self.manifest(version.stamp, layout.name).join(
            chunks.select(FILENAME), FILENAME, "left_semi"
        )
        return self.read_chunks(file_chunks, layout, version.schema)

    def read_chunks(
        self, chunks: DataFrame, layout: Layout, schema: StructType
    ) -> DataFrame:
        """Read the rows referenced by the given manifest entries, opening only the files that contain them.

        Fully selected files are scanned directly. Partially selected files are filtered with a row-level bitmask.
        """
        files = checkpoint(
            chunks.groupBy(FILENAME).agg(
                (F.sum(NUM_ROWS) == F.max(FILE_ROWS)).alias("whole")
            )
        )
        file_entries = files.collect()
        full_df = self._scan(
            [name for name, is_full in file_entries if is_full], schema
        ).drop(*_ROW_POSITION_COLUMNS)
        if all(is_full for _, is_full in file_entries):
            return full_df
        partial_file_chunks = chunks.join(
            files.filter("NOT whole").select(FILENAME), FILENAME, "left_semi"
        )
        masks, num_masks = materialize_and_count(
            _build_row_bitmasks(partial_file_chunks)
        )
        # A bitmask plus its file name is twice the size of a key-only row.
        masks = (
            F.broadcast(masks)
            if can_broadcast(2 * num_masks)
            else masks.hint("shuffle_hash")
        )
        partial_df = self._scan(
            [name for name, is_full in file_entries if not is_full], schema
        )
        with_span_df = partial_df.withColumn(
            "_span", F.expr(f"_row div {64 * _MASK_WORDS}")
        )
        is_selected = (
            f"getbit(_mask[int(_row div 64 % {_MASK_WORDS})], int(_row % 64)) = 1"
        )
        selected_df = null_safe_join(
            with_span_df, masks, ["_file", SOURCE, "_span"]
        ).filter(is_selected)
        return full_df.union(selected_df.select(*map(quoted, schema.names)))

    def read_tagged_chunks(
        self, chunks: DataFrame, layout: Layout, schema: StructType, tag_col: str = TAG
    ) -> DataFrame:
        """Read the rows of the given chunks, prepending each row's chunk tag as the column `tag_col`."""
        chunks = checkpoint(chunks)
        chunks_per_file = dict(chunks.groupBy(FILENAME).count().collect())
        # Include the file in the join key to spread a bucket with many chunks across as many tasks.
        join_keys = ["_file", SOURCE, *layout.bucket_names]
        chunk_ranges = chunks.withColumn(
            "_file", F.substring_index(FILENAME, "/", -1)
        ).select(
            *join_keys,
            F.col(TAG).alias(tag_col),
            F.col(ROW_OFFSET).alias("_first_row"),
            F.col(NUM_ROWS).alias("_length"),
        )
        # A chunk entry includes a file name and a tag, so it is twice the size of a key-only row.
        chunk_ranges = (
            F.broadcast(chunk_ranges)
            if can_broadcast(2 * sum(chunks_per_file.values()))
            else chunk_ranges
        )
        joined = null_safe_join(
            assign_buckets(self._scan(list(chunks_per_file), schema), layout),
            chunk_ranges,
            join_keys,
        )
        return joined.filter("_row - _first_row BETWEEN 0 AND _length - 1").select(
            tag_col, *map(quoted, schema.names)
        )

    def read_diff(self, stamp: str | None = None) -> DataFrame:
        """Read the rows that changed between a version and its predecessor, with `action_code`."""
        return self.read_diffs([self.version(stamp)]).drop(VERSION)

    def read_diffs(self, versions: Sequence[Version]) -> DataFrame:
        """Read the diffs of one or more versions as a patch chain, with `action_code` and `version_ts`."""
        folders = [
            folder for version in versions for folder in version.diff_part().folders
        ]
        return self._scan(
            folders, versions[0].diff_schema().add(VERSION, "string")
        ).drop(*_ROW_POSITION_COLUMNS)

    def manifest(
        self, stamp: str | None = None, layout_name: str | None = None
    ) -> DataFrame:
        """Return one row per chunk of a version's layout, with `tag`; see `write_packed_chunks` for other columns."""
        version = self.version(stamp)
        return self.manifests({version.stamp: version.part(layout_name)})

    def diff_manifest(self, stamp: str | None = None) -> DataFrame:
        """Return one row per chunk of a version's diff, with the columns of `manifest` plus `canon_tag`."""
        version = self.version(stamp)
        return self.manifests({version.stamp: version.diff_part()})

    def json_manifest(self, stamp: str | None = None) -> str:
        """Return the folder of the nested JSON manifest published with a version."""
        version = self.version(stamp)
        if version.json_manifest is None:
            raise StoreError(
                f"version {version.stamp} was stored as delivered and has no manifest"
            )
        return str(self.root / version.json_manifest)

    def manifests(self, parts: Mapping[str, Part]) -> DataFrame:
        """Union the manifests of one or more parts, published or not, using each key in `parts` as `version_ts`.

        Parts that were written together share one scan.
        """
        stamps_by_manifest = defaultdict(lambda: defaultdict(list))
        for stamp, part in parts.items():
            if part.manifest is None:
                raise StoreError(
                    f"version {part.written_for} was stored as delivered and has no manifest"
                )
            stamps_by_manifest[part.manifest][part.written_for].append(stamp)

        def scan_manifest(
            folder: str, stamp_mapping: Mapping[str, list[str]]
        ) -> DataFrame:
            lookup = F.from_json(
                F.lit(json.dumps(stamp_mapping)), "map<string, array<string>>"
            )
            chunks = self._read_manifest(folder).filter(
                F.col(VERSION).isin(list(stamp_mapping))
            )
            return chunks.withColumn(VERSION, F.explode(lookup[F.col(VERSION)]))

        return reduce(
            DataFrame.unionByName,
            [scan_manifest(*entry) for entry in stamps_by_manifest.items()],
        )

    def new_folder(self, prefix: str, name: str) -> str:
        """Generate a unique output path, relative to the store root."""
        return (
            f"{prefix}/{self.table.dataset}/{self.table.name}/{name}/{uuid.uuid4().hex}"
        )

    def finished_step(self, stamp: str, step: str) -> Part | None:
        """Return the latest output of a publish step for `stamp`, or None if no run has completed the step."""
        return next(
            (
                Part(**record)
                for record in RecordLog(self._area("progress") / stamp / step).last()
            ),
            None,
        )

    def finish_step(self, stamp: str, step: str, part: Part) -> None:
        """Mark a publish step for `stamp` as complete and record its output."""
        RecordLog(self._area("progress") / stamp / step).append(asdict(part))

    def commit(self, version: Version) -> None:
        """Publish a version by writing its commit record. All of its parts must already be written."""
        if version.previous and version.previous != self.current_stamp():
            raise StoreError(
                f"version {version.stamp} was made to follow {version.previous}, which is not current"
            )
        record = {**asdict(version), "schema": version.schema.jsonValue()}
        (self._area("versions") / f"{check_stamp(version.stamp)}.json").write_record(
            record
        )

    def _area(self, prefix: str) -> StoragePath:
        return self.root / prefix / self.table.dataset / self.table.name

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given paths with one scan per write, adding each row's file name and row index."""
        paths_by_base = defaultdict(list)
        for path in paths:
            paths_by_base[path.rpartition(f"/{VERSION}=")[0]].append(
                escape_glob(str(self.root / path))
            )
        columns = [
            *map(quoted, schema.names),
            *[
                F.col(field).alias(name)
                for name, field in _ROW_POSITION_COLUMNS.items()
            ],
        ]
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", str(self.root / base))
            .parquet(*scan_paths)
            .select(*columns)
            for base, scan_paths in paths_by_base.items()
        ]
        if not scans:
            return create_local_dataframe(self.spark, [], schema).withColumns(
                {"_file": F.lit(""), "_row": F.lit(0)}
            )
        return restore_empty_partition_values(reduce(DataFrame.union, scans), [SOURCE])


def _build_row_bitmasks(chunks: DataFrame) -> DataFrame:
    """Build a `_mask` of 64-bit words marking the chunks' rows for each `_span` of consecutive rows in a file."""
    end = f"({ROW_OFFSET} + {NUM_ROWS})"
    start_bit = f"greatest({ROW_OFFSET} - 64 * _word, 0)"
    end_bit = f"least({end} - 64 * _word, 64)"
    bits = f"shiftleft(-1L, int({start_bit})) & shiftrightunsigned(-1L, int(64 - {end_bit}))"
    words = [
        F.expr(f"bit_or(if(_word % {_MASK_WORDS} = {index}, _bits, 0))")
        for index in range(_MASK_WORDS)
    ]
    filename = F.substring_index(FILENAME, "/", -1)
    span = F.expr(f"_word div {_MASK_WORDS}")
    return (
        chunks.withColumn(
            "_word",
            F.explode(F.expr(f"sequence({ROW_OFFSET} div 64, ({end} - 1) div 64)")),
        )
        .withColumn("_bits", F.expr(bits))
        .groupBy(filename.alias("_file"), SOURCE, span.alias("_span"))
        .agg(F.array(*words).alias("_mask"))
    )
