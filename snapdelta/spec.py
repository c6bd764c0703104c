"""Dataset specs, which define a dataset's sources, their schemas and the published output.

A spec is a JSON document; see `snapdelta/datasets` for two examples. Parsing resolves every name in the spec, so
an invalid spec is rejected before any data is accessed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from snapdelta.errors import SpecError
from snapdelta.functions.csv_fields import FIELD_TYPES
from snapdelta.functions.transforms import TRANSFORMS, Transform
from snapdelta.layout import DEFAULT_CHUNK_LENGTH, Bucket, Layout
from snapdelta.schema_change import SchemaChange

SORT_ORDERS = ("asc", "desc")
CHUNK_LENGTH_PATTERN = "0*[1-9][0-9]*"

Names = str | tuple[str, ...]
ColumnMapping = Mapping[Names, Names]


@dataclass(frozen=True)
class Field:
    """An input column: its CSV `header`, its `name` in typed deliveries and its declared `type`."""

    header: str
    name: str
    type: str

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            raise SpecError(f"field {self.header!r} has the unknown type {self.type!r}")


@dataclass(frozen=True)
class Source:
    """An input feed, with its landing path and file format options."""

    name: str
    path: str | None = None
    format: str = "csv"
    delimiter: str = ","
    has_header: bool = True


@dataclass(frozen=True)
class Table:
    """The schema, column mapping and layouts shared by one or more sources.

    `mapping` maps field names to published names, in output order. A field or tuple of fields that maps
    to a tuple of names is passed through `transform`. `changes` declares how the published columns
    differ from those of the previous spec.
    """

    dataset: str
    name: str
    sources: tuple[Source, ...]
    fields: tuple[Field, ...]
    mapping: ColumnMapping
    layouts: tuple[Layout, ...]
    transform: Transform | None = None
    changes: SchemaChange | None = None

    @property
    def header(self) -> list[str]:
        """The standard header of the table's CSV files."""
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The published column names."""
        return published_names(self.mapping)

    def layout(self, name: str) -> Layout:
        """Look up a layout by name."""
        for layout in self.layouts:
            if layout.name == name:
                return layout
        raise SpecError(f"table {self.name!r} has no layout {name!r}")

    def with_layouts(self, *layouts: Layout) -> Table:
        """Return a copy of the table with its layouts replaced."""
        return replace(self, layouts=layouts)


@dataclass(frozen=True)
class Dataset:
    """A named collection of tables."""

    name: str
    tables: tuple[Table, ...]

    @property
    def sources(self) -> list[Source]:
        """The sources of all tables."""
        return [source for table in self.tables for source in table.sources]

    def with_paths(self, paths: Mapping[str, str]) -> Dataset:
        """Return a copy of the dataset with the paths of the named sources overridden."""
        if unknown := sorted(set(paths) - {source.name for source in self.sources}):
            raise SpecError(f"dataset {self.name!r} has no sources {unknown}")

        def override_paths(table: Table) -> Table:
            sources = (
                replace(source, path=paths.get(source.name, source.path))
                for source in table.sources
            )
            return replace(table, sources=tuple(sources))

        return replace(self, tables=tuple(map(override_paths, self.tables)))

    def with_only_sources(self, paths: Mapping[str, str]) -> Dataset:
        """Return a copy with only the named sources. If the dataset has one table, unknown sources are added to it."""
        known_names = {source.name for source in self.sources}
        new_sources = tuple(
            Source(name)
            for name in paths
            if name not in known_names and len(self.tables) == 1
        )
        tables = [
            replace(
                table,
                sources=(
                    *(source for source in table.sources if source.name in paths),
                    *new_sources,
                ),
            )
            for table in self.tables
        ]
        return replace(
            self, tables=tuple(table for table in tables if table.sources)
        ).with_paths(paths)

    def require_paths(self) -> None:
        """Raise a SpecError if any source has no path."""
        if sources_without_path := [
            source.name for source in self.sources if not source.path
        ]:
            raise SpecError(f"no path is given for the sources {sources_without_path}")


def as_tuple(names: Names) -> tuple[str, ...]:
    """Normalize one or more names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def published_names(mapping: ColumnMapping) -> list[str]:
    """Return a mapping's published column names, in order."""
    return [name for names in mapping.values() for name in as_tuple(names)]


def require_unique_names(names: Iterable[str], description: str) -> None:
    """Raise a SpecError if `names` contains duplicates."""
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise SpecError(f"{description} used more than once: {', '.join(duplicates)}")


def parse_spec(document: Mapping[str, Any]) -> Dataset:
    """Parse a JSON spec into a dataset, raising a SpecError on the first validation failure.

    A source with a `ref` is added to the table defined by the referenced source, and keeps its own name and path.
    `transform_columns` defines named groups of headers. Each group is mapped in `columns` like a single header,
    and its columns are passed to the transform together.
    """
    try:
        entries = document["sources"]
        require_unique_names((entry["name"] for entry in entries), "source names")
        source_groups = {
            entry["name"]: [entry] for entry in entries if not entry.get("ref")
        }
        for entry in entries:
            if ref := entry.get("ref"):
                if ref not in source_groups:
                    raise SpecError(
                        f"source {entry['name']!r} refers to {ref!r}, which defines no table"
                    )
                source_groups[ref].append(entry)
        tables = tuple(
            _parse_table(document["name"], group) for group in source_groups.values()
        )
    except KeyError as missing_key:
        raise SpecError(f"the spec lacks the entry {missing_key}") from None
    require_unique_names((table.name for table in tables), "table names")
    return Dataset(document["name"], tables)


def _parse_table(dataset: str, entries: list[Mapping[str, Any]]) -> Table:
    primary = entries[0]
    fields = tuple(
        Field(field["header"], field["name"], field["type"])
        for field in primary["fields"]
    )
    require_unique_names((field.header for field in fields), "headers")
    require_unique_names((field.name for field in fields), "field names")
    field_names = {field.header: field.name for field in fields}

    columns = primary["columns"]
    groups = primary.get("transform_columns", {})
    require_unique_names(
        [*field_names, *groups], "headers and names of transform columns"
    )
    referenced_headers = [
        header for name in columns for header in groups.get(name, [name])
    ]
    if unknown := [
        header for header in referenced_headers if header not in field_names
    ]:
        raise SpecError(
            f"source {primary['name']!r} publishes {unknown}, which are not among its fields"
        )
    field_names |= {
        name: tuple(map(field_names.get, headers)) for name, headers in groups.items()
    }
    mapping = {
        field_names[header]: (
            names
            if isinstance(names, str) and header not in groups
            else as_tuple(names)
        )
        for header, names in columns.items()
    }
    require_unique_names(published_names(mapping), "published names")

    transform = TRANSFORMS[primary["transform"]] if primary.get("transform") else None
    if transform is None and not all(
        isinstance(names, str) for names in mapping.values()
    ):
        raise SpecError(
            f"source {primary['name']!r} maps a field to a list of names but has no transform"
        )

    layouts = tuple(_parse_layout(layout, columns) for layout in primary["layouts"])
    if not layouts:
        raise SpecError(f"source {primary['name']!r} has no layouts")
    require_unique_names((layout.name for layout in layouts), "layout names")

    options = Source.__dataclass_fields__
    sources = tuple(
        Source(**{key: entry[key] for key in options if key in entry})
        for entry in entries
    )
    changes = _parse_schema_change(primary["changes"]) if "changes" in primary else None
    return Table(
        dataset,
        primary.get("table", primary["name"]),
        sources,
        fields,
        mapping,
        layouts,
        transform,
        changes,
    )


def _parse_schema_change(entry: Mapping[str, Any]) -> SchemaChange:
    if unknown := sorted(set(entry) - set(SchemaChange.__dataclass_fields__)):
        raise SpecError(f"the spec declares unknown kinds of change: {unknown}")
    return SchemaChange(**entry)


def _parse_layout(entry: Mapping[str, Any], columns: Mapping[str, Any]) -> Layout:
    name = entry["name"]
    buckets = []
    for key in entry["keys"]:
        # A key derived by a transform has no header, so it is referenced by its published name.
        column = key.get("column") or columns.get(key["header"])
        if column not in published_names(columns):
            raise SpecError(
                f"layout {name!r} has the key {key}, which is not a published column"
            )
        buckets.append(Bucket.by_function_name(column, key.get("function")))

    sort_order = entry.get("sort_order", "desc")
    if sort_order not in SORT_ORDERS:
        raise SpecError(
            f"layout {name!r} has the sort order {sort_order!r}; choose asc or desc"
        )
    length = str(entry.get("max_chunk_length", DEFAULT_CHUNK_LENGTH))
    if not re.fullmatch(CHUNK_LENGTH_PATTERN, length):
        raise SpecError(
            f"layout {name!r} has the chunk length {length!r}; give a whole number above 0"
        )

    keys = tuple(dict.fromkeys(bucket.key for bucket in buckets))
    return Layout(name, keys, tuple(buckets), sort_order == "desc", int(length))
