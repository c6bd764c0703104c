"""Declarative schema evolution for a table's published columns between versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.errors import SchemaMismatchError
from snapdelta.functions.names import quoted

# Maps each type to the types it can be widened to without data loss.
TYPE_WIDENINGS = {
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


@dataclass(frozen=True)
class SchemaChange:
    """Columns that are `added` (with their types), `dropped`, `renamed` (old to new) and `widened` (to a type).

    `widened` is keyed by the column name after renaming.
    """

    added: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = field(default_factory=list)
    renamed: Mapping[str, str] = field(default_factory=dict)
    widened: Mapping[str, str] = field(default_factory=dict)

    def check(self, old_schema: StructType) -> None:
        """Raise `SchemaMismatchError` if the change is incompatible with `old_schema` or requires a lossy cast."""
        types = {
            self.renamed.get(column.name, column.name): column.dataType.simpleString()
            for column in old_schema
        }
        retained_cols = [
            self.renamed.get(name, name)
            for name in old_schema.names
            if name not in self.dropped
        ]
        output_cols = [*retained_cols, *self.added]
        errors = [
            f"{name} does not exist"
            for name in (*self.dropped, *self.renamed)
            if name not in old_schema.names
        ]
        errors += [
            f"{name} would exist twice"
            for name in dict.fromkeys(output_cols)
            if output_cols.count(name) > 1
        ]
        errors += [
            f"{name} cannot go from {types.get(name, 'absent')} to {target_type} without losing values"
            for name, target_type in self.widened.items()
            if name not in retained_cols
            or target_type not in TYPE_WIDENINGS.get(types[name], ())
        ]
        if errors:
            raise SchemaMismatchError(
                "the declared change does not fit: " + "; ".join(errors)
            )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Migrate `rows` from the old schema to the new one, filling added columns with nulls."""
        retained_cols = [name for name in rows.columns if name not in self.dropped]
        renamed_df = rows.select(*map(quoted, retained_cols)).toDF(
            *[self.renamed.get(name, name) for name in retained_cols]
        )
        null_cols = {
            name: F.lit(None).cast(data_type) for name, data_type in self.added.items()
        }
        return self.widen(renamed_df).withColumns(null_cols)

    def widen(self, rows: DataFrame) -> DataFrame:
        """Cast the `widened` columns that still have a narrower type to their target types."""
        cols_to_widen = [
            name
            for name, data_type in rows.dtypes
            if self.widened.get(name) in TYPE_WIDENINGS.get(data_type, ())
        ]
        return rows.withColumns(
            {
                name: F.col(quoted(name)).cast(self.widened[name])
                for name in cols_to_widen
            }
        )
