"""Map delivered columns to the published schema."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import SUPERKEY
from snapdelta.errors import SpecError
from snapdelta.functions.hashing import superkey
from snapdelta.functions.names import clean_name, quoted
from snapdelta.functions.transforms import Transform
from snapdelta.spec import (
    ColumnMapping,
    Table,
    as_tuple,
    published_names,
    require_unique_names,
)


def select_and_rename(
    rows: DataFrame,
    mapping: ColumnMapping,
    transform: Transform | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns, then the mapped columns in mapping order under their new names.

    A column, or a tuple of columns, that maps to a tuple of names is replaced by the output of `transform`.
    Everything runs in a single projection, so a mapping may swap names.
    """
    input_cols = set(rows.columns)
    if missing := [
        name
        for names in (*keep, *mapping)
        for name in as_tuple(names)
        if name not in input_cols
    ]:
        raise SpecError(f"the rows lack the columns {missing}")
    new_names = [*keep, *published_names(mapping)]
    require_unique_names(new_names, "published names")

    selected = [quoted(name) for name in keep]
    for name, target in mapping.items():
        if isinstance(target, str):
            selected.append(quoted(name))
        elif transform is None:
            raise SpecError(
                f"column {name!r} maps to a list of names, which needs a transform"
            )
        else:
            values = transform(
                *[F.col(quoted(col_name)) for col_name in as_tuple(name)], names=target
            )
            if len(values) != len(target):
                raise SpecError(
                    f"the transform makes {len(values)} columns of {name!r}, not {len(target)}"
                )
            selected += values
    return rows.select(*selected).toDF(*new_names)


def to_published(rows: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a table's column mapping and transform to delivered rows."""
    return select_and_rename(rows, table.mapping, table.transform, keep)


def with_superkey(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `row_sha1`, the superkey over `columns`."""
    return rows.withColumn(SUPERKEY, superkey(rows, columns))


def clean_names(names: Sequence[str]) -> list[str]:
    """Sanitize column names for Parquet, raising a SpecError if any sanitized names collide."""
    raw_by_clean_name = defaultdict(list)
    for name in names:
        raw_by_clean_name[clean_name(name)].append(name)
    if collisions := [
        f"{raw} would all be called {clean!r}"
        for clean, raw in raw_by_clean_name.items()
        if len(raw) > 1
    ]:
        raise SpecError("cannot clean the column names: " + "; ".join(collisions))
    return list(raw_by_clean_name)


def sanitize_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns using `clean_names`."""
    return rows.toDF(*clean_names(rows.columns))
