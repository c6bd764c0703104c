"""Diff two versions of a table.

Rows are compared on all columns, with null equal to null and NaN equal to NaN. Both versions go through a
single aggregation, whereas two set differences would shuffle each version twice. Task size is bounded
regardless of input size or the number of duplicates per row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.columns import ACTION, ADDITION, DELETION, SUPERKEY
from snapdelta.errors import SchemaMismatchError
from snapdelta.functions.hashing import ROW_FINGERPRINT, row_fingerprint
from snapdelta.operators.grouping import group_rows
from snapdelta.operators.projection import with_superkey
from snapdelta.operators.skew import Measure

OLD_COPIES_COL = "old_copies"
NEW_COPIES_COL = "new_copies"


def require_same_schema(expected: StructType, actual: StructType) -> None:
    """Raise `SchemaMismatchError` if column names or types differ. Spark would otherwise widen types silently."""
    expected_types, actual_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (expected, actual)
    )
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            "the rows cannot be compared: " + "; ".join(mismatches)
        )


def action_code(is_addition: Column) -> Column:
    """Build the `action_code` column: an addition where the condition is true, otherwise a deletion."""
    return F.when(is_addition, ADDITION).otherwise(DELETION).alias(ACTION)


def action_counts() -> list[Column]:
    """Return the `n_additions` and `n_deletions` aggregate expressions for diff rows."""
    return [
        F.count_if(F.col(ACTION) == ADDITION).alias("n_additions"),
        F.count_if(F.col(ACTION) == DELETION).alias("n_deletions"),
    ]


def project_with_fingerprint(rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select `keep_cols` and a fingerprint of the other columns, giving narrow rows that compare like full rows."""
    return rows.select(
        *keep_cols,
        *row_fingerprint([name for name in rows.columns if name not in keep_cols]),
    )


def count_copies(**dfs: DataFrame) -> DataFrame:
    """Return the distinct rows across all inputs, with one occurrence count column per keyword argument."""
    first_df, *other_dfs = dfs.values()
    for other_df in other_dfs:
        require_same_schema(first_df.schema, other_df.schema)
    flagged_dfs = [
        df.withColumns({name: F.lit(int(name == input_name)) for name in dfs})
        for input_name, df in dfs.items()
    ]
    count_measures = {name: Measure(F.sum, F.col(name)) for name in dfs}
    return group_rows(
        reduce(DataFrame.unionByName, flagged_dfs), first_df.columns, **count_measures
    )


def diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return distinct rows in exactly one version, with `action_code`. An update is a deletion plus an addition."""
    in_old = F.col(OLD_COPIES_COL) > 0
    in_new = F.col(NEW_COPIES_COL) > 0
    changed_df = count_copies(old_copies=old_df, new_copies=new_df).filter(
        in_old != in_new
    )
    return changed_df.select("*", action_code(in_new)).drop(
        OLD_COPIES_COL, NEW_COPIES_COL
    )


def diff_with_projection(
    old_df: DataFrame, new_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and `action_code` for each row of `diff`, without shuffling the other columns."""
    require_same_schema(old_df.schema, new_df.schema)
    return diff(
        project_with_fingerprint(old_df, keep_cols),
        project_with_fingerprint(new_df, keep_cols),
    ).drop(*ROW_FINGERPRINT)


def find_additions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows present only in the new version."""
    return diff(old_df, new_df).filter(F.col(ACTION) == ADDITION).drop(ACTION)


def find_deletions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows present only in the old version."""
    return diff(old_df, new_df).filter(F.col(ACTION) == DELETION).drop(ACTION)


def diff_copies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed, with both counts and an `action_code`."""
    changed_df = count_copies(old_copies=old_df, new_copies=new_df).filter(
        F.col(OLD_COPIES_COL) != F.col(NEW_COPIES_COL)
    )
    return changed_df.select(
        "*", action_code(F.col(NEW_COPIES_COL) > F.col(OLD_COPIES_COL))
    )


def _pack_superkey(rows: DataFrame) -> DataFrame:
    """Convert the superkey from hex to 20-byte binary, halving its shuffle size."""
    return rows.withColumn(SUPERKEY, F.unhex(SUPERKEY))


def _unpack_superkey(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SUPERKEY, F.lower(F.hex(SUPERKEY)))


def diff_superkeys(
    old_df: DataFrame, new_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return the superkeys present in exactly one version, with `action_code` and that version's `n_rows`.

    Only `scope_cols` and `row_sha1` are read, so either input can be a key-only mirror of a version.
    """
    old_df, new_df = (
        _pack_superkey(df.select(*scope_cols, SUPERKEY)) for df in (old_df, new_df)
    )
    in_old = F.col(OLD_COPIES_COL) > 0
    in_new = F.col(NEW_COPIES_COL) > 0
    changed_df = count_copies(old_copies=old_df, new_copies=new_df).filter(
        in_old != in_new
    )
    return _unpack_superkey(changed_df).select(
        *scope_cols,
        SUPERKEY,
        action_code(in_new),
        (F.col(OLD_COPIES_COL) + F.col(NEW_COPIES_COL)).alias("n_rows"),
    )


def find_superkey_collisions(
    old_df: DataFrame, new_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return the superkeys shared by distinct rows, which `diff_superkeys` cannot distinguish.

    `n_variants` counts the distinct rows; `old_copies` and `new_copies` count all rows with the key.
    """
    require_same_schema(old_df.schema, new_df.schema)
    value_cols = [name for name in old_df.columns if name not in scope_cols]
    old_df, new_df = (
        project_with_fingerprint(
            _pack_superkey(with_superkey(df, value_cols)), [*scope_cols, SUPERKEY]
        )
        for df in (old_df, new_df)
    )
    return (
        count_copies(old_copies=old_df, new_copies=new_df)
        .groupBy(*scope_cols, SUPERKEY)
        .agg(
            F.count("*").alias("n_variants"),
            *[F.sum(name).alias(name) for name in (OLD_COPIES_COL, NEW_COPIES_COL)],
        )
        .filter(F.col("n_variants") > 1)
        .transform(_unpack_superkey)
    )
