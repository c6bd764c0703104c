"""Compare and merge versions by a natural key, such as station and day.

Keys are not assumed to be unique: a key may have exact duplicates, conflicting rows, or both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import VERSION
from snapdelta.functions.names import quoted
from snapdelta.functions.stamps import number_to_stamp, stamp_to_number
from snapdelta.operators.diff import (
    NEW_COPIES_COL,
    OLD_COPIES_COL,
    project_with_fingerprint,
    count_copies,
)
from snapdelta.operators.history import (
    IS_PRESENT_COL,
    WAS_PRESENT_COL,
    version_array,
    transitions,
)
from snapdelta.operators.skew import Measure, with_group_aggregates
from snapdelta.scratch import checkpoint

FIRST_VERSION_COL = "first_version"


def find_duplicate_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that have multiple rows, with `n_rows`, `n_variants` (distinct rows) and a `conflicting` flag."""
    return (
        count_copies(_copies=project_with_fingerprint(rows, key_cols))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_variants") > 1)
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key whose set of rows differs between two versions.

    `change` is 'inserted', 'deleted' or 'updated'. For an update, `changed_columns` lists the columns whose
    set of values differs for that key. `n_old` and `n_new` count the key's distinct rows.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]
    in_old = F.col(OLD_COPIES_COL) > 0
    in_new = F.col(NEW_COPIES_COL) > 0
    changed_df = with_group_aggregates(
        count_copies(old_copies=old_df, new_copies=new_df),
        key_cols,
        spread_by=value_cols,
        n_old=Measure(F.sum, in_old.cast("int")),
        n_new=Measure(F.sum, in_new.cast("int")),
        _differs=Measure(F.bool_or, in_old != in_new),
    ).filter("_differs")

    # Unpivot to one row per column value, for updated keys only.
    is_update = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    value_array = F.when(
        is_update, F.array(*[F.col(name).cast("string") for name in value_cols])
    )
    group_cols = [*key_cols, "n_old", "n_new"]
    changed_indices_df = (
        changed_df.select(
            *group_cols,
            OLD_COPIES_COL,
            NEW_COPIES_COL,
            F.posexplode_outer(value_array).alias("_place", "_value"),
        )
        .groupBy(*group_cols, "_place", "_value")
        .agg((F.bool_or(in_old) != F.bool_or(in_new)).alias("_one_sided"))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(
                F.collect_set(F.when(F.col("_one_sided"), F.col("_place")))
            ).alias("_places")
        )
    )
    changed_col_names = F.transform(
        "_places", lambda index: F.get(F.lit(value_cols), index)
    )
    return changed_indices_df.select(
        *key_cols,
        F.when(is_update, "updated")
        .when(F.col("n_old") == 0, "inserted")
        .otherwise("deleted")
        .alias("change"),
        F.when(is_update, F.array_join(changed_col_names, ",")).alias(
            "changed_columns"
        ),
        "n_old",
        "n_new",
    )


def count_column_changes(
    rows: DataFrame, stamps: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Count the values filled (from null), cleared (to null) and revised, per column and version after the first.

    Only keys with exactly one distinct row in both the current and previous version are compared.
    """
    value_cols = [name for name in rows.columns if name not in (VERSION, *key_cols)]
    was_present = F.col(WAS_PRESENT_COL)
    is_present = F.col(IS_PRESENT_COL)
    value_struct = F.struct(*map(quoted, value_cols))
    # Only values of added or deleted rows enter the second shuffle. Both sides of an unchanged pair are null.
    pairs_df = (
        transitions(rows, stamps)
        .withColumns(
            {
                "_before": F.when(~is_present, value_struct),
                "_after": F.when(~was_present, value_struct),
            }
        )
        .groupBy(*key_cols, VERSION)
        .agg(
            ((F.count_if(was_present) == 1) & (F.count_if(is_present) == 1)).alias(
                "_is_pair"
            ),
            *[
                F.first(side, ignorenulls=True).alias(side)
                for side in ("_before", "_after")
            ],
        )
        .filter("_is_pair")
    )
    versions_df = rows.sparkSession.range(1).select(
        F.explode(version_array(stamps[1:])).alias(VERSION)
    )

    def build_change_counts(name: str) -> Column:
        before = f"_before.{quoted(name)}"
        after = f"_after.{quoted(name)}"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(_is_pair) AS n_compared"),
            F.expr(f"count_if({before} IS NULL AND {after} IS NOT NULL) AS n_filled"),
            F.expr(f"count_if({before} IS NOT NULL AND {after} IS NULL) AS n_cleared"),
            F.expr(f"count_if({before} <> {after}) AS n_revised"),
        )

    return (
        pairs_df.unionByName(versions_df, allowMissingColumns=True)
        .groupBy(VERSION)
        .agg(F.array(*map(build_change_counts, value_cols)).alias("_columns"))
        .select(VERSION, F.inline("_columns"))
    )


def keep_latest(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert versions by key, keeping the distinct rows from the latest version that contains each key.

    `first_version` records when the key first appeared. Existing `first_version` values are taken into account,
    so the result can be merged with further versions idempotently and in any order.
    """
    if FIRST_VERSION_COL not in rows.columns:
        rows = rows.withColumn(FIRST_VERSION_COL, F.col(VERSION))
    data_cols = [
        name for name in rows.columns if name not in (VERSION, FIRST_VERSION_COL)
    ]
    distinct_df = rows.groupBy(*data_cols).agg(
        F.max(stamp_to_number(F.col(VERSION))).alias("_last_seen"),
        F.min(stamp_to_number(F.col(FIRST_VERSION_COL))).alias("_first_seen"),
    )
    return (
        with_group_aggregates(
            checkpoint(distinct_df),
            key_cols,
            spread_by=data_cols,
            _latest=Measure(F.max, F.col("_last_seen")),
            _earliest=Measure(F.min, F.col("_first_seen")),
        )
        .filter("_last_seen = _latest")
        .withColumns(
            {
                VERSION: number_to_stamp(F.col("_latest")),
                FIRST_VERSION_COL: number_to_stamp(F.col("_earliest")),
            }
        )
        .select(*rows.columns)
    )
