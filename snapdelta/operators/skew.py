"""Joins and group aggregates that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of rows to broadcast. Broadcast rows hold keys and counts, about 100 bytes each.
BROADCAST_ROWS = 500_000

_SALT = "_salt"


class Measure(NamedTuple):
    """A per-row value and an aggregate function that can merge its own partial results, such as sum, min or max."""

    combine: Callable[[Column], Column]
    value: Column


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, matching `groupBy` semantics."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def can_broadcast(num_rows: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold."""
    return num_rows is not None and num_rows <= BROADCAST_ROWS


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    # Derive the salt from the row's values so that it is deterministic across task retries.
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    num_facts: int | None = None,
) -> DataFrame:
    """Join `rows` with a `lookup` table that has one row per key.

    The lookup is broadcast if its row count, `num_facts`, is known to be small. Otherwise rows are salted by
    `spread_by`, columns that vary within a key, and each lookup row is replicated only to the salts its key uses.
    """
    if can_broadcast(num_facts):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    salted = _with_salt(rows, spread_by)
    replicated_lookup = null_safe_join(
        salted.select(*keys, _SALT).distinct(), lookup, keys
    )
    return null_safe_join(salted, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add group-level aggregates to every row, equivalent to a window partitioned by `keys`.

    A plain window would shuffle each whole group to one task. Here that task gets only one partial aggregate per salt.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(*keys, _SALT).agg(
        *[
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: measure.combine(F.col(name)).over(group_window)
            for name, measure in measures.items()
        }
    )
    return null_safe_join(salted, totals, [*keys, _SALT]).drop(_SALT)
