"""Group by entire rows with bounded task size.

Nearly every row is unique, so a plain `groupBy` would hold a whole decompressed input split in its map-side hash
table without reducing it. Instead, rows are shuffled first, with the partition count based on data size. Rows with
equal string values are co-located to improve shuffle compression. Sampling detects skew: string values too frequent
to co-locate, and rows so heavily duplicated that they need map-side aggregation. Sampling never affects the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.names import quoted
from snapdelta.operators.skew import Measure

# Target about TASK_BYTES per task. Spark skips shuffle write buffering when the partition count is within the
# bypass merge threshold, so tasks grow up to MAX_TASK_BYTES before that threshold is exceeded.
TASK_BYTES = 32 << 20
MAX_TASK_BYTES = 768 << 20

_SAMPLE_SHARE = 0.001
_CROWDED_IN_SAMPLE = 10
_CROWDED_SHARE_OF_TASK = 0.125
_MAX_CROWDED = 20_000
_ROUTE = "_route"


def group_rows(
    rows: DataFrame, columns: Sequence[str], /, **measures: Measure
) -> DataFrame:
    """Group by `columns` and return one row per group with the aggregated `measures`."""
    key_cols = [quoted(name) for name in columns]
    projected_df = rows.select(
        *key_cols, *[measure.value.alias(name) for name, measure in measures.items()]
    )
    agg_exprs = [
        measure.combine(F.col(name)).alias(name) for name, measure in measures.items()
    ]

    def aggregate(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(*agg_exprs) if agg_exprs else df.distinct()

    string_hash_sql, row_hash_sql = _build_hash_exprs(rows.select(*key_cols))
    num_tasks, hot_string_hashes, hot_row_hashes = _estimate_tasks_and_skew(
        projected_df, string_hash_sql, row_hash_sql
    )
    if hot_row_hashes:
        is_hot_row = _is_in(row_hash_sql, hot_row_hashes)
        projected_df = projected_df.filter(~is_hot_row).unionByName(
            aggregate(projected_df.filter(is_hot_row), *key_cols)
        )
    partition_key = F.when(
        _is_in(string_hash_sql, hot_string_hashes), F.expr(row_hash_sql)
    ).otherwise(F.expr(string_hash_sql))
    partitioned_df = projected_df.withColumn(_ROUTE, partition_key).repartition(
        num_tasks, _ROUTE
    )
    return aggregate(partitioned_df, _ROUTE, *key_cols).drop(_ROUTE)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Equivalent to `rows.distinct()`, with bounded task size."""
    return group_rows(rows, rows.columns)


def _build_hash_exprs(rows: DataFrame) -> tuple[str, str]:
    """Build SQL expressions that hash a row's string columns and the entire row.

    Maps and collated strings are excluded because equal values can hash differently.
    """
    hashable_types = {
        quoted(name): dtype
        for name, dtype in rows.dtypes
        if "map<" not in dtype and " collate " not in dtype
    }
    string_cols = [name for name, dtype in hashable_types.items() if dtype == "string"]
    return (
        f"xxhash64({', '.join(['0', *(string_cols or hashable_types)])})",
        f"xxhash64({', '.join(['1', *hashable_types])})",
    )


def _is_in(value: str, hashes: Sequence[int]) -> Column:
    return F.expr(
        f"{value} IN ({', '.join(f'{hash_value}L' for hash_value in hashes)})"
        if hashes
        else "false"
    )


def _estimate_tasks_and_skew(
    rows: DataFrame, string_hash_sql: str, row_hash_sql: str
) -> tuple[int, list[int], list[int]]:
    """Estimate the required task count and find the hot string and row hashes that would cause skew."""
    spark = rows.sparkSession
    variable_width_cols = [
        quoted(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [
        f"coalesce(octet_length({name}), 0)" for name in variable_width_cols
    ]
    estimated_bytes = (
        F.expr(" + ".join([f"{8 * len(rows.columns) + 16}L", *length_exprs]))
        / _SAMPLE_SHARE
    )
    # Unlike `sample`, this filter is pushed below the projections. The rollup adds a grand total, which sorts first.
    top_entries = (
        rows.filter(F.rand(0) < _SAMPLE_SHARE)
        .select(
            estimated_bytes.alias("size"),
            F.posexplode(F.expr(f"array({string_hash_sql}, {row_hash_sql})")).alias(
                "of_row", "hash"
            ),
        )
        .rollup("hash")
        .agg(
            F.max("of_row").alias("of_row"),
            F.sum("size").alias("size"),
            F.count("*").alias("seen"),
        )
        .filter(F.col("seen") >= _CROWDED_IN_SAMPLE)
        .orderBy(F.desc("size"))
        .limit(_MAX_CROWDED)
        .collect()
    )
    total_bytes = top_entries[0]["size"] / 2 if top_entries else 0
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    required_tasks = max(
        min(total_bytes / TASK_BYTES, bypass_threshold), total_bytes / MAX_TASK_BYTES
    )
    num_tasks = max(math.ceil(required_tasks), spark.sparkContext.defaultParallelism)
    hot_entries = [
        entry
        for entry in top_entries[1:]
        if entry["size"] >= _CROWDED_SHARE_OF_TASK * total_bytes / num_tasks
    ]
    hot_string_hashes, hot_row_hashes = (
        [entry["hash"] for entry in hot_entries if entry["of_row"] == is_row_hash]
        for is_row_hash in (0, 1)
    )
    return num_tasks, hot_string_hashes, hot_row_hashes
