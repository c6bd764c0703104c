"""Validate a catalogue of source specs, stored as a table with one row per source.

A row has `source`, `dataset`, `ref_source`, `column_map` (header and published names) and `layouts` (name,
layout_keys, sort_order, max_chunk_length). Parsing a spec fails on its first error; these checks report them all.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, SOURCE
from snapdelta.functions.buckets import KEY_FUNCTIONS
from snapdelta.layout import Bucket
from snapdelta.operators.profiling import evaluate_bucketings
from snapdelta.session import collect_metadata
from snapdelta.spec import CHUNK_LENGTH_PATTERN, SORT_ORDERS, Table

# The key functions allowed for each published key, in addition to the identity function.
ALLOWED_KEY_FUNCTIONS = {
    "latitude": ("lat",),
    "longitude": ("lng",),
    "date": ("year_str", "month_str", "yyyy_mm"),
}

MAX_TRIAL_LAYOUTS = 1_000


def audit_specs(specs: DataFrame) -> DataFrame:
    """Report whether each source's ref resolves and, if so, the resolved spec's size and validation errors."""
    ref = F.nullif(F.col("ref_source"), F.lit(""))

    def flatten_or_empty(arrays: Column) -> Column:
        return F.coalesce(F.flatten(F.array_compact(arrays)), F.array())

    def any_match(items: Column, predicate) -> Column:
        return F.coalesce(F.exists(items, predicate), F.lit(False))

    def has_invalid_option(layout: Column) -> Column:
        has_invalid_length = ~layout["max_chunk_length"].rlike(
            rf"^{CHUNK_LENGTH_PATTERN}\z"
        )
        return ~layout["sort_order"].isin(*SORT_ORDERS) | has_invalid_length

    def is_unmapped(key: Column) -> Column:
        return ~F.coalesce(
            F.array_contains("column_map.header", key["header"]), F.lit(False)
        )

    names = flatten_or_empty(F.col("column_map.names"))
    keys = flatten_or_empty(F.col("layouts.layout_keys"))
    findings = specs.filter(ref.isNull()).select(
        "dataset",
        F.col(SOURCE).alias("_uses"),
        F.col(SOURCE).alias("spec_source"),
        F.size(names).alias("n_columns"),
        F.coalesce(F.array_size("layouts"), F.lit(0)).alias("n_layouts"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("name_clash"),
        any_match(keys, is_unmapped).alias("unknown_key"),
        any_match(
            keys, lambda key: ~key["key_function"].isin(KEY_FUNCTIONS.names)
        ).alias("unknown_function"),
        any_match(F.col("layouts"), has_invalid_option).alias("bad_option"),
    )
    return (
        specs.select(SOURCE, "dataset", F.coalesce(ref, SOURCE).alias("_uses"))
        .join(findings, ["dataset", "_uses"], "left")
        .select(
            SOURCE,
            "dataset",
            F.col("spec_source").isNull().alias("bad_ref"),
            *findings.columns[2:],
        )
    )


def evaluate_declared_layouts(
    specs: DataFrame, table: Table, rows: DataFrame
) -> DataFrame:
    """Bucket a table's published `rows` by every layout declared in its dataset's specs.

    Returns one row per layout: whether it is `usable` and, if so, `num_rows`, `n_buckets` and `max_bucket_rows`.
    """
    declared_layouts = (
        specs.filter(F.col("dataset") == table.dataset)
        .select(SOURCE, F.posexplode("layouts").alias("_place", "_layout"))
        .select(
            SOURCE,
            (F.col("_place") + 1).alias("layout_no"),
            F.col("_layout.name").alias("layout"),
            F.col("_layout.layout_keys").alias("_keys"),
            F.to_json("_layout.layout_keys").alias("_keys_text"),
        )
    )
    # Key lists are needed to build column expressions, so collect them to the driver like any other configuration.
    key_lists = collect_metadata(
        declared_layouts.select("_keys_text", "_keys").distinct(),
        MAX_TRIAL_LAYOUTS,
        "layouts",
    )
    usable_bucketings = {
        keys_json: buckets
        for keys_json, keys in key_lists
        if (buckets := _resolve_keys(keys, table))
    }

    metric_cols = [NUM_ROWS, "n_buckets", "max_bucket_rows"]
    bucketing_index = (
        F.array_position(
            F.lit(list(usable_bucketings)).cast("array<string>"), F.col("_keys_text")
        )
        - 1
    )
    is_usable = F.coalesce(F.col("bucketing") >= 0, F.lit(False))
    return (
        declared_layouts.withColumn("bucketing", bucketing_index)
        .join(
            evaluate_bucketings(rows, list(usable_bucketings.values()) or [()]),
            "bucketing",
            "left",
        )
        .select(
            SOURCE,
            "layout_no",
            "layout",
            is_usable.alias("usable"),
            *[
                F.when(is_usable, F.coalesce(name, F.lit(0))).alias(name)
                for name in metric_cols
            ],
        )
    )


def _resolve_keys(keys: list[Row] | None, table: Table) -> list[Bucket]:
    """Resolve declared keys to buckets, returning an empty list if any key is unsupported."""
    published_by_header = {
        field.header: table.mapping.get(field.name) for field in table.fields
    }
    buckets = []
    for key in keys or []:
        column = key and published_by_header.get(key.header)
        if column not in ALLOWED_KEY_FUNCTIONS or key.key_function not in (
            None,
            "identity",
            *ALLOWED_KEY_FUNCTIONS[column],
        ):
            return []
        buckets.append(Bucket.by_function_name(column, key.key_function))
    return buckets
