"""Cluster similar items using hash buckets, without enumerating all pairs in a cluster.

Two items are linked if they share a bucket and pass the caller's similarity checks. Connected components are found
with two joins. The first compares each bucket member with a single pivot, which is linear and is enough to connect a
cluster of near-duplicates. The second compares the pairs in a bucket that are still in different components. No edge
is lost: a pair is skipped only if it is already connected.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.components import (
    COMPONENT,
    NODE,
    OTHER,
    Components,
    connected_components,
)
from snapdelta.llm.documents import get_shuffle_partitions
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import checkpoint, materialize_and_count, staged

BUCKET = "bucket"
SKETCH = "sketch"

_PIVOT = "pivot"
_SALT = "salt"

# Skewed buckets are detected by sampling and then salted. This affects partitioning, never which rows are linked.
_SAMPLE_SHARE = 0.01
_CROWDED_IN_SAMPLE = 10
_MAX_SALTED_BUCKETS = 100_000


def _find_shared_buckets(nodes: DataFrame, buckets: Column) -> DataFrame:
    """Return a (`bucket`, `node`, `pivot`) row for each member of every bucket with multiple members."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        # Non-nullable keys avoid a filter pushdown below the shuffle, so both sides of the join can reuse the exchange.
        return df.select(NODE, F.explode(buckets).alias(BUCKET)).fillna(0)

    skewed_buckets = checkpoint(
        explode_buckets(nodes.sample(_SAMPLE_SHARE, seed=0))
        .groupBy(BUCKET)
        .agg(F.count("*").alias("size"), F.min(NODE).alias("common_pivot"))
        .filter(F.col("size") >= _CROWDED_IN_SAMPLE)
        .orderBy(F.desc("size"))
        .limit(_MAX_SALTED_BUCKETS)
        .drop("size")
    )
    salt = F.when(F.isnull("common_pivot"), 0).otherwise(
        F.pmod(F.hash(NODE), F.lit(get_shuffle_partitions(nodes)))
    )
    salted = (
        explode_buckets(nodes)
        .join(F.broadcast(skewed_buckets), BUCKET, "left")
        .withColumn(_SALT, F.coalesce(salt, F.lit(0)))
        .repartition(BUCKET, _SALT)
    )
    pivots = (
        salted.groupBy(BUCKET, _SALT)
        .agg(
            F.coalesce(F.min("common_pivot"), F.nullif(F.min(NODE), F.max(NODE))).alias(
                _PIVOT
            )
        )
        .filter(F.col(_PIVOT).isNotNull())
    )
    members = salted.join(pivots.hint("shuffle_hash"), [BUCKET, _SALT])
    return members.select(
        BUCKET, NODE, F.coalesce("common_pivot", _PIVOT).alias(_PIVOT)
    )


def stage_bucket_members(
    nodes: DataFrame, buckets: Column
) -> AbstractContextManager[DataFrame]:
    """Stage the members of all multi-member buckets for the duration of a `with` block."""
    return staged(_find_shared_buckets(nodes, buckets))


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components. `outside` flags those not in the bucket's largest."""
    unresolved_buckets = (
        members.groupBy(BUCKET, COMPONENT)
        .count()
        .groupBy(BUCKET)
        .agg(
            F.max(F.struct("count", COMPONENT))[COMPONENT].alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    unresolved_buckets, num_unresolved = materialize_and_count(unresolved_buckets)
    joined = lookup_join(
        members, unresolved_buckets, [BUCKET], [NODE], "inner", num_unresolved
    )
    return joined.select(
        *members.columns, (F.col(COMPONENT) != F.col("largest")).alias("outside")
    )


def link_similar(
    nodes: DataFrame,
    buckets: Column,
    prefilter: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> Components:
    """Find the connected components of `nodes`, a materialized table with one row per 64-bit `node`.

    `buckets` is the array of a row's 64-bit bucket keys. `prefilter` is a cheap predicate on two `sketch` values, or
    on two nodes if there is no such column. `verify` may apply an expensive check to the (`node`, `other`) pairs that
    pass the prefilter, and returns those that match.
    """
    with stage_bucket_members(nodes, buckets) as members:
        return link_members(
            nodes,
            members,
            prefilter,
            lambda pairs: verify(pairs.select(NODE, OTHER).distinct()),
        )


def link_members(
    nodes: DataFrame,
    members: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
) -> Components:
    """Like `link_similar`, but takes `members` from `stage_bucket_members`, so `nodes` needs no bucket keys.

    Here `verify` receives a pair once per `bucket` it was compared in, along with `node_sketch` and `other_sketch`.
    """
    add_sketch = _make_sketch_lookup(nodes, members)
    is_candidate = prefilter(F.col(f"{NODE}_{SKETCH}"), F.col(f"{OTHER}_{SKETCH}"))

    def find_edges(pairs: DataFrame) -> DataFrame:
        return verify(pairs.filter(is_candidate))

    non_pivots = members.filter(F.col(NODE) != F.col(_PIVOT))
    pivot_pairs = non_pivots.withColumnRenamed(_PIVOT, OTHER)
    components = connected_components(
        find_edges(add_sketch(add_sketch(pivot_pairs, NODE), OTHER))
    )

    unresolved = checkpoint(
        add_sketch(
            find_unresolved_members(components.label(non_pivots.drop(_PIVOT))), NODE
        )
    )
    outside_members = unresolved.filter("outside").select(
        BUCKET,
        F.col(NODE).alias(OTHER),
        F.col(COMPONENT).alias("other_component"),
        F.col(f"{NODE}_{SKETCH}").alias(f"{OTHER}_{SKETCH}"),
    )
    node_component = F.col(COMPONENT)
    other_component = F.col("other_component")
    candidate_pairs = lookup_join(
        unresolved, outside_members, [BUCKET], [NODE], "inner", outside_members.count()
    )
    cross_edges = find_edges(
        candidate_pairs.filter(~F.col("outside") | (node_component < other_component))
    )
    return components.merged(
        connected_components(components.relabel(cross_edges, NODE, OTHER).distinct())
    )


def _make_sketch_lookup(
    nodes: DataFrame, members: DataFrame
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that adds `<column>_sketch` to a DataFrame whose `column` holds nodes from `members`."""
    if SKETCH not in nodes.columns:
        return lambda df, column: df.withColumn(f"{column}_{SKETCH}", F.col(column))
    sketches, num_sketches = materialize_and_count(
        nodes.select(NODE, SKETCH).join(
            members.select(NODE).distinct(), NODE, "left_semi"
        )
    )
    return lambda df, column: lookup_join(
        df,
        sketches.toDF(column, f"{column}_{SKETCH}"),
        [column],
        df.columns,
        "inner",
        num_sketches,
    )
