"""Tests for the skew-handling operators that distribute a hot key across tasks."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from snapdelta.operators import skew
from snapdelta.operators.components import with_components
from snapdelta.operators.ordering import (
    number_rows,
    range_partition,
    with_prefix_aggregates,
)
from snapdelta.operators.skew import Measure, lookup_join, with_group_aggregates
from tests.support import bag, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "team string, n int"
ROWS = [
    (Random(n).choice(["hot", "hot", "hot", "cold", None, f"own {n}"]), n)
    for n in range(600)
]


def max_partition_fraction(rows):
    partition_sizes = Counter(collect_tuples(rows.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_range_partition_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).select(
        F.lit("hot").alias("team"), (F.col("id") * 0).alias("n")
    )
    assert (
        max_partition_fraction(range_partition(duplicates_df, ["team"], [F.asc("n")]))
        <= 0.25
    )


@pytest.mark.parametrize("num_groups", [None, 200])
def test_row_numbers_are_contiguous_across_partitions(spark, num_groups):
    tied_rows = [(team, n // 50) for team, n in ROWS]
    numbered_df = number_rows(
        make_df(spark, tied_rows, SCHEMA), ["team"], [F.desc("n")], num_groups
    )
    expected = []
    for team in {team for team, _ in tied_rows}:
        values = sorted(
            (n for row_team, n in tied_rows if row_team == team), reverse=True
        )
        expected += [
            (team, n, position, len(values)) for position, n in enumerate(values)
        ]
    assert bag(numbered_df.select("team", "n", "position", "group_size")) == bag(
        expected
    )


def test_prefix_aggregates_accumulate_across_partitions(spark):
    measures = {
        "total": Measure(F.sum, F.col("n")),
        "previous": Measure(F.max, F.col("n")),
    }
    expected = []
    for team in {team for team, _ in ROWS}:
        values = [n for row_team, n in ROWS if row_team == team]
        expected += [
            (team, *row)
            for row in zip(values, [None, *accumulate(values)], [None, *values])
        ]
    assert bag(
        with_prefix_aggregates(
            make_df(spark, ROWS, SCHEMA), ["team"], [F.asc("n")], **measures
        )
    ) == bag(expected)


def test_group_aggregates_are_added_to_every_row_and_hot_group_stays_distributed(spark):
    group_sizes = Counter(team for team, _ in ROWS)
    totals_df = with_group_aggregates(
        make_df(spark, ROWS, SCHEMA), ["team"], ["n"], size=Measure(F.sum, F.lit(1))
    )
    assert bag(totals_df) == bag((team, n, group_sizes[team]) for team, n in ROWS)
    assert max_partition_fraction(totals_df) < group_sizes["hot"] / len(ROWS)


@pytest.mark.parametrize("num_facts", [None, 2])
def test_lookup_join_with_and_without_broadcast(spark, num_facts):
    facts = {"hot": 1, None: 2}
    lookup_df = make_df(spark, facts.items(), "team string, fact int")
    joined_df = lookup_join(
        make_df(spark, ROWS, SCHEMA), lookup_df, ["team"], ["n"], num_facts=num_facts
    )
    assert bag(joined_df) == bag((team, n, facts.get(team)) for team, n in ROWS)


@pytest.mark.parametrize(
    ("length", "broadcast_rows"), [(400, skew.BROADCAST_ROWS), (12, 0)]
)
def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, monkeypatch, length, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    chain = Random(0).sample(range(length), length)
    star = range(1000, 1100)
    isolated_nodes = [2000, 2001]
    edges = [*pairwise(chain), *[(1050, leaf) for leaf in star], (2001, 2001)]
    edges_df = make_df(
        spark,
        [({"id": a}, {"id": b}) for a, b in edges],
        "node struct<id: int>, other struct<id: int>",
    )
    nodes_df = make_df(
        spark, [(node,) for node in (*chain, *star, *isolated_nodes)], "id int"
    )
    result_df = with_components(nodes_df, ["id"], edges_df).select(
        "id", "component.id", "component_size"
    )
    components = [chain, star, *[[node] for node in isolated_nodes]]
    assert bag(result_df) == bag(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
