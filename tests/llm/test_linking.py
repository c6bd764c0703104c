from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from snapdelta.llm import linking
from snapdelta.llm.components import connected_components
from tests.llm.corpora import reference_connected_components
from tests.support import make_df, physical_plan, collect_tuples


def assert_same_groups(components, nodes, edges):
    labels = collect_tuples(components.table)
    assert len(labels) == len(dict(labels)) <= components.max_rows
    expected = reference_connected_components(nodes, edges)
    assert reference_connected_components(nodes, labels) == expected
    assert len({dict(labels).get(node, node) for node in nodes}) == len(
        set(expected.values())
    )


def test_connected_components_of_chain_star_and_random_graphs_across_tasks(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(-150, 150)] + [
        (1000, leaf) for leaf in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    components = connected_components(
        make_df(spark, edges, "node long, other long"), edges_per_task=100
    )
    assert_same_groups(components, {node for edge in edges for node in edge}, edges)


def test_salted_buckets_preserve_connectivity(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(linking, "_SAMPLE_SHARE", 0.3)
    rng = Random(0)
    rows = [
        (
            node,
            rng.randrange(900),
            [node % 3 and rng.randrange(1, 40), rng.randrange(50, 200)],
        )
        for node in range(400)
    ]
    components = linking.link_similar(
        make_df(spark, rows, "node long, sketch long, keys array<long>"),
        F.col("keys"),
        lambda left, right: F.abs(left - right) <= 12,
        lambda pairs_df: pairs_df.filter("(node + other) % 5 <> 0"),
    )
    expected_edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if set(left[2]) & set(right[2])
        and abs(left[1] - right[1]) <= 12
        and (left[0] + right[0]) % 5
    ]
    assert_same_groups(components, range(400), expected_edges)


def test_bucket_members_are_shuffled_once(spark):
    nodes_df = make_df(spark, [(node,) for node in range(50)], "node long").checkpoint()
    shared_buckets_df = linking._find_shared_buckets(
        nodes_df, F.array(F.col("node") % 7)
    )
    shared_buckets_df.collect()
    assert "ReusedExchange" in physical_plan(shared_buckets_df)
