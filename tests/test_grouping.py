"""Tests that full-row grouping keeps task sizes bounded and that full rows are shuffled only when necessary."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from snapdelta import (
    SchemaChange,
    StoredSummary,
    TableStore,
    publish_schema_change,
    publish_version,
)
from snapdelta.operators import bloom, diff, grouping, history, patches, sampling, skew
from snapdelta.plans.revise import publish_changed_chunks
from snapdelta.streaming.patch_feed import PatchedMirror
from tests.support import bag, month_layout, physical_plan, reading_table

V1, V2 = "20200101-000000", "20200201-000000"


def readings(spark, count, start=0):
    """Generate distinct readings in two partitions to mimic large input splits, with 100 per location and note."""
    station = F.floor(F.col("id") / 100)
    return spark.range(start, start + count, 1, 2).select(
        F.lit("a").alias("source"),
        (station / 100).alias("latitude"),
        (station / 50).alias("longitude"),
        F.date_from_unix_date((F.col("id") % 100).cast("int")).alias("date"),
        F.col("id").cast("double").alias("value"),
        F.sha2(station.cast("string"), 256).alias("note"),
    )


def holds_a_whole_split(plan):
    """Return whether the plan buffers an input split by aggregating or ranking full rows before shuffling by value."""
    return bool(re.search(r"Exchange hashpartitioning\(.*\b(value|_origin)#", plan))


def test_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_BYTES", 1 << 20)
    for count in (40_000, 160_000):
        diff_df = diff.diff_copies(
            readings(spark, count), readings(spark, count, count)
        )
        assert not holds_a_whole_split(physical_plan(diff_df))
        partition_sizes = bag(diff_df.select(F.spark_partition_id()))
        assert (
            partition_sizes.total() == 2 * count
            and max(partition_sizes.values()) < 15_000
        )


def test_count_copies_balances_skewed_strings_and_preaggregates_duplicates(spark):
    value = F.when(F.col("id") < 60_000, F.col("id")).otherwise(
        F.when(F.col("id") % 2 == 0, -0.0).otherwise(0.0)
    )
    df = spark.range(0, 120_000, 1, 4).select(
        F.lit("same").alias("note"), value.alias("value")
    )
    counts_df = diff.count_copies(copies=df)
    assert physical_plan(counts_df).count("Exchange") == 2
    assert bag(counts_df) == bag(
        [("same", 0.0, 60_001), *[("same", float(i), 1) for i in range(1, 60_000)]]
    )
    partition_sizes = bag(counts_df.select(F.spark_partition_id()))
    assert (
        max(partition_sizes.values())
        < 1.5 * 60_000 / spark.sparkContext.defaultParallelism
    )


def measure_shuffle_bytes(spark, action):
    """Run an action and return the number of shuffle bytes written."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def test_large_bloom_filter_probe_does_not_shuffle_existing_rows(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    padding = F.concat(
        *[F.sha2(F.concat("value", F.lit(f"/{part}")), 512) for part in range(4)]
    )
    old_df, new_df = (
        readings(spark, count).withColumn("note", padding) for count in (5000, 5100)
    )
    bloom_df = bloom.build_bloom_filter(old_df).checkpoint()
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            bag(bloom.find_definitely_absent_rows(new_df, bloom_df))
        ),
    )
    assert 0 < shuffle_bytes < 5100 * 512 / 4 and 98 <= results[0].total() <= 100

    monkeypatch.setattr(bloom, "MAX_SIEVE_BLOCKS", 1)
    assert bag(bloom.find_definitely_absent_rows(new_df, bloom_df)) == results[0]


def test_diff_does_not_buffer_input_splits(spark):
    result = diff.diff(readings(spark, 300), readings(spark, 300, 1))
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result.select("value", "action_code")) == bag([(0.0, 0), (300.0, 1)])


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), reading_table(month_layout()))
    publish_version(store, readings(spark, 3000), V1)
    return store


@pytest.fixture
def pinned_plans(spark, monkeypatch):
    """Capture the physical plan of each subsequent checkpoint. Diffs are checkpointed before they are written."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan_and_checkpoint)
    return plans


def test_schema_change_does_not_buffer_input_splits(spark, store, pinned_plans):
    evolved_store = TableStore(
        spark,
        str(store.root),
        replace(store.table, changes=SchemaChange(added={"extra": "int"})),
    )
    publish_schema_change(
        evolved_store, readings(spark, 3001).withColumn("extra", F.lit(1)), V2
    )
    assert pinned_plans and not any(map(holds_a_whole_split, pinned_plans))
    assert bag(evolved_store.read_diff().select("value", "action_code")) == bag(
        [(3000.0, 1)]
    )


@pytest.mark.parametrize("broadcast_rows", [50, 0])
def test_read_chunks_avoids_shuffle_when_masks_fit_broadcast_limit(
    spark, tmp_path, many_tasks, monkeypatch, broadcast_rows
):
    layout = month_layout(25)
    store = TableStore(spark, str(tmp_path / "store"), reading_table(layout))
    schema = publish_version(store, readings(spark, 3000), V1).schema
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    chunks_df = store.manifest().filter("chunk_seq % 5 > 0")
    result = store.read_chunks(chunks_df, layout, schema)
    assert ("Exchange hashpartitioning" in physical_plan(result)) == (
        broadcast_rows == 0
    )
    assert bag(result) == bag(
        store.read_tagged_chunks(chunks_df, layout, schema, "_tag").drop("_tag")
    )


def test_summary_refresh_does_not_buffer_input_splits(store, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(physical_plan(writer._df)),
    )
    StoredSummary(
        store, str(tmp_path / "summary"), [F.count("*").alias("num_rows")]
    ).refresh()
    assert plans and not any(map(holds_a_whole_split, plans))


def test_apply_chain_does_not_buffer_input_splits(spark):
    patches_df = readings(spark, 298, 2).withColumns(
        {"version_ts": F.lit(V2), "action_code": F.lit(0)}
    )
    result = patches.apply_chain(readings(spark, 300), patches_df)
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result.select("value", "patched_in")) == bag([(0.0, None), (1.0, None)])


def test_find_additions_does_not_buffer_input_splits(spark):
    result = diff.find_additions(readings(spark, 300), readings(spark, 300, 1))
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result) == bag(readings(spark, 1, 300))


def test_change_feed_does_not_buffer_input_splits(spark):
    old_df = readings(spark, 300).withColumn("version_ts", F.lit(V1))
    new_df = readings(spark, 300, 1).withColumn("version_ts", F.lit(V2))
    result = history.build_change_feed(old_df.union(new_df), [V1, V2])
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result.select("version_ts", "value", "action_code")) == bag(
        [(V2, 0.0, 0), (V2, 300.0, 1)]
    )


def test_find_deletions_does_not_buffer_input_splits(spark):
    result = diff.find_deletions(readings(spark, 300), readings(spark, 300, 1))
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result) == bag(readings(spark, 1))


def test_count_copies_does_not_buffer_input_splits(spark):
    result = diff.count_copies(
        n_copies=readings(spark, 2).union(readings(spark, 2, 1)).repartition(2)
    )
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result.select("value", "n_copies")) == bag(
        [(0.0, 1), (1.0, 2), (2.0, 1)]
    )


def test_mirror_read_does_not_buffer_input_splits(spark, tmp_path):
    base_df = readings(spark, 300)
    mirror = PatchedMirror(spark, str(tmp_path), base_df.columns)
    mirror.start_from(base_df.union(base_df))
    result = mirror.read()
    assert not holds_a_whole_split(physical_plan(result))
    assert bag(result.drop("patched_in")) == bag(base_df)


def test_many_changed_buckets_are_compared_in_one_shuffle(
    spark, store, pinned_plans, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    publish_changed_chunks(store, readings(spark, 3001), V2, min_live_share=0)
    plan = next(plan for plan in pinned_plans if "old_copies" in plan)
    assert plan.count("Exchange") == 1 and not holds_a_whole_split(plan)
    assert bag(store.read_diff().select("value", "action_code")) == bag([(3000.0, 1)])


def test_sample_buckets_does_not_sort_entire_input_splits(spark):
    df = readings(spark, 300)
    result = sampling.sample_buckets(df.union(df), month_layout(), ["source"], 2)
    assert not holds_a_whole_split(physical_plan(result))
    assert re.search("WindowGroupLimit .* Partial", physical_plan(result))
    assert bag(result.select("sample_no")) == bag([(1,), (2,)] * 4)
