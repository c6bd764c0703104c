import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from snapdelta.llm import queries
from snapdelta.llm.sharding import find_split_points, shard_by_bytes, write_shards
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag, make_df, physical_plan, settings


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def make_skewed_documents(spark):
    rng = Random(0)
    texts = [
        "copy" * 9 if doc_id % 3 == 0 else f"é{doc_id}" * rng.randrange(12)
        for doc_id in range(9_000)
    ]
    return documents(spark, enumerate(texts))


def test_split_points_report_exact_totals_and_meet_tolerance(spark):
    rng = Random(0)
    keys = [
        rng.choice(["", "ABCDEF0123"]) + f"{rng.getrandbits(20):X}"
        for _ in range(5_000)
    ]
    rows = [(key, rng.randrange(9)) for key in keys]
    targets = [(i / 7, 0.0005) for i in range(1, 7)]
    total_size = sum(size for _, size in rows)
    for (quantile, tolerance), split_point in zip(
        targets,
        find_split_points(make_df(spark, rows, "key string, size long"), targets),
    ):
        sizes_below = [size for key, size in rows if key < split_point.key]
        assert (
            split_point[1:] == (len(sizes_below), sum(sizes_below))
            and abs(sum(sizes_below) / total_size - quantile) <= tolerance
        )


def test_duplicates_are_split_across_shards_to_meet_tolerance(spark, tmp_path):
    sharded_df = shard_by_bytes(make_skewed_documents(spark), 5, tolerance=0.005)
    assert physical_plan(sharded_df).count("Exchange") == 1
    shard_sizes = [
        sum(len(row.text.encode()) + 16 for row in shard_rows)
        for shard_rows in group_by_shard(sharded_df.collect()).values()
    ]
    assert len(shard_sizes) == 5 and all(
        abs(5 * size / sum(shard_sizes) - 1) <= 0.005 for size in shard_sizes
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_result_is_independent_of_shuffle_partition_count(spark):
    def get_shard_assignments(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return bag(
                shard_by_bytes(make_skewed_documents(spark), 3).select(
                    "doc_id", "shard", "slot"
                )
            )

    assert get_shard_assignments("1") == get_shard_assignments("20")


def test_orders_rows_by_custom_sort_key(spark):
    rows = (
        shard_by_bytes(
            make_skewed_documents(spark), 4, key=F.col("text"), size=F.lit(1)
        )
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.text for row in rows] == sorted(row.text for row in rows)


def test_edge_case_rows_with_more_shards_than_rows(spark):
    docs = documents(spark, edge_case_texts())
    sharded_df = shard_by_bytes(docs.withColumn("shard", F.lit("replaced")), 40)
    assert set(group_by_shard(sharded_df.collect())) <= set(range(40)) and bag(
        sharded_df.drop("shard", "slot")
    ) == bag(docs)


def test_empty_table(spark):
    assert shard_by_bytes(documents(spark, []), 40).collect() == []


def test_job_shards_the_corpus(spark, corpus_dir, corpus):
    result = queries.document_shards(spark, corpus_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    rows = result.collect()
    assert bag((*row[:4], row.grown_shard) for row in rows) == bag(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus.items()
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 40 and all(
        abs(size - sum(shard_sizes) / 40) <= max(row.size for row in rows)
        for size in shard_sizes
    )
