from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapdelta.llm import queries
from snapdelta.llm.exact_dedup import ExactDeduplicator, drop_exact_copies
from snapdelta.sources.batch_table import BatchTable
from snapdelta.sources.readers import escape_glob
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag, connect_duckdb, settings


def brute_force_dedup(rows):
    """Yield the expected (doc_id, keep_id, group_size, kept) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


class DedupStreamHarness:
    """Writes batches to a landing directory and restarts the deduplicator each time its output is checked."""

    def __init__(self, spark, folder, **options):
        self.spark = spark
        self.folder = folder
        self.options = options
        self.rows = []

    def deliver(self, rows):
        self.rows += rows
        documents(self.spark, rows).write.mode("append").parquet(
            f"{self.folder}/landed 100%"
        )

    def assert_right(self):
        source_dir = f"{self.folder}/landed 100%"
        schema = documents(self.spark, []).schema
        deduplicator = ExactDeduplicator(
            self.spark, source_dir, schema, f"{self.folder}/job", **self.options
        )
        deduplicator.ingest(max_files_per_batch=2)
        assert bag(deduplicator.decisions().drop("digest", "locator")) == bag(
            brute_force_dedup(self.rows)
        )


def test_on_disk_state_persists_across_restarts(spark, tmp_path):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    harness = DedupStreamHarness(spark, tmp_path)
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        for batch in (
            edge_case_texts(),
            [(100, "One"), (-50, "TWO words"), (101, "ÉA"), (102, "fresh")],
        ):
            harness.deliver(batch)
            harness.assert_right()
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass")
            == hdfs_provider
        )
    assert list(tmp_path.glob("job/checkpoints/state/state/**/*.changelog"))


def test_hash_collisions_are_resolved_by_comparing_content(
    spark, tmp_path, without_broadcasts
):
    harness = DedupStreamHarness(
        spark, tmp_path, digest=lambda content: F.substring(content, 1, 1)
    )
    harness.deliver([(1, "apple"), (2, "bean"), (3, "Bean"), (4, "cab"), (5, "cob")])
    harness.assert_right()
    harness.deliver(
        [
            (6, "axe"),
            (7, "AXE"),
            (8, "bean"),
            (0, "cab"),
            *[(doc_id, "flood") for doc_id in range(10, 300)],
        ]
    )
    harness.assert_right()


def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    harness = DedupStreamHarness(spark, tmp_path)
    original_merge = BatchTable.merge

    def merge_then_fail(table, batch_id, rows):
        original_merge(table, batch_id, rows)
        raise OSError("stopped for the test")

    harness.deliver([(1, "a"), (2, "A")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "merge", merge_then_fail)
        harness.assert_right()
    harness.deliver([(0, "a")])
    harness.assert_right()


def test_keeps_one_complete_row_per_text(spark):
    docs_df = documents(spark, edge_case_texts())
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and bag(deduped_df) <= bag(docs_df)
    assert bag(deduped_df.select("doc_id")) == bag(
        (doc_id,)
        for doc_id, *_, is_kept in brute_force_dedup(edge_case_texts())
        if is_kept
    )


def test_parquet_input_is_streamed_in_place(spark, tmp_path):
    folder = f"{tmp_path}/stored [100%]"
    documents(spark, edge_case_texts()).write.parquet(folder)
    docs_df = spark.read.parquet(escape_glob(folder))
    deduped_df = drop_exact_copies(docs_df)
    assert set(deduped_df.inputFiles()) <= set(docs_df.inputFiles())
    assert deduped_df.dtypes == docs_df.dtypes and bag(deduped_df) <= bag(docs_df)
    assert bag(deduped_df.select("doc_id")) == bag(
        (doc_id,)
        for doc_id, *_, is_kept in brute_force_dedup(edge_case_texts())
        if is_kept
    )


@pytest.mark.parametrize("difference", ["filter", "changed text", "later file"])
def test_uses_dataframe_rows_when_source_files_differ(spark, tmp_path, difference):
    folder = f"{tmp_path}/stored"
    documents(spark, [(1, "a"), (2, "A"), (3, "b")]).write.parquet(folder)
    docs_df, expected = spark.read.parquet(folder), [2, 3]
    if difference == "filter":
        docs_df, expected = docs_df.filter("doc_id != 2"), [1, 3]
    elif difference == "changed text":
        docs_df, expected = docs_df.withColumn("text", F.lit("same")), [3]
    else:
        documents(spark, [(4, "a")]).write.mode("append").parquet(folder)
    assert (
        sorted(row.doc_id for row in drop_exact_copies(docs_df).collect()) == expected
    )


def test_single_file_input_ignores_sibling_tables(spark, tmp_path):
    for name in (
        "documents.parquet",
        "sales/year=1/part.parquet",
        "stock/shelf=1/part.parquet",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"doc_id": [1, 2], "text": [name, name]}), tmp_path / name
        )
    deduped_df = drop_exact_copies(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    assert bag(deduped_df) == bag([(2, "documents.parquet")])


def test_empty_table(spark, tmp_path):
    docs_df = documents(spark, [])
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and deduped_df.collect() == []
    (tmp_path / "landed 100%").mkdir()
    DedupStreamHarness(spark, tmp_path).assert_right()


def test_job_matches_reference_sql(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    expected = connect_duckdb(corpus_dir).sql(queries.EXACT_DUPLICATES_SQL)
    assert result_df.dtypes == list(
        zip(expected.columns, ["bigint", "bigint", "bigint", "boolean", "string"])
    )
    assert bag(result_df) == bag(expected.fetchall())
