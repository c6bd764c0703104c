"""Tests for publishing to the store: versions, diffs, restarts, chunk reuse and rollbacks."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from snapdelta import (
    SchemaMismatchError,
    StoreError,
    TableStore,
    plan_cleanup,
    publish_backlog,
    publish_changed_chunks,
    publish_patched,
    publish_version,
    roll_back,
)
from snapdelta.operators import skew
from snapdelta.operators.projection import with_superkey
from snapdelta.plans.inspection import (
    audit_version,
    build_file_inventory,
    get_version_history,
)
from snapdelta.plans.publish import archive_deliveries
from snapdelta.plans.serving import catch_up
from snapdelta.sources.manifest_json import (
    build_manifest_documents,
    read_manifest_json,
    write_manifest_json,
)
from tests.support import (
    READING_SCHEMA,
    bag,
    get_file_mtimes,
    make_df,
    month_layout,
    physical_plan,
    location_layout,
    random_readings,
    reading_table,
    collect_tuples,
)

V1, V2, V3, V4 = (f"2020010{day}-000000" for day in range(1, 5))

V1_ROWS = random_readings(300)
# Relative to V1, one cell is deleted, one gains a duplicate row, and one is added.
V2_ROWS = [row for row in V1_ROWS if row[1] != 10.2] + [
    next(row for row in V1_ROWS if row[1] == 0.04),
    ("b", 50.0, 5.0, date(2019, 6, 1), None, ""),
]


def changes(old_rows, new_rows):
    return bag(
        (*row, int(row in bag(new_rows)))
        for row in bag(old_rows).keys() ^ bag(new_rows).keys()
    )


def make_versioned_df(spark, rows_by_version):
    rows = [
        (version_ts, *row)
        for version_ts, version_rows in rows_by_version.items()
        for row in version_rows
    ]
    return make_df(spark, rows, f"version_ts string, {READING_SCHEMA}")


@contextmanager
def stopping_at(store, step_name):
    """Inject a publish failure just before a step whose name contains `step_name` is marked complete."""
    original_finish_step = store.finish_step

    def finish_or_fail(version_ts, step, part):
        if step_name in step:
            raise ConnectionError("stopped on purpose")
        original_finish_step(version_ts, step, part)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "finish_step", finish_or_fail)
        yield


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), reading_table(location_layout()))


def test_second_version_writes_tagged_diff_and_preserves_first_version(
    spark, store, tmp_path
):
    publish_version(store, make_df(spark, V1_ROWS), V1)
    mtimes_before = get_file_mtimes(tmp_path)
    publish_version(store, make_df(spark, V2_ROWS), V2)

    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert (bag(store.read(V1)), bag(store.read())) == (bag(V1_ROWS), bag(V2_ROWS))
    assert bag(store.read_diff()) == changes(V1_ROWS, V2_ROWS)
    canon_tags = {tag for (tag,) in collect_tuples(store.manifest(V1).select("tag"))}
    diff_chunks_df = store.diff_manifest().select(
        "lat_bucket", "canon_tag", "tag", "filename"
    )
    for latitude, canon_tag, tag, filename in collect_tuples(diff_chunks_df):
        assert (canon_tag is None) if latitude == 50.0 else (canon_tag in canon_tags)
        assert tag == ".".join(filter(None, [tag[:32], canon_tag, V2]))
        assert filename.startswith("diffs/") and (tmp_path / filename).is_file()

    for file in [
        *tmp_path.glob("chunks/**/*.parquet"),
        *tmp_path.glob("diffs/**/*.parquet"),
    ]:
        rows = [
            tuple(row.values())[:3] for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            (round(row[0], 1), round(row[1]), row[2].month, *row) for row in rows
        ]
        assert sort_keys == sorted(sort_keys, reverse=True)


def test_duplicate_stale_and_schema_mismatched_deliveries_leave_store_unchanged(
    spark, store, tmp_path
):
    df = make_df(spark, V1_ROWS)
    publish_version(store, df, V2)
    mtimes_before = get_file_mtimes(tmp_path)

    publish_version(store, make_df(spark, V2_ROWS), V2)
    with pytest.raises(StoreError, match="older"):
        publish_version(store, df, V1)
    for mismatched_df in (
        df.drop("note"),
        df.withColumn("value", F.col("value").cast("float")),
    ):
        with pytest.raises(SchemaMismatchError):
            publish_version(store, mismatched_df, V3)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_publish_stays_uncommitted_and_retry_skips_completed_steps(
    spark, tmp_path
):
    store = TableStore(
        spark, str(tmp_path), reading_table(location_layout(), month_layout())
    )
    publish_version(store, make_df(spark, V1_ROWS), V1)
    with stopping_at(store, "by_month"):
        publish_version(store, make_df(spark, V2_ROWS), V2)
    assert plan_cleanup(store, 1).isEmpty()
    assert store.stamps() == [V1]
    completed_mtimes = get_file_mtimes(tmp_path / "chunks/lab/readings/by_place")
    orphaned_files = {
        str(file.relative_to(tmp_path))
        for step in ("chunks/*/*/by_month", "diffs/*/*/by_place")
        for file in tmp_path.glob(f"{step}/*/*{V2}/*/*.parquet")
    }

    publish_version(store, make_df(spark, V2_ROWS), V2)
    assert (
        get_file_mtimes(tmp_path / "chunks/lab/readings/by_place") == completed_mtimes
    )
    assert (
        bag(store.read(layout_name="by_place"))
        == bag(store.read(layout_name="by_month"))
        == bag(V2_ROWS)
    )
    assert bag(store.read_diff()) == changes(V1_ROWS, V2_ROWS)
    assert (
        orphaned_files
        and {
            name
            for name, _, used_by in collect_tuples(build_file_inventory(store))
            if not used_by
        }
        == orphaned_files
    )
    assert {
        (name, reason) for name, _, reason in collect_tuples(plan_cleanup(store, 2))
    } == {(name, "abandoned") for name in orphaned_files}


def test_retry_with_more_rows_reruns_completed_steps(spark, tmp_path, monkeypatch):
    def fail_commit(version):
        raise ConnectionError("stopped on purpose")

    store = TableStore(
        spark, str(tmp_path), reading_table(location_layout(), month_layout())
    )
    publish_version(store, make_df(spark, V1_ROWS), V1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "commit", fail_commit)
        publish_version(store, make_df(spark, V2_ROWS[:100]), V2)

    version = publish_version(store, make_df(spark, V2_ROWS), V2)
    assert (
        bag(store.read(layout_name="by_place"))
        == bag(store.read(layout_name="by_month"))
        == bag(V2_ROWS)
    )
    assert (
        bag(store.read_diff()) == changes(V1_ROWS, V2_ROWS)
        and audit_version(store, "by_month").isEmpty()
    )

    inconsistent_layouts = {
        **version.layouts,
        "by_month": store.version(V1).part("by_month"),
    }
    store.commit(replace(version, stamp=V3, previous=V2, layouts=inconsistent_layouts))
    assert set(collect_tuples(audit_version(store, "by_month").select("problem"))) == {
        ("layouts_differ",)
    }


def test_retry_with_chunk_reuse_skips_completed_layout(spark, store, tmp_path):
    publish_version(store, make_df(spark, V1_ROWS), V1)
    with stopping_at(store, "diff"):
        publish_changed_chunks(store, make_df(spark, V2_ROWS), V2)
    completed_mtimes = get_file_mtimes(tmp_path / "chunks")

    publish_changed_chunks(store, make_df(spark, V2_ROWS), V2)
    assert get_file_mtimes(tmp_path / "chunks") == completed_mtimes
    assert (bag(store.read()), bag(store.read_diff())) == (
        bag(V2_ROWS),
        changes(V1_ROWS, V2_ROWS),
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    store = TableStore(spark, str(tmp_path), reading_table(location_layout(60)))
    df = make_df(spark, V1_ROWS).coalesce(2)
    publish_version(store, df.mapInArrow(fail_at_end_of_first_attempt, df.schema), V1)
    assert bag(store.read()) == bag(V1_ROWS)
    assert audit_version(store, "by_place").isEmpty()


def test_patch_adds_superkeys_to_rows_and_diff_when_table_has_superkeys(spark, store):
    publish_version(
        store, with_superkey(make_df(spark, V1_ROWS), store.table.columns), V1
    )
    changes_df = make_df(
        spark, changes(V1_ROWS, V2_ROWS), f"{READING_SCHEMA}, action_code int"
    )
    publish_patched(store, changes_df.withColumn("version_ts", F.lit(V2)), V2)
    assert bag(store.read()) == bag(
        with_superkey(make_df(spark, V2_ROWS).distinct(), store.table.columns)
    )
    assert bag(store.read_diff()) == changes(
        collect_tuples(store.read(V1)), collect_tuples(store.read())
    )


def test_backlog_skips_published_versions_and_writes_replayable_diffs(spark, store):
    null_key_rows = [("a", None, 1.0, None, 1.0, "")]
    rows_by_version = {V1: V1_ROWS, V2: V2_ROWS, V3: null_key_rows, V4: V1_ROWS}
    assert publish_backlog(store, make_versioned_df(spark, {V1: V1_ROWS})) == [V1]
    assert publish_backlog(store, make_versioned_df(spark, rows_by_version)) == [
        V2,
        V3,
        V4,
    ]
    assert publish_backlog(store, make_versioned_df(spark, rows_by_version)) == []

    assert store.read(V3).isEmpty()
    assert bag(store.read_diff(V1)) == changes([], V1_ROWS)
    assert (
        bag(catch_up(store, make_df(spark, V2_ROWS), V2))
        == bag(catch_up(store))
        == bag(bag(V1_ROWS).keys())
    )
    for unknown_version in ("", "20200101-120000", "20300101-000000"):
        with pytest.raises(StoreError, match="no version"):
            catch_up(store, make_df(spark, V1_ROWS), unknown_version)
    history = collect_tuples(
        get_version_history(store).select(
            "version_ts", "previous_version", "num_rows", "n_deletions"
        )
    )
    num_deleted = len(bag(V1_ROWS).keys() - bag(V2_ROWS).keys())
    assert sorted(history) == [
        (V1, None, 300, 0),
        (V2, V1, len(V2_ROWS), num_deleted),
        (V3, V2, 0, len(bag(V2_ROWS))),
        (V4, V3, 300, 0),
    ]


def test_successive_versions_rewrite_only_changed_chunks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), reading_table(location_layout(60)))
    publish_version(store, make_df(spark, V1_ROWS), V1)
    mtimes_before = get_file_mtimes(tmp_path)

    for version_ts, old_rows, new_rows in [
        (V2, V1_ROWS, V2_ROWS),
        (V3, V2_ROWS, V1_ROWS),
        (V4, V1_ROWS, V1_ROWS),
    ]:
        report_df = publish_changed_chunks(
            store, make_df(spark, new_rows), version_ts, min_live_share=0
        )["by_place"]
        num_rewritten = sum(
            size
            for status, size in collect_tuples(report_df.select("status", "num_rows"))
            if status != "unchanged"
        )
        num_written = sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"chunks/**/*{version_ts}/*/*.parquet")
        )
        assert num_written == num_rewritten < len(new_rows) / 4
        assert bag(store.read()) == bag(new_rows)
        assert bag(store.read_diff()) == changes(old_rows, new_rows)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert audit_version(store, "by_place").isEmpty()


@pytest.mark.usefixtures("many_tasks")
def test_sparse_files_are_compacted_to_cap_read_amplification_at_2x(
    spark, store, tmp_path, monkeypatch
):
    def make_rows(num_revised_cells):
        cells = [("a", cell, float(cell < num_revised_cells)) for cell in range(10)] + [
            ("b", 0, 0.0)
        ]
        return [
            (source, float(cell), 0.0, date(2019, 1, 1), value, "")
            for source, cell, value in cells
        ]

    def count_scanned_rows():
        return sum(
            pq.read_metadata(file.removeprefix("file:")).num_rows
            for file in store.read().inputFiles()
        )

    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    publish_version(store, make_df(spark, make_rows(0)), V1)
    publish_changed_chunks(store, make_df(spark, make_rows(5)), V2)
    assert (bag(store.read()), count_scanned_rows()) == (bag(make_rows(5)), 16)
    publish_changed_chunks(store, make_df(spark, make_rows(6)), V3)
    assert count_scanned_rows() == 11 and "Join" not in physical_plan(store.read())

    assert plan_cleanup(store, 2).isEmpty()
    expired_files = [
        name
        for name, _, reason in collect_tuples(plan_cleanup(store, 1))
        if reason == "expired"
    ]
    expected_files = [
        *tmp_path.glob(f"chunks/**/*{V1}/source=a/*.parquet"),
        *tmp_path.glob(f"diffs/**/*{V2}/*/*.parquet"),
    ]
    assert sorted(expired_files) == [
        str(file.relative_to(tmp_path)) for file in expected_files
    ]
    assert not any(
        file.endswith(tuple(expired_files)) for file in store.read().inputFiles()
    )
    assert bag(store.read()) == bag(make_rows(6))


def test_rollback_after_patch_restores_version_without_rewriting_chunks(
    spark, store, tmp_path
):
    publish_version(store, make_df(spark, V1_ROWS), V1)
    changes_df = make_df(
        spark, changes(V1_ROWS, V2_ROWS), f"{READING_SCHEMA}, action_code int"
    )
    publish_patched(store, changes_df.withColumn("version_ts", F.lit(V2)), V2)
    assert bag(store.read_diff()) == changes(V1_ROWS, V2_ROWS)
    mtimes_before = get_file_mtimes(tmp_path / "chunks")

    assert roll_back(store, V1, V3).restored_from == V1
    assert get_file_mtimes(tmp_path / "chunks") == mtimes_before
    assert (bag(store.read()), bag(store.read(V2))) == (
        bag(V1_ROWS),
        bag(bag(V2_ROWS).keys()),
    )
    assert bag(store.read_diff()) == changes(V2_ROWS, V1_ROWS)
    assert audit_version(store, "by_place").isEmpty()


def test_audit_detects_missing_file(spark, store, tmp_path):
    publish_version(store, make_df(spark, V1_ROWS), V1)
    next(tmp_path.glob("chunks/**/source=b/*.parquet")).unlink()
    assert set(
        collect_tuples(audit_version(store, "by_place").select("source", "problem"))
    ) == {("b", "missing")}


def test_reading_latest_delivery_scans_only_its_files(spark, store):
    with pytest.raises(StoreError, match="no version"):
        store.read()
    null_key_rows = [("a", None, None, None, None, None)]
    archive_deliveries(
        store, make_versioned_df(spark, {V3: null_key_rows, V1: V1_ROWS})
    )
    archive_deliveries(store, make_versioned_df(spark, {V2: V2_ROWS, V3: V1_ROWS}))
    assert (bag(store.read()), bag(store.read(V2))) == (
        bag(null_key_rows),
        bag(V2_ROWS),
    )
    assert all(V3 in file for file in store.read().inputFiles())


def test_json_manifest_respects_page_size(spark, store, tmp_path):
    publish_version(store, make_df(spark, V1_ROWS), V1)
    manifest_dir = tmp_path / "pages"
    pages = build_manifest_documents(
        store.manifest(), store.table, location_layout(), chunks_per_page=5
    )
    write_manifest_json([pages], str(manifest_dir))

    for line in [
        line
        for file in manifest_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]:
        (source,) = json.loads(line)["sources"]
        assert source["tables"] == [
            {"name": "readings", "columns": store.table.columns}
        ]
        assert 1 <= len(source["layouts"][0]["chunks"]) <= 5
    columns = ["source", "filename", "tag", "num_rows"]
    assert bag(read_manifest_json(spark, str(manifest_dir)).select(*columns)) == bag(
        store.manifest().select(*columns)
    )


@pytest.mark.parametrize("length", [40, 1000])
def test_json_manifest_locates_every_chunk_without_spark(spark, tmp_path, length):
    store = TableStore(spark, str(tmp_path), reading_table(location_layout(length)))
    # Unlike a local relation, checkpointed input keeps the version timestamp eligible for constant folding.
    publish_version(store, make_df(spark, V1_ROWS).checkpoint(), V1)
    actual_rows = []
    for line in [
        line
        for file in Path(store.json_manifest()).glob("*.json")
        for line in file.read_text().splitlines()
    ]:
        ((source, (layout,)),) = [
            (entry["name"], entry["layouts"]) for entry in json.loads(line)["sources"]
        ]
        assert [bucket["kind"] for bucket in layout["buckets"]] == [
            "lat",
            "lng",
            "yyyy_mm",
        ]
        for chunk in layout["chunks"]:
            arrow_table = pq.ParquetFile(tmp_path / chunk["filename"]).read()
            rows = arrow_table.slice(chunk["row_offset"], chunk["num_rows"]).to_pylist()
            labels = [
                [str(row[key]) for key in layout["label_columns"]]
                for row in (rows[0], rows[-1])
            ]
            assert labels == [chunk["first_label"], chunk["last_label"]]
            actual_rows += [(source, *row.values()) for row in rows]
    assert bag(actual_rows) == bag(V1_ROWS)
