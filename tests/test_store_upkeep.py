"""Tests for table maintenance across deliveries: schema evolution, incremental summaries and upserts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapdelta import (
    SchemaChange,
    SchemaMismatchError,
    SpecError,
    StoredSummary,
    StoreError,
    TableStore,
    catch_up,
    publish_schema_change,
    publish_version,
    read_all_versions,
)
from snapdelta.plans.upsert import upsert_deliveries
from snapdelta.sources.filesystem import RecordLog, StoragePath
from tests.support import (
    NAN,
    bag,
    get_file_mtimes,
    make_df,
    month_layout,
    reading_table,
)

V1, V2, V3 = (f"2020010{day}-000000" for day in range(1, 4))
JANUARY, FEBRUARY, MARCH = (
    ("a", 1.0, 2.0, date(2019, month, 1)) for month in (1, 2, 3)
)
KEY_SCHEMA = "source string, latitude double, longitude double, date date"


def test_declared_schema_change_alone_produces_no_diff_rows(spark, tmp_path):
    def make_store(change):
        return TableStore(
            spark, str(tmp_path), replace(reading_table(month_layout()), changes=change)
        )

    old_rows = [
        (*JANUARY, NAN, "x", 1),
        (*JANUARY, NAN, "y", 1),
        (*FEBRUARY, 2.0, "", 2),
    ]
    publish_version(
        make_store(None),
        make_df(spark, old_rows, f"{KEY_SCHEMA}, value double, note string, n int"),
        V1,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    change = SchemaChange(
        {"unit": "string"}, ["note"], {"value": "level"}, {"n": "bigint"}
    )
    new_rows = [(*JANUARY, NAN, 1, "m"), (*FEBRUARY, 3.0, 2**40, None)]
    delivery_df = make_df(
        spark, new_rows, f"{KEY_SCHEMA}, level double, n bigint, unit string"
    )

    for invalid_change in (
        replace(change, dropped=[]),
        replace(change, dropped=["note", "absent"]),
        replace(change, widened={"n": "bigint", "level": "int"}),
        replace(change, renamed={"value": "n"}),
        replace(change, renamed={"value": "level", "date": "day"}),
    ):
        with pytest.raises(SchemaMismatchError):
            publish_schema_change(make_store(invalid_change), delivery_df, V2)
    assert get_file_mtimes(tmp_path) == mtimes_before

    store = make_store(change)
    assert publish_schema_change(store, delivery_df, V2).schema_change == change
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items() and bag(
        store.read(V1)
    ) == bag(old_rows)
    assert bag(store.read_diff()) == bag(
        [(*FEBRUARY, 2.0, 2, 0), (*FEBRUARY, 3.0, 2**40, 1)]
    )
    assert read_all_versions(store).dtypes[1:] == delivery_df.dtypes
    migrated_rows = [(V1, *row[:5], row[6], None) for row in old_rows]
    assert bag(read_all_versions(store)) == bag(
        [*migrated_rows, *[(V2, *row) for row in new_rows]]
    )
    with pytest.raises(StoreError, match="columns changed"):
        catch_up(store, store.read(V1), V1)


def test_summary_refresh_recomputes_only_changed_buckets(spark, tmp_path):
    def publish(version_ts, rows):
        publish_version(
            store, make_df(spark, rows, f"{KEY_SCHEMA}, value double"), version_ts
        )

    def refresh_summary(run_id):
        aggregates = [F.max("value").alias("top"), F.lit(run_id).alias("run")]
        summary = StoredSummary(store, str(tmp_path / "summary"), aggregates)
        summary.refresh()
        return summary.stamp(), bag(summary.read().drop("source"))

    store = TableStore(spark, str(tmp_path / "store"), reading_table(month_layout()))
    publish(V1, [(*JANUARY, 1.0), (*FEBRUARY, 2.0), (*FEBRUARY, 9.0), (*MARCH, 3.0)])
    refresh_summary(1)
    publish(V2, [(*JANUARY, 1.0), (*FEBRUARY, 2.0), (*MARCH, 3.0)])
    publish(V3, [(*JANUARY, 1.0), (*FEBRUARY, 2.0)])
    assert (
        refresh_summary(2)
        == refresh_summary(3)
        == (V3, bag([("2019_01", 1.0, 1, False), ("2019_02", 2.0, 2, True)]))
    )


def test_upsert_accepts_version_in_batches_without_rewriting_unchanged_months(
    spark, tmp_path
):
    def upsert(rows, key_columns=("source", "date")):
        deliveries_df = make_df(
            spark, rows, f"{KEY_SCHEMA}, value double, version_ts string"
        )
        return upsert_deliveries(
            spark, str(tmp_path), deliveries_df, key_columns, *month_layout().buckets
        )

    (january_file,) = upsert([(*JANUARY, 1.0, V1)]).inputFiles()
    assert upsert([(*FEBRUARY, 2.0, V1)]).count() == 2
    for _ in range(2):
        result_df = upsert([(*FEBRUARY, 3.0, V2)])
        assert bag(result_df) == bag(
            [(*JANUARY, 1.0, V1, V1), (*FEBRUARY, 3.0, V2, V1)]
        )
        assert january_file in result_df.inputFiles()
    with pytest.raises(SpecError, match="key"):
        upsert([(*MARCH, 1.0, V3)], key_columns=["date"])


def test_record_log_returns_latest_records_at_any_length(spark, tmp_path):
    for length in range(12):
        log = RecordLog(StoragePath(spark, str(tmp_path)))
        assert log.last(3) == list(range(length))[-3:]
        log.append(length)
