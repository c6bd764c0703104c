"""Tests for range reads, chunk fetches and CSV exports from a store."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from snapdelta import (
    StoreError,
    TableStore,
    fetch_chunks,
    publish_changed_chunks,
    publish_version,
    read_range,
    tags_at,
)
from snapdelta.operators import placement
from snapdelta.plans import serving
from snapdelta.queries.tables import TIME_FIRST, create_store_with_current_air
from snapdelta.sources import chunk_files
from tests.support import (
    bag,
    make_df,
    month_layout,
    physical_plan,
    location_layout,
    random_readings,
    reading_table,
    sample_data_dir,
    collect_tuples,
)

V1, V2 = "20200101-000000", "20200102-000000"

V1_ROWS = random_readings(600)
V2_ROWS = [
    (*row[:5], "revised") if row[1] == 10.2 and row[3].month == 2 else row
    for row in V1_ROWS
]
COLUMNS = ["source", "latitude", "longitude", "date", "value", "note"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Create a store with two versions in many small files, where V2 reuses most of V1's chunks."""
    store = TableStore(
        spark,
        str(tmp_path_factory.mktemp("store")),
        reading_table(location_layout(), month_layout(100)),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(placement, "ROWS_PER_TASK", 50)
        patch.setattr(placement, "MIN_ROWS_PER_TASK", 50)
        publish_version(store, make_df(spark, V1_ROWS), V1)
        publish_changed_chunks(store, make_df(spark, V2_ROWS), V2)
    return store


def filter_by_range(rows, low, high):
    for row in rows:
        values = dict(zip(COLUMNS, row))
        if all(values[name] >= low[name] for name in low) and all(
            values[name] <= high[name] for name in high
        ):
            yield row


@pytest.mark.parametrize(
    ("layout", "low", "high"),
    [
        ("by_place", {}, {}),
        (
            "by_place",
            {"latitude": 10, "longitude": 20.4},
            {"latitude": 10.2, "date": date(2019, 2, 9)},
        ),
        ("by_place", {"latitude": 80.0}, {}),
        (
            "by_month",
            {"date": date(2019, 1, 15), "source": "a"},
            {"date": date(2019, 1, 15), "latitude": 10.0},
        ),
        ("by_month", {"longitude": 21.0}, {}),
    ],
)
def test_read_range_matches_full_scan(store, layout, low, high):
    assert bag(read_range(store, layout, low, high, V1)) == bag(
        filter_by_range(V1_ROWS, low, high)
    )
    assert bag(read_range(store, layout, low, high)) == bag(
        filter_by_range(V2_ROWS, low, high)
    )


def test_read_range_scans_only_files_of_overlapping_buckets(store):
    cell = {"latitude": 10.2, "longitude": 21.0}
    input_files = read_range(store, "by_place", cell, cell, V1, source="b").inputFiles()
    expected_df = (
        store.manifest(V1)
        .filter("source = 'b' AND lat_bucket = 10.2 AND lng_bucket = 21")
        .select("filename")
    )
    assert {file[file.index("chunks/") :] for file in input_files} == {
        name for (name,) in collect_tuples(expected_df)
    }
    assert (
        read_range(
            store, "by_place", {"latitude": 10.04}, {"latitude": 10.01}
        ).inputFiles()
        == []
    )


def test_month_range_prunes_files_in_sample_data(spark):
    sample_store = create_store_with_current_air(
        spark, str(sample_data_dir("sf0.1")), TIME_FIRST
    )
    input_files = read_range(
        sample_store,
        TIME_FIRST.name,
        {"date": date(2019, 7, 1)},
        {"date": date(2019, 7, 31)},
    ).inputFiles()
    assert 0 < len(input_files) <= 5
    for file in input_files:
        dates = (
            pq.ParquetFile(file.removeprefix("file:"))
            .read(["date"])["date"]
            .to_pylist()
        )
        months = sorted({12 * day.year + day.month for day in dates})
        assert 12 * 2019 + 7 in months and months == list(
            range(months[0], months[-1] + 1)
        )


def test_fetches_chunks_by_tags_resolved_from_manifest(spark, store):
    points = [
        ("a", 0.0, 0.0, date(2019, 1, 31)),
        ("a", 1.0, 1.0, date(2019, 1, 2)),
        ("c", 0.0, 0.0, date(2019, 1, 2)),
    ]
    tags = tags_at(store, "by_month", make_df(spark, points))
    result = fetch_chunks(store, "by_month", tags)
    assert bag(result.rows.drop("tag")) == bag(
        row for row in V2_ROWS if row[0] == "a" and row[3].month == 1
    )
    assert [tag[-15:] for (tag,) in collect_tuples(result.unknown_tags)] == [V2]

    second_chunk = (
        store.manifest(layout_name="by_month")
        .filter("source = 'a' AND chunk_seq = 1")
        .first()
    )
    chunk_df = fetch_chunks(store, "by_month", second_chunk.tag).rows
    assert second_chunk.tag.endswith(V1) and bag(chunk_df.select("tag")) == bag(
        [(second_chunk.tag,)] * 100
    )
    assert [file[file.index("chunks/") :] for file in chunk_df.inputFiles()] == [
        second_chunk.filename
    ]


def test_fetch_chunks_raises_on_manifest_mismatch(store, monkeypatch):
    manifest_df = store.manifest(V1, "by_place")
    monkeypatch.setattr(
        store,
        "manifest",
        lambda *_: manifest_df.withColumn("row_offset", manifest_df.row_offset + 1),
    )
    with pytest.raises(StoreError, match="does not match"):
        fetch_chunks(store, "by_place", [manifest_df.first().tag], V1)


def test_source_filter_prunes_partitions(store):
    plan = physical_plan(store.read(V1).filter("source = 'b'"))
    assert re.search(r"PartitionFilters: \[[^]]*source", plan)


def test_csv_export_round_trips(spark, store, tmp_path):
    export_dir = str(tmp_path / "download")
    serving.export_csv(store, export_dir)
    assert bag(
        chunk_files.read_csv_files(
            spark, export_dir, store.version().schema, ["source"]
        )
    ) == bag(V2_ROWS)
