"""Tests for chunking and chunk file writers, using small chunk lengths to force bucket splits."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import batched, groupby

import pyarrow.parquet as pq
import pytest

from snapdelta import Layout
from snapdelta.operators import cuts, placement, skew
from snapdelta.operators.chunks import (
    assign_chunks,
    label_chunks,
    with_position_in_bucket,
)
from snapdelta.operators.ordering import number_rows
from snapdelta.sources import chunk_files
from tests.support import (
    NAN,
    bag,
    make_df,
    month_layout,
    location_layout,
    random_readings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

ROWS = random_readings(900)
INVALID_KEY_ROWS = [
    ("a", NAN, 20.0, date(2019, 1, 1), 1.0, ""),
    ("b", 1.0, None, None, 1.0, ""),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(placement, "MIN_ROWS_PER_TASK", 200)


def bucket_of(row):
    return row[0], round(row[1], 1) + 0.0, round(row[2]), f"{row[3]:%Y_%m}"


def expected_chunks(length, descending=True):
    for bucket, bucket_rows in groupby(sorted(ROWS, key=bucket_of), key=bucket_of):
        keys = sorted((row[1:4] for row in bucket_rows), reverse=descending)
        for chunk_seq, chunk in enumerate(batched(keys, length)):
            yield (*bucket, chunk_seq), list(chunk)


def described(labels_df):
    chunk_columns = ["source", "lat_bucket", "lng_bucket", "month", "chunk_seq"]
    return collect_tuples(
        labels_df.select(*chunk_columns, "num_rows", "first_label.*", "last_label.*")
    )


def rows_in(file):
    table = pq.ParquetFile(file).read()
    assert table.column_names == ["latitude", "longitude", "date", "value", "note"]
    source = next(
        part for part in file.parts if part.startswith("source=")
    ).removeprefix("source=")
    return [(source, *row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize(
    ("length", "descending", "broadcast_rows"),
    [
        (7, True, skew.BROADCAST_ROWS),
        (100, False, skew.BROADCAST_ROWS),
        (100, True, 0),
        (1000, True, 0),
    ],
    ids=["most buckets long", "one bucket long", "no broadcast", "none long"],
)
def test_splits_buckets_at_max_chunk_length(
    spark, monkeypatch, length, descending, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    labels_df = label_chunks(
        make_df(spark, ROWS + INVALID_KEY_ROWS),
        location_layout(length, descending),
        ["source"],
    )
    expected = [
        (*chunk_id, len(keys), *keys[0], *keys[-1])
        for chunk_id, keys in expected_chunks(length, descending)
    ]
    assert bag(described(labels_df)) == bag(expected)


@pytest.mark.parametrize("descending", [True, False])
def test_bucket_split_ranks_only_rows_whose_key_spans_a_chunk_boundary(
    spark, monkeypatch, descending
):
    ranked_row_counts = []

    def number_rows_spy(df, *args):
        ranked_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(cuts, "number_rows", number_rows_spy)
    df = make_df(
        spark, [("a", float(i // 3), 0.0, date(2019, 1, 1), 1.0, "") for i in range(90)]
    )
    layout = Layout("ranges", ("latitude",), descending=descending, max_chunk_length=10)
    chunked_df = assign_chunks(df, layout, ["source"]).rows.select(
        "chunk_seq", "latitude"
    )
    sorted_latitudes = sorted((float(i // 3) for i in range(90)), reverse=descending)
    assert bag(chunked_df) == bag(
        (index // 10, latitude) for index, latitude in enumerate(sorted_latitudes)
    )
    assert ranked_row_counts == [18]


@pytest.mark.parametrize(
    "length", [7, 100, 1000], ids=["most buckets long", "one bucket long", "none long"]
)
def test_row_numbering_is_consistent_for_small_and_oversized_buckets(spark, length):
    numbered_df = with_position_in_bucket(
        make_df(spark, ROWS + INVALID_KEY_ROWS), location_layout(length), ["source"]
    )
    expected = [
        (*bucket, position, *key)
        for (*bucket, _), keys in expected_chunks(len(ROWS))
        for position, key in enumerate(keys, 1)
    ]
    columns = [
        "source",
        "lat_bucket",
        "lng_bucket",
        "month",
        "position",
        "latitude",
        "longitude",
        "date",
    ]
    assert bag(numbered_df.select(*columns)) == bag(expected)


@pytest.mark.parametrize("length", [7, 100])
def test_each_chunk_is_complete_and_sorted_in_file_listed_in_manifest(
    spark, tmp_path, length
):
    out_dir = tmp_path / "out"
    manifest = chunk_files.write_packed_chunks(
        make_df(spark, ROWS), location_layout(length), ["source"], str(out_dir)
    )
    rows_by_file = {
        str(file.relative_to(out_dir)): rows_in(file)
        for file in out_dir.rglob("*.parquet")
    }
    assert bag(row for rows in rows_by_file.values() for row in rows) == bag(ROWS)

    keys_by_chunk = dict(expected_chunks(length))
    keys_by_file = defaultdict(list)
    entries = collect_tuples(
        manifest.select(
            "source", "lat_bucket", "lng_bucket", "month", "chunk_seq", "filename"
        )
    )
    for *chunk_id, filename in sorted(
        entries, key=lambda row: (row[:4], -row[4]), reverse=True
    ):
        keys_by_file[filename] += keys_by_chunk[tuple(chunk_id)]
    assert keys_by_file == {
        filename: [row[1:4] for row in rows] for filename, rows in rows_by_file.items()
    }
    assert (
        len({row[-1] for row in entries if row[:4] == ("a", 10.0, 20, "2019_01")}) > 1
    )


@pytest.mark.parametrize(
    "broadcast_rows",
    [skew.BROADCAST_ROWS, 0],
    ids=["few bands", "too many to broadcast"],
)
def test_tasks_are_balanced_and_colocate_each_band(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        ("a", float(lat), float(lng), date(2019, 1, 1), 1.0, "")
        for lat in range(40)
        for lng in range(50)
    ]
    chunk_files.write_packed_chunks(
        make_df(spark, rows), location_layout(), ["source"], str(tmp_path / "out")
    )
    files = [rows_in(file) for file in sorted(tmp_path.rglob("*.parquet"))]
    assert bag(row for file_rows in files for row in file_rows) == bag(rows)
    assert len(files) == 10 and all(150 <= len(file_rows) <= 250 for file_rows in files)
    assert [{row[1] for row in file_rows} for file_rows in files] == list(
        map(set, batched(range(39, -1, -1), 4))
    )


@pytest.mark.parametrize("length", [20, 100])
def test_each_bucket_has_at_most_one_partially_filled_file(spark, tmp_path, length):
    chunk_files.write_grouped_files(
        make_df(spark, ROWS), location_layout(length), ["source"], str(tmp_path / "out")
    )
    files = [rows_in(file) for file in tmp_path.rglob("*.parquet")]
    assert bag(row for rows in files for row in rows) == bag(ROWS)
    for rows in files:
        assert len(rows) <= length
        assert [row[1:4] for row in rows] == sorted(
            (row[1:4] for row in rows), reverse=True
        )
    partial_file_counts = Counter(
        bucket
        for rows in files
        if len(rows) < length
        for bucket in set(map(bucket_of, rows))
    )
    assert set(partial_file_counts.values()) == {1}


def test_overwrite_replaces_all_partitions_on_success_and_none_on_failure(
    spark, tmp_path
):
    def overwrite(df):
        write = partial(
            chunk_files.write_grouped_files, df, location_layout(), ["source"]
        )
        chunk_files.overwrite_partitions(spark, str(tmp_path), "source", write)

    subset_rows = [row for row in ROWS if row[0] == "b"][:10]
    columns = make_df(spark, []).columns
    overwrite(make_df(spark, ROWS))
    overwrite(make_df(spark, subset_rows))
    with pytest.raises(Exception, match="on purpose"):
        overwrite(
            make_df(spark, ROWS).selectExpr(
                "*", "string(raise_error('on purpose')) AS broken"
            )
        )
    assert bag(spark.read.parquet(str(tmp_path)).select(columns)) == bag(subset_rows)
    assert [partition_dir.name for partition_dir in tmp_path.glob("[!_.]*")] == [
        "source=b"
    ]
    assert bag(
        row
        for file in tmp_path.glob("_replaced/*/*/*.parquet")
        for row in rows_in(file)
    ) == bag(ROWS)


def test_files_are_filled_sequentially_and_labels_match_contents(spark, tmp_path):
    out_dir = tmp_path / "out"
    labels_df = chunk_files.write_file_per_chunk(
        make_df(spark, ROWS), month_layout(40), ["source"], str(out_dir)
    )
    columns = [
        "source",
        "month",
        "file_seq",
        "filename",
        "size_bytes",
        "num_rows",
        "first_label.*",
        "last_label.*",
    ]
    files_by_partition = defaultdict(list)
    for source, month, file_seq, filename, size_bytes, num_rows, *bounds in sorted(
        collect_tuples(labels_df.select(*columns))
    ):
        file = out_dir / f"source={source}" / f"month={month}" / filename
        keys = tuple((row[3], row[1], row[2]) for row in rows_in(file))
        assert (file_seq, size_bytes) == (
            len(files_by_partition[source, month]),
            file.stat().st_size,
        )
        assert (num_rows, *bounds) == (len(keys), *keys[0], *keys[-1])
        files_by_partition[source, month].append(keys)

    assert len(files_by_partition) == 4
    for (source, month), files in files_by_partition.items():
        keys = [
            (row[3], row[1], row[2])
            for row in ROWS
            if (row[0], f"{row[3]:%Y_%m}") == (source, month)
        ]
        assert files == list(batched(sorted(keys, reverse=True), 40))


def test_csv_files_round_trip_and_respect_row_limit_and_sort_order(spark, tmp_path):
    notes = [
        "\\N",
        "\\\\N",
        "N",
        " a ",
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "a\\",
        '\\"',
        "#",
        "007",
        "🌲",
        "\t",
    ]
    rows = ROWS + [("b", 1.0, 2.0, date(2019, 1, 1), 0.1 + 0.2, note) for note in notes]
    input_df = make_df(spark, rows)
    out_dir = tmp_path / "out"
    chunk_files.write_csv_files(input_df, month_layout(50), ["source"], str(out_dir))
    result_df = chunk_files.read_csv_files(
        spark, str(out_dir), input_df.schema, ["source"]
    )
    assert bag(result_df) == bag(rows)

    assert all(
        file.read_text().startswith("latitude,longitude,date,value,note\n")
        for file in out_dir.rglob("*.csv")
    )
    rows_with_filename = collect_tuples(
        result_df.selectExpr("input_file_name()", "date", "latitude", "longitude")
    )
    for _, file_rows in groupby(rows_with_filename, key=lambda row: row[0]):
        keys = [row[1:] for row in file_rows]
        assert (
            len(keys) <= 50
            and keys == sorted(keys, reverse=True)
            and keys[0][0].month == keys[-1][0].month
        )
