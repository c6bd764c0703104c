"""Tests for reading, merging and publishing CSV files, using synthetic valid and malformed inputs."""

import hashlib
import json
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from snapdelta import (
    SpecError,
    StoreError,
    TableStore,
    find_dataset,
    publish_dataset,
    publish_paths,
)
from snapdelta.cli import main
from snapdelta.plans.datasets import read_ledger
from snapdelta.plans.folder_merge import merge_folders
from snapdelta.plans.loading import (
    count_files_and_rows,
    quarantine_null_keys,
    write_with_quarantine,
)
from snapdelta.plans.onboarding import NewSourceConfig, onboard_source
from snapdelta.sources import single_files, task_files
from snapdelta.sources.csv_records import validate_records
from snapdelta.sources.csv_text import CsvText
from snapdelta.sources.filesystem import StoragePath
from snapdelta.sources.readers import build_source_schema, read_source
from snapdelta.spec import parse_spec
from snapdelta.streaming.landing import CsvLoader
from tests.support import NAN, READING_FIELDS, bag, make_df, settings, collect_tuples

HEADER = "Lat,Lng,Day,Value,Note"
V1, V2, V3 = (f"2020010{day}-000000" for day in range(1, 4))


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def landed(spark, contents):
    files = [
        (n, *name.rpartition("/")[::2], content)
        for n, (name, content) in enumerate(contents.items())
    ]
    return make_df(
        spark, files, "file_id bigint, folder string, file_name string, content string"
    )


@pytest.fixture
def spec_file(tmp_path):
    keys = [
        {"header": "Day", "function": "yyyy_mm"},
        {"header": "Lat", "function": "lat"},
    ]
    north = {
        "name": "north",
        "table": "readings",
        "fields": [vars(field) for field in READING_FIELDS],
        "columns": {"Day": "date", "Lat": "latitude", "Note": "remark"},
        "layouts": [{"name": "by_month", "keys": keys}],
    }
    south = {"name": "south", "ref": "north", "delimiter": ";", "has_header": False}
    return (
        write_files(
            tmp_path,
            {"lab.json": json.dumps({"name": "lab", "sources": [north, south]})},
        )
        + "/lab.json"
    )


def test_reads_sources_by_glob_with_inferred_or_explicit_schema(spark, tmp_path):
    contents = {
        "a/deep/1.csv": f'{HEADER}\n1,2.5,2019-01-01,3,"say ""\\"""',
        "a/notes.txt": "x",
        "b/2.csv": "Lng,Lat,Day,Value,Note\n1,2,,,",
    }
    root = write_files(tmp_path, contents)
    inferred_df = read_source(spark, f"{root}/a*", name_pattern="*.csv")
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "int",
        "double",
        "date",
        "int",
        "string",
    ]
    explicit_schema_df = read_source(
        spark, [f"{root}/a/deep"], schema=build_source_schema(READING_FIELDS)
    )
    assert collect_tuples(explicit_schema_df) == [
        (1.0, 2.5, date(2019, 1, 1), 3.0, 'say "\\"')
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source(
            spark, f"{root}/b", schema=build_source_schema(READING_FIELDS)
        ).collect()


@pytest.mark.parametrize("block_bytes", ["512", "128m"])
def test_csv_text_from_path_matches_from_contents(spark, tmp_path, block_bytes):
    contents = {
        "long.csv": "\n" * 700
        + HEADER
        + "".join(f"\r\n{n},2,,,x" + "\n" * (n % 3) for n in range(300))
        + "y\r",
        "sub/other.csv": f'A,"B,C"\n1,2\n3,4\r5\n{HEADER}',
        "sub/blank.csv": "\r\n",
        "half.csv.tmp": HEADER,
        "empty.csv": "",
        "_underscore.csv": "A\n1\r\n",
        ".dot.csv": "A\n\r",
        "_folder/inside.csv": "A\r",
        "return.csv": "\n\r",
        "odd 100%+é[1]#?.csv": "A\n1",
        "_odd 100%+é[1]#?.csv": "A\n2",
    }
    expected = CsvText.from_contents(landed(spark, contents))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = CsvText.from_path(spark, write_files(tmp_path, contents))
    columns = ["file_name", F.array_join("header", "|")]
    assert bag(actual.files.select(*columns, "n_records")) == bag(
        expected.files.select(*columns, "n_records")
    )
    assert bag(actual.records.select(*columns, "line_no", "line")) == bag(
        expected.records.select(*columns, "line_no", "line")
    )
    assert count_files_and_rows(actual) == (10, expected.records.count())


def test_every_record_is_either_accepted_or_quarantined(spark, tmp_path):
    csv_text = CsvText.from_contents(
        landed(spark, {"a.csv": f"{HEADER}\nNaN,,, ,\n\n1,x,y,,\n1,2\n,,,,,"})
    )
    validated = validate_records(csv_text, READING_FIELDS, ["file_id"])
    quarantine_df = write_with_quarantine(
        validated, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert bag(spark.read.parquet(str(tmp_path / "good"))) == bag(
        [(0, NAN, None, None, None, None)]
    )
    assert sorted(collect_tuples(quarantine_df)) == [
        (0, 4, "bad_value", "Lng", "1,x,y,,"),
        (0, 5, "too_few_fields", None, "1,2"),
        (0, 6, "too_many_fields", None, ",,,,,"),
    ]


def test_quarantines_rows_with_null_or_nan_keys(spark, tmp_path):
    df = make_df(
        spark, [(1.0, NAN), (NAN, 1.0), (None, 2.0)], "key double, value double"
    )
    assert collect_tuples(
        quarantine_null_keys(df, ["key"], [], str(tmp_path / "out"))
    ) == [(3, 1, 2, 2)]
    assert bag(spark.read.parquet(str(tmp_path / "out/outcome=kept"))) == bag(
        [(1.0, NAN)]
    )
    assert bag(spark.read.parquet(str(tmp_path / "out/outcome=dropped"))) == bag(
        [(NAN, 1.0), (None, 2.0)]
    )


def merge(spark, contents, out_dir, report_dir):
    return merge_folders(
        CsvText.from_contents(landed(spark, contents)),
        HEADER.split(","),
        str(out_dir),
        str(report_dir),
    )


@pytest.mark.usefixtures("many_tasks")
def test_merges_part_files_into_one_file_per_folder_with_single_header(
    spark, tmp_path, monkeypatch
):
    staging_dir = StoragePath(spark, str(tmp_path / "parts")).qualified()
    monkeypatch.setattr(
        single_files, "temporary_folder", lambda *_: nullcontext(staging_dir)
    )
    contents = {
        f"big/{n}.csv": f'{HEADER}\r\n {n},"é"\r\n\r\ncut {n}' for n in range(40)
    } | {
        "big/other.csv": "A,B\n1,2",
        "big/empty.csv": "",
        "01/bare.csv": HEADER,
        "none/other.csv": "A\n1",
    }
    summary = merge(spark, contents, tmp_path / "out", tmp_path / "report")
    assert (
        max(
            len(list(slot_dir.glob("part-*")))
            for slot_dir in tmp_path.glob("parts/slot=*")
        )
        >= 4
    )

    records = [line for n in range(40) for line in (f' {n},"é"', f"cut {n}")]
    merged_files = {
        str(file.relative_to(tmp_path / "out")): file.read_text()
        for file in tmp_path.glob("out/*/[!.]*")
    }
    assert merged_files == {
        "01/01.csv": f"{HEADER}\n",
        "big/big.csv": "\n".join([HEADER, *records, ""]),
    }
    n_chars = len("".join(records))
    assert sorted(collect_tuples(summary)) == [
        ("01", "01/01.csv", 1, 0, 0, 0),
        ("big", "big/big.csv", 40, 1, 80, n_chars),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "report")).filter(
        "status = 'rejected'"
    )
    assert sorted(collect_tuples(rejected_df.select("folder", "file_name"))) == [
        ("big", "other.csv"),
        ("none", "other.csv"),
    ]


def test_merge_rejects_path_traversal_and_existing_output_files(spark, tmp_path):
    root = write_files(tmp_path / "out", {"a/a.csv": "precious"})
    with pytest.raises(ValueError, match="subfolder"):
        merge(spark, {"../x.csv": HEADER}, tmp_path / "fresh", tmp_path / "first")
    with pytest.raises(StoreError, match="exists"):
        merge(spark, {"a/x.csv": HEADER}, root, tmp_path / "second")
    assert (tmp_path / "out/a/a.csv").read_text() == "precious"


@pytest.mark.parametrize(
    "can_rename", [True, False], ids=["file system", "object store"]
)
def test_concat_files_validates_output_size(tmp_path, monkeypatch, can_rename):
    write_files(tmp_path, {"1": "ab", "2": "cde"})
    if not can_rename:
        fake_object_store = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            task_files,
            "resolve",
            lambda uri: (fake_object_store, uri.removeprefix("file:/")),
        )
    part_uris = [f"file:{tmp_path}/{name}" for name in "12"]
    task_files.concat_files(part_uris, f"file:{tmp_path}/whole", 5)
    assert (tmp_path / "whole").read_text() == "abcde"
    with pytest.raises(OSError, match="should have 6 bytes"):
        task_files.concat_files(part_uris, f"file:{tmp_path}/short", 6)
    assert not (can_rename and (tmp_path / "short").exists())


def test_publishing_from_paths_or_dataframe_produces_same_ledger_and_manifest(
    spark, tmp_path, spec_file
):
    contents = {
        "a.csv": f"{HEADER}\n1.5,2,2019-01-01,3,a\n,2,2019-01-01,3,keyless\ncut",
        "_b.csv": f"{HEADER}\n7,2,2019-03-01,3,b",
        "e.csv": "",
        "other.csv": "Other\n1",
        "notes.txt": HEADER,
    }
    paths = {"west": write_files(tmp_path / "in", contents)}
    roots = [str(tmp_path / name) for name in ("one", "two")]
    assert collect_tuples(publish_paths(spark, spec_file, paths, roots[0], V1)) == [
        (
            "lab",
            "west",
            "by_month",
            4,
            1,
            1,
            1,
            2,
            2,
            date(2019, 1, 1),
            date(2019, 3, 1),
            1.5,
            7.0,
        )
    ]
    files_df = landed(spark, contents).withColumn("source", F.lit("west"))
    publish_dataset(spark, f"file://{spec_file}", roots[1], V1, files_df)
    path_store, df_store = (
        TableStore(spark, root, find_dataset(spec_file).tables[0]) for root in roots
    )
    assert bag(read_ledger(path_store, V1).drop("file_id")) == bag(
        read_ledger(df_store, V1).drop("file_id")
    )
    chunk_columns = ["tag", "num_rows", "row_offset", "first_label.*", "last_label.*"]
    assert bag(path_store.manifest().select(chunk_columns)) == bag(
        df_store.manifest().select(chunk_columns)
    )


def test_publishes_dataset_from_paths_with_superkeys_and_report(
    spark, tmp_path, spec_file
):
    with pytest.raises(SpecError, match="no path"):
        publish_dataset(spark, spec_file, str(tmp_path / "store"), V1)
    north = {
        "1.csv": f"{HEADER}\n1.5,2,2019-01-01,3,a\n,2,2019-01-01,3,keyless\ncut",
        "2.csv": "Other\n1",
    }
    south = {"1.csv": "7;8;2019-02-03;;"}
    paths = {
        "north": write_files(tmp_path / "n", north),
        "south": write_files(tmp_path / "s", south),
    }
    (published,) = publish_dataset(
        spark, find_dataset(spec_file).with_paths(paths), str(tmp_path / "store"), V1
    )

    assert sorted(collect_tuples(published.store.read())) == [
        (
            "north",
            date(2019, 1, 1),
            1.5,
            "a",
            hashlib.sha1(b"2019-01-011.5a").hexdigest(),
        ),
        (
            "south",
            date(2019, 2, 3),
            7.0,
            None,
            hashlib.sha1(b"2019-02-037.0").hexdigest(),
        ),
    ]
    for (filename,) in collect_tuples(published.store.manifest().select("filename")):
        assert pq.read_schema(tmp_path / "store" / filename).names == [
            "date",
            "latitude",
            "remark",
            "row_sha1",
        ]
    report = published.report
    assert (
        report.files_loaded,
        report.files_rejected,
        report.rows_loaded,
        report.records_malformed,
    ) == (2, 1, 3, 1)
    assert report.rows_without_keys == 1
    assert collect_tuples(
        spark.read.parquet(f"{report.folder}/quarantine").select("line_no", "line")
    ) == [(4, "cut")]


def test_publishes_mixed_parquet_and_csv_sources(spark, tmp_path, spec_file):
    raw_spec = json.loads(Path(spec_file).read_text())
    north, south = raw_spec["sources"]
    north["path"] = write_files(
        tmp_path / "n", {"1.csv": f"{HEADER}\n1.5,2,2019-01-01,3,a"}
    )
    south |= {"path": str(tmp_path / "s"), "format": "parquet"}
    make_df(spark, [("x", 1.5, 2.0, date(2019, 1, 1), 3.0, "a")]).drop(
        "source"
    ).write.parquet(south["path"])

    (published,) = publish_dataset(
        spark, parse_spec(raw_spec), str(tmp_path / "store"), V1
    )
    expected_row = (
        date(2019, 1, 1),
        1.5,
        "a",
        hashlib.sha1(b"2019-01-011.5a").hexdigest(),
    )
    assert sorted(collect_tuples(published.store.read())) == [
        ("north", *expected_row),
        ("south", *expected_row),
    ]


def test_onboarding_reuses_schema_inferred_on_first_load(spark, tmp_path):
    source = NewSourceConfig(
        "lab",
        "events",
        width=4,
        time_position=1,
        latitude_position=2,
        longitude_position=3,
    )

    def load(version_ts, contents):
        return onboard_source(
            spark,
            source,
            CsvText.from_contents(landed(spark, contents)),
            str(tmp_path),
            version_ts,
        )

    header = "Time (UTC),Lat,Lng,Count {n}"
    records = "2020-01-01T01:02:03,1,2,3\nsoon,1,2,3"
    first = load(
        V1,
        {
            "1.csv": f"{header}\n{records}",
            "2.csv": f"{header}\n1,2",
            "3.csv": "A,B,C,D",
        },
    )
    assert first.records_skipped == 2
    assert first.store.read().columns == [
        "source",
        "time_utc",
        "date",
        "lat",
        "lng",
        "count_n",
    ]

    second = load(
        V2, {"1.csv": "T,Y,X,N\n2020-01-01T01:02:03,1,2,4\n2020-01-01T01:02:03,1,2,4.5"}
    )
    (table_spec,) = find_dataset(second.spec_path).tables
    assert [field.type for field in table_spec.fields] == [
        "timestamp",
        "double",
        "double",
        "int",
    ]
    assert collect_tuples(second.store.read()) == [
        ("events", datetime(2020, 1, 1, 1, 2, 3), date(2020, 1, 1), 1.0, 2.0, 4)
    ]
    assert collect_tuples(
        spark.read.parquet(second.skipped_folder).select("line_no", "reason")
    ) == [(3, "bad_value")]


def test_onboarding_handles_conflicting_dotted_and_missing_column_names(
    spark, tmp_path
):
    source = NewSourceConfig(
        "lab",
        "events",
        width=7,
        time_position=1,
        latitude_position=2,
        longitude_position=3,
    )
    contents = {
        "1.csv": "Date,Pos.Lat,Pos-Lng,A b,a_b,,Source\n2020-01-01T01:02:03,1,2,3,4,5,x"
    }
    store = onboard_source(
        spark, source, CsvText.from_contents(landed(spark, contents)), str(tmp_path), V1
    ).store
    assert store.table.columns == [
        "date_1",
        "date",
        "pos.lat",
        "pos-lng",
        "a_b",
        "a_b_5",
        "field_6",
        "source_7",
    ]
    assert [row[3:] for row in collect_tuples(store.read())] == [
        (1.0, 2.0, 3, 4, 5, "x")
    ]


@pytest.mark.parametrize("flags", [[], ["--reuse-chunks"]])
def test_cli_end_to_end(spark, tmp_path, spec_file, capsys, caplog, flags):
    store_args = ["--store", str(tmp_path / "store")]
    south_dir = write_files(tmp_path / "s", {"1.csv": "7;8;2019-02-03;;"})
    for version_ts in (V1, V2):
        north_dir = write_files(
            tmp_path / version_ts, {"1.csv": f"{HEADER}\n1,2,2019-01-01,3,{version_ts}"}
        )
        source_args = [
            "--source",
            f"north={north_dir}",
            "--source",
            f"south={south_dir}",
        ]
        assert (
            main(
                [
                    "publish",
                    spec_file,
                    *store_args,
                    *source_args,
                    "--stamp",
                    version_ts,
                    *flags,
                ]
            )
            == 0
        )

    assert main(["check", spec_file, *source_args]) == 0
    assert (
        "north: 1 files, 1 rows" in caplog.text and "read 2 sources in" in caplog.text
    )
    assert main(["rollback", spec_file, *store_args, "--to", V1, "--stamp", V3]) == 0
    assert main(["audit", spec_file, *store_args]) == 0
    assert (
        main(["manifest", spec_file, *store_args, "--output", str(tmp_path / "json")])
        == 0
    )
    assert (
        main(
            [
                "export",
                spec_file,
                *store_args,
                "--output",
                str(tmp_path / "csv"),
                "--version",
                V2,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "cleanup",
                spec_file,
                *store_args,
                "--keep",
                "1",
                "--output",
                str(tmp_path / "unneeded"),
            ]
        )
        == 0
    )
    assert V2 in "".join(
        file.read_text() for file in tmp_path.glob("unneeded/readings/*.csv")
    )
    assert main(["versions", spec_file, *store_args]) == 0
    assert f"|{V3}|{V2}" in capsys.readouterr().out
    assert main(["publish", spec_file, *store_args]) == 2

    current_df = TableStore(
        spark, store_args[1], find_dataset(spec_file).tables[0]
    ).read()
    assert bag(current_df.select("remark")) == bag([(V1,), (None,)])
    assert list(tmp_path.glob("json/readings/*.json"))
    (exported_file,) = tmp_path.glob("csv/readings/source=north/*.csv")
    assert exported_file.read_text() == f"date,latitude,remark\n2019-01-01,1.0,{V2}\n"


def test_cli_merges_and_loads_landed_files(spark, tmp_path, spec_file):
    (table,) = find_dataset("noaa").tables
    source_name = table.sources[0].name
    header = ",".join(table.header)

    def make_station_csv(station):
        return f"{header}\n{station},2018-01-01,1,2" + "," * 17

    landing_dir = write_files(
        tmp_path / "in",
        {"2018/a.csv": "\ufeff" + make_station_csv("01"), "2018/b.csv.tmp": "half"},
    )
    load_args = [
        "load",
        "noaa",
        "--source",
        f"{source_name}={landing_dir}",
        "--output",
        str(tmp_path / "loaded"),
    ]
    assert main(load_args) == 0
    write_files(tmp_path / "in", {"2018/b.csv": make_station_csv("02")})
    assert main(load_args) == 0
    loaded_df = CsvLoader(
        spark, str(tmp_path / "loaded" / source_name), table
    ).rows.read()
    assert sorted(collect_tuples(loaded_df.select("station"))) == [("01",), ("02",)]

    assert (
        main(
            [
                "merge",
                "noaa",
                "--source",
                f"{source_name}={landing_dir}",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    merged_csv = (tmp_path / "merged" / source_name / "2018/2018.csv").read_text()
    assert [line[:2] for line in merged_csv.splitlines()] == ["ST", "01", "02"]

    args_with_headerless_source = [
        "--source",
        f"north={landing_dir}",
        "--source",
        f"south={landing_dir}",
    ]
    assert (
        main(
            [
                "merge",
                spec_file,
                *args_with_headerless_source,
                "--output",
                str(tmp_path),
            ]
        )
        == 2
    )
