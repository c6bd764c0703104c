"""Tests for the built-in jobs, using small synthetic inputs and hand-computed expected results."""

import hashlib
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapdelta.queries import (
    csv_loading,
    diffs,
    estimates,
    history,
    housekeeping,
    layouts,
    patches,
    preparation,
    reading,
)
from snapdelta.queries.tables import AIR, WEATHER
from tests.support import NAN, bag, sample_data_dir

V1, V2, V3 = (f"2020010{day}-000000" for day in range(1, 4))
DAY = date(2019, 1, 2)
NEXT_MONTH = date(2019, 2, 2)
A, B, C = "a" * 32, "b" * 32, "c" * 32


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as lists of dicts. Omitted columns default to null."""

    def run_on_tables(job, *args, **tables):
        for name, rows in tables.items():
            sample_schema = pq.read_schema(
                sample_data_dir("sf0.001") / f"{name}.parquet"
            )
            columns = [(field.name, field.type) for field in sample_schema]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                tmp_path / f"{name}.parquet",
            )
        return job(spark, str(tmp_path), *args)

    return run_on_tables


def make_air_row(day=DAY, **values):
    """Build a row compatible with the delivery, published and patch table schemas."""
    return {
        "source": "s",
        "latitude": 1.0,
        "longitude": 2.0,
        "date": day,
        "date_local": day,
        **values,
    }


def weather(version_ts, **values):
    return {
        "version_ts": version_ts,
        "station": "01",
        "date": DAY,
        "latitude": 1.0,
        "longitude": 2.0,
        **values,
    }


def superkey(rest=""):
    return hashlib.sha1(f"2019-01-021.02.0{rest}".encode()).hexdigest()


def key(store, folder, name, layout="l"):
    return f"{store}/d.v1/s/{layout}/{folder}/{name}"


def make_object_rows(*keys, size=1):
    return [{"object_key": object_key, "size_bytes": size} for object_key in keys]


def files(*contents, **values):
    return [
        {"file_id": n, "file_name": "f.csv", "content": content, **values}
        for n, content in enumerate(contents)
    ]


def test_list_chunk_files_excludes_markers(run):
    names = ["", "_SUCCESS", "part-00012-x", "Part-1-x", "part-1234567890-x"]
    files_df = run(
        housekeeping.list_chunk_files,
        store_objects=make_object_rows(
            *[key("chunks", "TMP1", name) for name in names]
        ),
    )
    assert bag(files_df.select("dataset", "folder", "filename", "partition_id")) == bag(
        ("d.v1", "TMP1", name, partition_id)
        for name, partition_id in zip(names[2:], [12, None, None])
    )


def test_parse_chunk_tags_extracts_digest_chunk_and_timestamp(run):
    names = [
        f"{A}.{V1}",
        f"{B}.{A}.{V1}.{V2}",
        f"{A}.20201301-000000",
        f"{A.upper()}.{V1}",
    ]
    parsed_df = run(
        housekeeping.parse_chunk_tags,
        store_objects=make_object_rows(*[key("diffs", V2, name) for name in names]),
    )
    assert bag(parsed_df.drop("object_key")) == bag(
        [
            ("chunk", A, None, V1, datetime(2020, 1, 1)),
            ("diff", B, f"{A}.{V1}", V2, datetime(2020, 1, 2)),
            ("chunk", A, None, "20201301-000000", None),
            ("untagged", None, None, None, None),
        ]
    )


def test_current_folder_is_archived_under_version_of_first_tag(run):
    names = [f"{A}.{V2}", f"{B}.{V1}", "0-notes"]
    keys = [
        *[key("chunks", "CURRENT", name) for name in names],
        key("chunks", "CURRENT", "x", "untagged"),
    ]
    moves_df = run(
        housekeeping.archive_current_folders,
        store_objects=make_object_rows(*keys, key("diffs", "CURRENT", names[0])),
    )
    expected = [(V2, key("chunks", V2, name), name != names[0]) for name in names]
    assert bag(moves_df.select("version_ts", "new_key", "stray")) == bag(
        [*expected, (None, None, True)]
    )


def test_diff_is_orphaned_without_nonempty_chunk_in_same_layout(run):
    object_rows = [
        *make_object_rows(
            *[key("diffs", V2, f"{A}.{digest}.{V1}.{V2}") for digest in (A, B, C)]
        ),
        *make_object_rows(
            key("chunks", V1, f"{A}.{V1}"), key("chunks", V1, f"{C}.{V1}", "other")
        ),
        *make_object_rows(
            key("chunks", "CURRENT", f"{A}.{V1}"),
            key("chunks", V1, f"{B}.{V1}"),
            size=0,
        ),
    ]
    orphans_df = run(housekeeping.orphan_diff_chunks, store_objects=object_rows)
    assert bag(orphans_df.select("canon_tag", "problem")) == bag(
        [(f"{B}.{V1}", "empty"), (f"{C}.{V1}", "missing")]
    )


def test_old_files_expire_unless_referenced_by_retained_diff(run):
    expected_expired = {
        key("chunks", V1, f"{B}.{V1}"): "expired",
        key("diffs", V1, f"{C}.{B}.{V1}.{V1}"): "expired",
        key("chunks", "TMP1", "part-0-x"): "unfinished",
    }
    retained_keys = [
        key("chunks", V1, f"{A}.{V1}"),
        key("diffs", V2, f"{C}.{A}.{V1}.{V2}"),
        key("chunks", V1, "x", "alone"),
    ]
    retained_keys += [key("chunks", folder, "x") for folder in (V2, V3, "CURRENT")]
    expired_df = run(
        housekeeping.expire_old_versions,
        store_objects=make_object_rows(*expected_expired, *retained_keys),
    )
    assert bag(expired_df.drop("size_bytes")) == bag(expected_expired.items())


def test_three_way_merge_flags_conflicting_rows(run):
    patch_rows = [
        make_air_row(aqi=aqi, action_code=code, version_ts=V1)
        for aqi, code in [(2, 0), (5, 1), (6, 1)]
    ]
    delivery_rows = [
        make_air_row(aqi=1),
        make_air_row(aqi=2),
        make_air_row(aqi=4),
        make_air_row(aqi=5),
        make_air_row(NEXT_MONTH, aqi=7),
    ]
    base_rows = [make_air_row(aqi=1), make_air_row(aqi=2), make_air_row(aqi=3)]
    merged_df = run(
        patches.three_way_merge,
        air_canon=base_rows,
        air_daily=delivery_rows,
        air_patches=patch_rows,
    )
    assert bag(merged_df.select("aqi", "origin", "conflict")) == bag(
        [
            (1, "base", False),
            (4, "delivery", True),
            (5, "both", False),
            (6, "patches", True),
            (7, "delivery", False),
        ]
    )


def test_adaptive_grid_splits_oversized_cells_up_to_max_depth(run):
    rows = [
        make_air_row(latitude=0.0, longitude=0.0),
        make_air_row(latitude=-1.0),
        *[make_air_row(latitude=-90.0, longitude=-180.0)] * 1001,
    ]
    assert bag(
        run(layouts.adaptive_grid_chunks, air_daily=[*rows, make_air_row(source="t")])
    ) == bag(
        [
            ("s", "3", 1, 1, False),
            ("s", "1", 1, 1, False),
            ("s", "0" * 16, 16, 1001, True),
            ("t", "", 0, 1, False),
        ]
    )


def test_skew_report_breaks_largest_bucket_ties_by_key_order(run):
    rows = [
        make_air_row(latitude=float(latitude))
        for latitude in (1, 2, 2, 3, 3, 3, 4, 4, 4, NAN)
    ]
    assert bag(run(layouts.bucket_skew_report, air_daily=rows)) == bag(
        [("s", 4, 9, 1, 2, 3, 3, 3.0, 2, "2019_01")]
    )


def test_chunk_is_reused_from_any_earlier_version(run):
    rows = [
        weather(version_ts, temp=temp)
        for version_ts, temp in [(V1, 1.0), (V2, 2.0), (V3, 1.0)]
    ]
    rows += [weather(version_ts, latitude=9.0) for version_ts in (V1, V2, V3, V3)]
    by_cell = [(V1, 2, 2, 0, 0), (V2, 2, 2, 1, 1), (V3, 2, 3, 1, 1)]
    expected = {
        "cell": by_cell,
        "cell_month": by_cell,
        "month": [(V1, 1, 2, 0, 0), (V2, 1, 2, 0, 0), (V3, 1, 3, 0, 0)],
    }
    reuse_df = run(history.chunk_reuse_by_version, weather_daily=rows)
    assert bag(reuse_df) == bag(
        (name, *row) for name, layout_rows in expected.items() for row in layout_rows
    )


def test_type_drift_flags_files_that_differ_from_most_common_type(run):
    contents = [f"{prefix}{',' * 9}" for prefix in ("1,true", "2,x", "1.5, ")]
    drift_df = run(
        csv_loading.detect_type_drift,
        quake_files=files(*contents, delimiter=",", has_header=False),
    )
    assert bag(drift_df) == bag(
        [(2, 1, "double", "int", 1), (1, 2, "string", "boolean", 1)]
    )


def test_headers_are_classified_as_ok_reordered_changed_or_empty(run):
    headers = [WEATHER.header[::-1], ["x", *WEATHER.header[2:], "station", "x"], []]
    report_df = run(
        csv_loading.check_file_headers,
        air_files=files(",".join(f'"{name}"' for name in AIR.header)),
        weather_files=files(*[f"\n{','.join(header)}\r\n" for header in headers]),
    )
    assert bag(report_df) == bag(
        [
            ("epa_aqs", 0, "ok", "", ""),
            ("noaa", 0, "reordered", "", ""),
            ("noaa", 1, "changed", "STATION|DATE", "x|station|x"),
            ("noaa", 2, "empty", "", ""),
        ]
    )


def test_load_by_header_uses_first_occurrence_of_duplicate_column(run):
    content = "TEMP,OTHER,STATION,TEMP\n 1.5 ,?,007,bad\nbad,?,008,1\n1,2\n"
    loaded_df = run(
        csv_loading.load_weather_csv_by_header,
        weather_files=files(content, folder="2018"),
    )
    assert bag(loaded_df.select("folder", "station", "temp", "date")) == bag(
        [("2018", "007", 1.5, None)]
    )


def layout(name, *keys, **options):
    layout_keys = [
        {"header": header, "key_function": key_function}
        for header, key_function in keys
    ]
    return {"name": name, "layout_keys": layout_keys, **options}


def test_spec_validation_propagates_errors_through_references(run):
    columns = [{"header": "H", "names": ["x", "y"]}]
    invalid_layout = layout("l", ("G", "era"), max_chunk_length="0")
    specs = [
        {
            "source": "good",
            "dataset": "d",
            "column_map": columns,
            "layouts": [layout("l", ("H", "lat"))],
        },
        {
            "source": "bad",
            "dataset": "d",
            "ref_source": "",
            "column_map": columns * 2,
            "layouts": [invalid_layout],
        },
        {"source": "borrower", "dataset": "d", "ref_source": "bad"},
        {"source": "chained", "dataset": "d", "ref_source": "borrower"},
        {"source": "foreign", "dataset": "e", "ref_source": "good"},
    ]
    assert bag(
        run(preparation.validate_source_specs, source_specs=specs).drop("dataset")
    ) == bag(
        [
            ("good", False, "good", 2, 1, *[False] * 4),
            *[
                (source, False, "bad", 4, 1, *[True] * 4)
                for source in ("bad", "borrower")
            ],
            *[(source, True, *[None] * 7) for source in ("chained", "foreign")],
        ]
    )


def test_layout_trial_evaluates_only_valid_layouts(run):
    candidates = [
        layout("years", ("Date Local", "year_str")),
        layout("points", ("Latitude", None)),
    ]
    candidates += [layout("mismatched", ("Latitude", "lng")), layout("keyless")]
    rows = [
        make_air_row(),
        make_air_row(NEXT_MONTH),
        make_air_row(latitude=1.01),
        make_air_row(latitude=NAN),
    ]
    specs = [{"source": "s", "dataset": "epa_aqs", "layouts": candidates}]
    assert bag(
        run(layouts.trial_spec_layouts, source_specs=specs, air_daily=rows).drop(
            "source"
        )
    ) == bag(
        [
            (1, "years", True, 4, 1, 4),
            (2, "points", True, 3, 2, 2),
            (3, "mismatched", False, None, None, None),
            (4, "keyless", False, None, None, None),
        ]
    )


def test_preview_samples_rows_with_three_smallest_superkeys(run):
    rows = [
        make_air_row(aqi=aqi, datum=datum)
        for aqi in range(5)
        for datum in (None, None, "")
    ]
    expected_aqis = sorted(range(5), key=superkey)[:3]
    preview_df = run(estimates.sample_chunk_previews, air_canon=rows).select(
        "sample_no", "aqi", "datum"
    )
    assert bag(preview_df) == bag(
        (rank, aqi, datum)
        for rank, aqi in enumerate(expected_aqis, 1)
        for datum in (None, "")
    )


def test_superkeys_collide_when_digit_shifts_to_adjacent_column(run):
    old_rows = [make_air_row(datum="1", aqi=23), make_air_row(aqi=9)]
    new_rows = [*[make_air_row(datum="12", aqi=3)] * 2, make_air_row(aqi=9)]
    collisions_df = run(
        preparation.superkey_collisions, air_canon=old_rows, air_daily=new_rows
    )
    assert bag(collisions_df) == bag([("s", superkey("123"), 2, 2, 1)])


def test_superkey_diff_does_not_detect_null_to_empty_string_change(run):
    old_rows = [make_air_row(), make_air_row(aqi=1)]
    new_rows = [
        make_air_row(datum=""),
        make_air_row(aqi=2),
        make_air_row(aqi=2),
        make_air_row(latitude=None),
    ]
    diff_df = run(
        diffs.version_diff_by_superkey, air_canon=old_rows, air_daily=new_rows
    )
    assert bag(diff_df) == bag([("s", superkey("1"), 0, 1), ("s", superkey("2"), 1, 2)])


def test_duplicate_keys_conflict_only_when_values_differ(run):
    rows = [weather(V1, temp=NAN)] * 2 + [
        weather(V2),
        weather(V2, name=""),
        weather(V2, station="1"),
    ]
    report_df = run(
        preparation.repeated_key_report,
        weather_daily=[*rows, *[weather(V3, date=None)] * 2],
    )
    assert bag(report_df) == bag(
        [(V1, "01", DAY, 2, 1, False), (V2, "01", DAY, 2, 2, True)]
    )


def test_air_weather_join_does_not_fan_out(run):
    air_rows = [
        *[make_air_row(mean_value=value) for value in (1.0, 2.0, NAN)],
        make_air_row(NEXT_MONTH),
    ]
    weather_rows = [
        weather(V2, temp=50.0, latitude=1.04),
        weather(V2, temp=9999.9),
        weather(V1, temp=0.0),
    ]
    joined_df = run(
        reading.join_air_weather_by_bucket,
        air_canon=air_rows,
        weather_daily=weather_rows,
    )
    assert bag(joined_df) == bag([("s", 1.0, 2, DAY, 3, 2, 1.5, 50.0)])
