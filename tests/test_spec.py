"""Tests for spec parsing, column mappings and column name sanitization."""

import json
from datetime import date, datetime

import pytest

from snapdelta import TRANSFORMS, SpecError, find_dataset
from snapdelta.operators.projection import (
    sanitize_columns,
    select_and_rename,
    to_published,
)
from snapdelta.spec import parse_spec
from tests.support import make_df, collect_tuples

LAYOUT = {
    "name": "by_year",
    "keys": [{"header": "Day", "function": "year_str"}],
    "max_chunk_length": "10",
}
OWNER = {
    "name": "north",
    "path": "/landing/north",
    "fields": [
        {"header": "Day", "name": "day", "type": "date"},
        {"header": "Code", "name": "code", "type": "string"},
    ],
    "columns": {"Code": ["wet", "cold"], "Day": "date"},
    "transform": "expand_flags",
    "layouts": [LAYOUT],
}


def make_spec(*sources):
    return {"name": "lab", "sources": list(sources)}


def test_ref_source_shares_table_but_keeps_own_name_and_path(tmp_path):
    spec_file = tmp_path / "lab.json"
    spec_file.write_text(
        json.dumps(
            make_spec(
                {"name": "south", "ref": "north", "path": "/landing/south"}, OWNER
            )
        )
    )
    (table,) = find_dataset(str(spec_file)).tables
    paths = {source.name: source.path for source in table.sources}
    assert paths == {"north": "/landing/north", "south": "/landing/south"}
    assert table.columns == ["wet", "cold", "date"]
    (layout,) = table.layouts
    assert (layout.keys, layout.bucket_names, layout.max_chunk_length) == (
        ("date",),
        ["year_str"],
        10,
    )


@pytest.mark.parametrize(
    ("sources", "complaint"),
    [
        ([OWNER, {"name": "south", "ref": "west"}], "defines no table"),
        (
            [
                OWNER,
                {"name": "south", "ref": "north"},
                {"name": "east", "ref": "south"},
            ],
            "defines no table",
        ),
        ([OWNER, OWNER], "source names"),
        ([{"name": "draft"}], "lacks the entry"),
        ([OWNER | {"transform": "rot13"}], "unknown transform"),
        ([OWNER | {"transform": None}], "no transform"),
        ([OWNER | {"columns": {"Day": "date", "Code": "date"}}], "published names"),
        ([OWNER | {"columns": {"Night": "date"}}], "not among its fields"),
        (
            [OWNER | {"fields": [{"header": "Day", "name": "day", "type": "moment"}]}],
            "unknown type",
        ),
        ([OWNER | {"layouts": []}], "no layouts"),
        (
            [OWNER | {"layouts": [LAYOUT | {"keys": [{"header": "DAY LOCAL"}]}]}],
            "not a published column",
        ),
        (
            [OWNER | {"layouts": [LAYOUT | {"keys": [{"header": "Code"}]}]}],
            "not a published column",
        ),
        (
            [
                OWNER
                | {
                    "layouts": [
                        LAYOUT | {"keys": [{"header": "Day", "function": "era"}]}
                    ]
                }
            ],
            "unknown key function",
        ),
        ([OWNER | {"layouts": [LAYOUT | {"keys": []}]}], "no keys"),
        ([OWNER | {"layouts": [LAYOUT | {"sort_order": "newest"}]}], "sort order"),
        (
            [OWNER | {"layouts": [LAYOUT | {"max_chunk_length": "250k"}]}],
            "chunk length",
        ),
    ],
)
def test_rejects_invalid_specs(sources, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(make_spec(*sources))


@pytest.mark.parametrize("name", ["epa_aqs", "noaa"])
def test_builtin_specs_match_catalog(duck, name):
    (table,) = find_dataset(name).tables
    ((column_map, layouts),) = duck.sql(
        f"SELECT column_map, layouts FROM source_specs WHERE source = '{table.sources[0].name}'"
    ).fetchall()
    assert table.columns == [
        column for entry in column_map for column in entry["names"]
    ]
    assert [layout.name for layout in table.layouts] == [
        layout["name"] for layout in layouts
    ]


def test_rejects_unknown_datasets_and_sources():
    with pytest.raises(SpecError, match="neither"):
        find_dataset("tides")
    with pytest.raises(SpecError, match="no sources"):
        find_dataset("noaa").with_paths({"buoys": "/landing"})


def test_column_mapping_supports_swapped_and_dotted_names(spark):
    df = make_df(spark, [(1, 2, 10, 4)], "a int, b int, `c.d` int, e int")
    mapped_df = select_and_rename(
        df, {"b": "a", "a": "b", "c.d": ("x", "y")}, TRANSFORMS["expand_flags"]
    )
    assert (mapped_df.columns, collect_tuples(mapped_df)) == (
        ["a", "b", "x", "y"],
        [(2, 1, True, False)],
    )


@pytest.mark.parametrize(
    "mapping", [{"z": "a"}, {"a": "c", "b": "c"}, {"a": ("x", "y")}]
)
def test_rejects_invalid_column_mappings(spark, mapping):
    with pytest.raises(SpecError):
        select_and_rename(make_df(spark, [], "a int, b int"), mapping)


def test_sanitizes_column_names_and_rejects_collisions(spark):
    assert sanitize_columns(
        make_df(spark, [], "`Depth (km)` int, `A;B` int")
    ).columns == ["depth_km", "ab"]
    with pytest.raises(SpecError, match="'a b', 'A_B'.*'a_b'"):
        sanitize_columns(make_df(spark, [], "`a b` int, A_B int"))


def test_transform_accepts_multiple_input_columns(spark):
    fields = [*OWNER["fields"], {"header": "Hour", "name": "hour", "type": "int"}]
    transform_spec = {
        "transform": "id_and_hour",
        "transform_columns": {"Peak": ["Code", "Hour", "Day", "Hour"]},
    }
    source_spec = (
        OWNER
        | transform_spec
        | {"fields": fields, "columns": {"Peak": ["id", "at"], "Day": "date"}}
    )
    (table,) = parse_spec(make_spec(source_spec)).tables

    # 02:00 on this date does not exist in the session time zone (DST gap).
    day = date(2019, 3, 10)
    df = make_df(
        spark,
        [(day, " 07", 2), (day, None, 0), (day, "", 24)],
        "day date, code string, hour int",
    )
    assert collect_tuples(to_published(df, table)) == [
        (" 07-2", datetime(2019, 3, 10, 2), day),
        (None, datetime(2019, 3, 10), day),
        ("-24", None, day),
    ]
    with pytest.raises(SpecError, match="lack the columns"):
        to_published(df.drop("hour"), table)
    with pytest.raises(SpecError, match="not among its fields"):
        parse_spec(make_spec(source_spec | {"fields": OWNER["fields"]}))
