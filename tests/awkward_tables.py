"""Edge-case test rows for every job. All of them, including the malformed CSV content, are synthetic."""

import csv
import io
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapdelta.queries.tables import AIR, WEATHER
from tests.support import NAN

# This time falls in the Los Angeles DST gap, so any conversion through the session time zone shifts it.
DST_GAP_TIMESTAMP = datetime(2020, 3, 8, 2, 30)

_BOUNDARY_COORDINATES = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 0.0),
    (-0.04, -0.5),
    (0.05, 0.5),
    (45.0, -90.0),
    (34.15, 2.5),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy each sample table and append edge-case rows derived from its first row."""
    for name, edge_cases in _edge_case_overrides().items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        (template,) = table.slice(0, 1).to_pylist()
        id_columns = [
            column
            for column in ("file_id", "patch_id", "request_id")
            if column in template
        ]
        new_rows = [
            template | dict.fromkeys(id_columns, 10**9 + i) | overrides
            for i, overrides in enumerate(edge_cases)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )


def _format_csv_line(fields: list[str], delimiter: str = ",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _edge_case_csv_contents(
    header: list[str], date_col: str, latitude_col: str, text_col: str
) -> list[str]:
    longitude_col = header[header.index(latitude_col) + 1]

    def make_record(
        columns: list[str] = header,
        day: str = "2016-02-29",
        latitude: str = "1.5",
        text: str = "x",
    ) -> str:
        values = {
            date_col: day,
            latitude_col: latitude,
            longitude_col: " -.5 ",
            text_col: text,
        }
        return _format_csv_line([values.get(column, "") for column in columns])

    header_line = _format_csv_line(header)
    edge_case_records = [
        *[
            make_record(latitude=text)
            for text in (
                "1d",
                "Infinity",
                "nan",
                "NaN",
                "+1.e1",
                "\t1",
                "  ",
                "0x1p1",
                "1,5",
            )
        ],
        *[
            make_record(day=text)
            for text in (
                "2017-02-29",
                "2016-2-9",
                "2016-02-29T00:00:00",
                " 2016-02-29 ",
                "2016",
            )
        ],
        *[
            make_record(text=text)
            for text in (
                '"',
                '""',
                'a","b',
                "ends\\",
                " ",
                "#",
                "\\N",
                "null",
                "é🌲",
                "a\rb",
            )
        ],
        make_record() + ",",
        make_record()[:-1],
        "   ",
        header_line,
    ]
    header_with_duplicate = [*header, latitude_col]
    return [
        "",
        "\n\r\n",
        header_line,
        f"\n\r\n{header_line}\r\n\r\n{make_record()}\n\n{make_record()}",
        "\n".join([header_line, *edge_case_records]) + "\n",
        f"{_format_csv_line(header[::-1])}\n{make_record(header[::-1])}\n",
        f"{_format_csv_line(header_with_duplicate)}\n{make_record()},junk\n",
        f"{header_line.lower()},,A b,a_b\n{make_record()},,,\n",
    ]


def _edge_case_overrides() -> dict[str, list[dict]]:
    coordinate_cases = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in _BOUNDARY_COORDINATES
    ]
    address_cases = [
        {"address": text}
        for text in (None, "", " ", "\\N", "\\\\N", 'a"\r\nb', "\r", '""', "﻿x", "\x00")
    ]
    special_char_source = {"source": "007 o=dd/%.src"}
    air_csv = _edge_case_csv_contents(AIR.header, "Date Local", "Latitude", "Address")
    weather_csv = _edge_case_csv_contents(WEATHER.header, "DATE", "LATITUDE", "NAME")
    quake_fields = [
        "q",
        "2020-03-08T02:30:00",
        "90",
        "-180",
        "1",
        "2",
        "a;b|c",
        "3000000000",
        " ",
        " true ",
        "2020-02-30",
    ]
    digest = "ab" * 16
    version_ts = "20190101-000000"
    table_path = "d.v1/s/l"
    key = {"header": "Latitude", "key_function": "lat"}
    layout = {
        "name": "odd",
        "layout_keys": [key],
        "sort_order": None,
        "max_chunk_length": None,
    }
    open_bounds = {
        f"{bound}_{axis}": None
        for bound in ("min", "max")
        for axis in ("latitude", "longitude", "date")
    }
    return {
        "air_daily": [
            *coordinate_cases,
            *address_cases,
            special_char_source,
            {"source": ""},
            {
                "source": "unplaceable",
                "latitude": NAN,
                "longitude": None,
                "date_local": None,
            },
            *[
                {"arithmetic_mean": value}
                for value in (1e7, 1.25e7, 5e-4, -1e-3, 2.363e21)
            ],
        ],
        "air_canon": [
            *coordinate_cases[:4],
            *address_cases,
            special_char_source,
            {"source": ""},
            {"source": "withdrawn"},
        ],
        "air_patches": [
            {
                "action_code": 1,
                "version_ts": "20200401-000000",
                "sent_at": DST_GAP_TIMESTAMP,
            },
            {"action_code": 0, "version_ts": "20200401-000000"},
            {"action_code": 0, "version_ts": "20200401-000000"},
            {"action_code": 1, "address": None},
            {"action_code": 0, "address": ""},
        ],
        "weather_daily": [
            *coordinate_cases,
            *[
                {"station": f"flags {i}", "frshtt": code}
                for i, code in enumerate([None, "", " 1", "1000001", "é1"])
            ],
            {"version_ts": "20191101-000000", "latitude": None, "date": None},
            {"station": "nameless", "name": "", "latitude": 0.0, "longitude": 0.0},
            {"station": "undated", "name": None, "latitude": NAN, "date": None},
        ],
        "air_files": [
            *[{"content": content} for content in air_csv],
            {"source": "notes_only", "file_name": "read.CSV"},
            special_char_source | {"landed_at": datetime(2020, 3, 8, 2, 0)},
            special_char_source | {"landed_at": DST_GAP_TIMESTAMP},
            special_char_source | {"landed_at": datetime(2020, 3, 8, 3, 0, 1)},
        ],
        "weather_files": [
            *[{"content": content} for content in weather_csv],
            {"folder": "0001", "content": weather_csv[2]},
            {"folder": "rejected_only", "content": weather_csv[-1]},
        ],
        "quake_files": [
            *[
                {
                    "delimiter": sep,
                    "has_header": False,
                    "content": "\n" + _format_csv_line(quake_fields, sep),
                }
                for sep in ",;\t|"
            ],
            {
                "delimiter": "|",
                "has_header": True,
                "content": "İd|Time|Lat\nq|2020-01-01T24:00:00|91\nq|x\n",
            },
            {"delimiter": ",", "has_header": True, "content": ""},
        ],
        "store_objects": [
            {"object_key": object_key, "size_bytes": size}
            for object_key, size in [
                (f"chunks/{table_path}/CURRENT/part-000000012-x", 1),
                (f"chunks/{table_path}/CURRENT/part-0000000012-x", 1),
                (f"chunks/{table_path}/CURRENT/not_SUCCESS", 1),
                (f"chunks/{table_path}/CURRENT/{digest.upper()}.{version_ts}", 1),
                (f"chunks/{table_path}/CURRENT/{digest}.{version_ts}\n", 1),
                (f"chunks/{table_path}/{version_ts}/{digest}.{version_ts}", 0),
                (f"chunks/{table_path}/{version_ts}/{digest}.20190230-000000", 1),
                (f"chunks/{table_path}/TMP1/{digest}.{version_ts}", 0),
                (f"chunks/{table_path}/20190201-000000/{digest}.20190101-000060", 1),
                (f"chunks/{table_path}/20190301-000000/{digest}.20200308-023000", 1),
                (f"chunks/{table_path}/20190401-000000/_SUCCESS", 0),
                (
                    f"diffs/{table_path}/CURRENT/{digest}.{digest}.{version_ts}.20190501-000000",
                    1,
                ),
                (
                    f"diffs/{table_path}/{version_ts}/{digest}.{digest}.20190230-000000.{version_ts}",
                    1,
                ),
            ]
        ],
        "read_requests": [
            open_bounds,
            open_bounds,
            open_bounds | {"max_latitude": NAN},
            open_bounds | {"min_longitude": NAN},
            open_bounds | {"min_date": date(2019, 6, 2), "max_date": date(2019, 6, 1)},
            open_bounds
            | {
                "min_date": date(1900, 1, 1),
                "max_date": date(2900, 1, 1),
                "max_latitude": 0.0,
            },
            open_bounds | {"source": "nobody"},
            open_bounds | special_char_source,
        ],
        "source_specs": [
            {"source": "self_ref", "ref_source": "self_ref"},
            {"source": "bare", "column_map": None, "layouts": None},
            {
                "source": "holes",
                "column_map": [{"header": None, "names": None}],
                "layouts": [layout],
            },
            {
                "source": "no_keys",
                "layouts": [
                    layout | {"layout_keys": None},
                    layout | {"layout_keys": []},
                ],
            },
            {
                "source": "zero",
                "layouts": [
                    layout | {"max_chunk_length": "00", "layout_keys": [key, key]}
                ],
            },
            {
                "source": "crossed",
                "layouts": [layout | {"layout_keys": [key | {"key_function": "lng"}]}],
            },
            {
                "source": "headless",
                "layouts": [layout | {"layout_keys": [key | {"header": None}]}],
            },
        ],
    }
