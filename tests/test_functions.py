"""Tests for column expressions, using plain Python as the reference implementation."""

import csv
import hashlib
import io
import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from snapdelta import KEY_FUNCTIONS, TRANSFORMS, SpecError, python_key_function
from snapdelta.functions import stamps, tags
from snapdelta.functions.csv_fields import split_fields, cast_field
from snapdelta.functions.geogrid import grid_row
from snapdelta.functions.hashing import (
    double_to_string_sql,
    row_hash,
    row_key,
    superkey,
)
from snapdelta.functions.names import clean_name, clean_name_column
from tests.support import NAN, make_df, settings, collect_tuples


def evaluate(spark, function, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(F.col("x"))))]


def with_adjacent_floats(values):
    return [
        neighbor
        for value in values
        for neighbor in (math.nextafter(value, -999), value, math.nextafter(value, 999))
    ]


def test_latitude_buckets_match_decimal_rounding_at_and_near_ties(spark):
    latitudes = with_adjacent_floats(
        [twentieths / 20 for twentieths in range(-1800, 1801)]
    )
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_EVEN)) + 0.0
        for value in latitudes
    ]
    assert list(
        map(repr, evaluate(spark, KEY_FUNCTIONS["lat"], latitudes, "double"))
    ) == list(map(repr, expected))


def test_longitude_buckets_round_half_to_even(spark):
    longitudes = with_adjacent_floats([halves / 2 for halves in range(-360, 361)])
    assert evaluate(spark, KEY_FUNCTIONS["lng"], [*longitudes, NAN], "double") == [
        *map(round, longitudes),
        None,
    ]


@pytest.mark.parametrize(
    ("name", "bucket"),
    [("year_str", "2019"), ("month_str", "03"), ("yyyy_mm", "2019_03")],
)
def test_date_buckets(spark, name, bucket):
    assert evaluate(
        spark, KEY_FUNCTIONS[name], [date(2019, 3, 1), date(2019, 3, 31)], "date"
    ) == [bucket, bucket]


def test_python_key_functions_skip_null_and_nan_keys(spark):
    def round_to_tenth(value):
        assert value is not None and value == value
        return round(value, 1)

    buckets = evaluate(
        spark,
        python_key_function(round_to_tenth, DoubleType()),
        [0.15, 0.45, -0.04, None, NAN],
        "double",
    )
    assert list(map(repr, buckets)) == ["0.1", "0.5", "0.0", "None", "None"]
    assert evaluate(
        spark, python_key_function(str.upper, StringType()), ["a", None, "a"], "string"
    ) == ["A", None, "A"]


@pytest.mark.parametrize("registry", [KEY_FUNCTIONS, TRANSFORMS])
def test_registries_reject_unknown_and_duplicate_names(registry):
    with pytest.raises(SpecError, match="unknown"):
        registry["hexagon"]
    with pytest.raises(SpecError, match="already"):
        registry.register(registry.names[0])(abs)


def test_expand_flags_restores_leading_zeros_of_integer_codes(spark):
    def expand_flags(code):
        return F.array(*TRANSFORMS["expand_flags"](code, "abc"))

    expected = [[False, True, False], [False] * 3, [True, False, True], [None] * 3]
    assert evaluate(spark, expand_flags, [10, 0, 101, None], "int") == expected


def test_double_to_string_uses_shortest_round_trip_digits(spark):
    def format_double(_):
        return F.expr(double_to_string_sql("x"))

    strings = [
        "100.0",
        "0.031",
        "0.001",
        "5.0E-4",
        "1.25E7",
        "-0.0",
        "NaN",
        "Infinity",
        "1.0E-9",
        "-2.363E21",
        "2.0E23",
    ]
    assert evaluate(spark, format_double, map(float, strings), "double") == strings
    extremes = [
        float(f"{digits}e{exponent}")
        for digits in range(1, 3000, 7)
        for exponent in (-20, 14, 18, 22)
    ]
    formatted = evaluate(spark, format_double, extremes, "double")
    assert list(map(Decimal, formatted)) == [Decimal(repr(value)) for value in extremes]


def test_superkey_is_sha1_of_concatenated_values_in_any_time_zone(spark):
    row = (
        date(2019, 3, 1),
        5e-4,
        None,
        7,
        " é ",
        True,
        datetime(2020, 1, 2, 3, tzinfo=UTC),
    )
    df = make_df(
        spark,
        [row],
        "a date, `b.c` double, d string, e int, f string, g boolean, h timestamp",
    )
    expected = hashlib.sha1(
        "2019-03-015.0E-47 é true2020-01-02 03:00:00".encode()
    ).hexdigest()
    for time_zone in ("UTC", "Asia/Kathmandu"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            assert collect_tuples(df.select(superkey(df, df.columns))) == [(expected,)]


def test_superkey_collides_where_row_key_and_row_hash_do_not(spark):
    values = [
        None,
        "",
        "a",
        "b",
        "ab",
        ":",
        "-1",
        "1:a",
        "0:",
        "a:1:b",
        "|",
        "1|a",
        "0|",
        "a|1|b",
        "\x00",
    ]
    df = make_df(
        spark,
        [(left, right) for left in values for right in values],
        "x string, y string",
    )
    keys_df = df.select(superkey(df, "xy"), row_key(df, "xy"), row_hash("xy"))
    num_superkeys, num_row_keys, num_row_hashes = (
        len(set(column)) for column in zip(*collect_tuples(keys_df))
    )
    assert num_superkeys < num_row_keys == num_row_hashes == len(values) ** 2


def test_row_key_and_row_hash_normalize_signed_zero_and_nan(spark):
    df = make_df(spark, [(0.0,), (-0.0,), (NAN,), (-NAN,)], "x double")
    assert len(set(collect_tuples(df.select(row_key(df, "x"), row_hash("x"))))) == 2


def test_version_stamp_conversion_and_validation(spark):
    strings = [
        "20200308-023000",
        "00010101-000000",
        "20190230-000000",
        "20190101-240000",
        "00000101-000000",
    ]
    timestamps = [datetime(2020, 3, 8, 2, 30), datetime(1, 1, 1), None, None, None]
    assert evaluate(spark, stamps.parse_stamp, strings, "string") == timestamps
    assert (
        evaluate(
            spark,
            stamps.format_stamp,
            [timestamps[0].replace(microsecond=9)],
            "timestamp_ntz",
        )
        == strings[:1]
    )
    assert (
        evaluate(
            spark,
            lambda x: stamps.number_to_stamp(stamps.stamp_to_number(x)),
            strings,
            "string",
        )
        == strings
    )
    assert stamps.next_stamp("20191231-235959") == "20200101-000000"
    with pytest.raises(ValueError):
        stamps.check_stamp("../20200101-000000")


def test_chunk_tag_hashes_bucket_keys_and_nonzero_chunk_seq(spark):
    def build_tag(chunk_seq):
        digest = tags.chunk_digest(
            "d",
            F.lit("s"),
            "l",
            [("lat", F.lit(34.0)), ("lng", F.lit(-118))],
            chunk_seq,
        )
        return tags.chunk_tag(digest, F.lit("20200101-000000"))

    hash_inputs = [b"d.s.llat:34.0|lng:-118", b"d.s.llat:34.0|lng:-118|chunk_seq:2"]
    expected = [
        f"{hashlib.md5(payload).hexdigest()}.20200101-000000" for payload in hash_inputs
    ]
    assert evaluate(spark, build_tag, [0, 2], "int") == expected


@pytest.mark.parametrize("delimiter", ",;\t|")
def test_split_fields_round_trips_csv_writer_output(spark, delimiter):
    values = [
        "",
        "a",
        " ",
        '"',
        '""',
        'a"b',
        '"a"',
        "\\",
        "é",
        delimiter,
        f'"{delimiter}"',
        f'a"{delimiter}"b',
    ]
    records = [list(record) for record in product(values, repeat=3)]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(records)
        lines = buffer.getvalue().splitlines()
        assert (
            evaluate(
                spark,
                lambda line: split_fields(line, F.lit(delimiter)),
                lines,
                "string",
            )
            == records
        )


@pytest.mark.parametrize(
    ("field_type", "valid", "invalid"),
    [
        (
            "int",
            {" +7 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "12.0", "1e3", "1 2", "٣", "\t1", " ", ""],
        ),
        (
            "double",
            {"1.": 1.0, "-.5e1": -5.0, "12": 12.0},
            ["1d", "inf", "nan", "-NaN", ".", "1e", "0x1p1"],
        ),
        (
            "date",
            {" 2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2020-2-9", "2020-02-29 1", "2020"],
        ),
        (
            "timestamp",
            {"2020-03-08T02:30:00": datetime(2020, 3, 8, 2, 30)},
            ["2020-03-08T24:00:00", "2020-03-08"],
        ),
        ("boolean", {"true ": True, "false": False}, ["TRUE", "t", "1"]),
        ("string", {" ": " "}, [""]),
    ],
)
def test_cast_field_accepts_only_strict_formats(spark, field_type, valid, invalid):
    values = evaluate(
        spark, lambda text: cast_field(text, field_type), [*valid, *invalid], "string"
    )
    assert values == [*valid.values(), *[None] * len(invalid)]


def test_name_cleaning_matches_between_python_and_spark(spark):
    names = ["Depth (km)", "Gap=Deg; Max", "İD {n}", "ΟΔΟΣ", "a,b.c"]
    assert evaluate(spark, clean_name_column, names, "string") == list(
        map(clean_name, names)
    )
    assert clean_name(clean_name("Depth (km)")) == "depth_km"


def test_grid_row_is_exact_near_cell_boundaries(spark):
    latitudes = with_adjacent_floats([-45.0, 0.0, 180 / 2**16, 22.5])
    expected = [int((Fraction(value) + 90) * 2**16 / 180) for value in latitudes]
    assert evaluate(
        spark, lambda x: grid_row(x, 16), [*latitudes, -90.0, 90.0], "double"
    ) == [*expected, 0, 2**16 - 1]
