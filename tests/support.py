"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from snapdelta import Bucket, Layout
from snapdelta.sources.readers import create_local_dataframe
from snapdelta.spec import Field, Source, Table

NAN = float("nan")

READING_SCHEMA = "source string, latitude double, longitude double, date date, value double, note string"
REQUEST_SCHEMA = """
    request_id bigint, source string, min_latitude double, max_latitude double,
    min_longitude double, max_longitude double, min_date date, max_date date
"""
READING_FIELDS = (
    Field("Lat", "latitude", "double"),
    Field("Lng", "longitude", "double"),
    Field("Day", "date", "date"),
    Field("Value", "value", "double"),
    Field("Note", "note", "string"),
)


def sample_data_dir(scale: str) -> Path:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def location_layout(max_chunk_length: int = 250_000, descending: bool = True) -> Layout:
    bucket_functions = {"latitude": "lat", "longitude": "lng", "date": "yyyy_mm"}
    buckets = tuple(
        Bucket.by_function_name(key, name) for key, name in bucket_functions.items()
    )
    return Layout(
        "by_place", tuple(bucket_functions), buckets, descending, max_chunk_length
    )


def month_layout(max_chunk_length: int = 250_000) -> Layout:
    buckets = (Bucket.by_function_name("date", "yyyy_mm"),)
    return Layout(
        "by_month",
        ("date", "latitude", "longitude"),
        buckets,
        max_chunk_length=max_chunk_length,
    )


def reading_table(*layouts: Layout) -> Table:
    column_mapping = {field.name: field.name for field in READING_FIELDS}
    return Table(
        "lab",
        "readings",
        (Source("a"), Source("b")),
        READING_FIELDS,
        column_mapping,
        layouts,
    )


def random_readings(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate skewed READING_SCHEMA rows: a third are duplicates of one row, the rest fall in a few grid cells."""
    rng = Random(seed)
    duplicate_rows = [("a", 10.0, 20.0, date(2019, 1, 15), 1.0, "copy")] * (
        num_rows // 3
    )
    random_rows = [
        (
            rng.choice("ab"),
            rng.choice([10.0, 10.01, 10.04, 10.2, -0.04, 0.04]),
            rng.choice([20.0, 20.4, 21.0]),
            date(2019, 1, 1) + timedelta(rng.randrange(50)),
            rng.choice([None, NAN, float(rng.randrange(9))]),
            rng.choice([None, "", "x"]),
        )
        for _ in range(num_rows - len(duplicate_rows))
    ]
    rows = duplicate_rows + random_rows
    rng.shuffle(rows)
    return rows


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = READING_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in rows.toArrow().columns]))


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, treating NaN values as equal."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(NAN if value != value else value for value in row) for row in rows
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
