"""Batch and streaming readers for Spark's built-in data sources."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdelta.functions.csv_fields import to_spark_type
from snapdelta.functions.names import quoted
from snapdelta.session import with_rocksdb_state_store
from snapdelta.sources.filesystem import StoragePath
from snapdelta.spec import Field

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is an ordinary character.
CSV_QUOTING = {"quote": '"', "escape": '"'}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def build_source_schema(fields: Sequence[Field]) -> str:
    """Build the DDL schema for a source's files, using the headers as column names."""
    return ", ".join(
        f"{quoted(field.header)} {to_spark_type(field.type)}" for field in fields
    )


def read_source(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "csv",
    schema: StructType | str | None = None,
    has_header: bool = True,
    delimiter: str = ",",
    name_pattern: str | None = None,
) -> DataFrame:
    """Recursively read files, folders or globs in any format that Spark supports.

    Without a `schema`, CSV types are inferred, which takes an extra pass and may give different types for each
    delivery. With a `schema`, mismatched headers or values fail the read instead of being mapped by
    position. `name_pattern` is a glob that file names must match.
    """
    reader = spark.read.format(file_format).option("recursiveFileLookup", True)
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    if file_format == "csv":
        reader = reader.options(
            header=has_header,
            sep=delimiter,
            inferSchema=schema is None,
            enforceSchema=False,
            mode="FAILFAST",
        ).options(**CSV_QUOTING)
    return reader.load(paths if isinstance(paths, str) else list(paths), schema=schema)


def stream_landed_paths(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the `path` of each file in a folder or glob, recursively and without opening the files.

    Spark's file streams skip empty files and names that start with `_` or `.`.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": name_pattern,
        "maxFilesPerTrigger": max_files_per_batch,
    }
    return spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """Return a glob matching only this table. File streams need a folder or glob, but the table may be one file."""
    return escape_glob(f"{data_dir}/{name}") + ".{parquet}"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files and keeps any state on disk in RocksDB."""
    reader = with_rocksdb_state_store(spark).readStream.schema(
        read_table(spark, data_dir, name).schema
    )
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
        table_glob(data_dir, name)
    )


def restore_empty_partition_values(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null. Use only for non-nullable columns."""
    string_columns = [
        name
        for name, data_type in rows.dtypes
        if name in partition_columns and data_type == "string"
    ]
    return rows.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in string_columns}
    )


def list_data_files(
    spark: SparkSession, folder: str, partition_schema: StructType | None = None
) -> DataFrame:
    """Return one row per data file under a folder: `path`, `filename`, `size_bytes` and its partition values.

    Success markers and checksum files are excluded, and no file is opened.
    """
    file_schema = StructType.fromDDL(_BINARY_FILE_SCHEMA)
    schema = StructType([*file_schema, *(partition_schema or [])])
    if StoragePath(spark, folder).names():
        files = spark.read.load(
            folder, "binaryFile", schema, recursiveFileLookup=not partition_schema
        )
    else:
        files = create_local_dataframe(spark, [], schema)
    return files.select(
        *(partition_schema.names if partition_schema else []),
        "path",
        F.substring_index("path", "/", -1).alias("filename"),
        F.col("length").alias("size_bytes"),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty metadata DataFrame. The optimizer knows its size, and it needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
