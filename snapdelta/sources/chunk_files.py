"""Chunk files: writers for four sorted file layouts, and file statistics computed from the written data.

Every writer partitions its output by the `scope` columns, which must not be null. It omits internal columns from
the files, and fails if the output directory already exists. Each task writes at most a bounded share of any one
bucket.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from snapdelta.columns import (
    CHUNK_SEQ,
    FILE_ROWS,
    FILENAME,
    FIRST_LABEL,
    LAST_LABEL,
    NUM_ROWS,
    ROW_OFFSET,
)
from snapdelta.functions.names import quoted
from snapdelta.functions.tags import extract_partition_id
from snapdelta.layout import Layout
from snapdelta.operators.chunks import (
    assign_and_label_chunks,
    assign_chunks,
    label_groups,
    assign_buckets,
)
from snapdelta.operators.cuts import BUCKET_CHUNKS
from snapdelta.operators.ordering import (
    GROUP_SIZE_COL,
    POSITION_COL,
    number_rows,
    range_partition,
)
from snapdelta.operators.placement import TASK, TaskAssignment
from snapdelta.scratch import temporary_folder
from snapdelta.sources.filesystem import StoragePath
from snapdelta.sources.readers import (
    CSV_QUOTING,
    list_data_files,
    restore_empty_partition_values,
)

# Null is written as \N, as in database dumps, so that an empty field can represent an empty string.
CSV_NULL = r"\N"
_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _quoted_columns(rows: DataFrame) -> list[str]:
    return [quoted(name) for name in rows.columns]


def _sort_for_write(
    rows: DataFrame, folders: Sequence[str], *order: Column | str
) -> DataFrame:
    """Sort each task's rows by the partition columns `folders`, and then by `order`.

    The optimizer removes constant columns from a sort. The writer's required ordering is then no longer satisfied,
    so it replaces the whole sort with its own. Partition columns must therefore be hidden from constant folding.
    """
    non_foldable_cols = {
        name: F.when(F.spark_partition_id() >= 0, F.col(name)) for name in folders
    }
    return rows.withColumns(non_foldable_cols).sortWithinPartitions(*folders, *order)


def write_packed_chunks(
    rows: DataFrame, layout: Layout, scope: Sequence[str], folder: str
) -> DataFrame:
    """Write Parquet files that each contain several whole chunks, stored contiguously and each sorted by key.

    Returns one row per chunk: bucket, `chunk_seq`, `num_rows`, labels, its `filename` relative to `folder`, its
    `row_offset` in that file and the total `file_rows`. Chunks are assigned to tasks deterministically, and Spark
    numbers files by task, so the data does not need to be read back.
    """
    spark = rows.sparkSession
    chunked, labels_df = assign_and_label_chunks(rows, layout, scope)
    assignment = TaskAssignment(chunked, layout, scope)
    (
        assignment.with_task(chunked.rows)
        .repartitionById(assignment.num_tasks, TASK)
        .transform(
            _sort_for_write,
            scope,
            *layout.ordered(*layout.bucket_names),
            CHUNK_SEQ,
            *layout.sort_order(),
        )
        .select(*_quoted_columns(rows))
        .write.partitionBy(*scope)
        .option("maxRecordsPerFile", 0)
        .parquet(folder)
    )
    files_df = restore_empty_partition_values(
        list_data_files(spark, folder, rows.select(*scope).schema), scope
    ).select(
        *scope,
        extract_partition_id(F.col(FILENAME)).alias(TASK),
        F.substring_index("path", "/", -len(scope) - 1).alias(FILENAME),
    )
    by_file = Window.partitionBy(*scope, TASK)
    cumulative_rows = F.sum(NUM_ROWS).over(
        by_file.orderBy(*layout.ordered(*layout.bucket_names), CHUNK_SEQ)
    )
    offset_cols = {
        ROW_OFFSET: cumulative_rows - F.col(NUM_ROWS),
        FILE_ROWS: F.sum(NUM_ROWS).over(by_file),
    }
    return (
        assignment.with_task(labels_df)
        .withColumns(offset_cols)
        .join(files_df, [*scope, TASK], "left")
        .drop(TASK)
    )


def overwrite_partitions(
    spark: SparkSession, folder: str, partition_col: str, write: Callable[[str], None]
) -> None:
    """Replace all `partition_col` partitions in `folder` with those that `write` writes to a staging path.

    Existing partitions stay in place until the write succeeds. They are then archived under `_replaced`, which
    readers ignore, so that the owner can restore or delete them.
    """
    target_dir = StoragePath(spark, folder)
    archive_dir = target_dir / "_replaced" / uuid.uuid4().hex
    with temporary_folder(spark, str(target_dir / "_incoming")) as staging_dir:
        write(str(staging_dir))
        for name in target_dir.names():
            if name.startswith(f"{partition_col}="):
                (target_dir / name).move_to(archive_dir / name)
        for name in staging_dir.names():
            (staging_dir / name).move_to(target_dir / name)


def write_grouped_files(
    rows: DataFrame, layout: Layout, scope: Sequence[str], folder: str
) -> None:
    """Write Parquet files of at most `layout.max_chunk_length` rows, each fully sorted by key.

    A file may contain many buckets, and each bucket appears in at most one partially filled file.
    """
    chunked = assign_chunks(rows, layout, scope)
    assignment = TaskAssignment(chunked, layout, scope)
    # Only a task's last file can be partially filled. Full chunks go to separate tasks, which write only full files.
    is_full = F.col(CHUNK_SEQ) < F.col(BUCKET_CHUNKS) - 1
    (
        assignment.with_task(chunked.rows)
        .repartitionById(
            2 * assignment.num_tasks, 2 * F.col(TASK) + is_full.cast("int")
        )
        .transform(_sort_for_write, scope, *layout.sort_order())
        .select(*_quoted_columns(rows))
        .write.partitionBy(*scope)
        .option("maxRecordsPerFile", layout.max_chunk_length)
        .parquet(folder)
    )


def write_file_per_chunk(
    rows: DataFrame, layout: Layout, scope: Sequence[str], folder: str
) -> DataFrame:
    """Write one Parquet file per chunk, partitioned by bucket, and return `compute_file_stats` for the output."""
    partition_cols = [*scope, *layout.bucket_names]
    # All but the last chunk of a bucket are full, so maxRecordsPerFile splits files exactly at chunk boundaries.
    chunks_df = (
        assign_chunks(rows, layout, scope)
        .rows.repartition(*partition_cols, CHUNK_SEQ)
        .transform(_sort_for_write, partition_cols, CHUNK_SEQ, *layout.sort_order())
        .select(*_quoted_columns(rows), *layout.bucket_names)
    )
    chunks_df.write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", layout.max_chunk_length
    ).parquet(folder)
    return compute_file_stats(
        rows.sparkSession.read.schema(chunks_df.schema).parquet(folder),
        layout,
        partition_cols,
    )


def compute_file_stats(
    df: DataFrame, layout: Layout, folders: Sequence[str]
) -> DataFrame:
    """Compute statistics from the actual contents of the files backing `df`. `folders` are its partition columns.

    Returns one row per file: `filename`, `size_bytes`, `num_rows`, labels and `file_seq`, its position within
    the partition directory.
    """
    keys = df.select(
        *folders,
        *map(quoted, layout.keys),
        F.col("_metadata.file_name").alias(FILENAME),
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    labels_df = label_groups(
        restore_empty_partition_values(keys, folders),
        layout,
        [*folders, FILENAME, "size_bytes"],
    )
    order = [
        *layout.ordered(FIRST_LABEL, LAST_LABEL),
        F.desc(NUM_ROWS),
        F.asc(FILENAME),
    ]
    numbered_df = number_rows(labels_df, folders, order)
    return numbered_df.withColumn("file_seq", F.col(POSITION_COL).cast("int")).drop(
        POSITION_COL, GROUP_SIZE_COL
    )


def _replace_null_markers(
    rows: DataFrame, columns: Sequence[str], pattern: str, replacement: str
) -> DataFrame:
    """Apply a regex replacement to the string values in `columns` that end with the null marker."""
    string_cols = {
        name: F.col(quoted(name))
        for name in columns
        if isinstance(rows.schema[name].dataType, StringType)
    }
    return rows.withColumns(
        {
            name: F.when(
                col.endswith(CSV_NULL), F.regexp_replace(col, pattern, replacement)
            ).otherwise(col)
            for name, col in string_cols.items()
        }
    )


def write_csv_files(
    rows: DataFrame, layout: Layout, scope: Sequence[str], folder: str
) -> None:
    """Write sorted CSV files of at most `layout.max_chunk_length` rows, partitioned by bucket.

    All values round-trip through `read_csv_files`. Strings resembling the null marker are escaped with a backslash.
    """
    partition_cols = [*scope, *layout.bucket_names]
    data_cols = [name for name in rows.columns if name not in scope]
    (
        range_partition(
            assign_buckets(rows, layout), partition_cols, layout.sort_order()
        )
        .transform(_sort_for_write, partition_cols, *layout.sort_order())
        .transform(_replace_null_markers, data_cols, r"^(\\+N)\z", r"\\$1")
        .write.partitionBy(*partition_cols)
        .options(maxRecordsPerFile=layout.max_chunk_length, **_CSV_OPTIONS)
        .csv(folder)
    )


def read_csv_files(
    spark: SparkSession, folder: str, schema: StructType, scope: Sequence[str]
) -> DataFrame:
    """Read the output of `write_csv_files` with the given schema."""
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    rows = restore_empty_partition_values(
        reader.csv(folder).select(*map(quoted, schema.names)), scope
    )
    return _replace_null_markers(
        rows, [name for name in schema.names if name not in scope], r"^\\(\\+N)\z", "$1"
    )
