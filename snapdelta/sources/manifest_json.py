"""Read and write the JSON manifest that describes a dataset's sources, tables, layouts and chunks.

A layout can have millions of chunks, too many for one document, so the manifest is stored as JSON Lines. Each
line is a complete dataset > sources > layouts > chunks tree containing one numbered page of one file's chunks.
A chunk is the `num_rows` rows starting at `row_offset` in `filename`, which is relative to the store root. The
layout's `buckets` specify the kind of key function applied to each label column, so readers can compute tags.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.columns import (
    FILENAME,
    FIRST_LABEL,
    LAST_LABEL,
    NUM_ROWS,
    ROW_OFFSET,
    SOURCE,
    TAG,
    VERSION,
)
from snapdelta.layout import Layout
from snapdelta.sources.readers import escape_glob
from snapdelta.spec import Table

CHUNKS_PER_PAGE = 2_000

_BUCKETS_TYPE = "array<struct<column: string, kind: string>>"
DOCUMENT_SCHEMA = f"""
    name string, version_ts string, page bigint,
    sources array<struct<
        name: string,
        tables: array<struct<name: string, columns: array<string>>>,
        layouts: array<struct<
            name: string,
            label_columns: array<string>,
            buckets: {_BUCKETS_TYPE},
            chunks: array<struct<
                row_offset: bigint, num_rows: bigint, filename: string, tag: string,
                first_label: array<string>, last_label: array<string>>>>>>>
"""


def build_manifest_documents(
    manifest: DataFrame,
    table: Table,
    layout: Layout,
    chunks_per_page: int = CHUNKS_PER_PAGE,
) -> DataFrame:
    """Convert a layout's flat manifest to nested documents, with each file's chunks ordered by row offset."""

    def label_to_array(name: str) -> Column:
        return F.array(*[F.col(name)[key].cast("string") for key in layout.keys]).alias(
            name
        )

    chunk = F.struct(
        ROW_OFFSET,
        NUM_ROWS,
        FILENAME,
        TAG,
        label_to_array(FIRST_LABEL),
        label_to_array(LAST_LABEL),
    )
    chunk_index = (
        F.row_number().over(Window.partitionBy(VERSION, FILENAME).orderBy(ROW_OFFSET))
        - 1
    )
    pages = (
        manifest.withColumn("page", F.floor(chunk_index / chunks_per_page))
        .groupBy(VERSION, SOURCE, FILENAME, "page")
        .agg(F.sort_array(F.collect_list(chunk)).alias("chunks"))
    )
    tables = F.array(
        F.struct(F.lit(table.name).alias("name"), F.lit(table.columns).alias("columns"))
    )
    buckets = F.array(
        *[F.struct(F.lit(bucket.key), F.lit(bucket.kind)) for bucket in layout.buckets]
    )
    layout_struct = F.struct(
        F.lit(layout.name).alias("name"),
        F.lit(list(layout.keys)).alias("label_columns"),
        buckets.cast(_BUCKETS_TYPE).alias("buckets"),
        "chunks",
    )
    source = F.struct(
        F.col(SOURCE).alias("name"),
        tables.alias("tables"),
        F.array(layout_struct).alias("layouts"),
    )
    return pages.select(
        F.lit(table.dataset).alias("name"),
        VERSION,
        "page",
        F.array(source).alias("sources"),
    )


def write_manifest_json(
    documents: Sequence[DataFrame], folder: str, by_version: bool = False
) -> None:
    """Write the documents of one or more layouts to a new folder, partitioned by `stamp` if `by_version` is set."""
    pages = reduce(DataFrame.union, documents)
    (
        pages.withColumn("stamp", F.col(VERSION)).write.partitionBy("stamp")
        if by_version
        else pages.write
    ).json(folder)


def _read_layout_pages(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .json(escape_glob(folder), mode="FAILFAST")
        .select(
            F.col("name").alias("dataset"),
            VERSION,
            F.inline("sources").alias(SOURCE, "tables", "layouts"),
        )
        .select(
            "*",
            F.inline("layouts").alias("layout", "label_columns", "buckets", "chunks"),
        )
    )


def read_manifest_json(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten a JSON manifest to one row per chunk, with its dataset, source, table columns and layout metadata."""
    table_columns = F.flatten("tables.columns").alias("table_columns")
    metadata_columns = [
        "dataset",
        VERSION,
        SOURCE,
        table_columns,
        "layout",
        "label_columns",
        "buckets",
    ]
    return _read_layout_pages(spark, folder).select(
        *metadata_columns, F.inline("chunks")
    )


def read_bucket_kinds(
    spark: SparkSession, folder: str, layout_name: str
) -> list[tuple[str, str]]:
    """Read the (column, kind) pair for each of a layout's buckets from a JSON manifest."""
    page = (
        _read_layout_pages(spark, folder)
        .filter(F.col("layout") == layout_name)
        .select("buckets")
        .first()
    )
    return [tuple(bucket) for bucket in page.buckets] if page else []
