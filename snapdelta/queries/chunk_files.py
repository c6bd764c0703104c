"""Jobs that write chunk files or manifests and read the output back."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import (
    CHUNK_SEQ,
    FILENAME,
    FIRST_LABEL,
    LAST_LABEL,
    NUM_ROWS,
    SOURCE,
    VERSION,
)
from snapdelta.layout import Layout
from snapdelta.operators.chunks import flat_labels
from snapdelta.operators.history import filter_latest_version
from snapdelta.plans.publish import publish_version
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    BY_CELL,
    BY_MONTH,
    CURRENT_VERSION_TS,
    DAY_BUCKET,
    KEYS,
    NEXT_VERSION_TS,
    WEATHER,
    WEATHER_SOURCE,
    read_current_air,
    read_air_delivery,
    create_store,
    size_and_labels,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.session import run_concurrently
from snapdelta.sources import chunk_files
from snapdelta.sources.manifest_json import read_manifest_json
from snapdelta.sources.readers import restore_empty_partition_values
from snapdelta.sources.store import TableStore
from snapdelta.spec import Table


def write_parquet_chunks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the air delivery as sorted Parquet files, clustered by grid cell and day.

    `folder` is partitioned by source, overwriting the partitions from any previous call. Returns the rows read
    back directly from the folder, with a `filename` column.
    """
    rows = read_air_delivery(spark, data_dir)
    layout = Layout("approxlat_approxlng_day", KEYS, (*BY_CELL.buckets, DAY_BUCKET))
    folder = folder or new_folder(spark, "parquet-chunks")
    write = partial(chunk_files.write_grouped_files, rows, layout, [SOURCE])
    chunk_files.overwrite_partitions(spark, folder, SOURCE, write)
    stored = (
        spark.read.schema(rows.schema)
        .parquet(folder)
        .withColumn(FILENAME, F.col("_metadata.file_name"))
    )
    return restore_empty_partition_values(stored, [SOURCE]).select(
        *rows.columns, FILENAME
    )


def write_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current air version as sorted monthly CSV files for download, and read them back.

    The round trip is lossless: nulls stay distinct from empty strings, and quotes, spaces and newlines are preserved.
    """
    rows = read_current_air(spark, data_dir)
    folder = new_folder(spark, "csv-chunks")
    chunk_files.write_csv_files(rows, BY_MONTH, [SOURCE], folder)
    return chunk_files.read_csv_files(spark, folder, rows.schema, [SOURCE])


WRITE_CSV_CHUNKS_SQL = "FROM air_canon"


def label_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the air delivery partitioned by source and month, and save a manifest of the files.

    Returns one row per file. The size, row count and labels are read back from each file, so they reflect the
    actual output.
    """
    folder = new_folder(spark, "labelled-files")
    files = chunk_files.write_file_per_chunk(
        read_air_delivery(spark, data_dir), BY_MONTH, [SOURCE], f"{folder}/chunks"
    )
    manifest = files.select(
        SOURCE, "month", "file_seq", FILENAME, "size_bytes", *size_and_labels()
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def range_layout_chunks(
    spark: SparkSession, data_dir: str, chunk_length: int = 1000
) -> DataFrame:
    """Range-partition the current air version into fixed-size, non-overlapping chunks and return the manifest.

    The layout has no buckets, so chunks are in key order and any key range maps to a contiguous sequence of chunks.
    """
    store = create_store(
        spark,
        AIR.with_layouts(Layout("key_ranges", KEYS, max_chunk_length=chunk_length)),
    )
    publish_version(store, read_current_air(spark, data_dir), CURRENT_VERSION_TS)
    return store.manifest().select(SOURCE, CHUNK_SEQ, *size_and_labels())


RANGE_LAYOUT_CHUNKS_SQL = f"""
SELECT source, chunk_seq, {sql.labels(sql.SPACE_KEYS)}
FROM {sql.with_chunk_seq("air_canon", "source", sql.SPACE_KEYS, 1000)} GROUP BY ALL
"""


def write_nested_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest air and weather deliveries, and summarise each layout from their JSON manifests.

    The manifests list each chunk's file and its position within that file.
    """
    root = new_folder(spark, "store")
    weather = filter_latest_version(read_weather_deliveries(spark, data_dir))

    def publish_and_list_chunks(table: Table, rows: DataFrame) -> DataFrame:
        store = TableStore(spark, root, table)
        publish_version(store, rows, NEXT_VERSION_TS)
        return read_manifest_json(spark, store.json_manifest())

    jobs = [
        partial(publish_and_list_chunks, AIR, read_air_delivery(spark, data_dir)),
        partial(
            publish_and_list_chunks,
            WEATHER,
            weather.drop(VERSION).withColumn(SOURCE, F.lit(WEATHER_SOURCE)),
        ),
    ]
    return _summarise_layouts(DataFrame.union(*run_concurrently(spark, jobs)))


def _summarise_layouts(manifest: DataFrame) -> DataFrame:
    def parse_label(label: str) -> Column:
        values = F.map_from_arrays("label_columns", label)
        keys = {
            key: values[key].cast("date" if key == "date" else "double") for key in KEYS
        }
        # Both layouts sort by latitude before longitude; they differ in whether date is the leading sort key.
        leading_key = F.when(F.col("label_columns")[0] == "date", keys["date"])
        return F.struct(
            leading_key.alias("_leading"),
            *[value.alias(key) for key, value in keys.items()],
        )

    label_columns = F.array_join("label_columns", ",").alias("label_columns")
    column_count = F.size("table_columns").alias("n_table_columns")
    summary = manifest.groupBy(
        "dataset", SOURCE, "layout", label_columns, column_count
    ).agg(
        F.count("*").alias("n_chunks"),
        F.sum(NUM_ROWS).alias(NUM_ROWS),
        F.max(parse_label(FIRST_LABEL)).alias(FIRST_LABEL),
        F.min(parse_label(LAST_LABEL)).alias(LAST_LABEL),
    )
    return summary.select("*", *flat_labels(KEYS)).drop(FIRST_LABEL, LAST_LABEL)


WRITE_NESTED_MANIFEST_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.dataset}' AS dataset, source, '{layout.name}' AS layout, '{",".join(layout.keys)}' AS label_columns,
        {len(table.columns)} AS n_table_columns, count(DISTINCT ({sql.BUCKET_COLUMNS}, chunk_seq)) AS n_chunks,
        {sql.labels(", ".join(layout.keys))}
    FROM {sql.with_chunk_seq(sql.with_buckets(rows), f"source, {sql.BUCKET_COLUMNS}", ", ".join(layout.keys), 250_000)} GROUP BY source"""
    for table, rows in (
        (AIR, sql.AIR_DELIVERY),
        (
            WEATHER,
            f"(SELECT *, '{WEATHER_SOURCE}' AS source FROM {sql.LATEST_WEATHER})",
        ),
    )
    for layout in table.layouts
)
