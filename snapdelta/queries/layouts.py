"""Buckets, chunks, labels and tags, computed without writing the rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from snapdelta.columns import CHUNK_SEQ, SOURCE, TAG, VERSION
from snapdelta.functions.buckets import python_key_function
from snapdelta.functions.tags import extract_digest
from snapdelta.layout import Bucket, Layout
from snapdelta.operators import chunks
from snapdelta.operators.manifests import tag_chunks
from snapdelta.operators.ordering import POSITION_COL
from snapdelta.operators.packing import pack_buckets
from snapdelta.operators.profiling import build_adaptive_grid, profile_bucket_skew
from snapdelta.operators.spec_audit import evaluate_declared_layouts
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    BUCKETS,
    BY_CELL,
    DAY_BUCKET,
    KEYS,
    MONTH_BUCKET,
    SPACE_FIRST,
    TIME_FIRST,
    WEATHER,
    WEATHER_SOURCE,
    read_air_delivery,
    size_and_labels,
)
from snapdelta.sources.readers import read_table

_BUCKETED_AIR = sql.with_buckets(sql.AIR_DELIVERY)


def bucket_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all built-in bucket columns for each weather row.

    Shows the output of each key function on real data. Rows with a missing key are dropped.
    """
    year_month_buckets = [
        Bucket.by_function_name("date", name) for name in ("year_str", "month_str")
    ]
    layout = Layout(
        "every_bucket",
        KEYS,
        (*BY_CELL.buckets, DAY_BUCKET, *year_month_buckets, MONTH_BUCKET),
    )
    bucketed_df = chunks.assign_buckets(
        read_table(spark, data_dir, "weather_daily"), layout
    )
    return bucketed_df.select(
        VERSION, "station", "latitude", "longitude", *layout.bucket_names
    )


BUCKET_COLUMNS_SQL = f"""
SELECT version_ts, station, latitude, longitude, lat_bucket, lng_bucket, date AS day_bucket,
    strftime(date, '%Y') AS year_str, strftime(date, '%m') AS month_str, month
FROM {sql.with_buckets("weather_daily")}
"""


def custom_key_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count air rows per bucket using custom Python key functions instead of the built-in ones.

    Python's `round` uses the exact binary value, while the built-in key functions use the decimal representation,
    so 0.15 rounds to 0.1 here instead of 0.2. Returns one row per source, cell and day.
    """
    buckets = (
        Bucket(
            "lat_bucket",
            "latitude",
            python_key_function(partial(round, ndigits=1), DoubleType()),
        ),
        Bucket("lng_bucket", "longitude", python_key_function(round, IntegerType())),
        Bucket("day_bucket", "date", python_key_function(lambda day: day, DateType())),
    )
    return chunks.bucket_sizes(
        read_air_delivery(spark, data_dir),
        Layout("python_keys", KEYS, buckets),
        [SOURCE],
    )


CUSTOM_KEY_FUNCTIONS_SQL = f"""
SELECT source, printf('%.1f', latitude)::DOUBLE AS lat_bucket, {sql.LNG_BUCKET_EXPR} AS lng_bucket, date AS day_bucket,
    count(*) AS num_rows
FROM {sql.AIR_NEXT} GROUP BY ALL
"""


def trial_spec_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each layout declared for the air dataset against the delivery.

    The bucket count and maximum bucket size show whether a layout is too fine or too coarse. A layout with
    invalid keys or key functions has `usable` set to false and null statistics.
    """
    return evaluate_declared_layouts(
        read_table(spark, data_dir, "source_specs"),
        AIR,
        read_air_delivery(spark, data_dir),
    )


TRIAL_SPEC_LAYOUTS_SQL = f"""
WITH declared AS (
    SELECT source, layout_no, l.name AS layout,
        [k.header || ':' || coalesce(k.key_function, 'identity') FOR k IN l.layout_keys] AS steps
    FROM (
        SELECT source, unnest(layouts) AS l, generate_subscripts(layouts, 1)::INT AS layout_no
        FROM source_specs WHERE dataset = 'epa_aqs')),
results AS (
    SELECT MAP {{
        'Latitude:lat': ({sql.LAT_BUCKET_EXPR})::VARCHAR, 'Latitude:identity': latitude::VARCHAR,
        'Longitude:lng': ({sql.LNG_BUCKET_EXPR})::VARCHAR, 'Longitude:identity': longitude::VARCHAR,
        'Date Local:year_str': strftime(date, '%Y'), 'Date Local:month_str': strftime(date, '%m'),
        'Date Local:yyyy_mm': strftime(date, '%Y_%m'), 'Date Local:identity': date::VARCHAR}} AS result
    FROM (
        SELECT if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
            date_local AS date
        FROM air_daily)),
sizes AS (
    SELECT source, layout_no, [result[step] FOR step IN steps] AS bucket, count(*) AS n
    FROM declared JOIN results ON list_bool_and([result[step] IS NOT NULL FOR step IN steps]) GROUP BY ALL),
judged AS (
    SELECT *, coalesce(list_bool_and([coalesce(step IN known, false) FOR step IN steps]), false) AS usable
    FROM (SELECT *, (SELECT map_keys(result) FROM results LIMIT 1) AS known FROM declared))
SELECT source, layout_no, layout, usable,
    CASE WHEN usable THEN coalesce(sum(n), 0)::BIGINT END AS num_rows,
    CASE WHEN usable THEN count(n) END AS n_buckets,
    CASE WHEN usable THEN coalesce(max(n), 0) END AS max_bucket_rows
FROM judged LEFT JOIN sizes USING (source, layout_no) GROUP BY source, layout_no, layout, usable
"""


def chunk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and labels (first and last keys) of each air bucket in the space-first layout.

    Labels let a reader skip chunks without opening them. Each label is the full sort key of one row, with rows
    sorted by latitude, longitude and date in descending order.
    """
    labels_df = chunks.label_buckets(
        read_air_delivery(spark, data_dir), SPACE_FIRST, [SOURCE]
    )
    return labels_df.select(SOURCE, *BUCKETS, *size_and_labels())


CHUNK_LABELS_SQL = f"SELECT source, {sql.BUCKET_COLUMNS}, {sql.labels(sql.SPACE_KEYS)} FROM {_BUCKETED_AIR} GROUP BY ALL"


def chunk_labels_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and labels per weather version and bucket in the ascending time-first layout.

    The first label is the bucket's smallest (date, latitude, longitude) key.
    """
    ascending_layout = replace(TIME_FIRST, descending=False)
    labels_df = chunks.label_buckets(
        read_table(spark, data_dir, "weather_daily"), ascending_layout, [VERSION]
    )
    return labels_df.select(VERSION, *BUCKETS, *size_and_labels())


CHUNK_LABELS_ASCENDING_SQL = f"""
SELECT version_ts, {sql.BUCKET_COLUMNS}, {sql.labels(sql.TIME_KEYS, "ASC")} FROM {sql.with_buckets("weather_daily")} GROUP BY ALL
"""


def chunk_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air row's position within its bucket in the space-first layout.

    Positions are 1-based and reflect storage order. Ties between equal keys are broken arbitrarily.
    """
    output_cols = [*KEYS, "site_num", "mean_value"]
    ranked_df = chunks.with_position_in_bucket(
        read_air_delivery(spark, data_dir).select(SOURCE, *output_cols),
        SPACE_FIRST,
        [SOURCE],
    )
    return ranked_df.select(SOURCE, *BUCKETS, POSITION_COL, *output_cols)


def split_long_chunks(
    spark: SparkSession, data_dir: str, max_chunk_length: int = 100
) -> DataFrame:
    """Split each grid cell's air rows into chunks of at most `max_chunk_length` rows.

    A high-volume site would otherwise produce a chunk too large to fetch. Returns one row per chunk; only the
    last chunk in a cell may have fewer rows than the limit.
    """
    layout = replace(BY_CELL, max_chunk_length=max_chunk_length)
    labels_df = chunks.label_chunks(
        read_air_delivery(spark, data_dir), layout, [SOURCE]
    )
    return labels_df.select(
        SOURCE, *layout.bucket_names, F.col(CHUNK_SEQ).cast("int"), *size_and_labels()
    )


SPLIT_LONG_CHUNKS_SQL = f"""
SELECT source, lat_bucket, lng_bucket, chunk_seq::INT AS chunk_seq, {sql.labels(sql.SPACE_KEYS)}
FROM {sql.with_chunk_seq(_BUCKETED_AIR, "source, lat_bucket, lng_bucket", sql.SPACE_KEYS, 100)} GROUP BY ALL
"""


def chunk_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digest and tag for each bucket of each weather version.

    The digest depends only on the bucket, so a mirror can track a chunk across versions. The tag appends the
    version timestamp to the digest.
    """
    bucket_sizes_df = chunks.bucket_sizes(
        read_table(spark, data_dir, "weather_daily"), SPACE_FIRST, [VERSION]
    )
    unsplit_chunks_df = bucket_sizes_df.withColumns(
        {SOURCE: F.lit(WEATHER_SOURCE), CHUNK_SEQ: F.lit(0)}
    )
    tagged_df = tag_chunks(unsplit_chunks_df, WEATHER.dataset, SPACE_FIRST)
    return tagged_df.select(
        VERSION, *BUCKETS, extract_digest(F.col(TAG)).alias("digest"), TAG
    )


CHUNK_TAGS_SQL = f"""
SELECT DISTINCT version_ts, {sql.BUCKET_COLUMNS},
    {sql.digest("'noaa.global_summary_of_day.approxlat_approxlng_yyyy_mm'", sql.SPACE_KEYS)} AS digest,
    digest || '.' || version_ts AS tag
FROM {sql.with_buckets("weather_daily")}
"""


def pack_small_chunks(
    spark: SparkSession, data_dir: str, file_length: int = 1000
) -> DataFrame:
    """Assign a file number to each air bucket, packing adjacent small buckets into the same file.

    Writing one file per bucket would create millions of small files. A file exceeds `file_length` rows only when
    a single bucket does.
    """
    bucket_sizes_df = chunks.bucket_sizes(
        read_air_delivery(spark, data_dir), SPACE_FIRST, [SOURCE]
    )
    return pack_buckets(bucket_sizes_df, SPACE_FIRST, [SOURCE], file_length)


def bucket_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bucket size skew for each air source.

    The exact median, 99th percentile and maximum sizes guide the choice of key functions and chunk length.
    """
    return profile_bucket_skew(
        read_air_delivery(spark, data_dir), SPACE_FIRST, [SOURCE]
    )


BUCKET_SKEW_REPORT_SQL = f"""
SELECT source, count(*) AS n_buckets, sum(n)::BIGINT AS num_rows, min(n) AS min_rows,
    list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows,
    list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS p99_rows, max(n) AS max_rows,
    {", ".join(f"first({name} ORDER BY n DESC, {sql.BUCKET_COLUMNS}) AS {name}" for name in BUCKETS)}
FROM (SELECT source, {sql.BUCKET_COLUMNS}, count(*) AS n FROM {_BUCKETED_AIR} GROUP BY ALL) GROUP BY source
"""


def adaptive_grid_chunks(
    spark: SparkSession, data_dir: str, max_rows: int = 1000
) -> DataFrame:
    """Build a quadtree grid for each air source, with smaller cells where the data is dense.

    A fixed grid produces skewed buckets. Here each cell is split into quadrants until it has at most `max_rows`
    rows; cells still over the limit at the maximum depth are flagged as `oversized`.
    """
    return build_adaptive_grid(
        chunks.drop_missing_keys(read_air_delivery(spark, data_dir), KEYS),
        [SOURCE],
        max_rows,
    )


ADAPTIVE_GRID_CHUNKS_SQL = f"""
WITH RECURSIVE boxed AS (
    SELECT source, latitude, longitude, '' AS path, 0::DOUBLE AS mid_lat, 0::DOUBLE AS mid_lng,
        count(*) OVER (PARTITION BY source) AS num_rows
    FROM {sql.AIR_NEXT}
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY source, path)
    FROM (
        SELECT source, latitude, longitude,
            path || (2 * (latitude >= mid_lat)::INT + (longitude >= mid_lng)::INT) AS path,
            mid_lat + if(latitude >= mid_lat, 45, -45) / 2 ** length(boxed.path),
            mid_lng + if(longitude >= mid_lng, 90, -90) / 2 ** length(boxed.path)
        FROM boxed WHERE num_rows > 1000 AND length(boxed.path) < 16))
SELECT DISTINCT source, path, length(path)::INT AS depth, num_rows, num_rows > 1000 AS oversized
FROM boxed WHERE num_rows <= 1000 OR length(path) = 16
"""
