"""Read queries over the published data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import NUM_ROWS, SOURCE
from snapdelta.layout import Layout
from snapdelta.operators.chunks import label_chunks, assign_buckets, drop_missing_keys
from snapdelta.operators.history import filter_latest_version
from snapdelta.operators.ranges import (
    REQUEST_ID,
    aggregate_range_requests,
    count_required_chunks,
)
from snapdelta.plans.serving import fetch_chunks, read_range, tags_at
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    BY_CELL,
    CURRENT_VERSION_TS,
    KEYS,
    SPACE_FIRST,
    TIME_FIRST,
    read_current_air,
    create_store_with_current_air,
)
from snapdelta.scratch import new_folder
from snapdelta.session import run_concurrently
from snapdelta.sources.readers import read_table

# Sentinel value that weather stations report for a missing temperature.
MISSING_TEMPERATURE = 9999.9

_KEY_ORDERS = {"space_first": SPACE_FIRST.keys, "time_first": TIME_FIRST.keys}

# Lower and upper bounds of a query suited to each layout: one region over several months, and one month in all regions.
_STORED_RANGES = {
    SPACE_FIRST.name: (
        {"latitude": 30.27, "longitude": -104.3, "date": date(2019, 3, 15)},
        {"latitude": 41.62, "longitude": -85.7, "date": date(2019, 11, 10)},
    ),
    TIME_FIRST.name: ({"date": date(2019, 7, 1)}, {"date": date(2019, 7, 31)}),
}

_CLOSED_REQUESTS = f"""(
    SELECT *, {" AND ".join(f"min_{key} <= max_{key}" for key in KEYS)}
        AND NOT isnan(max_latitude) AND NOT isnan(max_longitude) AS satisfiable
    FROM (
        SELECT request_id, source, coalesce(COLUMNS('^min_'), '-infinity'), coalesce(COLUMNS('^max_'), 'infinity')
        FROM read_requests))"""


def serve_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's matching row count, distinct position count and date range in the current air version.

    All requests are evaluated in one batch against pre-aggregated rows. Requests with no matches get zero counts.
    """
    return aggregate_range_requests(
        read_table(spark, data_dir, "read_requests"), read_current_air(spark, data_dir)
    )


SERVE_RANGE_REQUESTS_SQL = f"""
SELECT request_id, count(date) AS num_rows,
    count(DISTINCT (latitude, longitude)) FILTER (date IS NOT NULL) AS n_positions,
    min(date) AS first_date, max(date) AS last_date
FROM {_CLOSED_REQUESTS} r LEFT JOIN air_canon c
ON r.source = c.source AND satisfiable AND {" AND ".join(f"{key} BETWEEN min_{key} AND max_{key}" for key in KEYS)}
GROUP BY request_id
"""


def prune_chunks_by_labels(
    spark: SparkSession, data_dir: str, chunk_length: int = 1000
) -> DataFrame:
    """Count the air chunks and rows each request must scan in the space-first and time-first layouts.

    Pruning uses only the chunk labels (min/max keys), as a reader would. Comparing the two layouts shows which is
    more efficient for a request.
    """
    requests = read_table(spark, data_dir, "read_requests")
    air_df = read_current_air(spark, data_dir)

    def compute_scan_counts(name: str) -> DataFrame:
        layout = Layout(name, _KEY_ORDERS[name], max_chunk_length=chunk_length)
        scan_counts = count_required_chunks(
            requests, label_chunks(air_df, layout, [SOURCE]), layout
        )
        return scan_counts.select(
            REQUEST_ID, F.lit(name).alias("layout"), "n_chunks", NUM_ROWS
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(compute_scan_counts, name) for name in _KEY_ORDERS]
        ),
    )


PRUNE_CHUNKS_BY_LABELS_SQL = " UNION ALL ".join(f"""
    SELECT request_id, '{name}' AS layout, count(n) AS n_chunks, coalesce(sum(n), 0)::BIGINT AS num_rows
    FROM {_CLOSED_REQUESTS} r LEFT JOIN (
        SELECT source, count(*) AS n, max(({", ".join(keys)})) AS highest, min(({", ".join(keys)})) AS lowest
        FROM {sql.with_chunk_seq("air_canon", "source", ", ".join(keys), 1000)} GROUP BY source, chunk_seq) c
    ON r.source = c.source AND satisfiable
        AND highest >= ({", ".join(f"min_{key}" for key in keys)})
        AND lowest <= ({", ".join(f"max_{key}" for key in keys)})
    GROUP BY request_id""" for name, keys in _KEY_ORDERS.items())


def read_stored_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current air version in both layouts, and read a region from one and a month from the other.

    Each row includes the `layout` it was read from. Files are pruned using the manifest before being opened.
    """
    store = create_store_with_current_air(spark, data_dir, SPACE_FIRST, TIME_FIRST)
    range_dfs = [
        read_range(store, name, low, high, CURRENT_VERSION_TS).select(
            F.lit(name).alias("layout"), "*"
        )
        for name, (low, high) in _STORED_RANGES.items()
    ]
    return reduce(DataFrame.union, range_dfs)


READ_STORED_RANGE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS layout, * FROM air_canon
    WHERE {" AND ".join(f"{key} BETWEEN '{low[key]}' AND '{high[key]}'" for key in low)}"""
    for name, (low, high) in _STORED_RANGES.items()
)


def fetch_chunks_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current air version, and fetch the chunks at the centre of each request in its first and last month.

    Tags are derived from the manifest's bucket kinds. Each chunk is validated against its manifest row count and
    labels, and its rows are returned once with its `tag`. Unknown tags are written to a report.
    """
    store = create_store_with_current_air(spark, data_dir, SPACE_FIRST)
    centre_cols = [
        F.round((F.col(f"min_{axis}") + F.col(f"max_{axis}")) / 2, 9).alias(axis)
        for axis in KEYS[:2]
    ]
    date_col = F.explode(F.array("min_date", "max_date")).alias("date")
    points = drop_missing_keys(
        read_table(spark, data_dir, "read_requests").select(
            SOURCE, *centre_cols, date_col
        ),
        KEYS,
    )
    fetched = fetch_chunks(
        store, SPACE_FIRST.name, tags_at(store, SPACE_FIRST.name, points)
    )
    fetched.unknown_tags.write.parquet(new_folder(spark, "unknown-tags"))
    return fetched.rows


_REQUESTED_POINTS = """(
    SELECT source, round((min_latitude + max_latitude) / 2, 9) AS latitude,
        round((min_longitude + max_longitude) / 2, 9) AS longitude, unnest([min_date, max_date]) AS date
    FROM read_requests)"""
_CHUNK_SEQ_SUFFIX = "if(chunk_seq > 0, '|chunk_seq:' || chunk_seq, '')"
FETCH_CHUNKS_BY_TAG_SQL = f"""
SELECT {sql.digest(f"'epa_aqs.' || source || '.{SPACE_FIRST.name}'", sql.SPACE_KEYS, _CHUNK_SEQ_SUFFIX)}
    || '.{CURRENT_VERSION_TS}' AS tag, source, {sql.AIR_COLUMNS}
FROM {sql.with_chunk_seq(sql.with_buckets("air_canon"), f"source, {sql.BUCKET_COLUMNS}", sql.SPACE_KEYS, 250_000)}
SEMI JOIN {sql.with_buckets(_REQUESTED_POINTS)} USING (source, {sql.BUCKET_COLUMNS})
"""


def join_air_weather_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air and weather means for every grid cell and day present in both datasets.

    Each side is aggregated by cell and day before the join to avoid fan-out.
    """
    join_keys = [*BY_CELL.bucket_names, "date"]

    def avg_excluding_missing(col_name: str, *sentinels: float) -> Column:
        return F.avg(
            F.when(~F.col(col_name).isin(float("nan"), *sentinels), F.col(col_name))
        )

    air = (
        assign_buckets(read_current_air(spark, data_dir), BY_CELL)
        .groupBy(SOURCE, *join_keys)
        .agg(
            F.count("*").alias("n_air_rows"),
            avg_excluding_missing("mean_value").alias("mean_value"),
        )
    )
    weather = (
        assign_buckets(
            filter_latest_version(read_table(spark, data_dir, "weather_daily")), BY_CELL
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_weather_rows"),
            avg_excluding_missing("temp", MISSING_TEMPERATURE).alias("mean_temp"),
        )
    )
    measures = ["n_air_rows", "n_weather_rows", "mean_value", "mean_temp"]
    return air.join(weather, join_keys).select(SOURCE, *join_keys, *measures)


JOIN_AIR_WEATHER_BY_BUCKET_SQL = f"""
SELECT source, lat_bucket, lng_bucket, date, n_air_rows, n_weather_rows, mean_value, mean_temp
FROM (
    SELECT source, lat_bucket, lng_bucket, date, count(*) AS n_air_rows,
        avg(mean_value) FILTER (NOT isnan(mean_value)) AS mean_value
    FROM {sql.with_buckets("air_canon")} GROUP BY ALL)
JOIN (
    SELECT lat_bucket, lng_bucket, date, count(*) AS n_weather_rows,
        avg("temp") FILTER (NOT isnan("temp") AND "temp" <> 9999.9) AS mean_temp
    FROM {sql.with_buckets(sql.LATEST_WEATHER)} GROUP BY ALL)
USING (lat_bucket, lng_bucket, date)
"""
