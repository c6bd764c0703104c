"""Prepare deliveries for publishing: spec validation, column projection, row hashing and null key handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import SOURCE, SUPERKEY, VERSION
from snapdelta.datasets import load_spec_json
from snapdelta.functions.hashing import row_key
from snapdelta.operators.diff import (
    NEW_COPIES_COL,
    OLD_COPIES_COL,
    count_copies,
    find_superkey_collisions,
)
from snapdelta.operators.keyed import find_duplicate_keys
from snapdelta.operators.projection import to_published, with_superkey
from snapdelta.operators.spec_audit import audit_specs
from snapdelta.plans.loading import quarantine_null_keys
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import (
    AIR,
    read_current_air,
    read_air_delivery,
    read_weather_deliveries,
)
from snapdelta.scratch import new_folder
from snapdelta.sources.readers import read_table
from snapdelta.spec import parse_spec


def validate_source_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's spec reference and validate the resolved spec.

    Errors such as an unknown key or a duplicate output column name would otherwise surface partway through a
    load. Returns one row per source, with a flag for each error type.
    """
    return audit_specs(read_table(spark, data_dir, "source_specs"))


VALIDATE_SOURCE_SPECS_SQL = """
WITH parts AS (
    SELECT source, dataset, coalesce(layouts, []) AS all_layouts,
        coalesce([c.header FOR c IN column_map], []) AS headers,
        coalesce(flatten([c.names FOR c IN column_map]), []) AS all_names,
        coalesce(flatten([l.layout_keys FOR l IN layouts]), []) AS all_keys
    FROM source_specs WHERE coalesce(ref_source, '') = '')
SELECT s.source, s.dataset, p.source IS NULL AS bad_ref, p.source AS spec_source,
    len(all_names)::INT AS n_columns, len(all_layouts)::INT AS n_layouts,
    list_unique(all_names) < len(all_names) AS name_clash,
    len([k FOR k IN all_keys IF k.header IS NULL OR NOT list_contains(headers, k.header)]) > 0 AS unknown_key,
    len([k FOR k IN all_keys
        IF k.key_function NOT IN ('lat', 'lng', 'identity', 'year_str', 'month_str', 'yyyy_mm')
    ]) > 0 AS unknown_function,
    len([l FOR l IN all_layouts
        IF l.sort_order NOT IN ('asc', 'desc') OR NOT regexp_full_match(l.max_chunk_length, '0*[1-9][0-9]*')
    ]) > 0 AS bad_option
FROM source_specs s
LEFT JOIN parts p ON p.dataset = s.dataset AND p.source = coalesce(nullif(s.ref_source, ''), s.source)
"""


def project_air_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, reorder and rename the air delivery's columns according to the spec.

    Rows and values are unchanged. This is the schema used for hashing, diffing and publishing.
    """
    return read_air_delivery(spark, data_dir)


PROJECT_AIR_COLUMNS_SQL = f"FROM {sql.AIR_DELIVERY}"


def expand_weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the weather deliveries to the published schema, expanding the six-digit weather code to six booleans.

    A code with its leading zeros stripped produces the same flags, so it is not reported as a change.
    """
    return read_weather_deliveries(spark, data_dir)


EXPAND_WEATHER_FLAGS_SQL = f"FROM {sql.WEATHER_DELIVERIES}"


def transform_several_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a spec transform that derives two columns from seven input columns of the air delivery.

    `monitor_id` concatenates the five codes that identify an instrument, and `peak_at` is the daily peak timestamp.
    """
    spec_json = load_spec_json(AIR.dataset)
    monitor_id_cols = ["State Code", "County Code", "Site Num", "Parameter Code", "POC"]
    spec_json["sources"][0] |= {
        "transform": "id_and_hour",
        "transform_columns": {
            "Monitor and peak": [*monitor_id_cols, "Date Local", "1st Max Hour"]
        },
        "columns": {
            "Monitor and peak": ["monitor_id", "peak_at"],
            "Latitude": "latitude",
            "Longitude": "longitude",
            "1st Max Value": "max_value",
        },
        "layouts": [
            {"name": "yyyy_mm", "keys": [{"column": "peak_at", "function": "yyyy_mm"}]}
        ],
    }
    return to_published(
        read_table(spark, data_dir, "air_daily"),
        parse_spec(spec_json).tables[0],
        [SOURCE],
    )


TRANSFORM_SEVERAL_COLUMNS_SQL = """
SELECT source, state_code || '-' || county_code || '-' || site_num || '-' || parameter_code || '-' || poc AS monitor_id,
    CASE WHEN first_max_hour BETWEEN 0 AND 23 THEN date_local + to_hours(first_max_hour) END AS peak_at,
    latitude, longitude, first_max_value AS max_value
FROM air_daily
"""


def row_superkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superkey of each row in the air delivery, along with a few identifying columns.

    The superkey is the SHA-1 hash of the published values. It lets a mirror identify rows without storing them.
    """
    hashed_df = with_superkey(read_air_delivery(spark, data_dir), AIR.columns)
    return hashed_df.select(SOURCE, "site_num", "date", "mean_value", SUPERKEY)


ROW_SUPERKEYS_SQL = f"SELECT source, site_num, date, mean_value, {sql.AIR_SUPERKEY} AS row_sha1 FROM {sql.AIR_DELIVERY}"


def safe_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row in the air delivery with its occurrence count and a unique row key.

    Unlike the superkey, `row_key` distinguishes nulls from empty strings and preserves column boundaries.
    """
    delivery_df = read_air_delivery(spark, data_dir)
    return count_copies(n_copies=delivery_df).withColumn(
        "row_key", row_key(delivery_df, delivery_df.columns)
    )


def superkey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superkeys shared by distinct air rows, where a superkey-based diff would miss changes.

    Checks the union of both versions. `n_variants` is the distinct row count; `n_new` and `n_canon` are the row
    counts in the delivery and the current version.
    """
    collisions_df = find_superkey_collisions(
        read_current_air(spark, data_dir), read_air_delivery(spark, data_dir), [SOURCE]
    )
    return collisions_df.selectExpr(
        SOURCE,
        SUPERKEY,
        "n_variants",
        f"{NEW_COPIES_COL} AS n_new",
        f"{OLD_COPIES_COL} AS n_canon",
    )


SUPERKEY_COLLISIONS_SQL = f"""
SELECT source, {sql.AIR_SUPERKEY} AS row_sha1, count(DISTINCT ({sql.AIR_COLUMNS})) AS n_variants,
    count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_canon
FROM (SELECT *, true AS is_new FROM {sql.AIR_DELIVERY} UNION ALL SELECT *, false FROM air_canon)
GROUP BY source, row_sha1 HAVING n_variants > 1
"""


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine air rows with missing keys, and return valid and dropped row counts per source.

    Rows with a null or NaN latitude, longitude or date cannot be bucketed and are written separately from valid
    rows. The per-key counts show which keys are missing.
    """
    delivery_df = read_table(spark, data_dir, "air_daily")
    output_dir = new_folder(spark, "null-keys")
    counts_df = quarantine_null_keys(
        delivery_df, ["latitude", "longitude", "date_local"], [SOURCE], output_dir
    )
    return counts_df.withColumnRenamed("n_no_date_local", "n_no_date")


DROP_NULL_KEYS_SQL = f"""
SELECT source, count(*) AS n_rows, count(*) FILTER ({sql.HAS_KEYS}) AS n_kept, n_rows - n_kept AS n_dropped,
    count(*) FILTER (latitude IS NULL OR isnan(latitude)) AS n_no_latitude,
    count(*) FILTER (longitude IS NULL OR isnan(longitude)) AS n_no_longitude,
    count(*) FILTER (date IS NULL) AS n_no_date
FROM {sql.AIR_DELIVERY} GROUP BY source
"""


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (station, date) keys in each weather delivery, whether exact duplicates or conflicting rows.

    Exact duplicates are harmless because diffs use distinct rows. `conflicting` flags the keys that need resolving.
    """
    deliveries_df = read_table(spark, data_dir, "weather_daily").filter(
        F.col("date").isNotNull()
    )
    return find_duplicate_keys(deliveries_df, [VERSION, "station", "date"])


REPEATED_KEY_REPORT_SQL = """
SELECT version_ts, station, date, count(*) AS n_rows, count(DISTINCT w) AS n_variants, n_variants > 1 AS conflicting
FROM weather_daily w WHERE date IS NOT NULL GROUP BY version_ts, station, date HAVING n_rows > 1
"""
