"""Jobs that load, validate and merge raw CSV files."""

from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ID, SOURCE
from snapdelta.functions.csv_fields import FIELD_TYPES
from snapdelta.plans.folder_merge import merge_folders
from snapdelta.plans.loading import (
    check_sources,
    list_sources,
    load_records,
    write_with_quarantine,
)
from snapdelta.queries import sql_parts as sql
from snapdelta.queries.tables import AIR, WEATHER, WEATHER_SOURCE, landed_csv
from snapdelta.scratch import new_folder
from snapdelta.session import run_concurrently
from snapdelta.sources import csv_records
from snapdelta.sources.csv_headers import check_headers, find_header_collisions
from snapdelta.sources.csv_inference import infer_types, type_drift
from snapdelta.sources.csv_text import CsvText
from snapdelta.sources.readers import read_table, create_local_dataframe
from snapdelta.spec import Field, Table

# The leading fields of the earthquake catalogue, matched by position because header spelling varies.
QUAKE_FIELDS = (
    Field("Event ID", "event_id", "string"),
    Field("Time", "event_time", "timestamp"),
    Field("Latitude", "latitude", "double"),
    Field("Longitude", "longitude", "double"),
    Field("Depth", "depth_km", "double"),
    Field("Magnitude", "mag", "double"),
    Field("Magnitude Type", "mag_type", "string"),
    Field("Stations", "n_stations", "int"),
    Field("Place", "place", "string"),
    Field("Reviewed", "reviewed", "boolean"),
    Field("Updated", "updated", "date"),
)

_LANDED_TABLES = {"air_files": AIR, "weather_files": WEATHER}
_AIR_SOURCES = [source.name for source in AIR.sources]


def load_air_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid air records with the published schema, skipping files with a mismatched header.

    Types are declared rather than inferred, so codes keep their leading zeros and hashes stay comparable across
    deliveries. Each row includes its `file_id` and `source`.
    """
    return csv_records.get_valid_records(
        load_records(landed_csv(spark, data_dir, "air_files"), AIR, [FILE_ID, SOURCE])
    )


LOAD_AIR_CSV_SQL = f"FROM {sql.loaded_rows('air_files', AIR, 'file_id, source')}"


def load_weather_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid weather records from all files, resolving columns by name to handle schema drift.

    Reading by position would put values into the wrong columns. Missing columns are filled with null, and columns
    that are not in the spec are ignored.
    """
    csv_text = landed_csv(spark, data_dir, "weather_files")
    return csv_records.get_valid_records(
        csv_records.validate_records_by_name(
            csv_text, WEATHER.fields, [FILE_ID, "folder"]
        )
    )


LOAD_WEATHER_CSV_BY_HEADER_SQL = f"""
SELECT file_id, folder, {", ".join(f'"{field.name}"' for field in WEATHER.fields)}
FROM {sql.checked_records("weather_files", WEATHER.fields)} WHERE well_formed
"""


def _read_raw_quake_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    records = csv_records.extract_fields_by_position(
        landed_csv(spark, data_dir, "quake_files"), len(QUAKE_FIELDS), [FILE_ID]
    )
    return records.filter(F.col(csv_records.TEXTS).isNotNull())


_QUAKE_RECORDS = f"(FROM {sql.csv_records('quake_files')} WHERE len(fields) = coalesce(len(header), 11))"


def load_csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earthquake files with any delimiter, with or without a header, into one typed DataFrame.

    Fields are matched by position. Values that are invalid for their type become null, and records with the wrong
    field count are dropped.
    """
    return csv_records.cast_fields_by_position(
        _read_raw_quake_fields(spark, data_dir), QUAKE_FIELDS
    )


LOAD_CSV_DIALECTS_SQL = f"""
SELECT file_id, {", ".join(f"{sql.cast_field(f'fields[{n}]', f.type)} AS {f.name}" for n, f in enumerate(QUAKE_FIELDS, 1))}
FROM {_QUAKE_RECORDS}
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits every value of each earthquake field.

    Scans all records instead of sampling, because a single outlier can change the type. Returns one row per field
    position, with its non-null and null counts.
    """
    return infer_types(_read_raw_quake_fields(spark, data_dir), len(QUAKE_FIELDS))


_QUAKE_VALUES = f"""(
    SELECT file_id, position, nullif(trim(fields[position], ' '), '') AS value
    FROM (SELECT *, unnest(range(1, 12))::INT AS position FROM {_QUAKE_RECORDS}))"""
_INFERRED_TYPE_SQL = "CASE WHEN count(value) = 0 THEN 'string' {} END".format(
    " ".join(
        f"WHEN count({sql.cast_field('value', name)}) = count(value) THEN '{name}'"
        for name in FIELD_TYPES
    )
)
INFER_CSV_SCHEMA_SQL = f"""
SELECT position, {_INFERRED_TYPE_SQL} AS inferred_type, count(value) AS n_values,
    count(file_id) - count(value) AS n_nulls
FROM (SELECT unnest(range(1, 12))::INT AS position) LEFT JOIN {_QUAKE_VALUES} USING (position) GROUP BY position
"""


def detect_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquake files in which a field's inferred type differs from its most common type across files.

    Type drift silently changes row hashes, since 1 and 1.0 are different strings. Returns one row per affected
    file and field position.
    """
    return type_drift(_read_raw_quake_fields(spark, data_dir))


DETECT_TYPE_DRIFT_SQL = f"""
WITH per_file AS (
    SELECT file_id, position, {_INFERRED_TYPE_SQL} AS file_type, count(*) AS n_values
    FROM {_QUAKE_VALUES} WHERE value IS NOT NULL GROUP BY file_id, position),
usual AS (
    SELECT position,
        first(file_type ORDER BY n DESC, list_position({sql.string_list_literal(FIELD_TYPES)}, file_type)) AS usual_type
    FROM (SELECT position, file_type, count(*) AS n FROM per_file GROUP BY ALL) GROUP BY position)
SELECT file_id, position, file_type, usual_type, n_values
FROM per_file JOIN usual USING (position) WHERE file_type <> usual_type
"""


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each air and weather file's header against its dataset's expected header.

    This is a cheap check to run before loading. Returns one row per CSV file, with a `status` of ok, reordered,
    changed or empty, and any missing or extra column names.
    """
    reports = []
    for name, table in _LANDED_TABLES.items():
        files = landed_csv(spark, data_dir, name).files.withColumn(
            "dataset", F.lit(table.dataset)
        )
        reports.append(check_headers(files, table.header, ["dataset", FILE_ID]))
    return reduce(DataFrame.union, reports)


CHECK_FILE_HEADERS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.dataset}' AS dataset, file_id,
        CASE WHEN header IS NULL THEN 'empty' WHEN header = standard THEN 'ok'
            WHEN list_sort(header) = list_sort(standard) THEN 'reordered' ELSE 'changed' END AS status,
        coalesce(array_to_string([n FOR n IN standard IF n NOT IN header], '|'), '') AS missing_names,
        coalesce(array_to_string([n FOR n IN header IF n NOT IN standard], '|'), '') AS extra_names
    FROM (SELECT *, {sql.string_list_literal(table.header)} AS standard FROM {sql.csv_files(name)})"""
    for name, table in _LANDED_TABLES.items()
)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset's valid records as typed rows and quarantine the invalid ones.

    Returns the quarantined records with the reason, file, line number and raw text, so the data provider can
    locate them. Files with a mismatched header are skipped.
    """
    folder = new_folder(spark, "checked-records")

    def validate_and_write(name: str, table: Table) -> DataFrame:
        csv_text = landed_csv(spark, data_dir, name).with_columns(
            dataset=F.lit(table.dataset)
        )
        validated = csv_records.validate_records(
            csv_text, table.fields, ["dataset", FILE_ID]
        )
        output_folder = f"{folder}/{table.dataset}"
        return write_with_quarantine(
            validated, f"{output_folder}/accepted", f"{output_folder}/quarantine"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(validate_and_write, *entry) for entry in _LANDED_TABLES.items()],
        ),
    )


QUARANTINE_BAD_RECORDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.dataset}' AS dataset, file_id, line_no,
        CASE WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
        bad_column, line
    FROM {sql.checked_records(name, table.fields)} WHERE header = {sql.string_list_literal(table.header)} AND NOT well_formed"""
    for name, table in _LANDED_TABLES.items()
)

_FILE_TABLES = (*_LANDED_TABLES, "quake_files")


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header name, its Parquet-safe form, and the number of files in which that form causes a collision.

    Names such as 'Mag Type' and 'mag_type' sanitize to the same name, so a table with both cannot be sanitized.
    """
    headers = [
        landed_csv(spark, data_dir, name).files.select(
            F.lit(name).alias("file_table"), "header"
        )
        for name in _FILE_TABLES
    ]
    return find_header_collisions(reduce(DataFrame.union, headers), ["file_table"])


# DuckDB lowercases one character at a time, whereas Unicode maps the dotted capital I to two code points.
_LOWERED_NAME = "lower(replace(raw_name, chr(304), 'i' || chr(775)))"
SANITIZE_COLUMN_NAMES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS file_table, raw_name, clean_name, count(DISTINCT file_id) AS n_files,
        count(DISTINCT file_id) FILTER (namesakes > 1) AS n_clashing_files
    FROM (
        SELECT *, regexp_replace(replace({_LOWERED_NAME}, ' ', '_'), '[,;{{}}()=]', '', 'g') AS clean_name,
            count(*) OVER (PARTITION BY file_id, clean_name) AS namesakes
        FROM (SELECT file_id, unnest(header) AS raw_name FROM {sql.csv_files(name)}) WHERE raw_name <> '')
    GROUP BY raw_name, clean_name""" for name in _FILE_TABLES)


def merge_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each year's station files into one CSV file and return a merge report.

    Thousands of small files are slow to list and open. Records are copied without validation under a single
    header, and files with a mismatched header are rejected. The report has one row per merged file.
    """
    csv_text = landed_csv(spark, data_dir, "weather_files")
    folder = new_folder(spark, "merged-csv")
    return merge_folders(
        csv_text, WEATHER.header, f"{folder}/merged", f"{folder}/report"
    )


MERGE_CSV_FOLDERS_SQL = f"""
SELECT folder, folder || '/' || folder || '.csv' AS merged_path,
    count(*) FILTER (joined) AS n_files, count(*) FILTER (NOT joined) AS n_rejected,
    (sum(len(filled) - 1) FILTER (joined))::BIGINT AS n_records,
    coalesce(sum(length(array_to_string(filled[2:], ''))) FILTER (joined), 0)::BIGINT AS n_chars
FROM (SELECT *, header = {sql.string_list_literal(WEATHER.header)} AS joined FROM {sql.csv_files("weather_files")})
GROUP BY folder HAVING n_files > 0
"""


def source_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's CSV files and records, logging the per-source and total elapsed time.

    Intended as a smoke test before a long run; nothing is validated. Configured sources without files report zero
    counts, and sources that are not in any spec are also included.
    """
    air_files = read_table(spark, data_dir, "air_files")
    names = dict.fromkeys([*_AIR_SOURCES, *list_sources(air_files)])
    loaders = {
        name: partial(CsvText.from_contents, air_files.filter(F.col(SOURCE) == name))
        for name in names
    }
    counts = check_sources(
        spark,
        {
            **loaders,
            WEATHER_SOURCE: partial(landed_csv, spark, data_dir, "weather_files"),
        },
    )
    stats = create_local_dataframe(
        spark,
        list(map(astuple, counts)),
        "source string, n_files long, n_rows long, seconds double",
    )
    return stats.drop("seconds")


SOURCE_LOAD_CHECK_SQL = f"""
SELECT source, count(filled) AS n_files, sum(greatest(len(filled) - 1, 0))::BIGINT AS n_rows
FROM (
    SELECT source, filled FROM {sql.csv_files("air_files")}
    UNION ALL SELECT '{WEATHER_SOURCE}', filled FROM {sql.csv_files("weather_files")}
    UNION ALL SELECT source, NULL FROM air_files
    UNION ALL SELECT unnest({sql.string_list_literal([*_AIR_SOURCES, WEATHER_SOURCE])}), NULL)
GROUP BY source
"""
