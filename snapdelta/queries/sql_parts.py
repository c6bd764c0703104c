"""SQL fragments shared by the built-in jobs."""

from collections.abc import Sequence

from snapdelta.queries.tables import AIR, KEYS, WEATHER
from snapdelta.spec import Field, Table

AIR_COLUMNS = ", ".join(AIR.columns)
WEATHER_COLUMNS = ", ".join(WEATHER.columns)
BUCKET_COLUMNS = "lat_bucket, lng_bucket, month"
SPACE_KEYS = "latitude, longitude, date"
TIME_KEYS = "date, latitude, longitude"
HAS_KEYS = "NOT isnan(latitude) AND NOT isnan(longitude) AND date IS NOT NULL"


def _round_half_even(number: str) -> str:
    return f"CASE WHEN {number} - floor({number}) = 0.5 THEN 2 * round({number} / 2) ELSE round({number}) END"


LAT_BUCKET_EXPR = (
    f"({_round_half_even('(try_cast(latitude AS DECIMAL(18, 12)) * 10)')})::INT / 10"
)
LNG_BUCKET_EXPR = f"try_cast({_round_half_even('longitude')} AS INT)"


def published(table: Table) -> str:
    """Build the select list that maps a table's input columns to its published columns."""
    columns = []
    for field, names in table.mapping.items():
        if isinstance(names, str):
            columns.append(f'"{field}" AS {names}')
        else:
            columns += [
                f"lpad({field}, {len(names)}, '0')[{n}] = '1' AS {name}"
                for n, name in enumerate(names, 1)
            ]
    return ", ".join(columns)


def with_buckets(rows: str) -> str:
    """Build a subquery that drops rows with missing keys and adds the bucket columns."""
    return f"""(
        SELECT *, {LAT_BUCKET_EXPR} AS lat_bucket, {LNG_BUCKET_EXPR} AS lng_bucket, strftime(date, '%Y_%m') AS month
        FROM {rows} WHERE {HAS_KEYS})"""


def labels(keys: str, direction: str = "DESC") -> str:
    """Build aggregate expressions for a chunk's row count and the keys of its first and last rows."""
    order_by = ", ".join(f"{key} {direction}" for key in keys.split(", "))
    label_exprs = [
        f"{agg}({key} ORDER BY {order_by}) AS {agg}_{key}"
        for agg in ("first", "last")
        for key in KEYS
    ]
    return ", ".join(["count(*) AS num_rows", *label_exprs])


def with_chunk_seq(rows: str, partition_by: str, keys: str, chunk_length: int) -> str:
    """Build a subquery that assigns a `chunk_seq` per `chunk_length` rows in each partition, by descending `keys`."""
    order_by = ", ".join(f"{key} DESC" for key in keys.split(", "))
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1) // {chunk_length} AS chunk_seq
        FROM {rows})"""


def digest(table_expr: str, keys: str, suffix: str = "''") -> str:
    """Build a bucket's MD5 digest expression; `table_expr` must evaluate to 'dataset.source.layout'."""
    bucket_exprs = {
        "latitude": "printf('%.1f', lat_bucket)",
        "longitude": "lng_bucket",
        "date": "month",
    }
    bucket_key = " || '|' || ".join(
        f"'{key}:' || {bucket_exprs[key]}" for key in keys.split(", ")
    )
    return f"md5({table_expr} || {bucket_key} || {suffix})"


def _format_double(value: str) -> str:
    scientific = (
        rf"regexp_replace(printf('%.14e', {value}), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')"
    )
    return f"""CASE WHEN isnan({value}) THEN 'NaN'
        WHEN {value} <> 0 AND (abs({value}) < 0.001 OR abs({value}) >= 1e7) THEN {scientific}
        ELSE {value}::VARCHAR END"""


_AIR_DOUBLES = {
    AIR.mapping.get(field.name) for field in AIR.fields if field.type == "double"
}
AIR_SUPERKEY = f"sha1(concat({', '.join(_format_double(c) if c in _AIR_DOUBLES else c for c in AIR.columns)}))"

AIR_DELIVERY = f"(SELECT source, {published(AIR)} FROM air_daily)"
AIR_NEXT = f"(FROM {AIR_DELIVERY} WHERE {HAS_KEYS})"
AIR_DIFF = f"""(
    SELECT *, 1 AS action_code FROM (FROM {AIR_NEXT} EXCEPT FROM air_canon)
    UNION ALL
    SELECT *, 0 FROM (FROM air_canon EXCEPT FROM {AIR_NEXT}))"""

LATEST_PATCHES = f"""(
    SELECT source, {AIR_COLUMNS}, action_code, version_ts FROM air_patches
    QUALIFY row_number() OVER (PARTITION BY source, {AIR_COLUMNS} ORDER BY version_ts DESC, action_code DESC) = 1)"""
AIR_PATCHED = f"""(
    SELECT *, NULL::VARCHAR AS patched_in FROM (FROM air_canon EXCEPT SELECT source, {AIR_COLUMNS} FROM air_patches)
    UNION ALL
    SELECT * EXCLUDE (action_code) FROM {LATEST_PATCHES} WHERE action_code = 1)"""

WEATHER_DELIVERIES = f"(SELECT version_ts, {published(WEATHER)} FROM weather_daily)"
WEATHER_VERSIONS = f"(FROM {WEATHER_DELIVERIES} WHERE {HAS_KEYS})"
LATEST_WEATHER = "(FROM weather_daily WHERE version_ts = (SELECT max(version_ts) FROM weather_daily))"
VERSION_CHAIN = """(
    SELECT version_ts, lag(version_ts) OVER w AS previous_version, lead(version_ts) OVER w AS next_version,
        row_number() OVER w AS version_no
    FROM (SELECT DISTINCT version_ts FROM weather_daily) WINDOW w AS (ORDER BY version_ts))"""
WEATHER_CHANGES = f"""(
    WITH inherited AS (
        SELECT next_version AS version_ts, {WEATHER_COLUMNS}
        FROM {WEATHER_VERSIONS} JOIN {VERSION_CHAIN} USING (version_ts) WHERE next_version IS NOT NULL)
    SELECT *, 1 AS action_code FROM (FROM {WEATHER_VERSIONS} EXCEPT FROM inherited)
    UNION ALL
    SELECT *, 0 FROM (FROM inherited EXCEPT FROM {WEATHER_VERSIONS}))"""

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "boolean": "true|false",
}


def cast_field(raw_expr: str, field_type: str) -> str:
    """Build an expression that casts a CSV field to `field_type`, yielding null if it is empty or invalid."""
    if field_type == "string":
        return f"nullif({raw_expr}, '')"
    trimmed = f"trim({raw_expr}, ' ')"
    is_valid = f"regexp_full_match({trimmed}, '{_TYPE_PATTERNS[field_type]}')"
    return f"CASE WHEN {is_valid} THEN try_cast({trimmed} AS {field_type}) END"


def string_list_literal(values: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def _split_csv_line(line: str) -> str:
    pattern = """'("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']'"""
    return f"""[CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all({line} || sep, {pattern}, 1)]"""


def csv_files(landing_table: str) -> str:
    """Build a subquery with one row per CSV file, including its `lines`, non-empty lines (`filled`) and `header`."""
    dialect = (
        "delimiter AS sep, has_header AS headed"
        if landing_table == "quake_files"
        else "',' AS sep, true AS headed"
    )
    return f"""(
        SELECT *, CASE WHEN headed THEN {_split_csv_line("filled[1]")} END AS header
        FROM (
            SELECT *, {dialect}, string_split_regex(content, '\\r?\\n') AS lines,
                [line FOR line IN lines IF line <> ''] AS filled
            FROM {landing_table} WHERE file_name LIKE '%.csv'))"""


def csv_records(landing_table: str) -> str:
    """Build a subquery with one row per CSV record, including its `line_no`, `line` and `fields`."""
    return f"""(
        SELECT *, {_split_csv_line("line")} AS fields
        FROM (
            SELECT * EXCLUDE (content, lines, filled), list_position(lines, filled[1]) AS first_no,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM {csv_files(landing_table)})
        WHERE line <> '' AND NOT (headed AND line_no = first_no))"""


def checked_records(landing_table: str, fields: Sequence[Field]) -> str:
    """Build a subquery that casts `fields`, matched by header name, and adds `bad_column` and `well_formed`."""
    raw_exprs = {
        field: f"fields[list_position(header, '{field.header}')]" for field in fields
    }
    casts = ", ".join(
        f'{cast_field(expr, field.type)} AS "{field.name}"'
        for field, expr in raw_exprs.items()
    )
    error_cases = " ".join(
        f"""WHEN "{field.name}" IS NULL AND trim({expr}, ' ') <> '' THEN '{field.header}'"""
        for field, expr in raw_exprs.items()
    )
    return f"""(
        SELECT *, CASE WHEN len(fields) <> len(header) THEN NULL {error_cases} END AS bad_column,
            len(fields) = len(header) AND bad_column IS NULL AS well_formed
        FROM (SELECT *, {casts} FROM {csv_records(landing_table)}))"""


def loaded_rows(landing_table: str, table: Table, extra_cols: str) -> str:
    """Build a subquery of `extra_cols` and the published columns for well-formed records with the expected header."""
    return f"""(
        SELECT {extra_cols}, {published(table)} FROM {checked_records(landing_table, table.fields)}
        WHERE header = {string_list_literal(table.header)} AND well_formed)"""
