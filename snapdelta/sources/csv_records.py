"""Parse CSV records into typed rows, matching fields by exact header, by name or by position."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.csv_fields import has_value, split_fields, cast_field
from snapdelta.functions.names import quoted
from snapdelta.sources.csv_text import HEADER, LINE, LINE_NO, CsvText
from snapdelta.spec import Field

REASON = "reason"
BAD_COLUMN = "bad_column"
TEXTS = "texts"

FieldPositions = Mapping[Field, Column | int]


def _project_fields(
    tokens: Column, make_struct: Callable[[Column], Column], names: Sequence[str]
) -> Column:
    """Expand the struct that `make_struct` builds from a record's `tokens` into the columns `names`.

    The lambda evaluates `tokens` once however many columns use it, and prevents a wide record from producing a
    generated method too large to compile. The generator prevents downstream filters from re-evaluating it.
    """
    return F.inline(F.transform(F.array(tokens), make_struct)).alias(*names)


def _split_record() -> Column:
    return split_fields(F.col(LINE), F.col("delimiter"))


def _typed_values(tokens: Column, positions: FieldPositions) -> list[Column]:
    return [
        cast_field(F.get(tokens, position), field.type)
        for field, position in positions.items()
    ]


def _parse_and_validate(
    records_df: DataFrame, positions: FieldPositions, keep_cols: Sequence[str]
) -> DataFrame:
    """Cast the fields at `positions` and tag each invalid record with a failure reason."""
    names = [field.name for field in positions]
    parsed = _project_fields(
        _split_record(),
        lambda tokens: F.struct(tokens, *_typed_values(tokens, positions)),
        ["_texts", *names],
    )
    cast_failures = [
        F.when(
            F.isnull(quoted(field.name)) & has_value(F.get("_texts", position)),
            field.header,
        )
        for field, position in positions.items()
        if field.type != "string"
    ]
    field_count_diff = F.size("_texts") - F.col("_width")
    bad_column = F.when(
        field_count_diff == 0, F.coalesce(*cast_failures, F.lit(None).cast("string"))
    )
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.isnotnull(BAD_COLUMN), "bad_value")
    )
    bad_line = F.when(F.isnotnull(REASON), F.col(LINE)).alias(LINE)
    return (
        records_df.select("*", parsed)
        .withColumn(BAD_COLUMN, bad_column)
        .withColumn(REASON, reason)
        .select(*keep_cols, LINE_NO, REASON, BAD_COLUMN, bad_line, *map(quoted, names))
    )


def validate_records(
    csv_text: CsvText, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse and validate the records of files whose header exactly matches `fields`.

    Returns `keep_cols`, `line_no`, `reason`, `bad_column`, `line` and the typed fields. `reason` and `line` are
    null for a valid record. Otherwise the reason is 'too_few_fields', 'too_many_fields' or 'bad_value';
    for 'bad_value', `bad_column` is the header name of the leftmost invalid field.
    """
    matching_df = csv_text.records.filter(
        F.col(HEADER) == F.lit([field.header for field in fields])
    )
    positions = {field: position for position, field in enumerate(fields)}
    return _parse_and_validate(
        matching_df.withColumn("_width", F.lit(len(fields))), positions, keep_cols
    )


def validate_records_by_name(
    csv_text: CsvText, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Like `validate_records`, but accept any header: fields are resolved by name, and missing fields are null."""
    index_cols = {field: f"_place_{i}" for i, field in enumerate(fields)}
    index_exprs = {
        name: (F.array_position(HEADER, field.header) - 1).cast("int")
        for field, name in index_cols.items()
    }
    records_df = csv_text.with_columns(_width=F.size(HEADER), **index_exprs).records
    return _parse_and_validate(
        records_df,
        {field: F.col(name) for field, name in index_cols.items()},
        keep_cols,
    )


def get_valid_records(df: DataFrame) -> DataFrame:
    """Return the records that passed validation, as typed rows."""
    return df.filter(F.isnull(REASON)).drop(LINE_NO, REASON, BAD_COLUMN, LINE)


def get_quarantined_records(df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their location, failure reason and raw line."""
    return df.filter(F.isnotnull(REASON)).select(
        *df.columns[: df.columns.index(LINE) + 1]
    )


def extract_fields_by_position(
    csv_text: CsvText, n_fields: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and each record's first `n_fields` raw values as `texts`, ignoring header names.

    `texts` is null if the record's field count differs from its header's, or from `n_fields` if there is no header.
    """

    def pad_or_truncate(tokens: Column) -> Column:
        padded = F.concat(tokens, F.array_repeat(F.lit(None).cast("string"), n_fields))
        return F.struct(
            F.when(F.size(tokens) == F.col("_width"), F.slice(padded, 1, n_fields))
        )

    records_df = csv_text.with_columns(
        _width=F.when(F.col("has_header"), F.size(HEADER)).otherwise(n_fields)
    ).records
    return records_df.select(
        *keep_cols, _project_fields(_split_record(), pad_or_truncate, [TEXTS])
    )


def cast_fields_by_position(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace the `texts` column with typed columns. Values that cannot be cast become null."""
    positions = {field: position for position, field in enumerate(fields)}
    typed_cols = _project_fields(
        F.col(TEXTS),
        lambda tokens: F.struct(*_typed_values(tokens, positions)),
        [field.name for field in fields],
    )
    return df.select(*[name for name in df.columns if name != TEXTS], typed_cols)
