"""CSV field splitting and strict type casting.

Spark's CSV reader is permissive: it parses '1d' as a double and '2019-1-1' as a date, and it pads or truncates
records with the wrong field count. Published rows are hashed, so these coercions must be avoided.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Validation regex for each type, in order of precedence for type inference.
TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": "true|false",
}
FIELD_TYPES = (*TYPE_PATTERNS, "string")

# Match a field and its delimiter. Capture the text inside enclosing quotes, or the whole field if there are none.
_QUOTED_FIELD_PATTERN = '(?<=")[^"]*+(?:""[^"]*+)*+(?=")'
_UNQUOTED_FIELD_PATTERN = r'(?<!")(?:"[^"]*+")*+[^\QDELIMITER\E]*+'
_FIELD_PATTERN = (
    rf'"?({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?\QDELIMITER\E'
)


def to_spark_type(field_type: str) -> str:
    """Map a field type to its Spark type. CSV timestamps have no time zone."""
    return "timestamp_ntz" if field_type == "timestamp" else field_type


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields on a single-character delimiter, ignoring delimiters inside double quotes.

    Enclosing quotes are stripped and doubled inner quotes are unescaped.
    """
    pattern = F.replace(F.lit(_FIELD_PATTERN), F.lit("DELIMITER"), delimiter)
    fields = F.regexp_extract_all(F.concat(line, delimiter), pattern, 1)
    return F.transform(fields, lambda field: F.replace(field, F.lit('""'), F.lit('"')))


def has_value(field: Column) -> Column:
    """Return whether a field is non-null and non-empty after trimming spaces."""
    return F.coalesce(F.trim(field) != "", F.lit(False))


def cast_field(field: Column, field_type: str) -> Column:
    """Cast a field to `field_type`, returning null if empty or invalid. Only strings keep surrounding spaces."""
    if field_type == "string":
        return F.when(field != "", field)
    is_valid = F.rlike(field, F.lit(rf"^ *+(?:{TYPE_PATTERNS[field_type]}) *+\z"))
    return F.when(is_valid, field.try_cast(to_spark_type(field_type)))
