"""Hash expressions that identify a row by its values.

* `superkey` is the published SHA-1 row identifier. It concatenates values without a separator, so distinct
  rows can collide.
* `row_key` is a SHA-256 over an unambiguous encoding and uniquely identifies each distinct row.
* `row_hash` is a cheap 64-bit hash for sketches. `row_fingerprint` is a pair of these hashes, used instead
  of the full row when only a comparison is needed.

The expressions grow with the number of columns. They are built as SQL strings, which take a single JVM
call instead of one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.names import quoted
from snapdelta.functions.stamps import to_utc_sql

ROW_FINGERPRINT = ("_row_hash_0", "_row_hash_1")


def double_to_string_sql(expr: str) -> str:
    """Build SQL that formats the double `expr` as its shortest round-trip string, e.g. 100.0, 5.0E-4 or NaN.

    Outside 1e-7 to 1e16, Java before 19 prints extra digits for some doubles, which would make hashes depend on
    the JVM version. For those values, try 15, 16 and 17 digits in turn. The lambdas also exclude the hash from
    whole-stage code generation, where a wide row would produce a method too large for the JVM to compile.
    """
    candidates = f"transform(array('%.14E', '%.15E', '%.16E'), _form -> format_string(_form, {expr}))"
    shortest = f"filter({candidates}, _text -> double(_text) = {expr})[0]"
    unpadded = f"regexp_replace({shortest}, '([.][0-9]+?)0*E[+]?(-?)0*', '$1E$2')"
    is_cast_safe = f"abs({expr}) >= 1e-7 AND abs({expr}) < 1e16 OR {expr} = 0 OR abs({expr}) >= double('inf')"
    return f"if({is_cast_safe} OR {expr} IS NULL, string({expr}), {unpadded})"


def _value_to_string_sql(expr: str, data_type: str) -> str:
    if data_type == "double":
        return double_to_string_sql(expr)
    return f"string({to_utc_sql(expr) if data_type == 'timestamp' else expr})"


def superkey(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return the hex SHA-1 of `columns` as strings, concatenated without a separator and skipping nulls."""
    dtypes = dict(rows.dtypes)
    string_exprs = [
        _value_to_string_sql(quoted(name), dtypes[name]) for name in columns
    ]
    return F.expr(f"sha1(concat_ws('', {', '.join(string_exprs)}))")


def row_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a hex SHA-256 key that two rows share only if they are equal in all `columns`.

    String and binary values are length-prefixed so they cannot be mistaken for a null or a column boundary.
    """
    dtypes = dict(rows.dtypes)
    key_parts = []
    for name in columns:
        expr = quoted(name)
        if dtypes[name] in ("string", "binary"):
            key_parts += [
                f"string(coalesce(octet_length({expr}), -1))",
                f"string({expr})",
            ]
        else:
            # Normalize -0.0 to 0.0: they compare equal, so they must produce the same key.
            normalized = (
                f"({expr} + 0)" if dtypes[name] in ("double", "float") else expr
            )
            key_parts.append(
                f"coalesce({_value_to_string_sql(normalized, dtypes[name])}, '')"
            )
    return F.expr(f"sha2(concat_ws('|', {', '.join(key_parts)}), 256)")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of `columns`. Null indicators are included because xxhash64 skips nulls."""
    exprs = [quoted(name) for name in columns]
    return F.expr(
        f"xxhash64({', '.join([str(seed), *exprs, *[f'isnull({expr})' for expr in exprs]])})"
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two independent row hashes, aliased as in ROW_FINGERPRINT. The order of `columns` has no effect.

    Across a trillion distinct rows, the probability of any collision on both hashes is about 1 in 10**15.
    """
    return [
        row_hash(sorted(columns), seed).alias(name)
        for seed, name in enumerate(ROW_FINGERPRINT)
    ]
