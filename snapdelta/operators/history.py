"""Operators over multiple versions of a table, identified by `version_ts`.

Versions are compared in a single shuffle that builds a bitmap per distinct row, with one bit set for each
version containing it. Diffs and validity ranges are then derived from each row's bitmap.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import VERSION
from snapdelta.functions.names import quoted
from snapdelta.functions.stamps import stamp_at
from snapdelta.operators.diff import action_code
from snapdelta.operators.grouping import group_rows
from snapdelta.operators.skew import Measure
from snapdelta.session import collect_metadata

IS_PRESENT_COL = "is_present"
WAS_PRESENT_COL = "was_present"

MAX_VERSIONS = 100_000

_WORD_BITS = 64


def list_versions(rows: DataFrame) -> list[str]:
    """Return the distinct version timestamps, oldest first. Collects one value per version regardless of its size."""
    version_rows = collect_metadata(
        rows.select(VERSION).distinct(), MAX_VERSIONS, "versions"
    )
    return sorted(row[VERSION] for row in version_rows)


def filter_latest_version(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest version, using a filter that allows file pruning."""
    return rows.filter(F.col(VERSION).isin(list_versions(rows)[-1:]))


def version_array(stamps: Sequence[str]) -> Column:
    """Return `stamps` as an array column, adding a single literal to the query plan regardless of length."""
    return F.from_json(F.lit(json.dumps(list(stamps))), "array<string>")


def version_number(stamps: Sequence[str]) -> Column:
    """Return the 1-based position of a row's version in `stamps`."""
    return F.array_position(version_array(stamps), F.col(VERSION)).cast("int")


def _version_at(stamps: Sequence[str], version_num: Column) -> Column:
    return F.get(version_array(stamps), version_num - 1)


def _value_columns(rows: DataFrame) -> list[str]:
    return [quoted(name) for name in rows.columns if name != VERSION]


def _words(stamps: Sequence[str]) -> range:
    """Return the bitmap word indices needed for one bit per version plus an unset sentinel bit at each end."""
    return range((len(stamps) + 1) // _WORD_BITS + 1)


def _with_version_number(rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Add each row's version `_number` by binary search over the sorted `stamps`; null if not found."""
    versions = version_array(stamps)
    version_num = F.col("_number")
    rows = rows.withColumn("_number", F.lit(0))
    for stride in [1 << power for power in reversed(range(len(stamps).bit_length()))]:
        can_advance = F.get(versions, version_num + (stride - 1)) <= F.col(VERSION)
        rows = rows.withColumn(
            "_number", F.when(can_advance, version_num + stride).otherwise(version_num)
        )
    return rows.withColumn(
        "_number",
        F.when(F.get(versions, version_num - 1) == F.col(VERSION), version_num),
    )


def _with_version_bitmap(rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Return each distinct row with `_bits`, a bitmap of the versions containing it, indexed by version number."""
    bit_mask_sql = f"shiftleft(1L, _number % {_WORD_BITS})"
    word_measures = {
        f"_bits_{index}": Measure(
            F.bit_or,
            F.expr(f"if(_number div {_WORD_BITS} = {index}, {bit_mask_sql}, 0)"),
        )
        for index in _words(stamps)
    }
    grouped_df = group_rows(
        _with_version_number(rows, stamps),
        [name for name in rows.columns if name != VERSION],
        **word_measures,
    )
    return grouped_df.select(
        *_value_columns(rows), F.array(*word_measures).alias("_bits")
    )


def transitions(
    rows: DataFrame, stamps: Sequence[str], changes_only: bool = False
) -> DataFrame:
    """Emit each distinct row once per version if it is present in that version or the previous one.

    The output includes `version_ts` and the flags `is_present` (this version) and `was_present` (previous version).
    With `changes_only`, only versions where the flags differ are emitted. Bitmap words (64 versions each)
    that would produce no output are skipped entirely.
    """
    current_bits = F.col("_now")
    previous_bits = F.col("_earlier")
    carry = F.shiftrightunsigned(
        F.coalesce(F.get("_bits", F.col("_word") - 1), F.lit(0)), _WORD_BITS - 1
    )
    output_mask = (
        current_bits.bitwiseXOR(previous_bits)
        if changes_only
        else current_bits.bitwiseOR(previous_bits)
    )

    def is_bit_set(word: Column) -> Column:
        return F.getbit(word, F.col("_bit")) == 1

    return (
        _with_version_bitmap(rows, stamps)
        .select("*", F.posexplode("_bits").alias("_word", "_now"))
        .withColumn("_earlier", F.shiftleft(current_bits, 1).bitwiseOR(carry))
        .filter(output_mask != 0)
        .withColumn(
            "_bit",
            F.explode(F.sequence(F.lit(0), F.lit(min(len(stamps), _WORD_BITS - 1)))),
        )
        .withColumn("_number", F.col("_word") * _WORD_BITS + F.col("_bit"))
        .filter(is_bit_set(output_mask) & (F.col("_number") <= len(stamps)))
        .withColumns(
            {
                IS_PRESENT_COL: is_bit_set(current_bits),
                WAS_PRESENT_COL: is_bit_set(previous_bits),
            }
        )
        .withColumn(VERSION, _version_at(stamps, F.col("_number")))
    )


def build_change_feed(
    rows: DataFrame, stamps: Sequence[str], from_empty: bool = False
) -> DataFrame:
    """Diff each version against the previous one, returning `version_ts`, the row and its `action_code`.

    `stamps` must list all versions in order, including empty ones. With `from_empty`, the rows of the first
    version are emitted as additions; otherwise that version has no diff.
    """
    changes_df = transitions(rows, stamps, changes_only=True)
    feed_df = changes_df.filter(F.col("_number") >= (1 if from_empty else 2))
    return feed_df.select(
        VERSION, *_value_columns(rows), action_code(F.col(IS_PRESENT_COL))
    )


def build_validity_history(rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 style history: one record per distinct row and run of consecutive versions containing it.

    `valid_from` is the run's first version; `valid_to` is the first version after the run, or null if there is none.
    """
    bit_strings = [
        F.reverse(F.lpad(F.bin(F.get("_bits", index)), _WORD_BITS, "0"))
        for index in _words(stamps)
    ]
    next_unset_bit = (
        F.position(F.lit("0"), F.concat(*bit_strings), F.col("_number") + 1) - 1
    )
    run_starts_df = transitions(rows, stamps, changes_only=True).filter(IS_PRESENT_COL)
    valid_to = _version_at(stamps, next_unset_bit).alias("valid_to")
    return run_starts_df.select(
        *_value_columns(rows), F.col(VERSION).alias("valid_from"), valid_to
    )


def rows_as_of(
    rows: DataFrame, stamps: Sequence[str], as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return a point-in-time snapshot for each of `as_of_times` (UTC), with that time in `as_of`.

    A time before all `stamps` yields no rows. Only versions in effect at a requested time are read.
    """
    version_by_time = {}
    for as_of in as_of_times:
        if published_stamps := [stamp for stamp in stamps if stamp <= stamp_at(as_of)]:
            version_by_time[as_of.isoformat()] = max(published_stamps)
    as_of_exprs = [
        F.when(F.col(VERSION) == stamp, as_of)
        for as_of, stamp in version_by_time.items()
    ]
    return (
        rows.filter(F.col(VERSION).isin(sorted(set(version_by_time.values()))))
        .withColumn(
            "as_of", F.explode(F.array(*as_of_exprs).cast("array<timestamp_ntz>"))
        )
        .filter(F.col("as_of").isNotNull())
    )
