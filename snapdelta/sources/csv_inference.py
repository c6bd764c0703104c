"""Column type inference over every record of a source, and per-file type drift detection.

Each value is mapped to a bitmask of the types it can be cast to. A bitwise AND over a column gives the
types compatible with all of its values, and supports map-side partial aggregation just like a count.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ID
from snapdelta.functions.csv_fields import FIELD_TYPES, has_value, cast_field
from snapdelta.scratch import checkpoint
from snapdelta.sources.csv_records import TEXTS

POSITION = "position"


def _type_name(rank: Column) -> Column:
    return F.get(F.lit(list(FIELD_TYPES)), rank)


def _infer_type_ranks(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return counts and `_rank`, the FIELD_TYPES index of the first compatible type, per scope and position."""
    text = F.col("_text")
    bits = [
        cast_field(text, name).isNotNull().cast("int") * 2**rank
        for rank, name in enumerate(FIELD_TYPES)
    ]
    bitmask = F.coalesce(
        F.bit_and(F.when(has_value(text), reduce(add, bits))),
        F.lit(2 ** FIELD_TYPES.index("string")),
    )
    trailing_zeros = F.bit_count(bitmask.bitwiseAND(-bitmask) - 1)
    return (
        df.select(*scope, F.posexplode(TEXTS).alias("_place", "_text"))
        .groupBy(*scope, (F.col("_place") + 1).alias(POSITION))
        .agg(
            trailing_zeros.alias("_rank"),
            F.count_if(has_value(text)).alias("n_values"),
            F.count_if(~has_value(text)).alias("n_nulls"),
        )
    )


def infer_types(df: DataFrame, n_fields: int) -> DataFrame:
    """Return the `inferred_type`, `n_values` and `n_nulls` for each field `position` from 1 to `n_fields`.

    The type is the first of int, bigint, double, date, timestamp and boolean that is valid for all values, else string.
    """
    positions = df.sparkSession.range(1, n_fields + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(POSITION)
    )
    return (
        positions.join(_infer_type_ranks(df, []), POSITION, "left")
        .select(
            POSITION,
            _type_name(F.col("_rank")).alias("inferred_type"),
            "n_values",
            "n_nulls",
        )
        .fillna({"inferred_type": "string", "n_values": 0, "n_nulls": 0})
    )


def type_drift(df: DataFrame) -> DataFrame:
    """Return the files and positions whose `file_type` differs from `usual_type`, the most common type across files."""
    file_types_df = checkpoint(
        _infer_type_ranks(df, [FILE_ID]).filter(F.col("n_values") > 0)
    )
    # One row per source column, so the broadcast size is bounded by the schema.
    mode_types_df = file_types_df.groupBy(POSITION).agg(
        F.mode("_rank", deterministic=True).alias("_usual")
    )
    return (
        file_types_df.join(F.broadcast(mode_types_df), POSITION)
        .filter(F.col("_rank") != F.col("_usual"))
        .select(
            FILE_ID,
            POSITION,
            _type_name(F.col("_rank")).alias("file_type"),
            _type_name(F.col("_usual")).alias("usual_type"),
            "n_values",
        )
    )
