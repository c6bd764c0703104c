"""Header validation reports for landed CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.names import clean_name_column
from snapdelta.sources.csv_text import HEADER


def header_status(expected_header: Sequence[str]) -> Column:
    """Classify a file's header as 'empty' (no lines), 'ok', 'reordered' (only the order differs) or 'changed'."""
    header = F.col(HEADER)
    expected = F.lit(list(expected_header))
    return (
        F.when(header.isNull(), "empty")
        .when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )


def check_headers(
    files_df: DataFrame, expected_header: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return each file's header `status`, with its pipe-delimited `missing_names` and `extra_names`."""
    expected = F.lit(list(expected_header))

    def join_names(names: Column) -> Column:
        return F.coalesce(F.array_join(names, "|"), F.lit(""))

    return files_df.select(
        *keep_cols,
        header_status(expected_header).alias("status"),
        join_names(F.array_except(expected, F.col(HEADER))).alias("missing_names"),
        join_names(
            F.filter(HEADER, lambda name: ~F.array_contains(expected, name))
        ).alias("extra_names"),
    )


def find_header_collisions(files_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each header name (`raw_name`) with its `clean_name`, file count (`n_files`) and `n_clashing_files`.

    `n_clashing_files` counts the files in which another header field normalizes to the same name. Files are first
    grouped by header, so each distinct header is checked only once.
    """
    headers = files_df.groupBy(*scope, F.array_remove(HEADER, "").alias("_names")).agg(
        F.count("*").alias("n_files")
    )
    num_matches = F.size(
        F.filter("_names", lambda name: clean_name_column(name) == F.col("clean_name"))
    )
    return (
        headers.withColumn("raw_name", F.explode(F.array_distinct("_names")))
        .withColumn("clean_name", clean_name_column(F.col("raw_name")))
        .groupBy(*scope, "raw_name", "clean_name")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum(F.when(num_matches > 1, F.col("n_files")).otherwise(0)).alias(
                "n_clashing_files"
            ),
        )
    )


def most_common_header(files_df: DataFrame) -> list[str] | None:
    """Return the most common header, breaking ties in ascending order, or None if no file has a header."""
    counts_df = files_df.filter(F.col(HEADER).isNotNull()).groupBy(HEADER).count()
    top_row = counts_df.orderBy(F.desc("count"), HEADER).first()
    return list(top_row[HEADER]) if top_row else None
