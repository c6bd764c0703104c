"""Read landed CSV files as lines of text, each with its file's header and its line number.

Lines end in LF or CRLF, and empty lines are skipped. A file's first line is its header, unless the file is
marked as headerless; each remaining line is one record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.columns import CONTENT, FILE_ID
from snapdelta.functions.csv_fields import split_fields
from snapdelta.operators.skew import can_broadcast
from snapdelta.scratch import materialize_and_count
from snapdelta.sources.text_files import SCANNED_PATH, TextFiles, scan_text_files

HEADER = "header"
LINE_NO = "line_no"
LINE = "line"
N_RECORDS = "n_records"

CSV_SUFFIX = ".csv"
CSV_GLOB = f"*{CSV_SUFFIX}"

_BYTE_ORDER_MARK_BYTES = 3


def is_csv_file() -> Column:
    """Return whether `file_name` has the CSV extension, which excludes notes and partial uploads."""
    return F.col("file_name").endswith(CSV_SUFFIX)


def split_lines(content: Column) -> Column:
    """Split file content into lines, keeping empty lines and removing line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def first_non_empty_line(content: Column) -> Column:
    """Return a file's first non-empty line, or null if there is none."""
    return F.nullif(
        F.regexp_extract(content, r"^(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1), F.lit("")
    )


def _parse_header(first_line: Column) -> Column:
    return F.when(F.col("has_header"), split_fields(first_line, F.col("delimiter")))


def _record_count(non_empty_count: Column) -> Column:
    return (
        F.greatest(non_empty_count - F.col("has_header").cast("int"), F.lit(0))
        .cast("bigint")
        .alias(N_RECORDS)
    )


@dataclass(frozen=True)
class _TableBackedFiles:
    """Files stored in a table: `described` has one row per file, including its content."""

    described: DataFrame

    def files(self) -> DataFrame:
        non_empty_count = F.size(F.array_remove(split_lines(F.col(CONTENT)), ""))
        return self.described.select("*", _record_count(non_empty_count)).drop(CONTENT)

    def records(self) -> DataFrame:
        metadata_cols = [name for name in self.described.columns if name != CONTENT]
        leading_newlines = F.regexp_count(
            F.regexp_extract(CONTENT, r"^(?:\r?\n)*+", 0), F.lit("\n")
        )
        return (
            self.described.withColumn(
                "_header_index",
                F.when(F.col("has_header"), leading_newlines).otherwise(-1),
            )
            .select(
                *metadata_cols,
                "_header_index",
                F.posexplode(split_lines(F.col(CONTENT))).alias("_index", LINE),
            )
            .filter(f"_index > _header_index AND {LINE} <> ''")
            .selectExpr(*metadata_cols, f"_index + 1L AS {LINE_NO}", LINE)
        )


@dataclass(frozen=True)
class _PathBackedFiles:
    """Files read in blocks: `described` has a metadata row for each of `num_blocks` blocks, and `lines` one per line.

    An initial scan counts the lines in each block and finds the headers. Lines are not materialized or sorted
    across blocks.
    """

    described: DataFrame
    num_blocks: int
    lines: DataFrame

    _INDEX = (SCANNED_PATH, "_block", "_shift", "_first_record", "_unended", "_filled")

    @classmethod
    def of(cls, text_files: TextFiles, dialect: dict[str, Column]) -> _PathBackedFiles:
        is_non_empty = ~F.col("value").isin("", "\r")
        block_stats_df = text_files.lines.groupBy(SCANNED_PATH, "_block").agg(
            F.count("*").alias("_lines"),
            F.count_if(is_non_empty).alias("_filled"),
            F.sum(F.octet_length("value") + 1).alias("_bytes"),
            F.min("_id").alias("_start"),
            F.min(F.when(is_non_empty, F.struct("_id", "value"))).alias("_opening"),
            (F.max(F.when(F.col("value") == "\r", F.col("_id"))) == F.max("_id")).alias(
                "_ends_in_return"
            ),
        )
        by_file = Window.partitionBy(FILE_ID)
        # IDs are consecutive within a block, so a per-block offset converts them to line numbers.
        offset = (
            F.sum("_lines").over(by_file.orderBy("_block"))
            - F.col("_lines")
            - F.col("_start")
            + 1
        )
        # The scan strips line feeds and any byte order mark. If one line feed too many was counted, the last line is
        # unterminated, and a trailing carriage return is part of its data.
        no_final_lf = (F.sum("_bytes").over(by_file) - F.col("size_bytes")).isin(
            1, 1 - _BYTE_ORDER_MARK_BYTES
        )
        ends_in_lone_cr = F.col("_ends_in_return") & F.expr(
            "_unended = _start + _shift + _lines - 1"
        )
        block_first_line = F.coalesce(
            F.when(
                F.isnotnull("_opening"),
                F.col("_opening").withField("_id", F.expr("_opening._id + _shift")),
            ),
            F.when(
                ends_in_lone_cr,
                F.struct(F.col("_unended").alias("_id"), F.lit("\r").alias("value")),
            ),
        )
        segments = F.split(FILE_ID, "/")
        first_line = F.col("_first")
        metadata_df = (
            text_files.listing.join(block_stats_df, SCANNED_PATH, "left")
            .withColumns(
                {
                    "_shift": offset,
                    "_unended": F.when(no_final_lf, F.sum("_lines").over(by_file)),
                    **dialect,
                }
            )
            .withColumn(
                "_filled",
                F.sum(F.col("_filled") + F.when(ends_in_lone_cr, 1).otherwise(0)).over(
                    by_file
                ),
            )
            .withColumn("_first", F.min(block_first_line).over(by_file))
            .withColumn(
                HEADER,
                _parse_header(
                    _strip_line_ending(first_line["value"], first_line["_id"])
                ),
            )
            .withColumn(
                "_first_record", first_line["_id"] + F.col("has_header").cast("int")
            )
            .withColumns(
                {
                    "folder": F.element_at(segments, -2),
                    "file_name": F.element_at(segments, -1),
                }
            )
            .select(FILE_ID, "folder", "file_name", *dialect, HEADER, *cls._INDEX)
        )
        return cls(*materialize_and_count(metadata_df), text_files.lines)

    def files(self) -> DataFrame:
        first_blocks_df = self.described.filter("coalesce(_block, 0) = 0")
        return first_blocks_df.select("*", _record_count(F.col("_filled"))).drop(
            *self._INDEX
        )

    def records(self) -> DataFrame:
        # Each block row includes the header, which makes it about ten times the size of a key-only row.
        blocks_df = (
            F.broadcast(self.described)
            if can_broadcast(10 * self.num_blocks)
            else self.described
        )
        return (
            blocks_df.join(self.lines, [SCANNED_PATH, "_block"])
            .withColumn(LINE_NO, F.col("_id") + F.col("_shift"))
            .withColumn(LINE, _strip_line_ending(F.col("value"), F.col(LINE_NO)))
            .filter(f"{LINE_NO} >= _first_record AND {LINE} <> ''")
            .drop(*self._INDEX, "_id", "value")
        )


def _strip_line_ending(line: Column, line_no: Column) -> Column:
    is_crlf = line.endswith("\r") & ~line_no.eqNullSafe(F.col("_unended"))
    return F.when(is_crlf, F.left(line, F.length(line) - 1)).otherwise(line)


@dataclass(frozen=True)
class CsvText:
    """A set of CSV files, exposed as the `files` and `records` DataFrames."""

    _parts: tuple[_TableBackedFiles | _PathBackedFiles, ...]

    @classmethod
    def from_contents(cls, landed_df: DataFrame) -> CsvText:
        """Load CSV files from a table with `file_id`, `file_name` and the whole file in `content`.

        Files default to comma-separated with a header, unless overridden by `delimiter` and `has_header` columns.
        """
        defaults = {"delimiter": F.lit(","), "has_header": F.lit(True)}
        dialect = {
            name: value
            for name, value in defaults.items()
            if name not in landed_df.columns
        }
        files = landed_df.filter(is_csv_file()).withColumns(dialect)
        return cls(
            (
                _TableBackedFiles(
                    files.withColumn(
                        HEADER, _parse_header(first_non_empty_line(F.col(CONTENT)))
                    )
                ),
            )
        )

    @classmethod
    def from_path(
        cls,
        spark: SparkSession,
        paths: str | Sequence[str],
        delimiter: str = ",",
        has_header: bool = True,
    ) -> CsvText:
        """Recursively load every *.csv file from the given files, directories or globs, regardless of size or name.

        `file_id` is the path, `file_name` its last segment and `folder` the name of the parent directory.
        """
        scan = scan_text_files(
            spark, [paths] if isinstance(paths, str) else paths, CSV_SUFFIX
        )
        return cls(
            (
                _PathBackedFiles.of(
                    scan,
                    {"delimiter": F.lit(delimiter), "has_header": F.lit(has_header)},
                ),
            )
        )

    @property
    def files(self) -> DataFrame:
        """One row per file: `file_id`, `delimiter`, `has_header`, `header`, `n_records` and any other metadata.

        `header` is an array of column names, or null if the file has no header.
        """
        return reduce(DataFrame.unionByName, [part.files() for part in self._parts])

    @property
    def records(self) -> DataFrame:
        """One row per record: the file metadata columns, `line_no` and `line`."""
        return reduce(DataFrame.unionByName, [part.records() for part in self._parts])

    def with_columns(self, **columns: Column) -> CsvText:
        """Add file metadata columns, such as the source. The expressions are evaluated per file."""
        return CsvText(
            tuple(
                replace(part, described=part.described.withColumns(columns))
                for part in self._parts
            )
        )

    def union(self, other: CsvText) -> CsvText:
        """Return the union of two file sets, which must have the same metadata columns."""
        return CsvText(self._parts + other._parts)
