"""Merge the CSV files in each folder into one file with a single header."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ID
from snapdelta.scratch import staged
from snapdelta.sources.csv_headers import header_status
from snapdelta.sources.csv_text import LINE, LINE_NO, N_RECORDS, CsvText
from snapdelta.sources.single_files import TARGET, TEXT, write_single_files

FOLDER_COL = "folder"


def merge_folders(
    text: CsvText, expected_header: Sequence[str], output_root: str, report_folder: str
) -> DataFrame:
    """Write `output_root/FOLDER/FOLDER.csv` for every `folder` with a file matching `expected_header`.

    Record lines are copied verbatim, grouped by file and in their original order. The report in `report_folder`
    has one row per CSV file, with a `status` of joined, rejected (header mismatch) or empty. Neither
    `output_root` nor `report_folder` may already exist. Returns the totals for each merged file.
    """
    header_check = header_status(expected_header)
    status = (
        F.when(header_check == "ok", "joined")
        .when(header_check == "empty", "empty")
        .otherwise("rejected")
    )
    text = text.with_columns(status=status)
    is_merged = F.col("status") == "joined"
    with staged(
        text.records.filter(is_merged).select(
            FOLDER_COL, FILE_ID, LINE_NO, F.col(LINE).alias(TEXT)
        )
    ) as lines:
        char_counts = lines.groupBy(FILE_ID).agg(F.sum(F.length(TEXT)).alias("n_chars"))
        files = text.files.select(FOLDER_COL, FILE_ID, "file_name", "status", N_RECORDS)
        report = files.join(char_counts, FILE_ID, "left").fillna(0, ["n_chars"])
        report.write.parquet(report_folder)
        report = report.sparkSession.read.schema(report.schema).parquet(report_folder)

        headers = (
            report.filter(is_merged)
            .select(FOLDER_COL, F.lit(_format_header_line(expected_header)).alias(TEXT))
            .distinct()
        )
        output_lines = lines.unionByName(headers, allowMissingColumns=True).withColumn(
            TARGET, _merged_path()
        )
        write_single_files(
            output_lines, [F.asc_nulls_first(FILE_ID), F.asc(LINE_NO)], output_root
        )

    return (
        report.groupBy(FOLDER_COL, _merged_path().alias("merged_path"))
        .agg(
            F.count_if(is_merged).alias("n_files"),
            F.count_if(F.col("status") == "rejected").alias("n_rejected"),
            *[
                F.sum(F.when(is_merged, F.col(name))).alias(name)
                for name in (N_RECORDS, "n_chars")
            ],
        )
        .filter(F.col("n_files") > 0)
    )


def _format_header_line(names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(names)
    return buffer.getvalue()


def _merged_path() -> Column:
    return F.concat(FOLDER_COL, F.lit("/"), FOLDER_COL, F.lit(".csv"))
