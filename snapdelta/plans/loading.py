"""Load landed CSV files and track the outcome of every file and record."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import SOURCE
from snapdelta.operators.chunks import is_null_or_nan, has_missing_key
from snapdelta.operators.projection import to_published
from snapdelta.scratch import staged
from snapdelta.session import collect_metadata, run_concurrently
from snapdelta.sources.csv_headers import header_status
from snapdelta.sources.csv_records import (
    BAD_COLUMN,
    REASON,
    get_valid_records,
    validate_records,
    get_quarantined_records,
)
from snapdelta.sources.csv_text import LINE, LINE_NO, N_RECORDS, CsvText
from snapdelta.spec import Table

log = logging.getLogger(__name__)

MAX_SOURCES = 10_000


def load_records(
    text: CsvText, table: Table, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Run `validate_records` with the table's expected header and project the fields to the published schema."""
    return to_published(
        validate_records(text, table.fields, passthrough_cols),
        table,
        [*passthrough_cols, LINE_NO, REASON, BAD_COLUMN, LINE],
    )


def build_file_ledger(
    text: CsvText, validated_records: DataFrame, table: Table, file_keys: Sequence[str]
) -> DataFrame:
    """Return one row per file, keyed by `file_keys`, with its `status` (loaded, rejected or empty) and record counts."""
    header_check = header_status(table.header)
    status = (
        F.when(header_check == "ok", "loaded")
        .when(header_check == "empty", "empty")
        .otherwise("rejected")
    )
    counts = validated_records.groupBy(*file_keys).agg(
        F.count_if(F.col(REASON).isNull()).alias("n_loaded"),
        F.count(REASON).alias("n_malformed"),
    )
    files = text.files.select(*file_keys, status.alias("status"))
    return files.join(counts, list(file_keys), "left").fillna(
        0, ["n_loaded", "n_malformed"]
    )


def write_with_quarantine(
    validated_records: DataFrame, accepted_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write valid and invalid records to separate folders, parsing them once, and return the quarantined records."""
    spark = validated_records.sparkSession
    with staged(validated_records) as records:
        valid = get_valid_records(records)
        quarantined = get_quarantined_records(records)
        run_concurrently(
            spark,
            [
                lambda: valid.write.parquet(accepted_folder),
                lambda: quarantined.write.parquet(quarantine_folder),
            ],
        )
    return spark.read.schema(quarantined.schema).parquet(quarantine_folder)


def quarantine_null_keys(
    rows: DataFrame, keys: Sequence[str], group_cols: Sequence[str], folder: str
) -> DataFrame:
    """Write rows with all keys present to `folder/outcome=kept` and the rest to `folder/outcome=dropped`.

    Returns counts of the written rows by `group_cols`: `n_rows`, `n_kept`, `n_dropped` and `n_no_<key>` for each key.
    """
    spark = rows.sparkSession
    is_missing_key = has_missing_key(rows, keys)
    rows_by_outcome = {
        "kept": rows.filter(~is_missing_key),
        "dropped": rows.filter(is_missing_key),
    }
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{folder}/outcome={outcome}")
            for outcome, df in rows_by_outcome.items()
        ],
    )
    written_rows = spark.read.schema(rows.schema).parquet(folder)
    return written_rows.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in rows_by_outcome
        ],
        *[
            F.count_if(is_null_or_nan(written_rows, key)).alias(f"n_no_{key}")
            for key in keys
        ],
    )


def list_sources(landed_files: DataFrame) -> list[str]:
    """Return the sorted, distinct source names in a DataFrame of landed files."""
    return sorted(
        name
        for (name,) in collect_metadata(
            landed_files.select(SOURCE).distinct(), MAX_SOURCES, "sources"
        )
    )


def count_files_and_rows(text: CsvText) -> tuple[int, int]:
    """Count files and records in a single pass, including records that would fail to load."""
    return tuple(
        text.files.agg(F.count("*"), F.coalesce(F.sum(N_RECORDS), F.lit(0))).first()
    )


@dataclass(frozen=True)
class SourceReadStats:
    """File count, row count and read duration for one source."""

    source: str
    n_files: int
    n_rows: int
    seconds: float


def check_sources(
    spark: SparkSession, source_readers: Mapping[str, Callable[[], CsvText]]
) -> list[SourceReadStats]:
    """Read the sources concurrently, logging each source's counts and duration and the total elapsed time."""

    def collect_stats(source: str) -> SourceReadStats:
        source_start = time.perf_counter()
        stats = SourceReadStats(
            source,
            *count_files_and_rows(source_readers[source]()),
            time.perf_counter() - source_start,
        )
        log.info("%s: %d files, %d rows, %.2f s", *astuple(stats))
        return stats

    overall_start = time.perf_counter()
    source_stats = run_concurrently(
        spark, [partial(collect_stats, source) for source in source_readers]
    )
    log.info(
        "read %d sources in %.2f s",
        len(source_stats),
        time.perf_counter() - overall_start,
    )
    return source_stats
