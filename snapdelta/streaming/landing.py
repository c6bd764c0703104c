"""Streaming jobs that ingest incoming CSV files. The input stream has one row per file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapdelta.columns import CONTENT, FILE_ID, SOURCE, VERSION
from snapdelta.functions.stamps import format_stamp
from snapdelta.plans.loading import build_file_ledger, load_records
from snapdelta.scratch import staged
from snapdelta.session import run_concurrently
from snapdelta.sources.batch_table import BatchTable
from snapdelta.sources.csv_records import get_valid_records, get_quarantined_records
from snapdelta.sources.csv_text import CsvText, is_csv_file
from snapdelta.sources.readers import escape_glob
from snapdelta.spec import Table
from snapdelta.streaming.base import RunningAggregate, StreamingJob


class CsvLoader(StreamingJob):
    """Loads each file exactly once, writing valid records to `rows`, invalid ones to `quarantine`, and a ledger entry.

    `keep` lists the file-level columns to include in the outputs. The ledger is committed last, so once a file
    appears in it, all of that file's rows are readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        keep: Sequence[str] = (FILE_ID,),
    ):
        super().__init__(spark, folder)
        self.table = table
        self.keep = list(keep)
        self.rows = BatchTable(spark, f"{folder}/rows")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._ledger = BatchTable(spark, f"{folder}/ledger")

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The input needs `file_name`, `content` and the `keep` columns, or just `path`."""
        return self._for_each_batch(files_df, self._load)

    def read(self) -> DataFrame:
        """Return the ledger of loaded files; see `build_file_ledger`."""
        return self._ledger.read()

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        if self._ledger.holds(batch_id):
            return
        if CONTENT in files_df.columns:
            csv_text = CsvText.from_contents(files_df)
        else:
            csv_text = CsvText.from_path(
                self.spark,
                [escape_glob(path) for (path,) in files_df.select("path").collect()],
            )
        with staged(load_records(csv_text, self.table, self.keep)) as records_df:
            outputs = [
                (self.rows, get_valid_records(records_df)),
                (self.quarantine, get_quarantined_records(records_df)),
            ]
            run_concurrently(
                files_df.sparkSession,
                [partial(table.merge, batch_id, df) for table, df in outputs],
            )
            self._ledger.merge(
                batch_id, build_file_ledger(csv_text, records_df, self.table, self.keep)
            )


class UploadSessionizer(RunningAggregate):
    """Groups each source's files into upload sessions, which close after more than `gap_minutes` of inactivity.

    A session window would shuffle all files of a source to one task and rewrite every session in every batch.
    Instead, the stream aggregates over tumbling windows of `gap_minutes`. Files in one window always share a
    session, so reads only merge adjacent windows, and the number of windows is bounded by the time range.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder, [SOURCE, "slot"])
        self.gap_minutes = gap_minutes

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The input needs `source`, `file_name`, `landed_at` and `content`."""
        windowed_df = (
            files_df.filter(is_csv_file())
            .groupBy(
                SOURCE,
                F.window("landed_at", f"{self.gap_minutes} minutes")["start"].alias(
                    "slot"
                ),
            )
            .agg(
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                F.count("*").alias("n_files"),
                F.sum(F.octet_length("content")).alias("n_bytes"),
            )
        )
        return self._store_updates(windowed_df)

    def read(self) -> DataFrame:
        """Return one row per session with `first_landed`, `last_landed`, `n_files`, `n_bytes` and `version_ts`."""
        source_window = Window.partitionBy(SOURCE).orderBy("slot")
        session_expiry = F.lag("last_landed").over(source_window) + F.make_dt_interval(
            mins=F.lit(self.gap_minutes)
        )
        return (
            self._stored_groups()
            .withColumn("_after_pause", F.col("first_landed") > session_expiry)
            .withColumn("_delivery", F.count_if("_after_pause").over(source_window))
            .groupBy(SOURCE, "_delivery")
            .agg(
                F.min("first_landed").alias("first_landed"),
                F.max("last_landed").alias("last_landed"),
                *[F.sum(name).alias(name) for name in ("n_files", "n_bytes")],
            )
            .withColumn(VERSION, format_stamp(F.col("last_landed")))
            .drop("_delivery")
        )
