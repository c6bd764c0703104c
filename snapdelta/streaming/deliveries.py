"""Streaming jobs that aggregate and deduplicate incoming delivery rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapdelta.columns import NUM_ROWS
from snapdelta.functions.hashing import row_key
from snapdelta.functions.names import quoted
from snapdelta.layout import Layout
from snapdelta.operators.chunks import label_aggregates, assign_buckets
from snapdelta.streaming.base import RunningAggregate, StreamingJob, deduplicate_stream


class StreamingManifest(RunningAggregate):
    """Incrementally maintains each bucket's `num_rows` and labels. The state is one row per bucket."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout, scope: Sequence[str]
    ):
        super().__init__(spark, folder, [*scope, *layout.bucket_names])
        self.layout = layout

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Build the stream writer. `rows` must contain the scope columns and the layout's keys."""
        label = F.struct(*map(quoted, self.layout.keys))
        aggregates = [
            F.count("*").alias(NUM_ROWS),
            *label_aggregates(self.layout, label, label),
        ]
        return self._store_updates(
            assign_buckets(rows, self.layout).groupBy(*self.key).agg(*aggregates)
        )

    def read(self) -> DataFrame:
        """Return one row per bucket, with `num_rows`, `first_label` and `last_label`."""
        return self._stored_groups()


class DeduplicatedFeed(StreamingJob):
    """Appends each distinct row exactly once, even if it is redelivered. The state is 32 bytes per distinct row."""

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Build the stream writer, deduplicating on all columns of `rows`."""
        keyed_df = rows.withColumn("_row_key", F.unhex(row_key(rows, rows.columns)))
        deduplicated_df = deduplicate_stream(keyed_df, "_row_key").drop("_row_key")
        return (
            self._writer(deduplicated_df)
            .format("parquet")
            .option("path", f"{self.folder}/rows")
        )

    def read(self) -> DataFrame:
        """Read all rows that the feed has emitted."""
        return self.spark.read.parquet(f"{self.folder}/rows")
