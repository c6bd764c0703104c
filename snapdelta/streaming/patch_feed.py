"""Streaming jobs for a patch feed with late, out-of-order and duplicate events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapdelta.columns import ACTION, SOURCE, VERSION
from snapdelta.operators.diff import action_counts
from snapdelta.operators.patches import PATCH_ID_COL, apply_chain, deciding_patches
from snapdelta.sources.batch_table import BatchTable
from snapdelta.streaming.base import RunningAggregate, StreamingJob, deduplicate_stream


class PatchedMirror(StreamingJob):
    """Maintains a replica of a table's `columns` from the patch feed.

    The replica is stored as a base snapshot plus the winning patch for every row ever patched. Each batch is merged
    into the patch table only, so its cost is independent of the snapshot size. Deletes are retained as tombstones,
    which prevents an older, late-arriving insert from restoring a deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        super().__init__(spark, folder)
        self.columns = list(columns)
        self._base = BatchTable(spark, f"{folder}/base")
        self._patches = BatchTable(
            spark, f"{folder}/patches", partial(deciding_patches, columns=self.columns)
        )

    def start_from(self, base_df: DataFrame) -> None:
        """Store the base snapshot that patches are applied to. Subsequent calls are no-ops."""
        self._base.merge("base", base_df.select(*self.columns))

    def writer(self, patches_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The input needs the replica's columns, `action_code` and `version_ts`."""
        stream_df = patches_df.select(*self.columns, ACTION, VERSION)
        return self._for_each_batch(
            stream_df,
            lambda batch_df, batch_id: self._patches.merge(batch_id, batch_df),
        )

    def read(self) -> DataFrame:
        """Return the replica's distinct rows with a `patched_in` column."""
        base_df = self._base.read()
        if not self._patches.folders():
            return apply_chain(
                base_df,
                base_df.withColumns({ACTION: F.lit(0), VERSION: F.lit("0")}).limit(0),
            )
        return apply_chain(base_df, self._patches.read())


class PatchActivity(RunningAggregate):
    """Counts inserts and deletes per source and hourly `sent_at` window, deduplicated by `patch_id`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [SOURCE, "window_start"])

    def writer(self, patches_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. It reads only the patch metadata and the source column."""
        hourly_df = (
            deduplicate_stream(
                patches_df.select(PATCH_ID_COL, SOURCE, "sent_at", ACTION, VERSION),
                PATCH_ID_COL,
            )
            .groupBy(
                SOURCE, F.window("sent_at", "1 hour")["start"].alias("window_start")
            )
            .agg(
                *action_counts(),
                F.min(VERSION).alias("oldest_version"),
                F.max(VERSION).alias("newest_version"),
            )
        )
        return self._store_updates(hourly_df)

    def read(self) -> DataFrame:
        """Return insert and delete counts, `oldest_version` and `newest_version` for each source and hour."""
        return self._stored_groups()
