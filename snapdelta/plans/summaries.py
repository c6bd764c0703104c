"""A consumer-side materialized summary of a table, refreshed incrementally from the published diffs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import SOURCE
from snapdelta.errors import StoreError
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.grouping import distinct_rows
from snapdelta.operators.skew import null_safe_join
from snapdelta.sources.filesystem import RecordLog, StoragePath
from snapdelta.sources.store import TableStore

REFRESHED_COL = "refreshed"


class StoredSummary:
    """Materializes `aggregates` in `folder`, over distinct rows grouped by source and the first layout's buckets."""

    def __init__(self, store: TableStore, folder: str, aggregates: Sequence[Column]):
        self._store, self._aggregates = store, aggregates
        self._layout = store.table.layouts[0]
        self._bucket = [SOURCE, *self._layout.bucket_names]
        self._root = StoragePath(store.spark, folder)
        self._commits = RecordLog(self._root / "commits")

    def stamp(self) -> str | None:
        """Return the timestamp of the version that the summary reflects, or None before the first refresh."""
        return next((commit["stamp"] for commit in self._commits.last()), None)

    def read(self) -> DataFrame:
        """Read the summary. The `refreshed` column flags the rows computed by the latest refresh."""
        for commit in self._commits.last():
            return self._store.spark.read.parquet(str(self._root / commit["folder"]))
        raise StoreError(f"no summary has been stored in {self._root}")

    def refresh(self) -> None:
        """Refresh the summary to the current version. This is a no-op if it is already up to date.

        Only the chunks of buckets affected by the diffs are read; the other summary rows are carried over.
        Affected buckets are fully recomputed, so aggregates such as max do not need to support retraction.
        The first refresh, and any that spans a schema change, is a full refresh.
        """
        store = self._store
        last_stamp = self.stamp()
        current = self._store.version()
        if last_stamp == current.stamp:
            return
        newer_versions = store.versions_after(last_stamp) if last_stamp else []
        if newer_versions and not any(
            version.schema_change for version in newer_versions
        ):
            diff_chunks = store.manifests(
                {version.stamp: version.diff_part() for version in newer_versions}
            )
            affected = diff_chunks.select(*self._bucket).distinct()
            chunks = null_safe_join(
                store.manifest(current.stamp, self._layout.name),
                affected,
                self._bucket,
                "left_semi",
            )
            unchanged = null_safe_join(
                self.read(), affected, self._bucket, "left_anti"
            ).withColumn(REFRESHED_COL, F.lit(False))
            summary = self._summarise(
                store.read_chunks(chunks, self._layout, current.schema)
            ).unionByName(unchanged)
        else:
            summary = self._summarise(store.read(current.stamp, self._layout.name))
        folder = f"data/{uuid.uuid4().hex}"
        summary.write.parquet(str(self._root / folder))
        self._commits.append({"stamp": current.stamp, "folder": folder})

    def _summarise(self, rows: DataFrame) -> DataFrame:
        summary = (
            assign_buckets(distinct_rows(rows), self._layout)
            .groupBy(*self._bucket)
            .agg(*self._aggregates)
        )
        return summary.withColumn(REFRESHED_COL, F.lit(True))
