"""A Parquet table with exactly-once batch appends.

Each batch is written to its own directory and becomes visible only once a commit references that directory.
Partial writes are therefore never read, and replayed batches are detected by batch ID. Appending a batch needs no
directory listing, so it does not slow down as the commit log grows.
"""

import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from snapdelta.errors import StoreError
from snapdelta.sources.filesystem import RecordLog, StoragePath


class BatchTable:
    """A Parquet table stored in `folder` and tracked by a commit log.

    `fold` is an optional compaction function, such as keeping the latest row per key. It must accept its own
    output. With it, batches are appended as they arrive and merged on read, and all directories are compacted into
    one whenever there would be more than `max_folders`. Superseded directories stay on disk for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        max_folders: int = 16,
    ):
        self._spark = spark
        self._root = StoragePath(spark, folder)
        # Each commit records its `batch` ID, its data `folder`, and the number of `live` directories at that commit.
        self._commits = RecordLog(self._root / "commits")
        self._fold = fold
        self._max_folders = max_folders

    def holds(self, batch_id: str | int) -> bool:
        """Return whether a batch with this ID has been committed."""
        return self._marker(batch_id).exists() or any(
            last["batch"] == str(batch_id) for last in self._commits.last()
        )

    def folders(self) -> list[str]:
        """Return the table's live data directories."""
        num_live = sum(last["live"] for last in self._commits.last())
        return [
            str(self._root / commit["folder"])
            for commit in self._commits.last(num_live)
        ]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        folders = self.folders()
        if not folders:
            raise StoreError(f"no batch has been committed to {self._root}")
        rows = self._spark.read.parquet(*folders)
        return self._fold(rows) if self._fold and len(folders) > 1 else rows

    def merge(self, batch_id: str | int, rows: DataFrame) -> None:
        """Add `rows` to the table, unless the batch has already been committed."""
        if self.holds(batch_id):
            return
        num_live = 0
        for last in self._commits.last():
            # The latest batch is detected from its commit record, and every earlier batch from its marker file.
            num_live = last["live"]
            marker = self._marker(last["batch"])
            if not marker.exists():
                marker.create()
        if self._fold and not 0 < num_live < self._max_folders:
            existing_dfs = (
                [self._spark.read.parquet(*self.folders())] if num_live else []
            )
            rows = self._fold(reduce(DataFrame.unionByName, [rows, *existing_dfs]))
            num_live = 0
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(str(self._root / folder))
        self._commits.append(
            {"batch": str(batch_id), "folder": folder, "live": num_live + 1}
        )

    def _marker(self, batch_id: str | int) -> StoragePath:
        return self._root / "batches" / f"batch-{quote(str(batch_id), safe='')}"
