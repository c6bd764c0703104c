"""Base classes and helpers for streaming jobs, covering checkpoint locations and exactly-once output."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapdelta.sources.batch_table import BatchTable

_BATCH = "_batch"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key` across batches and restarts, keeping the first row for each key.

    Spark's streaming deduplication shuffles all duplicates of a row to one task. To limit skew, each Arrow
    batch is deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamingJob:
    """Base class for jobs that store their output and checkpoint in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def _for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return self._writer(stream).outputMode("update").foreachBatch(process_batch)


class RunningAggregate(StreamingJob):
    """A job that stores a streaming aggregate by `key`. Each batch upserts only the groups that it changed."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder)
        self.key = list(key)
        self._groups = BatchTable(spark, f"{folder}/groups", self._latest_per_key)

    def _store_updates(self, aggregate: DataFrame) -> DataStreamWriter:
        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if self._groups.holds(batch_id):
                # Spark commits a batch's state only as its rows are consumed, so a replay must consume them too.
                updates.write.format("noop").mode("append").save()
            else:
                self._groups.merge(
                    batch_id, updates.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
                )

        return self._for_each_batch(aggregate, upsert_batch)

    def _stored_groups(self) -> DataFrame:
        return self._groups.read().drop(_BATCH)

    def _latest_per_key(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in rows.columns if name not in self.key])
        return (
            rows.groupBy(*self.key)
            .agg(F.max_by(values, _BATCH).alias("_latest"))
            .select(*self.key, "_latest.*")
        )
