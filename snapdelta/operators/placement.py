"""Assign chunks evenly to write tasks, co-locating chunks that are adjacent in layout order in the same file.

A band is the set of rows sharing a scope and a value of the layout's first bucket, such as one source's month.
Bands occupy consecutive row offsets, and each task gets an equal range of offsets. Within its band, a bucket's
chunks are placed consecutively from a hash-derived offset. Reading one band therefore opens only that band's files,
and a hot bucket spans as many tasks as its size requires. Unlike range partitioning, the assignment needs no
sampling and is deterministic, so a manifest can reference a chunk's file without reading it back.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import CHUNK_SEQ, NUM_ROWS
from snapdelta.layout import Layout
from snapdelta.operators.chunks import ChunkedRows
from snapdelta.operators.ordering import with_prefix_aggregates
from snapdelta.operators.skew import Measure, can_broadcast, lookup_join
from snapdelta.scratch import checkpoint

TASK = "_task"

# Target row count per write task; small tables are still split across the available cores.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 25_000


class TaskAssignment:
    """Maps each chunk to one of `num_tasks` write tasks."""

    def __init__(self, chunked: ChunkedRows, layout: Layout, scope: Sequence[str]):
        parallelism = chunked.rows.sparkSession.sparkContext.defaultParallelism
        self._layout = layout
        self._scope = list(scope)
        self._num_rows = max(chunked.num_rows, 1)
        self.num_tasks = max(
            self._num_rows // ROWS_PER_TASK,
            min(self._num_rows // MIN_ROWS_PER_TASK, parallelism),
            1,
        )
        self._band = [*scope, *layout.bucket_names[:1]]
        self._bucket_sizes = chunked.bucket_sizes
        self._num_buckets = chunked.num_buckets

    def with_task(self, chunks: DataFrame) -> DataFrame:
        """Add the TASK column to data rows or chunk metadata. Requires the bucket columns and `chunk_seq`."""
        if self.num_tasks == 1:
            return chunks.withColumn(TASK, F.lit(0))
        bucket_cols = [*self._scope, *self._layout.bucket_names]
        if self._band:
            bands, num_bands = self._bands
            with_bands = lookup_join(
                chunks, bands, self._band, [*bucket_cols, CHUNK_SEQ], "inner", num_bands
            )
        else:
            with_bands = chunks.withColumns(
                {"_band_start": F.lit(0), "_band_rows": F.lit(self._num_rows)}
            )
        bucket_start = (
            F.pmod(F.xxhash64(*bucket_cols), "_band_rows")
            if bucket_cols != self._band
            else F.lit(0)
        )
        offset = F.pmod(
            bucket_start + F.col(CHUNK_SEQ) * self._layout.max_chunk_length,
            "_band_rows",
        )
        rows_per_task = -(-self._num_rows // self.num_tasks)
        task = F.floor((F.col("_band_start") + offset) / rows_per_task).cast("int")
        return with_bands.withColumn(TASK, task).drop("_band_start", "_band_rows")

    @cached_property
    def _bands(self) -> tuple[DataFrame, int]:
        """Each band's start offset and row count, and an upper bound on the number of bands."""
        bands = self._bucket_sizes.groupBy(*self._band).agg(
            F.sum(NUM_ROWS).alias("_band_rows")
        )
        num_bands = (
            self._num_buckets if can_broadcast(self._num_buckets) else bands.count()
        )
        order_cols = self._layout.ordered(*self._band)
        with_offsets = with_prefix_aggregates(
            bands,
            [],
            order_cols,
            num_bands,
            _band_start=Measure(F.sum, F.col("_band_rows")),
        )
        return checkpoint(with_offsets.fillna(0, ["_band_start"])), num_bands
