"""Helpers for running NumPy and Arrow code over text in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

# Spark's default 64 MB Arrow batch is buffered several times, off-heap on the executor and again in Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 * BATCH_BYTES

# Takes UTF-8 texts and returns one result column per schema field.
TextWorker = Callable[[list[bytes]], Sequence]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_segments(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of `values` into a binary value, which is much cheaper for Spark to transfer than a list."""
    byte_offsets = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view(np.uint8))],
    )


def unpack_segments(
    segments: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of segments encoded by `pack_segments`."""
    itemsize = np.dtype(dtype).itemsize
    segments = segments.cast(pa.large_binary())
    _, offsets, data = segments.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(segments) + 1, 8 * segments.offset)
    return (offsets - offsets[0]) // itemsize, np.frombuffer(
        data, dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
    )


def split_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split an array into chunks whose total size exceeds `limit` by at most one element."""
    chunk_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def map_text_batches(
    text: Column, worker_factory: Callable[[], TextWorker], schema: str
) -> Column:
    """Map each full text to a struct of `schema` with an Arrow UDF, treating null as empty.

    Each task creates its worker lazily with `worker_factory`. If the session has no Arrow batch byte limit
    configured, this sets a small one.
    """
    conf = SparkSession.active().conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        for batch in batches:
            worker = worker or worker_factory()
            for texts in split_by_size(batch, pc.binary_length(batch), BATCH_BYTES):
                columns = worker(texts.fill_null(b"").to_pylist())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return compute.asNondeterministic()(text.cast("binary"))
