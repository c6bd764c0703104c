"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from snapdelta.sources.filesystem import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Local sessions default to a temporary one that is deleted on exit."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="snapdelta-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage with a reliable checkpoint."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[StoragePath]:
    """Yield a unique directory path under `parent`, and delete the directory when the `with` block exits."""
    temp_dir = StoragePath(spark, parent) / f"temporary-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        temp_dir.filesystem.delete(temp_dir.hadoop_path, True)


@contextmanager
def staged(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Stage an expensive DataFrame as a Parquet table for the duration of a `with` block.

    Unlike a checkpoint, the table supports column pruning for each consumer. `options` are passed to the writer.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, get_shared_root(spark)) as staging_dir:
        rows.write.options(**(options or {})).parquet(str(staging_dir))
        yield spark.read.schema(rows.schema).parquet(str(staging_dir))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within a `with` block, clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for pipelines in which every step checkpoints or stages its result, so shuffle output is never reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
