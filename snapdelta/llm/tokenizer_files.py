"""Locate and load tokenizer files, which are read once on the driver and shipped to tasks."""

import os

from pyspark.sql import SparkSession

from snapdelta.sources.filesystem import StoragePath

MAX_TOKENIZER_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from the local filesystem or any storage accessible to Spark."""
    uri = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    return StoragePath(spark, uri).read_bytes(MAX_TOKENIZER_BYTES)
