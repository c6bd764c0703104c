"""List all text files under a path and read their lines in one splittable scan.

Spark's readers skip empty files and names that start with `_` or `.`. This listing includes both, and tasks
copy the hidden files to the shared folder under names that Spark will read.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapdelta.columns import FILE_ID
from snapdelta.scratch import new_folder
from snapdelta.session import clone_session
from snapdelta.sources import task_files
from snapdelta.sources.filesystem import StoragePath, find_files
from snapdelta.sources.readers import escape_glob, create_local_dataframe

SCANNED_PATH = "_scanned_path"


class TextFiles(NamedTuple):
    """A file `listing` with `file_id` (the path) and `size_bytes`, and the `lines` from all blocks of those files.

    Each line has its block's start offset in `_block`, an `_id` that increases within the block, and its `value`
    without the line feed. Both DataFrames identify the file by SCANNED_PATH. Blocks and IDs are deterministic
    across evaluations of `lines`.
    """

    listing: DataFrame
    lines: DataFrame


def scan_text_files(
    spark: SparkSession, paths: Sequence[str], suffix: str
) -> TextFiles:
    """Recursively list and scan the files ending in `suffix`. `paths` may be files, folders or globs."""
    # Pin the minimum partition count; otherwise input splits depend on the number of executors at each scan.
    scan_session = clone_session(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )

    def read_lines(roots: Sequence[str]) -> DataFrame:
        df = scan_session.read.text(
            list(roots),
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{suffix}",
        )
        with_metadata_df = df.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        return with_metadata_df.toDF(SCANNED_PATH, "_block", "value")

    def get_input_uris(df: DataFrame) -> dict[str, str]:
        encoded_uris = (uri.replace(":///", ":/", 1) for uri in df.inputFiles())
        return {unquote(uri): uri for uri in encoded_uris}

    sizes = find_files(spark, paths, suffix)
    lines = read_lines(paths)
    uris_by_path = get_input_uris(lines)
    if hidden_sizes := {
        path: size for path, size in sizes.items() if size and path not in uris_by_path
    }:
        folder, original_paths = _copy_with_safe_names(spark, hidden_sizes, suffix)
        copied_lines = read_lines([escape_glob(folder)])
        uris_by_path |= {
            original_paths[copy_path]: uri
            for copy_path, uri in get_input_uris(copied_lines).items()
        }
        lines = lines.union(copied_lines)

    entries = [(path, size, uris_by_path.get(path)) for path, size in sizes.items()]
    listing = create_local_dataframe(
        spark, entries, f"{FILE_ID} string, size_bytes bigint, {SCANNED_PATH} string"
    )
    return TextFiles(listing, lines.withColumn("_id", F.monotonically_increasing_id()))


def _copy_with_safe_names(
    spark: SparkSession, sizes: dict[str, int], suffix: str
) -> tuple[str, dict[str, str]]:
    """Copy files to a new shared folder. Return the folder and a mapping from copied paths to original paths."""
    folder = str(StoragePath(spark, new_folder(spark, "hidden-files")).qualified())
    original_paths = {
        f"{folder}/{hashlib.sha256(path.encode()).hexdigest()}{suffix}": path
        for path in sizes
    }

    def copy_file(file: Row) -> None:
        task_files.concat_files([file.original], file.copy, file.size_bytes)

    files_to_copy = [
        (original, target, sizes[original])
        for target, original in original_paths.items()
    ]
    create_local_dataframe(
        spark, files_to_copy, "original string, copy string, size_bytes bigint"
    ).foreach(copy_file)
    return folder, original_paths
