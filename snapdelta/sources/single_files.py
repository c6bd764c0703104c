"""Write text files with exact names, even when a file is too large for one task to sort.

Spark sorts each file's text and writes it as ordered part files in parallel. One task per output file then
concatenates the parts and verifies the size. On an object store, this is a multipart upload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapdelta.errors import StoreError
from snapdelta.scratch import materialize_and_count, temporary_folder
from snapdelta.sources import task_files
from snapdelta.sources.filesystem import StoragePath

TARGET = "target"
TEXT = "text"


def write_single_files(
    pieces: DataFrame, order_by: Sequence[Column], root: str
) -> None:
    """Write each row's `text` and a newline to its `target` file under the new folder `root`, sorted by `order_by`."""
    spark = pieces.sparkSession
    folder = StoragePath(spark, root).qualified()
    sort_columns = [F.asc("slot"), *order_by]
    if folder.names():
        raise StoreError(f"{root} exists already and is not empty")
    keyed_df = pieces.withColumn("slot", F.md5(TARGET))
    targets, num_targets = materialize_and_count(
        keyed_df.groupBy(TARGET, "slot").agg(
            F.sum(F.octet_length(TEXT) + 1).alias("size_bytes")
        )
    )
    if unsafe_row := targets.filter(
        F.arrays_overlap(F.split(TARGET, "/"), F.lit(["", ".", ".."]))
    ).first():
        raise ValueError(
            f"the name {unsafe_row[TARGET]!r} does not lead to a subfolder of {root}"
        )
    if not num_targets:
        return

    with temporary_folder(spark, str(folder)) as staging_folder:
        sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        sorted_df.select("slot", TEXT).write.partitionBy("slot").text(
            str(staging_folder)
        )
        parts_root = str(staging_folder)
        output_root = str(folder)

        def merge_parts(file: Row) -> None:
            parts_folder = f"{parts_root}/slot={file.slot}"
            names = sorted(
                task_files.list_data_file_names(parts_folder),
                key=lambda name: (int(name.split("-")[1]), name),
            )
            parts = [f"{parts_folder}/{name}" for name in names]
            task_files.concat_files(
                parts, f"{output_root}/{file.target}", file.size_bytes
            )

        targets.repartition(
            min(num_targets, spark.sparkContext.defaultParallelism)
        ).foreach(merge_parts)
