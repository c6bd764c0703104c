"""Upsert deliveries into a stored table that holds the latest row for each natural key.

The table is partitioned by a bucket of its key, such as the month. An upsert writes the affected partitions to a
new folder, then commits a record that maps every partition to its current location.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdelta.columns import VERSION
from snapdelta.errors import SpecError
from snapdelta.layout import Bucket
from snapdelta.operators.diff import require_same_schema
from snapdelta.operators.keyed import FIRST_VERSION_COL, keep_latest
from snapdelta.session import collect_metadata
from snapdelta.sources.filesystem import RecordLog, StoragePath
from snapdelta.sources.readers import escape_glob, create_local_dataframe

MAX_PARTITIONS = 100_000

_PARTITION_COL = "partition_name"


def upsert_deliveries(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame,
    key_cols: Sequence[str],
    partition_by: Bucket,
) -> DataFrame:
    """Upsert deliveries, identified by `version_ts`, into the table in `folder` and return the updated table.

    See `keep_latest` for the merge semantics. The upsert is idempotent, and deliveries may arrive out of order or
    in multiple batches. The schema, key and partitioning are fixed when the table is created.
    """
    if partition_by.key not in key_cols:
        raise SpecError(
            f"the table must be partitioned by one of its keys, not by {partition_by.key!r}"
        )
    root = StoragePath(spark, folder)
    rows = deliveries.withColumn(FIRST_VERSION_COL, F.col(VERSION))
    commits, locations = RecordLog(root / "commits"), {}
    key_spec = [list(key_cols), partition_by.key, partition_by.kind]
    for commit in commits.last():
        require_same_schema(StructType.fromJson(commit["schema"]), rows.schema)
        if commit["keyed_by"] != key_spec:
            raise SpecError(
                f"the table in {folder} has the key and partitioning {commit['keyed_by']}"
            )
        locations = commit["partitions"]

    def read_partitions(partitions: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob(f"{root}/{locations[name]}/{_PARTITION_COL}={name}")
            for name in partitions
            if name in locations
        ]
        return (
            spark.read.schema(rows.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], rows.schema)
        )

    partition = F.regexp_replace(
        F.concat_ws("_", F.lit("p"), partition_by.value().cast("string")), r"\W", "_"
    )
    affected = [
        name
        for (name,) in collect_metadata(
            rows.select(partition).distinct(), MAX_PARTITIONS, "partitions"
        )
    ]
    output_folder = f"data/{uuid.uuid4().hex}"
    merged = keep_latest(
        rows.unionByName(read_partitions(affected)), key_cols
    ).withColumn(_PARTITION_COL, partition)
    merged.hint("rebalance", _PARTITION_COL).write.partitionBy(_PARTITION_COL).parquet(
        str(root / output_folder)
    )
    locations |= dict.fromkeys(affected, output_folder)
    commits.append(
        {
            "schema": rows.schema.jsonValue(),
            "keyed_by": key_spec,
            "partitions": locations,
        }
    )
    return read_partitions(locations)
