"""Plan object store maintenance from an object listing.

A listing has `object_key`, `size_bytes` and `modified_at`. Keys have the form
STORE/DATASET/SOURCE/LAYOUT/FOLDER/FILENAME, where the store is 'chunks' or 'diffs' and the folder is CURRENT,
a version timestamp, or TMP1 for an incomplete write. These operators only return plans; they never move or
delete objects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import CANON_TAG, VERSION
from snapdelta.functions import tags
from snapdelta.functions.stamps import STAMP_PATTERN, parse_stamp
from snapdelta.operators.skew import Measure, lookup_join, with_group_aggregates

# Reserved path segments in object keys.
CHUNK_STORE = "chunks"
DIFF_STORE = "diffs"
CURRENT_FOLDER = "CURRENT"
STAGING_FOLDER = "TMP1"
SUCCESS_MARKER = "_SUCCESS"

KEY_SEGMENTS = ("store", "dataset", "source", "layout", "folder", "filename")
_TABLE = ("dataset", "source", "layout")


def select_data_files(listing_df: DataFrame) -> DataFrame:
    """Filter out folder and success markers, and split each object key into its segments.

    `partition_id` is parsed from Spark-generated filenames such as part-00012-...
    """
    segments = F.split("object_key", "/", len(KEY_SEGMENTS))
    return (
        listing_df.withColumns(
            {name: F.get(segments, index) for index, name in enumerate(KEY_SEGMENTS)}
        )
        .filter(
            ~F.col("object_key").endswith("/")
            & ~F.col("object_key").endswith(f"/{SUCCESS_MARKER}")
        )
        .select(
            "object_key",
            *KEY_SEGMENTS,
            tags.extract_partition_id(F.col("filename")).alias("partition_id"),
            "size_bytes",
            "modified_at",
        )
    )


def parse_tags(files_df: DataFrame) -> DataFrame:
    """Parse each filename into its `kind` (chunk, diff or untagged), digest, canonical tag and version."""
    filename = F.col("filename")
    kind = (
        F.when(tags.is_chunk_tag(filename), "chunk")
        .when(tags.is_diff_tag(filename), "diff")
        .otherwise("untagged")
    )
    tag = F.when(F.col("kind") != "untagged", filename)
    return files_df.withColumn("kind", kind).select(
        "object_key",
        "kind",
        tags.extract_digest(tag).alias("digest"),
        F.when(F.col("kind") == "diff", tags.extract_canon_tag(filename)).alias(
            CANON_TAG
        ),
        tags.extract_stamp(tag).alias(VERSION),
        parse_stamp(tags.extract_stamp(tag)).alias("version_time"),
    )


def plan_archive(files_df: DataFrame) -> DataFrame:
    """Plan the moves that archive each CURRENT chunk folder to a folder named after its version.

    The version is the timestamp of the folder's first chunk-tagged filename. Files without a chunk tag for that
    version are flagged `stray` and moved as well. If no file is tagged, `version_ts` and `new_key` are null.
    """
    filename = F.col("filename")
    current_df = files_df.filter(
        (F.col("store") == CHUNK_STORE) & (F.col("folder") == CURRENT_FOLDER)
    )
    first_tag = Measure(F.min, F.when(tags.is_chunk_tag(filename), filename))
    stamp = tags.extract_stamp(F.col("_first_tag"))
    return with_group_aggregates(
        current_df, _TABLE, spread_by=["filename"], _first_tag=first_tag
    ).select(
        "object_key",
        "size_bytes",
        stamp.alias(VERSION),
        F.when(
            stamp.isNotNull(), F.concat_ws("/", "store", *_TABLE, stamp, filename)
        ).alias("new_key"),
        (
            ~(
                tags.is_chunk_tag(filename)
                & tags.extract_stamp(filename).eqNullSafe(stamp)
            )
        ).alias("stray"),
    )


def _select_diff_files(files_df: DataFrame) -> DataFrame:
    filename = F.col("filename")
    diffs_df = files_df.filter(
        (F.col("store") == DIFF_STORE) & tags.is_diff_tag(filename)
    )
    return diffs_df.withColumn(CANON_TAG, tags.extract_canon_tag(filename))


def find_orphan_diffs(files_df: DataFrame) -> DataFrame:
    """Return diff files that cannot be applied because their chunk is 'missing' or all its copies are 'empty'."""
    chunks_df = (
        files_df.filter(F.col("store") == CHUNK_STORE)
        .groupBy(*_TABLE, F.col("filename").alias(CANON_TAG))
        .agg(F.bool_or(F.col("size_bytes") > 0).alias("_has_bytes"))
    )
    diffs_df = _select_diff_files(files_df).select("object_key", *_TABLE, CANON_TAG)
    problem = F.when(F.col("_has_bytes").isNull(), "missing").when(
        ~F.col("_has_bytes"), "empty"
    )
    return (
        lookup_join(diffs_df, chunks_df, [*_TABLE, CANON_TAG], spread_by=["object_key"])
        .select(*diffs_df.columns, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def plan_expiry(files_df: DataFrame, keep_versions: int) -> DataFrame:
    """Return the files to delete, with a `reason`, retaining the latest `keep_versions` archived versions per table.

    Older files are 'expired', except chunks still referenced by a retained diff. Staging files from
    interrupted writes are 'unfinished'.
    """
    if keep_versions < 1:
        raise ValueError("at least one archived version must be kept")
    folder = F.col("folder")
    is_chunk = F.col("store") == CHUNK_STORE
    is_archived = folder.rlike(rf"^{STAMP_PATTERN}\z")
    cutoffs_df = (
        files_df.filter(is_chunk & is_archived)
        .select(*_TABLE, folder.alias("_cutoff"))
        .distinct()
        .withColumn(
            "_age",
            F.row_number().over(Window.partitionBy(*_TABLE).orderBy(F.desc("_cutoff"))),
        )
        .filter(F.col("_age") == keep_versions)
        .drop("_age")
    )
    is_expired = is_archived & (folder < F.col("_cutoff"))
    reason = F.when(folder == STAGING_FOLDER, "unfinished").when(is_expired, "expired")
    classified_df = lookup_join(
        files_df, cutoffs_df, _TABLE, spread_by=["object_key"]
    ).withColumn("reason", reason)

    referenced_chunks_df = _select_diff_files(
        classified_df.filter(F.col("reason").isNull())
    ).select(
        F.lit(CHUNK_STORE).alias("store"),
        *_TABLE,
        F.col(CANON_TAG).alias("filename"),
        F.lit("expired").alias("reason"),
    )
    return (
        classified_df.filter(F.col("reason").isNotNull())
        .join(
            referenced_chunks_df.distinct(), referenced_chunks_df.columns, "left_anti"
        )
        .select("object_key", "size_bytes", "reason")
    )
