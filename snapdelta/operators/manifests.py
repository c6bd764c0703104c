"""Tag chunks and audit stored chunks against a manifest, a table with one row per chunk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.columns import (
    CANON_TAG,
    CHUNK_SEQ,
    FIRST_LABEL,
    LAST_LABEL,
    NUM_ROWS,
    SOURCE,
    TAG,
    VERSION,
)
from snapdelta.functions import tags
from snapdelta.layout import Layout
from snapdelta.operators.skew import null_safe_join


def _digest(dataset: str, layout: Layout) -> Column:
    buckets = [(bucket.key, F.col(bucket.name)) for bucket in layout.buckets]
    return tags.chunk_digest(
        dataset, F.col(SOURCE), layout.name, buckets, F.col(CHUNK_SEQ)
    )


def tag_chunks(chunks_df: DataFrame, dataset: str, layout: Layout) -> DataFrame:
    """Add a `tag` to each chunk, derived from its source, version, bucket and `chunk_seq`."""
    return chunks_df.withColumn(
        TAG, tags.chunk_tag(_digest(dataset, layout), F.col(VERSION))
    )


def tag_diff_chunks(
    diff_chunks_df: DataFrame,
    canonical_chunks_df: DataFrame,
    dataset: str,
    layout: Layout,
) -> DataFrame:
    """Add each diff chunk's own `tag` and the `canon_tag` of the bucket it modifies.

    `canonical_chunks_df` holds tagged chunks whose `version_ts` is that of the diff that applies to them. A bucket
    with multiple chunks is identified by the tag of its first chunk. New buckets have a null `canon_tag`.
    """
    join_keys = [VERSION, SOURCE, *layout.bucket_names]
    canonical_tags_df = canonical_chunks_df.filter(F.col(CHUNK_SEQ) == 0).select(
        *join_keys, F.col(TAG).alias(CANON_TAG)
    )
    tag = tags.diff_tag(_digest(dataset, layout), F.col(CANON_TAG), F.col(VERSION))
    return null_safe_join(
        diff_chunks_df, canonical_tags_df, join_keys, "left"
    ).withColumn(TAG, tag)


def audit_chunks(
    manifest_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Reconcile a manifest with the row counts and labels of the stored chunks, joining on `key_cols`.

    Returns the mismatched chunks, with `listed_rows`, `stored_rows` and the first `problem` that applies:
    'missing', 'unlisted', 'wrong_count' or 'wrong_labels'.
    """

    def select_audit_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key_cols,
            F.col(NUM_ROWS).alias(f"{side}_rows"),
            F.struct(FIRST_LABEL, LAST_LABEL).alias(f"_{side}"),
        )

    problem = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("listed_rows").isNull(), "unlisted")
        .when(F.col("listed_rows") != F.col("stored_rows"), "wrong_count")
        .when(F.col("_listed") != F.col("_stored"), "wrong_labels")
    )
    return (
        select_audit_columns(manifest_df, "listed")
        .join(select_audit_columns(stored_df, "stored"), list(key_cols), "full")
        .select(*key_cols, problem.alias("problem"), "listed_rows", "stored_rows")
        .filter(F.col("problem").isNotNull())
        .fillna(0, ["listed_rows", "stored_rows"])
    )
