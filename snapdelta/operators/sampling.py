"""Deterministic sampling of rows within buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.columns import SUPERKEY
from snapdelta.layout import Layout
from snapdelta.operators.chunks import assign_buckets
from snapdelta.operators.grouping import distinct_rows
from snapdelta.operators.projection import with_superkey


def sample_buckets(
    rows: DataFrame, layout: Layout, scope: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the distinct rows with the `sample_size` smallest superkeys in each bucket, ranked in `sample_no`.

    The sample depends only on the bucket's contents, so an unchanged bucket yields the same sample.
    """
    bucket_cols = [*scope, *layout.bucket_names]
    data_cols = [name for name in rows.columns if name not in scope]
    # Binary superkeys sort in the same order as their hex strings and are half the size.
    keyed = with_superkey(assign_buckets(rows, layout), data_cols).withColumn(
        SUPERKEY, F.unhex(SUPERKEY)
    )
    # Spark applies a rank limit before the shuffle, but keeps all duplicates of a top-ranked row and sorts each
    # whole partition to do so. Deduplicate first, which also bounds the partition size.
    rank = F.dense_rank().over(Window.partitionBy(*bucket_cols).orderBy(SUPERKEY))
    ranked = distinct_rows(keyed).withColumn("sample_no", rank)
    return ranked.filter(F.col("sample_no") <= sample_size).select(
        *bucket_cols, "sample_no", *data_cols
    )
