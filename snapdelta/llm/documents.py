"""Column names for the documents table, and helpers for joining its wide rows to narrow lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.operators.skew import can_broadcast

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"
LABEL = "label"


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def row_key() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null ids. Keys sort by id first."""
    return F.struct(F.col(DOC_ID), F.xxhash64(TEXT).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_join_hint(lookup_df: DataFrame, num_rows: int) -> DataFrame:
    """Broadcast `lookup_df` if it is small enough, otherwise hint a shuffle hash join to avoid sorting text."""
    return (
        F.broadcast(lookup_df)
        if can_broadcast(num_rows)
        else lookup_df.hint("shuffle_hash")
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, num_keys: int, how: str
) -> DataFrame:
    """Keep the documents whose `key` is (`left_semi`) or is not (`left_anti`) in the single-column table `keys`."""
    key_column = unique_column_name(docs, "listed_key")
    return docs.join(
        with_join_hint(keys.toDF(key_column), num_keys), key == F.col(key_column), how
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic training sample of at most `max_documents` rows with `doc_id`, full `text` and `label`.

    `labels` has `doc_id` and `label` columns; labels other than 0 and 1 are ignored. Texts larger than `max_bytes`
    are excluded to bound the sample size. Repeated ids are deduplicated by taking the minimum label and text.
    """
    sampled_labels = (
        labels.filter(F.col(LABEL).isin(0, 1))
        .groupBy(DOC_ID)
        .agg(F.min(LABEL).cast("int").alias(LABEL))
        .orderBy(F.xxhash64(DOC_ID), DOC_ID)
        .limit(max_documents)
    )
    return (
        docs.select(DOC_ID, text_or_empty().alias(TEXT))
        .filter(F.octet_length(TEXT) <= max_bytes)
        .join(F.broadcast(sampled_labels), DOC_ID)
        .groupBy(DOC_ID, LABEL)
        .agg(F.min(TEXT).alias(TEXT))
    )
