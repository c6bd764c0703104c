"""Expressions for building and parsing tags, which identify chunks.

A chunk tag has the format DIGEST.STAMP. The digest depends only on the chunk's logical position, so it is stable
across versions. A diff tag has the format DIGEST.CHUNKTAG.STAMP, where CHUNKTAG identifies the chunk it modifies.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdelta.functions.stamps import STAMP_PATTERN

DIGEST_LENGTH = 32
STAMP_LENGTH = 15

_DIGEST_PATTERN = f"[0-9a-f]{{{DIGEST_LENGTH}}}"
_CHUNK_TAG_PATTERN = rf"{_DIGEST_PATTERN}\.{STAMP_PATTERN}"
_DIFF_TAG_PATTERN = rf"{_DIGEST_PATTERN}\.{_CHUNK_TAG_PATTERN}\.{STAMP_PATTERN}"


def chunk_digest(
    dataset: str,
    source: Column,
    layout: str,
    buckets: Sequence[tuple[str, Column]],
    chunk_seq: Column,
) -> Column:
    """Return the MD5 of 'dataset.source.layout' followed by 'key:bucket|key:bucket...'.

    For every chunk after the first in a bucket, '|chunk_seq:N' is appended before hashing.
    """
    bucket_parts = [
        F.concat(F.lit(f"{key}:"), bucket.cast("string")) for key, bucket in buckets
    ]
    seq_suffix = F.when(
        chunk_seq > 0, F.concat(F.lit("chunk_seq:"), chunk_seq.cast("string"))
    )
    prefix = F.concat_ws(".", F.lit(dataset), source, F.lit(layout))
    return F.md5(F.concat(prefix, F.concat_ws("|", *bucket_parts, seq_suffix)))


def chunk_tag(digest: Column, stamp: Column) -> Column:
    """Build the tag of a chunk written for version `stamp`."""
    return F.concat_ws(".", digest, stamp)


def diff_tag(digest: Column, canon_tag: Column, stamp: Column) -> Column:
    """Build the tag of a diff chunk. `canon_tag` is omitted when null, e.g. for a new bucket."""
    return F.concat_ws(".", digest, canon_tag, stamp)


def is_chunk_tag(name: Column) -> Column:
    """Return whether `name` fully matches the chunk tag format."""
    return name.rlike(rf"^{_CHUNK_TAG_PATTERN}\z")


def is_diff_tag(name: Column) -> Column:
    """Return whether `name` fully matches the diff tag format, including the embedded chunk tag."""
    return name.rlike(rf"^{_DIFF_TAG_PATTERN}\z")


def extract_digest(tag: Column) -> Column:
    """Extract the digest from a chunk tag or diff tag."""
    return F.substring(tag, 1, DIGEST_LENGTH)


def extract_stamp(tag: Column) -> Column:
    """Extract the version stamp. For a diff tag, this is the diff's version, not the modified chunk's."""
    return F.substring(tag, -STAMP_LENGTH, STAMP_LENGTH)


def extract_canon_tag(tag: Column) -> Column:
    """Extract the chunk tag embedded in a diff tag."""
    return F.substring(tag, DIGEST_LENGTH + 2, DIGEST_LENGTH + 1 + STAMP_LENGTH)


def extract_partition_id(filename: Column) -> Column:
    """Extract the partition ID from a filename like part-00012-..., returning null if it does not match."""
    return F.regexp_extract(filename, "^part-([0-9]{1,9})-", 1).try_cast("int")
