"""Detect near-duplicate documents with SimHash, using Golay-code fuzzy hashing to generate candidates.

The texts are read once. After that only 64-bit fingerprints are shuffled, each distinct value once, regardless of how
many duplicates share it.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.batches import lengths_to_offsets, to_list_array, map_text_batches
from snapdelta.llm.components import COMPONENT, NODE
from snapdelta.llm.documents import DOC_ID, TEXT, filter_by_keys, row_key
from snapdelta.llm.golay import MAX_DISTANCE, fuzzy_keys
from snapdelta.llm.linking import link_similar
from snapdelta.operators.skew import Measure, lookup_join, with_group_aggregates
from snapdelta.scratch import checkpoint, materialize_and_count

SHINGLE_WORDS = 4

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_KEY = "key"
_REPRESENTATIVE = "leader"


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _bucket_keys(fingerprints: pa.Array) -> pa.Array:
    keys = fuzzy_keys(fingerprints.to_numpy())
    return to_list_array(lengths_to_offsets((keys >= 0).sum(axis=1)), keys[keys >= 0])


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key`, its fingerprint as `node`, and its cluster's minimum key as `leader`."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must lie between 0 and {MAX_DISTANCE}"
        )

    def compute_fingerprints(texts: list[bytes]) -> list:
        return [[simhash(text, shingle_words) for text in texts]]

    fingerprint = map_text_batches(
        F.col(TEXT), lambda: compute_fingerprints, f"{NODE} bigint"
    )[NODE]
    doc_fingerprints = checkpoint(
        docs.select(row_key().alias(_KEY), fingerprint.alias(NODE))
    )
    # Sort null ids last, so that one is the representative only if its cluster has no non-null id.
    sort_key = F.struct(F.col(_KEY)[DOC_ID].isNull().alias("unnamed"), _KEY)
    nodes = checkpoint(
        doc_fingerprints.groupBy(NODE).agg(
            F.min(sort_key).alias(_REPRESENTATIVE), F.count("*").alias("copies")
        )
    )

    components = link_similar(
        nodes.select(NODE),
        F.arrow_udf(_bucket_keys, "array<bigint>").asNondeterministic()(NODE),
        lambda left, right: F.bit_count(left.bitwiseXOR(right)) <= max_distance,
    )
    clustered = nodes.join(components.table, NODE, "left").filter(
        f"copies > 1 OR {COMPONENT} IS NOT NULL"
    )
    clustered = clustered.select(
        NODE,
        F.coalesce(COMPONENT, NODE).alias(COMPONENT),
        F.col(_REPRESENTATIVE).alias("own"),
    )
    aggregated = with_group_aggregates(
        clustered,
        [COMPONENT],
        [NODE],
        **{_REPRESENTATIVE: Measure(F.min, F.col("own"))},
    )
    representatives, num_rows = materialize_and_count(
        aggregated.select(NODE, F.col(_REPRESENTATIVE)[_KEY].alias(_REPRESENTATIVE))
    )
    joined = lookup_join(
        doc_fingerprints, representatives, [NODE], spread_by=[_KEY], num_facts=num_rows
    )
    return joined.withColumn(_REPRESENTATIVE, F.coalesce(_REPRESENTATIVE, _KEY))


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (see `simhash`) and `component_id` for every row of `docs`, including duplicates.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and every such link is found.
    `component_id` is the minimum id in the connected component; it is null only if all of its ids are null. Null and
    empty texts are linked like any other.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        F.col(_KEY)[DOC_ID].alias(DOC_ID),
        F.col(NODE).alias("fingerprint"),
        F.col(_REPRESENTATIVE)[DOC_ID].alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row with the minimum id per `group_near_copies` cluster."""
    key_counts = (
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy(_KEY, _REPRESENTATIVE)
        .count()
    )
    is_representative = F.col(_KEY) == F.col(_REPRESENTATIVE)
    duplicates, num_duplicates = materialize_and_count(
        key_counts.filter(~is_representative | (F.col("count") > 1))
    )
    filtered = filter_by_keys(
        docs,
        row_key(),
        duplicates.filter(~is_representative).select(_KEY),
        num_duplicates,
        "left_anti",
    )
    return (
        filtered
        if duplicates.filter(is_representative).isEmpty()
        else filtered.dropDuplicates([DOC_ID, TEXT])
    )
