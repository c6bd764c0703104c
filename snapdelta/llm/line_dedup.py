"""Fuzzy line deduplication across a corpus: keep only the first occurrence in each cluster of similar lines.

Identical normalised lines become one node. Its 256-bit SimHash is split into 8 blocks, and nodes that share a block
are candidates: by the pigeonhole principle all pairs within Hamming distance 7, plus any others with an unchanged
block. One changed word often affects every block, so nodes that share a passage key are candidates too: all pairs
whose edits fall within one third of the shorter line, and most with scattered edits. Candidates match if their edit
similarity meets the threshold. Text is fetched only for candidates, and pairs are generated only within tasks.

The keys take about as much disk as the corpus. They are written once and deleted when the shared buckets are known.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    offsets_to_segment_ids,
    pack_segments,
    split_by_size,
)
from snapdelta.llm.components import (
    COMPONENT,
    NODE,
    OTHER,
    Components,
    connected_components,
)
from snapdelta.llm.documents import DOC_ID, TEXT, with_join_hint, row_key
from snapdelta.llm.edit_bounds import BandedLineMatcher
from snapdelta.llm.edit_distance import pairs_within_distance
from snapdelta.llm.line_buckets import (
    BLOCKS,
    NO_DICTIONARY_ENCODING,
    PASSAGES,
    PASSAGES_TYPE,
    PIVOT,
    TAG,
    pack_keys_by_pass,
    shared_buckets,
)
from snapdelta.llm.line_passages import passage_keys
from snapdelta.llm.line_sketches import LineHasher, normalise_lines
from snapdelta.llm.line_tiles import (
    BUCKETS,
    LENGTH,
    TILE_GROUP,
    assign_cross_component_tiles,
    assign_pivot_tiles,
    merge_tile_components,
    assign_small_bucket_tiles,
    filter_lines_with_candidates,
    add_bucket_splits,
)
from snapdelta.llm.linking import BUCKET, find_unresolved_members
from snapdelta.operators.skew import lookup_join
from snapdelta.scratch import (
    checkpoint,
    materialize_and_count,
    short_lived_shuffles,
    staged,
)

# Lines are treated as identical if both halves of their 128-bit digests match.
_IDENTITY = (TAG, "digest_1")
_LINE_FIELDS = {
    "line": "int",
    **dict.fromkeys(_IDENTITY, "bigint"),
    LENGTH: "int",
    BLOCKS: "binary",
    PASSAGES: PASSAGES_TYPE,
}
_KEY = "key"
_IN_CROWD = "in_crowd"
_BATCH = "batch"
# Target total length of the lines in a batch.
_BATCH_LENGTH = 16_000_000
# A line needs far more comparisons in a large bucket's tiles, so batches of those lines are smaller by this factor.
_CROWDED_WEIGHT = 4


class LineSimilarity(NamedTuple):
    """Matches lines if `1 - edit distance / longer length` is at least `min_percent` percent."""

    min_percent: int = 80

    def among(self, texts: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a similarity predicate over pairs of row indices into `texts`, which holds the raw lines."""
        chunks = split_by_size(texts[TEXT], pc.binary_length(texts[TEXT]), BATCH_BYTES)
        lines = [
            line.decode()
            for chunk in chunks
            for line in normalise_lines(b"\n".join(chunk.to_numpy()))
        ]
        lengths = np.array([len(line) for line in lines], np.int64)
        matcher = BandedLineMatcher(lines)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_distances = (
                np.maximum(lengths[left], lengths[right])
                * (100 - self.min_percent)
                // 100
            )
            return pairs_within_distance(lines, left, right, max_distances, matcher)

        return is_similar

    def links(self, pairs: pa.Table, texts: pa.Table) -> pa.Table:
        """Filter `pairs` of `node` and `other` to those that are similar. `texts` holds each node's raw line."""
        left, right = (
            pc.index_in(pairs[endpoint], texts[NODE].combine_chunks()).to_numpy()
            for endpoint in (OTHER, NODE)
        )
        return pairs.select([NODE, OTHER]).filter(self.among(texts)(left, right))


def _compute_line_signatures(
    hasher: LineHasher, min_percent: int, texts: list[bytes]
) -> list:
    all_lines = normalise_lines(b"\n".join(texts))
    offsets = lengths_to_offsets([text.count(b"\n") + 1 for text in texts])
    nonempty_indices = np.flatnonzero([bool(line) for line in all_lines])
    lines = [line for line in all_lines if line]
    decoded = [line.decode() for line in lines]
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, lines)), "<i8"
    ).reshape(len(lines), len(_IDENTITY))
    fingerprints = hasher(lines)
    passages = passage_keys(decoded, min_percent)
    columns = [
        (
            nonempty_indices
            - offsets[offsets_to_segment_ids(offsets)[nonempty_indices]]
        ).astype(np.int32),
        *np.ascontiguousarray(digests.T),
        np.array([len(line) for line in decoded], np.int32),
        pack_segments(
            np.arange(len(lines) + 1) * fingerprints.shape[1], fingerprints.ravel()
        ),
        pack_keys_by_pass(passages),
    ]
    return [
        to_list_array(
            np.searchsorted(nonempty_indices, offsets),
            pa.StructArray.from_arrays(columns, list(_LINE_FIELDS)),
        )
    ]


def _explode_lines(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per non-empty normalised line, with its document `key`, line number, digest and bucket keys."""
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _LINE_FIELDS.items()
    )
    signatures = map_text_batches(
        F.col(TEXT),
        lambda: partial(_compute_line_signatures, LineHasher(), min_percent),
        f"lines array<struct<{fields_ddl}>>",
    )
    return docs.select(_KEY, signatures["lines"].alias("lines")).select(
        _KEY, F.inline("lines")
    )


@contextmanager
def _stage_line_buckets(
    docs: DataFrame, min_percent: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage and yield all line occurrences, without their bucket keys, and the members of the shared buckets."""
    with ExitStack() as stack:
        with staged(
            _explode_lines(docs, min_percent), NO_DICTIONARY_ENCODING
        ) as keyed_lines:
            members = stack.enter_context(shared_buckets(keyed_lines))
            occurrences = stack.enter_context(
                staged(keyed_lines.drop(BLOCKS, PASSAGES), NO_DICTIONARY_ENCODING)
            )
        yield occurrences, members


def _distinct_lines(occurrences: DataFrame, members: DataFrame) -> DataFrame:
    """Return a `node` id and one occurrence for each distinct line that has multiple `copies` or shares a bucket.

    `in_crowd` indicates whether any of the line's shared buckets is large, and is null if it has none.
    """
    # Flatten the key, because plain fields can be aggregated without a sort and a struct cannot.
    key_fields = occurrences.select(f"{_KEY}.*").columns
    representative_aggs = [
        F.first(name).alias(name) for name in (*key_fields, "line", LENGTH)
    ]
    lines = (
        occurrences.select("*", f"{_KEY}.*")
        .groupBy(*_IDENTITY)
        .agg(*representative_aggs, F.count("*").alias("copies"))
    )
    bucket_flags = members.groupBy(TAG).agg(F.max(F.isnull(PIVOT)).alias(_IN_CROWD))
    candidates = lines.join(bucket_flags.hint("shuffle_hash"), TAG, "left").filter(
        f"copies > 1 OR {_IN_CROWD} IS NOT NULL"
    )
    return candidates.withColumns(
        {_KEY: F.struct(*key_fields), NODE: F.monotonically_increasing_id()}
    ).drop(*key_fields)


def _attach_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the tag, `node`, `length` and `in_crowd` of `lines`, with each line's raw `text` from `docs`."""
    fields = (TAG, NODE, LENGTH, _IN_CROWD)
    line_refs = lines.groupBy(_KEY).agg(
        F.collect_list(F.struct(*fields, "line")).alias("wanted")
    )

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: F.struct(
                *map(ref.getField, fields), doc_lines[ref["line"]].cast("binary")
            ),
        )

    return (
        docs.join(line_refs.hint("shuffle_hash"), _KEY)
        .select(F.inline(_apply_to_lines(extract_lines)))
        .toDF(*fields, TEXT)
    )


def _merge_similar_components(
    assignments: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
    weight: int = 1,
) -> Components:
    """Merge the components of `lines` that match within their assigned tiles. A line is shuffled once per batch."""
    (num_replicas,) = assignments.agg(
        F.approx_count_distinct(F.xxhash64(TILE_GROUP, TAG))
    ).first()
    (mean_length,) = lines.agg(F.avg(LENGTH)).first()
    num_batches = int(weight * num_replicas * (mean_length or 0)) // _BATCH_LENGTH + 1
    assignments = assignments.withColumn(
        _BATCH, F.pmod(TILE_GROUP, F.lit(num_batches))
    ).drop(TILE_GROUP)
    # Repartition by tag so that the distinct and the join share one shuffle.
    batch_tags = (
        assignments.select(F.col(_BATCH).alias(_BATCH), TAG).repartition(TAG).distinct()
    )
    texts = lines.join(batch_tags.hint("shuffle_hash"), TAG)

    def find_edges(batch_assignments: pa.Table, batch_lines: pa.Table) -> pa.Table:
        # Deduplicate by node, since a document that occurs twice yields its lines twice.
        batch_lines = batch_lines.take(
            np.unique(batch_lines[NODE].to_numpy(), return_index=True)[1]
        )
        batch_lines = filter_lines_with_candidates(
            batch_assignments, batch_lines, similarity.min_percent
        )
        labels = batch_lines[COMPONENT].to_numpy()
        merged_labels = (
            merge_tile_components(
                batch_assignments,
                batch_lines,
                similarity.min_percent,
                similarity.among(batch_lines),
            )
            if len(batch_lines)
            else labels
        )
        return pa.table({NODE: labels, OTHER: merged_labels}).filter(
            labels != merged_labels
        )

    batches = assignments.groupBy(_BATCH).cogroup(texts.groupBy(_BATCH))
    return connected_components(
        batches.applyInArrow(find_edges, f"{NODE} bigint, {OTHER} bigint").distinct()
    )


def _cluster_similar_lines(
    candidates: DataFrame, members: DataFrame, similarity: LineSimilarity
) -> Components:
    """Return the connected components of `candidates`, linking similar lines that share a bucket in `members`."""
    small_members = members.filter(F.isnotnull(PIVOT))
    large_members = members.filter(F.isnull(PIVOT)).select(BUCKET, TAG).distinct()
    lengths = candidates.filter(_IN_CROWD).select(TAG, NODE, LENGTH).distinct()
    with staged(
        large_members.join(lengths.hint("shuffle_hash"), TAG), NO_DICTIONARY_ENCODING
    ) as with_lengths:
        with_splits = add_bucket_splits(with_lengths)
        singletons = candidates.withColumns(
            {COMPONENT: F.col(NODE), BUCKETS: F.array().cast("array<bigint>")}
        )
        components = _merge_similar_components(
            assign_small_bucket_tiles(small_members).union(
                assign_pivot_tiles(with_splits)
            ),
            singletons,
            similarity,
        )
        unresolved, num_unresolved = materialize_and_count(
            find_unresolved_members(components.label(with_splits))
        )
    if not num_unresolved:
        return components
    node_buckets = unresolved.groupBy(NODE, COMPONENT).agg(
        F.collect_list(BUCKET).alias(BUCKETS)
    )
    with staged(
        candidates.filter(_IN_CROWD).join(node_buckets.hint("shuffle_hash"), NODE),
        NO_DICTIONARY_ENCODING,
    ) as unresolved_lines:
        assignments = assign_cross_component_tiles(unresolved, similarity.min_percent)
        return components.merged(
            _merge_similar_components(
                assignments, unresolved_lines, similarity, _CROWDED_WEIGHT
            )
        )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the text's array of lines, splitting the text only once however often the array is referenced."""
    return F.transform(F.array(F.split(TEXT, "\n")), func)[0]


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the sorted line numbers to remove, as `removed_lines`, for each document `key` that has any."""
    with (
        short_lived_shuffles(docs.sparkSession),
        _stage_line_buckets(docs, similarity.min_percent) as (occurrences, members),
        staged(_distinct_lines(occurrences, members), NO_DICTIONARY_ENCODING) as lines,
    ):
        with staged(
            _attach_line_text(docs, lines.filter(F.isnotnull(_IN_CROWD))),
            NO_DICTIONARY_ENCODING,
        ) as candidates:
            components = _cluster_similar_lines(candidates, members, similarity)
        clustered, num_clustered = materialize_and_count(
            lines.join(with_join_hint(*components), NODE, "left")
            .filter(f"copies > 1 OR {COMPONENT} IS NOT NULL")
            .select(*_IDENTITY, F.coalesce(COMPONENT, NODE).alias(COMPONENT))
        )
        with_components = lookup_join(
            occurrences, clustered, _IDENTITY, [_KEY, "line"], "inner", num_clustered
        )
        with staged(
            with_components.select(COMPONENT, _KEY, "line"), NO_DICTIONARY_ENCODING
        ) as cluster_members:
            position = F.struct(_KEY, "line")
            survivors = cluster_members.groupBy(COMPONENT).agg(
                F.min(position).alias("keeper")
            )
            with_survivors = lookup_join(
                cluster_members,
                survivors,
                [COMPONENT],
                [_KEY, "line"],
                "inner",
                num_clustered,
            )
            duplicates = with_survivors.filter(position != F.col("keeper"))
            return checkpoint(
                duplicates.groupBy(_KEY).agg(
                    F.sort_array(F.collect_set("line")).alias("removed_lines")
                )
            )


def drop_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines across `docs`.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `removed_lines` (0-based).

    Lines are split on `\\n` and compared in lower case, ignoring ASCII punctuation and extra whitespace. Each
    connected component of similar lines keeps its first line in the document with the smallest id (nulls first).
    Lines that are empty after normalisation are always kept. A null text stays null and has no lines. Rows with the
    same id and text are treated as one document and get the same result.
    """
    keyed_docs = docs.select(row_key().alias(_KEY), TEXT)
    # Most documents have a line removed, so this table grows with the corpus. Always use a shuffle join.
    duplicates = _find_duplicate_lines(keyed_docs, similarity).hint("shuffle_hash")
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_indices, lambda idx: doc_lines[idx]), "\n"
        )

    num_newlines = F.octet_length(TEXT) - F.octet_length(F.replace(TEXT, F.lit("\n")))
    return keyed_docs.join(duplicates, _KEY, "left").select(
        F.col(_KEY)[DOC_ID].alias(DOC_ID),
        F.when(F.isnull("removed_lines"), F.col(TEXT))
        .otherwise(_apply_to_lines(rebuild_text))
        .alias(TEXT),
        F.coalesce(num_newlines + 1, F.lit(0)).cast("bigint").alias("n_lines"),
        F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"),
    )
