"""Document quality classifier with attention pooling over all passages.

Labels exist only at the document level, so each document is a bag of passages for multiple-instance learning. This
lets a single low-quality passage determine a long document's score, whereas mean pooling would dilute it. Scoring
takes a single pass with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.adam import Parameters
from snapdelta.llm.attention import VOCAB_SIZE, Bags, forward, train_network
from snapdelta.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    offsets_to_segment_ids,
)
from snapdelta.llm.documents import DOC_ID, LABEL, TEXT, sample_labelled_documents
from snapdelta.llm.surface import SURFACE_FEATURES, TextBatch


class QualityModel(NamedTuple):
    """A trained attention network and the passage length that it was trained on."""

    network: Parameters
    passage_words: int


def _build_passage_bags(texts: list[bytes], passage_words: int) -> Bags:
    """Split each text evenly into passages of at most `passage_words` words, with surface features and hashed tokens."""
    batch = TextBatch(texts)
    word_offsets = batch.word_bounds(batch.text_bounds)
    word_counts = np.diff(word_offsets)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_idx = offsets_to_segment_ids(bag_offsets)
    passage_idx = np.arange(bag_offsets[-1]) - bag_offsets[text_idx]
    first_word_idx = (
        word_offsets[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx]
    )

    passage_starts = batch.text_bounds[text_idx]
    passage_starts[passage_idx > 0] = batch.word_starts[first_word_idx[passage_idx > 0]]
    tokens = (batch.word_hashes() % VOCAB_SIZE).astype(np.int16)
    features = batch.features(np.append(passage_starts, batch.text_bounds[-1]))
    return Bags(features, tokens, np.append(first_word_idx, len(tokens)), bag_offsets)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32_768,
    passage_words: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier on `labels` (`doc_id`, `label` 0 or 1), using only the text as input.

    Training uses at most `max_documents` untruncated texts of at most `max_bytes` each. Null labels are ignored,
    and a model trained without any labels scores every document 0.5.
    """
    num_features = len(SURFACE_FEATURES)

    def extract_features(texts: list[bytes]) -> list:
        bags = _build_passage_bags(texts, passage_words)
        return [
            to_list_array(bags.bounds * num_features, bags.features.ravel()),
            to_list_array(bags.token_bounds[bags.bounds], bags.tokens),
            to_list_array(bags.bounds, np.diff(bags.token_bounds)),
        ]

    fields = {
        "features": "array<float>",
        "tokens": "array<smallint>",
        "lengths": "array<bigint>",
    }
    bag_col = map_text_batches(
        F.col(TEXT), lambda: extract_features, ", ".join(map(" ".join, fields.items()))
    )
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes).select(
        DOC_ID, LABEL, bag_col.alias("bag")
    )
    table = sample.select(DOC_ID, LABEL, "bag.*").toArrow().sort_by(DOC_ID)
    features, tokens, lengths = (
        pc.list_flatten(table[name]).to_numpy() for name in fields
    )
    bag_offsets = lengths_to_offsets(pc.list_value_length(table["lengths"]).to_numpy())
    training_bags = Bags(
        features.reshape(-1, num_features),
        tokens,
        lengths_to_offsets(lengths),
        bag_offsets,
    )
    return QualityModel(
        train_network(training_bags, table[LABEL].to_numpy(), steps, seed),
        passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (the probability of label 1) and `attention` for each input row, including duplicates.

    `attention` holds the weight of each passage, in order. A null or empty text is treated as one empty passage.
    """

    def score_batch(texts: list[bytes]) -> list:
        bags = _build_passage_bags(texts, model.passage_words)
        activations = forward(model.network, bags)
        return [
            activations.scores,
            to_list_array(bags.bounds, activations.attention.astype(np.float32)),
        ]

    scored = map_text_batches(
        F.col(TEXT), lambda: score_batch, "score double, attention array<float>"
    )
    return docs.select(DOC_ID, scored.alias("scored")).select(DOC_ID, "scored.*")
