"""Quality filtering by content share, using a conditional random field (CRF) to label lines as content or boilerplate.

Two base rules apply first: a minimum word count, and a maximum percentage of words in repeated n-grams.
Evaluation takes a single pass over the texts with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    offsets_to_segment_ids,
)
from snapdelta.llm.crf import ChainModel
from snapdelta.llm.documents import DOC_ID, LABEL, TEXT, sample_labelled_documents
from snapdelta.llm.surface import (
    LOWER,
    STOP,
    SURFACE_FEATURES,
    SYMBOL,
    TextBatch,
    to_binary_array,
    factorise,
)

IS_CONTENT = "is_content"

# Phrases typical of legal notices and web page boilerplate.
NOTICE_PATTERN = (
    "(?i)all rights reserved|copyright|licensed under|released under|privacy policy|terms of (?:use|service)"
    "|use[sd]? cookies|enable javascript|click here|sign up for|skip to (?:main )?content|lorem ipsum"
)
_MAX_NOTICE_BYTES = 200

LINE_FEATURES = (
    *SURFACE_FEATURES,
    "ends_sentence",
    "repeats_earlier_line",
    "notice",
    "outermost",
    "bias",
)

# Heuristic weights for the content class. Used as the prior in training, and as the model when there are no labels.
_RULE_WEIGHTS = {
    "upper_share": -3,
    "digit_share": -3,
    "symbol_share": -6,
    "shout_share": -3,
    "other_share": -2,
    "log_words": 3,
    "symbol_ended_words": -8,
    "stuttered_words": -6,
    "repeated_word_pairs": -4,
    "ends_sentence": 1.5,
    "repeats_earlier_line": -6,
    "notice": -7,
    "bias": 1,
}
RULE_MODEL = ChainModel(
    np.array([_RULE_WEIGHTS.get(name, 0) for name in LINE_FEATURES], float),
    0.5 * np.eye(2),
)

_EVALUATION_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, {IS_CONTENT} array<boolean>
"""


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class _LineBatch:
    """The lines of a batch of texts. Only non-blank lines have features, and they form each text's CRF sequence."""

    def __init__(self, batch: TextBatch):
        line_offsets = np.concatenate(
            [[0], np.flatnonzero(batch.data == ord("\n")) + 1]
        )
        word_offsets = batch.word_bounds(line_offsets)
        self.per_text = np.searchsorted(line_offsets, batch.text_bounds)
        self.chained = np.flatnonzero(np.diff(word_offsets))
        self.text = offsets_to_segment_ids(self.per_text)[self.chained]
        self.opens = np.diff(self.text, prepend=-1) > 0
        self.class_counts = batch.class_counts(line_offsets)[self.chained]

        lines = to_binary_array(batch.data, line_offsets).take(self.chained)
        self.repeats = np.ones(len(lines), bool)
        self.repeats[
            np.unique(self.text << 32 | factorise(lines), return_index=True)[1]
        ] = False
        is_notice = np.diff(line_offsets)[self.chained] - 1 <= _MAX_NOTICE_BYTES
        is_notice[is_notice] = pc.match_substring_regex(
            lines.filter(is_notice), NOTICE_PATTERN
        ).to_numpy(zero_copy_only=False)
        self.features = np.column_stack(
            [
                batch.features(line_offsets)[self.chained],
                batch.classes[batch.word_ends[word_offsets[self.chained + 1] - 1] - 1]
                == STOP,
                self.repeats,
                is_notice,
                self.opens | np.roll(self.opens, -1),
                np.ones(len(lines), np.float32),
            ]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the non-blank lines of each text."""
        return np.bincount(self.text, values, len(self.per_text) - 1).astype(np.int64)


def _count_repeated_ngram_words(batch: TextBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    text_idx = offsets_to_segment_ids(batch.word_bounds(batch.text_bounds))
    word_ids = batch.word_ids
    num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = text_idx[:num_ngrams].copy()
    for i in range(ngram_size):
        hashes = hashes * 0x2545F4914F6CDD1D + word_ids[i : i + num_ngrams]
    starts = np.flatnonzero(text_idx[:num_ngrams] == text_idx[ngram_size - 1 :])
    _, group_ids, group_sizes = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    candidates = starts[group_sizes[group_ids] > 1]

    # Hashes can collide, so verify the candidates by comparing their word ids.
    ngrams = np.column_stack(
        [text_idx[candidates], *[word_ids[candidates + i] for i in range(ngram_size)]]
    ).astype(np.int32)
    group_ids = factorise(
        to_binary_array(ngrams, np.arange(len(candidates) + 1) * 4 * (ngram_size + 1))
    )
    repeated_starts = candidates[np.bincount(group_ids)[group_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for i in range(ngram_size):
        in_repeated_ngram[repeated_starts + i] = True
    return np.bincount(
        text_idx[in_repeated_ngram], minlength=len(batch.text_bounds) - 1
    )


def _evaluate_text(model: ChainModel, thresholds: QualityThresholds) -> Column:
    def evaluate_batch(texts: list[bytes]) -> list:
        batch = TextBatch(texts)
        lines = _LineBatch(batch)
        word_counts = np.diff(batch.word_bounds(batch.text_bounds))
        repeat_counts = _count_repeated_ngram_words(batch, thresholds.repeat_window)
        base_failed = (word_counts < thresholds.min_words) | (
            100 * repeat_counts > thresholds.max_repeat_percent * word_counts
        )

        predictions = model.decode(lines.features, lines.opens)
        is_content = np.zeros(lines.per_text[-1], bool)
        is_content[lines.chained] = predictions
        line_lengths = lines.class_counts[:, LOWER:].sum(axis=1)
        char_counts = lines.totals(line_lengths)
        content_share = lines.totals(line_lengths * predictions) / np.maximum(
            char_counts, 1
        )
        passes_filter = ~base_failed & (content_share >= thresholds.min_content_share)
        counts = [
            word_counts,
            char_counts,
            lines.totals(lines.class_counts[:, SYMBOL]),
            lines.totals(lines.repeats),
            repeat_counts,
        ]
        return [
            *counts,
            base_failed,
            passes_filter,
            content_share,
            to_list_array(lines.per_text, is_content),
        ]

    return map_text_batches(F.col(TEXT), lambda: evaluate_batch, _EVALUATION_SCHEMA)


def evaluate_documents(
    docs: DataFrame,
    model: ChainModel = RULE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id` and quality metrics over the full text for each input row, including duplicates.

    `n_words` and `word_chars` count words and their code points, `n_symbols` counts the characters `#*$%&|<>`,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in
    repeated n-grams. `is_content` holds a flag per line (false for blank lines), and `content_share` is the fraction
    of `word_chars` in content lines. `base_failed` and `kept` result from applying `thresholds`. A null or empty
    text has zero counts and fails.
    """
    return docs.select(
        DOC_ID, _evaluate_text(model, thresholds).alias("verdict")
    ).select(DOC_ID, "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    model: ChainModel = RULE_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, unchanged."""
    return docs.filter(_evaluate_text(model, thresholds)["kept"])


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_bytes: int = 32_768,
) -> ChainModel:
    """Fit the line model on documents that `labels` (`doc_id`, `label`) marks as high (1) or low (0) quality.

    Training uses at most `max_documents` texts of at most `max_bytes` each. Falls back to `RULE_MODEL` if there is
    no training data.
    """

    def extract_features(texts: list[bytes]) -> list:
        lines = _LineBatch(TextBatch(texts))
        sequence_offsets = np.searchsorted(lines.chained, lines.per_text)
        return [
            to_list_array(sequence_offsets * len(LINE_FEATURES), lines.features.ravel())
        ]

    features_col = map_text_batches(
        F.col(TEXT), lambda: extract_features, "lines array<float>"
    )["lines"].alias("lines")
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes).select(
        DOC_ID, LABEL, features_col
    )
    table = sample.toArrow().sort_by(DOC_ID)
    features = (
        pc.list_flatten(table["lines"])
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
        .astype(np.float64)
    )
    if not len(features):
        return RULE_MODEL
    doc_idx = offsets_to_segment_ids(
        lengths_to_offsets(
            pc.list_value_length(table["lines"]).to_numpy() // len(LINE_FEATURES)
        )
    )
    is_doc_start = np.diff(doc_idx, prepend=-1) > 0
    return RULE_MODEL.fitted(
        features,
        is_doc_start,
        _infer_line_labels(
            features, is_doc_start, table[LABEL].to_numpy()[doc_idx] == 1
        ),
    )


def _infer_line_labels(
    features: np.ndarray, is_doc_start: np.ndarray, in_high_quality_doc: np.ndarray
) -> np.ndarray:
    """Infer line-level labels from document-level labels.

    Notices and duplicate lines are never content; all other lines of a high-quality document are. A low-quality
    document may still contain content lines, so it uses the rule model's predictions if they reject any other line.
    Otherwise, all of its lines are labelled as boilerplate.
    """
    is_known_boilerplate = features[
        :, [LINE_FEATURES.index("repeats_earlier_line"), LINE_FEATURES.index("notice")]
    ].any(axis=1)
    rule_predictions = RULE_MODEL.decode(features, is_doc_start)
    doc_idx = np.cumsum(is_doc_start)
    has_rejected_line = (
        np.bincount(doc_idx, ~rule_predictions & ~is_known_boilerplate)[doc_idx] > 0
    )
    return (
        (in_high_quality_doc | rule_predictions & has_rejected_line)
        & ~is_known_boilerplate
    ).astype(np.int64)
