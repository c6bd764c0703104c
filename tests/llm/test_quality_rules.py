import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from snapdelta.llm import queries
from snapdelta.llm.crf import ChainModel, indices_by_timestep
from snapdelta.llm.quality_rules import (
    RULE_MODEL,
    drop_low_quality,
    fit_line_model,
    evaluate_documents,
)
from tests.llm.corpora import documents, edge_case_texts, generate_text
from tests.support import bag, make_df, physical_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(9, 3))
    is_sequence_start = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    paths = np.array(list(product((0, 1), repeat=9)))
    transitions = [
        (paths[:, position - 1], paths[:, position])
        for position in np.flatnonzero(~is_sequence_start)
    ]
    scores = paths @ (features @ model.weights) + sum(
        model.transitions[transition] for transition in transitions
    )
    assert (
        model.decode(features, is_sequence_start).tolist()
        == paths[scores.argmax()].astype(bool).tolist()
    )

    path_probs = np.exp(scores) / np.exp(scores).sum()
    expected_counts = np.zeros((2, 2))
    for transition in transitions:
        np.add.at(expected_counts, transition, path_probs)
    marginals, transition_counts = model.expectations(
        features, indices_by_timestep(is_sequence_start)
    )
    assert np.allclose(marginals, path_probs @ paths) and np.allclose(
        transition_counts, expected_counts
    )


def test_base_counts_for_edge_case_texts(spark):
    rows = [*edge_case_texts(), (50, "a b c d e f g h x a b c d e f g h # <*>")]
    rows += [(51, "a b c d"), (52, "e f g h a b c d e f g h")]
    result = evaluate_documents(documents(spark, rows))
    assert bag(result.select(BASE_COLUMNS)) == bag(base_counts(*row) for row in rows)
    assert result.filter(
        "base_failed AND kept"
    ).isEmpty() and "Exchange" not in physical_plan(result)


def test_filters_documents_by_content_ratio(spark):
    rng = Random(0)
    menu = " | ".join(generate_text(rng, 30).split())
    rows = [
        (1, f"{menu}\n{generate_text(rng, 80)}\n\nAll rights reserved."),
        (2, f"{menu}\n{generate_text(rng, 10)}"),
    ]
    docs = documents(spark, rows)
    actual = {
        row.doc_id: (row.is_content, row.kept)
        for row in evaluate_documents(docs).collect()
    }
    assert actual == {
        1: ([False, True, True, False, False], True),
        2: ([False, True], False),
    }
    assert bag(drop_low_quality(docs)) == bag(docs.filter("doc_id = 1"))


def test_fit_handles_edge_case_and_missing_labels(spark):
    docs = documents(spark, edge_case_texts())
    labels_df = make_df(
        spark,
        [(-2, 0), (-1, 1), (19, 1), (19, 1), (15, 0), (3, None), (None, 1)],
        "doc_id long, label int",
    )
    assert np.isfinite(fit_line_model(docs, labels_df).weights).all()
    assert fit_line_model(documents(spark, []), labels_df) is RULE_MODEL
    assert evaluate_documents(documents(spark, [])).collect() == []
    assert not evaluate_documents(documents(spark, [(1, None)])).first().kept


def test_fitted_model_is_accurate_on_held_out_documents(spark, corpus_dir, quality):
    docs = queries.documents(spark, corpus_dir)
    model = fit_line_model(
        docs, queries.quality_labels(spark, corpus_dir).filter("doc_id % 2 = 0")
    )
    held_out_rows = (
        evaluate_documents(docs, model)
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept == quality[row.doc_id]
                for row in held_out_rows
                if row.doc_id in quality
            ]
        )
        >= 0.99
    )


def test_job_computes_base_counts_for_the_corpus(spark, corpus_dir, corpus):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert result.dtypes[:8] == list(
        zip([*BASE_COLUMNS, "kept"], ["bigint"] * 6 + ["boolean"] * 2)
    )
    assert bag(result.select(BASE_COLUMNS)) == bag(
        base_counts(*row) for row in corpus.items()
    )
