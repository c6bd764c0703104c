import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapdelta.llm import queries
from snapdelta.llm.attention import Bags, forward, loss_gradient, init_network
from snapdelta.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpora import documents, edge_case_texts, generate_text
from tests.support import bag, make_df


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = {
        name: rng.normal(size=value.shape)
        for name, value in init_network(3, rng, 4).items()
    }
    bags = Bags(
        rng.normal(size=(8, 3)),
        rng.integers(9, size=24),
        np.arange(9) * 3,
        np.array([0, 1, 5, 8]),
    )
    targets = np.array([1, 0, 1])

    def perturbed_loss(name, delta):
        scores = forward({**network, name: network[name] + delta}, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in loss_gradient(network, bags, targets).items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        assert (
            perturbed_loss(name, delta) - perturbed_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_corrupted_passage_at_any_position(spark):
    rng, texts, corrupted_indices = Random(0), [], {}
    for doc_id in range(300):
        passages = [generate_text(rng, 64) for _ in range(rng.randint(3, 12))]
        if doc_id % 2:
            corrupted_indices[doc_id] = rng.randrange(len(passages))
            passages[corrupted_indices[doc_id]] = passages[
                corrupted_indices[doc_id]
            ].replace(" ", "### ")
        texts.append("\n".join(passages))
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs,
        labels(
            spark,
            [(doc_id, int(doc_id not in corrupted_indices)) for doc_id in range(200)],
        ),
    )
    held_out_rows = score_quality(docs, model).filter("doc_id >= 200").collect()
    assert all(
        (row.score < 0.3) == (row.doc_id in corrupted_indices) for row in held_out_rows
    )
    assert all(
        np.argmax(row.attention) == corrupted_indices[row.doc_id]
        for row in held_out_rows
        if row.doc_id in corrupted_indices
    )


def test_classifier_learns_lexical_features(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 90)} {('jackpot', 'harvest')[doc_id % 2]} {generate_text(rng, 70)}"
        for doc_id in range(700)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    )
    held_out_rows = score_quality(docs, model).filter("doc_id >= 600").collect()
    assert (
        np.mean([round(row.score) == row.doc_id % 2 for row in held_out_rows]) >= 0.95
    )


def test_edge_case_texts_and_labels(spark):
    docs = documents(spark, edge_case_texts())
    model = fit_quality_model(
        docs,
        labels(
            spark, [(-2, 0), (-1, 0), (19, 1), (19, 1), (3, None), (None, 1), (4, 7)]
        ),
    )
    rows = score_quality(docs, model).collect()
    assert bag((row.doc_id,) for row in rows) == bag(
        row[:1] for row in edge_case_texts()
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in rows
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, None)]), model).first().score == 0.5


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, corpus, quality, tmp_path
):
    result = queries.quality_scores(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = result.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in corpus
    }
    is_correct = [
        row.predicted == quality[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in quality
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in quality.items()]
    pq.write_table(
        pa.table({"doc_id": list(quality), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": list(corpus), "text": list(corpus.values())}),
        tmp_path / "documents.parquet",
    )
    assert bag(queries.quality_scores(spark, str(tmp_path))) == bag(rows)
