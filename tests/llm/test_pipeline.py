from collections import Counter
from random import Random

import sentencepiece

import corpus_pipeline
from snapdelta.llm.queries import PIECE_TOKENIZER
from snapdelta.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_texts, generate_text
from tests.support import bag, make_df


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = make_df(
        spark, [(100, 1), (901, 0), (101, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_drops_expected_rows_and_leaves_the_rest_unmodified(spark, tmp_path):
    rng = Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 50), "hot" if doc_id % 2 else f"small{doc_id % 6}")
        for doc_id in range(100, 220)
    ]
    long_text = generate_text(rng, 3_000)
    injected_rows = [
        (901, generate_text(rng, 60).replace(" ", "*** "), "hot"),
        (902, clean_rows[0][1].encode().lower().decode(), "small4"),
        (903, long_text, "small0"),
        (904, f"{long_text} More.", "small0"),
    ]
    write_tables(spark, tmp_path, [*clean_rows, *injected_rows, *edge_case_texts()])

    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes and bag(docs) <= bag(input_docs)
        dropped_ids[name] = {
            row[0] for row in bag(input_docs) - bag(docs) if (row[0] or 0) >= 100
        }

    assert [
        dropped_ids[name]
        for name in ("quality_rules", "exact_dedup", "simhash_near_dedup")
    ] == [{901}, {100}, {904}]
    source_counts = Counter(row.source for row in docs.collect())
    # The hot source is capped at the average document count per source, rounded up.
    assert source_counts["hot"] == -(
        -input_docs.count() // input_docs.select("source").distinct().count()
    )
    assert all(doc_id % 2 for doc_id in dropped_ids["source_mixing"]) and (
        source_counts["small2"],
        source_counts["hot"],
    ) == (20, 25)
    assert (
        corpus_pipeline.encode_documents(spark, docs, str(tmp_path))
        .filter("lossless")
        .count()
        == docs.count()
    )


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_tokenizes_deduplicated_high_quality_documents(
    spark, corpus_dir, corpus, quality
):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_TOKENIZER)
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        row.token_ids == processor.encode(corpus[row.doc_id])
        and quality.get(row.doc_id, 1)
        for row in rows
    )
    assert (
        len({corpus[row.doc_id].lower() for row in rows})
        == len(rows)
        > 0.65 * len(corpus)
    )
