import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdelta.llm import queries
from snapdelta.llm.token_counts import TokenCache, _json_counter, count_tokens
from snapdelta.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag, get_file_mtimes

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counter(tokenizer_name):
    if tokenizer_name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCache(
        spark, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rows = edge_case_texts()
    for tokenizer_name in (
        BYTE_LEVEL_TOKENIZER,
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ):
        reference_counter = reference_token_counter(tokenizer_name)
        counts_df = count_tokens(
            documents(spark, rows),
            TokenCache(spark, str(tmp_path), resolve_tokenizer_path(tokenizer_name)),
        )
        assert bag(counts_df) == bag(
            (doc_id, len((text or "").encode()), reference_counter(text))
            for doc_id, text in rows
        )


def test_per_word_counting_matches_full_text_tokenization(spark):
    counter = _json_counter(
        read_tokenizer(spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )
    reference_counter = reference_token_counter(BYTE_LEVEL_TOKENIZER)
    edge_case_fragments = st.sampled_from(
        [" ", " ", "\n", "\xa0", "\x1c", "\u180e", "'s", "a", "1", "<|endoftext|>"]
    )

    @given(
        st.lists(edge_case_fragments | st.text(max_size=2), max_size=25).map("".join)
    )
    @settings(max_examples=500, deadline=None, database=None)
    def assert_counts_match(text):
        assert counter([text.encode()]) == [[reference_counter(text)]]

    assert_counts_match()


def test_only_distinct_cache_misses_are_encoded(
    spark, cache, tmp_path, without_broadcasts
):
    rows = [
        *[(doc_id, "a flood of copies") for doc_id in range(200)],
        (200, None),
        (201, ""),
    ]
    assert count_tokens(documents(spark, rows), cache).count() == 202
    assert cache.counts().count() == 2

    mtimes_before = get_file_mtimes(tmp_path)
    assert count_tokens(documents(spark, rows[::7]), cache).count() == 29
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert bag(count_tokens(documents(spark, [rows[0], (300, "new")]), cache)) == bag(
        [(0, 17, 4), (300, 3, 1)]
    )
    assert cache.counts().count() == 3


def test_texts_are_normalised_before_hashing(spark, cache):
    counts_df = count_tokens(
        documents(spark, [(1, "WORDS"), (2, "words")]), cache, F.lower
    )
    assert bag(counts_df) == bag([(1, 5, 1), (2, 5, 1)]) and cache.counts().count() == 1


def test_empty_table(spark, cache):
    assert count_tokens(documents(spark, []), cache).collect() == []


def test_rejects_unsupported_tokenizer_file_types(spark, tmp_path):
    with pytest.raises(ValueError, match="neither"):
        TokenCache(
            spark, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.tiktoken")
        )


def test_job_counts_tokens_in_the_corpus(spark, corpus_dir, corpus):
    reference_counter = reference_token_counter(BYTE_LEVEL_TOKENIZER)
    result = queries.token_counts(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    expected_counts = {
        doc_id: reference_counter(text) for doc_id, text in corpus.items()
    }
    assert bag(result) == bag(
        (doc_id, len(corpus[doc_id].encode()), num_tokens, num_tokens > 1024)
        for doc_id, num_tokens in expected_counts.items()
    )
