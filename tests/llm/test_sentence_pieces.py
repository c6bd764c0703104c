import struct
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece

from snapdelta.llm import queries
from snapdelta.llm.piece_lattice import PieceLattice
from snapdelta.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from snapdelta.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from snapdelta.llm.suffix_array import find_occurrences, build_suffix_array
from snapdelta.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag, make_df, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def build_model_file(algorithm, pieces):
    """Serialize a synthetic SentencePiece model protobuf from (piece, score, type) tuples."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0.0, UNKNOWN), *pieces]
    serialized_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in entries
    )
    return (
        serialized_pieces
        + encode_field(2, bytes([0x18, algorithm]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_encoding_matches_sentencepiece(model_proto, texts):
    model = PieceModel.parse(model_proto)
    actual = PieceEncoder(model, PieceLattice(model))(
        [text.encode() for text in texts]
    ).to_pylist()
    assert actual == sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_binary_search_finds_every_occurrence():
    rng = np.random.default_rng(0)
    symbols = rng.integers(3, size=300)
    patterns = rng.integers(3, size=(80, 6))
    lengths = rng.integers(7, size=80)
    expected = [
        (start, pattern_index)
        for pattern_index, length in enumerate(lengths)
        for start in range(300)
        if length
        and symbols[start : start + length].tolist()
        == patterns[pattern_index, :length].tolist()
    ]
    assert list(zip(*find_occurrences(symbols, patterns, lengths))) == sorted(expected)


def test_suffixes_are_sorted_when_ranks_and_positions_overflow_packed_key():
    symbols = np.random.default_rng(0).integers(8, size=2_200_000)
    padded = np.append(symbols + 1, [0] * 15)
    suffix_array = build_suffix_array(symbols, 30)
    prefixes = sum(
        padded[suffix_array + offset] << 4 * (14 - offset) for offset in range(15)
    )
    assert (np.bincount(suffix_array) == 1).all() and (np.diff(prefixes) >= 0).all()


def test_random_strings_of_pieces_and_spaces(model_path, library):
    rng = Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, 32_000)
    ]
    texts = [
        "".join(rng.choices(pieces[:limit], k=12))
        for limit in (50, 2_000, 32_000)
        for _ in range(1_500)
    ]
    texts += [
        character * length + suffix
        for character in " -=a.*"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert_encoding_matches_sentencepiece(Path(model_path).read_bytes(), texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(4))
def test_small_models_without_byte_fallback(algorithm, seed):
    rng = Random(seed)
    pieces = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(60)),
        }
    )
    # These BPE scores often tie, and merges do not necessarily occur in score order.
    scores = [
        -rng.randrange(8) if algorithm == BPE else -rng.randrange(1, 999) / 64
        for _ in pieces
    ]
    texts = ["".join(rng.choices("aaabb ?", k=rng.randrange(40))) for _ in range(500)]
    assert_encoding_matches_sentencepiece(
        build_model_file(algorithm, zip(pieces, scores, [NORMAL] * len(pieces))), texts
    )


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="supported"):
        PieceModel.parse(build_model_file(BPE, [("<mask>", 0.0, USER_DEFINED)]))


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, model_path, library
):
    encoded_df = encode_pieces(documents(spark, edge_case_texts()), model_path)
    expected = [
        (doc_id, tuple(library.encode(text or "")), text or "")
        for doc_id, text in edge_case_texts()
    ]
    actual = [
        (doc_id, tuple(ids), count, lossless)
        for doc_id, ids, count, lossless in collect_tuples(encoded_df)
    ]
    assert bag(actual) == bag(
        (doc_id, ids, len(ids), "▁" not in text) for doc_id, ids, text in expected
    )
    assert bag(decode_pieces(encoded_df, model_path)) == bag(
        (doc_id, text.replace("▁", " ")) for doc_id, _, text in expected
    )
    assert "Exchange" not in physical_plan(encoded_df)


def test_decodes_edge_case_token_ids(spark, model_path, library):
    valid_sequences = [
        [],
        [1, 272, 2],
        [0, 272],
        [28705, 28705],
        [35, 272],
        [3 + 0xE2, 3 + 0x82, 272],
        [2],
    ]
    rows = [*enumerate(valid_sequences), (10, None), (11, [-1, None, 32_000])]
    decoded = dict(
        collect_tuples(
            decode_pieces(
                make_df(spark, rows, "doc_id long, token_ids array<int>"), model_path
            )
        )
    )
    assert decoded == {
        **dict(enumerate(map(library.decode, valid_sequences))),
        10: "",
        11: " ⁇ " * 3,
    }


def test_tables_without_text(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
    assert collect_tuples(encode_pieces(documents(spark, [(1, None)]), model_path)) == [
        (1, [], 0, True)
    ]


def test_job_encodes_the_corpus(spark, corpus_dir, corpus, library):
    rows = collect_tuples(queries.piece_encodings(spark, corpus_dir))
    assert {doc_id: ids for doc_id, ids, _, _ in rows} == {
        doc_id: library.encode(text) for doc_id, text in corpus.items()
    }
    assert all(lossless for *_, lossless in rows)
