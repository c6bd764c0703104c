"""SentencePiece encoding and decoding, producing the same token ids as the `sentencepiece` library.

Each task concatenates the texts in a batch, finds all matching pieces with a suffix array, and computes the best
path through the resulting lattice (see `piece_lattice`). If no piece crosses a word boundary, words are deduplicated
within the batch before indexing. Neither encoding nor decoding requires a shuffle. Task memory scales with the batch
size or the longest text, whichever is larger.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    ranges,
    split_by_size,
)
from snapdelta.llm.documents import DOC_ID, TEXT
from snapdelta.llm.piece_lattice import PieceLattice
from snapdelta.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel
from snapdelta.llm.surface import to_binary_array
from snapdelta.llm.tokenizer_files import read_tokenizer

TOKEN_IDS = "token_ids"

# Delimits the concatenated words. It is outside the Unicode range, so no piece can contain it.
_SEPARATOR = 0x110000
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
_UNDECODABLE = re.compile("[\udc80-\udcff]")


class PieceDecoder:
    """Decodes token id lists to UTF-8. Control ids produce no output; null and out-of-range ids decode as unknown."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        self._unknown = model.unknown_id
        self._bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._starts = lengths_to_offsets(self._sizes)
        self._may_be_padded = np.array(
            [
                model.adds_leading_space and piece[0] == SPACE_MARK
                for piece in model.pieces
            ]
        )

    def __call__(self, id_lists: pa.Array) -> list[bytes]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._sizes)), ids, self._unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        starts = self._starts[ids]
        sizes = self._sizes[ids]

        # Strip the leading space added during encoding from each text's first non-empty piece.
        non_empty_idx = np.append(np.flatnonzero(sizes), len(ids))
        first_idx = non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])]
        first_idx = first_idx[first_idx < offsets[1:]]
        starts[first_idx] += self._may_be_padded[ids[first_idx]]
        sizes[first_idx] -= self._may_be_padded[ids[first_idx]]
        return to_binary_array(
            self._bytes[ranges(starts, sizes)], lengths_to_offsets(sizes)[offsets]
        ).to_pylist()


class PieceEncoder:
    """Encodes UTF-8 texts as token id lists. The `sentencepiece` library is used only for normalisation."""

    def __init__(self, model: PieceModel, lattice: PieceLattice):
        self._lattice = lattice
        self._unknown = model.unknown_id
        self._normalise = sentencepiece.SentencePieceProcessor(
            model_proto=model.content
        ).normalize
        self._by_words = not any(map(_CROSS_WORD_PATTERN.search, model.ids_of(NORMAL)))
        self._byte_ids = np.array(
            [token_id for _, token_id in sorted(model.ids_of(BYTE).items())], np.int32
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        normalised = [
            self._normalise(text.decode(errors="replace")).encode() for text in texts
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        word_offsets = self._word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary.cast(pa.large_string()))

        word_ids = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_ids]
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return to_list_array(
            lengths_to_offsets(token_counts)[first_word_idx],
            ids[ranges(id_offsets[word_ids], token_counts)],
        )

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets. A word starts at the beginning of each text and at each run of space markers."""
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_words:
            byte0, byte1, byte2 = SPACE_MARK.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_word_start[marker_offsets] = True
            is_word_start[marker_offsets + 3] = False
        is_word_start[text_offsets] = True
        return np.flatnonzero(is_word_start)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and each word's offsets into them."""
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy())
        concatenated = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<i4"
        )
        code_points = np.insert(concatenated, word_ends, _SEPARATOR)
        piece_ids, piece_ends = self._lattice.segment(code_points)

        is_separator = code_points[piece_ends - 1] == _SEPARATOR
        is_unknown = (piece_ids == self._unknown) & ~is_separator
        token_counts = (~is_separator).astype(np.int64)
        unknown_code_points = code_points[piece_ends[is_unknown] - 1]
        if len(self._byte_ids):
            token_counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, side="right"
            )
        else:
            token_counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
        ids = np.repeat(piece_ids, token_counts)
        offsets = lengths_to_offsets(token_counts)
        if len(self._byte_ids):
            fallback_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[fallback_bytes]
        return ids, np.concatenate([[0], offsets[1:][is_separator]])


def _encode_batch(
    encoder: PieceEncoder, decoder: PieceDecoder, texts: list[bytes]
) -> list:
    id_lists = encoder(texts)
    is_lossless = [text == decoded for text, decoded in zip(texts, decoder(id_lists))]
    return [id_lists, pc.list_value_length(id_lists), is_lossless]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, the full text's `token_ids`, `n_tokens` and `lossless` for each input row, including duplicates.

    No BOS or EOS token is added, and a null or empty text has no tokens. `lossless` is true if decoding reproduces
    the text exactly; it is false if normalisation changes the text or the text contains the model's space marker.
    """
    model = PieceModel.parse(read_tokenizer(docs.sparkSession, model_path))
    lattice = PieceLattice(model)
    encoded = map_text_batches(
        F.col(TEXT),
        lambda: partial(
            _encode_batch, PieceEncoder(model, lattice), PieceDecoder(model)
        ),
        f"{TOKEN_IDS} array<int>, n_tokens bigint, lossless boolean",
    )
    return docs.select(DOC_ID, encoded.alias("encoded")).select(DOC_ID, "encoded.*")


def decode_pieces(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text` for each input row.

    A null list decodes to an empty string, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = PieceDecoder(
        PieceModel.parse(read_tokenizer(encoded_docs.sparkSession, model_path))
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in split_by_size(
                batch, pc.list_value_length(batch), BATCH_BYTES
            ):
                texts = (
                    text.decode(errors="surrogateescape") for text in decoder(id_lists)
                )
                yield pa.array(
                    [_UNDECODABLE.sub("\ufffd", text) for text in texts], pa.string()
                )

    return encoded_docs.select(DOC_ID, decode(TOKEN_IDS).alias(TEXT))
