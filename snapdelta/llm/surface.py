"""Extract words, character classes and language-independent surface features from batches of text."""

import string
import zlib

import numpy as np
import pyarrow as pa

from snapdelta.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# UTF-8 byte classes. A non-ASCII character is one lead byte (WIDE) followed by continuation bytes (TRAILING).
SPACE, TRAILING, LOWER, UPPER, WIDE, DIGIT, SYMBOL, STOP, SHOUT, OTHER = range(10)
_BYTES_BY_CLASS = {
    SPACE: b" \t\n\x0b\x0c\r",
    TRAILING: bytes(range(0x80, 0xC0)),
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    WIDE: bytes(range(0xC0, 0x100)),
    DIGIT: string.digits.encode(),
    SYMBOL: b"#*$%&|<>",
    STOP: b".,;:?",
    SHOUT: b"!",
}
_CLASS_OF_BYTE = bytes(
    next((kind for kind in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[kind]), OTHER)
    for byte in range(256)
)
_PUNCTUATION = string.punctuation.encode()
_PAIR_WINDOW_WORDS = 64

SURFACE_FEATURES = (
    "lower_share",
    "upper_share",
    "wide_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "shout_share",
    "other_share",
    "log_words",
    "log_word_length",
    "symbol_ended_words",
    "stuttered_words",
    "repeated_word_pairs",
)


class TextBatch:
    """Newline-terminated texts concatenated into one buffer and split into words on ASCII whitespace.

    Consecutive spans, such as lines, are described by `bounds`: byte offsets from 0 to the end of the buffer.
    """

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(joined, np.uint8)
        self.classes = np.frombuffer(joined.translate(_CLASS_OF_BYTE), np.uint8)
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in texts])

        in_word = self.classes != SPACE
        word_edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.word_starts = word_edges[::2].copy()
        self.word_ends = word_edges[1::2].copy()
        self._words = to_binary_array(
            self.data[in_word], lengths_to_offsets(self.word_ends - self.word_starts)
        ).dictionary_encode()
        self.word_ids = self._words.indices.to_numpy().astype(np.int64)

    def word_hashes(self) -> np.ndarray:
        """Return a 32-bit hash per word, stable across batches, ignoring ASCII case and surrounding punctuation."""
        vocabulary = self._words.dictionary.to_numpy(zero_copy_only=False)
        return np.array(
            [zlib.crc32(word.lower().strip(_PUNCTUATION)) for word in vocabulary],
            np.uint32,
        )[self.word_ids]

    def word_bounds(self, bounds: np.ndarray) -> np.ndarray:
        """Convert span bounds from byte offsets to word offsets."""
        return np.searchsorted(self.word_starts, bounds)

    def class_counts(self, bounds: np.ndarray) -> np.ndarray:
        """Count the bytes of each class in each span."""
        num_classes = OTHER + 1
        flat_indices = np.repeat(
            np.arange(len(bounds) - 1) * num_classes, np.diff(bounds)
        )
        flat_indices += self.classes
        return np.bincount(
            flat_indices, minlength=(len(bounds) - 1) * num_classes
        ).reshape(-1, num_classes)

    def features(self, bounds: np.ndarray) -> np.ndarray:
        """Compute SURFACE_FEATURES for each span. All features are zero for a span without words."""
        counts = self.class_counts(bounds)[:, LOWER:]
        num_chars = counts.sum(axis=1)
        word_bounds = self.word_bounds(bounds)
        num_words = np.diff(word_bounds)
        span_ids = offsets_to_segment_ids(word_bounds)
        word_ids = self.word_ids

        def compute_word_fraction(matched_span_ids: np.ndarray) -> np.ndarray:
            return np.bincount(matched_span_ids, minlength=len(num_words)) / np.maximum(
                num_words, 1
            )

        last_byte_class = self.classes[self.word_ends - 1]
        in_same_span = span_ids[1:] == span_ids[:-1]
        bigram_ids = factorise(
            pa.array((word_ids[:-1] << 32 | word_ids[1:])[in_same_span])
        )
        # Count repeated bigrams only within a window, since any sufficiently long text contains repeats.
        window_start = (
            np.arange(len(word_ids))
            - (np.arange(len(word_ids)) - word_bounds[span_ids]) % _PAIR_WINDOW_WORDS
        )
        bigram_keys = np.sort(window_start[1:][in_same_span] << 32 | bigram_ids)
        columns = [
            np.sqrt(counts / np.maximum(num_chars, 1)[:, None]),
            np.log1p(np.minimum(num_words, 100)) / 4,
            np.log1p(np.minimum(num_chars / np.maximum(num_words, 1), 100)) / 4,
            compute_word_fraction(
                span_ids[(last_byte_class == SYMBOL) | (last_byte_class == SHOUT)]
            ),
            compute_word_fraction(
                span_ids[1:][in_same_span & (word_ids[1:] == word_ids[:-1])]
            ),
            compute_word_fraction(
                span_ids[bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 32]
            ),
        ]
        return np.column_stack(columns).astype(np.float32)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap consecutive byte spans in a zero-copy Arrow array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def factorise(values: pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
