"""Line normalisation and 256-bit SimHash fingerprints."""

import hashlib
import string
from io import BytesIO

import numpy as np

FINGERPRINT_BITS = 256

_SHINGLE_BYTES = 5
_BLOCKS, _BLOCK_BITS = 8, 32
_NUM_PATTERNS = 128
_MIN_VOTERS = 7
_LINES_PER_BATCH = 512
_SEPARATORS = (string.punctuation + "\t\v\f\r").encode()
_ASCII_NORMALISATION_TABLE = bytes.maketrans(
    _SEPARATORS, b" " * len(_SEPARATORS)
).lower()


def normalise_lines(text: bytes) -> list[bytes]:
    """Split text into lower-case lines, with single spaces between words and no ASCII punctuation."""
    lowercased = (
        line if line.isascii() else line.decode(errors="replace").lower().encode()
        for line in BytesIO(text)
    )
    normalised = np.frombuffer(
        b"".join([b"\n", *lowercased, b"\n"]).translate(_ASCII_NORMALISATION_TABLE),
        np.uint8,
    )
    is_space = normalised == ord(" ")
    is_extra_space = is_space[1:] & (is_space[:-1] | (normalised[:-1] == ord("\n")))
    return [
        line.rstrip() for line in BytesIO(normalised[1:][~is_extra_space].tobytes())
    ]


class LineHasher:
    """Computes a SimHash over each line's distinct 5-byte shingles, in 8 blocks of 32 bits.

    A shingle's hash selects the single block it votes on, so a small edit leaves most blocks unchanged even in a
    short line. A block with too few shingles to be discriminative uses all the line's shingles. The hash also selects
    one of 128 fixed random vote patterns and its sign. Counting the shingles per pattern first reduces the vote to a
    small matrix product, whose integer sums are exact.
    """

    def __init__(self):
        random_bytes = np.frombuffer(
            hashlib.shake_128(b"line fingerprints").digest(
                _NUM_PATTERNS * FINGERPRINT_BITS
            ),
            np.int8,
        )
        self._votes = (
            random_bytes.reshape(_BLOCKS, _NUM_PATTERNS, _BLOCK_BITS).astype(np.float32)
            * 2
            + 1
        )

    def __call__(self, lines: list[bytes]) -> np.ndarray:
        """Return each line's fingerprint as a row of 64-bit words."""
        bits = np.empty((len(lines), _BLOCKS, _BLOCK_BITS), bool)
        for start in range(0, len(lines), _LINES_PER_BATCH):
            counts = _count_pattern_votes(lines[start : start + _LINES_PER_BATCH])
            bits[start : start + _LINES_PER_BATCH] = (
                counts.swapaxes(0, 1) @ self._votes
            ).swapaxes(0, 1) > 0
        return np.packbits(bits).view("<i8").reshape(len(lines), FINGERPRINT_BITS // 64)


def _distinct_shingles(lines: list[bytes]) -> np.ndarray:
    """Return sorted, distinct entries with the line index in the upper 9 bits and a shingle hash in the lower 23."""
    # Padding adds shingles for the start and end of each line, and prevents shingles from spanning lines.
    padding = b" " * (_SHINGLE_BYTES - 1)
    sizes = np.array([len(line) + len(padding) for line in lines])
    data = padding.join([b"", *lines, bytes(8)])
    shingles = (
        np.ndarray(sizes.sum(), "<u8", data, strides=1) << 64 - 8 * _SHINGLE_BYTES
    )
    shingles ^= shingles >> 32
    shingles *= 0x9E3779B97F4A7C15
    entries = (shingles >> 41).astype(np.uint32) | np.repeat(
        np.arange(len(lines), dtype=np.uint32) << 23, sizes
    )
    entries.sort()
    return entries[np.append(True, entries[1:] != entries[:-1])]


def _count_pattern_votes(lines: list[bytes]) -> np.ndarray:
    """Return the net shingle votes (positive minus negative) for each line, block and pattern."""
    # Hash layout, from the most significant bit: 3 bits for the block, 7 for the pattern and 1 for the sign.
    entries = _distinct_shingles(lines)
    counts = np.zeros((len(lines), _BLOCKS, _NUM_PATTERNS), np.float32)
    np.add.at(
        counts.reshape(-1),
        (entries >> 13).astype(np.intp),
        (entries >> 11 & 2).astype(np.float32) - 1,
    )
    block_starts = np.searchsorted(
        entries, np.arange(len(lines) * _BLOCKS, dtype=np.uint32) << 20
    )
    line_indices, block_indices = np.divmod(
        np.flatnonzero(np.diff(block_starts, append=len(entries)) < _MIN_VOTERS),
        _BLOCKS,
    )
    counts[line_indices, block_indices] = counts[line_indices].sum(axis=1)
    return counts
