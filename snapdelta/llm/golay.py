"""Fuzzy hash keys from the binary Golay code: 64-bit fingerprints within Hamming distance 4 always share a key.

The (23, 12) code is perfect: every 23-bit word is within 3 bits of exactly one codeword, its *nearest*. A word's
*nearby* codewords are those nearest to it or to its one-bit neighbours; there are 1 or 6. Words 1 bit apart have
each other's nearest codeword nearby, and words 2 bits apart share the one nearest to a word between them.

A fingerprint is split into three segments. By the pigeonhole principle, 4 differing bits leave two cases:

* One segment is equal and another differs in at most 2 bits. The key is the equal segment and a nearby codeword.
* The segments differ in 1, 1 and 2 bits. The key is a nearby codeword of each. Where 1 bit differs, either side's
  nearest codeword works, so only triples with at least one nearest codeword are needed.

This gives about 100 keys of 33 to 36 bits. Single 12-bit indices would need fewer keys, but would put a fixed
fraction of the corpus in each bucket; these keys limit random collisions to a few dozen per bucket at 50 billion
fingerprints.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of at most 4 bits, sorted by Hamming weight and padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each 23-bit word's nearby codewords, nearest first and padded with -1."""
    corrections = _SYNDROME_TABLE[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of keys for each signed 64-bit fingerprint. Negative entries are padding."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    keys = [
        key_type << 3 * _INDEX_BITS
        | segments[exact_idx][:, None] << _INDEX_BITS
        | nearby[fuzzy_idx]
        for key_type, (exact_idx, fuzzy_idx) in enumerate(
            permutations(range(3), 2), start=1
        )
    ]
    first, second, third = np.array(
        [
            triple
            for triple in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in triple
        ]
    ).T
    keys.append(
        nearby[0][:, first] << 2 * _INDEX_BITS
        | nearby[1][:, second] << _INDEX_BITS
        | nearby[2][:, third]
    )
    return np.hstack(keys)
