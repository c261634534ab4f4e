"""Fuzzy join keys for 64-bit fingerprints: any two within Hamming distance 3 always share a key.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of its 4,096
codewords, whose 12-bit index is the word's hash. The 23 neighbours of a word decode to only one or
six codewords. Words one bit apart differ in parity, so they share an index if even-parity words use
their own index and odd-parity words use those of their neighbours.

A fingerprint is split into three segments. By the pigeonhole principle, three bit errors either fall one per
segment, or leave one segment exact and another with at most one error. The keys are therefore every triple of
segment indices (36 bits), and every exact segment paired with every index of another segment (33 bits or more).
This gives about 50 keys per fingerprint, and unrelated fingerprints collide with probability about 2e-8.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# Golay code generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_INDICES = 6
_NO_INDEX = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome, its remainder modulo the generator polynomial."""
    remainders = words.astype(np.int64)
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return remainders


@cache
def _build_syndrome_table() -> np.ndarray:
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(_LENGTH), weight)
    ]
    errors = np.array(patterns)
    return errors[np.argsort(_compute_syndromes(errors))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _build_syndrome_table()[_compute_syndromes(words)]) >> _CHECK_BITS


def _nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row of distinct codeword indices per word, padded to length six with -1."""
    flip_masks = np.outer(np.bitwise_count(words) & 1, 1 << np.arange(_LENGTH))
    indices = np.sort(decode(words[:, None] ^ flip_masks))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _NO_INDEX
    return np.sort(indices)[:, -_MAX_INDICES:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for the int64 `fingerprints`, and a parallel array of the fingerprint each key came from."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [_nearby_indices(segment) for segment in segments]
    key_prefixes = indices[0][:, :, None] << _INDEX_BITS | indices[1][:, None]
    triple_keys = key_prefixes[..., None] << _INDEX_BITS | indices[2][:, None, None]
    pair_keys = [
        table_id << 3 * _INDEX_BITS
        | segments[exact][:, None] << _INDEX_BITS
        | indices[fuzzy]
        for table_id, (exact, fuzzy) in enumerate(permutations(range(3), 2), start=1)
    ]
    keys = np.hstack([triple_keys.reshape(-1, _MAX_INDICES**3), *pair_keys])
    # Keys built from the _NO_INDEX sentinel are negative.
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
