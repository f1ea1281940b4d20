"""Shingle sets of documents and their compressed MinHash registers.

Each distinct word shingle gets one 64-bit hash. Its high bits choose one of
``REGISTERS`` buckets; a bucket keeps its smallest hash, compressed to the
number of leading zeros and the ``MANTISSA_BITS`` bits after the first one.
Empty buckets borrow the register of a pseudo-randomly chosen filled one, so
two registers agree with the documents' Jaccard similarity as probability even
for texts of a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlake.llm.words import mix64, word_hashes

REGISTERS = 168
MANTISSA_BITS = 10

_U = np.uint64
_BOUNDS = np.array([-(-(i << 64) // REGISTERS) for i in range(REGISTERS)], np.uint64)
_STEP = (1 << 64) // REGISTERS
_PROBES = (mix64(np.arange(1, REGISTERS * 48 + 1, dtype=np.uint64)) % _U(REGISTERS)).astype(np.int64).reshape(REGISTERS, 48)
_FACTORS = mix64(np.arange(101, 165, dtype=np.uint64)) | _U(1)
_BAND_SALT = mix64(np.arange(1001, 1001 + REGISTERS, dtype=np.uint64))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one document; a text with fewer words has its whole sequence as one shingle."""
    if not len(words):
        return words
    span = min(size, len(words))
    total = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        total += words[i : len(words) - span + 1 + i] * _FACTORS[i]
    found = np.sort(mix64(total + _U(span)))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's shingle set, from all of its words."""
    words, first = word_hashes(column)
    return (shingle_set(words[a:b], size) for a, b in zip(first[:-1], first[1:]))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The document's registers as 16-bit values; ``shingles`` must be sorted, distinct and not empty."""
    first = np.searchsorted(shingles, _BOUNDS)
    filled = first < np.append(first[1:], len(shingles))
    rest = np.maximum(shingles[first[filled]] - _BOUNDS[filled], _U(1)).astype(np.float64)
    kept = np.zeros(REGISTERS, np.uint16)
    # A double's exponent counts the leading zeros, and its fraction starts after the first one bit.
    kept[filled] = ((rest.view(np.uint64) >> _U(52 - MANTISSA_BITS)) - _U(1023 << MANTISSA_BITS)).astype(np.uint16)
    empty = np.flatnonzero(~filled)
    if len(empty):
        tries = filled[_PROBES[empty]]
        source = _PROBES[empty, tries.argmax(1)]
        lost = ~tries.any(1)
        if lost.any():  # very few filled buckets: take the next one in circular order
            full = np.flatnonzero(filled)
            source[lost] = full[np.searchsorted(full, empty[lost]) % len(full)]
        kept[empty] = kept[source]
    return kept


def rows_per_band(similarity: float) -> int:
    """The most registers per band with which two documents of this similarity miss each other in all bands less than once in 100,000 times."""
    fitting = [r for r in range(1, 13) if REGISTERS % r == 0 and (1 - similarity**r) ** (REGISTERS // r) < 1e-5]
    return max(fitting, default=1)


def band_keys(rows: np.ndarray, per_band: int) -> np.ndarray:
    """A 64-bit key for each band of each document; documents that share a key are candidates."""
    bands = rows.reshape(len(rows), -1, per_band).astype(np.uint64)
    total = np.zeros(bands.shape[:2], np.uint64) + _BAND_SALT[: bands.shape[1]]
    for i in range(per_band):
        total += (bands[:, :, i] + _U(1)) * _FACTORS[i]
    return mix64(total)


def collision_rate() -> float:
    """The chance that two different minima share a register: two draws of equal leading zeros (1/3) and mantissa."""
    return 2.0**-MANTISSA_BITS / 3


def estimated_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance collisions."""
    equal = (left == right).mean(axis=-1)
    chance = collision_rate()
    return (equal - chance) / (1 - chance)


def least_estimate(similarity: float, sizes: np.ndarray) -> np.ndarray:
    """The estimate below which documents of these sizes can't have the similarity: five standard errors less."""
    return similarity - 5 * np.sqrt(similarity * (1 - similarity) / np.clip(sizes, 1, REGISTERS))
