"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space and \\x09-\\x0D, after
lower-casing A-Z. Splitting on ASCII white space never cuts a UTF-8 sequence,
so the bytes of a column can be hashed without decoding any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21  # bytes hashed at a time; bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z if ``fold_case``."""
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(max(n, BLOCK_BYTES + 1), np.uint64)
        done = 1
        while done < len(known):
            step = min(done, len(known) - done)
            known[done : done + step] = known[:step] * np.uint64(pow(base, done, 1 << 64))
            done += step
        _powers[base] = known
    return known[:n]


_WORD_VALUES = byte_values(fold_case=True)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (one more entry than rows); null counts as empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = starts[0] if len(starts) else 0
    return data[first : starts[-1] if len(starts) else 0], starts - first


def text_slices(column: pa.Array) -> Iterator[slice]:
    """Runs of rows with about BLOCK_BYTES of text, more only where one text is longer; work done on one at a time takes bounded memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.maximum(ends - 1, 0) // BLOCK_BYTES, prepend=-1, append=-1))
    return (slice(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:]))


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches with a column ``text``, cut into ones of bounded size (see ``text_slices``)."""
    return (batch.slice(rows.start, rows.stop - rows.start) for batch in batches for rows in text_slices(batch.column("text")))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a column in order, and each row's first word (one more entry than rows)."""
    data, starts = text_buffers(column)
    row_start = np.zeros(len(data) + 1, bool)
    row_start[starts] = True
    hashes, positions = [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # end a block before white space, so that no word is cut
            gap = np.flatnonzero(_SPACE[data[at + 1 : end + 1]])
            if len(gap):
                end = at + 1 + int(gap[-1])
                break
            end = min(end + BLOCK_BYTES, len(data))
        block, space = data[at:end], _SPACE[data[at:end]]
        before = np.empty(len(block), bool)
        before[0] = True
        before[1:] = space[:-1]
        begins = np.flatnonzero(~space & (before | row_start[at:end]))
        after = np.empty(len(block), bool)
        after[-1] = True
        after[:-1] = space[1:]
        ends = np.flatnonzero(~space & (after | row_start[at + 1 : end + 1])) + 1
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_WORD_VALUES[block] * powers(_BASE, len(block)), out=total[1:])
        inverse = powers(pow(_BASE, -1, 1 << 64), len(block))
        hashes.append(mix64((total[ends] - total[begins]) * inverse[begins] + (ends - begins).astype(np.uint64)))
        positions.append(begins + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), starts)
