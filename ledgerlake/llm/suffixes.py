"""Suffix arrays by induced sorting, and permuted common prefixes.

Suffixes are larger (L) or smaller (S) than their right neighbour. Sorting the
leftmost S suffixes of each run (LMS) is enough to induce the order of all
others in linear time; they are named by their substrings and sorted by the same
procedure on the shorter string of names. Strings with few distinct symbols are
induced a bucket at a time with numpy; short strings of many names, one suffix
at a time.
"""

from __future__ import annotations

import numpy as np

SCALAR_SHARE = 48  # strings with fewer symbols than this per distinct one are induced one suffix at a time


def _types(s: np.ndarray) -> np.ndarray:
    """True for S suffixes; the last suffix, followed by the end, is L."""
    small = np.zeros(len(s), bool)
    if len(s) > 1:
        step = np.sign(s[1:].astype(np.int64) - s[:-1])
        at = np.where(step != 0, np.arange(len(step)), len(step))
        following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where the symbol changes
        known = following < len(step)
        small[:-1][known] = step[following[known]] > 0
    return small


def _place(found: np.ndarray, symbols: np.ndarray, order: np.ndarray, edge: np.ndarray, forward: bool) -> None:
    """Put suffixes at the edges of their buckets, keeping their sequence, and move the edges."""
    rank = np.argsort(symbols, kind="stable")
    symbols, found = symbols[rank], found[rank]
    first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    counts = np.diff(np.append(first, len(symbols)))
    within = np.arange(len(symbols)) - np.repeat(first, counts)
    if forward:
        order[edge[symbols] + within] = found
        edge[symbols[first]] += counts
    else:
        order[edge[symbols] - 1 - within] = found
        edge[symbols[first]] -= counts


def _induce_buckets(s: np.ndarray, small: np.ndarray, lms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order; a bucket at a time."""
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(s), -1, np.int64)
    head, symbols = starts.copy(), s[lms]
    lms_ends = np.searchsorted(symbols, np.arange(len(counts)), side="right")
    lms_starts = np.concatenate(([0], lms_ends[:-1]))
    last = len(s) - 1
    order[head[s[last]]] = last  # the end of the string comes before every symbol
    head[s[last]] += 1
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < head[c]:
            now = order[done : head[c]]
            done = head[c]
            before = now[now > 0] - 1
            before = before[~small[before]]
            if len(before):
                _place(before, s[before], order, head, True)
        if lms_starts[c] < lms_ends[c]:
            before = lms[lms_starts[c] : lms_ends[c]] - 1
            _place(before, s[before], order, head, True)
    tail = ends.copy()
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        while done > tail[c]:
            now = order[tail[c] : done][::-1]
            done = tail[c]
            before = now[now > 0] - 1
            before = before[small[before]]
            if len(before):
                _place(before, s[before], order, tail, False)
        now = order[starts[c] : head[c]][::-1]
        before = now[now > 0] - 1
        before = before[small[before]]
        if len(before):
            _place(before, s[before], order, tail, False)
    return order


def _induce_suffixes(s: np.ndarray, small: np.ndarray, lms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The same as ``_induce_buckets``, one suffix at a time."""
    text, is_small, n = s.tolist(), small.tolist(), len(s)
    ends = np.cumsum(counts)
    order, tail = [-1] * n, ends.tolist()
    for i in reversed(lms.tolist()):
        tail[text[i]] -= 1
        order[tail[text[i]]] = i
    head = (ends - counts).tolist()
    order[head[text[-1]]] = n - 1
    head[text[-1]] += 1
    for k in range(n):
        i = order[k] - 1
        if i >= 0 and not is_small[i]:
            c = text[i]
            order[head[c]] = i
            head[c] += 1
    tail = ends.tolist()
    for k in range(n - 1, -1, -1):
        i = order[k] - 1
        if i >= 0 and is_small[i]:
            c = text[i]
            tail[c] -= 1
            order[tail[c]] = i
    return np.array(order, np.int64)


def _names(s: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For LMS suffixes in order of their substrings: numbers that are equal for equal substrings."""
    stop = np.full(len(s) + 1, len(s))
    stop[lms[:-1]] = lms[1:]  # a substring ends with the next LMS symbol
    length = stop[ordered] - ordered + (stop[ordered] < len(s))
    differs = np.concatenate(([True], (length[1:] != length[:-1]) | (stop[ordered[1:]] == len(s)) | (stop[ordered[:-1]] == len(s))))
    at, offset = np.flatnonzero(~differs), 0
    while len(at):
        at = at[length[at] > offset]
        unequal = s[ordered[at] + offset] != s[ordered[at - 1] + offset]
        differs[at[unequal]] = True
        at, offset = at[~unequal], offset + 1
    return np.cumsum(differs) - 1


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a string of small non-negative integers, in order."""
    if len(s) < 2:
        return np.arange(len(s))
    counts = np.bincount(s)
    induce = _induce_suffixes if len(s) < SCALAR_SHARE * np.count_nonzero(counts) else _induce_buckets
    small = _types(s)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        order = induce(s, small, lms[np.argsort(s[lms], kind="stable")], counts)
        is_lms = np.zeros(len(s), bool)
        is_lms[lms] = True
        ordered = order[is_lms[order]]
        names = _names(s, lms, ordered)
        if names[-1] + 1 < len(lms):
            shorter = np.empty(len(s), np.int64)
            shorter[ordered] = names
            ordered = lms[suffix_array(shorter[lms])]
        lms = ordered
    return induce(s, small, lms, counts)


def permuted_common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By position in the string: the length shared with the suffix before it in order, and that suffix (-1 for the first).

    A suffix whose predecessor is preceded by the same symbol shares one less than
    the suffix a place to the left, so only the others are compared.
    """
    n = len(s)
    previous = np.empty(n, np.int64)
    previous[order[0]], previous[order[1:]] = -1, order[:-1]
    compared = (previous <= 0) | (np.arange(n) == 0)
    rest = np.flatnonzero(~compared)
    compared[rest] = s[rest - 1] != s[previous[rest] - 1]
    at = np.flatnonzero(compared & (previous >= 0))
    shared = np.zeros(n, np.int64)
    offset = 0
    while len(at):
        at = at[np.maximum(at, previous[at]) + offset < n]
        at = at[s[at + offset] == s[previous[at] + offset]]
        offset += 1
        shared[at] = offset
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(shared[last] - (np.arange(n) - last), 0), previous
