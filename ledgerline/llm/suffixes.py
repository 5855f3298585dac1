"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def _eights(text: np.ndarray) -> np.ndarray:
    """For each position and the end, the next eight bytes as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text) + 1, np.uint64)
    for j in range(8):
        out = (out << np.uint64(8)) | padded[j : j + len(out)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in lexicographic order.

    Larsson and Sadakane's refinement: suffixes are first grouped by eight bytes. A suffix's group number then serves
    as the sort key of the suffixes that start before it, which doubles the compared length each time, and only groups
    of more than one suffix are sorted again.
    """
    n = len(text)
    key = _eights(text)[:n]
    # A suffix shorter than eight bytes comes before a longer one with zero bytes in its place.
    order = np.argsort(key[::-1], kind="stable")
    order = n - 1 - order
    key = key[order]
    first = np.concatenate([[True], (key[1:] != key[:-1]) | (np.maximum(order[1:], order[:-1]) > n - 8)])[:n]
    rank = np.full(n + 1, -1, np.int64)
    group = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank[order] = group
    length = 8
    open_slots = np.flatnonzero(~first | ~np.append(first[1:], True))
    while len(open_slots):
        at = order[open_slots]
        old = rank[at]
        sort_key = old * (n + 1) + rank[np.minimum(at + length, n)] + 1
        by = np.argsort(sort_key, kind="stable")
        at, sort_key = at[by], sort_key[by]
        order[open_slots] = at
        first = np.concatenate([[True], sort_key[1:] != sort_key[:-1]])
        rank[at] = np.maximum.accumulate(np.where(first, open_slots, 0))
        open_slots = open_slots[~first | ~np.append(first[1:], True)]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of ``text``, the length its suffix shares with the one before it in ``order``.

    Kasai's observation: from one position to the next this length falls by at most one, and by exactly one where the
    bytes before both suffixes are equal. So only the other positions are compared, and their lengths carried on.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[0]] = -1
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (before <= 0)
    inner = ~fresh
    fresh[inner] = text[at[inner] - 1] != text[before[inner] - 1]
    start = np.flatnonzero(fresh)
    length = np.zeros(len(start), np.int64)
    live = np.flatnonzero(before[start] >= 0)
    eights = _eights(text)
    while len(live):
        a, b = start[live] + length[live], before[start[live]] + length[live]
        differ = eights[a] ^ eights[b]
        equal = np.zeros(len(live), np.int64)
        for bits in range(0, 64, 8):
            equal += differ < np.uint64(1 << bits)
        equal = np.minimum(equal, n - np.maximum(a, b))
        length[live] += equal
        live = live[equal == 8]
    reach = np.zeros(n, np.int64)
    reach[start] = start + length
    return np.maximum(np.maximum.accumulate(reach) - at, 0)
