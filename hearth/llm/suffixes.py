"""Suffix arrays over words, for operators that look for equal stretches of text."""

from __future__ import annotations

import numpy as np


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``words`` (codes of 0 or more) start, in the order of their codes.

    The first sort looks at as many words as fit into 63 bits.  After that only suffixes that
    are still equal are sorted again, each time by twice as many words.
    """
    count = len(words)
    if count < 2:
        return np.arange(count)
    bits = max(int(words.max() + 1).bit_length(), 1)
    reach = min(max(63 // bits, 1), count)
    padded = np.concatenate([words.astype(np.int64) + 1, np.zeros(reach, np.int64)])
    keys = padded[:count].copy()
    for place in range(1, reach):
        keys <<= bits
        keys |= padded[place : place + count]
    order = np.argsort(keys)
    slots, keys = np.arange(count), keys[order]
    rank = np.empty(count, np.int64)
    while True:
        # A suffix ranks as the first slot of its group; groups of one are done.
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        heads = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        rank[order[slots]] = heads
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        own = order[slots]
        after = own + reach
        keys = rank[own] * (count + 1) + np.where(after < count, rank[np.minimum(after, count - 1)] + 1, 0)
        again = np.argsort(keys)
        order[slots], keys = own[again], keys[again]
        reach *= 2


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it; 0 for the first."""
    count = len(words)
    shared = np.zeros(count, np.int64)
    before = np.full(count, -1)
    before[order[1:]] = order[:-1]
    text, length = words.tolist() + [-1], 0
    lengths = []
    for at, other in enumerate(before.tolist()):
        if other < 0:
            length = 0
        else:
            while text[at + length] == text[other + length]:
                length += 1
        lengths.append(length)
        length = max(length - 1, 0)
    shared[:] = np.array(lengths, np.int64)[order]
    return shared


def narrow(
    words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The part of each range ``order[low:high]`` whose suffixes have the code ``wanted`` at ``depth``.

    All suffixes of a range begin with the same ``depth`` words.  ``words`` ends in a code that
    no search asks for.
    """

    def first_not_below(code: np.ndarray, begin: np.ndarray) -> np.ndarray:
        begin, end = begin.copy(), high.copy()
        while (open_ := np.flatnonzero(begin < end)).size:
            middle = (begin[open_] + end[open_]) // 2
            below = words[np.minimum(order[middle] + depth, len(words) - 1)] < code[open_]
            begin[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
        return begin

    start = first_not_below(wanted, low)
    return start, first_not_below(wanted + 1, start)
