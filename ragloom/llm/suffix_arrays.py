"""Suffix arrays by induced sorting, with whole buckets handled at once.

Suffixes are classified as smaller or larger than the next one. Those that are
smaller while the one before is larger ("leftmost smaller") are sorted first;
their order induces that of all others in two linear sweeps over the buckets
of first characters. A sweep moves arrays rather than single suffixes: what a
bucket induces in itself forms the next array of that bucket.
"""

from __future__ import annotations

import numpy as np

#: Compared at most by the common prefixes below.
LONGEST_PREFIX = 256


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; ``s`` ends with
    its only smallest character."""
    ends = np.append(np.flatnonzero(s[1:] != s[:-1]), len(s) - 1)  # of runs of one character
    up = np.append(s[ends[:-1]] < s[ends[:-1] + 1], True)
    return np.repeat(up, np.diff(ends, prepend=-1))


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost-smaller ``seeds``."""
    size = int(s.max()) + 1
    first = np.searchsorted(s[seeds], np.arange(size + 1))  # seeds are grouped by character
    larger_of: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller_of: list[list[np.ndarray]] = [[] for _ in range(size)]

    def spread(suffixes: np.ndarray, kind: bool, to: list[list[np.ndarray]], own: int) -> np.ndarray:
        """Append the preceding suffixes of one kind to their buckets, in
        order; returns those of bucket ``own``."""
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == kind]
        chars = s[before]
        order = np.argsort(chars, kind="stable")
        before, chars = before[order], chars[order]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        mine = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if (c := s[part[0]]) == own:
                mine = part
            else:
                to[c].append(part)
        return mine

    none = np.empty(0, seeds.dtype)
    for c in range(size):
        wave = np.concatenate([none, *larger_of[c]])
        larger_of[c] = []
        while len(wave):
            larger_of[c].append(wave)
            wave = spread(wave, False, larger_of, c)
        spread(seeds[first[c] : first[c + 1]], False, larger_of, c)
    out = []
    for c in range(size - 1, -1, -1):  # from the largest suffix down
        wave = np.concatenate([none, *smaller_of[c]])
        smaller_of[c] = []
        while len(wave):
            smaller_of[c].append(wave)
            wave = spread(wave, True, smaller_of, c)
        large = np.concatenate([none, *larger_of[c]])[::-1]
        spread(large, True, smaller_of, c)
        out += [*smaller_of[c], large]
    return np.concatenate([*out, np.array([len(s) - 1], seeds.dtype)])[::-1]


def _same_substring(s: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` characters from ``a`` equal those from ``b``."""
    same = np.ones(len(a), bool)
    active = np.arange(len(a))
    for k in range(int(length.max(initial=0))):
        active = active[length[active] > k]
        equal = s[a[active] + k] == s[b[active] + k]
        same[active[~equal]] = False
        active = active[equal]
    return same


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``s``, ordered by at least ``depth`` characters.

    ``s`` ends with its only zero. The leftmost-smaller substrings are sorted
    by one induction and named in order; while names repeat, neighbouring
    names are paired and named anew, which doubles what a name covers.
    """
    smaller = _smaller_than_next(s)
    starts = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if not len(starts):
        return np.arange(len(s) - 1, -1, -1, dtype=np.int32)
    by_char = starts[np.argsort(s[starts], kind="stable")]
    order = _induce(s, smaller, by_char)
    number = np.full(len(s), -1, np.int32)
    number[starts] = np.arange(len(starts))
    ranked = number[order]
    ranked = ranked[ranked >= 0]  # substrings in order
    length = np.append(np.diff(starts), 0) + 1
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    same[same] = _same_substring(s, starts[a[same]], starts[b[same]], length[a[same]])
    name = np.empty(len(starts), np.int64)
    name[ranked] = np.concatenate([[0], np.cumsum(~same)])
    step = 1
    while name.max() + 1 < len(name) and 2 * step <= 2 * depth:
        later = np.concatenate([name[step:] + 1, np.zeros(min(step, len(name)), np.int64)])[: len(name)]
        pair = name * (len(name) + 1) + later
        ranked = np.argsort(pair, kind="stable")
        name[ranked] = np.concatenate([[0], np.cumsum(np.diff(pair[ranked]) != 0)])
        step *= 2
    return _induce(s, smaller, starts[ranked])


def permuted_common_prefixes(s: np.ndarray, sa: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """For every position, the characters its suffix shares with the one before
    it in ``sa``.

    Where both suffixes follow the same character, the value is one less than
    at the position before, so only the others are compared. ``fresh`` marks
    positions to compare anyway; the rest of each stretch between them must be
    shorter than ``LONGEST_PREFIX``.
    """
    before = np.empty(len(s), sa.dtype)
    before[sa[1:]] = sa[:-1]
    before[sa[0]] = sa[0]
    at = np.arange(len(s), dtype=sa.dtype)
    compare = fresh | (at == 0) | (before == 0) | (s[at - 1] != s[before - 1])
    compare[sa[0]] = False
    a = at[compare]
    b = before[compare]
    shared = np.zeros(len(s), np.int64)
    active = np.arange(len(a))
    for k in range(LONGEST_PREFIX):
        active = active[np.maximum(a[active], b[active]) + k < len(s)]
        active = active[s[a[active] + k] == s[b[active] + k]]
        if not len(active):
            break
        shared[a[active]] = k + 1
    reach = np.where(compare, at + shared, 0)
    return np.maximum(np.maximum.accumulate(reach) - at, 0)
