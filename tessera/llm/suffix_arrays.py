"""Suffix arrays by induced sorting and permuted common prefixes, with numpy.

Suffixes are classified as smaller or larger than their right neighbour.  The leftmost smaller ones of each
run are sorted first, by names of the substrings between them; the order of all others is then induced in
one pass from the left and one from the right, a bucket of equal first symbols at a time.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.texts import mix, powers


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``s`` given its leftmost smaller ones in order."""
    n, size = len(s), np.bincount(s)
    ends = np.cumsum(size)
    starts = ends - size
    order = np.full(n, -1, np.int64)

    def place(found: np.ndarray, at: np.ndarray, step: int) -> None:
        symbol = s[found]
        by = np.argsort(symbol, kind="stable")
        symbol = symbol[by]
        first = np.flatnonzero(np.diff(symbol, prepend=-1))
        count = np.diff(np.append(first, len(symbol)))
        within = np.arange(len(symbol)) - np.repeat(first, count)
        order[at[symbol] + step * within] = found[by]
        at[symbol[first]] += step * count

    seeded = np.split(seeds, np.cumsum(np.bincount(s[seeds], minlength=len(size)))[:-1])
    # larger suffixes from the left; the suffix of the last symbol comes before all others that start with it
    head = starts.copy()
    if not smaller[n - 1]:
        place(np.array([n - 1]), head, 1)
    for c in np.flatnonzero(size):
        done = starts[c]
        while done < head[c]:
            done, before = head[c], order[done : head[c]] - 1
            before = before[before >= 0]
            before = before[~smaller[before]]
            if len(before):
                place(before, head, 1)
        before = seeded[c] - 1
        before = before[before >= 0]
        if len(before):
            place(before, head, 1)
    # smaller suffixes from the right
    tail = ends - 1
    for c in np.flatnonzero(size)[::-1]:
        done = ends[c] - 1
        while done > tail[c]:
            done, before = tail[c], order[tail[c] + 1 : done + 1][::-1] - 1
            before = before[before >= 0]
            before = before[smaller[before]]
            if len(before):
                place(before, tail, -1)
        before = order[starts[c] : head[c]][::-1] - 1
        before = before[before >= 0]
        before = before[smaller[before]]
        if len(before):
            place(before, tail, -1)
    return order


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string of names: names of ever longer runs, each made of two shorter ones."""
    rank, width = names, 1
    while rank.max(initial=0) + 1 < len(rank):
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)
        width *= 2
    return np.argsort(rank)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``s`` (small non-negative integers) in ascending order."""
    n = len(s)
    if n < 2:
        return np.arange(n)
    s = s.astype(np.int64)
    change = np.flatnonzero(s[1:] != s[:-1])
    smaller = np.zeros(n, bool)
    if len(change):
        upcoming = np.searchsorted(change, np.arange(n - 1))
        inside = upcoming < len(change)
        at = change[upcoming[inside]]
        smaller[: n - 1][inside] = s[at] < s[at + 1]
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(left):
        return _induce(s, smaller, left)
    first = _induce(s, smaller, left[np.argsort(s[left], kind="stable")])
    is_left = np.zeros(n, bool)
    is_left[left] = True
    found = first[is_left[first]]
    # a substring runs up to and including the first symbol of the next one; equal ones get one name
    length = np.diff(np.append(left, n))
    place = np.arange(left[0], n) - np.repeat(left, length)
    value = np.add.reduceat(mix(s[left[0] :].astype(np.uint64) + np.uint64(1)) * powers(int(place.max()) + 1)[place], left - left[0])
    value = mix(value + length.astype(np.uint64)) + np.append(s[left[1:]], -1).astype(np.uint64)
    index = np.empty(n, np.int64)
    index[left] = np.arange(len(left))
    sorted_index = index[found]
    names = np.empty(len(left), np.int64)
    names[sorted_index] = np.cumsum(np.concatenate([[0], value[sorted_index][1:] != value[sorted_index][:-1]]))
    return _induce(s, smaller, left[_order_of_names(names)])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in suffix order (-1 for the first) and the length of their common prefix.

    In text order a prefix is at most one shorter than the one before it, and exactly one shorter where the
    symbols in front are equal too; only the other positions are compared symbol by symbol, in doubling steps.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    front = np.where((at > 0) & (before > 0), s[at - 1] == s[np.maximum(before, 1) - 1], False)
    i = np.flatnonzero(~front)
    j, length = before[i], np.zeros(len(i), np.int64)
    runs = [mix(s.astype(np.uint64) + np.uint64(1))]
    for level in range(8):  # hashes of runs of 1, 2, 4 ... 256 symbols
        step, last = 1 << level, runs[-1]
        runs.append(mix(last[:-step] * np.uint64(3) + last[step:]) if len(last) > step else last[:0])

    def extend(live: np.ndarray, level: int) -> np.ndarray:
        live = live[np.maximum(i[live], j[live]) + length[live] < len(runs[level])]
        live = live[runs[level][i[live] + length[live]] == runs[level][j[live] + length[live]]]
        length[live] += 1 << level
        return live

    some = np.flatnonzero(j >= 0)
    live = some
    while len(live):
        live = extend(live, 8)
    for level in range(7, -1, -1):
        extend(some, level)
    total = np.zeros(n, np.int64)
    total[i] = length + i
    return before, np.maximum.accumulate(total) - at
