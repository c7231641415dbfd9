"""Merging sorted runs of byte strings without comparing known common prefixes again.

A run is front-coded: each string is stored as the length of the prefix it shares with
the one before, and the rest.  The merge keeps, for every waiting string, the length of
the prefix it shares with the last one given out.  Of two strings, the one that shares
more comes first; only when both share equally much are bytes compared, and only from
there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(strings: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Shared prefix lengths and the rests of sorted strings."""
    shared = [0, *(common_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))][: len(strings)]
    return np.array(shared, np.int64), [s[k:] for s, k in zip(strings, shared)]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differing.bit_length() + 7) // 8


def merge(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """All strings of front-coded runs in order: run, place in it, prefix shared with the one before, string."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    # What each run has waiting; an exhausted run has None, which comes last.
    waiting: list[bytes | None] = [rests[0] if rests else None for _, rests in runs] + [None] * (size - len(runs))
    shared, place = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The run whose string comes first, then the other, which remembers what they share."""
        left, right = waiting[a], waiting[b]
        if right is None:
            return a, b
        if left is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        k = common_prefix(left, right, shared[a])
        if k == len(left) or (k < len(right) and left[k] < right[k]):
            shared[b] = k
            return a, b
        shared[a] = k
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    first = winners[1] if size > 1 else 0
    while waiting[first] is not None:
        string = waiting[first]
        yield first, place[first], shared[first], string
        place[first] += 1
        prefixes, rests = runs[first]
        if place[first] < len(rests):
            shared[first] = prefixes[place[first]]
            waiting[first] = string[: shared[first]] + rests[place[first]]
        else:
            waiting[first] = None
        node = (first + size) // 2
        while node:
            first, losers[node] = play(first, losers[node])
            node //= 2
