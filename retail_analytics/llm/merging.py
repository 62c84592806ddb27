"""Byte-pair merging with a heap of candidate pairs over a linked list."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def merge_pairs(symbols: list[str], ranks: dict[tuple[str, str], float]) -> tuple[list[str | None], int]:
    """Merge the adjacent pair of lowest rank (leftmost first) until no pair has a rank.

    Returns the symbols with None where one was swallowed by its left
    neighbour, and the number of merges. Takes O(n log n) steps.
    """
    out: list[str | None] = symbols[:]
    rank_of, n = ranks.get, len(out)
    heap = [(rank, i, pair) for i, pair in enumerate(zip(out, out[1:])) if (rank := rank_of(pair)) is not None]
    if not heap:
        return out, 0
    heapify(heap)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    merges = 0
    while heap:
        _, i, (left, right) = heappop(heap)
        j = after[i]
        if j == n or out[i] != left or out[j] != right:
            continue  # one of the two has merged meanwhile
        token = out[i] = left + right
        out[j] = None
        merges += 1
        k = after[i] = after[j]
        after[j] = n
        if k < n:
            before[k] = i
            pair = token, out[k]
            if (rank := rank_of(pair)) is not None:
                heappush(heap, (rank, i, pair))
        h = before[i]
        if h >= 0:
            pair = out[h], token
            if (rank := rank_of(pair)) is not None:
                heappush(heap, (rank, h, pair))
    return out, merges
