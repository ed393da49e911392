"""Burrows-Wheeler transforms of text shards, merged without sorting all suffixes again.

Each shard is sorted by itself.  The merge only tracks which shard the next suffix in the
common order comes from.  It starts with one shard after the other and refines this
interleave step by step: reading the shards' transforms in the present order and dealing
the entries out by the characters found there gives the order by two characters more.
Neighbours that were told apart so far mark the intervals of suffixes with a common prefix.
"""

import numpy as np


def suffix_order(text, depth):
    """Start positions of the circular text, sorted by their first `depth` bytes or more."""
    n = len(text)
    wide = np.zeros(n, np.uint64)
    for k in range(8):
        wide = (wide << np.uint64(8)) | np.roll(text, -k)
    known = 8
    while True:
        order = np.argsort(wide)
        ordered = wide[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
        if known >= depth or int(rank[order[-1]]) == n - 1:
            return order
        wide = (rank << np.uint64(32)) | np.roll(rank, -known)
        known *= 2


def merge(shards, depth):
    """Merge the transforms of the shards (byte arrays) by interleave refinement.

    There may be up to 256 shards.  Returns (positions, intervals) in the common order: positions in the
    concatenation of all shards, and a number that two neighbours share if their first
    `depth` bytes (an even number) are equal.
    """
    orders = [suffix_order(text, depth) for text in shards]
    before = [np.roll(text, 2)[order].astype(np.uint16) << 8 | np.roll(text, 1)[order]
              for text, order in zip(shards, orders)]
    starts = np.cumsum([0, *map(len, shards)])[:-1]
    suffixes = np.concatenate([order + start for order, start in zip(orders, starts)])
    # Each entry holds its interval and, in the last byte, its shard.
    state = np.repeat(np.arange(len(shards)), [len(text) for text in shards])
    pair = np.empty(len(state), np.uint16)
    for _ in range(depth // 2):
        source = state.astype(np.uint8)
        for k, characters in enumerate(before):
            pair[source == k] = characters
        order = np.argsort(pair, kind="stable")
        state, ordered = state[order], pair[order]
        apart = (ordered[1:] != ordered[:-1]) | ((state[1:] ^ state[:-1]) > 0xFF)
        state &= 0xFF
        state[1:] |= np.cumsum(apart) << 8
    positions = np.empty(len(state), np.int64)
    positions[np.argsort(state & 0xFF, kind="stable")] = suffixes
    interval = state >> 8
    return positions, interval
