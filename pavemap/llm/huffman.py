"""Canonical, length-limited Huffman codes for token ids, encoded and decoded in vectorised form.

Codes are at most `limit` bits long, so one table look-up finds the next token.
A checkpoint holds the bit offset of every CHECKPOINT-th token; decoding starts at
all checkpoints of a block at once.
"""

from functools import lru_cache

import numpy as np

CHECKPOINT = 64


def code_lengths(counts, limit=16):
    """Optimal code length of each count, none above limit (package-merge)."""
    counts = np.asarray(counts, np.int64)
    n = len(counts)
    limit = max(limit, int(np.ceil(np.log2(max(n, 2)))))
    if n < 2:
        return np.ones(n, np.uint8)
    by_count = np.argsort(counts, kind="stable")
    coins, leaves, merged = counts[by_count], [], np.zeros(0, np.int64)
    for _ in range(limit):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([coins, pairs])
        order = np.argsort(both, kind="stable")
        leaves.append(order < n)
        merged = both[order]
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for leaf in reversed(leaves):
        used = int(leaf[:taken].sum())
        lengths[by_count[:used]] += 1
        taken = 2 * (taken - used)
    return lengths


def canonical_codes(symbols, lengths):
    """Codes by rising length, then symbol, each as an integer of its length."""
    codes = np.zeros(len(symbols), np.uint64)
    code, before = 0, 0
    for k in np.lexsort((symbols, lengths)):
        code <<= int(lengths[k]) - before
        before = int(lengths[k])
        codes[k] = code
        code += 1
    return codes


class Coder:
    """Encodes and decodes arrays of token ids with the codes that (symbols, lengths) define."""

    def __init__(self, symbols, lengths):
        symbols, lengths = np.asarray(symbols, np.uint32), np.asarray(lengths, np.uint64)
        codes = canonical_codes(symbols, lengths)
        self.bits = int(lengths.max(initial=1))
        self.codes = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self.lengths = np.zeros(len(self.codes), np.uint64)
        self.codes[symbols], self.lengths[symbols] = codes, lengths
        self.table = np.zeros(1 << self.bits, np.uint32)
        order = np.argsort(codes << (np.uint64(self.bits) - lengths))
        filled = np.repeat(symbols[order], (1 << (self.bits - lengths[order].astype(np.int64))))
        self.table[:len(filled)] = filled

    def encode(self, tokens):
        """(payload, checkpoints) as bytes."""
        size = self.lengths[tokens]
        end = np.cumsum(size, dtype=np.uint64)
        start = end - size
        words = np.zeros(int(end[-1]) // 64 + 2 if len(end) else 2, np.uint64)
        if len(tokens):
            at, inside, code = (start >> np.uint64(6)).astype(np.int64), start & np.uint64(63), self.codes[tokens]
            over = inside + size > 64
            left = np.where(over, code >> ((inside + size - 64) & np.uint64(63)),
                            code << ((64 - inside - size) & np.uint64(63)))
            firsts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            words[at[firsts]] = np.bitwise_or.reduceat(left, firsts)
            words[at[over] + 1] |= code[over] << (128 - inside[over] - size[over])
        return words.astype(">u8").tobytes(), start[::CHECKPOINT].astype("<u8").tobytes()

    def decode(self, payload, checkpoints, n):
        """The n tokens of a block."""
        words = np.frombuffer(payload, ">u8").astype(np.uint64)
        bit = np.frombuffer(checkpoints, "<u8").astype(np.uint64)
        out = np.zeros((len(bit), CHECKPOINT), np.uint32)
        last = len(words) - 2
        for k in range(CHECKPOINT):
            at, inside = np.minimum((bit >> np.uint64(6)).astype(np.int64), last), bit & np.uint64(63)
            ahead = (words[at] << inside) | ((words[at + 1] >> np.uint64(1)) >> (np.uint64(63) - inside))
            token = self.table[ahead >> np.uint64(64 - self.bits)]
            out[:, k] = token
            bit = bit + self.lengths[token]
        return out.ravel()[:n]


@lru_cache(maxsize=4)
def coder(symbols, lengths):
    """A Coder for two byte strings: unsigned 32-bit symbols and 8-bit lengths."""
    return Coder(np.frombuffer(symbols, np.uint32), np.frombuffer(lengths, np.uint8))
