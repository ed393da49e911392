"""Token counts under a unigram vocabulary, by forward scores shared in a trie.

A word's best segmentation is found by a forward pass over its characters: the
best score of a prefix comes from the best scores of shorter prefixes.  Words with a
common prefix share these scores, so a task walks the trie of its distinct words and
computes each node once.  Sorted words visit the trie branch by branch; only the branch of
the last word is kept.  A node also holds the number of tokens of its best segmentation.
"""

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pavemap.llm.words import distinct_words, slices
from pavemap.runtime import ensure_on_executors

KNOWN = 500_000  # counted words that a task remembers, about 150 bytes each
SHARED = 64  # characters of a word whose scores are kept for the next one; longer prefixes are hardly ever shared
SLICE = 8_000_000  # bytes of text whose distinct words are counted together
BORDER = "▁"


def vocabulary(path):
    """{piece: score} of a SentencePiece model file.

    Files of other kinds than unigram give merge ranks, not probabilities; pieces are then
    taken to follow Zipf's law, so the piece of rank r scores -log(r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if scores and min(scores.values()) < -1000:
        return {piece: -math.log(rank + 2) for rank, piece in enumerate(scores)}
    return scores


class Counter:
    """Token counts of words; a character outside the vocabulary costs one token for each UTF-8 byte."""

    def __init__(self, scores):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.rare = min(scores.values(), default=0.0) - 10.0
        # Every ending of a piece, with its score if it is a piece too: a search back from a character stops early.
        self.endings = dict.fromkeys(piece[k:] for piece in scores for k in range(len(piece))) | scores
        # The prefixes of the last word, up to SHARED characters, each with its (score, -tokens).
        self.text, self.best = "", [(0.0, 0)]

    def count(self, word):
        """Tokens of the best-scoring segmentation; of equal scores, the one with fewer tokens."""
        text, best, same = BORDER + word, self.best, 0
        for a, b in zip(text, self.text):
            if a != b:
                break
            same += 1
        del best[same + 1:]
        self.text = text[:SHARED]
        for end in range(same + 1, len(self.text) + 1):
            best.append(self._extended(text, end, best))
        if len(text) > SHARED:
            best = deque(best, self.longest)
            for end in range(SHARED + 1, len(text) + 1):
                best.append(self._extended(text, end, best))
        return -best[-1][1]

    def _extended(self, text, end, recent):
        """Best way to write text[:end], from the best ways to write the prefixes before it, the longest last."""
        score, tokens = recent[-1]
        piece = self.scores.get(text[end - 1])
        if piece is None:
            size = len(text[end - 1].encode("utf-8", "surrogatepass"))
            best = (score + self.rare * size, tokens - size)
        else:
            best = (score + piece, tokens - 1)
        for start in range(end - 2, -1, -1):
            piece = self.endings.get(text[start:end], False)
            if piece is False:
                break
            if piece is not None:
                score, tokens = recent[start - end]
                option = (score + piece, tokens - 1)
                if option > best:
                    best = option
        return best


def _count(scores):
    def run(batches):
        counter, known = Counter(scores), {}
        for batch in slices(batches, max_bytes=SLICE):
            words, places, ends = distinct_words(batch.column(1))
            words = words.to_pylist()
            if len(known) > KNOWN:
                known = {}
            known.update((word, counter.count(word)) for word in sorted(set(words).difference(known)))
            tokens = np.array([known[word] for word in words], np.int64)[places]
            before = np.concatenate([[0], np.cumsum(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends, prepend=0), pa.int64()), pa.array(np.diff(before[ends], prepend=0), pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
    return run


def count_tokens(docs, scores):
    """doc_id, n_words and n_tokens of every document (doc_id, text).

    `scores` maps pieces to log probabilities, with U+2581 before the first letter of
    a word.  Words are separated by ASCII white space.  Null or blank text has no tokens.
    """
    ensure_on_executors(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(scores), "doc_id long, n_words long, n_tokens long")
