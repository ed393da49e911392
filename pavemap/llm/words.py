"""Vectorised text scanning inside tasks: word spans and word hashes of Arrow batches.

Texts are scanned as UTF-8 bytes.  A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x):
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_buffer(texts):
    """(bytes, offsets) of an Arrow string or binary array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column="text", max_bytes=2_000_000):
    """Cut record batches into runs of rows of about max_bytes of text, to bound memory.

    A row is never cut: one longer than max_bytes makes a run of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def distinct_words(texts):
    """Distinct words of Arrow texts, the place of every word among them, and where each row's words end; null has none."""
    rows = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    found = rows.flatten().dictionary_encode()
    words, places = found.dictionary, found.indices.to_numpy()
    ends = rows.offsets.to_numpy()[1:]
    empty = words.index("").as_py()
    if empty >= 0:  # stands before leading and after closing white space
        filled = places != empty
        ends = np.concatenate([[0], np.cumsum(filled)])[ends]
        places = places[filled]
    return words, places, ends


def word_spans(data, offsets):
    """Starts, ends and row numbers of the words of every row."""
    inside = ~WHITESPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, rows


def _powers(base, n):
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data, starts, ends):
    """64-bit hashes of the byte spans; equal bytes hash alike wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=total[1:])
    back = _powers(INVERSE_BASE, len(data) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(hashes, rows, n, n_rows):
    """Hashes of the n-word shingles of each row and their row numbers.

    A row of fewer than n words gives one shingle of all its words.
    """
    counts = np.bincount(rows, minlength=n_rows)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    left = counts[rows] - (np.arange(len(rows)) - first[rows])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[:len(hashes) - k] = hashes[k:] if k < len(hashes) else 0
        out = np.where(left > k, mix(out * BASE + shifted), out)
    keep = (left >= n) | ((counts[rows] < n) & (left == counts[rows]))
    return out[keep], rows[keep]
