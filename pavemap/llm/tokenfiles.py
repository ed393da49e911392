"""Tokenise documents and keep the ids in Huffman-coded block files.

A token folder holds two Parquet tables, so that Spark writes and commits them on
any file system:

- `codes`: symbol, length.  Canonical codes follow from the lengths.
- `blocks`: runs of whole documents in ascending id order.  Columns: place (rises
  with the order), inside (tokens before it in its partition), doc_ids and sizes (tokens of each document), n_tokens, payload
  (code bits, in big-endian 64-bit words) and checkpoints (bit offsets of every
  64th token).  Each block decodes by itself.
"""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from pavemap.llm.huffman import code_lengths, coder
from pavemap.llm.ordering import PART, part_offsets, placed
from pavemap.llm.store import stored
from pavemap.llm.words import distinct_words, slices
from pavemap.runtime import ensure_on_executors

BLOCK_TOKENS = 1 << 18
MEMO = 1_000_000  # tokenised pieces that a worker process remembers, about 200 bytes each
SLICE = 8_000_000  # bytes of text whose distinct words are encoded together
MARK = "\x01"
TOGETHER = 256  # words encoded in one call


@lru_cache(maxsize=1)
def _tokenizer(definition):
    """The tokenizer and its pieces so far, kept for the tasks that follow in the same process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _pieces(words):
    """Arrow words in two pieces each, the second often empty, so that fewer differ and the ids stay the same.

    ASCII words are lower-cased; others stay as written, since some marks combine with a small letter only, as in J and
    U+030C.  Closing punctuation is cut off after a letter or digit that no mark can follow when it is normalised.
    Special tokens stay whole.
    """
    special = pc.match_substring(words, "<|")
    words = pc.if_else(pc.and_not(pc.string_is_ascii(words), special), pc.ascii_lower(words), words)
    stems = pc.ascii_rtrim(words, string.punctuation)
    cut = pc.and_not(pc.match_substring_regex(stems, "[0-9A-Za-zÀ-ÖØ-öø-ÿ]$"), special)
    _, offsets, data = words.buffers()
    borders = np.repeat(np.frombuffer(offsets, np.int64)[:len(words) + 1], 2)[:-1]
    borders[1::2] += pc.binary_length(pc.if_else(cut, stems, words)).to_numpy()
    return pa.Array.from_buffers(words.type, 2 * len(words), [None, pa.py_buffer(borders), data])


def _joined(values, ends):
    """Binary values joined in runs that end before the places `ends`."""
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(values.type, len(ends), [None, pa.py_buffer(borders), data])


def _encode_words(tokenizer, words, kind):
    """Ids of each word as bytes.  Words are encoded together, which is faster, with marks between them."""
    marks, ids = (e.ids for e in tokenizer.encode_batch_fast([MARK, f" {MARK} ".join(words)], add_special_tokens=False))
    ids = np.array(ids, kind)
    cuts = np.flatnonzero(ids == marks[0])
    if len(marks) == 1 and len(cuts) == len(words) - 1:
        return [ids[a:b].tobytes() for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)  # a word holds the mark itself
    return [np.array(e.ids, kind).tobytes() for e in encoded]


def _tokenise(definition, end_id, kind):
    """Ids of each text as integers of the numpy type `kind`, end_id last.

    The tokenizer must ignore case and split at white space and punctuation, so that words can be encoded one by
    one; a worker encodes each distinct piece once.
    """
    end = np.array([end_id], kind).tobytes()

    def run(batches):
        tokenizer, known = _tokenizer(definition)
        for batch in slices(batches, max_bytes=SLICE):
            words, places, ends = distinct_words(batch.column(1))
            pieces = _pieces(words).dictionary_encode()
            distinct = pieces.dictionary.to_pylist()
            new = [piece for piece in distinct if piece not in known]
            if len(known) + len(new) > MEMO:
                known.clear()
                new = distinct
            for at in range(0, len(new), TOGETHER):
                some = new[at:at + TOGETHER]
                known.update(zip(some, _encode_words(tokenizer, some, kind)))
            ids = pa.array([known[piece] for piece in distinct], pa.large_binary()).take(pieces.indices)
            ids = pa.concat_arrays([_joined(ids, np.arange(2, len(ids) + 1, 2)), pa.array([end], pa.large_binary())])
            # The end's place is inserted after each text's words.
            ids = _joined(ids.take(pa.array(np.insert(places, ends, len(words)))), ends + np.arange(1, len(ends) + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids.cast(pa.binary())], ["doc_id", "ids"])
    return run


def _count(kind):
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            counts[:len(total)] += total
            total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbol", "n"])
    return run


def _encode(symbols, lengths, kind):
    width = np.dtype(kind).itemsize

    def block(rows, inside):
        code = coder(symbols, lengths)
        ids = [ids for _, _, ids in rows]
        tokens = np.frombuffer(b"".join(ids), kind)
        payload, checkpoints = code.encode(tokens)
        return {"place": rows[0][1], "inside": inside, "doc_ids": [r[0] for r in rows], "sizes": [len(i) // width for i in ids],
                "n_tokens": len(tokens), "payload": payload, "checkpoints": checkpoints}

    def run(batches):
        rows, size, inside = [], 0, 0
        for batch in slices(batches, "ids"):
            done = []
            for row in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "place", "ids"))):
                if rows and size + len(row[2]) > width * BLOCK_TOKENS:
                    done.append(block(rows, inside))
                    inside += size // width
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
            if done:
                yield pa.RecordBatch.from_pylist(done, BLOCKS)
        if rows:
            yield pa.RecordBatch.from_pylist([block(rows, inside)], BLOCKS)
    return run


BLOCKS = pa.schema([("place", pa.int64()), ("inside", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("payload", pa.binary()), ("checkpoints", pa.binary())])


def _decode(symbols, lengths):
    def run(batches):
        code = coder(symbols, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = code.decode(row["payload"], row["checkpoints"], row["n_tokens"]).astype("<u4")
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
                ids = pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                            [None, offsets.buffers()[1], pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - sizes), pa.array(sizes),
                     pc.cast(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
    return run


def write_tokens(docs, path, tokenizer_json, end_id=1, id_column="doc_id", text_column="text"):
    """Tokenise docs and write a token folder at path, which must not exist yet.

    `tokenizer_json` is the content of a tokenizers-library file (see _tokenise for what it must do).  Null text counts
    as empty; each document ends with end_id.  Rows with a null or repeated id are
    kept, nulls first.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    kind = "<u2" if max(end_id, *_tokenizer(tokenizer_json)[0].get_vocab().values()) < 1 << 16 else "<u4"
    ids = stored(texts.mapInArrow(_tokenise(tokenizer_json, end_id, kind), "doc_id long, ids binary"), "ids")
    # One row for each id of the tokenizer's vocabulary at most.
    used = ids.select("ids").mapInArrow(_count(kind), "symbol long, n long").groupBy("symbol").agg(
        F.sum("n").alias("n")).orderBy("symbol").toPandas()
    lengths = code_lengths(used["n"].to_numpy())
    spark.createDataFrame([(int(s), int(n)) for s, n in zip(used["symbol"], lengths)],
                          "symbol long, length int").coalesce(1).write.parquet(f"{path}/codes")
    symbols = used["symbol"].to_numpy().astype(np.uint32).tobytes()
    # Spark samples the sort keys to the driver, so a hash stands for the ids; rows equal in both are interchangeable.
    placed(ids, F.col("doc_id"), F.xxhash64("ids")).mapInArrow(
        _encode(symbols, lengths.tobytes(), kind),
        "place long, inside long, doc_ids array<long>, sizes array<long>, n_tokens long, payload binary, "
        "checkpoints binary",
    ).write.parquet(f"{path}/blocks")


def read_tokens(spark, path):
    """Documents of a token folder: doc_id, start (tokens before it), n_tokens and ids.

    ids holds little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").orderBy("symbol").toPandas()
    symbols = codes["symbol"].to_numpy().astype(np.uint32).tobytes()
    lengths = codes["length"].to_numpy().astype(np.uint8).tobytes()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each partition that was written, so the blocks themselves aren't shuffled.
    offsets = F.broadcast(part_offsets(blocks, "n_tokens"))
    return blocks.withColumn("part", F.expr(PART)).join(offsets, "part").withColumn(
        "before", F.col("offset") + F.col("inside")).mapInArrow(
        _decode(symbols, lengths), "doc_id long, start long, n_tokens long, ids binary")
