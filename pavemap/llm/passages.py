"""Remove passages that already occurred: every byte in a string of `length` bytes that also starts earlier.

All strings of that length are compared, in three steps:

1. Each string is filed under an anchor, the k-gram with the smallest hash in it.  Equal
   strings have equal anchors.  Neighbouring strings with the same anchor form a stretch,
   and only hashes of stretches are moved.
2. A stretch that occurred before is removed whole.  First occurrences are settled too, unless
   their anchor also occurs in other stretches: these may share some of their strings.
3. Those few stretches are brought together by anchor.  Merging the Burrows-Wheeler
   transforms of shards of them gives the intervals of equal strings, of which all but the
   earliest are repeats.  Where an anchor has too many stretches for one merge, parts of them
   are merged first, and the earliest occurrences left in the parts are compared by hash.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pavemap.llm.bwt import merge
from pavemap.llm.store import stored
from pavemap.llm.words import BASE, BYTE_VALUES, INVERSE_BASE, _powers, mix, slices, span_hashes, utf8_buffer
from pavemap.runtime import ensure_on_executors

GRAM = 40
MERGE_BYTES = 64_000  # merges this small run in the processor's cache; an anchor with more bytes makes a larger one
ANCHOR_BYTES = 1_000_000  # an anchor with more bytes is merged in parts of about this size
SHARDS = 2


def _sliding_minimum(values, width):
    """Minimum of each run of `width` values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _stretches(length):
    width = length - GRAM + 1

    def run(batches):
        for batch in slices(batches):
            data, offsets = utf8_buffer(batch.column(1))
            if len(data) < length:
                continue
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=total[1:])
            grams = mix((total[GRAM:] - total[:-GRAM]) * _powers(INVERSE_BASE, len(data) - GRAM + 1))
            spots = np.arange(len(grams), dtype=np.uint64)
            anchor = _sliding_minimum((grams >> np.uint64(32) << np.uint64(32)) | spots, width) & np.uint64(0xFFFFFFFF)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[:len(anchor)]
            starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][rows])
            if not len(starts):
                continue
            anchor, rows = anchor[starts].astype(np.int64), rows[starts]
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(starts)))
            at, rows, key = starts[first], rows[first], grams[anchor[first]]
            stretch = span_hashes(data, at, at + count - 1 + length)
            doc = batch.column(0).to_numpy(zero_copy_only=False)[rows]
            start = at - offsets[rows]
            # Repeats within these rows are settled here, which thins out frequent stretches before they are moved.
            order = np.lexsort((start, doc, stretch))
            later = np.zeros(len(order), bool)
            later[order[1:]] = stretch[order[1:]] == stretch[order[:-1]]
            key = np.where(later, mix(stretch + spots[:len(stretch)]), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc), pa.array(start),
                 pa.array(count), pa.array(later)], ["key", "stretch", "doc_id", "start", "n", "later"])
    return run


PIECE = {"key": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "bytes": pa.binary(), "split": pa.bool_()}


def split_anchors(stretches, length, most):
    """File the stretches of an anchor with more than `most` bytes under several keys; `split` tells which these are.

    `crowded` must be true for all stretches of such an anchor.
    """
    large = stored(stretches.where("crowded").groupBy("key").agg(F.sum(F.col("n") + (length - 1)).alias("size")).where(
        F.col("size") > most), "anchors")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.col("size") / most))
    return stretches.join(large, "key", "left").withColumn("split", F.col("size").isNotNull()).withColumn(
        "key", F.when(F.col("split"), F.xxhash64("key", part)).otherwise(F.col("key"))).drop("size", "crowded")


def _cut(length):
    def run(batches):
        for batch in batches:
            texts, parts = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()
            rows = [(p["key"], doc, p["start"], text[p["start"]:p["start"] + p["n"] - 1 + length], p["split"])
                    for doc, text, some in zip(batch.column(0).to_pylist(), texts, parts) for p in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(PIECE), PIECE.values())], [*PIECE])
    return run


def repeated_strings(docs, starts, texts, split, length):
    """Runs (doc, start, n) of string starts of which an equal string starts earlier, among these stretches.

    Also returns (doc, start, hash) of each other string in the stretches marked by `split`.
    """
    shards, size, members = [], 0, []
    target = sum(map(len, texts)) // SHARDS + 1
    for text in texts:
        members.append(text)
        size += len(text) + 1
        if size >= target:
            shards.append(np.frombuffer(b"\xff".join([*members, b""]), np.uint8))
            members, size = [], 0
    if members:
        shards.append(np.frombuffer(b"\xff".join([*members, b""]), np.uint8))
    positions, interval = merge(shards, length)
    sizes = np.array([len(text) for text in texts])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = np.arange(len(owner)) - begin[owner]
    whole = inside + length <= sizes[owner]
    held = whole[positions]
    positions, interval = positions[held], interval[held]
    doc, start = docs[owner[positions]], starts[owner[positions]] + inside[positions]
    order = np.lexsort((start, doc, interval))
    again = np.zeros(len(order), bool)
    again[order[1:]] = interval[order[1:]] == interval[order[:-1]]
    found = np.sort(positions[again])
    first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    runs = docs[owner[found[first]]], starts[owner[found[first]]] + inside[found[first]], np.diff(np.append(first, len(found)))
    others = whole & split[owner]
    others[found] = False
    at = np.flatnonzero(others)
    if not len(at):
        return runs, (at, at, at)
    return runs, (docs[owner[at]], starts[owner[at]] + inside[at], span_hashes(np.concatenate(shards), at, at + length))


def _compare(length):
    def settle(parts):
        table = pa.Table.from_batches(parts)
        runs, others = repeated_strings(table["doc_id"].to_numpy(), table["start"].to_numpy(), table["bytes"].to_pylist(),
                                        table["split"].to_numpy(), length)
        doc, start = (np.concatenate([runs[k], others[k]]).astype(np.int64) for k in range(2))
        n = np.concatenate([runs[2], np.ones(len(others[0]))]).astype(np.int64)
        string = pa.concat_arrays([pa.nulls(len(runs[0]), pa.int64()), pa.array(others[2].view(np.int64))])
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(n), string],
                                          ["doc_id", "start", "n", "string"])

    def run(batches):
        parts, size = [], 0
        for batch in slices(batches, "bytes", MERGE_BYTES):
            keys = batch.column(0).to_numpy()
            if size >= MERGE_BYTES:
                # Anchors are kept together: the rest of the last one still belongs to the parts held.
                rest = int(np.searchsorted(keys, parts[-1].column(0)[-1].as_py(), "right"))
                parts.append(batch.slice(0, rest))
                if rest == batch.num_rows:
                    continue
                yield settle(parts)
                batch, parts, size = batch.slice(rest), [], 0
            parts.append(batch)
            size += batch.column(3).nbytes
        if parts:
            yield settle(parts)
    return run


def _remove(length):
    def run(batches):
        for batch in slices(batches):
            spans, kept = [], []
            for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                text, merged = text or b"", []
                for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in runs or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "length": b - a} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])
    return run


def _identified(texts):
    """All texts with own_id, null where their id doesn't tell which text is meant, and one row (doc_id, text) for each."""
    digest = F.xxhash64("text")
    repeated = stored(texts.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min(digest).alias("digest")).where("n > 1").drop("n"), "repeated")
    if repeated.isEmpty():
        return texts.withColumn("own_id", F.col("doc_id")), texts.where("doc_id is not null and text is not null")
    marked = texts.join(repeated, "doc_id", "left").withColumn(
        "own_id", F.when(F.col("digest").isNull() | (digest == F.col("digest")), F.col("doc_id")))
    known = marked.where("own_id is not null and text is not null")
    copies = known.where("digest is not null").dropDuplicates(["doc_id"])
    return marked.drop("digest"), known.where("digest is null").unionByName(copies).select("doc_id", "text")


def remove_repeats(docs, length=100, anchor_bytes=ANCHOR_BYTES):
    """Cut out of every text (doc_id, text) the bytes of repeated strings of `length` bytes (an even number).

    A string is repeated if an equal one starts earlier: in a document of smaller
    id, or before it in the same document.  Strings are judged on the input.
    Returns doc_id, spans (start and length of each maximal removed run of bytes) and kept (the remaining bytes;
    they need not be valid UTF-8).  Null text counts as empty.  A row listed several times counts as one document,
    and each copy keeps the same bytes.  Documents without id, and those whose id also stands for a text of
    smaller hash, are returned whole and compared with none.
    """
    ensure_on_executors(docs.sparkSession)
    texts, known = _identified(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    stretches = known.mapInArrow(
        _stretches(length), "key long, stretch long, doc_id long, start long, n long, later boolean")
    order = Window.partitionBy("key").orderBy("stretch", "doc_id", "start")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = stretches.withColumns({
        "again": F.col("later") | F.coalesce(F.lag("stretch").over(order) == F.col("stretch"), F.lit(False)),
        "shared": ~F.col("later") & (F.min("stretch").over(everything) != F.max("stretch").over(everything)),
        "crowded": F.count("*").over(everything) * (2 * length) > anchor_bytes})
    marked = stored(marked.where("again or shared").select(
        "key", "doc_id", "start", "n", "again", "crowded"), "stretches")

    unsettled = split_anchors(marked.where("not again"), length, anchor_bytes).groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "n", "split")).alias("parts"))
    pieces = known.join(unsettled, "doc_id").mapInArrow(
        _cut(length), "key long, doc_id long, start long, bytes binary, split boolean")
    compared = stored(pieces.repartition("key").sortWithinPartitions("key").mapInArrow(
        _compare(length), "doc_id long, start long, n long, string long"), "compared")
    # Of each string in a split anchor, every part has left one occurrence at most.
    turn = F.row_number().over(Window.partitionBy("string").orderBy("doc_id", "start"))
    later = compared.where("string is not null").withColumn("turn", turn).where("turn > 1")
    partial = compared.where("string is null").select("doc_id", "start", "n").union(later.select("doc_id", "start", "n"))
    runs = marked.where("again").select("doc_id", "start", "n").union(partial).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))
    runs = runs.withColumnRenamed("doc_id", "own_id")
    return texts.join(runs, "own_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _remove(length), "doc_id long, spans array<struct<start: long, length: long>>, kept binary")
