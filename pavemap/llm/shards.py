"""Shards for multidimensional file pruning: documents in Hilbert-curve order, cut into runs.

Source, language and size are quantised to a grid and the rows sorted along a
Hilbert curve through it.  Neighbours on the curve are neighbours in every
dimension, so each shard covers a small range of each, and a reader that filters
on any of them can skip most files by their minimum and maximum.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pavemap.llm.ordering import placed, totals_before
from pavemap.llm.store import stored
from pavemap.runtime import ensure_on_executors

BITS = 8


def hilbert_index(axes, bits=BITS):
    """Position on the Hilbert curve of grid points; axes is a list of integer arrays below 2**bits."""
    x = [np.asarray(a, np.int64).copy() for a in axes]
    n = len(x)
    side = 1 << (bits - 1)
    while side > 1:
        for i in range(n):
            high = (x[i] & side) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] ^= np.where(high, side - 1, swap)
            x[i] ^= swap
        side >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    side = 1 << (bits - 1)
    while side > 1:
        turn ^= np.where((x[n - 1] & side) > 0, side - 1, 0)
        side >>= 1
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for a in x:
            index = (index << 1) | (((a ^ turn) >> bit) & 1)
    return index


def _ranks(df, column, bits):
    """Grid coordinate of each distinct text value: its rank in byte order, scaled to the grid."""
    values = stored(placed(df.groupBy(column).agg(F.lit(1).alias("one")), column), "values")
    total = max(values.count(), 1)
    return totals_before(values, "one").select(
        F.col(column).alias(f"{column}_value"),
        F.floor(F.col("before") * (1 << bits) / total).cast("int").alias(f"{column}_axis"))


def hilbert_shards(docs, n_shards=40):
    """Assign every document to a shard of equal row count (at most one apart) along the curve.

    `docs` has doc_id, text, lang and source.  Returns doc_id, size (UTF-8 bytes of
    the text, null as 0), text_crc32 (null as empty), shard and slot (position in
    the shard, without gaps).  Null languages and sources sort before all others;
    rows at the same point are ordered by the checksum of their text, which keeps
    copies together, then by doc_id.  Only these small columns are sorted.
    """
    ensure_on_executors(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", "lang", "source", F.octet_length(text).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32")), "metadata")
    for column in ("lang", "source"):
        rows = rows.join(_ranks(rows, column, BITS), F.col(column).eqNullSafe(F.col(f"{column}_value")), "left")
    size_axis = F.least(F.lit((1 << BITS) - 1), F.floor(F.log2(F.col("size") + 1) * 8)).cast("int")

    @F.pandas_udf("long")
    def curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([a, b, c]))

    rows = rows.withColumn("curve", curve("source_axis", "lang_axis", size_axis))
    rows = stored(placed(rows.select("doc_id", "size", "text_crc32", "curve"),
                         "curve", "text_crc32", "doc_id").withColumn("one", F.lit(1)), "curve")
    total = max(rows.count(), 1)
    exact = totals_before(rows, "one").withColumn("shard", F.expr(f"before * {n_shards} div {total}"))
    return exact.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                        (F.col("before") - F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")).alias("slot"))
