"""Chat transcripts for training: drop snapshots of conversations that went on, then render the rest.

Logs often hold a conversation once for each turn, each snapshot a prefix of the next.
A rolling hash gives every turn prefix a fingerprint.  A conversation whose whole
fingerprint is also that of a shorter prefix of another one is a snapshot and is dropped by
anti-join; of equal conversations, the one with the smallest id stays.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _fingerprints(turns):
    """Turns numbered from 1, with two 64-bit hashes of all turns so far."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.withColumn("at", F.row_number().over(order))
    # Nulls are skipped by the hash function, so they are marked.
    parts = ["at", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return numbered.select(
        "conv_id", "at", "role", "text",
        F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), *parts)).over(so_far).alias("h2"))


def collapse(conversations):
    """Ids and lengths (conv_id, n_turns) of the maximal conversations.

    `conversations` has conv_id, turn, role and text, one row for each turn.  Repeated rows count
    once; turns are ordered by turn, role and text, nulls first.  Rows without conv_id
    belong to no conversation and are left out.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    prefixes = _fingerprints(turns).select("conv_id", "at", "h1", "h2")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("at", "h1", "h2")).alias("w")).select("conv_id", "w.*")
    distinct = whole.groupBy("at", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    shorter = prefixes.join(whole.select("conv_id", F.col("at").alias("n_turns")), "conv_id").where("at < n_turns")
    return distinct.join(shorter, ["at", "h1", "h2"], "left_anti").select(
        "conv_id", F.col("at").cast("long").alias("n_turns"))


def render(conversations):
    """One training text for each maximal conversation: conv_id, n_turns, text.

    Each turn becomes `<|role|>`, a line break, its text and `<|end|>`.  A null
    role is written as `unknown`, a null text as empty.  Only the texts of conversations that
    stay are moved.
    """
    kept = collapse(conversations)
    turns = conversations.select("conv_id", "turn", "role", "text").join(kept, "conv_id").distinct()
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")),
                    F.lit("<|end|>"))
    key = F.struct("turn", "role", "text", line.alias("line"))
    return turns.groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_list(key)).alias("turns")).select(
        "conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["line"]), "\n").alias("text"))
