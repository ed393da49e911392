"""Mix sources to target token amounts by entropy balancing.

The rates that stay closest to taking each document once (in relative entropy)
and still meet each source's token target have the form exp(lambda * size), cut off
at the repetition limit, with one multiplier for each source.  The multipliers solve a
convex problem by Newton steps, each a distributed sum over all documents.  Rates
become whole copies, with rounding errors carried along so that they cancel.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pavemap.llm.store import stored
from pavemap.runtime import ensure_on_executors

CELL_ROWS = 50_000
TOLERANCE = 1e-6


def token_targets(sizes, limit=3):
    """Token target of each source: [(source, size)] -> {source: target}.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn and
    share the sum of all sizes.  No target exceeds `limit` times its source's size;
    what is cut off is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weights = {source: k % 3 + 1 for k, (source, _) in enumerate(order)}
    total, held, left = float(sum(size for _, size in order)), {}, dict(order)
    while left:
        share = (total - sum(held.values())) / sum(weights[s] for s in left)
        full = [s for s, size in left.items() if share * weights[s] >= limit * size]
        if not full:
            return held | {s: share * weights[s] for s in left}
        for s in full:
            held[s] = float(limit * left.pop(s))
    return held


def _multipliers(cells, targets, limit):
    """lambda of each source, by Newton steps kept inside a bracket."""
    spark = cells.sparkSession
    bound = np.log(limit)
    # At these ends every document is taken `limit` times, or almost none is.
    state = {s: {"x": 0.0, "low": -745.0, "high": bound, "target": t} for s, t in targets.items() if t > 0}
    active = set(state)
    for _ in range(60):
        if not active:
            break
        table = spark.createDataFrame([(s, state[s]["x"]) for s in active], "source string, x double")
        rate = F.least(F.lit(float(limit)), F.exp(F.col("x") * F.col("size")))
        inner = F.when(F.col("x") * F.col("size") < bound, F.col("size")).otherwise(0)
        sums = cells.join(table, cells["source"].eqNullSafe(table["source"])).groupBy(table["source"]).agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("value"),
            F.sum(F.col("n") * F.col("size") * inner * rate).alias("slope")).collect()
        for source, value, slope in sums:
            s = state[source]
            gap = value - s["target"]
            if abs(gap) <= TOLERANCE * s["target"]:
                active.discard(source)
                continue
            s["high" if gap > 0 else "low"] = s["x"]
            step = s["x"] - gap / slope if slope > 0 else np.inf
            s["x"] = step if s["low"] < step < s["high"] else (s["low"] + s["high"]) / 2
    return {s: v["x"] for s, v in state.items()}


def _round(limit):
    """Copies for each cell: `base` for all its documents and one more for `extra` of them."""
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["size", "bucket"], ascending=[False, True]).reset_index(drop=True)
        copies, error = np.zeros(len(cells), np.int64), 0.0
        for k, (rate, n, size) in enumerate(zip(cells["rate"], cells["n"], cells["size"])):
            wanted = error + rate * n * size
            copies[k] = min(limit * n, max(0, round(wanted / size)))
            error = wanted - copies[k] * size
        base, extra = copies // cells["n"], copies % cells["n"]
        return cells[["source", "size", "bucket"]].assign(base=base, extra=extra)
    return run


def mix(docs, limit=3):
    """How often to take each document so that every source reaches its token target.

    `docs` has doc_id, text and source.  Returns doc_id, source, size (words of the
    text, null as 0), source_size, target (the source's, see token_targets) and copies
    (0 to `limit`).  Documents without words are never taken.  Equal inputs give equal results:
    documents that differ only in rounding are told apart by a hash of their id.
    The sources of a mix, each with a target, fit in the driver; their documents
    are only ever counted by source and size.
    """
    ensure_on_executors(docs.sparkSession)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = stored(docs.select("doc_id", "source", words.cast("long").alias("size")), "sizes")
    cells = stored(rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "cells")
    sizes = [(r.source, r.size_sum or 0) for r in rows.groupBy("source").agg(
        F.sum("size").alias("size_sum")).collect()]
    targets = token_targets(sizes, limit)
    multipliers = _multipliers(cells, targets, limit)
    plan = docs.sparkSession.createDataFrame(
        [(s, int(n), targets[s], multipliers.get(s)) for s, n in sizes],
        "source string, source_size long, target double, x double")

    def planned(df, *columns):
        found = plan.select(F.col("source").alias("named"), *columns)
        return df.join(found, df["source"].eqNullSafe(found["named"]), "left").drop("named")

    rate = F.least(F.lit(float(limit)), F.exp(F.col("x") * F.col("size")))
    buckets = cells.select(F.col("source").alias("s"), F.col("size").alias("z"),
                           F.ceil(F.col("n") / CELL_ROWS).alias("buckets"))
    spread = rows.where("size > 0").join(
        buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), "buckets")).drop("s", "z", "buckets")
    counted = planned(spread.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "x")
    quotas = counted.withColumn("rate", F.coalesce(rate, F.lit(0.0))).groupBy("source").applyInPandas(
        _round(limit), "source string, size long, bucket long, base long, extra long")
    quotas = stored(quotas, "quotas").toDF("s", "z", "b", "base", "extra")
    turn = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)),
                                                                                     "doc_id"))
    taken = spread.withColumn("turn", turn).join(
        quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("bucket") == F.col("b"))
    ).select("doc_id", "source", "size", (F.col("base") + F.when(F.col("turn") <= F.col("extra"), 1).otherwise(0)
                                          ).alias("copies"))
    none = rows.where("size = 0").withColumn("copies", F.lit(0).cast("long"))
    return planned(taken.union(none), "source_size", "target")
