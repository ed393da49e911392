"""Connected components of a link table by alternating star contractions."""

from pyspark.sql import functions as F

from pavemap.llm.store import stored


def _large_star(edges):
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(edges):
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def _digest(edges):
    return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()


def components(links):
    """(node, component) of every node of links (a, b); component is the smallest node reachable.

    Links of a node with itself are ignored, as are nulls; an empty link table
    gives an empty result.  Each step is a group-by and a join on node ids, so
    a node with many links only adds rows that Spark can spread.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"), "links")
    before = _digest(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = _digest(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
