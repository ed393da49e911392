"""Near-duplicate groups: an exact Jaccard join of word shingles, filtered under several token orders.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold t.  In any order of all shingles that the documents share, two such
sets must meet within their first n - ceil(t n) + 1 shingles, so:

1. Documents with equal sets form a class; one member stands for it.
2. A set can only link if at most n - ceil(t n) of its shingles are its own.
   This is tested on the shingles of one hash zone, which rules out nearly all
   unrelated documents without moving their whole sets.
3. The rest orders its shingles by rarity, with ties broken by a different hash
   in each order.  Candidates share a prefix shingle in every order and pass
   the length and position bounds; only then the whole sets are intersected.
4. First, each prefix shingle links its holders to one of them only.  When those
   links are merged, just pairs of different components remain, so a large group
   of near copies costs comparisons in proportion to its size.  Of these pairs, the
   shorter set has to hold the shingle in a prefix that is shorter still.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pavemap.llm.components import components
from pavemap.llm.store import stored
from pavemap.llm.words import LOWER, ngram_hashes, slices, span_hashes, utf8_buffer, word_spans
from pavemap.runtime import ensure_on_executors

ORDERS = 3


def _distinct_shingles(batch, shingle):
    """Sorted distinct shingle hashes and their row numbers."""
    data, offsets = utf8_buffer(batch.column(1))
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    tokens, rows = ngram_hashes(span_hashes(data, starts, ends), rows, shingle, batch.num_rows)
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[new], rows[new]


def _signatures(shingle):
    def run(batches):
        for batch in slices(batches):
            tokens, rows = _distinct_shingles(batch, shingle)
            n = np.bincount(rows, minlength=batch.num_rows)
            first, second = (np.zeros(batch.num_rows, np.uint64) for _ in range(2))
            np.add.at(first, rows, tokens)
            np.add.at(second, rows, (tokens ^ (tokens >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(first.view(np.int64)),
                 pa.array(second.view(np.int64))], ["doc_id", "n", "sig", "sig2"])
    return run


def _zone_tokens(shingle, zone):
    limit = np.uint64(int(zone * (1 << 64)))

    def run(batches):
        for batch in slices(batches):
            tokens, rows = _distinct_shingles(batch, shingle)
            sig = np.zeros(batch.num_rows, np.uint64)
            np.add.at(sig, rows, tokens)
            keep = tokens < limit
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[keep].view(np.int64)), pa.array(sig[rows[keep]].view(np.int64))], ["token", "sig"])
    return run


def _token_sets(shingle):
    def run(batches):
        for batch in slices(batches):
            tokens, rows = _distinct_shingles(batch, shingle)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens.view(np.int64)))],
                ["rep", "tokens"])
    return run


def _prefixes(sets, percent):
    """(rep, n, own, orders): each order lists the shared shingles within the prefix, rarest first."""
    tokens = sets.select("rep", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("freq")).where("freq > 1")
    held = tokens.join(shared, "token").groupBy("rep").agg(
        F.collect_list(F.struct("freq", "token")).alias("held")).join(
        sets.select("rep", F.size("tokens").cast("long").alias("n")), "rep")
    held = held.withColumn("own", F.col("n") - F.size("held")).withColumn(
        "room", (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("own")).cast("int")).where("room > 0")

    def order(k):
        keyed = F.transform("held", lambda x: F.struct(
            x["freq"].alias("freq"), F.xxhash64(x["token"], F.lit(k)).alias("tie"), x["token"].alias("token")))
        return F.transform(F.slice(F.array_sort(keyed), F.lit(1), F.col("room")), lambda x: x["token"])

    return held.select("rep", "n", "own", F.array(*[order(k) for k in range(ORDERS)]).alias("orders"))


def _verified(pairs, sets, prefixes, percent):
    """The pairs (a, b) that share prefix shingles in every order and reach the threshold."""
    for k in range(1, ORDERS):
        order = prefixes.select("rep", F.col("orders")[k].alias("order"))
        pairs = (pairs.join(order.toDF("a", "order_a"), "a").join(order.toDF("b", "order_b"), "b")
                 .where(F.arrays_overlap("order_a", "order_b")).select("a", "b"))
    both = pairs.join(sets.toDF("a", "ta"), "a").join(sets.toDF("b", "tb"), "b")
    common = F.size(F.array_intersect("ta", "tb"))
    return both.select("a", "b", common.alias("common"), (F.size("ta") + F.size("tb")).alias("total")).where(
        F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _possible(percent, n1, at1, n2, at2):
    """Length and position bounds for two sets that first meet at these positions."""
    n1, at1, n2, at2 = map(F.col, (n1, at1, n2, at2))
    return ((F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)
            & (F.least(n1 - at1, n2 - at2) * (100 + percent) >= (n1 + n2) * percent))


def _across(places, percent):
    """Pairs (a, b) of different components that may link, from places (token, rep, n, at, component).

    The shorter set of a linked pair has a common shingle so early that it would do for a partner of
    equal size.  Only such places look for partners, so texts from one template that differ too much to link
    are never paired.  Most holders of a shingle are in one component as a rule; they aren't paired either.
    """
    main = places.groupBy("token", "component").agg(F.count("*").alias("size")).groupBy("token").agg(
        F.max(F.struct("size", "component")).alias("most"), F.count("*").alias("parts")).where("parts > 1").select(
        "token", F.col("most.component").alias("main"))
    held = stored(places.join(main, "token").select(
        "token", "rep", "n", "at", "component", (F.col("component") == F.col("main")).alias("in_main")), "open")
    short = held.where(_possible(percent, "n", "at", "n", "at")).select(
        "token", F.col("rep").alias("x"), F.col("n").alias("xn"), F.col("at").alias("xat"),
        F.col("component").alias("xc"), F.col("in_main").alias("x_in_main"))
    met = short.where("not x_in_main").join(held, "token").unionByName(
        short.where("x_in_main").join(held.where("not in_main"), "token"))
    longer = (F.col("n") > F.col("xn")) | ((F.col("n") == F.col("xn")) & (F.col("rep") > F.col("x")))
    return met.where(longer & (F.col("component") != F.col("xc")) & _possible(percent, "n", "at", "xn", "xat")).select(
        F.least("x", "rep").alias("a"), F.greatest("x", "rep").alias("b")).distinct()


def jaccard_components(docs, shingle=4, percent=85, id_column="doc_id", text_column="text"):
    """Group documents by chains of links of Jaccard similarity >= percent / 100.

    A-Z is lower-cased; a document's set holds its distinct shingles of
    `shingle` words, or its whole word sequence if it has fewer.  Returns one row
    per input row: doc_id, n_shingles (set size) and component_id (smallest
    doc_id reachable by links, itself included).  A document without words or
    text has n_shingles 0 and links with nothing.  Rows with a null id form no
    links and get a null component.  Repeated rows are all returned, with the same
    component; apart from them, ids are taken to be unique.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    classes = stored(texts.mapInArrow(_signatures(shingle), "doc_id long, n long, sig long, sig2 long"), "signatures")
    reps = classes.where("n > 0 and doc_id is not null").groupBy("n", "sig", "sig2").agg(F.min("doc_id").alias("rep"))

    zone = min(1.0, 1.75 * (1 - percent / 100))
    alone = (texts.mapInArrow(_zone_tokens(shingle, zone), "token long, sig long")
             .groupBy("token").agg(F.min("sig").alias("sig"), F.max("sig").alias("other")).where("sig = other")
             .groupBy("sig").agg(F.count("*").alias("own")))
    able = reps.join(alone, "sig", "left").where(
        F.coalesce("own", F.lit(0)) <= F.col("n") - F.ceil(F.col("n") * percent / 100)).select("rep")
    able = stored(able, "able")

    chosen = texts.join(able.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi")
    sets = stored(chosen.mapInArrow(_token_sets(shingle), "rep long, tokens array<long>").dropDuplicates(["rep"]),
                  "sets")
    prefixes = stored(_prefixes(sets, percent), "prefixes")
    places = stored(prefixes.select("rep", "n", "own", F.posexplode(F.col("orders")[0]).alias("at", "token")).select(
        "token", "rep", "n", (F.col("at") + F.col("own")).alias("at")), "places")

    hubs = places.groupBy("token").agg(F.min(F.struct("rep", "n", "at")).alias("hub")).select(
        "token", F.col("hub.rep").alias("a"), F.col("hub.n").alias("hub_n"), F.col("hub.at").alias("hub_at"))
    near = places.join(hubs, "token").where("rep <> a").where(_possible(percent, "n", "at", "hub_n", "hub_at"))
    links = stored(_verified(near.select("a", F.col("rep").alias("b")).distinct(), sets, prefixes, percent), "links")
    merged = components(links)

    grouped = places.join(merged.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    more = _verified(_across(stored(grouped, "grouped"), percent), sets, prefixes, percent)
    final = components(links.union(more))

    members = reps.join(final.withColumnRenamed("node", "rep"), "rep", "left").select(
        "n", "sig", "sig2", F.coalesce("component", "rep").alias("component_id"))
    return classes.join(members, ["n", "sig", "sig2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
