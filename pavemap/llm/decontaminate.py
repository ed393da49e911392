"""Find benchmark passages in documents by a prefix-filtered containment join, in SQL functions only.

Each benchmark item gives windows of consecutive words.  A document that contains
a window contains all its words, so it is enough to look for one of them:

1. Count the benchmark's words in all documents, and take each window's rarest
   word as its prefix token.
2. Join the documents' words with the prefix tokens.  Each match fixes where the
   window would start; windows that would stick out of the document are dropped.
3. Compare the whole window with the document's words at that place.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pavemap.llm.store import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pieces(text):
    """Words of the lower-cased text; an empty piece stands before a leading or after a trailing separator."""
    return F.split(F.translate(text, UPPER, LOWER), SEPARATORS)


def _windows(benchmark, length):
    """(window, words, items) for the distinct windows of the benchmark."""
    words = F.filter(_pieces(F.col("text")), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - (length - 1)))
    return items.select("item", "all", F.explode(starts).alias("at")).select(
        "item", F.slice("all", F.col("at"), length).alias("words")).groupBy(
        F.array_join("words", " ").alias("window")).agg(
        F.first("words").alias("words"), F.collect_set("item").alias("items"))


def contaminated_words(docs, benchmark, length=13, id_column="doc_id", text_column="text"):
    """Count the words of each document that lie in a window of `length` words of a benchmark item.

    A-Z is lower-cased; words are runs of digits, a-z and non-ASCII characters.
    An item of fewer words than `length` is one window; an item without words is
    none.  `benchmark` has columns item_id and text; items without an id still
    count as hits but are not listed.  Returns one row per document: doc_id,
    n_words, n_hit (words inside any occurrence of a window) and items (sorted
    ids, as strings, of the items with occurring windows).  Text that is null
    has no words.  Ids are taken to be unique; a document whose id is null can't
    be followed through the joins, so its n_hit and items are null.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = texts.select("doc_id", _pieces(F.coalesce("text", F.lit(""))).alias("pieces"))

    windows = stored(_windows(benchmark, length), "windows")
    vocabulary = stored(windows.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    counts = pieces.select(F.explode("pieces").alias("word")).join(vocabulary, "word").groupBy("word").agg(
        F.count("*").alias("n"))
    places = windows.select("window", F.posexplode("words").alias("offset", "word"))
    rarest = F.min(F.struct("n", "word", "offset"))
    prefixes = stored(
        places.join(counts, "word").groupBy("window").agg(rarest.alias("r"), F.count("*").alias("length"))
        .groupBy(F.col("r.word").alias("word"))
        .agg(F.collect_list(F.struct(F.col("r.offset").alias("offset"), "length", "window")).alias("windows")),
        "prefixes")

    n_words = (F.size("pieces") - F.when(F.col("pieces")[0] == "", 1).otherwise(0)
               - F.when((F.size("pieces") > 1) & (F.element_at("pieces", -1) == ""), 1).otherwise(0))
    met = stored(
        pieces.select("doc_id", n_words.cast("long").alias("n_words"), F.size("pieces").alias("size"),
                      F.posexplode("pieces").alias("at", "word"))
        .join(prefixes, "word", "left").where("at = 0 or windows is not null")
        .select("doc_id", "n_words", "at", F.filter("windows", lambda w: (
            (w["offset"] <= F.col("at")) & (F.col("at") - w["offset"] + w["length"] <= F.col("size")))
        ).alias("windows")), "met")

    candidates = met.select("doc_id", "at", F.explode("windows").alias("w")).groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("at") - F.col("w.offset")).alias("start"), F.col("w.length").alias("length"),
                                F.col("w.window").alias("window"))).alias("candidates"))
    held = texts.join(candidates, "doc_id").select("doc_id", "candidates", _pieces(F.col("text")).alias("pieces"))
    same = F.filter("candidates", lambda c: F.array_join(
        F.slice("pieces", c["start"] + 1, c["length"].cast("int")), " ") == c["window"])
    found = stored(held.select("doc_id", F.explode(same).alias("f")).select("doc_id", "f.*").distinct(), "found")

    ahead = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = found.select("doc_id", "start", "length").distinct().withColumn(
        "until", F.coalesce(F.max(end).over(ahead), F.lit(0))).groupBy("doc_id").agg(
        F.sum(F.greatest(F.lit(0), end - F.greatest("start", "until"))).alias("n_hit"))
    named = found.join(windows.select("window", "items"), "window").select(
        "doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    known = F.col("doc_id").isNotNull()
    return met.where("at = 0").select("doc_id", "n_words").join(
        covered.join(named, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "n_words", F.when(known, F.coalesce("n_hit", F.lit(0))).cast("long").alias("n_hit"),
        F.when(known, F.coalesce("items", F.array().cast("array<string>"))).alias("items"))
