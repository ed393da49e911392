"""Corpus preparation: from raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which run() writes to the
shared folder and reads back before the next stage.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pavemap.llm import decontaminate, jaccard, language, mixing, shards
from pavemap.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _own_ids(docs):
    """Let each id stand for one text, as later stages follow documents by their id.

    Rows without an id, and those whose id also stands for another text, get one made from their text.
    """
    text = F.xxhash64("text")
    shared = stored(docs.where("doc_id is not null and text is not null").groupBy("doc_id").agg(
        F.min(text).alias("first"), F.max(text).alias("last")).where("first <> last").select("doc_id", "first"), "shared")
    made = F.when(F.col("doc_id").isNull(), text).when(text != F.col("first"), F.xxhash64("text", "doc_id"))
    return docs.join(shared, "doc_id", "left").withColumn("doc_id", F.coalesce(made, "doc_id")).drop("first")


def keep_languages(spark, docs, data_dir):
    """Drop documents in no language (no text or no letters); fill in missing language labels."""
    docs = _own_ids(docs)
    model = language.learn(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = language.identify(docs.withColumn("body", F.col("text")), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        "doc_id", F.col("body").alias("text"), F.coalesce("lang", "lang_pred").alias("lang"), "source", "n_chars")


def drop_near_duplicates(spark, docs, data_dir):
    """Keep one document, that of the smallest id, of each group with similar 5-word shingles.

    Of the repeated rows of a document, one is kept.
    """
    groups = jaccard.jaccard_components(docs, shingle=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct("source", "lang", "n_chars", "text")).alias("row")).select("doc_id", "row.*").select(COLUMNS)


def drop_contaminated(spark, docs, data_dir):
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.contaminated_words(docs, benchmark)
    bad = found.where("n_hit > 0 and n_hit * 20 >= n_words").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(COLUMNS)


def _numbered(docs):
    """Number the rows of each id, so that repeated rows can be joined one to one."""
    return docs.withColumn("row", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))


def mix_sources(spark, docs, data_dir):
    """Repeat or leave out documents so that each source reaches its share of all words."""
    copies = _numbered(mixing.mix(docs).select("doc_id", "copies")).where("copies > 0")
    return _numbered(docs.select(COLUMNS)).join(copies, ["doc_id", "row"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def shard(spark, docs, data_dir):
    """Assign the documents to 40 shards that suit filters on source, language and size.

    Returns the documents with shard and slot, their position in the shard.
    """
    places = _numbered(shards.hilbert_shards(docs).select("doc_id", "shard", "slot"))
    return _numbered(docs.select(COLUMNS)).join(places, ["doc_id", "row"]).drop("row")


STAGES = [
    ("language ID", keep_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark, data_dir):
    """Apply all stages to the documents table of data_dir."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
