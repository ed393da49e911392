"""Jobs over the corpus tables documents, benchmark and conversations of a folder.

Each job takes (spark, data_dir), runs one operator over the whole table and returns one row for each
document or conversation.
"""

import os
import uuid

from pyspark.sql import functions as F

from pavemap.llm import (chat, decontaminate, infill, jaccard, language, mixing, passages, personal, quality, shards,
                         tokencounts, tokenfiles)
from pavemap.plans.workspace import output_root


def _table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark, data_dir):
    """Predict each document's language.

    A fifth of the documents, by checksum of the id, is held out from learning,
    so that accuracy can be measured on it.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)


def near_duplicate_components(spark, data_dir):
    """Group documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard.jaccard_components(_table(spark, data_dir, "documents"), shingle=4, percent=85)


def benchmark_contamination(spark, data_dir):
    """Flag documents of which a twentieth or more lies in 13-word windows of benchmark items."""
    found = decontaminate.contaminated_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))


def document_shards(spark, data_dir):
    """Assign documents to 40 shards of equal row count along a Hilbert curve."""
    found = shards.hilbert_shards(_table(spark, data_dir, "documents"), n_shards=40)
    return found.select("doc_id", (F.col("size") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark, data_dir):
    """Decide how many words of each document a mix of the sources takes."""
    found = mixing.mix(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def chat_texts(spark, data_dir):
    """Render logged conversations as training texts, without snapshots of longer ones."""
    return chat.render(_table(spark, data_dir, "conversations"))


def repeated_passages(spark, data_dir):
    """Cut strings of 100 bytes that occurred before out of every document and return a checksum of what is left."""
    found = passages.remove_repeats(_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark, data_dir):
    """Judge documents by fixed limits and by their distance from others of their language and source."""
    return quality.judge(_table(spark, data_dir, "documents")).withColumn("distance", F.round("distance", 3))


def document_token_counts(spark, data_dir, model_file=None):
    """Count each document's tokens under the pieces of a SentencePiece model (default: in $TOKENIZER_DIR)."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokencounts.count_tokens(_table(spark, data_dir, "documents"), tokencounts.vocabulary(path))


def document_token_ids(spark, data_dir, tokenizer_file=None):
    """Write all documents' token ids to Huffman-coded files, read them back and return a checksum for each document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    target = f"{output_root(spark).rstrip('/')}/pavemap/corpus/tokens-{uuid.uuid4().hex}"
    tokenfiles.write_tokens(_table(spark, data_dir, "documents"), target, definition)
    return tokenfiles.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def infill_texts(spark, data_dir):
    """Rearrange documents for fill-in-the-middle training; return checksums of the texts and of what they restore to."""
    found = infill.rearrange(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(infill.restored().cast("binary"), 256).alias("restored_sha256"))


def personal_data(spark, data_dir):
    """List the spans of personal data in every document, counting those that follow a fixed pattern."""
    found = personal.find_spans(_table(spark, data_dir, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.BASE_KINDS),
                        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))
