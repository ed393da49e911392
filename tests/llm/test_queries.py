"""The jobs over whole corpus tables: columns, types, one row for each document, and values that follow from the text."""

import hashlib
import re
import zlib

import pytest

from pavemap.llm import queries

COLUMNS = {
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "near_duplicate_components": "doc_id bigint, n_shingles bigint, component_id bigint",
    "benchmark_contamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                               "contaminated boolean",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "document_quality": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                        "n_repeat_words bigint, base_failed boolean, distance double, kept boolean",
    "document_token_counts": "doc_id bigint, n_words bigint, n_tokens bigint",
    "document_token_ids": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "infill_texts": "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
                    "restored_sha256 string",
    "personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                     "spans string",
}


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# What a row has to say about its text, whatever the other documents hold.
FACTS = {
    "document_languages": lambda r, t: r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1,
    "near_duplicate_components": lambda r, t: r.component_id <= r.doc_id and r.n_shingles <= max(words(t) - 3, min(words(t), 1)),
    "benchmark_contamination": lambda r, t: r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words),
    "document_shards": lambda r, t: (r.size, r.text_crc32) == (len(t.encode()) + 16, zlib.crc32(t.encode())),
    "source_mix": lambda r, t: r.size == words(t) and 0 <= r.taken <= 3 * r.size,
    "repeated_passages": lambda r, t: r.n_bytes == len(t.encode()) and (r.n_removed > 0 or r.kept_sha256 == sha(t)),
    "document_quality": lambda r, t: r.n_words == words(t) and not (r.base_failed and r.kept),
    "document_token_counts": lambda r, t: r.n_tokens >= r.n_words == words(t),
    "document_token_ids": lambda r, t: r.n_tokens > 0 and r.start >= 0,
    "infill_texts": lambda r, t: r.restored_sha256 == sha(t),
    "personal_data": lambda r, t: r.n_email + r.n_ip + r.n_card + r.n_phone <= len(r.spans.split(",")) * (r.spans != ""),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_document(spark, small, name):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = getattr(queries, name)(spark, small)
    assert ", ".join(f"{column} {kind}" for column, kind in found.dtypes) == COLUMNS[name]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert [r for r in rows if not FACTS[name](r, texts[r.doc_id])] == []
