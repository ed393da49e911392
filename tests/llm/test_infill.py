"""Fill-in-the-middle texts against a direct construction.  All texts are made up."""

import hashlib
import re

from pavemap.llm import infill, queries
from tests.llm.test_corpus import documents, some_texts


def direct(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_a_direct_construction_and_can_be_restored(spark):
    texts = some_texts() + ["has <S> inside", "<P", "S>", "a<", "日本 語x́ \U0001F600!", "<<<>>>", "\x00\x7f", "M>" * 50]
    docs = documents(spark, texts)
    rows = infill.rearrange(docs).withColumn("restored", infill.restored()).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert tuple(row)[1:] == (*direct(row.doc_id, text), text)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    rows = infill.rearrange(docs).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows}) == 2
    assert infill.rearrange(docs.limit(0)).count() == 0


def test_query_columns(spark, small):
    found = queries.infill_texts(spark, small)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "doc_id bigint", "n bigint", "form string", "prefix_chars bigint", "middle_chars bigint", "output_sha256 string",
        "restored_sha256 string"]
    documents_ = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in documents_.collect()}
    assert {r.doc_id: r.restored_sha256 for r in found.collect()} == texts
