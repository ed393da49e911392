"""Stages of the corpus pipeline on repeated rows and rows without ids.  All texts are made up."""

import random
from collections import Counter

import corpus_pipeline as pipeline
from pavemap.llm import mixing
from pavemap.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(n):
    rng = random.Random(4)
    return [" ".join(rng.choice("road stone gravel path mud lane".split()) + rng.choice("abcdefgh") for _ in range(40))
            for _ in range(n)]


def test_each_stage_keeps_repeated_rows_apart(spark, tmp_path):
    some = texts(12)
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(some)]
    docs = spark.createDataFrame(rows + [rows[3]] * 7, SCHEMA)
    spark.createDataFrame([(1, some[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def ids(stage, docs):
        return Counter(r.doc_id for r in stage(spark, docs, str(tmp_path)).collect())

    every = Counter(r[0] for r in rows)
    repeated = every + Counter({3: 7})
    assert ids(pipeline.keep_languages, docs) == repeated
    assert ids(pipeline.drop_near_duplicates, docs) == every
    assert ids(pipeline.drop_contaminated, docs) == repeated - Counter({5: 1})
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id] += r.copies
    assert ids(pipeline.mix_sources, docs) == +taken
    assert ids(pipeline.shard, docs) == repeated


def test_rows_without_an_id_of_their_own_are_kept(spark, tmp_path):
    some = texts(6)
    ids = [None, None, 1, 1, 1, 2]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in zip(ids, some)] + [(None, some[0], "en", "a", 9)],
                                 SCHEMA)
    named = stored(pipeline.keep_languages(spark, docs, str(tmp_path)), "stage")
    found = {(r.doc_id, r.text) for r in named.collect()}
    assert len(found) == len({i for i, _ in found}) == 6 and {1, 2} < {i for i, _ in found}
    assert sorted(r.text for r in pipeline.drop_near_duplicates(spark, named, str(tmp_path)).collect()) == sorted(some)
