"""Corpus operators against brute force on small rows, odd ones included.  All texts are made up."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pavemap.llm import (bwt, chat, decontaminate, huffman, jaccard, language, mixing, passages, quality, shards,
                         tokencounts, tokenfiles, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token string, n int, rep string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "road stone gravel path Über mud lane a of the bridge ford 12 tar".split()


def some_texts():
    """Random texts, near copies of some, and odd ones."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([3, 20, 60, 150]))) for _ in range(30)]
    for text in texts[:12]:
        words = text.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["new", "Old"])
            texts.append(" ".join(words))
    long = " ".join(rng.choices(WORDS, k=6000))
    return texts + [None, "", " \n\t", "one", "one", "ONE", "?!", "é é", texts[3], texts[3], long, long + " end",
                    "tar " * 300, "x" * 5000]


def documents(spark, texts=None):
    """Documents whose extra columns have names that the operators use themselves."""
    rows = [(i * 3, t, [None, "en", "de"][i % 3], [None, "a", "b", "b"][i % 4], None, "token", i, None)
            for i, t in enumerate(some_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)


def pairs(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("shingle,percent", [(4, 85), (5, 80), (1, 50)])
def test_jaccard_components_equal_all_pairs(spark, shingle, percent):
    docs = documents(spark)
    sets = {}
    for r in docs.collect():
        words = (r.text or "").encode().lower().split()
        grams = {tuple(words[i:i + shingle]) for i in range(len(words) - shingle + 1)}
        sets[r.doc_id] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and common * 100 >= percent * (len(sets[a]) + len(sets[b]) - common):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(docs, shingle, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("own_words", [2, 5, 9, 30])
def test_jaccard_components_of_texts_from_one_template(spark, own_words):
    rng = random.Random(own_words)
    template = [f"w{i}" for i in range(200)]
    texts = [" ".join(template + [f"own{rng.randrange(10 ** 9)}" for _ in range(own_words + i % 12)]) for i in range(40)]
    sets = [set(t.split()) for t in texts]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) * 100 >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = pairs(jaccard.jaccard_components(documents(spark, texts), 1, 90))
    assert [found[i * 3].component_id for i in range(len(sets))] == [r * 3 for r in root]


def test_texts_that_share_a_template_only_are_never_paired(spark):
    rows = [(token, rep, 1000, 100 + token, rep) for rep in range(500) for token in range(50)]
    places = spark.createDataFrame(rows, "token long, rep long, n long, at long, component long")
    assert jaccard._across(places, 85).count() == 0
    # With 60 words of their own, they would link.
    assert jaccard._across(places.where("rep < 20").withColumn("at", F.col("at") - 40), 85).count() == 190


def test_decontamination_equals_direct_search(spark):
    docs = documents(spark)
    texts = some_texts()
    items = [(1, texts[1]), (1, texts[1]), (10, texts[2]), (2, texts[2]), (3, "ONE"), (4, None), (5, " ?"),
             (None, texts[3]), (6, "tar " * 20), (7, "words that occur nowhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = split.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).update({str(item)} if item is not None else set())
    got = pairs(decontaminate.contaminated_words(docs, benchmark))
    for row in docs.collect():
        words, hit, names = split.findall((row.text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        found = got[row.doc_id]
        assert (found.n_words, found.n_hit, found["items"]) == (len(words), len(hit), sorted(names))


@pytest.mark.parametrize("anchor_bytes", [passages.ANCHOR_BYTES, 2000])
def test_repeated_passages_equal_direct_search(spark, anchor_bytes):
    seen, want = set(), {}
    rng = random.Random(6)
    line = "".join(rng.choices("abcdefgh", k=90))
    around = ["".join(rng.choices("xyz", k=60)) for _ in range(200)]
    docs = documents(spark, some_texts() + [a[:30] + line + a[30:] for a in around])
    for row in docs.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        want[row.doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum())
    got = passages.remove_repeats(docs, 100, anchor_bytes).collect()
    assert {r.doc_id: (bytes(r.kept), sum(s.length for s in r.spans)) for r in got} == want


def test_stretches_of_a_frequent_anchor_are_merged_in_parts(spark):
    rows = [(7, i, 0, 1, True) for i in range(1000)] + [(8, i, 5, 1, True) for i in range(9)]
    table = spark.createDataFrame(rows, "key long, doc_id long, start long, n long, crowded boolean")
    found = passages.split_anchors(table, 100, 10_000).collect()
    assert len(found) == len(rows) and max(Counter(r.key for r in found).values()) < 200
    assert {r.key for r in found if not r.split} == {8}


def test_merged_transform_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    parts = [np.append(rng.integers(97, 99, n), 255).astype(np.uint8) for n in (40, 1, 90)]
    positions, interval = bwt.merge(parts, 8)
    keys = [bytes(np.roll(p, -i)[:8]) if len(p) >= 8 else (bytes(np.roll(p, -i)) * 8)[:8]
            for p in parts for i in range(len(p))]
    ordered = [keys[p] for p in positions]
    assert ordered == sorted(keys)
    assert [a == b for a, b in zip(ordered, ordered[1:])] == [a == b for a, b in zip(interval, interval[1:])]


def test_language_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    found = language.identify(docs.where(held_out).select("doc_id", "text", F.col("lang").alias("true")), model)
    assert found.select(F.avg((F.col("true") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    model = [("de", " die  straße "), ("en", " the  road ")]
    docs = documents(spark, [None, "", "12 ?", "the road", "Straße", "die the"])
    got = [(r.lang_pred, r.score) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert [g[0] for g in got[:5]] == ["und", "und", "und", "en", "de"]
    assert all(0 <= score <= 1 for _, score in got)
    assert {r.lang_pred for r in language.identify(docs, []).collect()} == {"und"}
    assert language.learn(docs.select(F.col("doc_id").alias("key"), "text", F.lit(None).cast("string").alias("lang"))) == []


def test_cross_parsing_counts_longest_matches():
    """Against a direct search for each phrase, matches across words and unknown letters included."""
    rng = random.Random(3)
    known = "the road to the old mill the lane to a new ford".encode()
    texts = [b"to the old ford", b"xx the roadx", b"?", b"", b"the road to the old mill", "é the é".encode()]
    texts += [" ".join(rng.choices(["the", "road", "to", "old", "xyz", "mil"], k=400)).encode() for _ in range(20)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = language._entropies(data, offsets, [known, b"zz"])[:, 0] / np.log(len(known) + 1)
    for text, got in zip(texts, found):
        count = 0
        for stretch in [text[i:i + language.STRETCH] for i in range(0, len(text), language.STRETCH)]:
            while stretch:
                size = 1
                while size < len(stretch) and stretch[:size + 1] in known:
                    size += 1
                stretch, count = stretch[size:], count + 1
        assert got == pytest.approx(count)


def test_language_texts_take_little_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzàâçéèêëîïôöùûüßœ", k=rng.randint(2, 9))) for _ in range(3000)]
    text = " ".join(rng.choices(words, k=5000)).encode()
    size = sum(part.nbytes for part in language.machine(text, language._byte_codes([text])))
    assert size < 60 * len(text)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    order = np.argsort(shards.hilbert_index(list(grid), 3))
    assert set(np.abs(np.diff(grid[:, order], axis=1)).sum(0)) == {1}


def test_shards_have_equal_rows_and_gapless_slots(spark):
    docs = documents(spark)
    rows = shards.hilbert_shards(docs, 7).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(7))
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]), zlib.crc32(texts[r.doc_id])) for r in rows)


def test_mix_meets_targets(spark):
    docs = documents(spark)
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own) and abs(taken - own[0].target) <= 5
    assert all(0 <= r.copies <= 3 and r.size == len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
               for r, t in zip(sorted(rows), some_texts()))


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.token_targets([("b", 10), (None, 1), ("a", 100)]) == {"b": 30.0, None: 3.0, "a": 78.0}
    assert mixing.token_targets([("a", 0)]) == {"a": 0.0}


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(rng.randrange(40, 90))) for _ in range(300)]
    odd = [" ".join(w + "$$$" for w in plain[0].split())]
    texts = [t for t in plain + odd] + some_texts() + ["line\n\nline\n line\nline"]
    docs = documents(spark, texts).withColumn("lang", F.lit("en")).withColumn("source", F.lit(None).cast("string"))
    got = pairs(quality.judge(docs))
    for i, text in enumerate(texts):
        text, row = text or "", got[i * 3]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if grams[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert not got[300 * 3].kept and all(got[i * 3].kept for i in range(300))


@pytest.mark.parametrize("languages,sources,n", [(1, 60, 300), (60, 1, 300), (2, 2, 20)])
def test_quality_of_small_groups_is_judged_too(spark, languages, sources, n):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(rng.randrange(40, 90))) for _ in range(n)]
    texts.append(" ".join(w + "$$$" for w in texts[0].split()))
    docs = documents(spark, texts).withColumns({
        "lang": (F.col("n") % languages).cast("string"), "source": (F.col("n") % sources).cast("string")})
    got = pairs(quality.judge(docs))
    assert all(row.distance is not None for row in got.values())
    assert [i for i, row in got.items() if not row.kept] == [n * 3]


def test_central_estimate_has_the_least_determinant(spark):
    """Against every subset of three quarters of the rows."""
    rng = np.random.default_rng(8)
    names, rows = list(quality.FEATURES), []
    for group in "abc":
        values = rng.normal(size=(12, len(names)))
        values[:3] += [6, 0, -6, 0, 6]
        rows += [(group, i, *map(float, v)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "group string, doc_id long, " + ", ".join(f"{f} double" for f in names))
    floor = np.diag(np.square(list(quality.FEATURES.values())))
    found = {r.group: r for r in quality.central_estimates(table, names).collect()}
    for group in "abc":
        values = np.array([r[2:] for r in rows if r[0] == group])
        volumes = {s: np.linalg.slogdet(quality.CORE_FACTOR * np.cov(values[list(s)].T, bias=True) + floor)[1]
                   for s in itertools.combinations(range(12), 9)}
        got = found[group]
        subset = min(volumes, key=lambda s: abs(volumes[s] - got.volume))
        assert got.size == 12 and got.volume <= sorted(volumes.values())[2] + 1e-9
        assert volumes[subset] == pytest.approx(got.volume) and got.center == pytest.approx(values[list(subset)].mean(0))


def test_token_counts_equal_full_search():
    scores = {"▁a": -1.0, "a": -1.5, "ab": -2.0, "b": -1.0, "▁ab": -2.0, "bab": -2.5, "é": -1.0}
    counter = tokencounts.Counter(scores)

    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        rest = best(text[1:])
        options = [(rest[0] + counter.rare * size, rest[1] - size)]
        for piece, score in scores.items():
            if text.startswith(piece):
                rest = best(text[len(piece):])
                options.append((rest[0] + score, rest[1] - 1))
        return max(options)

    for n in range(6):
        for letters in itertools.product("abé", repeat=n):
            assert counter.count("".join(letters)) == -best("▁" + "".join(letters))[1]


def test_token_counts_reuse_the_scores_of_the_word_before(monkeypatch):
    """Sorted words with a common prefix score it once, and no search goes further back than the pieces do."""
    scored = []
    extended = tokencounts.Counter._extended
    monkeypatch.setattr(tokencounts.Counter, "_extended", lambda self, text, end, best: scored.append(text[:end]) or extended(
        self, text, end, best))
    counter = tokencounts.Counter({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -1.5})
    assert [counter.count(word) for word in ("aba", "abab", "abb")] == [3, 3, 3]
    assert scored == ["▁", "▁a", "▁ab", "▁aba", "▁abab", "▁abb"]
    assert set(counter.endings) == {"▁", "a", "b", "ab"}


def test_distinct_words_of_texts():
    texts = [None, "", " \n", "a b", "  b\x0b\x0cÜ\r\n", "c\x1cd \u00a0 a"]
    for rows in (texts, texts[:3], texts[3:4], []):
        found, places, ends = words.distinct_words(pa.array(rows, pa.string()))
        every = [found[int(k)].as_py() for k in places]
        split = [[w.decode() for w in (text or "").encode().split()] for text in rows]
        assert every == sum(split, []) and len(found) <= len(set(every)) + 1
        assert ends.tolist() == np.cumsum([len(s) for s in split]).tolist()


def test_token_counts_of_odd_rows(spark):
    scores = {"▁one": -1.0, "▁": -2.0, "e": -3.0}
    rows = pairs(tokencounts.count_tokens(documents(spark, [None, "", "one one", "e"]), scores))
    assert [(r.n_words, r.n_tokens) for _, r in sorted(rows.items())] == [(0, 0), (0, 0), (2, 2), (1, 2)]


def test_huffman_codes_are_optimal_and_round_trip():
    import heapq

    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 300):
        tokens = rng.zipf(1.5, 5000) % n
        symbols, counts = np.unique(tokens, return_counts=True)
        lengths = huffman.code_lengths(counts, 24)
        heap, cost = sorted(counts.tolist()), 0
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            cost += pair
            heapq.heappush(heap, pair)
        assert len(symbols) == 1 or (lengths.astype(int) * counts).sum() == cost
        coder = huffman.Coder(symbols, lengths)
        payload, checkpoints = coder.encode(tokens)
        assert (coder.decode(payload, checkpoints, len(tokens)) == tokens).all()
    assert huffman.code_lengths(2 ** np.arange(30), 6).max() == 6


def test_token_files_round_trip(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = some_texts() + ["a \x01 b\x01", "<|endoftext|> it's", "<|ENDOFTEXT|> a", "So, x). It's. 3.5, ...\nA.", "É İ ΑΣ Σ",
                            "x²,, İ!! é## …,, ×!! =\u0338, b<|endoftext|>!",
                            "É!! ÜBER,, a\u0301,, \u0958,, ß. 'S!'s ,' ''", "  a\x1cb \u00a0 C.\x0b\n",
                            "J\u030C H\u0331 T\u0308 W\u030A Y\u030A, aT\u0344 Über ÜBER J\u0323\u030C."]
    with open(path, encoding="utf-8") as f:
        tokenfiles.write_tokens(documents(spark, texts), str(tmp_path / "ids"), f.read())
    start = 0
    for text, row in zip(texts, tokenfiles.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_snapshots_of_longer_chats_are_dropped(spark):
    whole = [("user", "hi"), ("assistant", None), ("user", "more")]
    chats = {1: whole[:1], 2: whole, 3: whole, 4: whole[:2], 5: [("user", "hi"), ("assistant", "")], 6: whole[1:],
             7: [(None, "hi")]}
    rows = [(c, k, role, text) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.render(table).collect()}
    assert set(got) == {2, 5, 6, 7}
    assert got[2] == (3, "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n<|user|>\nmore<|end|>")
    assert chat.render(table.limit(0)).count() == 0


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (jaccard.jaccard_components(none), decontaminate.contaminated_words(none, benchmark),
                   decontaminate.contaminated_words(documents(spark), benchmark).where("n_hit > 0"),
                   passages.remove_repeats(none), shards.hilbert_shards(none), mixing.mix(none), quality.judge(none)):
        assert result.count() == 0


def test_null_ids_do_not_break_operators(spark):
    docs = documents(spark).withColumn("doc_id", F.when(F.col("doc_id") > 30, F.col("doc_id")))
    benchmark = spark.createDataFrame([(1, some_texts()[1])], "item_id long, text string")
    n = docs.count()
    for result in (jaccard.jaccard_components(docs), decontaminate.contaminated_words(docs, benchmark),
                   passages.remove_repeats(docs), shards.hilbert_shards(docs), mixing.mix(docs), quality.judge(docs)):
        assert result.count() == n


def test_repeated_rows_keep_their_text(spark):
    shared, other = "".join(random.Random(4).choices("abcdefgh", k=300)), "z" * 99 + "".join(map(str, range(99)))
    rows = [(1, shared), (1, shared), (2, "x" + shared), (2, "x" + shared), (3, other), (3, shared + "!"), (4, None), (4, None)]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in found)
    assert kept[:4] == [(1, shared)] * 2 + [(2, "x")] * 2 and kept[6:] == [(4, "")] * 2
    # One of the two texts of document 3 stands for it; the other is returned whole.
    assert kept[4:6] in (sorted([(3, other), (3, shared + "!")]), sorted([(3, other), (3, "!")]))


def test_very_long_words_take_little_memory_to_count():
    counter = tokencounts.Counter({"ab": -1.0, "a": -1.5})
    assert counter.count("ab" * 500_000) == 500_003 and len(counter.best) <= tokencounts.SHARED + 1


def test_checksum_of_kept_text(spark):
    text = "y" * 150
    rows = passages.remove_repeats(documents(spark, [text, "a" + text]), 100).orderBy("doc_id").collect()
    assert [hashlib.sha256(r.kept).hexdigest() for r in rows] == [
        hashlib.sha256(x).hexdigest() for x in (b"y", b"a")]
