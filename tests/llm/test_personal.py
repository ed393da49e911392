"""Spans of personal data against plain patterns, and the label model on votes of known quality.

All names, numbers and secrets are made up for the tests.
"""

import random
import re

import numpy as np

from pavemap.llm import personal, queries
from tests.llm.test_corpus import documents


def _digits(span):
    return re.sub("[^0-9]", "", span)


def _checked(digits):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _checked(_digits(s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15)]


def direct(text):
    return [(kind, *m.span()) for kind, pattern, valid in PATTERNS for m in re.finditer(pattern, text) if valid(m.group())]


def test_fixed_patterns_equal_plain_search():
    rng = random.Random(1)
    alphabets = "a@.-1 9+(_é", ["12", "4", ".", ".", "-", " ", "555", "+", "a@b.c", "@", "x.y", "_", "4111111111111111"]
    for i in range(30000):
        text = "".join(rng.choices(alphabets[i % 2], k=rng.randrange(30)))
        assert personal.base_spans(text) == direct(text)


def test_very_long_words_take_linear_time():
    for letter in "a1.@+-":
        assert personal.base_spans(letter * 1_000_000) == []
        personal.candidates(letter * 1_000_000, [])


def test_candidates_overlap_nothing():
    text = "Anna Miller wrote 4111 1111 1111 1111 and token=abcdef0123456789abcdef x.12345678901234567@mail.example.org"
    taken = personal.base_spans(text)
    spans = sorted([s[1:3] for s in taken] + [s[1:3] for s in personal.candidates(text, taken)])
    assert len(spans) == 4 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_reliabilities_are_recovered():
    rng = np.random.default_rng(4)
    truth, quality = rng.random(20000) < 0.3, [0.95, 0.8, 0.65]
    votes = np.stack([np.where(rng.random(truth.size) < q, truth, ~truth) + personal.NO for q in quality], 1)
    votes[rng.random(votes.shape) < 0.2] = personal.ABSTAIN
    rows, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    right, belief = personal.reliabilities(rows, counts)
    assert np.abs(right - quality).max() < 0.03
    assert ((belief[index.ravel()] > 0.5) == truth).mean() > 0.9


def test_classifier_adds_secrets_and_names_but_no_plain_text(spark):
    rng = random.Random(3)
    secrets = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f'set token = "{s}" here' for s in secrets[:40]] + [f'the value "{s}" alone' for s in secrets[40:]]
    texts += [f"Dear Mr Smith, Mrs {n} Jones called" for n in ("Anna", "Laura", "Clara")] * 5
    texts += [f"see version chapter-about-roads-{i} and The Road" for i in range(40)] + [None, "", "a" * 5000, "Der Weg"]
    rows = {r.doc_id // 3: r for r in personal.find_spans(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = [(s.kind, text[s.start:s.end]) for s in rows[i].added]
        assert rows[i].base == []
        if i < 60:
            assert found == [("secret", secrets[i])]
        elif i >= 75:
            assert found == []
    assert any(s.kind == "name" for i in range(60, 75) for s in rows[i].added)


def test_query_columns_and_odd_rows(spark, odd):
    found = queries.personal_data(spark, odd)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "doc_id bigint", "n_email bigint", "n_ip bigint", "n_card bigint", "n_phone bigint", "base_sha256 string",
        "spans string"]
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert personal.find_spans(documents(spark, ["x"]).limit(0)).count() == 0
