"""Personal data in texts: patterns with checksums, and further spans that a trained classifier adds.

E-mail addresses, IP addresses, card numbers and international phone numbers follow fixed patterns and are
always reported.  Secrets, other long numbers and names have no such pattern.  For these, three weak
labelers (shape, word lists, and the words before the span) vote or abstain; expectation-maximisation
estimates from their agreement how reliable each one is, and a logistic classifier of span features learns
from the resulting probabilities.  It also decides on spans that no labeler knew.

Labelers and features are small sets, so all candidates of a corpus fall into a bounded number of patterns.
Only the count of each pattern reaches the driver, where both models are fitted.
"""

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pavemap.llm.store import stored
from pavemap.llm.words import slices
from pavemap.runtime import ensure_on_executors

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["secret", "number", "name"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

UNBROKEN = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}")
CAPITALS = re.compile(r"(?<!\w)[A-Z][^\W\d_]+(?: [A-Z][^\W\d_]+)+")
TITLES = re.compile(r"(?:(?:Dear|Mr|Mrs|Ms|Dr|Herr|Frau|Señor|Señora|Mme) )*")

GIVEN_NAMES = set("""
    Alexander Alice Ana Andreas Anna Antonio Carlos Carmen Charles Charlotte Christian Claire Daniel David Elena
    Elizabeth Emma Eva Francisco Hannah Hans James Jan Javier Jean John José Juan Julia Karl Laura Lisa Louis Lucas
    Luis Manuel Maria María Marie Mark Martin Mary Michael Miguel Nicolas Paul Pedro Peter Pierre Robert Sarah Sofia
    Sophie Stefan Susan Thomas Ursula William""".split())
FUNCTION_WORDS = set("""
    A An And Das Der Die El En Es For From He I In It La Las Le Les Los Of On She The They This To Und Un Une We
    With You""".split())
CUES = {
    "secret": re.compile(r"\b(?:token|api|key|secret|password|passwd|pwd|auth|bearer|credential)", re.I),
    "number": re.compile(r"\b(?:phone|tel|fax|mobile|account|konto|cuenta|compte|iban|ssn|passport|card)", re.I),
    "name": re.compile(r"\b(?:mr|mrs|ms|dr|herr|frau|se[nñ]or|se[nñ]ora|mme|name|contact|signed|dear)\b", re.I)}
COUNTER_CUES = re.compile(r"\b(?:version|isbn|issn|doi|page|license|commit|sha\d*|md5|checksum|issue|volume|https?)\b", re.I)
CONTEXT = 30

ABSTAIN, NO, YES = range(3)
LABELERS = 3
FEATURES = 9
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
SHRINKAGE = 1.0

SPANS = "array<struct<kind:string,start:int,end:int>>"
CANDIDATES = "array<struct<kind:string,start:int,end:int,votes:int,features:int>>"


def _emails(text):
    start = 0
    while (at := text.find("@", start)) >= 0:
        local = len(text[start:at]) - len(text[start:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        start = domain.end() if domain else at + 1


def _small(part):
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(span):
    return span.translate({ord(c): None for c in " -().+"})


def base_spans(text):
    """(kind, start, end) of the spans that follow a fixed pattern, by kind and start; ends are exclusive."""
    found = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(map(_small, m.group().split(".")))]
        found += [("card", *m.span()) for m in DIGIT_GROUPS.finditer(text)
                  if 13 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _shape(kind, span):
    if kind == "secret":
        if re.fullmatch(r"[0-9a-fA-F]{32,}", span) or re.match(r"(?:sk|pk|ghp|xox[abp])[_-]|AKIA", span):
            return YES
        return NO if re.fullmatch(r"[A-Za-z]+(?:[-_/=+][A-Za-z]+)*[-_/=+]?[0-9]*", span) else ABSTAIN
    if kind == "number":
        if re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", span):
            return YES
        return NO if re.fullmatch(r"(?:19|20)[0-9]{2}[ -].*", span) or len(set(_digits(span))) < 3 else ABSTAIN
    return NO if span.isupper() else ABSTAIN


def _listed(kind, span):
    if kind == "name":
        words = span.split(" ")
        return NO if FUNCTION_WORDS.intersection(words) else YES if words[0] in GIVEN_NAMES else ABSTAIN
    if kind == "number":
        return NO if _digits(span)[:3] in ("978", "979") else ABSTAIN
    return NO if COUNTER_CUES.search(span) else ABSTAIN


def _describe(kind, text, start, end):
    """Votes of the labelers (base 3) and features (one bit each) of a candidate."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    cue, counter = bool(CUES[kind].search(before)), bool(COUNTER_CUES.search(before))
    context = ABSTAIN if cue == counter else YES if cue else NO
    votes = (_shape(kind, span) * 3 + _listed(kind, span)) * 3 + context
    digits = sum(c.isdecimal() for c in span)
    facts = [cue, counter, len(span) >= 20, len(span) >= 32, before.rstrip(" \"'")[-1:] in (":", "=") and before != "",
             any(c.isupper() for c in span) and any(c.islower() for c in span), digits * 3 >= len(span),
             any(c in " -_/" for c in span), _listed(kind, span) == YES]
    return votes, sum(fact << i for i, fact in enumerate(facts))


def _free(found, taken):
    """Those of the spans `found` that overlap neither `taken` nor an earlier one of them; the longest comes first."""
    taken = sorted((start, end) for _, start, end in taken)
    starts, reach, last, kept = [start for start, _ in taken], list(accumulate((end for _, end in taken), max)), 0, []
    for span in sorted(found, key=lambda span: (span[1], -span[2])):
        _, start, end = span
        before = bisect_left(starts, end)
        if start >= last and not (before and reach[before - 1] > start):
            kept.append(span)
            last = end
    return sorted(kept, key=lambda span: (ADDED_KINDS.index(span[0]), span[1]))


def candidates(text, taken):
    """Spans that may be personal data and overlap neither `taken` nor one another, with votes and features."""
    found = [("name", TITLES.match(text, m.start(), m.end()).end(), m.end()) for m in CAPITALS.finditer(text)]
    if DIGIT.search(text):
        found += [("secret", *m.span()) for m in UNBROKEN.finditer(text)
                  if DIGIT.search(m.group()) and not m.group().replace("-", "").isdecimal()]
        found += [("number", *m.span()) for m in DIGIT_GROUPS.finditer(text) if 9 <= len(_digits(m.group())) <= 19]
    return [(*span, *_describe(span[0], text, *span[1:])) for span in (_free(found, taken) if found else [])]


def _records(rows, names):
    return [[dict(zip(names, item)) for item in row] for row in rows]


def _scan(batches):
    fields = [pa.field(n, pa.string() if n == "kind" else pa.int32()) for n in ("kind", "start", "end", "votes", "features")]
    names = [f.name for f in fields]
    for batch in slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        base = [base_spans(t) for t in texts]
        more = [candidates(t, taken) for t, taken in zip(texts, base)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(_records(base, names[:3]), pa.list_(pa.struct(fields[:3]))),
             pa.array(_records(more, names), pa.list_(pa.struct(fields)))], ["doc_id", "base", "candidates"])


def reliabilities(votes, counts):
    """Share of right votes of each labeler, and the probability that each row of votes means personal data.

    `votes` has one column for each labeler.  Expectation-maximisation with one reliability per labeler,
    never below one half; abstaining says nothing.  A few imagined votes keep rare labelers near 0.8.
    """
    right, share = np.full(votes.shape[1], PRIOR_RELIABILITY), 0.5
    for _ in range(100):
        odds = np.log(right / (1 - right))
        belief = 1 / (1 + np.exp(-np.log(share / (1 - share)) - ((votes == YES) * odds - (votes == NO) * odds).sum(1)))
        agreed = (counts[:, None] * ((votes == YES) * belief[:, None] + (votes == NO) * (1 - belief[:, None]))).sum(0)
        voted = (counts[:, None] * (votes != ABSTAIN)).sum(0)
        right = np.clip((agreed + PRIOR_RELIABILITY * PRIOR_VOTES) / (voted + PRIOR_VOTES), 0.5, 0.999)
        share = np.clip((belief @ counts + 1) / (counts.sum() + 2), 0.001, 0.999)
    return right, belief


def classifier(features, belief, counts):
    """Weights of a logistic regression on expected labels, the intercept first (Newton's method)."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.01] + [SHRINKAGE] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (belief - p)) - penalty @ weights
        change = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        weights += np.clip(change, -2, 2)
    return weights


def accepted(patterns):
    """Feature sets that the classifier of each kind takes for personal data, as texts `kind:features`.

    `patterns` has rows (kind, votes, features, n).  A kind on which no labeler ever voted gets nothing.
    """
    every = (np.arange(1 << FEATURES)[:, None] >> np.arange(FEATURES)) & 1
    found = []
    for kind in ADDED_KINDS:
        rows = sorted((votes, features, n) for k, votes, features, n in patterns if k == kind and votes)
        if rows:
            codes, features, counts = np.array(rows).T
            votes = codes[:, None] // 3 ** np.arange(LABELERS) % 3
            _, belief = reliabilities(votes, counts)
            weights = classifier(every[features], belief, counts)
            found += [f"{kind}:{i}" for i in np.flatnonzero(weights[0] + every @ weights[1:] > 0)]
    return found


def find_spans(docs):
    """Spans of personal data in every row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, base and added: lists of (kind, start, end), counted in code points, ends exclusive,
    by kind and start.

    base   email; ip with parts up to 255; card with 13 to 19 digits and a right check digit; phone with `+`
           and 9 to 15 digits
    added  secret, number and name, where the classifier finds personal data to be more likely than not;
           these never overlap base spans

    A null text counts as empty.  Repeated rows are learnt from and reported each time.
    """
    ensure_on_executors(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {doc_id}, base {SPANS}, candidates {CANDIDATES}"), "spans")
    each = scanned.select(F.inline("candidates"))
    patterns = each.groupBy("kind", "votes", "features").agg(F.count("*").alias("n")).collect()
    chosen = F.lit(accepted(patterns)).cast("array<string>")
    added = F.filter("candidates", lambda c: F.array_contains(chosen, F.concat(c["kind"], F.lit(":"), c["features"])))
    return scanned.select("doc_id", "base", F.transform(added, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("added"))
