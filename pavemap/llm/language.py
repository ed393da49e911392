"""Language identification by cross-parsing against labelled text.

Passages of each language's labelled documents form one text, held in a suffix
automaton.  A document is parsed into phrases, each the longest match found in
that text.  Text of the same language needs few, long phrases.  In a longer text longer
matches are found by chance, so the number of phrases is multiplied by the logarithm of the
text's length, which estimates the cross entropy; the language with the least wins.

A task parses many stretches of documents at once, byte by byte in NumPy.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from pavemap.llm.store import stored
from pavemap.llm.words import slices, utf8_buffer
from pavemap.runtime import ensure_on_executors

UNKNOWN = "und"
STRETCH = 500  # bytes that are parsed on their own; each stretch starts a new phrase, whatever the language
LANES = 5000  # stretches parsed at once
TRIES = 60  # rounds in which states look for places among the steps of others, before they get room of their own


def automaton(text):
    """Transitions of the suffix automaton of text: one dict from byte to state for each state."""
    steps, links, lengths = [{}], [-1], [0]
    last = 0
    for c in text:
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and c not in steps[state]:
            steps[state][c] = new
            state = links[state]
        if state >= 0:
            target = steps[state][c]
            if lengths[target] > lengths[state] + 1:
                clone = len(steps)
                steps.append(dict(steps[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                while state >= 0 and steps[state].get(c) == target:
                    steps[state][c] = clone
                    state = links[state]
                links[target] = target = clone
            links[new] = target
        last = new
    return steps


@lru_cache(maxsize=64)
def machine(text, codes):
    """The automaton of a text (bytes) as (owner, target, first), for steps by the code of a byte.

    `codes` maps bytes to codes; 0 stands for bytes that no text holds.  A state is a number, and its step by a code
    is at state + code if that place has the state as owner.  Rows of steps so share one array, in the gaps that others
    leave.  Where a state has no such step, a phrase ends; first[code] is the state that the next one then has.
    """
    steps = automaton(text)
    sizes = np.fromiter(map(len, steps), np.int32, len(steps))
    total = int(sizes.sum())
    by = np.fromiter((codes[byte] for s in steps for byte in s), np.int32, total)
    to = np.fromiter((target for s in steps for target in s.values()), np.int32, total)
    del steps
    width, room, begins = max(codes) + 1, 2 * total, np.cumsum(sizes) - sizes
    owner = np.full(room + width, -1, np.int32)  # first the index of a state, later its number
    user = np.full(room, -1, np.int32)
    number = np.zeros(len(sizes), np.int32)
    random, crowded = np.random.default_rng(0), []
    for size in np.unique(sizes[sizes > 0])[::-1]:
        states = np.flatnonzero(sizes == size).astype(np.int32)
        for _ in range(TRIES):
            base = random.integers(0, room, len(states))
            places = base[:, None] + by[begins[states][:, None] + np.arange(size)]
            free = (user[base] < 0) & (owner[places] < 0).all(1)
            mine, base, places = states[free], base[free], places[free]
            user[base], owner[places] = mine, mine[:, None]
            # Of states that chose the same place, the last one written has it.
            won = (user[base] == mine) & (owner[places] == mine[:, None]).all(1)
            number[mine[won]] = base[won]
            user[base[~won]], owner[places[~won]] = -1, -1
            user[base[won]], owner[places[won]] = mine[won], mine[won][:, None]
            states = np.concatenate([states[~free], mine[~won]])
            if not len(states):
                break
        crowded.append(states)
    crowded = np.concatenate(crowded)
    number[crowded] = room + width * (1 + np.arange(len(crowded)))
    nowhere = room + width * (1 + len(crowded))  # the state after a byte that the text lacks, and at the text's end
    number[sizes == 0] = nowhere
    owner, target = np.full(nowhere + width, -1, np.int32), np.zeros(nowhere + width, np.int32)
    states = np.repeat(number, sizes)
    owner[states + by], target[states + by] = states, number[to]
    first = np.full(width, nowhere, np.int32)
    first[by[:sizes[0]]] = number[to[:sizes[0]]]
    return owner, target, first


def phrases(machine, stretches, lengths):
    """Number of longest matches that cover each column of codes, as far as its length; lengths must not rise."""
    owner, target, first = machine
    state = first[stretches[0]].astype(np.int64)
    count = np.ones(len(state), np.int32)
    for codes, n in zip(stretches[1:], _longer(lengths)[1:]):
        places = state[:n] + codes[:n]
        ended = np.flatnonzero(owner[places] != state[:n])
        count[ended] += 1
        state[:n] = target[places]
        state[ended] = first[codes[ended]]
    return count


def _longer(lengths):
    """How many of the lengths, which must not rise, exceed 0, 1, 2, ..."""
    return len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")


def _byte_codes(texts):
    """Codes from 1 for the bytes that occur in any of the texts, as a table of 256."""
    known = sorted(set(b"".join(texts)))
    return bytes(known.index(byte) + 1 if byte in known else 0 for byte in range(256))


def _entropies(data, offsets, texts):
    """Phrases times log text length, for each row of bytes and each text."""
    codes = _byte_codes(texts)
    data = np.frombuffer(codes, np.uint8)[data]
    parts = -(-np.diff(offsets) // STRETCH)
    rows = np.repeat(np.arange(len(parts)), parts)
    starts = offsets[rows] + STRETCH * (np.arange(len(rows)) - (np.cumsum(parts) - parts)[rows])
    lengths = np.minimum(offsets[rows + 1] - starts, STRETCH)
    counts = np.zeros((len(parts), len(texts)))
    for at in range(0, len(rows), LANES):
        order = at + np.argsort(-lengths[at:at + LANES], kind="stable")
        row, start, length = rows[order], starts[order], lengths[order]
        stretches = np.zeros((length[0], len(order)), np.uint8)
        for i, n in enumerate(_longer(length)):
            stretches[i, :n] = data[start[:n] + i]
        for k, text in enumerate(texts):
            counts[:, k] += np.bincount(row, phrases(machine(text, codes), stretches, length), len(parts))
    return counts * np.log([len(text) + 1 for text in texts])


def _predict(model):
    languages = np.array([language for language, _ in model], object)
    known = [text.encode() for _, text in model]

    def run(batches):
        for batch in slices(batches):
            texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "")
            words = pc.replace_substring_regex(
                pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " "), r"\PL+", " ")
            data, offsets = utf8_buffer(words)
            entropies = _entropies(data, offsets, known)
            best = entropies.argmin(axis=1)
            ordered = np.sort(entropies, axis=1)
            letters = np.diff(offsets) > 1
            score = 1.0 - ordered[:, 0] / np.where(letters, ordered[:, 1], 1.0) if len(model) > 1 else np.ones(len(best))
            keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in keep], pa.array(np.where(letters, languages[best], UNKNOWN), pa.string()),
                 pa.array(np.where(letters, score, 0.0), pa.float64())],
                [*[batch.schema.names[i] for i in keep], "lang_pred", "score"])
    return run


def learn(labelled, sample_docs=1000, sample_bytes=100_000):
    """[(language, text)] from labelled rows (key, text, lang).

    The training sample is bounded: about `sample_docs` documents of each
    language, chosen by a hash of their key, and of these about `sample_bytes` bytes in
    passages of up to 40 words, chosen alike.  A task needs some 50 bytes of memory for each byte of
    these texts.  Rows without text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null")
    # Stored, its size is known, and Spark can broadcast it instead of dealing out all texts by language.
    sizes = stored(rows.groupBy("lang").agg(F.count("*").alias("size")), "labels")
    part = 1_000_000

    def chosen(size, wanted, *keys):
        return F.pmod(F.xxhash64(*keys), F.lit(part)) * F.col(size) < wanted * part

    sample = rows.join(sizes, "lang").where(chosen("size", sample_docs, "key"))
    words = F.regexp_replace(F.lower("text"), r"\P{L}+", " ")
    passages = stored(sample.select("lang", "key", F.posexplode(F.regexp_extract_all(
        words, F.lit(r"(\p{L}+(?: \p{L}+){0,39})"))).alias("at", "passage")), "passages")
    totals = passages.groupBy("lang").agg(F.sum(F.octet_length("passage")).alias("total"))
    texts = passages.join(totals, "lang").where(chosen("total", sample_bytes, "key", "at")).groupBy("lang").agg(
        F.array_sort(F.collect_list("passage")).alias("passages"))
    return sorted((r.lang, f" {' '.join(r.passages)} ") for r in texts.collect())


def identify(docs, model, text_column="text"):
    """Add lang_pred and score to the columns of docs, text excepted.

    `model` comes from learn().  score is 0 when two languages fit alike and
    nears 1 the further the runner-up is behind.  A text that is null or has no
    letters, or any text if the model is empty, gets language 'und' and score 0.
    """
    ensure_on_executors(docs.sparkSession)
    docs = docs.withColumnRenamed(text_column, "text")
    fields = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]
    names = [f.name for f in fields]
    out = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    if not model:
        return docs.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(*names, "text").mapInArrow(_predict(model), out)
