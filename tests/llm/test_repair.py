"""Conversation repair against a search over all series of edits.  All turns are made up."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pavemap.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = (text or "").strip(repair.SPACES)
        found.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, role initials) of the cheapest series of edits, the alphabetically first of equal ones."""
    found, heap = faults(rows), [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        options = [(3, "I", 0, r) for r in "ua"]
        if at < len(rows):
            options.append((4, "D", 1, ""))
            if found[at] not in ("b", "d"):
                extra = 3 * (found[at] == "t")
                options += [(3 + extra, "R", 1, r) for r in "ua"] + [(extra, "K", 1, (rows[at][1] or "?")[:1])]
        for more, edit, moved, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + edit, at + moved, roles + role))


def conversations():
    rng = random.Random(8)
    found = {}
    for conv in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool", None], [6, 6, 1, 1, 1], k=rng.randrange(1, 8))
        found[conv] = [(rng.choice([None, i, i, i, i + 2]), role, rng.choice(["Yes.", "No!", "and", "", " \n", None, f"t{i}."]))
                       for i, role in enumerate(roles)]
    return found


def test_plans_and_texts_equal_full_search(spark):
    given = conversations()
    given[None] = [(0, "user", "Hi."), (1, "assistant", "Ho.")]
    rows = [(c, *turn, "x") for c, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    plans = repair.plan(table)
    repaired = repair.repaired(table, plans)
    texts = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda r: r.at):
        texts[row.conv_id].append((row.turn, row.role, row.text))
    digests = {r.conv_id: r.sha256 for r in repair.digests(repaired).collect()}
    got = {r.conv_id: r for r in plans.collect()}
    assert set(got) == set(given)
    for conv, turns in given.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None,
                                  hashlib.md5((t[2] or "").encode()).hexdigest()))
        cost, edits, roles = cheapest(turns)
        found, numbers = faults(turns), {t[0] for t in turns if t[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [(t[1] or "?")[0] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert tuple(got[conv])[1:] == (gaps, *[found.count(f) for f in "bdt"], illegal, cost, edits)
        left, want = iter(turns), []
        for edit in edits:
            turn, role, text = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                want.append((turn, role if edit == "K" else ROLES[roles[len(want)]], text))
        assert texts[conv] == want
        lines = "\n".join(f"{role}:{text}" for _, role, text in want)
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()


def test_huge_conversations_keep_their_steps_in_a_file(monkeypatch):
    monkeypatch.setattr(repair, "IN_MEMORY", 100)
    monkeypatch.setattr(repair, "BLOCK", 16)
    conversation = repair._Conversation("a")
    roles = ([repair.SYSTEM] + [repair.USER, repair.ASSISTANT] * 500) + [repair.USER]
    for turn in reversed(range(len(roles))):
        conversation.add(True, turn, roles[turn], repair.SOUND, 1)
    assert conversation.summary() == ("a", 0, 0, 0, 0, 0, 3, "K" * len(roles) + "I")


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plans = repair.plan(none)
    assert plans.count() == 0 and repair.digests(repair.repaired(none, plans)).count() == 0
