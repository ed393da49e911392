"""Repair of conversation logs whose turns were lost, repeated, cut short or given the wrong role.

A sound conversation may open with a system turn and then alternates between user and assistant, ending
with the assistant.  For each conversation, the cheapest series of edits that makes it sound is found by
dynamic programming over its turns.  Turns arrive sorted, so a task holds the costs of four states and
moves on; what a whole conversation needs to remember is two bytes a turn, which go to the task's spill
file when a conversation is huge.
"""

import hashlib
from array import array
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pavemap.runtime import ensure_on_executors

SPACES = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

EDITS = "DIKR"  # delete, insert, keep, change the role
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# States by what the repaired conversation holds so far: nothing, a system turn, or its last turn's role.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
EXPECTED = [USER, USER, ASSISTANT, USER]
FOLLOWING = [ASKED, ASKED, ANSWERED, ASKED]
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

IN_MEMORY = 64 << 20
BLOCK = 1 << 16


@lru_cache(maxsize=None)
def step(after, role, fault):
    """Costs from each state before a turn, given those after it, and the edits to choose there.

    Costs are relative to their least value; few distinct ones occur, so results are remembered.  Returns
    (costs, least value, edits), with two bits for each state's edit.  Of equally cheap edits, the first
    in the alphabet is chosen.
    """
    best = []
    for state in range(4):
        options = [(DELETE_COST + after[state], 0)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if role == EXPECTED[state]:
                options.append((extra + after[FOLLOWING[state]], 2))
            elif role == SYSTEM and state == EMPTY:
                options.append((extra + after[OPENED], 2))
            options.append((extra + ROLE_COST + after[FOLLOWING[state]], 3))
        best.append(min(options))
    for _ in range(3):
        best = [min(b, (INSERT_COST + best[FOLLOWING[state]][0], 1)) for state, b in enumerate(best)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), least, sum(edit << 2 * state for state, (_, edit) in enumerate(best))


class _Conversation:
    """Statistics and edits of one conversation, whose turns are added from the last to the first."""

    def __init__(self, key):
        self.key, self.costs, self.cost = key, AT_END, 0
        self.recent, self.older = array("H"), SpooledTemporaryFile(IN_MEMORY)
        self.counts, self.illegal, self.next_role = [0, 0, 0, 0], 0, None
        self.first_turn, self.last_turn, self.turns = None, None, 0

    def add(self, dated, turn, role, fault, copies):
        if dated and turn != self.first_turn:
            self.first_turn, self.turns = turn, self.turns + 1
            self.last_turn = turn if self.last_turn is None else self.last_turn
        for left in range(copies, 0, -1):
            self._add_row(role, fault if left == 1 or fault == BLANK else DUPLICATE)

    def _add_row(self, role, fault):
        self.counts[fault] += 1
        self.illegal += self.next_role is not None and (role, self.next_role) not in LEGAL
        self.next_role = role
        self.costs, least, edits = step(self.costs, role, fault)
        self.cost += least
        self.recent.append(edits | (role == SYSTEM) << 8)
        if len(self.recent) == BLOCK:
            self.recent.tofile(self.older)
            self.recent = array("H")

    def _from_first_turn(self):
        yield from reversed(self.recent)
        size = 2 * BLOCK
        for start in range(self.older.tell() - size, -1, -size):
            self.older.seek(start)
            yield from reversed(array("H", self.older.read(size)))

    def summary(self):
        cost, state, edits = self.cost + self.costs[EMPTY], EMPTY, bytearray()
        for choices in self._from_first_turn():
            edit = 1
            while edit == 1:
                edit = choices >> 2 * state & 3
                edits.append(edit)
                if edit == 2 and state == EMPTY and choices >> 8:
                    state = OPENED
                elif edit:
                    state = FOLLOWING[state]
        edits.extend([1] * (AT_END[state] // INSERT_COST))
        self.older.close()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal, cost,
                edits.translate(bytes(EDITS, "ascii").ljust(256)).decode())


SUMMARY = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _summarise(batches):
    current = None
    for rows in batches:
        done = []
        for key, *turn in rows.itertuples(index=False, name=None):
            if current is None or key != current.key:
                done += [current.summary()] if current else []
                current = _Conversation(key)
            current.add(*turn)
        yield pd.DataFrame(done, columns=SUMMARY)
    if current:
        yield pd.DataFrame([current.summary()], columns=SUMMARY)


def _keyed(conversations):
    return conversations.select(F.col("conv_id").cast("string").alias("key"), "turn", "role", "text",
                                F.md5(F.col("text").cast("binary")).alias("digest"))


def plan(conversations):
    """Faults and cheapest edits of each conversation.

    `conversations` has conv_id, turn, role and text, one row for each turn; other columns are ignored.
    Turns are ordered by turn, role and a digest of the text, nulls first.  Roles are told apart by their
    first letter: s, u or a.  Returns one row for each conv_id, null included:

    gaps       turn numbers missing between the first and the last
    blank      turns without text
    duplicate  other turns whose role and text stood in an earlier turn
    truncated  other turns that don't end with `.`, `!` or `?`
    illegal    neighbouring turns that may not follow each other
    cost       of the edits: 4 to delete a turn, 3 to insert an empty one, 3 to change a role, 3 to let a
               truncated turn stay.  Blank and duplicate turns must be deleted.
    audit      the edits in order: D, I, K (keep) and R (change the role).  Of equally cheap series, the
               alphabetically first.

    Equal turns are counted before the shuffle, and no text is moved.  A conversation is one task's work,
    whatever its length, but takes little memory there.
    """
    ensure_on_executors(conversations.sparkSession)
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    turns = _keyed(conversations).withColumn("fault", fault).groupBy("key", "turn", "role", "digest", "fault").agg(
        F.count("*").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy("turn")) > 1
    marked = turns.withColumn("fault", F.when(earlier & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    ordered = marked.repartition("key").sortWithinPartitions(
        "key", *[F.col(c).desc_nulls_last() for c in ("turn", "role", "digest")])
    found = ordered.select("key", F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), role, "fault", "copies").mapInPandas(
        _summarise, "key string, " + ", ".join(f"{c} long" for c in SUMMARY[1:-1]) + ", audit string")
    return found.select(F.col("key").cast(conversations.schema["conv_id"].dataType).alias("conv_id"), *SUMMARY[1:])


def _edit(batches):
    """Apply each conversation's edits, which come as its first row, to the turns after it."""
    key, edits, at, trailing, count, last = None, "", 0, 0, 0, ""
    for rows in batches:
        out = []

        def write(turn, role, text):
            nonlocal count, last
            count, last = count + 1, role[0]
            out.append((key, count, turn, role, text))

        def expected():
            return "assistant" if last == "u" else "user"

        def insert():
            nonlocal at
            while edits[at:at + 1] == "I":
                write(None, expected(), "")
                at += 1

        for row_key, is_turn, dated, turn, role, text in rows.itertuples(index=False, name=None):
            if not is_turn:
                key, edits, at, trailing, count, last = row_key, text, 0, len(text.rstrip("I")), 0, ""
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != "D":
                write(turn if dated else None, role if edit == "K" else expected(), text)
            if at == trailing:
                insert()
        yield pd.DataFrame(out, columns=["key", "at", "turn", "role", "text"]).astype({"turn": "Int64"})


def repaired(conversations, plans):
    """The repaired turns: conv_id, at (1, 2, ...), turn (null if inserted), role and text.

    `plans` is the result of plan() for the same conversations; store it if it is used elsewhere too.  The
    turns of a conversation come together and in order, in one partition.
    """
    ensure_on_executors(conversations.sparkSession)
    turns = _keyed(conversations).withColumn("is_turn", F.lit(True))
    edits = plans.select(F.col("conv_id").cast("string").alias("key"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"),
                         F.lit(None).cast("string").alias("digest"), F.lit(False).alias("is_turn"))
    ordered = turns.unionByName(edits).repartition("key").sortWithinPartitions("key", "is_turn", "turn", "role", "digest")
    found = ordered.select("key", "is_turn", F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), "role", "text").mapInPandas(
        _edit, "key string, at long, turn long, role string, text string")
    return found.select(F.col("key").cast(conversations.schema["conv_id"].dataType).alias("conv_id"), "at", "turn",
                        "role", "text")


def _digest(batches):
    key, sha = None, None
    for rows in batches:
        done = []
        for row_key, at, role, text in rows.itertuples(index=False, name=None):
            if at == 1:
                done += [(key, sha.hexdigest())] if sha else []
                key, sha = row_key, hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["key", "sha256"])
    if sha:
        yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "sha256"])


def digests(turns):
    """SHA-256 of each repaired conversation, written as lines `role:text`: conv_id, sha256.

    `turns` is the result of repaired(), in its order.  Conversations without turns give no row.
    """
    found = turns.select(F.col("conv_id").cast("string"), "at", "role", "text").mapInPandas(
        _digest, "key string, sha256 string")
    return found.select(F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")
