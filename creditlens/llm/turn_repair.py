"""Repair the turn structure of conversations by aligning them to the alternating grammar.

A sound conversation is empty or has an optional system turn and then pairs of a user and an
assistant turn.  A damaged one is aligned, as strings are by Wagner and Fischer, to the
grammar's string of each length that it can reach.  The cheapest alignment so far bounds the others:
lengths that must cost more are skipped, and the table of the rest is filled only in the diagonal
band that such an alignment can enter (Ukkonen).  Of equally cheap alignments the one with the least
audit, its edits in order, wins.

Conversations stream through their task in pieces.  For each state of the grammar at the end of
a piece the cheapest audit is kept, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What edits cost; a turn that stays although it is cut off costs one more.
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
#: Turns that are aligned at once.
PIECE = 32
BLANKS = " \t\n\v\f\r"
#: Where the grammar stands: before all turns, after the system turn, after a pair, inside a pair.
START, OPENED, PAIRED, ASKED = range(4)
SOUND_PAIRS = {"su", "ua", "au"}
NAMES = {"u": "user", "a": "assistant"}


class Turn(NamedTuple):
    role: str
    text: str
    #: "blank", "duplicate", "truncated" or "".
    fault: str


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a turn: no text, the same turn before it, or no final mark."""
    said = text.rstrip(BLANKS)
    return "blank" if not said else "duplicate" if seen else "" if said[-1] in ".!?" else "truncated"


def targets(state: int, length: int) -> list[tuple[str, int]]:
    """The strings of ``length`` role initials that the grammar allows from a state, and the states they lead to."""
    def pairs(n: int) -> tuple[str, int]:
        first = "au" if state == ASKED else "ua"
        text = (first * (n // 2 + 1))[:n]
        return text, ASKED if text[-1] == "u" else PAIRED

    if not length:
        return [("", state)]
    found = [pairs(length)]
    if state == START:
        found.append(("s" + pairs(length - 1)[0], pairs(length - 1)[1]) if length > 1 else ("s", OPENED))
    return found


def _least_cost(turns: int, length: int, more: int = 0) -> int:
    """What it costs at least to bring turns to a length, with so many further insertions."""
    return INSERT * (max(0, length - turns) + more) + (DELETE - CUT_OFF) * max(0, turns - length)


def align(turns: list[Turn], target: str, limit: float) -> tuple[int, str] | None:
    """The least cost and audit that turn the turns into ``target``, or None if that costs more than ``limit``.

    No turn here has to go.  What a cut-off turn costs in any case is left out, so deleting it is cheaper by that much.
    """
    n, m = len(turns), len(target)
    spare = limit - _least_cost(n, m)
    if spare < 0:
        return None
    beyond = min(spare // _least_cost(1, 0, 1), n + m)  # each step off the straight band costs a deletion and an insertion
    low, high = min(0, m - n) - beyond, max(0, m - n) + beyond
    width = high - low + 3
    table = [[inf] * width for _ in range(n + 1)]  # table[i][j - i - low + 1]: turns from i on against the target from j on
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1] if i < n else None
        turn = turns[i] if below else None
        delete = DELETE - CUT_OFF if turn and turn.fault == "truncated" else DELETE
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            c = j - i - low + 1
            best = 0 if i == n and j == m else inf
            if below:
                best = delete + below[c - 1]
                if j < m:
                    best = min(best, below[c] + (0 if turn.role[:1] == target[j] else REROLE if target[j] != "s" else inf))
            if j < m and target[j] != "s":
                best = min(best, INSERT + row[c + 1])
            row[c] = best
    total = table[0][1 - low]
    if total > limit or total == inf:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:  # edits are tried in the order of their initials, so the audit is the least one
        c, left = j - i - low + 1, table[i][j - i - low + 1]
        if i < n and DELETE - CUT_OFF * (turns[i].fault == "truncated") + table[i + 1][c - 1] == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and INSERT + table[i][c + 1] == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].role[:1] == target[j] else "R")
            i, j = i + 1, j + 1
    return int(total), "".join(audit)


def _with_deletions(turns: list[Turn], audit: str) -> str:
    """Add a deletion for each turn that has to go, as early as it can come, to an audit of the others."""
    edits, rest = [], iter(audit)
    for turn in turns:
        if turn.fault in ("blank", "duplicate"):
            edits.append("D")
            continue
        for edit in rest:
            edits.append(edit)
            if edit != "I":
                break
    return "".join([*edits, *rest])


def cheapest(turns: list[Turn], state: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest audits from a state: one for each state that can be reached, or only the best complete one if these turns are the last."""
    kept = [t for t in turns if t.fault not in ("blank", "duplicate")]
    n = len(kept)
    due = DELETE * (len(turns) - n) + CUT_OFF * sum(t.fault == "truncated" for t in kept)
    most = DELETE * n + 2 * INSERT  # delete all turns and complete a pair
    limit = 4
    while True:
        found: dict[int, tuple[int, str]] = {}
        lengths = sorted(range(n + limit // INSERT + 1), key=lambda k: _least_cost(n, k))
        for length in lengths:
            for target, end in targets(state, length):
                if last and end not in (START, PAIRED):
                    continue
                group = PAIRED if last else end
                # The first states are reached with next to no turns left, whatever that costs.
                bound = found[group][0] if group in found else limit if last or end in (PAIRED, ASKED) else most
                got = align(kept, target, bound)
                if got and (group not in found or got < found[group]):
                    found[group] = got
        if PAIRED in found and (last or ASKED in found) or limit >= most:
            return {end: (due + cost, _with_deletions(turns, audit)) for end, (cost, audit) in found.items()}
        limit = min(most, 2 * limit)


def repaired_lines(turns: list[Turn], audit: str, state: int) -> Iterator[str]:
    """``role:text`` of each turn that an audit leaves or adds."""
    rest = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        wanted = "a" if state == ASKED else "u"
        role = turn.role if edit == "K" else NAMES[wanted]
        yield f"{role}:{turn.text if turn else ''}"
        state = OPENED if role[:1] == "s" else ASKED if wanted == "u" else PAIRED


class _Conversation:
    """What is known of a conversation after the turns read so far."""

    def __init__(self) -> None:
        self.waiting: list[Turn] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal, self.initial = 0, None
        self.first = self.latest = None
        self.numbers = 0
        #: Cost, audit, hash of the repaired text and whether it has lines, by grammar state.
        self.ways = {START: (0, "", hashlib.sha256(), False)}

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.waiting) == PIECE:
            self.settle(last=False)
        turn = Turn(role, text, fault_of(text, seen))
        self.waiting.append(turn)
        self.faults[turn.fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in SOUND_PAIRS
        self.initial = role[:1]
        if number is not None:
            self.first = number if self.first is None else self.first
            self.numbers += number != self.latest
            self.latest = number

    def settle(self, last: bool) -> None:
        best: dict[int, tuple] = {}
        for state, (cost, audit, digest, begun) in self.ways.items():
            for end, (more, edits) in cheapest(self.waiting, state, last).items():
                if end not in best or (cost + more, audit + edits) < best[end][:2]:
                    best[end] = (cost + more, audit + edits, state, edits, digest, begun)
        self.ways = {}
        for end, (cost, audit, state, edits, digest, begun) in best.items():
            digest = digest.copy()
            for line in repaired_lines(self.waiting, edits, state):
                digest.update((("\n" if begun else "") + line).encode("utf-8", "surrogatepass"))
                begun = True
            self.ways[end] = cost, audit, digest, begun
        self.waiting = []

    def result(self) -> tuple:
        self.settle(last=True)
        (cost, audit, digest, _), = self.ways.values()
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.numbers
        return (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, cost, audit, digest.hexdigest())


FIELDS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [pa.string() if f.endswith("string") else pa.int64() for f in FIELDS.split(", ")]
    now, conversation, done = None, None, []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for key, there, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "there", "turn", "role", "text", "seen"))):
            if now != (key,):
                if conversation:
                    done.append((*now, *conversation.result()))
                now, conversation = (key,), _Conversation()
            if there:
                conversation.add(*turn)
        if len(done) >= 5000:
            yield batch_of(done)
            done = []
    if conversation:
        done.append((*now, *conversation.result()))
    if done:
        yield batch_of(done)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair, a row per ``conv_id``.

    Turns are taken by ``turn``, nulls first; equal ones by role and text.  A turn's first fault counts:
    ``blank`` (white space at most), ``duplicate`` (role and text occurred before) or ``truncated`` (the last mark
    is not ``.``, ``!`` or ``?``).  ``gaps`` are missing turn numbers and ``illegal`` neighbours whose roles may not
    follow each other.  ``audit`` has a letter for each edit: K keeps a turn, R gives it the role user or
    assistant, D deletes it (blank and duplicate ones always) and I inserts an empty one.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    ``conversations`` may name further ids, which get a row though they have no turns: zeros, an empty
    audit and the hash of nothing.  Null or empty roles, and null texts, count as one space.
    One task reads a whole conversation, in order, as its hash requires.
    """
    role = F.when(F.col("role") != "", F.col("role").cast("string")).otherwise(" ")
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("there"),
                        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("there")).distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "there", F.sha2(F.concat("role", F.lit("\n"), "text").cast("binary"), 256)).orderBy("turn")
    # Both sorts follow one shuffle, as all turns of a conversation are together.
    marked = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "seen").mapInArrow(_repaired, FIELDS)
