"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

import pytest

from creditlens.llm import turn_repair
from creditlens.llm.turn_repair import Turn

SOUND = re.compile("(s?(ua)+)?")


def _searched(turns):
    """The least (cost, audit) over every sequence of edits, found without the grammar's strings."""

    @cache
    def rest(i, roles):  # roles: what the grammar still needs to know of those so far
        found = [(0, "")] if i == len(turns) and SOUND.fullmatch(roles) else []
        options = [(2, "I", roles + r, i) for r in "ua"] if len(roles) < 14 else []
        if i < len(turns):
            t = turns[i]
            options.append((3, "D", roles, i + 1))
            if t.fault not in ("blank", "duplicate"):
                cut = t.fault == "truncated"
                options += [(cut, "K", roles + t.role[0], i + 1)] + [(2 + cut, "R", roles + r, i + 1) for r in "ua"]
        for cost, edit, then, at in options:
            if any(SOUND.fullmatch(then + more) for more in ("", "a", "ua")):
                more, edits = rest(at, then)
                found.append((cost + more, edit + edits))
        return min(found, default=(10**6, ""))

    return rest(0, "")


def _random_turns(rng, n):
    return [Turn(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), "x", rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_repair_is_the_cheapest_with_the_least_audit():
    rng = random.Random(6)
    for _ in range(400):
        turns = _random_turns(rng, rng.randint(0, 6))
        assert list(turn_repair.cheapest(turns, turn_repair.START, last=True).values()) == [_searched(turns)]


def test_pieces_give_the_same_repair(monkeypatch):
    rng = random.Random(7)
    for _ in range(150):
        turns, results = _random_turns(rng, rng.randint(0, 25)), []
        for piece in (100, 3, 1):
            monkeypatch.setattr(turn_repair, "PIECE", piece)
            c = turn_repair._Conversation()
            for i, t in enumerate(turns):
                c.add(i, t.role, {"": f"t{i}.", "truncated": f"t{i}", "blank": "", "duplicate": f"t{i}."}[t.fault], t.fault == "duplicate")
            results.append(c.result())
        assert results[0] == results[1] == results[2]


@pytest.fixture(scope="module")
def repaired(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. "),  # sound, two numbers missing
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 1, "assistant", "Hel"),  # a repeated turn and one cut off
        (3, None, "assistant", "So?"), (3, 7, None, None), (3, 8, "", "\t\n"),  # no question, null and blank turns
        (None, 0, "user", "Hi!"),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, seen string")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    return {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_conversations(rows, ids).collect()}


def test_whole_table(repaired):
    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert repaired == {
        1: (2, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hi!", "assistant:Hello. ")),
        2: (0, 0, 1, 1, 1, 4, "KDK", sha("user:Hi!", "assistant:Hel")),
        3: (0, 2, 0, 0, 2, 8, "IKDD", sha("user:", "assistant:So?")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Hi!", "assistant:")),
    }


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_conversations(none).isEmpty()
