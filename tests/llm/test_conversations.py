"""Repaired conversations against exhaustive and plain searches.  All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from clickwell.llm.conversations import Conversation, repair_conversations

NAMES = {"u": "user", "a": "assistant"}


def turn_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def all_repairs(turns):
    """Cost, audit and result of every combination of edits with up to two insertions in a row."""
    faults = turn_faults(turns)
    gaps = ["", "u", "a", "uu", "ua", "au", "aa"]
    for edits in product(*[["K", "u", "a", "D"] if f in ("", "truncated") else ["D"] for f in faults]):
        for inserted in product(gaps, repeat=len(turns) + 1):
            cost, audit, out = 0, "", []
            for i, gap in enumerate(inserted):
                cost, audit, out = cost + 3 * len(gap), audit + "I" * len(gap), out + [(NAMES[g], "") for g in gap]
                if i < len(turns):
                    (role, text), edit = turns[i], edits[i]
                    cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * (faults[i] == "truncated" and edit != "D")
                    audit += edit if edit in "KD" else "R"
                    out += [] if edit == "D" else [(role if edit == "K" else NAMES[edit], text)]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                yield cost, audit, out


def plain_search(turns):
    """The cheapest cost and its first audit, with whole audits kept at each turn."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    nodes = {"": (0, "")}
    insert = lambda nodes: [(s, *n) for s, n in nodes.items()] + [(r, c + 3, a + "I") for s, (c, a) in nodes.items() for r in follow[s] if r != "s"]
    for (role, _), fault in zip(turns, turn_faults(turns)):
        found, extra = {}, 3 * (fault == "truncated")
        for state, cost, audit in insert(nodes):
            options = [(state, 4, "D")]
            if fault in ("", "truncated"):
                options += [(r, extra, "K") for r in follow[state] if role[:1] == r] + [(r, 3 + extra, "R") for r in follow[state] if r != "s"]
            for to, more, letter in options:
                found[to] = min(found.get(to, (10**9, "")), (cost + more, audit + letter))
        nodes = found
    return min((c, a) for s, c, a in insert(nodes) if s in ("", "a"))


def repaired(turns):
    open_ = Conversation(with_turns=True)
    seen = set()
    for i, turn in enumerate(turns):
        open_.add(i, *turn, turn in seen)
        seen.add(turn)
    return open_.result()


def made_up(draw, size):
    return [(draw.choice(["user", "assistant", "assistant", "user", "system", "", "tool"]), draw.choice(["Yes.", "No", " \n", "Why?", "So. ", f"{i}!"])) for i in range(size)]


def test_short_conversations_against_all_repairs():
    draw = random.Random(1)
    for size in (0, 1, 1, 2, 2, 2, 2, 3, 3, 3):
        turns = made_up(draw, size)
        cost, audit, out = min(all_repairs(turns))
        found = repaired(turns)
        assert (found["cost"], found["audit"]) == (cost, audit), turns
        assert [(t["role"], t["text"]) for t in found["repaired"]] == out
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_long_conversations_against_plain_search():
    draw = random.Random(2)
    for size in (31, 32, 33, 64, 65, 500):
        turns = made_up(draw, size)
        found = repaired(turns)
        assert (found["cost"], found["audit"]) == plain_search(turns)
        text = "\n".join(f"{t['role']}:{t['text']}" for t in found["repaired"])
        assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in found["repaired"]))


def test_table_of_conversations(spark):
    rows = [
        (1, None, "user", "First?", 0), (1, 5, "assistant", "Yes.", 0), (1, 2, "user", "And?", 0), (1, 5, "assistant", "Yes.", 0),
        (2, 1, None, None, 0), (None, 7, "system", "Be kind.", 0), (None, 8, "user", "Hello.", 0),
        (3, None, "user", "x" * 1_000_000, 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(3)
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert len(found) == 4
    assert found[1][1:8] == (2, 0, 1, 0, 2, *plain_search([("user", "First?"), ("user", "And?"), ("assistant", "Yes."), ("assistant", "Yes.")]))
    assert (found[2].blank, found[2].audit, found[2].repaired, found[2].gaps) == (1, "D", [], 0)
    assert (found[None].audit, [t.role for t in found[None].repaired]) == ("KKI", ["system", "user", "assistant"])
    assert (found[3].truncated, found[3].audit, found[3].cost) == (1, "D", 4)
    assert repair_conversations(turns.where("false")).collect() == []
