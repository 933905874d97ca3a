"""Repairs of conversations that are made up for the test, against all possible edits."""

import hashlib
import itertools
import random
import re

import pytest

from clickwise.llm import conversations as c
from clickwise.llm.queries import conversation_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def exhaustive(codes: bytes) -> tuple[int, str]:
    """The cheapest sound result over every combination of edits, two insertions at one place included."""
    best = (10**9, "")
    for edits in itertools.product(("D", "K", "Ru", "Ra"), repeat=len(codes)):
        if any(e != "D" and code % 4 in (c.BLANK, c.DUPLICATE) for e, code in zip(edits, codes)):
            continue
        cost = sum({"D": 2, "K": 0}.get(e, 1) + 5 * (e != "D" and code % 4 == c.TRUNCATED) for e, code in zip(edits, codes))
        if cost > best[0]:
            continue
        kept = ["" if e == "D" else "xsua"[code // 4] if e == "K" else e[1] for e, code in zip(edits, codes)]
        for added in itertools.product(("", "u", "a", "ua", "au"), repeat=len(codes) + 1):
            total = cost + 5 * sum(map(len, added))
            if total <= best[0] and SOUND.fullmatch("".join(a + k for a, k in zip(added, [*kept, ""]))):
                audit = "".join("I" * len(a) + e[:1] for a, e in zip(added, [*edits, ""]))
                best = min(best, (total, audit))
    return best


def test_search_equals_all_possible_edits():
    draw = random.Random(1)
    for size, cases in ((1, 11), (2, 40), (3, 25), (4, 4)):
        for _ in range(cases):
            codes = bytes(draw.choice((4, 8, 12, 0, 9, 10, 11, 15, 7, 8, 12)) for _ in range(size))
            assert c.repair_whole(codes) == exhaustive(codes), codes


def test_fragments_do_not_change_the_repair(monkeypatch):
    draw = random.Random(2)
    cases = [bytes(draw.choice((4, 8, 8, 12, 12, 0, 9, 14, 11, 15)) for _ in range(draw.randint(1, 40))) for _ in range(60)]
    whole = [c.cheapest([c.row_step(x) for x in codes]) for codes in cases]
    monkeypatch.setattr(c, "FRAGMENT_ROWS", 3)
    for codes, want in zip(cases, whole):
        steps = [c.through([c.row_step(x) for x in codes[i : i + 3]]) for i in range(0, len(codes), 3)]
        cost, choice = c.cheapest([c.ranked(s) for s in steps])
        state, audit = c.START, ""
        for step, letter in zip(steps, choice):
            initials, _, state = sorted(step[state])[ord(letter) - 65]
            audit += initials
        assert (cost, audit + choice[len(steps) :]) == want


SCHEMA = "conv_id long, turn long, role string, text string, digest int"
MESSAGES = [
    (1, 1, "system", "Be kind.", 0), (1, 2, "user", "Hi!", 0), (1, 3, "assistant", "Hello.", 0),
    (2, 1, "user", "One.", 0), (2, 1, "user", "One.", 0), (2, 4, "assistant", "cut off", 0), (2, None, "user", None, 0),
    (3, None, None, "No role.", 0),
    (4, 2, "assistant", "Late.", 0), (4, 1, "user", "Why?", 0), (4, 3, "user", "Why?", 0), (4, 5, "assistant", "So.  \n", 0),
    (None, 1, "user", "Who?", 0), (None, 2, "assistant", "Me.", 0),
]


def expected(rows):
    """One conversation's report, worked out message by message."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = [t for known, t, _, _ in rows if known]
    seen, codes = set(), []
    for _, _, role, text in rows:
        solid = text.strip(" \t\n\x0b\f\r")
        fault = c.BLANK if not solid else c.DUPLICATE if (role, text) in seen else c.SOUND if solid[-1] in ".!?" else c.TRUNCATED
        seen.add((role, text))
        codes.append(4 * " sua".find(role[:1] or "-") * (role[:1] in ("s", "u", "a")) + fault)
    cost, audit = c.cheapest([c.row_step(x) for x in codes])
    initials = [r[:1] for _, _, r, _ in rows]
    lines, at = [], 0
    state = c.START
    for edit in audit:
        role, text = rows[at][2:] if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if state == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
            state = role[0]
        at += edit != "I"
    faults = [x % 4 for x in codes]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        faults.count(c.BLANK), faults.count(c.DUPLICATE), faults.count(c.TRUNCATED),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("fragment", [128, 5])
def test_report_of_odd_and_long_conversations(spark, monkeypatch, fragment):
    monkeypatch.setattr(c, "FRAGMENT_ROWS", fragment)
    draw = random.Random(4)
    texts = ["Yes.", "No!", "", " \t", "cut", "Why?  "]
    # One conversation holds most of the rows, and so spreads over partitions.
    long = [(9, draw.choice([None, *range(200)]), draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts) + str(draw.randint(0, 60)) * draw.randint(0, 1), 0) for _ in range(300)]
    rows = spark.createDataFrame(MESSAGES + long, SCHEMA)
    asked = spark.createDataFrame([(1,), (8,), (None,)], "conv_id long")
    got = {r[0]: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in conversation_repairs(rows, asked).collect()}
    assert got.pop(8) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    groups = {k: [m[1:4] for m in MESSAGES + long if m[0] == k] for k in {m[0] for m in MESSAGES + long}}
    assert got == {k: expected(v) for k, v in groups.items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(empty, empty).count() == 0
