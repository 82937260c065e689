"""Cheapest repairs against all possible edits, and reports against a plain count of every fault."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tributary.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, source string, codes string"
#: Made-up turns for the tests: sound, cut short, blank, null and repeated ones.
TEXTS = ["Yes.", "No!", "Well", " ", "", None, "Why?  ", "ok. so", "Yes."]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]


def all_repairs(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """The least (cost, audit) of all edits with up to two insertions between turns."""
    found = []
    for edits in product("KRD", repeat=len(roles)):
        for added in product(range(3), repeat=len(roles) + 1):
            audit = "I" * added[0] + "".join(e + "I" * n for e, n in zip(edits, added[1:]))
            if any(e != "D" and f in "bd" for e, f in zip(edits, faults)):
                continue
            pattern, turn = "", iter(zip(roles, faults))
            cost = 0
            for edit in audit:
                role, fault = ("", "") if edit == "I" else next(turn)
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "t" and edit != "D")
                pattern += {"K": re.escape(role), "R": "x", "I": "x", "D": ""}[edit]
            for given in ("ua" * 9, "au" * 9):  # whatever was given a role follows the order
                new = "".join(given[i] if c == "x" else c for i, c in enumerate(pattern))
                new_after_system = "".join(given[i - 1] if c == "x" else c for i, c in enumerate(pattern))
                if re.fullmatch("(s?(ua)+)?", new) or pattern[:1] == "s" and re.fullmatch("s(ua)+", new_after_system):
                    found.append((cost, audit))
    return min(found)


def test_cheapest_repair_is_the_least_of_all():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randrange(5)
        roles, faults = [rng.choice("suuaa?") for _ in range(n)], [rng.choice("--tbd") for _ in range(n)]
        cells = repair.insertions() if not n else repair.span_cells("".join(map("".join, zip(roles, faults))))
        assert min(cells[0, end] for end in (0, 3) if (0, end) in cells) == all_repairs([r.replace("?", "z") for r in roles], faults)


def plain_report(turns: list[tuple]) -> tuple:
    """Gaps, blank, duplicate, truncated and illegal turns of one conversation; turns with the same number are alike here."""
    turns = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-")
        seen.add((role, text))
    numbers = [t[0][1] for t in turns if t[0][0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return gaps, *(faults.count(f) for f in "bdt"), sum(p not in ("su", "ua", "au") for p in pairs)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    made = {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 9))] for c in range(40)}
    made[40] = [(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000) if i % 100]
    return made


def test_reports_equal_a_plain_count(spark, conversations):
    rows = [(c, *turn, "s", "x") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        r = found[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == plain_report(turns), turns
        assert len(r.audit.replace("I", "")) == len(turns)
    edits = found[40].audit.count
    assert found[40].gaps == 29 and found[40].cost == 2 * edits("R") + 3 * edits("D") + 2 * edits("I") > 0


def test_repaired_turns_are_in_order(spark, conversations):
    rows = spark.createDataFrame([(c, *turn, "s", "x") for c, turns in conversations.items() for turn in turns], SCHEMA)
    report = repair.repair_report(rows)
    turns = repair.repaired_turns(rows, report).collect()
    digests = {r.conv_id: r for r in repair.repaired_conversations(rows, rows.select("conv_id").union(spark.range(99, 100))).collect()}
    for conv in conversations:
        own = sorted((r.place, r.role, r.text) for r in turns if r.conv_id == conv)
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in own))
        text = "\n".join(f"{role}:{text}" for _, role, text in own)
        assert digests[conv].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(digests[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_odd_tables(spark):
    nobody = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "x" * 200_000)], "conv_id long, turn long, role string, text string")
    assert [tuple(r)[1:] for r in repair.repair_report(nobody).collect()] == [(0, 0, 0, 1, 0, 1, "KK")]
    empty = repair.repaired_conversations(nobody.where("false"), nobody.where("false"))
    assert empty.count() == 0
