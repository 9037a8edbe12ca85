"""Conversation repair against a search through all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from driveline.llm import conversations as cv

TEXTS = ["Hello.", "Yes!", "and then", "", " \n", "Why?", None]
ROLES = ["user", "assistant", "user", "assistant", "system", None]


def every_edit(rows, inserted=0):
    """(cost, audit, repaired lines) of all edits of ``rows`` with at most two inserted turns in a row."""
    if inserted < 2:
        for role in ("user", "assistant"):
            for cost, audit, lines in every_edit(rows, inserted + 1):
                yield cost + 2, "I" + audit, [role + ":", *lines]
    if not rows:
        yield 0, "", []
        return
    (role, text, fault), *rest = rows
    for cost, audit, lines in every_edit(rest):
        yield cost + 3, "D" + audit, lines
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            yield cost + extra, "K" + audit, [f"{role}:{text}", *lines]
            for other in ("user", "assistant"):
                yield cost + extra + 2, "R" + audit, [f"{other}:{text}", *lines]


def plain_repair(rows):
    """The contents of one result row, from (turn, role, text) rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    judged, faults = [], defaultdict(int)
    for i, (_, role, text) in enumerate(rows):
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else None if shown[-1] in ".!?" else "truncated"
        faults[fault] += 1
        judged.append((role, text, fault))
    legal = re.compile("(s?(ua)+)?")
    cost, audit, lines = min((e for e in every_edit(judged) if legal.fullmatch("".join(x[0] for x in e[2]))), key=lambda e: e[:2])
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, "\n".join(lines)


def made_up(seed, conversations):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        rows += [(conv, rng.choice([None, *range(8)]), rng.choice(ROLES), rng.choice(TEXTS), "x") for _ in range(rng.choice((1, 2, 3, 3)))]
    return rows


def test_repairs_equal_a_search_through_all_edits(spark):
    rows = made_up(3, 200)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    by_conv = defaultdict(list)
    for conv, *row, _ in rows:
        by_conv[conv].append(row)
    want = {conv: plain_repair(x) for conv, x in by_conv.items()} | {500: (0, 0, 0, 0, 0, 0, "", "")}
    ids = spark.createDataFrame([(c,) for c in want], "conv_id long")
    repairs = cv.repair_conversations(turns, ids)
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {c: (*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest()) for c, w in want.items()}
    lines = defaultdict(list)
    for r in cv.repaired_turns(turns, repairs).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: "\n".join(x) for c, x in lines.items()} == {c: w[-1] for c, w in want.items() if w[-1]}
    assert cv.repair_conversations(turns.limit(0)).count() == 0


def test_shared_edits_are_written_out_in_long_conversations(monkeypatch):
    rng = random.Random(1)
    rows = [(i, rng.choice(ROLES) or " ", rng.choice(["A.", "b"]) + str(i) + rng.choice([".", ""]), False) for i in range(3_000)]

    def result():
        repair = cv.Repair()
        for row in rows:
            repair.add(*row)
        return repair

    whole = result()
    monkeypatch.setattr(cv, "MANY_NODES", 100)
    parts = result()
    assert whole.result() == parts.result() and len(parts.lists.letters) <= 200 and parts.lists.settled


def test_lists_compare_like_strings_even_when_hashes_collide(monkeypatch):
    for prime in (cv.PRIME, 5):  # five hashes for all strings
        monkeypatch.setattr(cv, "PRIME", prime)
        rng, lists, strings = random.Random(2), cv.EditLists(), [""]
        for _ in range(300):
            parent, letter = rng.randrange(len(strings)), rng.choice("DIK")
            lists.add(parent, letter)
            strings.append(strings[parent] + letter)
        for _ in range(3_000):
            a, b = rng.randrange(len(strings)), rng.randrange(len(strings))
            assert lists.less(a, b) == (strings[a] < strings[b])
