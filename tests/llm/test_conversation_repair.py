"""Conversation repair against a plain search for the cheapest edits; long conversations are cut into many blocks."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from faregrid.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, copies string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the cheapest edits: all edits are tried, cheapest first and in ASCII order among equals."""
    seen, kept = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\r\f\v")
        kept.append(None if not bare or (role, text) in seen else 5 * (bare[-1] not in ".!?"))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, lines = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, audit + "I", at, roles + role[0], [*lines, f"{role}:"]))
        if at == len(turns):
            continue
        own, text = turns[at]
        heappush(queue, (cost + 2, audit + "D", at + 1, roles, lines))
        if kept[at] is not None:
            heappush(queue, (cost + kept[at], audit + "K", at + 1, roles + own[:1], [*lines, f"{own}:{text}"]))
            for role in ("user", "assistant"):
                heappush(queue, (cost + kept[at] + 1, audit + "R", at + 1, roles + role[0], [*lines, f"{role}:{text}"]))


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: few texts, so that some repeat, with blank and unfinished ones and an unknown role."""
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool"], ["Yes.", "No!", "Why?", "And", " \t", "Fine. ", "Oh?", "Good."]
    return {conv: [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", f" {i}."])) for i in range(rng.choice([1, 2, 3, 5, 9, 40]))]
            for conv in range(120)}


@pytest.mark.parametrize("block", [1, 3, 256])
def test_edits_are_the_cheapest_and_least(spark, block, monkeypatch):
    monkeypatch.setattr(conversation_repair, "LEAST_BLOCK", block)
    given = made_up_conversations()
    rows = [(conv, 2 * i if i else None, *turn, "x") for conv, turns in given.items() for i, turn in enumerate(turns)]
    repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in conversation_repair.report(repaired).collect()}
    for conv, turns in given.items():
        cost, audit, lines = cheapest(turns)
        own = found[conv]
        assert (own.cost, own.audit) == (cost, audit)
        assert own.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        blank = sum(not text.strip() for _, text in turns)
        assert own.blank == blank and own.duplicate == len(turns) - blank - len({t for t in turns if t[1].strip()})
        assert own.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert own.gaps == max(0, len(turns) - 2)
    lines = {}
    for r in conversation_repair.repaired_turns(repaired).orderBy("place", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(lines.get(conv, []) == cheapest(turns)[2] for conv, turns in given.items())


def test_nulls_copies_and_ties(spark):
    # Chat turns made up for this test: a null id, null turns, roles and texts, and equal rows.
    rows = [(None, None, "user", "Hi."), (None, 1, "assistant", "Yes."), (1, 1, None, "Hi."), (1, 2, "assistant", None), (1, 3, "assistant", "Yes.")]
    rows += [(2, 5, "user", "Same.")] * 700 + [(2, 5, "assistant", "Same.")]
    found = {r.conv_id: r for r in conversation_repair.report(conversation_repair.repair(
        spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))).collect()}
    assert (found[None].cost, found[None].audit, found[None].gaps) == (0, "KK", 0)
    assert (found[1].cost, found[1].audit, found[1].blank) == (3, "RDK", 1)
    # The assistant's turn comes first, as roles order equal turns.
    assert (found[2].duplicate, found[2].cost, found[2].audit) == (699, 2 + 699 * 2, "RR" + "D" * 699)
    assert conversation_repair.report(conversation_repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0
