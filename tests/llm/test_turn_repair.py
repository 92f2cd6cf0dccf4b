"""Conversation repair against a search through all edits. All turns here are made up, and damaged on purpose."""

import hashlib
import heapq
import random

import pytest

from marquee.llm import turn_repair
from marquee.llm.turn_repair import Repairs, conversation_digests, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns: str) -> tuple[int, str]:
    """Every sequence of edits in order of cost, until one cost has a sound result."""
    heap, best = [(0, "", 0, "")], []
    while heap and (not best or heap[0][0] == best[0][0]):
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            best.append((cost, edits))
        for role in FOLLOWS[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 2, edits + "I", i, role))
            if i < len(turns) and turns[i] != "-":
                extra = int(turns[i].isupper())
                if role == turns[i].lower():
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role))
                if role != "s":
                    heapq.heappush(heap, (cost + extra + 2, edits + "R", i + 1, role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
    return min(best)


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choices("suaxSUAX-", weights=[1, 4, 4, 1, 1, 1, 1, 1, 2], k=rng.randrange(7)))
        assert repair(turns) == _cheapest(turns), turns


@pytest.mark.parametrize("block_bits", [13, 2])
def test_conversations_of_any_length(spark, monkeypatch, block_bits):
    """Small blocks cut most conversations into several parts."""
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(12)]:
        for turn in range(rng.choice([1, 2, 5, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["Yes.", "No!", "Why", f"Say {turn}.", f"Say {turn}.", f"Say {turn}.", " \n", None, ""])
            rows += [(conv, rng.choice([turn, turn, turn, None, turn + 3]), role, text)] * rng.choice([1, 1, 1, 2])
    repairs = Repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    found = {r.conv_id: r for r in repairs.summary().collect()}
    repaired = repairs.repaired()
    digests = {r.conv_id: r.digest for r in conversation_digests(repaired).collect()}
    lines = {}
    for r in repaired.orderBy("position").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == {r[0] for r in rows}
    for conv, result in found.items():
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda q: (q[0] is not None, q[0] or 0, q[1], q[2]))
        seen, turns, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            initial = role[0] if role[0] in "sua" else "x"
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else None
            seen.add((role, text))
            turns += {"truncated": initial.upper(), None: initial}.get(fault, "-")
            if fault:
                faults[fault] += 1
        numbers = {t for t, *_ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        assert (result.gaps, result.illegal, result.cost, result.audit) == (gaps, illegal, *repair(turns))
        assert {k: result[k] for k in faults} == faults
        left = lines.get(conv, [])
        roles = "".join(role[0] for role, _ in left)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        originals, turn = iter(own), 0
        for edit in result.audit:
            original = next(originals) if edit != "I" else None
            if edit != "D":
                assert left[turn][1] == (original[2] if original else "") and (edit != "K" or left[turn][0] == original[1])
                turn += 1
        assert turn == len(left)
        assert digests.get(conv) == (hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest() if left else None)


def test_empty_table(spark):
    repairs = Repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repairs.summary().count() == 0 and conversation_digests(repairs.repaired()).count() == 0
