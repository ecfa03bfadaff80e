"""Repair of conversations against a search of all edits, on small made-up conversations."""

import hashlib
import heapq
import random

import pytest

from fraudscope.llm import conversations
from fraudscope.llm.conversations import repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_by_search(rows):
    """Faults, cost, least cheapest audit and checksum, by taking edit sequences in order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, reached = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, at, state, turns = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            break
        if reached.setdefault((at, state), cost) < cost:
            continue
        follows = NEXT[state]
        heapq.heappush(heap, (cost + 3, audit + "I", at, follows, (*turns, f"{NAMES[follows]}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, turns))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, follows, (*turns, f"{NAMES[follows]}:{text}")))
                if role[:1] == follows or (role[:1] == "s" and not state):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*turns, f"{role}:{text}")))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


@pytest.mark.parametrize("piece_bits", [12, 2])
def test_equals_a_search_of_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    rng = random.Random(12)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Maybe", "", " \n", None, "Why? ", "é."]
    talks = {i: [(rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.")
                 for _ in range(rng.choice([1, 2, 4, 9, 14]))] for i in range(120)}
    talks[None] = [("user", "Hi."), ("assistant", "Hello.")]
    talks[500] = [(("user", "assistant")[i % 2], f"{i % 90}.") for i in range(300)]
    rows = [(c, 2 * t if t else None, role, text, "clash") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        r = got[conv]
        expected = cheapest_by_search([tuple(" " if v is None else v for v in turn) for turn in talk])
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == expected
        assert r.gaps == max(0, len(talk) - 2)
    assert repair_conversations(frame.limit(0)).count() == 0
