"""Conversation repair against a search of all edits. Chat turns here are made up."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from reelscope.llm import conversation_repair as cr
from reelscope.llm import turn_edits as te

VALID = re.compile(r"(s?(ua)+)?")


def searched(turns):
    """Cost and edits of (role, text) turns, by trying edits in order of cost and name."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and VALID.fullmatch(roles):
            return cost, audit, faults
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (turns[at][0][:1] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + role))
        for role in "ua":
            if len(roles) < 2 * len(turns) + 2:
                heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))


def conversations():
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", "Well. ", "é", "One.", "Two.", "Three.", "Four."]
    made = {i: [(turn, rng.choice(roles), rng.choice(texts)) for turn in sorted(rng.choices(range(9), k=rng.randrange(1, 6)))] for i in range(60)}
    made[60] = [(None, "system", "Be kind."), (None, "user", "Hi."), (4, "assistant", "Hello.")]
    made[None] = [(1, "user", "Hi."), (3, None, None)]
    return made


@pytest.mark.parametrize("block", [4096, 2, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    # Worker processes import the module anew, so the smaller size travels with the function.
    cut = cr._cut

    def smaller(batches):
        cr.BLOCK_TURNS = block
        return cut(batches)

    monkeypatch.setattr(cr, "_cut", smaller)
    made = conversations()
    rows = [(i, turn, role, text, "x") for i, turns in made.items() for turn, role, text in turns]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = {r.conv_id: r for r in cr.repair_reports(cr.repair_conversations(given.repartition(3))).collect()}
    assert set(found) == set(made)
    for i, turns in made.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for t, r, x in turns)
        cost, audit, faults = searched([t[1:] for t in turns])
        got = found[i]
        assert (got.cost, got.audit) == (cost, audit), turns
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t for t, *_ in turns if t >= 0}
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repaired_turns_follow_the_edits(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello?"), (1, 2, "tool", "An answer."), (2, 0, "assistant", "")]
    repaired = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = [(r.role, r.text) for r in cr.repaired_turns(repaired).orderBy("conv_id", "block", "at").collect()]
    reports = {r.conv_id: r for r in cr.repair_reports(repaired).collect()}
    assert got == [("user", "Hi."), ("assistant", ""), ("user", "Hello?"), ("assistant", "An answer.")]
    assert reports[1].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in got).encode()).hexdigest()
    assert (reports[2].audit, reports[2].repaired_sha256) == ("D", sha256(b"").hexdigest())
    assert cr.repair_reports(cr.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_a_long_conversation_in_blocks_equals_one_block():
    rng = random.Random(5)
    turns = bytes(te.code(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(5000))
    whole = te.edits(turns, te.START, te.END)[0]
    blocks = [turns[k : k + 70] for k in range(0, len(turns), 70)]
    ends, state, audit = te.checkpoints([te.through(b) for b in blocks]), te.START, ""
    for k, (block, after) in enumerate(zip(blocks, ends)):
        part, state = te.edits(block, state, after, k == len(blocks) - 1)
        audit += part
    assert audit == whole
