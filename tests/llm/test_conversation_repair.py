"""Conversation repair against a search through all edits, cheapest first."""

from __future__ import annotations

import heapq
import random
import re
import time

from rollcall.llm.conversation_repair import Auction, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: edit strings are tried by cost, then by letter."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, roles = heapq.heappop(queue)
        if turn == len(codes) and LEGAL.fullmatch(roles):
            return cost, edits
        # What follows depends on the turn, the last role and whether there is any.
        if (turn, roles[-1:]) in seen:
            continue
        seen.add((turn, roles[-1:]))
        steps = [("I", 2, turn, r) for r in "ua"]
        if turn < len(codes):
            code = codes[turn]
            steps.append(("D", 3, turn + 1, ""))
            if code != "x":
                cut = int(code in "SUA+")
                steps += [("K", cut, turn + 1, code.lower()), *(("R", 2 + cut, turn + 1, r) for r in "ua")]
        for edit, extra, to, role in steps:
            if not role or re.fullmatch("s|s?(ua)*u?|s?(ua)+", roles + role):
                heapq.heappush(queue, (cost + extra, edits + edit, to, roles + role))


def test_the_auction_finds_the_first_cheapest_repair():
    rng = random.Random(3)
    for _ in range(3000):
        codes = "".join(rng.choices("suuaaSUA-+x", k=rng.randint(0, 24)))
        assert Auction(codes).cheapest()[:2] == cheapest_edits(codes), codes


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(3)
    began = time.process_time()
    cost, edits, *_ = Auction("".join(rng.choices("suuaaSUA-+x", k=20_000))).cheapest()
    assert cost > 0 and len(edits) >= 20_000
    assert time.process_time() - began < 60


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns with faults put in for the test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "user", "cut of"), (1, None, "tool", " \t"),
            (2, 0, None, None), (3, 5, "assistant", "Yes.\n"), (4, 0, "user", "Why?"), (4, 1, "assistant", "So.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 3)
    assert (one.cost, one.edits) == (9, "DKKDR")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "cut of")]
    assert (got[2].gaps, got[2].blank, got[2].edits, got[2].repaired) == (0, 1, "D", [])
    assert (got[3].cost, got[3].edits, [tuple(t) for t in got[3].repaired]) == (2, "IK", [("user", ""), ("assistant", "Yes.\n")])
    assert (got[4].cost, got[4].edits) == (0, "KK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
