"""Conversation repair against a search over all edits. All turns are made up."""

import hashlib
import heapq
import random
import re

from settlekit.llm import turn_repair as T


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then of audit."""
    found = T.faults(turns)
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
            return cost, audit, list(out)
        if not re.fullmatch("s?(ua)*u?", "".join(r[:1] or "?" for r, _ in out)) or cost > 3 * len(turns) + 2:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if found[i] in ("", "truncated"):
                more = cost + (found[i] == "truncated")
                heapq.heappush(heap, (more, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", i + 1, (*out, (new, text))))


def test_repairs_are_the_cheapest_with_the_least_audit():
    random.seed(4)
    made_up = [[(i, random.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                 random.choice(["Yes.", "No!", "and", "So?", " ", "Well. \n"])) for i in range(random.randrange(6))]
               for _ in range(300)]
    for turns, row in zip(made_up, T.repair(made_up)):
        assert (row[5], row[6], row[7]) == cheapest([t[1:] for t in turns]), turns


def test_long_conversation():
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9999)]
    row, = T.repair([turns])
    assert row[5] == 2 and len(row[7]) == 10000 and sorted(row[6]) == ["I"] + ["K"] * 9999


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, audit string"
    rows = [(1, None, "user", "First.", "x"), (1, 0, "assistant", "Then.", "x"), (1, 4, "assistant", "Then.", "x"),
            (2, 1, None, None, None), (None, 0, "user", "No id.", None), (4, 2, "user", "Same.", ""), (4, 2, "user", "Same.", "")]
    frame = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in T.repair_report(frame, ids).collect()}
    assert set(got) == {None, 1, 2, 3, 4}
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (3, 1, 1, 3, "KKD")
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:First.\nassistant:Then.").hexdigest()
    assert (got[2].blank, got[2].audit, got[2].gaps) == (1, "D", 0)
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert (got[4].duplicate, got[4].cost) == (1, 5)
    assert T.repair_report(frame.limit(0)).count() == 0
