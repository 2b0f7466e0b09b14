"""Conversation repair against a search over all edits."""

import hashlib
import random
import re
from heapq import heappop, heappush

from orderlens.llm import conversations as cv

ROWS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """Least cost, first audit and repaired lines by trying edits in order of cost and audit."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(cv.SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, results = [(0, "", 0, "", ())], []
    while heap:
        cost, audit, done, initials, lines = heappop(heap)
        if results and cost > results[0][0]:
            break
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            results.append((cost, audit, lines))
        if len(initials) < len(turns) + 4:
            for role in ("user", "assistant"):
                heappush(heap, (cost + 2, audit + "I", done, initials + role[0], (*lines, f"{role}:")))
        if done < len(turns):
            role, text = turns[done]
            heappush(heap, (cost + 3, audit + "D", done + 1, initials, lines))
            if faults[done] in ("", "truncated"):
                extra = int(faults[done] == "truncated")
                heappush(heap, (cost + extra, audit + "K", done + 1, initials + (role[:1] or "x"), (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heappush(heap, (cost + extra + 2, audit + "R", done + 1, initials + other[0], (*lines, f"{other}:{text}")))
    cost, audit, lines = min(results)
    return faults, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_equal_exhaustive_search(spark):
    rng = random.Random(3)
    # Made-up chat turns, many of them faulty on purpose.
    talks = {i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "well", " \n", "", f"{i}? ", "é."]))
                 for _ in range(rng.randrange(1, 6))] for i in range(150)}
    rows = [(i, 2 * turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in cv.conversation_digests(spark.createDataFrame(rows, ROWS)).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        faults, cost, audit, digest = cheapest(talk)
        row = got[i]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, digest), talk
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(n) for n in ("blank", "duplicate", "truncated")]
        pairs = ["".join(r[:1] or "x" for r, _ in talk[k:k + 2]) for k in range(len(talk) - 1)]
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row["gaps"] == len(talk) - 1


def test_odd_conversations(spark):
    rows = [(None, None, None, None, None), (1, None, "user", "Hi.", None), (1, None, "user", "Hi.", None), (1, 4, "assistant", "x" * 100000 + ".", None)]
    rows += [(2, turn, ("user", "assistant")[turn % 2], f"{turn}.", None) for turn in range(30000)]
    got = {r["conv_id"]: r for r in cv.conversation_digests(spark.createDataFrame(rows, ROWS)).collect()}
    assert (got[None]["blank"], got[None]["audit"], got[None]["repaired_sha256"]) == (1, "D", hashlib.sha256().hexdigest())
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["audit"]) == (0, 1, "KDK")
    assert (got[2]["cost"], got[2]["audit"]) == (0, "K" * 30000)
    assert cv.conversation_digests(spark.createDataFrame([], ROWS)).count() == 0


def test_repaired_turns_name_their_edit(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "Hello.", None), (1, 1, "user", "Bye.", None)], ROWS)
    turns = cv.repair_conversations(rows, cv.assess_conversations(rows)).collect()
    assert [(t["place"], t["role"], t["text"], t["edit"]) for t in turns] == [
        (0, "user", "", "I"), (1, "assistant", "Hello.", "K"), (2, "user", "Bye.", "K"), (3, "assistant", "", "I")]
