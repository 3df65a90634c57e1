"""Conversation repair against a search over all edits."""
import hashlib
import heapq
import random
import re

import pytest

from lifelens.llm.conversations import conversation_digests, repair_conversations, tables

WORD = re.compile(r"[^\x20\x09-\x0D]")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may come next, by the last one


def plain_repair(rows):
    """Report and repaired turns of (turn, role, text) by a shortest path over edits, ties by the audit."""
    rows = sorted(rows, key=lambda r: [(v is not None, v) for v in r])
    faults, seen = [], set()
    for _, role, text in rows:
        found = WORD.findall(text or "")
        faults.append("blank" if not found else "duplicate" if (role, text) in seen else "truncated" if found[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, *_ in rows if t is not None]
    initials = [(r or "?")[:1] for _, r, _ in rows]
    pairs = [a + b for a, b in zip(initials, initials[1:])]
    report = [max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs)]
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return (*report, cost, audit), "\n".join(f"{r}:{t}" for r, t in out)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last]:
                heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                more = faults[i] != ""
                if initials[i] in FOLLOWS[last]:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, initials[i], (*out, (role, text))))
                for new in ("user", "assistant"):
                    if new[0] in FOLLOWS[last]:
                        heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, new[0], (*out, (new, text))))


def conversations():
    """Invented turns: all kinds of role, fault and gap, repeated rows, and no conversation at all."""
    rng = random.Random(3)
    rows = []
    for c in [*range(150), None]:
        for turn in range(rng.choice([1, 2, 3, 5, 9, 40])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No.", f"Text {turn}.", f"cut {turn}", "", " \n", None, "é? \t"])
            rows += [(c, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows + [(900, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(60)]


def test_few_cost_vectors_are_all():
    vectors, table = tables()
    assert len(vectors) < 64 and table.shape == (len(vectors), 17**4)


@pytest.mark.parametrize("length", [4, 1 << 15])
def test_cheapest_edits(spark, length):
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    report, repaired = repair_conversations(turns, length)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    assert set(got) == {c for c, *_ in rows}
    for c in got:
        want, text = plain_repair([r[1:] for r in rows if r[0] == c])
        assert got[c] == want, c
        assert digests.get(c, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest(), c
    assert got[900] == (0, 0, 0, 0, 0, 0, "K" * 60)


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string, at int"))
    assert report.count() == 0 and conversation_digests(repaired).count() == 0
