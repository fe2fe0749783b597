"""All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from anemo.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, code int, with_text string"


def cheapest(turns):
    """Least (cost, edits) over all ways to repair [(role initial, fault)], one edit at a time."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        new = "a" if last == "u" else "u"
        if inserted < 3:
            cost, edits = best(i, new, inserted + 1)
            ways.append((cost + 3, "I" + edits))
        if i < len(turns):
            role, fault = turns[i]
            cost, edits = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + edits))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if role in follow[last]:
                    cost, edits = best(i + 1, role, 0)
                    ways.append((cost + extra, "K" + edits))
                cost, edits = best(i + 1, new, 0)
                ways.append((cost + extra + 3, "R" + edits))
        return min(ways, default=(float("inf"), ""))

    return best(0, "", 0)


def test_plans_are_the_cheapest_and_first_in_order(monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(repair, "BLOCK_TURNS", 7)
    for n in [*range(9)] * 40 + [40, 60]:
        turns = []
        while len(turns) < n:
            turns += [(rng.choice("suuaax"), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))] * rng.choice([1, 1, 1, 2, 5])
        codes = bytes(4 * repair.ROLES.index(r) + repair.FAULTS.index(f) for r, f in turns)
        assert repair.plan(codes) == cheapest(tuple(turns)), turns


def test_long_runs_take_few_steps():
    n = 3_000_000
    cost, edits = repair.plan(bytes([4]) * n)
    assert cost == 3 * n // 2 and len(edits) == n


def test_reports_and_repaired_turns(spark):
    talk = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"), (1, 4, "user", "and then"),
        (2, None, None, None), (2, None, "user", " \n"),
        (3, 5, "assistant", "Yes."),
        (None, 1, "user", "Who? \n"),
    ]
    talk += [(9, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 3001)]
    rows = spark.createDataFrame([(*t, 1, "x") for t in talk], SCHEMA).repartition(6)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(rows).collect()}

    def digest(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert found[1] == (1, 0, 1, 1, 1, 8, "KKKDD", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    assert found[2] == (0, 2, 0, 0, 1, 8, "DD", digest())
    assert found[3] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes."))
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Who? \n", "assistant:"))
    assert found[9][:7] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    turns = repair.repaired_turns(rows).where("conv_id = 3 or conv_id = 2").orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(3, 0, "user", ""), (3, 1, "assistant", "Yes.")]
    assert repair.repair_report(rows.limit(0)).count() == 0
