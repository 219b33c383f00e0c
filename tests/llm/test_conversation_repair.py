"""Repairs against a search that keeps every cheapest list of edits; all turns are made up for the tests."""

import hashlib
import random

import pytest

from salesmart.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def expected(rows):
    """Faults, cost, edits and repaired turns of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
    seen, faults, best = set(), [], {"": (0, "", ())}

    def insert():
        for state in ("", "s", "a", "u", "a"):
            for role in ("user", "assistant"):
                after = AFTER.get((state, role[0]))
                if state in best and after:
                    cost, audit, turns = best[state]
                    best[after] = min(best.get(after, (1e9,)), (cost + 3, audit + "I", (*turns, (role, ""))))

    insert()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        more = {}
        for state, (cost, audit, turns) in best.items():
            more.setdefault(state, []).append((cost + 4, audit + "D", turns))
            for new, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                after = AFTER.get((state, new[:1]))
                if after and fault not in ("blank", "duplicate"):
                    more.setdefault(after, []).append((cost + price + 3 * (fault == "truncated"), audit + edit, (*turns, (new, text))))
        best = {state: min(ways) for state, ways in more.items()}
        insert()
    cost, audit, turns = min(best[s] for s in ("", "a") if s in best)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    known = {t for t, _, _ in rows if t is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()}, list(turns)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Ünï. \n", "one. two"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    made = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for c in range(150)}
    made[1000] = [(t, draw.choice(roles[:2]), f"{t // 2}{draw.choice('.,')}") for t in range(900)]  # spread over several tasks
    made[1001] = [(1, "user", "Same.")] * 300
    return made


def test_repairs_equal_an_exhaustive_search(spark, table, conversations):
    rows = table([(c, *r) for c, turns in conversations.items() for r in turns], SCHEMA)
    report = {r.conv_id: r.asDict() for r in repair_report(rows).collect()}
    assert report.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        want, _ = expected(turns)
        assert {k: report[conv_id][k] for k in want} == want, turns


def test_repaired_turns_in_order(spark, table, conversations):
    rows = table([(c, *r, 0, "x") for c, turns in conversations.items() for r in turns], SCHEMA + ", part int, code string")
    repaired = {}
    for r in repair_conversations(rows).orderBy("conv_id", "part", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, turns in conversations.items():
        assert repaired.get(conv_id, []) == expected(turns)[1]


def test_rows_without_a_conversation_and_empty_tables(spark, table):
    assert repair_report(table([(None, 1, "user", "Hello.")], SCHEMA)).count() == 0
    assert repair_report(table([], SCHEMA)).count() == 0
    assert repair_conversations(table([], SCHEMA)).count() == 0
