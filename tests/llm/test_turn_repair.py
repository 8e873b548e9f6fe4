import hashlib
import random

from riskfold.llm.turn_repair import audit_turns, parsed, repair_turns, _deleted, _editable

SCHEMA = "conv_id long, turn int, role string, text string, id string, piece int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_repair(turns):
    """(cost, audit) by a search over (turns read, last role), for (initial, must go, truncated) turns."""
    best = {(0, ""): (0, "")}
    for at in range(len(turns) + 1):
        for _ in range(3):  # insertions lead from one last role to the next
            for last in ("", "s", "u", "a"):
                for role in "ua":
                    if (at, last) in best and (last, role) in NEXT:
                        cost, audit = best[at, last]
                        found = (cost + 3, audit + "I")
                        best[at, role] = min(best.get((at, role), found), found)
        if at == len(turns):
            return min(best[at, x] for x in ("", "a") if (at, x) in best)
        initial, must_go, truncated = turns[at]
        for last in ("", "s", "u", "a"):
            if (at, last) not in best:
                continue
            cost, audit = best[at, last]
            steps = [(last, 4, "D")]
            if not must_go:
                steps += [(x, 3 + 3 * truncated, "R") for x in "ua" if (last, x) in NEXT]
                steps += [(initial, 3 * truncated, "K")] if (last, initial) in NEXT else []
            for role, more, edit in steps:
                found = (cost + more, audit + edit)
                best[at + 1, role] = min(best.get((at + 1, role), found), found)


def expected(rows):
    """The audit of one conversation in plain Python."""
    rows = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.md5(x[2].encode()).hexdigest()))
    seen, turns, n = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            n[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {x[0] for x in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest_repair(turns)
    source, lines, last = iter(rows), [], ""
    for edit in audit:
        row = None if edit == "I" else next(source)
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{row[2] if row else ''}")
            last = role[0]
    return (gaps, *n.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_cells_equal_a_search_over_all_repairs():
    rng = random.Random(5)
    for _ in range(3000):
        turns = [(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(9))]
        cell = parsed(_deleted(1) if gone else _editable(initial, cut) for initial, gone, cut in turns)
        assert min(cell[x] for x in ("", "ua", "sa") if x in cell) == cheapest_repair(turns)


def test_conversations_equal_plain_python(spark):
    # Made-up turns with repeated, null, blank and truncated ones.
    rng = random.Random(3)
    texts = ["Hello.", "Yes!", "And then", " \t\n", "", "What? ", "x\n.", None, "Ünd so."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts), "x", 1) for c in [None, *range(60)] for _ in range(rng.randrange(1, 14))]
    rows += [(100, k, ("user", "assistant")[k % 2], f"Turn {k % 700}.", None, None) for k in range(3000)] + [(100, 5, "user", "Again.", None, None)] * 500
    found = {r[0]: tuple(r[1:]) for r in audit_turns(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    repaired = {}
    for r in repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("turn").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert found.keys() == {r[0] for r in rows}
    for c in found:
        audit, lines = expected([(turn, role or " ", " " if text is None else text) for conv, turn, role, text, *_ in rows if conv == c])
        assert found[c] == audit
        assert repaired.get(c, []) == lines


def test_very_long_turn_and_empty_table(spark):
    rows = [(1, 0, "user", "word " * 400_000 + ".", None, None), (1, 1, "assistant", "Yes.", None, None)]
    assert audit_turns(spark.createDataFrame(rows, SCHEMA)).first().audit == "KK"
    assert audit_turns(spark.createDataFrame([], SCHEMA)).count() == 0
