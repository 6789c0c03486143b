import hashlib
import random

from pyspark.sql import functions as F

from imageframe.llm import turns as T

SPACES = " \t\n\v\f\r"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _repair(rows):
    """Faults, cost, edits and repaired lines of one conversation: every way through the grammar, the best kept per state."""
    seen, faults, ways = set(), [], {"": (0, "", ())}

    def insert(ways):
        for _ in range(2):
            for state, (cost, edits, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if to := AFTER[state].get(role[0]):
                        ways[to] = min(ways.get(to, (1e9,)), (cost + 5, edits + "I", (*lines, f"{role}:")))
        return ways

    for role, text in rows:
        end = text.strip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        extra, new = 5 * (fault == "truncated"), {}
        for state, (cost, edits, lines) in insert(ways).items():
            options = [(state, 2, "D", ())]
            if fault not in ("blank", "duplicate"):
                options += [(AFTER[state].get(r[:1]), extra + (r != role or e == "R"), e, (f"{r}:{text}",)) for r, e in ((role, "K"), ("user", "R"), ("assistant", "R"))]
            for to, more, edit, line in options:
                if to:
                    new[to] = min(new.get(to, (1e9,)), (cost + more, edits + edit, lines + line))
                elif edit == "D":
                    new[""] = min(new.get("", (1e9,)), (cost + more, edits + edit, lines))
        ways = new
    ways = insert(ways)
    cost, edits, lines = min(ways[state] for state in ("", "a") if state in ways)
    return faults, cost, edits, "\n".join(lines)


def _made_up():
    """Made-up conversations with faults of every kind; the last is long enough for many blocks."""
    r, rows = random.Random(5), []
    for conversation, length in [*((i, r.randint(1, 9)) for i in range(60)), (99, 900)]:
        for turn in range(length):
            role = r.choice(["system", "tool", None, ""]) if r.random() < 0.15 else ("user", "assistant")[(turn + (r.random() < 0.1)) % 2]
            text = r.choice([None, "", " \n", "cut sho", "again."]) if r.random() < 0.3 else f"text {turn}" + r.choice([".", "!\n", "?"])
            rows.append((conversation, None if r.random() < 0.05 else turn, role, text, "x"))
            if r.random() < 0.1:
                rows.append(rows[-1])
    return rows


def test_repairs_equal_the_best_of_all_ways(spark):
    rows = _made_up()
    faults = T.find_faults(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place string").repartition(5))
    assert T._blocks(faults).where("conversation = 99").count() > 5
    got = {r["conversation"]: r for r in T.summarise_repairs(faults, T.repair_turns(faults)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conversation, found in got.items():
        own = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conversation),
                     key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        want, cost, edits, text = _repair([row[1:] for row in own])
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [want.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (found["cost"], found["audit"]) == (cost, edits)
        assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        turns = {t for t, _, _ in own if t is not None}
        assert found["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert found["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_a_sound_conversation_stays_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")], "conv_id int, turn int, role string, text string")
    edits = T.repair_turns(T.find_faults(rows)).orderBy("block", "step")
    assert [tuple(r) for r in edits.select("edit", "role", "text", "cost").collect()] == [
        ("K", "system", "Be brief.", 0), ("K", "user", "Hi!", 0), ("K", "assistant", "Hello.", 0)]
    none = T.find_faults(rows.where(F.lit(False)))
    assert T.summarise_repairs(none, T.repair_turns(none)).count() == 0
