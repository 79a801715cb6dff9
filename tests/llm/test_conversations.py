"""Conversation repair against trying every list of edits; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from heatnet.llm import conversation_repair as repair

BLANK = re.compile("[ \t\n\x0b\f\r]*")
ROWS = "conv_id long, turn long, role string, text string, cost int, audit string"


def _cheapest(rows, costs):
    """Faults and the least (cost, initials, repaired text) of every way to edit a few turns."""
    rows = sorted(((t is not None, t or 0), r or " " if r is None else r, " " if x is None else x) for _, t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    inserts = [[], [("I", "user", "")], [("I", "assistant", "")], [("I", "user", ""), ("I", "assistant", "")]]
    best, options = None, []
    for (_, role, text), fault in zip(rows, faults):
        extra = costs.truncated if fault == "truncated" else 0
        own = [("D", costs.delete, None)]
        if fault not in ("blank", "duplicate"):
            own += [("K", extra, (role, text))] + [("R", costs.rerole + extra, (new, text)) for new in ("user", "assistant")]
        options.append([(i, o) for i in inserts for o in own])
    for choice in itertools.product(*options, [(i, None) for i in inserts]):
        cost, letters, left = 0, "", []
        for inserted, own in choice:
            cost, letters = cost + costs.insert * len(inserted), letters + "I" * len(inserted)
            left += [(r, x) for _, r, x in inserted]
            if own:
                cost, letters = cost + own[1], letters + own[0]
                left += [own[2]] if own[2] else []
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in left)) and (best is None or (cost, letters) < best[:2]):
            best = cost, letters, "\n".join(f"{r}:{x}" for r, x in left)
    numbers = [t[1] for t, _, _ in rows if t[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best)


def _check(spark, conversations, costs):
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS)
    found = repair.repairs(frame, costs)
    left = {}
    for r in repair.repaired_turns(frame, found).orderBy("place").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        *expected, text = _cheapest([(i, *t) for t in turns], costs)
        assert found[i] == (*expected, hashlib.sha256(text.encode()).hexdigest()), turns
        assert "\n".join(left.get(i, [])) == text


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["One.", "Two!", "Three", "è?\n", "", " \t", None, "Four. ", "五。"]
    conversations = {
        i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(120)
    }
    conversations[None] = [(0, "user", "Without an id."), (1, "assistant", "Yes.")]
    _check(spark, conversations, repair.Costs())
    cheap_inserts = repair.Costs(rerole=3, delete=4, insert=1, truncated=2)
    _check(spark, conversations, cheap_inserts)


def _cheapest_from_the_end(turns, costs):
    """Least (cost, initials) for turns of ``(initial, fault)``, put together from the last turn to the first."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(2):
            best = {q: min(best[q], (best[after[q]][0] + costs.insert, "I" + best[after[q]][1])) for q in after}
        return best

    best = with_inserts({"": (0, ""), "s": (10**9, ""), "u": (10**9, ""), "a": (0, "")})
    for initial, fault in reversed(turns):
        now, extra = {}, costs.truncated if fault == "truncated" else 0
        for q, reply in after.items():
            ways = [(best[q][0] + costs.delete, "D" + best[q][1])]
            if fault not in ("blank", "duplicate"):
                ways.append((best[reply][0] + costs.rerole + extra, "R" + best[reply][1]))
                if initial == reply or (q, initial) == ("", "s"):
                    ways.append((best[initial][0] + extra, "K" + best[initial][1]))
            now[q] = min(ways)
        best = with_inserts(now)
    return best[""]


def test_long_conversations_get_the_cheapest_repair(spark):
    rng, rows, expected = random.Random(8), [], {}
    costs = repair.Costs(rerole=3, delete=4, insert=3, truncated=2)
    for i in range(30):
        turns = [(rng.choice("uuuaaas"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(rng.choice([63, 64, 65, 300]))]
        expected[i] = _cheapest_from_the_end(turns, costs)
        names, ends = {"u": "user", "a": "assistant", "s": "system"}, {None: ".", "truncated": ""}
        rows += [(i, n, names[r], "" if f == "blank" else f"Turn {n}{ends[f]}", 1, "x") for n, (r, f) in enumerate(turns)]
    found = {r.conv_id: (r.cost, r.audit) for r in repair.repairs(spark.createDataFrame(rows, ROWS), costs).collect()}
    assert found == expected and any("I" in audit for _, audit in found.values())


def test_a_long_conversation_keeps_its_sound_turns(spark):
    turns = [(7, n, ("user", "assistant")[n % 2], f"Turn {n}." if n % 10 else "", 1, "x") for n in range(2000)]
    turns.append((7, 3000, "user", "x. " * 500_000, 1, "x"))
    found = repair.repairs(spark.createDataFrame(turns, ROWS)).collect()
    assert len(found) == 1 and found[0].blank == 200 and found[0].gaps == 1000 and len(found[0].audit) == 2001
    kept = [r for r, edit in zip(turns, found[0].audit) if edit == "K"]
    assert all(r[3] for r in kept) and len(kept) >= 1600 and found[0].audit.count("I") == 0


def test_an_empty_table_has_no_repairs(spark):
    empty = spark.createDataFrame([], ROWS)
    assert repair.repairs(empty).count() == 0 and repair.repaired_turns(empty, repair.repairs(empty)).count() == 0
