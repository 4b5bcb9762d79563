"""Prefix trees and repairs of conversations against brute force. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from wastetrail.llm import prefix_tree, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, depth string, cost string"


def sequences(turns, conversations):
    """conv_id -> (role, text) in order."""
    found = {c: [] for c in conversations}
    for conv, turn, role, text in turns:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(rows)] for c, rows in found.items()}


def brute_tree(found):
    nodes = {}
    for conv, seq in found.items():
        for depth in range(len(seq) + 1):
            nodes.setdefault(tuple(seq[:depth]), []).append(conv)
    out = set()
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        ends = sorted(c for c in members if len(found[c]) == len(prefix))
        out.add((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(q[:-1] == p and q for q in nodes) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def rows_of(spark, turns):
    return spark.createDataFrame([(*t, "x", None) for t in turns], SCHEMA)


def test_prefix_tree_matches_brute_force(spark):
    rng = random.Random(4)
    turns, bodies = [], ["é one", "two", "", None]
    for conv in range(40):
        turns += [(conv * 3, t, rng.choice(["user", None]), rng.choice(bodies)) for t in range(rng.randrange(6))]
    long = [("user", f"text {i}") for i in range(300)]
    for conv, length in ((500, 300), (501, 300), (502, 64), (503, 63), (504, 128), (505, 65), (506, 256)):
        turns += [(conv, t * 700, *long[t]) for t in range(length)]
    turns += [(507, t, *long[t]) for t in range(130)] + [(507, 130, "user", "another end")]
    turns += [(90000 + c, 0, "user", "the same for many") for c in range(0, 60000, 1500)]
    turns += [(7, None, "user", "b"), (7, 3, "user", "c"), (7, 3, "user", "a"), (7, 3, "user", "a"), (7, None, None, None)]
    ids = [0, 1, 2, 120]
    got = prefix_tree.prefix_tree(rows_of(spark, turns), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_tree(sequences(turns, ids))


def test_prefix_tree_of_nothing(spark):
    none = rows_of(spark, [])
    assert prefix_tree.prefix_tree(none).count() == 0
    only = prefix_tree.prefix_tree(none, spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")).collect()
    assert [r[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]


def brute_repair(seq):
    """Faults, cost and audit of a sequence, by trying all audits in order of cost and then of text."""
    faults, seen = [], set()
    for role, text in seq:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t")
        seen.add((role, text))
    best = None
    for inserts in range(4):
        for edits in itertools.product("DKR", repeat=len(seq)):
            for places in itertools.combinations_with_replacement(range(len(seq) + 1), inserts):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                tried = apply_audit(seq, faults, audit)
                if tried and (best is None or (tried[0], audit) < best[:2]):
                    best = (tried[0], audit, tried[1])
    roles = [role[:1] for role, _ in seq]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return tuple(faults.count(f) for f in "bdt") + (illegal, *best)


def apply_audit(seq, faults, audit):
    """Cost and turns, if some choice of new roles gives an allowed order."""
    steps, i, cost = [], 0, 0
    for edit in audit:
        if edit == "I":
            steps.append([("user", ""), ("assistant", "")])
            cost += 5
            continue
        (role, text), fault = seq[i], faults[i]
        i += 1
        if edit == "D":
            cost += 2
            continue
        if fault in ("b", "d") and fault:
            return None
        cost += (edit == "R") + 5 * (fault == "t")
        steps.append([(role, text)] if edit == "K" else [("user", text), ("assistant", text)])
    for chosen in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in chosen)):
            return cost, list(chosen)
    return None


def test_repairs_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["Fine.", "Good!\n", "cut off", " \t", "", "Why?", "Ünd. ", "No"]
    turns = []
    for conv in range(150):
        turns += [(conv, t + rng.randrange(2), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                   rng.choice(texts)) for t in range(rng.randrange(6))]
    turns += [(900, None, "user", "Hi."), (900, None, "assistant", None), (901, 5, "user", "a."), (901, 9, "assistant", "b.")]
    found = sequences(turns, range(152))
    df = rows_of(spark, turns)
    report = {r.conv_id: r for r in turn_repair.repair_report(
        df, spark.createDataFrame([(c,) for c in [*found, 3]], "conv_id long")).collect()}
    assert set(report) == set(found)
    for conv, seq in found.items():
        r = report[conv]
        blank, duplicate, truncated, illegal, cost, audit, left = brute_repair(seq)
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            blank, duplicate, truncated, illegal, cost, audit), (conv, seq)
        lines = "\n".join(f"{role}:{text}" for role, text in left)
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert report[901].gaps == 3 and report[900].gaps == 0


def test_long_conversations_are_repaired_whole(spark):
    turns = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3001)]
    (r,) = turn_repair.repair_report(rows_of(spark, turns), spark.createDataFrame([(1,)], "conv_id long")).collect()
    assert (r.illegal, r.cost, r.audit) == (0, 2, "K" * 3000 + "D")
