"""Find structural faults of conversations and repair them at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant. What
is cheapest from a turn onwards depends on the roles and faults that follow, not on texts and not on what
came before. So each conversation is reduced to a signature of one character a turn, equal signatures are
solved once, and signatures are solved in the order of their reversed text: those with the same end stand
next to each other, as one path of a suffix-sharing automaton, and each of its nodes is solved once for each
state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wastetrail.llm.digests import EMPTY_SHA256, joined_digests
from wastetrail.llm.line_dedup import BLANKS
from wastetrail.llm.shares import per_share, share_of, shares_seen
from wastetrail.llm.turns import BLOCK, in_order
from wastetrail.plans.workspace import new_folder, persist

#: Costs of an edit; a truncated turn that stays costs CUT on top.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5
#: The grammar's states: nothing yet, after a system turn, after a user turn, after an assistant turn.
#: For each: the role that comes next besides a leading system turn, and the state that follows it.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
FINAL = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
NO_COST = 1 << 60
FAULTS = ("blank", "duplicate", "truncated")


def _with_inserts(best: list[tuple[int, str]]) -> tuple[tuple[int, str], ...]:
    """Cost-to-go and next edit of each state, once turns may also be inserted here.

    Edits that cost the same are told apart by their letter, and no two edits of a state share one, so the
    least letter now gives the least audit in the end.
    """
    for _ in range(2):  # two inserted turns lead back to a state that was left, so more are never cheaper
        best = [min(own, (best[after][0] + INSERT, "I")) for own, (_, after) in zip(best, NEXT)]
    return tuple(best)


#: The automaton's last node: no turn is left.
END = _with_inserts([(0, "") if state in FINAL else (NO_COST, "") for state in range(4)])


def _node(symbol: str, rest: tuple[tuple[int, str], ...]) -> tuple[tuple[int, str], ...]:
    """The node for one turn more in front of ``rest``.

    ``symbol``: x if the turn must go, else its role's initial (o for others), a capital if truncated.
    """
    found = []
    for state, (role, after) in enumerate(NEXT):
        options = [(rest[state][0] + DELETE, "D")]
        if symbol != "x":
            cut = CUT if symbol.isupper() else 0
            options.append((rest[after][0] + cut + REROLE, "R"))
            if symbol.lower() == role:
                options.append((rest[after][0] + cut + KEEP, "K"))
            elif symbol.lower() == "s" and state == 0:
                options.append((rest[1][0] + cut + KEEP, "K"))
        found.append(min(options))
    return _with_inserts(found)


def _read_off(signature: str, path: list) -> tuple[str, list[tuple[int | None, str | None]]]:
    """The audit, and the turns that are left: their places in the conversation and their new roles."""
    audit, turns, place, state = [], [], 0, 0
    while True:
        edit = path[len(signature) - place][state][1]
        if not edit:
            return "".join(audit), turns
        audit.append(edit)
        role, after = NEXT[state]
        if edit == "I":
            turns.append((None, ROLES[role]))
        else:
            place += 1
            if edit == "K":
                turns.append((place, None))
                after = 1 if signature[place - 1].lower() == "s" else after
            elif edit == "R":
                turns.append((place, ROLES[role]))
        state = state if edit == "D" else after


def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve signatures that come sorted by their reversed text (``reversed``)."""
    path, previous = [END], ""
    for batch in batches:
        rows = []
        for backwards in batch["reversed"]:
            shared = 0
            for a, b in zip(backwards, previous):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for symbol in backwards[shared:]:
                path.append(_node(symbol, path[-1]))
            previous = backwards
            signature = backwards[::-1]
            rows.append((signature, path[-1][0][0], *_read_off(signature, path)))
        yield pd.DataFrame(rows, columns=["signature", "cost", "audit", "repaired"])


def _first_fault(turns: DataFrame) -> DataFrame:
    """Add ``fault`` (blank, duplicate, truncated or null), ``initial`` and ``symbol`` to ordered turns."""
    return turns.withColumn("fault", F.when(F.col("end") == "", "blank").when(F.col("repeat"), "duplicate")
                            .when(~F.col("end").isin(".", "!", "?"), "truncated")).withColumn(
        "initial", F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    ).withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                 .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))


def _signatures(ordered: DataFrame) -> DataFrame:
    """Per conversation: faults counted, gaps, and roles and signature with one character a turn."""
    # The first of equal turns is found by grouping, as a conversation may repeat one turn very often.
    turns = ordered.withColumn("share", share_of("position"))
    firsts = per_share(turns.groupBy("conv_id", "digest").agg(F.min("position").alias("first"), shares_seen()))
    marked = _first_fault(turns.join(firsts, ["conv_id", "digest", "share"])
                          .withColumn("repeat", F.col("position") > F.col("first")))
    # Strings are joined within blocks first, so that no task holds more than two characters for each turn.
    blocks = marked.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "initial", "symbol"))).alias("marks"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS])
    strings = [F.array_join(F.transform("marks", lambda m: m[c]), "").alias(c) for c in ("initial", "symbol")]
    whole = blocks.select("conv_id", "block", *FAULTS, *strings).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "initial", "symbol"))).alias("parts"),
        *[F.sum(f).alias(f) for f in FAULTS])
    gaps = (ordered.select("conv_id", "turn").distinct().groupBy("conv_id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    roles, signature = (F.array_join(F.transform("parts", lambda p: p[c]), "") for c in ("initial", "symbol"))
    return whole.join(gaps, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *FAULTS,
        (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        signature.alias("signature"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation with turns its faults and cheapest repair.

    conv_id; gaps (numbers missing between its least and greatest turn); blank, duplicate and truncated
    (turns whose first fault it is: no visible character; role and text seen earlier; no ``.``, ``!`` or
    ``?`` at the end); illegal (neighbours other than system-user, user-assistant, assistant-user); cost;
    audit (one letter an edit: Keep, Rerole, Delete, Insert); repaired (array of the place in the old order,
    null if inserted, and the new role, null if kept). Of equally cheap audits the first in ASCII order is
    taken. See ``in_order`` for nulls and ties.
    """
    folder = new_folder(turns.sparkSession, "turn-repair")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1)).alias("end")
    ordered = in_order(turns.select("conv_id", "turn", "role", "text", end)).select(
        "conv_id", "turn", "position", "role", "digest", "end")
    found = persist(_signatures(persist(ordered, f"{folder}/turns")).withColumn("share", share_of("conv_id")),
                    f"{folder}/signatures")
    distinct = found.groupBy("signature").agg(shares_seen()).withColumn("reversed", F.reverse("signature"))
    solved = (distinct.select("reversed").repartitionByRange("reversed").sortWithinPartitions("reversed")
              .mapInPandas(solve, "signature string, cost long, audit string, "
                                  "repaired array<struct<place: long, role: string>>"))
    plans = per_share(distinct.select("signature", "shares").join(solved, "signature"))
    return found.join(plans, ["signature", "share"]).drop("signature", "share")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair that ``plans`` describe: conv_id, turn (from 1), role and text."""
    left = plans.select("conv_id", F.posexplode("repaired").alias("turn", "step")).select(
        "conv_id", (F.col("turn") + 1).alias("turn"), F.col("step.place").alias("position"),
        F.col("step.role").alias("new_role"))
    old = in_order(turns.select("conv_id", "turn", "role", "text")).select("conv_id", "position", "role", "text")
    return left.join(old, ["conv_id", "position"], "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per id of ``conversations``: faults, cost and audit of its repair, and a digest of the result.

    ``repaired_sha256`` covers ``role:text`` of all repaired turns, joined by line feeds. Conversations
    without turns have no faults and an empty audit.
    """
    plans = persist(repair_plans(turns), new_folder(turns.sparkSession, "turn-repair"))
    texts = repaired_turns(turns, plans).select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_digests(texts, "conv_id", "turn", "line", "\n")
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    return (conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
            .join(plans, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")))
