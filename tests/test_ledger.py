"""Merging batches into the ledger: update, insert, absent columns, copies, ids and replays."""

from pyspark.sql import functions as F

from wastetrail.operators.ledger import combine_batches, merge
from wastetrail.sources.configs import BaseColumn

from .deployment import BASE, LEDGER_SCHEMA, stored

SPEC = [BaseColumn(p, s, n, d, dec, ln) for p, s, n, d, dec, ln in BASE]
NAMES = [b.name for b in SPEC if b.name != "TapahtumaId"]


def _batch(spark, rows):
    """rows: (tenant, key, {column: value}, present columns, order)."""
    data = []
    for t, k, vals, present, order in rows:
        full = {n: None for n in NAMES}
        full.update(vals)
        data.append((t, k, *[full[n] for n in NAMES], present, order))
    schema = LEDGER_SCHEMA.replace("tenant string, Id bigint, TapahtumaId string", "tenant string, TapahtumaId string")
    return spark.createDataFrame(data, schema + ", present array<string>, ord int")


def _ledger(spark):
    return spark.createDataFrame([
        stored("t1", 1, "A", Nimike="old", Paino=5, Tuoteryhma="SEK"),
        stored("t1", 4, "B", Nimike="b1"),
        stored("t1", 7, "B", Nimike="b2"),
        stored("t2", 3, "C", Nimike="c"),
    ], LEDGER_SCHEMA)


def _run(spark, ledger, batch, ordered):
    combined = combine_batches(batch, SPEC, F.col("ord") if ordered else None)
    new, assigned = merge(ledger, combined)
    return {(r.tenant, r.TapahtumaId, r.Id): r for r in new.collect()}, assigned.collect(), new


def test_update_insert_and_absent_columns(spark):
    batch = _batch(spark, [
        ("t1", "A", {"Nimike": None, "Tyyppi": "new"}, ["Nimike", "Tyyppi"], 1),
        ("t1", "B", {"Nimike": "bb"}, ["Nimike"], 1),
        ("t1", "D", {"Nimike": "d"}, ["Nimike"], 1),
        ("t3", "E", {"Nimike": "e"}, ["Nimike"], 1),
    ])
    rows, assigned, _ = _run(spark, _ledger(spark), batch, ordered=False)
    a = rows[("t1", "A", 1)]
    assert a.Nimike is None and a.Tyyppi == "new" and a.Tuoteryhma == "SEK" and float(a.Paino) == 5
    assert rows[("t1", "B", 4)].Nimike == "bb" and rows[("t1", "B", 7)].Nimike == "bb"
    assert rows[("t1", "D", 8)].Nimike == "d"
    assert rows[("t3", "E", 1)].Nimike == "e"
    assert rows[("t2", "C", 3)].Nimike == "c"
    assert len(rows) == 6
    ids = sorted((r.tenant, r.TapahtumaId, r.inserted, r.Id) for r in assigned)
    assert ids == [("t1", "A", False, 1), ("t1", "B", False, 4), ("t1", "B", False, 7),
                   ("t1", "D", True, 8), ("t3", "E", True, 1)]


def test_replay_changes_nothing(spark):
    batch = _batch(spark, [("t1", "A", {"Nimike": "x"}, ["Nimike"], 1), ("t1", "Z", {"Nimike": "z"}, ["Nimike"], 1)])
    once, _, ledger1 = _run(spark, _ledger(spark), batch, ordered=False)
    twice, _, _ = _run(spark, ledger1, batch, ordered=False)
    assert {k: tuple(v) for k, v in once.items()} == {k: tuple(v) for k, v in twice.items()}


def test_ordered_files_last_applied_wins_per_column(spark):
    batch = _batch(spark, [
        ("t1", "A", {"Nimike": "first", "Tyyppi": "t-first"}, ["Nimike", "Tyyppi"], 1),
        ("t1", "A", {"Nimike": "second"}, ["Nimike"], 2),
        ("t1", "N", {"Nimike": "n1"}, ["Nimike"], 2),
        ("t1", "N", {"Nimike": "n0"}, ["Nimike"], 1),
    ])
    rows, _, _ = _run(spark, _ledger(spark), batch, ordered=True)
    a = rows[("t1", "A", 1)]
    assert a.Nimike == "second" and a.Tyyppi == "t-first"
    [n] = [r for (t, k, _), r in rows.items() if k == "N"]
    assert n.Nimike == "n1" and n.Id == 8


def test_many_new_keys_get_distinct_ids_above_the_maximum(spark):
    batch = _batch(spark, [("t1", f"K{i}", {"Nimike": str(i)}, ["Nimike"], 1) for i in range(500)])
    rows, assigned, _ = _run(spark, _ledger(spark), batch, ordered=False)
    new_ids = sorted(r.Id for r in assigned if r.inserted)
    assert new_ids == list(range(8, 508))


def test_columns_of_the_same_files_are_combined_together(spark):
    late = ["Nimike"]
    both = [n for n in NAMES if n not in late]
    batch = _batch(spark, [("t1", "A", {"Nimike": "first", "Tyyppi": "x"}, NAMES, 1), ("t1", "A", {"Tyyppi": None}, both, 2)])
    combined = combine_batches(batch, SPEC, F.col("ord"))
    [row] = combined.collect()
    assert (row.Nimike, row.Tyyppi, sorted(row.present)) == ("first", None, sorted(NAMES))
    # One aggregate for each set of files, not for each column; a plan names every aggregate a few times.
    [final] = [line for line in combined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert final.count("max_by(") == 2
