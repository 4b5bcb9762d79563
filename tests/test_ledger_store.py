"""Ledger snapshots: slices, columns that join or leave, and what a merge rewrites. All events are made up."""

from pyspark.sql import functions as F

from wastetrail.operators.ledger import combine_batches
from wastetrail.sinks.ledger_store import LedgerSnapshot, slices_for
from wastetrail.sources.configs import BaseColumn

STORED = "tenant string, Id bigint, TapahtumaId string, Nimike string, Viite string, Paino decimal(16,3)"
BASE = [BaseColumn(1, "k", "TapahtumaId", "string", None, 255), BaseColumn(2, "n", "Nimike", "string", None, 255),
        BaseColumn(3, "p", "Paino", "float", 3, None), BaseColumn(4, "x", "Huomautus", "string", None, 255)]
FIELDS = [("tenant", "string"), ("Id", "bigint"), ("TapahtumaId", "string"), ("Nimike", "string"),
          ("Paino", "decimal(16,3)"), ("Huomautus", "string")]


def _snapshot(spark, folder, rows=200):
    data = [("big", i, f"K{i}", "old", "ref", None) for i in range(rows)] + [("007", 5, "A", "old", "ref", None)]
    spark.createDataFrame(data, STORED).write.parquet(f"{folder}/ledger.parquet")
    found = LedgerSnapshot.of_table(spark, f"{folder}/ledger.parquet", FIELDS)
    return LedgerSnapshot(spark, found.columns, found.stored, slice_rows=30)


def _batch(spark, *rows):
    """rows: tenant, key, Nimike, Huomautus."""
    df = spark.createDataFrame([(*r, None, ["Nimike", "Huomautus"]) for r in rows],
                               "tenant string, TapahtumaId string, Nimike string, Huomautus string, "
                               "Paino decimal(16,3), present array<string>")
    return combine_batches(df, BASE, None)


def test_new_columns_are_filled_and_old_ones_stay(spark, scratch):
    before = _snapshot(spark, scratch)
    assert [n for n, _ in before.columns][-3:] == ["Viite", "Paino", "Huomautus"]
    assert {r.Huomautus for r in before.df().collect()} == {None}
    after, _ = before.merge(_batch(spark, ("007", "A", "new", "seen"), ("007", "B", "b", "x")), "TapahtumaId", f"{scratch}/1")
    rows = {(r.tenant, r.TapahtumaId): r for r in after.df().collect()}
    assert tuple(rows["007", "A"]) == ("007", 5, "A", "new", "ref", None, "seen")
    assert tuple(rows["007", "B"]) == ("007", 6, "B", "b", None, None, "x")
    assert rows["big", "K7"].Viite == "ref" and len(rows) == 202
    later = LedgerSnapshot.load(spark, f"{scratch}/1", [*FIELDS, ("Uusi", "bigint")])
    assert {r.Uusi for r in later.df(["007"]).collect()} == {None} and later.df().count() == 202


def test_one_new_event_rewrites_one_slice(spark, scratch):
    first, _ = _snapshot(spark, scratch).merge(_batch(spark, ("big", "K1", "new", None)), "TapahtumaId", f"{scratch}/1")
    assert len(first.slices) == slices_for(201, 30) == 8 and first.moved == {"big"}
    second, assigned = LedgerSnapshot.load(spark, f"{scratch}/1").merge(
        _batch(spark, ("big", "another", "new", None)), "TapahtumaId", f"{scratch}/2")
    assert [(r.inserted, r.Id) for r in assigned.collect()] == [(True, 200)]
    assert len(set(first.slices) - set(second.slices)) == 1 and len(second.slices) == 8
    assert second.df().count() == 202 and second.df().select("tenant", "Id").distinct().count() == 202


def test_slices_that_outgrow_their_size_are_dealt_anew(spark, scratch):
    small = LedgerSnapshot(spark, tuple(FIELDS), slice_rows=10)
    one, _ = small.merge(_batch(spark, ("t", "a", None, None)), "TapahtumaId", f"{scratch}/1")
    many, _ = LedgerSnapshot(spark, one.columns, None, one.moved, one.slices, 10).merge(
        _batch(spark, *[("t", f"k{i}", None, None) for i in range(60)]), "TapahtumaId", f"{scratch}/2")
    assert len(one.slices) == 1 and {s.of for s in many.slices} == {8}
    assert sum(s.rows for s in many.slices) == 61 == many.df().count()
    assert many.df().agg(F.max("Id")).first()[0] == 61
    assert small.df().count() == 0
