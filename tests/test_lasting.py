"""What runs leave for the next one, and audits of what they change; all tenants and events are made up."""

from decimal import Decimal

import pytest

from wastetrail.plans import audits, daily
from wastetrail.sinks.archive import apply_moves
from wastetrail.sinks.lasting import STATE_CONF, LastingState

from .deployment import csv_text, event, stored, tenant, ts, write_deployment


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    new = csv_text([event("K1", TAPPaino="2", TAPNimi="Ω€ΩÄ"), event("K2", TAPPaino="3")])
    old = csv_text([event("K1", TAPPaino="9"), event("K3", TAPPaino="4")])
    history = csv_text([event("K1", TAPPaino="7"), event("K8", TAPPaino="1")])
    return write_deployment(
        spark, str(tmp_path_factory.mktemp("lasting")), [tenant("007", [100], encoding="ISO-8859-1"), tenant("12", [100])],
        [("Rajapinta/007/new.csv", ts(10), new.encode("utf-8")), ("Rajapinta/007/old.csv", ts(9), old.encode()),
         ("Rajapinta/007/history/h.csv", ts(1), history.encode())],
        [stored("007", 4, "K1", Paino=1, Tuoteryhma="SEK", Materiaalihyotyaste=50, Energiahyotyaste=40),
         stored("007", 6, "K9", Paino=1), stored("12", 1, "X", Paino=1)])


@pytest.fixture()
def state(spark, tmp_path):
    spark.conf.set(STATE_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(STATE_CONF)


def _ledger(spark):
    rows = LastingState.configured(spark).ledger().df().collect()
    return {(r.tenant, r.TapahtumaId): (r.Id, float(r.Paino)) for r in rows}


def test_daily_runs_build_on_each_other(spark, deployment, state):
    taken = lambda: {r.tenant: (r.outcome, r.path) for r in daily.daily_run(spark, deployment).collect()}
    assert taken()["007"] == ("success", "Rajapinta/007/new.csv")
    first = _ledger(spark)
    assert first[("007", "K1")] == (4, 2.0) and first[("007", "K2")] == (7, 3.0) and first[("12", "X")] == (1, 1.0)
    # A later run that failed between its ledger and its archive log.
    failed = LastingState.configured(spark)
    failed.ledger().save(f"{failed.folder}/{failed.number}/ledger")
    assert _ledger(spark) == first
    assert taken()["007"] == ("success", "Rajapinta/007/old.csv")
    second = _ledger(spark)
    assert second[("007", "K1")] == (4, 9.0) and second[("007", "K3")] == (8, 4.0) and ("007", "K2") in second
    assert taken()["007"] == ("no data", None)
    assert _ledger(spark) == second


def test_a_file_delivered_again_is_pending_again(spark):
    landing = spark.createDataFrame([("a.csv", ts(2)), ("b.csv", ts(2))], "path string, modificationTime timestamp")
    moves = spark.createDataFrame([("a.csv", "history/a.csv", ts(1)), ("b.csv", "history/b.csv", ts(2))],
                                  "source string, target string, modificationTime timestamp")
    assert {r.path for r in apply_moves(landing, moves).collect()} == {"a.csv", "history/b.csv"}


def test_restore_rehearsal(spark, deployment):
    got = {(r.tenant, r.TapahtumaId): r for r in audits.restore_rehearsal(spark, deployment).collect()}
    assert {k: (r.Id, r.effect) for k, r in got.items()} == {
        ("007", "K1"): (4, "changed"), ("007", "K8"): (None, "added"), ("007", "K9"): (6, "lost"),
        ("12", "X"): (1, "lost")}
    changed = got[("007", "K1")].columns
    assert "Paino" in changed and "Tuoteryhma" not in changed and got[("007", "K8")].columns == []


def test_report_change_audit(spark, deployment):
    rows = audits.report_change_audit(spark, deployment).collect()
    assert len(rows) == 14 and {r.tenant for r in rows} == {"007"}
    assert all(r.before + r.inserted + r.corrected == r.after for r in rows)
    [one] = [r for r in rows if r.figure == "recovery" and not r.hazardous]
    assert (one.before, one.inserted, one.corrected) == (Decimal("0.9"), Decimal("2.7"), Decimal("0.9"))


def test_export_encoding_losses(spark, deployment, tmp_path):
    text = csv_text([event("K1", TAPNimi="€?Ä€"), event("K2", TAPNimi="\x85")]).encode("cp1252", errors="replace")
    folder = write_deployment(spark, str(tmp_path), [tenant("a", [100], encoding="windows-1252"), tenant("b", [100])],
                              [("Rajapinta/a/f.csv", ts(2), text), ("Rajapinta/b/f.csv", ts(2), text)])
    got = [tuple(r) for r in audits.export_encoding_losses(spark, folder).collect()]
    # Files are read as ISO-8859-1, so the byte of '€' arrives as U+0080, which windows-1252 cannot hold.
    assert got == [("a", "Rajapinta/a/f.csv", "\x80", 2)]
