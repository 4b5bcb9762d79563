"""Whole jobs on a small made-up deployment: outcomes, outputs, backlog walks and the stream."""

import json

import pytest
from pyspark.sql import functions as F

from wastetrail.plans import daily
from wastetrail.sinks.archive import apply_moves
from wastetrail.sinks.files import unique_targets

from .deployment import SOURCES, csv_text, event, stored, tenant, ts, write_deployment


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    # Everything below is invented for the test: tenants, keys, companies and weights.
    folder = str(tmp_path_factory.mktemp("deployment"))
    tenants = [
        tenant("alpha", [100], fmt="CSV", encoding="windows-1252"),
        tenant("beta", [200], fmt="json", exclude=["Hinta", "Unknown"],
               extras=[{"source": "TAPMaara", "name": "Maara", "dtype": "int", "decimals": None}]),
        tenant("gamma", [300], enabled=False),
        tenant("delta", [400], fmt="xml"),
        tenant("eps", [500]),
        tenant("zeta", [600]),
    ]
    a_new = csv_text([event("A1", TAPNimi="Jäte € 5", TAPPaino="1,5"),
                      event("A2", PARDName1='Piha; "B"', TAPNimi="rivi\nkaksi", TAPPaino="0"),
                      event("A3", TAPPaino="2,25", TAPHinta="74")], leading="---")
    a_mid = csv_text([event("A1", TAPPaino="9"), event("A4", TAPPaino="4")])
    a_old = csv_text([event("A4", TAPPaino="4,4", TAPKlo="830")])
    b_new = csv_text([event("B1", PARConcern="200", TAPMaara="3,0", TAPPaino="2,5", TAPHinta="5"),
                      event("B2", PARConcern="200", TAPMaara="2", TAPPaino="1")])
    d_new = csv_text([event("D1", PARConcern="400")])
    z_new = csv_text([event("Z1", PARConcern="999")])
    files = [
        ("Rajapinta/alpha/a_new.csv", ts(10), a_new.encode("cp1252")),
        ("Rajapinta/alpha/a_mid.CSV", ts(9), a_mid.encode("latin-1")),
        ("Rajapinta/alpha/a_old.csv", ts(8), a_old.encode("latin-1")),
        ("Rajapinta/alpha/history/h.csv", ts(1), csv_text([event("H1")]).encode("latin-1")),
        ("Rajapinta/alpha/notes.txt", ts(11), b"made-up note"),
        ("Rajapinta/beta/b_new.csv", ts(10), b_new.encode("utf-8")),
        ("Rajapinta/gamma/g.csv", ts(10), csv_text([event("G1", PARConcern="300")]).encode()),
        ("Rajapinta/delta/d.csv", ts(10), d_new.encode()),
        ("Rajapinta/zeta/z.csv", ts(10), z_new.encode()),
    ]
    ledger = [stored("alpha", 5, "A1", Paino=7, Nimike="stored"), stored("alpha", 9, "A9", Paino=1),
              stored("beta", 2, "B1", Paino=3)]
    return write_deployment(spark, folder, tenants, files, ledger)


@pytest.fixture(scope="module")
def first_pass(spark, deployment):
    return daily.run_pass(spark, deployment)


def test_outcomes(first_pass):
    got = {r.tenant: (r.outcome, r.clean_rows, r.merged_rows) for r in first_pass.outcomes.collect()}
    assert got == {"alpha": ("success", 3, 2), "beta": ("success", 2, 2), "gamma": ("disabled", 0, 0),
                   "delta": ("failed", 1, 1), "eps": ("no data", 0, 0), "zeta": ("failed", 0, 0)}


def test_merged_ledger(first_pass):
    rows = {(r.tenant, r.TapahtumaId): r for r in first_pass.ledger.collect()}
    assert float(rows[("alpha", "A1")].Paino) == 1.5 and rows[("alpha", "A1")].Id == 5
    assert ("alpha", "A2") not in rows
    assert rows[("alpha", "A3")].Id == 10
    assert rows[("delta", "D1")].Id == 1
    assert float(rows[("beta", "B1")].Maara) == 3 and rows[("beta", "B1")].Id == 2
    assert len(rows) == 6


def test_exports_and_report(spark, first_pass):
    objects = {r.record: r.object for r in first_pass.json_export().collect()}
    first = json.loads(objects[2])
    assert "Hinta" not in first and list(first)[-1] == "Maara" and first["Maara"] == 3
    assert '"Paino":2.500' in objects[2] and '"Viite":null' in objects[2]
    lines = sorted((r.line_no, r.line) for r in first_pass.csv_export().collect())
    assert lines[0][1].startswith("TapahtumaId;Asiakasryhma")
    assert lines[1][1].split(";")[8] == "Jäte ? 5"
    assert '"Piha; ""B"""' in lines[2][1] and '"rivi\nkaksi"' in lines[2][1]
    assert lines[3][1].split(";")[11] == "74.0" and lines[3][1].split(";")[13] == "2.25"
    exports = {r.tenant: r.file.removeprefix("file:") for r in first_pass.export_files.collect()}
    raw = open(exports["alpha"], "rb").read()
    assert "Jäte ? 5".encode("cp1252") in raw and b"\r\n" not in raw
    reports = {r.target: r.file.removeprefix("file:") for r in first_pass.report_files.collect()}
    report = json.loads(open(reports["alpha/esrs_report.json"], encoding="utf-8").read())
    assert report["unit"] == "tonnes"
    moved = {r.tenant: r.target for r in first_pass.archived.collect()}
    assert moved == {"alpha": "Rajapinta/alpha/history/a_new.csv", "beta": "Rajapinta/beta/history/b_new.csv"}


def _content(df):
    return sorted(tuple(str(x) for x in r[:1] + r[2:]) for r in df.collect())


def test_archived_files_are_no_longer_pending(spark, first_pass):
    listing = apply_moves(first_pass.ctx.d.landing_files, first_pass.archived)
    paths = {r.path for r in listing.select("path").collect()}
    assert "Rajapinta/alpha/history/a_new.csv" in paths and "Rajapinta/alpha/a_new.csv" not in paths
    assert "Rajapinta/alpha/history/h.csv" in paths
    assert listing.where(F.col("path").endswith("a_new.csv")).count() == 1


def test_written_csv_reads_back_as_rendered(spark, deployment):
    back = {(r.tenant, r.line_no): r.line for r in daily.export_csv(spark, deployment).collect()}
    p = daily.run_pass(spark, deployment, write=False)
    rendered = {(r.tenant, r.line_no): r.line for r in p.csv_export().collect()}
    assert back == rendered and len(back) == 4


def test_exports_return_with_any_workspace_address(spark, deployment, tmp_path):
    spark.conf.set("spark.wastetrail.workspace", f"file://{tmp_path}")
    try:
        assert {r.tenant for r in daily.export_report(spark, deployment).collect()} == {"alpha", "beta"}
        assert daily.export_csv(spark, deployment).count() == 4
        assert [len(json.loads(r.document)) for r in daily.export_json_array(spark, deployment).collect()] == [2]
    finally:
        spark.conf.unset("spark.wastetrail.workspace")


def test_exports_never_share_a_file(spark):
    files = spark.createDataFrame([("b", "x/a.csv"), ("a", "x/a.csv"), ("c", "x/a.json"), ("d", "x.y/a"), ("e", "x.y/a")],
                                  "tenant string, name string")
    got = {r.tenant: r.target for r in unique_targets(files, F.col("name"), "tenant").collect()}
    assert got == {"a": "x/a.csv", "b": "x/a_2.csv", "c": "x/a.json", "d": "x.y/a", "e": "x.y/a_2"}


def test_snapshot_rewrites_only_touched_tenants(spark, first_pass):
    after = first_pass.snapshot
    assert after.moved == {s.tenant for s in after.slices} == {"alpha", "beta", "delta"}
    for s in after.slices:
        assert {r.tenant for r in spark.read.parquet(s.location).collect()} == {s.tenant}


def test_case_variant_keys(spark, tmp_path):
    # Made-up keys: one arriving in lower case although it is stored in upper case.
    from wastetrail.plans import files

    folder = write_deployment(
        spark, str(tmp_path), [tenant("alpha", [100])],
        [("Rajapinta/alpha/f.csv", ts(2), csv_text([event("abc-1"), event("XYZ-2")]).encode())],
        [stored("alpha", 1, "ABC-1", Paino=1), stored("alpha", 2, "XYZ-2", Paino=1)])
    got = [tuple(r) for r in files.case_variant_keys(spark, folder).collect()]
    assert got == [("alpha", "abc-1", "Rajapinta/alpha/f.csv", "ABC-1", 1)]


def test_findings_of_a_file_without_group_or_key_column(spark, tmp_path):
    # Made-up file whose header lacks the group-number and key columns.
    from wastetrail.plans import files

    header = [h for h in SOURCES if h not in ("PARConcern", "TAPWeightGuid")]
    folder = write_deployment(
        spark, str(tmp_path), [tenant("alpha", [100])],
        [("Rajapinta/alpha/f.csv", ts(2), csv_text([event("K1")], header=header).encode())])
    got = {(r.finding, r.column): (r.severity, r.records) for r in files.validate_batch(spark, folder).collect()}
    assert got[("group", None)] == ("error", None)
    assert got[("missing key", None)] == ("error", None)
    assert got[("missing column", "PARConcern")] == ("warning", None)
    assert got[("missing column", "TAPWeightGuid")] == ("warning", None)
    assert got[("empty", None)] == ("error", 1)


def test_quarantine_and_reconcile_on_a_ragged_file(spark, tmp_path):
    # Made-up file: blank throw-away row, a valid event, a short row, a long row, a repeated key.
    from wastetrail.plans import files

    good = csv_text([event("K1"), event("K2"), event("K2")]).rstrip("\n").split("\n")
    text = "\n".join(good[:2] + [good[2], "K3;x", good[3] + ";extra", good[4]]) + "\n"
    folder = write_deployment(spark, str(tmp_path), [tenant("alpha", [100])],
                              [("Rajapinta/alpha/f.csv", ts(2), text.encode())])
    got = sorted(tuple(r) for r in files.quarantine_malformed_rows(spark, folder).collect())
    assert got == [("Rajapinta/alpha/f.csv", 1, 1, 24, "short"), ("Rajapinta/alpha/f.csv", 3, 2, 24, "short"),
                   ("Rajapinta/alpha/f.csv", 4, 25, 24, "long")]
    [counts] = files.reconcile_row_counts(spark, folder).collect()
    assert (counts.records, counts.empty_keys, counts.duplicated_rows, counts.duplicated_keys) == (5, 0, 2, 1)
    assert counts.clean_rows == 2 and counts.balanced
    findings = {(r.finding, r.column) for r in files.validate_batch(spark, folder).collect()}
    assert ("ragged", None) in findings
