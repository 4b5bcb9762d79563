"""The delimited parser against Python's csv module, on stored files and on made-up odd files."""

import csv
import io

from pyspark.sql import functions as F

from wastetrail.plans import files
from wastetrail.sources import delimited, landing

from .deployment import SOURCES, csv_text, event, tenant, ts, write_deployment


def python_records(content: bytes):
    """Header and records as the csv module reads them, without lines of only blanks and tabs."""
    rows = list(csv.reader(io.StringIO(content.decode("latin-1"), newline=""), delimiter=";", quotechar='"'))
    rows = [r for r in rows if r and (len(r) > 1 or r[0] == "" or r[0].strip(" \t"))]
    return (rows[0], rows[1:]) if rows else ([], [])


def expected_rows(path, content):
    header, records = python_records(content)
    out = []
    for i, rec in enumerate(records, start=1):
        fields = {}
        for j, name in enumerate(header):
            if name not in fields:
                fields[name] = rec[j] if j < len(rec) else None
        out.append((path, i, len(rec), tuple(sorted(fields.items()))))
    return out


def spark_rows(df):
    return sorted((r.path, r.record, r.n_fields, tuple(sorted(r.fields.items()))) for r in df.collect())


def test_matches_csv_module_on_stored_files(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lf = spark.read.parquet(f"{base}/landing_files.parquet")
    tc = spark.read.parquet(f"{base}/tenant_configs.parquet")
    pending = landing.pending_files(lf, tc)
    got = spark_rows(delimited.read_delimited(pending, lf))
    paths = [r.path for r in pending.collect()]
    contents = {r.path: bytes(r.content) for r in lf.where(F.col("path").isin(paths)).collect()}
    expected = sorted(x for p, c in contents.items() for x in expected_rows(p, c))
    assert got == expected


def test_odd_files(spark, scratch):
    # Made-up file contents exercising quoting, line ends, a byte-order mark and ragged rows.
    quoted = csv_text([event("K1", PARDName1='Talo; "A"', TAPNimi="two\nlines"), event("K2")])
    crlf = csv_text([event("K3"), event("K4")], newline="\r\n")[:-2]
    bom = b"\xef\xbb\xbf" + csv_text([event("K5")]).encode("utf-8")
    ragged = ";".join(SOURCES) + "\n-\nK6;a;b\n" + "K7;" + ";".join(["x"] * 30) + "\n"
    repeated = ";".join(SOURCES + ["TAPNimi"]) + "\n-\n" + ";".join(["v"] * 24 + ["second"]) + "\n\n"
    files = [("Rajapinta/t/quoted.csv", quoted.encode("latin-1")), ("Rajapinta/t/crlf.csv", crlf.encode("latin-1")),
             ("Rajapinta/t/bom.csv", bom), ("Rajapinta/t/ragged.csv", ragged.encode("latin-1")),
             ("Rajapinta/t/repeated.csv", repeated.encode("latin-1"))]
    folder = write_deployment(spark, scratch, [tenant("t", [100])],
                              [(p, ts(i + 1), c) for i, (p, c) in enumerate(files)])
    lf = spark.read.parquet(f"{folder}/landing_files.parquet")
    tc = spark.read.parquet(f"{folder}/tenant_configs.parquet")
    got = spark_rows(delimited.read_delimited(landing.pending_files(lf, tc), lf))
    expected = sorted(x for p, c in files for x in expected_rows(p, c))
    assert got == expected
    by_path = {}
    for path, record, n, fields in got:
        by_path.setdefault(path, []).append((record, n, dict(fields)))
    assert dict(by_path["Rajapinta/t/quoted.csv"][1][2])["TAPNimi"] == "two\nlines"
    assert by_path["Rajapinta/t/quoted.csv"][1][2]["PARDName1"] == 'Talo; "A"'
    assert len(by_path["Rajapinta/t/crlf.csv"]) == 3
    assert "ï»¿TAPWeightGuid" in by_path["Rajapinta/t/bom.csv"][0][2]
    assert [n for _, n, _ in by_path["Rajapinta/t/ragged.csv"]] == [1, 3, 31]
    assert by_path["Rajapinta/t/repeated.csv"][1][2]["TAPNimi"] == "v"
    assert [n for _, n, _ in by_path["Rajapinta/t/repeated.csv"]] == [1, 25]


def test_blank_lines_change_nothing(spark, scratch):
    # Made-up file, once with blank lines before the header, after it, between events and at the end.
    lines = csv_text([event("K1", TAPNimi="two\n\nlines"), event("K2", TAPNimi='""')]).split("\n")
    blank = "\n".join(["", " \t", lines[0], "", *lines[1:5], "\t", *lines[5:], " ", "", ""])
    folder = write_deployment(spark, scratch, [tenant("a", [100]), tenant("b", [100])],
                              [("Rajapinta/a/f.csv", ts(1), "\n".join(lines).encode()),
                               ("Rajapinta/b/f.csv", ts(1), blank.replace("\n", "\r\n").encode())])
    for job in (files.read_delimited, files.clean_batch):
        rows = {"a": [], "b": []}
        for r in job(spark, folder).collect():
            values = str({k: v for k, v in r.asDict().items() if k not in ("path", "tenant")})
            rows[r.path.split("/")[1]].append(values.replace("\\r", ""))
        assert sorted(rows["a"]) == sorted(rows["b"]) and len(rows["a"]) >= 2
