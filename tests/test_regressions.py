"""Cases that are easy to get wrong: stray quotes, returning keys, long numbers, near ties, tenant names."""

import csv
import io
import threading

from pyspark.sql import functions as F

from wastetrail.operators.export import _number_text
from wastetrail.operators.report import _percentage
from wastetrail.plans import files
from wastetrail.plans.workspace import persist
from wastetrail.sinks import files as named_files
from wastetrail.sources import delimited

from .deployment import csv_text, event, tenant, ts, write_deployment


def test_quotes_inside_fields_match_csv_module(spark):
    # Made-up texts with stray, unmatched and doubled quotes.
    texts = ['h;i\n1;putki 5" x\n2;y\n3;putki 6" z\n', 'h;i\n"a;b";c\n"d""e";"f\ng"\n', 'h;i\n"a"b;c\n"x"y"z";w\n',
             'h;i\n1;a"b"c\n2;"open;\nto the end', 'h;i\n;\n"";""\n', 'h;i\r\n1;"a\r\nb"\r\n2;"\r\n', 'h;i\n""a;b\n']
    df = spark.createDataFrame([(str(i), bytearray(t.encode("latin-1"))) for i, t in enumerate(texts)],
                               "path string, content binary")
    records = delimited.explode_records(delimited.parse_files(df.select("path"), df)).selectExpr(
        "path", "record", f"transform(fields, f -> {delimited.unquote_sql('f')}) AS fields")
    got = {(int(r.path), r.record): r.fields for r in records.collect()}
    expected = {(i, n): row for i, t in enumerate(texts)
                for n, row in enumerate(csv.reader(io.StringIO(t, newline=""), delimiter=";")) if n}
    assert got == expected


def test_first_record_is_no_copy_of_a_later_one(spark, scratch):
    first = csv_text([event("K1")]).splitlines()[-1]
    content = csv_text([event("K1"), event("K2"), event("K2"), event("K3")], leading=first)
    folder = write_deployment(spark, scratch, [tenant("t", [100])],
                              [("Rajapinta/t/a.csv", ts(1), content.encode("latin-1"))])
    assert sorted(r.TapahtumaId for r in files.clean_batch(spark, folder).collect()) == ["K1", "K3"]


def test_numbers_are_exported_in_full(spark):
    df = spark.createDataFrame([(0.123456789012, 12), (123456789.012345, None), (2.5, 3), (74.0, None), (1e30, None),
                                (74.0, 0)], "v double, d int")
    text = df.select(_number_text(F.col("v"), F.lit(False), F.col("d"), json=True)).collect()
    assert [r[0] for r in text] == ["0.123456789012", "123456789.012345", "2.500", "74.0",
                                    "1000000000000000000000000000000.0", "74"]


def test_decimals_are_exported_from_their_own_digits(spark):
    df = spark.sql("SELECT CAST(v AS DECIMAL(16,3)) AS v FROM VALUES ('2.50'), ('74'), ('-0.001'), ('0'), "
                   "('1234567890123.456') AS t(v)")
    text = df.select(_number_text(F.col("v"), F.lit(False), F.lit(None).cast("int"), False, "decimal(16,3)"))
    assert [r[0] for r in text.collect()] == ["2.5", "74.0", "-0.001", "0.0", "1234567890123.456"]


def test_percentage_rounds_once(spark):
    row = spark.sql("SELECT CAST(1234.49996 AS DECIMAL(28,7)) a, CAST(10000 AS DECIMAL(28,7)) b, "
                    "CAST(-0.5 AS DECIMAL(28,7)) c, CAST(1.005 AS DECIMAL(28,7)) d, CAST(100 AS DECIMAL(28,7)) e")
    got = row.select(_percentage(F.col("a"), F.col("b")), _percentage(F.col("c"), F.col("b")),
                     _percentage(F.col("d"), F.col("e"))).first()
    assert [float(x) for x in got] == [12.34, -0.01, 1.01]


def test_tenant_names_stay_text(spark, scratch):
    df = spark.createDataFrame([("007", 1), ("12", 2)], "tenant string, n int")
    assert {r.tenant for r in persist(df, f"{scratch}/t", ["tenant"]).collect()} == {"007", "12"}


def test_named_files_are_placed_several_at_a_time(spark, scratch, monkeypatch):
    both, replace = threading.Barrier(2, timeout=60), named_files.replace_file
    monkeypatch.setattr(named_files, "replace_file", lambda *a: (both.wait(), replace(*a)))
    targets = spark.createDataFrame([("a/x.csv",), ("b/y.csv",)], "target string")
    for text in ("first", "second"):  # the second delivery replaces the first
        lines = targets.select("target", F.lit(0).alias("place"), F.concat("target", F.lit(text)).alias("line"))
        named_files.write_named_files(lines, targets, f"{scratch}/{text}", f"{scratch}/store")
        for name in ("a/x.csv", "b/y.csv"):
            with open(f"{scratch}/store/{name}") as f:
                assert f.read() == f"{name}{text}\n"


def test_many_short_files_take_several_tasks_and_few_calls_each(spark, scratch, monkeypatch):
    client, replace = spark.sparkContext._gateway._gateway_client, named_files.replace_file
    send, calls, tasks = client.send_command, [], set()

    def noted(*a):
        tasks.add(str(a[-2]).rsplit("/part-", 1)[1][:5])  # the part file's number is that of its task
        replace(*a)

    monkeypatch.setattr(named_files, "replace_file", noted)
    monkeypatch.setattr(client, "send_command", lambda *a, **k: (calls.append(1), send(*a, **k))[1])
    taken = []
    for n in (1, 101):
        targets = spark.range(n).select(F.format_string("%d/%d.csv", F.lit(n), "id").alias("target"))
        lines = targets.select("target", F.lit(0).alias("place"), F.lit("short").alias("line"))
        before = len(calls)
        named_files.write_named_files(lines, targets, f"{scratch}/{n}", f"{scratch}/store")
        taken.append(len(calls) - before)
    assert len(tasks) > 1
    assert taken[1] - taken[0] < 25 * 100
