"""The replayed schedule against repeated daily runs, on made-up tenants, files and events."""

import datetime as dt

import pandas as pd

from wastetrail.plans import schedule
from wastetrail.plans.daily import RunContext, TenantPass

from .deployment import csv_text, event, stored, tenant, ts, write_deployment


def test_days_of_one_tenant():
    files = pd.DataFrame([("t", "a", 1, 10, True), ("t", "b", 2, 10, True), ("t", "bad", 3, 12, False),
                          ("t", "c", 4, 15, True), ("t", "d", 5, 15, True), ("t", "old", 0, 3, False)],
                         columns=["tenant", "path", "at", "run", "good"])
    got = {r.path: (r.attempts, r.first_run, r.archived_run, r.stuck_since) for r in
           schedule.play_days(files).astype(object).where(lambda x: x.notna(), None).itertuples()}
    assert got == {"old": (7, 3, None, None), "b": (1, 10, 10, None), "a": (1, 11, 11, None), "bad": (3, 12, None, 17),
                   "d": (1, 15, 15, None), "c": (1, 16, 16, None)}


def test_replay_equals_runs_day_by_day(spark, scratch):
    good = lambda *keys: csv_text([event(k) for k in keys]).encode()
    files = [("Rajapinta/a/1.csv", ts(1, 3), good("K1", "K2")), ("Rajapinta/a/2.csv", ts(1, 4), good("K2", "K3")),
             ("Rajapinta/a/bad.csv", ts(2, 5), csv_text([event("K9", TAPPaino="x")]).encode()),
             ("Rajapinta/a/3.csv", ts(6), good("K3", "K4")), ("Rajapinta/b/1.csv", ts(3), good("K1")),
             ("Rajapinta/b/2.csv", ts(3, 1), good("K1", "K5")), ("Rajapinta/c/off.csv", ts(9), good("K1"))]
    folder = write_deployment(spark, scratch, [tenant("a", [100]), tenant("b", [100], fmt="xml"),
                                               tenant("c", [100], enabled=False)], files, [stored("a", 1, "K1")])
    ctx = RunContext(spark, folder)
    ledger, moves, expected = ctx.stored_ledger(), None, {}
    for day in range(1, 7):
        now = dt.datetime(2025, 1, day, 4)
        arrived = spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in files if t <= now],
                                        ctx.d.landing_files.schema)
        ctx.d.tables.given["landing_files"] = arrived
        run = TenantPass(ctx, ledger, moves).evaluate()
        known = {(r.tenant, r.TapahtumaId) for r in ledger.df().collect()}
        ledger = run.snapshot
        done = spark.createDataFrame(run.moves().collect(), run.moves().schema)
        moves = done if moves is None else moves.unionByName(done)
        for r in run.outcomes.where("path IS NOT NULL AND outcome != 'disabled'").collect():
            row = expected.setdefault((r.tenant, r.path), [0, None, 0, 0])
            row[0] += 1
            row[1] = now.date() if r.outcome == "success" else None
            row[2] = r.merged_rows
            row[3] += sum((r.tenant, k.TapahtumaId) not in known for k in run.merge_rows.where(
                run.merge_rows.path == r.path).collect())
    # The seventh day is the first without a success after all files arrived; nothing changes any more.
    for key in (("a", "Rajapinta/a/bad.csv"), ("b", "Rajapinta/b/2.csv")):
        expected[key][0] += 1
    got = {(r.tenant, r.path): [r.attempts, r.archived_on, r.merged_rows, r.inserted]
           for r in schedule.replay_daily_schedule(spark, folder).collect()}
    assert got.pop(("b", "Rajapinta/b/1.csv")) == [0, None, 0, 0]
    assert got == expected
