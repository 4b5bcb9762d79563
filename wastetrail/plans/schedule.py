"""Replay the daily job as event files arrived: what each day's run found, merged and archived.

A run takes each tenant's newest file. A success is archived, so the next run takes the one below it; any other
file is taken again every day until a newer one arrives. Whether a file succeeds depends on the file alone, so
all files are cleaned once, and the days are then played for each tenant on its file names, times and outcomes.
The files that were merged go into the ledger in one merge, in the order of their runs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.operators.ledger import conform
from wastetrail.plans.backlog import Backlog, deliver, inserted_rows, merge_files
from wastetrail.plans.daily import SUCCESS, RunContext
from wastetrail.plans.workspace import persist

RUN_HOUR = 4  # UTC
PLAYED = ("tenant string, path string, attempts int, first_run int, archived_run int, stuck_since int, "
          "last_success int")


def play_days(files: pd.DataFrame) -> pd.DataFrame:
    """Play one tenant's days. ``files``: tenant, path, at (time), run (day of the first run that sees it), good.

    attempts: runs that took the file; for the one that is still taken when nothing else happens any more,
    only those before ``stuck_since``. last_success: the day of the tenant's last success, if any.
    """
    files = files.sort_values(["run", "at", "path"], ignore_index=True)
    days = [*files["run"].drop_duplicates(), None]
    found = {p: [0, None, None, None] for p in files["path"]}
    waiting, last = [], None
    for day, until in zip(days, days[1:]):
        waiting += files.loc[files["run"] == day, ["path", "good"]].itertuples(index=False, name=None)
        while waiting and (until is None or day < until):
            path, good = waiting[-1]
            seen = found[path]
            seen[1] = day if seen[1] is None else seen[1]
            if good:
                seen[0], seen[2], last = seen[0] + 1, day, day
                waiting.pop()
                day += 1
            elif until is None:
                seen[3] = day
                break
            else:
                seen[0] += until - day
                break
    rows = [(files["tenant"].iloc[0], p, *seen, last) for p, seen in found.items()]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PLAYED.split(", ")]).astype(
        {c: "Int32" for c in ("attempts", "first_run", "archived_run", "stuck_since", "last_success")})


def replay_daily_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that took each pending file, the day it was archived, and what it merged and inserted.

    A run takes place every day at 04:00 UTC. The replay ends with the first run that sees all files and in
    which no tenant succeeds.
    """
    ctx = RunContext(spark, base_dir)
    d, backlog = ctx.d, Backlog(ctx)
    # Days since 1970 on which a run first sees the file: that day's at 04:00, or else the next one's.
    run = F.ceil((F.unix_micros("modification_time") / 1_000_000 - RUN_HOUR * 3600) / 86400).cast("int")
    files = backlog.walk.select("tenant", "path", "conforms", (F.col("outcome") == SUCCESS).alias("good")).join(
        backlog.files.select("path", F.col("modification_time").alias("at"), run.alias("run")), "path")
    played = persist(files.select("tenant", "path", F.unix_micros("at").alias("at"), "run", "good")
                     .groupBy("tenant").applyInPandas(play_days, PLAYED), ctx.sub("played"))
    # The last run: all files have arrived, and the day after the last success of all tenants has come.
    end = max(files.agg(F.max("run")).first()[0] or 0,
              (played.agg(F.max("last_success")).first()[0] or -1) + 1)
    attempts = F.col("attempts") + F.coalesce(F.lit(end + 1) - F.col("stuck_since"), F.lit(0))

    merging = files.where("conforms").join(played.where("first_run IS NOT NULL"), ["tenant", "path"]).select(
        "tenant", "path", F.col("first_run").alias("day"))
    merging = persist(merging, ctx.sub("merging"))
    before = ctx.stored_ledger()
    ledger = merge_files(ctx, backlog.plan, merging, before, F.col("day"))
    deliver(ctx, backlog.plan, ledger, played.where("archived_run IS NOT NULL").select("tenant", "path"))
    rows = conform(backlog.plan.clean_rows(require_conform=True), d.base, d.names.key, d.names.date)
    rows = rows.join(merging.select("path", "day"), "path").where(~F.col(d.names.weight).eqNullSafe(0))
    counts = inserted_rows(rows, before.df(), F.col("day"), d.names.key)
    return played.join(counts, ["tenant", "path"], "left").select(
        "tenant", "path", attempts.cast("int").alias("attempts"),
        F.date_from_unix_date("archived_run").alias("archived_on"),
        F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))
