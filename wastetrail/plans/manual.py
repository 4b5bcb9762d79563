"""Manual run requests, served one at a time in request order.

Each tenant's outcome depends only on how many runs it had before: its walk of
pending files (``Backlog``) gives the number of runs that succeed before its
first non-success and the outcome it keeps from then on. Files below that are
never taken, so they are not cleaned. Which runs take place
depends in turn on failures, since a request ends at its first. All requests
are therefore served at once, as if all their runs took place; runs after a
failure are then left out and the requests served again, until no run changes.
The files that runs consume are merged in one ordered merge, as the requests
would have merged them one by one; successful files then get their reports,
exports and archive moves, as in the daily job.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastetrail.operators.ledger import conform
from wastetrail.plans.backlog import Backlog, deliver, inserted_rows, merge_files
from wastetrail.plans.daily import DISABLED, FAILED, NO_DATA, SUCCESS, DailyJob, RunContext
from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sinks.archive import apply_moves
from wastetrail.sinks.lasting import LastingState
from wastetrail.sources import configs, landing
from wastetrail.sources.tables import read_table

# Answers of a manual run, per tenant outcome.
RESPONSES = {
    DISABLED: "Customer is not enabled.",
    NO_DATA: "No data in source container.",
    SUCCESS: "success",
    FAILED: "Ajo epäonnistui",
}


def serve_requests(runs: DataFrame, folder: str) -> DataFrame:
    """Serve the runs of all requests: those that take place, with ``outcome`` and ``rank``, the tenant's file then.

    ``runs``: seq (a struct that orders runs, the request before the run), request_id, run, tenant, enabled,
    successes (runs of the tenant that succeed before its walk stops) and stop (the outcome from then on). A run's
    outcome rests on earlier runs alone, so every pass settles at least the first request that was not right yet.
    """
    earlier = Window.partitionBy("tenant").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    request = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    used = F.least(F.coalesce(F.count_if("takes_place").over(earlier), F.lit(0)), F.col("successes"))
    outcome = (F.when(~F.col("enabled"), DISABLED)
               .when(F.col("rank") <= F.col("successes"), SUCCESS).otherwise(F.col("stop")))
    served = runs.withColumn("takes_place", F.lit(True))
    for step in count(1):
        served = served.withColumn("rank", (used + 1).cast("int")).withColumn("outcome", outcome)
        reached = F.coalesce(F.count_if(F.col("outcome") == FAILED).over(request), F.lit(0)) == 0
        served = persist(served.withColumn("reached", reached), f"{folder}/{step}")
        settled = served.where("reached != takes_place").isEmpty()
        served = served.withColumn("takes_place", F.col("reached")).drop("reached")
        if settled:
            return served.where("takes_place").drop("takes_place")


class ManualJob:
    """All manual run requests, served on the ledger and archive that the last run left.

    As for the daily job, that is the lasting state if one is set, else the stored ledger.
    """

    def __init__(self, spark: SparkSession, base_dir: str, state: LastingState | None = None):
        self.state = state or LastingState.configured(spark)
        self.earlier = self.state.moves() if self.state else None
        listing = apply_moves(read_table(spark, base_dir, "landing_files"), self.earlier)
        self.ctx = RunContext(spark, base_dir, given={"landing_files": listing})
        last = self.state.ledger(self.ctx.ledger_fields()) if self.state else None
        self.before = self.ledger = last or self.ctx.stored_ledger()

    def _runs(self) -> DataFrame:
        """Every run that the requests ask for, with what its tenant's pending files allow (see ``serve_requests``)."""
        d = self.ctx.d
        requests = d.tables.run_requests
        walks = self.backlog.walk.groupBy("tenant").agg(
            F.coalesce(F.min("stop_rank") - 1, F.count(F.lit(1))).alias("successes"),
            F.max(F.when(F.col("rank") == F.col("stop_rank"), F.col("outcome"))).alias("stop"))
        tenants = self.ctx.tenants.select(F.col("name").alias("tenant"), "enabled").join(walks, "tenant", "left")
        return (configs.resolve_manual_requests(requests, d.tenant_configs)
                .join(requests.select("request_id", "requested_at"), "request_id").join(tenants, "tenant", "left")
                .select(F.struct("requested_at", "request_id", "run").alias("seq"), "request_id", "run", "tenant",
                        "status", "enabled", F.coalesce("successes", F.lit(0)).alias("successes"),
                        F.coalesce("stop", F.lit(NO_DATA)).alias("stop")))

    def run(self) -> "ManualJob":
        ctx = self.ctx
        self.backlog = Backlog(ctx, walked_only=True)
        runs = persist(self._runs(), ctx.sub("runs"))
        served = serve_requests(runs.where("tenant IS NOT NULL"), ctx.sub("served"))
        response = F.create_map(*[F.lit(x) for pair in RESPONSES.items() for x in pair])[F.col("outcome")]
        rejected = runs.where("tenant IS NULL").select("request_id", "run", "tenant", "status", "seq")
        self.answers = served.withColumn("response", response).select(
            "request_id", "run", "tenant", "response", "status", "seq", "outcome", "rank").unionByName(
            rejected, allowMissingColumns=True)
        used = served.where(F.col("outcome").isin(SUCCESS, FAILED)).select("tenant", "rank", "seq")
        files = self.backlog.walk.join(used, ["tenant", "rank"]).where(F.col("conforms"))
        self.merged = persist(files.groupBy("path", "tenant", "outcome").agg(F.min("seq").alias("seq")), ctx.sub("merged"))
        if not self.merged.isEmpty():
            self.ledger = merge_files(ctx, self.backlog.plan, self.merged.select("path", "seq"), self.before, F.col("seq"))
            moves = deliver(ctx, self.backlog.plan, self.ledger,
                            self.merged.where(F.col("outcome") == SUCCESS).select("tenant", "path"))
            if self.state:
                self.state.save(self.ledger, moves if self.earlier is None else moves.unionByName(self.earlier))
        return self

    def details(self) -> DataFrame:
        """Per answered tenant of a request: outcome, the file found, rows merged and keys that were new."""
        d = self.ctx.d
        rows = conform(self.backlog.plan.clean_rows(require_conform=True), d.base, d.names.key, d.names.date)
        rows = rows.join(self.merged.select("path", "seq"), "path").where(~F.col(d.names.weight).eqNullSafe(0))
        counts = inserted_rows(rows, self.before.df(), F.col("seq"), d.names.key).join(
            self.merged.select("path", F.col("seq").alias("first_seq")), "path").drop("tenant")
        found = landing.pending_files(d.landing_files, d.tenant_configs).select("tenant", "rank", "path")
        inserted = F.when(F.col("seq") == F.col("first_seq"), F.col("inserted"))  # a later run finds the keys stored
        return (self.answers.where("tenant IS NOT NULL").join(found, ["tenant", "rank"], "left").join(counts, "path", "left")
                .select("request_id", "tenant", "outcome", "path",
                        F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"),
                        F.coalesce(inserted, F.lit(0)).cast("long").alias("inserted")))


def manual_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every manual run request in time order; successes write what the daily job writes."""
    return ManualJob(spark, base_dir).run().answers.select("request_id", "run", "tenant", "response", "status")


def manual_run_between_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily job, the manual requests and the daily job again, each on what the one before left.

    One row per stage (1 to 3), request (stage 2 only) and tenant: outcome, path, merged_rows and inserted,
    the merged rows whose key the tenant's ledger lacked before.
    """
    folder = new_folder(spark, "lasting")

    def daily_stage(stage: int) -> DataFrame:
        job = DailyJob(spark, base_dir, LastingState(spark, folder)).run()
        new = job.first.assigned.where("inserted").groupBy("tenant").agg(F.count(F.lit(1)).alias("inserted"))
        return job.summary().join(new, "tenant", "left").select(
            F.lit(stage).alias("stage"), F.lit(None).cast("bigint").alias("request_id"), "tenant", "outcome", "path",
            "merged_rows", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))

    first = daily_stage(1)
    manual = ManualJob(spark, base_dir, LastingState(spark, folder)).run().details()
    return first.unionByName(manual.withColumn("stage", F.lit(2))).unionByName(daily_stage(3))
