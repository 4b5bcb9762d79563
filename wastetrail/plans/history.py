"""Audit trails rebuilt from event files: the versions of every event, and the reports that tenants were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastetrail.operators import history
from wastetrail.operators.batch import BatchPlan
from wastetrail.operators.ledger import conform, ledger_columns
from wastetrail.plans.daily import RunContext
from wastetrail.plans.workspace import persist
from wastetrail.sources import landing


def _arriving(ctx: RunContext) -> DataFrame:
    """The pending files that the ingest takes: those of enabled tenants."""
    enabled = ctx.tenants.where("enabled").select(F.col("name").alias("tenant"))
    return landing.pending_files(ctx.d.landing_files, ctx.d.tenant_configs).drop("rank").join(
        enabled, "tenant", "left_semi")


def _merged(ctx: RunContext, files: DataFrame) -> tuple[BatchPlan, DataFrame]:
    """The files cleaned once, and the rows of passing ones that merge into the ledger."""
    d = ctx.d
    plan = BatchPlan(files, d.landing_files, d.tenant_configs, d.base, d.names)
    plan.materialize(ctx.sub("files"))
    rows = conform(plan.clean_rows(require_conform=True), d.base, d.names.key, d.names.date)
    return plan, rows.where(~F.col(d.names.weight).eqNullSafe(0))


def event_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version an event ever had, its validity, source file and what changed, from archived and pending files."""
    ctx = RunContext(spark, base_dir)
    d = ctx.d
    archived = landing.history_files(d.landing_files, d.tenant_configs)
    _, rows = _merged(ctx, archived.unionByName(_arriving(ctx)))
    return history.event_versions(rows, [b.name for b in ledger_columns(d.base, d.names.key)], d.names.key)


def published_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The waste report of each tenant after every pending file that the ingest merges into the stored ledger."""
    ctx = RunContext(spark, base_dir)
    plan, rows = _merged(ctx, _arriving(ctx))
    order = Window.partitionBy("tenant").orderBy("modification_time", "path")
    files = persist(plan.status.where("conforms").select(
        "tenant", "path", F.row_number().over(order).alias("place")), ctx.sub("consumed"))
    changes = persist(history.report_changes(rows.join(files, ["tenant", "path"]), ctx.stored_ledger().df(),
                                             ctx.d.names.key), ctx.sub("changes"))
    return history.report_versions(changes, files)
