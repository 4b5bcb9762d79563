"""The daily job straight from file storage, without tables of its configuration or of its event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.plans.daily import RunContext, TenantPass
from wastetrail.sinks.files import move_file
from wastetrail.sources import landing, storage


def run_from_storage(spark: SparkSession, root: str, base_dir: str) -> DataFrame:
    """Run all tenants once from the storage at ``root`` (see ``sources.storage``) and the ledger in ``base_dir``.

    Reports and exports are written into the storage, and last of all each processed file moves to its
    tenant's history folder. One row per tenant document: tenant, outcome, path, clean_rows, merged_rows and
    archived_path, where the processed file lies now.
    """
    root = root.rstrip("/")
    tenants = storage.tenant_configs(spark, root)
    containers = [r[0] for r in tenants.select("source_container").distinct().collect()]
    # One file per tenant is taken, so only those are read.
    newest = landing.latest_file(storage.landing_files(spark, root, containers), tenants)
    files = storage.named_files(spark, root, [r[0] for r in newest.select("path").collect()])
    ctx = RunContext(spark, base_dir, store=root, given={
        "tenant_configs": tenants, "base_columns": storage.base_columns(spark, root), "landing_files": files})
    done = TenantPass(ctx, ctx.stored_ledger()).evaluate().write_outputs()
    for move in done.archived.select("source", "target").toLocalIterator():  # renames; no data passes here
        move_file(spark, f"{root}/{move.source}", f"{root}/{move.target}")
    moved = done.archived.select("tenant", F.col("target").alias("archived_path"))
    return done.outcomes.join(moved, "tenant", "left")
