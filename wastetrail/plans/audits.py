"""Audits of what jobs change or lose: restores, report movements and characters of exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.operators import report
from wastetrail.operators.batch import BatchPlan
from wastetrail.operators.export import UNENCODABLE, file_layouts, lost_characters, once, rendered_values
from wastetrail.operators.ledger import ledger_columns
from wastetrail.plans.backlog import backfill_ledger_from_history
from wastetrail.plans.context import Deployment
from wastetrail.plans.daily import RunContext, run_pass
from wastetrail.sources import landing

MOVING_FIGURES = ["recovery", "disposal", "recycling", "other_recovery_operations", "landfilling",
                  "other_disposal_operations", "non_recycled_weight"]


def restore_rehearsal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored event that restoring the ledger from archived files would add, change or lose.

    ``columns`` names what differs in a changed row. Each copy of a key stored twice is compared.
    """
    d = Deployment(spark, base_dir)
    key = d.names.key
    names = [b.name for b in ledger_columns(d.base, key)]
    rebuilt = backfill_ledger_from_history(spark, base_dir).select(
        "tenant", key, *[F.col(n).alias(f"_r_{n}") for n in names], F.lit(True).alias("_rebuilt"))
    stored = d.ledger_rows.select("tenant", key, "Id", *names, F.lit(True).alias("_stored"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(n).eqNullSafe(F.col(f"_r_{n}")), F.lit(n)) for n in names]))
    effect = (F.when(F.col("_stored").isNull(), "added").when(F.col("_rebuilt").isNull(), "lost")
              .when(F.size(differing) > 0, "changed"))
    return (stored.join(rebuilt, ["tenant", key], "full")
            .select("tenant", key, "Id", effect.alias("effect"), differing.alias("columns"))
            .where("effect IS NOT NULL")
            .withColumn("columns", F.when(F.col("effect") == "changed", F.col("columns"))
                        .otherwise(F.array().cast("array<string>"))))


def _figures(ledger: DataFrame, name: str) -> DataFrame:
    """tenant, hazardous, figure and its exact value in column ``name``."""
    pairs = [F.struct(F.lit(f).alias("figure"), F.col(f).alias(name)) for f in MOVING_FIGURES]
    return report.waste_aggregate(ledger).select("tenant", "hazardous", F.inline(F.array(*pairs)))


def report_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a daily run moves each figure of the waste report: by new events and by corrected ones.

    Rows that the run leaves alone add the same before and after, so what new events don't explain
    comes from corrections.
    """
    p = run_pass(spark, base_dir, write=False)
    keys = ["tenant", p.ctx.d.names.key]
    merged = p.merge_rows.select(*keys)
    tenants = merged.select("tenant").distinct()
    known = p.ledger_in.select(*keys).join(merged, keys, "left_semi").distinct()
    inserted = p.ledger.join(merged.join(known, keys, "left_anti"), keys, "left_semi")
    parts = [_figures(p.ledger.join(tenants, "tenant", "left_semi"), "after"),
             _figures(p.ledger_in.join(tenants, "tenant", "left_semi"), "before"), _figures(inserted, "inserted")]
    found = reduce(lambda a, b: a.join(b, ["tenant", "hazardous", "figure"], "left"), parts)
    found = found.withColumns({c: F.coalesce(c, F.lit(0).cast(report.SUM)) for c in ("before", "inserted")})
    return found.withColumn("corrected", F.col("after") - F.col("before") - F.col("inserted")).select(
        "tenant", "hazardous", "figure",
        *[F.col(c).cast("decimal(38,7)").alias(c) for c in ("before", "inserted", "corrected", "after")])


def export_encoding_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Characters that become '?' in the CSV export of each consumed file, and how often.

    Covers every pending file whose batch passes, as the stream exports them, header line included.
    """
    ctx = RunContext(spark, base_dir)
    d = ctx.d
    lossy = ctx.tenants.where("enabled AND format_kind = 'csv'").where(F.lower("file_encoding").isin(*UNENCODABLE))
    files = landing.pending_files(d.landing_files, d.tenant_configs).join(
        lossy.select(F.col("name").alias("tenant")), "tenant", "left_semi")
    plan = BatchPlan(files, d.landing_files, d.tenant_configs, d.base, d.names)
    plan.materialize(ctx.sub("exports"))
    layouts = file_layouts(plan.status.where("conforms"), ctx.tenants, plan.columns)
    rows = plan.clean_rows().join(layouts, ["path", "tenant"])
    values = F.array(*rendered_values(rows, plan.columns, json=False))
    texts = rows.select("tenant", "path", "file_encoding", once(values, lambda vs: F.array_join(
        F.transform("perm", lambda i: F.element_at(vs, i)), "")).alias("text"))
    headers = layouts.select("tenant", "path", "file_encoding", F.array_join("names", "").alias("text"))
    return (texts.unionByName(headers)
            .select("tenant", F.col("path").alias("source_path"),
                    F.explode(lost_characters(F.col("text"), F.col("file_encoding"))).alias("character"))
            .groupBy("tenant", "source_path", "character").agg(F.count(F.lit(1)).alias("occurrences")))
