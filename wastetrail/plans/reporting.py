"""Jobs over the stored ledger: the ESRS E5-5 waste report and ledger audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.functions.waste import is_final_disposal, is_hazardous, percent_to_fraction as to_fraction
from wastetrail.functions.text import parse_group_number
from wastetrail.operators import report
from wastetrail.plans.context import Deployment


def read_ledger(spark: SparkSession, base_dir: str, tenants: list[str] | None = None) -> DataFrame:
    """Every stored ledger row of the given tenants (all by default); names compare exactly."""
    ledger = Deployment(spark, base_dir).ledger_rows
    return ledger if tenants is None else ledger.where(F.col("tenant").isin(list(tenants)))


def percent_to_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both recovery rates of every stored event as exact fractions of one."""
    ledger = read_ledger(spark, base_dir)
    return ledger.select("tenant", "Id", to_fraction(F.col("Materiaalihyotyaste")).alias("material"),
                    to_fraction(F.col("Energiahyotyaste")).alias("energy"))


def flag_hazardous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hazardous flag of every stored event (an asterisk in its waste catalogue code)."""
    return read_ledger(spark, base_dir).select("tenant", "Id", is_hazardous(F.col("EWCkoodi")).alias("hazardous"))


def flag_final_disposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final-disposal flag of every stored event (asbestos, landfill waste or wool)."""
    return read_ledger(spark, base_dir).select(
        "tenant", "Id", is_final_disposal(F.col("Tuoteryhma")).alias("final_disposal"))


def waste_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """All unrounded waste figures per tenant and hazard class, the core report aggregate."""
    return report.waste_figures(read_ledger(spark, base_dir))


def waste_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return waste_figures(spark, base_dir).select("tenant", "hazardous", "recovery", "disposal")


def recovery_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return waste_figures(spark, base_dir).select(
        "tenant", "hazardous", "preparation_for_reuse", "recycling", "other_recovery_operations")


def disposal_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return waste_figures(spark, base_dir).select(
        "tenant", "hazardous", "incineration", "landfilling", "other_disposal_operations")


def non_recycled_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return waste_figures(spark, base_dir).select(
        "tenant", "hazardous", F.col("non_recycled_weight").alias("weight"),
        F.col("non_recycled_percentage").alias("percentage"))


def reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest to latest event date of each tenant's whole ledger."""
    agg = report.waste_aggregate(read_ledger(spark, base_dir))
    return agg.where(~F.col("hazardous")).select("tenant", "reporting_period")


def waste_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ESRS E5-5 report per tenant and hazard class, rounded, with period and unit."""
    return report.waste_report(read_ledger(spark, base_dir))


def report_json_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tenant's waste report as its nested JSON document."""
    return report.report_documents(read_ledger(spark, base_dir))


def tenant_isolation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose group number the tenant does not own (or that is null or no number)."""
    d = Deployment(spark, base_dir)
    owned = d.tenant_configs.select(F.col("name").alias("tenant"), "konserni")
    rows = d.ledger_rows.select("tenant", "Id", "TapahtumaId", "Konserninumero").join(
        F.broadcast(owned), "tenant", "left")
    number = parse_group_number("Konserninumero")
    reason = (F.when(F.col("Konserninumero").isNull(), "null")
              .when(number.isNull(), "not a number")
              .when(~F.coalesce(F.array_contains("konserni", number), F.lit(False)), "not allowed"))
    return rows.select("tenant", "Id", "TapahtumaId", "Konserninumero", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def ledger_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys stored more than once in a tenant's ledger, with their ids."""
    ledger = read_ledger(spark, base_dir)
    # Count every key with a plain hash aggregate; collect ids only for the keys that repeat.
    repeated = ledger.groupBy("tenant", "TapahtumaId").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)
    return ledger.select("tenant", "TapahtumaId", "Id").join(repeated, ["tenant", "TapahtumaId"]).groupBy(
        "tenant", "TapahtumaId", "copies").agg(F.array_sort(F.collect_list("Id")).alias("ids"))


def unbucketed_disposal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final-disposal rows whose rate sum is unknown, negative or above 100 percent."""
    ledger = read_ledger(spark, base_dir)
    s = (F.col("Materiaalihyotyaste").cast("decimal(16,2)") + F.col("Energiahyotyaste").cast("decimal(16,2)"))
    return ledger.where(is_final_disposal(F.col("Tuoteryhma"))).select(
        "tenant", "Id", "TapahtumaId", "Paino", s.cast("decimal(17,2)").alias("rate_sum")).where(
        F.col("rate_sum").isNull() | (F.col("rate_sum") < 0) | (F.col("rate_sum") > 100))


def waste_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly composition of each tenant's waste by catalogue chapter, subchapter and code."""
    return report.composition(read_ledger(spark, base_dir))
