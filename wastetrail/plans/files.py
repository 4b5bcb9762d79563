"""Jobs over the pending event files: listing, parsing, cleaning and validation.

Each job builds on one ``BatchPlan`` over the pending files, so the listing,
the parse and the per-file column plan are expressed once. Jobs that need both
rows and what became of their file parse every file once and go on from the
written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.functions import text as T
from wastetrail.operators.ledger import conform
from wastetrail.plans.context import Deployment
from wastetrail.plans.workspace import new_folder
from wastetrail.sources import delimited
from wastetrail.sources.configs import tenant_dimension


def pending_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tenant's pending event files with their age rank (1 = newest)."""
    return Deployment(spark, base_dir).pending()


def latest_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant the newest pending event file, the one a daily run processes."""
    return Deployment(spark, base_dir).latest()


def read_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every pending file as text fields keyed by its own header."""
    d = Deployment(spark, base_dir)
    return delimited.read_delimited(d.pending(), d.landing_files)


def _records(d: Deployment, keep_text: bool = False) -> DataFrame:
    parsed = delimited.parse_files(d.pending().select("path", "tenant"), d.landing_files)
    return delimited.explode_records(parsed, keep_text=keep_text)


def drop_leading_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records but the first of each file, numbering kept."""
    return _records(Deployment(spark, base_dir)).where(F.col("record") > 1).select("path", "record")


def quarantined_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose field count differs from the header's, with their raw text."""
    recs = _records(Deployment(spark, base_dir), keep_text=True)
    return recs.where(F.col("n_fields") != F.col("expected")).select(
        "path", "tenant", "record", "n_fields", "expected",
        F.when(F.col("n_fields") > F.col("expected"), "long").otherwise("short").alias("kind"), "text")


def quarantine_malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside ragged records in their own table; long ones fail their batch, short ones stay."""
    out = new_folder(spark, "quarantine")
    quarantined_records(spark, base_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("path", "record", "n_fields", "expected", "kind")


def project_mapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and header name: is the name a source in the tenant's spec?"""
    names = Deployment(spark, base_dir).pending_plan.header_names()
    sources = F.transform("spec", lambda s: s["source_name"])
    return names.select("path", "source_name", F.array_contains(sources, F.col("source_name")).alias("kept"))


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    planned = Deployment(spark, base_dir).pending_plan.planned
    return planned.select("path", F.posexplode("kept_spec").alias("pos", "s"))


def reorder_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept header names of each file in the tenant's spec order."""
    return _kept(spark, base_dir).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), F.col("s.source_name").alias("source_name"))


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept source name -> display name per file, all at once."""
    return _kept(spark, base_dir).select("path", F.col("s.source_name").alias("source_name"),
                                         F.col("s.name").alias("name"))


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data field whose text is a missing-value token."""
    recs = _records(Deployment(spark, base_dir)).where(F.col("record") > 1)
    fields = recs.selectExpr("path", "record",
                             f"explode({delimited.fields_map_sql('header', 'fields')}) AS (source_name, text)")
    return fields.where(F.col("text").isin(T.NULL_TOKENS)).select("path", "record", "source_name")


def drop_empty_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data records with a non-empty key, with the key text."""
    plan = Deployment(spark, base_dir).pending_plan
    return plan.typed.where("has_key").select("path", "record", F.col(plan.names.key).alias("key"))


def drop_duplicated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key occurs once in its file."""
    plan = Deployment(spark, base_dir).pending_plan
    return plan.typed.where(F.col("has_key") & (F.col("copies") == 1)).select(
        "path", "record", F.col(plan.names.key).alias("key"))


def _fields(spark: SparkSession, base_dir: str, wanted: str) -> DataFrame:
    return Deployment(spark, base_dir).pending_plan.data_fields(wanted)


def parse_decimal_comma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every float-declared field parsed from decimal-comma text, with a failure flag."""
    f = _fields(spark, base_dir, "startswith(s.dtype, 'float')")
    return f.select("path", "record", "name", "text", T.parse_decimal_comma("text").alias("value"),
                    T.decimal_comma_failed("text").alias("failed"))


def round_to_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed float values rounded to their declared decimals, ties to even, in doubles."""
    f = _fields(spark, base_dir, "startswith(s.dtype, 'float') AND s.decimals IS NOT NULL")
    f = f.select("path", "record", "name", "decimals", T.parse_decimal_comma("text").alias("value"))
    return f.where(F.col("value").isNotNull()).select(
        "path", "record", "name", "value", T.round_half_even("value", "decimals").alias("rounded"))


def cast_integer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every int-declared field as an integer; missing or non-numeric text fails."""
    f = _fields(spark, base_dir, "startswith(s.dtype, 'int')")
    v = T.parse_integer("text")
    return f.select("path", "record", "name", "text", v.alias("value"), v.isNull().alias("failed"))


def normalize_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event dates parsed day-first into ISO dates, with a failure flag."""
    d = Deployment(spark, base_dir)
    f = d.pending_plan.data_fields(f"s.name = {T.sql_string(d.names.date)}")
    return f.select("path", "record", "text", T.parse_day_first_date("text").alias("pvm"),
                    T.date_failed("text").alias("failed"))


def normalize_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times as zero-padded HH:MM, with a failure flag."""
    d = Deployment(spark, base_dir)
    f = d.pending_plan.data_fields(f"s.name = {T.sql_string(d.names.time)}")
    return f.select("path", "record", "text", T.parse_clock_time("text").alias("kello"),
                    T.time_failed("text").alias("failed"))


def check_allowed_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file every distinct group-number text the tenant does not own, or a missing column."""
    plan = Deployment(spark, base_dir).checked_plan
    bad = plan.typed.where(F.col("group_reason").isNotNull() & (F.col("group_reason") != "missing column"))
    per_value = bad.select("path", "tenant", T.nullify("group_text").alias("value"),
                           F.col("group_reason").alias("reason")).distinct()
    missing = plan.status.where(F.col("_group_i") == 0).select(
        "path", "tenant", F.lit(None).cast("string").alias("value"), F.lit("missing column").alias("reason"))
    return per_value.unionByName(missing)


def reconcile_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records in, rows dropped for empty and repeated keys, rows out, and whether they add up."""
    st = Deployment(spark, base_dir).checked_plan.status
    balanced = ((F.col("clean_rows") == F.col("records") - 1 - F.col("empty_keys") - F.col("duplicated_rows"))
                & (F.col("clean_rows") > 0))
    return st.select("path", "tenant", "records", "empty_keys", "duplicated_rows", "duplicated_keys",
                     "clean_rows", balanced.alias("balanced"))


def validate_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every error and warning of every file, reported together."""
    plan = Deployment(spark, base_dir).checked_plan
    return plan.findings()


def clean_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every passing file, unique on the event key."""
    plan = Deployment(spark, base_dir).checked_plan
    return plan.clean_rows().select("tenant", "path", "record", *[dc.name for dc in plan.columns])


def drop_zero_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows that may reach the ledger: weight not exactly zero (null and negative stay)."""
    plan = Deployment(spark, base_dir).checked_plan
    w = F.col(plan.names.weight)
    return plan.clean_rows().where(~w.eqNullSafe(0)).select("tenant", "path", "record", plan.names.key)


def conform_to_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with the ledger's columns and types; over-long values fail the whole batch."""
    d = Deployment(spark, base_dir)
    rows = conform(d.checked_plan.clean_rows(require_conform=True), d.base, d.names.key, d.names.date)
    return rows.drop("present", "modification_time", "rank")


def drop_excluded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export columns of each passing file: kept display columns minus the tenant's exclusions."""
    d = Deployment(spark, base_dir)
    st = d.checked_plan.status.where("passes")
    tenants = tenant_dimension(d.tenant_configs).select(F.col("name").alias("tenant"), "exclude_columns")
    cols = st.join(F.broadcast(tenants), "tenant").select(
        "path", F.array_except(F.array_distinct(F.transform("kept_spec", lambda s: s["name"])),
                               F.col("exclude_columns")).alias("names"))
    return cols.select("path", F.posexplode("names").alias("pos", "name")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "name")


def cross_file_key_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys carried by several passing pending files of a tenant, and the newest file that wins."""
    plan = Deployment(spark, base_dir).checked_plan
    rows = plan.clean_rows().select("tenant", plan.names.key, "path", "modification_time")
    return rows.groupBy("tenant", plan.names.key).agg(
        F.count(F.lit(1)).alias("files"),
        F.max_by("path", F.struct("modification_time", "path")).alias("winner"),
    ).where(F.col("files") >= 2)


def stale_zero_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-weight corrections that never reach the ledger, against the stored non-zero weight."""
    d = Deployment(spark, base_dir)
    key, weight = d.names.key, d.names.weight
    zeros = d.checked_plan.clean_rows().where(F.col(weight) == 0).select("tenant", key, "path")
    stored = d.ledger_rows.where(F.col(weight).isNotNull() & (F.col(weight) != 0)).select(
        "tenant", key, F.col(weight).alias("stored_paino"))
    return zeros.join(stored, ["tenant", key]).select("tenant", key, "path", "stored_paino")


def case_variant_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows whose key equals a stored key of the tenant only when letter case is ignored.

    Keys compare exactly, so such a row is inserted next to the stored event instead of
    updating it; this audit lists the pairs before they become near-duplicates.
    """
    d = Deployment(spark, base_dir)
    key = d.names.key
    rows = d.checked_plan.clean_rows().select("tenant", key, "path", F.lower(key).alias("_folded"))
    stored = d.ledger_rows.select("tenant", F.col(key).alias("stored_key"), F.col("Id").alias("stored_id"),
                                  F.lower(key).alias("_folded"))
    return rows.join(stored, ["tenant", "_folded"]).where(F.col(key) != F.col("stored_key")).select(
        "tenant", key, "path", "stored_key", "stored_id")
