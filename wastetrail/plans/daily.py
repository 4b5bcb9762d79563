"""The daily job: newest pending file per tenant to ledger, report, export and archive.

One ``TenantPass`` handles every tenant at once:

1. The newest pending file of each enabled tenant is cleaned and validated as
   one batch; per-record rows and per-file status are written once.
2. Rows of batches that pass (conform included) and whose weight is not
   exactly zero are merged into the ledger; the new ledger is written as a
   complete snapshot partitioned by tenant before anything else happens.
3. For each successful tenant the report over the new ledger and the export
   of its clean rows are written, and only then is its file archived.

Outcomes: 'disabled', 'no data' (no file, or a file without records),
'failed' (the batch fails, or the export format is unknown; such a batch is
still merged, since the merge precedes the export), else 'success'.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.operators import report
from wastetrail.operators.batch import BatchPlan
from wastetrail.operators.export import csv_lines, csv_rows, decoded, encoded, file_layouts, json_objects
from wastetrail.operators.ledger import combine_batches, conform, ledger_columns, ledger_type
from wastetrail.plans.context import Deployment
from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sinks.archive import apply_moves
from wastetrail.sinks.files import unique_targets, write_named_files
from wastetrail.sinks.lasting import LastingState
from wastetrail.sinks.ledger_store import LedgerSnapshot
from wastetrail.sources import landing
from wastetrail.sources.configs import tenant_dimension
from wastetrail.sources.tables import table_path

SUCCESS, FAILED, NO_DATA, DISABLED = "success", "failed", "no data", "disabled"
REPORT_NAME = "esrs_report.json"
EXPORT_STEM = "tapahtumat_"
STORE_CONF = "spark.wastetrail.store"


def helsinki_stamp() -> str:
    """Local time in Helsinki as yyyy-MM-dd_HHmm, for export file names."""
    try:
        from zoneinfo import ZoneInfo
        now = _dt.datetime.now(ZoneInfo("Europe/Helsinki"))
    except Exception:
        now = _dt.datetime.now(_dt.timezone(_dt.timedelta(hours=2)))
    return now.strftime("%Y-%m-%d_%H%M")


def file_outcome(enabled, records, conforms, format_kind):
    """Outcome of running one file under the daily job's rules."""
    return (F.when(~enabled, DISABLED)
            .when(records.isNull() | (records == 0), NO_DATA)
            .when(~F.coalesce(conforms, F.lit(False)) | format_kind.isNull(), FAILED)
            .otherwise(SUCCESS))


class RunContext:
    """Inputs and the output folders of one job run.

    ``given`` holds tables to use instead of stored ones, and ``store`` where reports and exports go.
    """

    def __init__(self, spark: SparkSession, base_dir: str, folder: str | None = None,
                 given: dict[str, DataFrame] | None = None, store: str | None = None):
        self.spark = spark
        self.d = Deployment(spark, base_dir, given=given)
        self.folder = folder or new_folder(spark, "runs")
        self.store_root = store or spark.conf.get(STORE_CONF, None) or f"{self.folder}/store"
        # A restart in the same folder gets its own step folders.
        self._token = uuid.uuid4().hex[:8]
        self._step = 0
        self.tenants = persist(tenant_dimension(self.d.tenant_configs), self.sub("tenants"))

    def sub(self, name: str) -> str:
        self._step += 1
        return f"{self.folder}/steps/{self._token}-{self._step:03d}-{name}"

    def ledger_fields(self) -> list[tuple[str, str]]:
        """Names and types of the ledger columns that the base spec asks for."""
        names = self.d.names
        return [("tenant", "string"), ("Id", "bigint"), (names.key, "string"),
                *[(b.name, ledger_type(b, names.date)) for b in ledger_columns(self.d.base, names.key)]]

    def stored_ledger(self) -> LedgerSnapshot:
        """The ledger as it is stored before any run."""
        return LedgerSnapshot.of_table(self.spark, table_path(self.d.base_dir, "ledger_rows"), self.ledger_fields())


class TenantPass:
    """One set-based pass of the daily job over every tenant (or a subset) on a given state."""

    def __init__(self, ctx: RunContext, ledger: LedgerSnapshot, moves: DataFrame | None = None,
                 only: DataFrame | None = None, merge_ledger: bool = True):
        self.ctx = ctx
        self.snapshot_in = ledger
        self.ledger_in = ledger.df()
        self.moves_in = moves
        self.only = only
        self.merge_ledger = merge_ledger

    def evaluate(self) -> "TenantPass":
        ctx, d = self.ctx, self.ctx.d
        key, weight = d.names.key, d.names.weight
        self.listing = apply_moves(d.landing_files, self.moves_in)
        latest = self.latest = landing.latest_file(self.listing, d.tenant_configs)
        tenants = ctx.tenants
        if self.only is not None:
            latest = latest.join(self.only, "tenant", "left_semi")
            tenants = tenants.join(self.only.select(F.col("tenant").alias("name")), "name", "left_semi")
        enabled = tenants.where("enabled").select(F.col("name").alias("tenant"))
        files = latest.join(enabled, "tenant", "left_semi")
        self.plan = BatchPlan(files, self.listing, d.tenant_configs, d.base, d.names)
        self.plan.materialize(ctx.sub("batch"))
        status = self.plan.status

        rows = conform(self.plan.clean_rows(require_conform=True), d.base, key, d.names.date)
        rows = rows.where(~F.col(weight).eqNullSafe(0))
        self.merge_rows = persist(rows, ctx.sub("merge-rows"))
        if self.merge_ledger:
            combined = combine_batches(self.merge_rows, d.base, None, key)
            self.snapshot, self._assigned = self.snapshot_in.merge(combined, key, ctx.sub("ledger"))
            self.ledger = self.snapshot.df()

        merged = self.merge_rows.groupBy("tenant", "path").agg(F.count(F.lit(1)).alias("merged_rows"))
        st = status.select("path", "records", "clean_rows", "passes", "conforms")
        outcomes = (tenants.select(F.col("name").alias("tenant"), "enabled", "format_kind")
                    .join(latest.select("tenant", "path"), "tenant", "left")
                    .join(st, "path", "left")
                    .join(merged.drop("path"), "tenant", "left"))
        outcome = file_outcome(F.col("enabled"), F.col("records"), F.col("conforms"), F.col("format_kind"))
        final = outcomes.select(
            "tenant", outcome.alias("outcome"), "path",
            F.when(F.col("passes"), F.col("clean_rows")).otherwise(F.lit(0)).cast("long").alias("clean_rows"),
            F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"))
        # One row per tenant: small enough to hold on the driver and reuse without recomputation.
        self.outcome_rows = final.collect()
        self.outcomes = ctx.spark.createDataFrame(self.outcome_rows, final.schema)
        return self

    @property
    def assigned(self) -> DataFrame:
        """Per merged batch row: tenant, key, inserted, Id."""
        return self._assigned

    # ---- outputs of successful tenants ------------------------------------------------
    def successes(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == SUCCESS).select("tenant", "path")

    def report_docs(self) -> DataFrame:
        touched = self.ledger.join(self.successes().select("tenant"), "tenant", "left_semi")
        return report.report_documents(touched)

    def export_rows(self) -> DataFrame:
        return self.plan.clean_rows().join(self.successes(), ["tenant", "path"], "left_semi")

    def layouts(self) -> DataFrame:
        st = self.plan.status.join(self.successes(), ["tenant", "path"], "left_semi")
        return file_layouts(st, self.ctx.tenants, self.plan.columns)

    def csv_export(self) -> DataFrame:
        lay = self.layouts().where(F.col("format_kind") == "csv")
        return csv_lines(self.export_rows(), lay, self.plan.columns)

    def json_export(self) -> DataFrame:
        lay = self.layouts().where(F.col("format_kind") == "json")
        return json_objects(self.export_rows(), lay, self.plan.columns)

    def moves(self) -> DataFrame:
        src = self.ctx.tenants.select(F.col("name").alias("tenant"), "source_container")
        taken = self.latest.select("path", F.col("modification_time").alias("modificationTime"))
        return self.successes().join(src, "tenant").join(taken, "path").select(
            "tenant", F.col("path").alias("source"),
            landing.archive_target(F.col("path"), F.col("source_container")).alias("target"), "modificationTime")

    def write_outputs(self) -> "TenantPass":
        """Reports, then exports, then the archive moves (last) for successful tenants."""
        ctx = self.ctx
        self.report_files = write_reports(ctx, self.snapshot, self.successes().select("tenant"))
        self.export_files = write_exports(ctx, self.plan, self.successes(), daily_name(helsinki_stamp()))
        self.archived = persist(self.moves(), ctx.sub("archive"))
        return self


def write_reports(ctx: RunContext, ledger: LedgerSnapshot, tenants: DataFrame) -> DataFrame:
    """Rewrite ``destination_container/esrs_report.json`` of the given tenants over ``ledger``."""
    names = [r[0] for r in tenants.distinct().collect()]
    dest = ctx.tenants.where(F.col("name").isin(names)).select(F.col("name").alias("tenant"), "destination_container")
    targets = unique_targets(dest, F.concat("destination_container", F.lit(REPORT_NAME)), "tenant")
    docs = persist(report.report_documents(ledger.df(names)).join(F.broadcast(targets), "tenant"), ctx.sub("reports"))
    return write_named_files(docs.select("target", F.lit(0).alias("place"), F.col("report").alias("line")),
                             docs.select("tenant", "target"), ctx.sub("report-files"), ctx.store_root)


def daily_name(stamp: str) -> Column:
    """The name of an export of the daily run."""
    return F.lit(f"{EXPORT_STEM}{stamp}")


def file_name(stamp: str) -> Column:
    """The name of an export that tells several files of one tenant and run apart by their names."""
    return F.concat(daily_name(f"{stamp}_"), F.regexp_replace(landing.name_of(F.col("path")), r"(?i)\.csv$", ""))


def write_exports(ctx: RunContext, plan: BatchPlan, files: DataFrame, name: Column) -> DataFrame:
    """Write the export of each given (tenant, path) file in its tenant's format and encoding.

    ``name`` names each file, without its folder and ending. JSON is always UTF-8. Returns tenant, path,
    format_kind, file_encoding, target and file of each export.
    """
    st = plan.status.join(files, ["tenant", "path"], "left_semi")
    layouts = file_layouts(st, ctx.tenants, plan.columns).where("format_kind IS NOT NULL")
    layouts = persist(unique_targets(layouts, F.concat("destination_container", name, F.lit("."), "format_kind"),
                                     "tenant", "path"), ctx.sub("layouts"))
    rows = plan.clean_rows().join(files, ["tenant", "path"], "left_semi")
    csv, json = layouts.where("format_kind = 'csv'"), layouts.where("format_kind = 'json'")
    # Records are in order already, so lines need no numbers of their own.
    lines = csv_rows(rows, csv, plan.columns).select("path", F.col("record").alias("place"), "line").unionByName(
        json_objects(rows, json, plan.columns).select("path", F.col("record").alias("place"), F.col("object").alias("line")))
    encoding = F.when(F.col("format_kind") == "csv", F.col("file_encoding")).otherwise("utf-8")
    return write_named_files(
        lines.join(layouts.select("path", "target", encoding.alias("encoding")), "path")
        .select("target", "place", encoded(F.col("line"), F.col("encoding")).alias("line")),
        layouts.select("tenant", "path", "format_kind", "file_encoding", "target"), ctx.sub("exports"), ctx.store_root)


def run_pass(spark: SparkSession, base_dir: str, write: bool = True,
             given: dict[str, DataFrame] | None = None) -> TenantPass:
    ctx = RunContext(spark, base_dir, given=given)
    p = TenantPass(ctx, ctx.stored_ledger()).evaluate()
    return p.write_outputs() if write else p


def batch_pass(spark: SparkSession, base_dir: str) -> TenantPass:
    """The daily pass up to the outcomes, without the ledger merge (exports and schemas do not need it)."""
    ctx = RunContext(spark, base_dir)
    return TenantPass(ctx, ctx.stored_ledger(), merge_ledger=False).evaluate()


def _export_only(p: TenantPass, fmt: str) -> DataFrame:
    files = p.successes().join(p.ctx.tenants.where(F.col("format_kind") == fmt).select(
        F.col("name").alias("tenant")), "tenant", "left_semi")
    return write_exports(p.ctx, p.plan, files, daily_name(helsinki_stamp()))


def run_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """One set-based pass over all tenants with one outcome per tenant; writes every output."""
    return run_pass(spark, base_dir).outcomes


def _read_back(written: DataFrame) -> DataFrame:
    """The written files, at most one or two per tenant, with their ``content`` as it lies in the store."""
    paths = [r[0] for r in written.select("file").collect()]
    if not paths:
        return written.withColumn("content", F.lit(None).cast("binary"))
    found = written.sparkSession.read.format("binaryFile").load(paths).select(F.col("path").alias("file"), "content")
    return written.join(found, "file")


def export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each successful tenant's report over the merged ledger; the files read back."""
    return _read_back(run_pass(spark, base_dir).report_files).select(
        "tenant", F.col("target").alias("path"),
        F.regexp_replace(F.decode("content", "UTF-8"), "\n$", "").alias("report"))


def export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV exports of successful CSV tenants, read back from the written files line by line."""
    from wastetrail.sources.delimited import split_records

    texts = _read_back(_export_only(batch_pass(spark, base_dir), "csv"))
    return texts.select("tenant", F.posexplode(split_records(decoded(F.col("content"), F.col("file_encoding")))).alias("line_no", "line")).select(
        "tenant", F.col("line_no").cast("int"), "line")


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON exports of successful JSON tenants: one compact object per clean row."""
    p = batch_pass(spark, base_dir)
    _export_only(p, "json")
    return p.json_export().select("tenant", "record", "object")


def export_json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-file JSON export: one array document per successful JSON tenant, rows in source order."""
    p = batch_pass(spark, base_dir)
    objects = p.json_export()
    firsts = objects.groupBy("tenant").agg(F.min("record").alias("_first"))
    lines = objects.join(firsts, "tenant").select("tenant", F.col("record").alias("place"), F.concat(
        F.when(F.col("record") == F.col("_first"), F.lit("[")).otherwise(F.lit(",")), "object").alias("line"))
    ends = firsts.select("tenant", F.lit(2 ** 31 - 1).alias("place"), F.lit("]").alias("line"))
    dest = p.ctx.tenants.select(F.col("name").alias("tenant"), "destination_container").join(firsts, "tenant", "left_semi")
    targets = persist(unique_targets(dest, F.concat(
        "destination_container", daily_name(helsinki_stamp()), F.lit(".json")), "tenant"), p.ctx.sub("targets"))
    written = write_named_files(lines.unionByName(ends).join(targets, "tenant").select("target", "place", "line"),
                                targets, p.ctx.sub("json-array"), p.ctx.store_root)
    return _read_back(written).select(
        "tenant", F.regexp_replace(F.decode("content", "UTF-8"), "\n$", "").alias("document"))


def archive_processed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files of successful tenants moved to their history folder, after all outputs are written."""
    return run_pass(spark, base_dir).archived.select("tenant", "source", "target")


class DailyJob:
    """The scheduled job: one pass over all tenants, then up to two retries of failed tenants.

    With a state folder set, the job goes on from the ledger and archive that the last run left
    there; else it starts from the stored ledger.
    """

    RETRIES = 2

    def __init__(self, spark: SparkSession, base_dir: str, state: LastingState | None = None):
        self.ctx = RunContext(spark, base_dir)
        self.state = state or LastingState.configured(spark)

    def run(self) -> "DailyJob":
        ctx = self.ctx
        ledger = self.state.ledger(ctx.ledger_fields()) if self.state else None
        earlier = self.state.moves() if self.state else None
        first = TenantPass(ctx, ledger or ctx.stored_ledger(), earlier).evaluate().write_outputs()
        self.first = first
        ledger, moves = first.snapshot, (
            first.archived if earlier is None else first.archived.unionByName(earlier))
        attempts = [first.outcomes.select("tenant", F.lit(1).alias("attempt"), "outcome")]
        failed = first.outcomes.where(F.col("outcome") == FAILED).select("tenant")
        for attempt in range(2, 2 + self.RETRIES):
            if failed.limit(1).count() == 0:
                break
            again = TenantPass(ctx, ledger, moves, only=failed).evaluate().write_outputs()
            ledger = again.snapshot
            moves = persist(moves.unionByName(again.archived), ctx.sub("archive-log"))
            attempts.append(again.outcomes.select("tenant", F.lit(attempt).alias("attempt"), "outcome"))
            failed = again.outcomes.where(F.col("outcome") == FAILED).select("tenant")
        all_attempts = attempts[0]
        for a in attempts[1:]:
            all_attempts = all_attempts.unionByName(a)
        self.attempts = persist(all_attempts, ctx.sub("attempts"))
        self.ledger, self.moves = ledger, moves
        if self.state:
            self.state.save(ledger, moves)
        return self

    def summary(self) -> DataFrame:
        last = self.attempts.groupBy("tenant").agg(
            F.max("attempt").alias("attempts"),
            F.max_by("outcome", "attempt").alias("outcome"))
        return self.first.outcomes.select("tenant", "path", "merged_rows").join(last, "tenant").select(
            "tenant", "outcome", "path", "merged_rows", F.col("attempts").cast("int"))


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled daily job (04:00): all tenants once, then failed tenants retried up to twice."""
    return DailyJob(spark, base_dir).run().summary()


def retry_failed_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of the retry attempts (2 and 3) of tenants whose first attempt failed."""
    job = DailyJob(spark, base_dir).run()
    return job.attempts.where(F.col("attempt") >= 2).select("tenant", F.col("attempt").cast("int"), "outcome")


def upsert_ledger(spark: SparkSession, base_dir: str, base_columns: DataFrame | None = None) -> DataFrame:
    """The whole ledger after merging the daily run's passing batches, written as a new snapshot.

    ``base_columns`` may give a column spec to use instead of the stored one. Its new columns join the
    ledger; columns that it lacks stay, with the values they have.
    """
    return run_pass(spark, base_dir, write=False,
                    given=None if base_columns is None else {"base_columns": base_columns}).ledger


def assign_surrogate_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the merged rows: stored ids for updates, new ids above the tenant's maximum for inserts."""
    return run_pass(spark, base_dir, write=False).assigned


def upsert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: rows merged, inserted, updated and actually changed by the daily merge."""
    p = run_pass(spark, base_dir, write=False)
    key = p.ctx.d.names.key
    names = [b.name for b in ledger_columns(p.ctx.d.base, key)]
    rows = p.merge_rows
    stored = p.ledger_in.select("tenant", key, *[F.col(n).alias(f"_s_{n}") for n in names])
    differs = F.lit(False)
    for n in names:
        differs = differs | (F.array_contains("present", n) & ~F.col(n).eqNullSafe(F.col(f"_s_{n}")))
    matched = rows.join(stored, ["tenant", key]).groupBy("tenant", key).agg(F.max(differs).alias("changed"))
    per_row = rows.join(matched, ["tenant", key], "left")
    return per_row.groupBy("tenant", "path").agg(
        F.count(F.lit(1)).alias("merged"),
        F.count_if(F.col("changed").isNull()).alias("inserted"),
        F.count_if(F.col("changed").isNotNull()).alias("updated"),
        F.count_if(F.coalesce("changed", F.lit(False))).alias("changed"))


def evolve_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each existing ledger's columns after the run; new base columns are added, none dropped."""
    p = batch_pass(spark, base_dir)
    d = p.ctx.d
    stored = set(d.ledger_rows.columns)
    schema = F.array(*[
        F.struct(F.lit(n).alias("column"), F.lit(t).alias("type"), F.lit(n not in stored).alias("added"))
        for n, t in p.snapshot_in.columns if n != "tenant"])
    stored_tenants = d.ledger_rows.select("tenant").distinct().withColumn("had_rows", F.lit(True))
    merged_tenants = p.merge_rows.select("tenant").distinct()
    tenants = stored_tenants.join(merged_tenants, "tenant", "full").select(
        "tenant", F.coalesce("had_rows", F.lit(False)).alias("had_rows"))
    return tenants.select("tenant", "had_rows", F.posexplode(schema).alias("pos", "c")).select(
        "tenant", (F.col("pos") + 1).cast("int").alias("position"), F.col("c.column").alias("column"),
        F.col("c.type").alias("type"), (~F.col("had_rows") | F.col("c.added")).alias("created"))
