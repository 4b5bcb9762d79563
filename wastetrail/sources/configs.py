"""Tenant documents and the global column spec as joinable dimensions.

Tenant documents and the base column spec are configuration: a few rows per
tenant, bounded by the number of customers, never by event volume. They are
broadcast into joins against event rows; the base spec is small enough to be
turned into literals on the driver, so resolving a tenant's effective spec is
a per-row array expression rather than a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wastetrail.functions.text import sql_string

# Export formats a tenant may choose.
EXPORT_FORMATS = ["csv", "json"]
# Encodings a tenant may choose for its export.
EXPORT_ENCODINGS = ["utf-8", "iso-8859-1", "windows-1252"]
# Declared column types; a declared dtype must start with one of these.
DTYPE_PREFIXES = ["string", "float", "int"]

EXTRAS_TYPE = "array<struct<source:string,name:string,dtype:string,decimals:int>>"
SPEC_TYPE = ("array<struct<source_name:string,name:string,dtype:string,decimals:int,length:int,"
             "nullable:boolean,default_value:string,from_extra:boolean>>")


@dataclass(frozen=True)
class BaseColumn:
    position: int
    source_name: str
    name: str
    dtype: str
    decimals: int | None
    length: int | None
    nullable: bool | None = None
    default_value: str | None = None


def load_base_spec(base_columns: DataFrame) -> list[BaseColumn]:
    """The global spec in position order. It is configuration (tens of rows), so it is collected."""
    rows = base_columns.orderBy("position").collect()
    cols = set(base_columns.columns)
    return [
        BaseColumn(
            position=r["position"], source_name=r["source_name"], name=r["name"], dtype=r["dtype"],
            decimals=r["decimals"], length=r["length"] if "length" in cols else None,
            nullable=r["nullable"] if "nullable" in cols else None,
            default_value=r["default_value"] if "default_value" in cols else None,
        )
        for r in rows
    ]


def tenant_dimension(tenant_configs: DataFrame) -> DataFrame:
    """One row per tenant document; null lists become empty; ``format_kind`` is csv, json or null."""
    fmt = F.lower(F.col("file_format"))
    empty_extras = F.array().cast(
        "array<struct<source:string,name:string,dtype:string,decimals:int>>")
    return tenant_configs.select(
        "name", "enabled", "konserni", "source_container", "destination_container",
        "file_format", "file_encoding",
        F.coalesce("extra_columns", empty_extras).alias("extra_columns"),
        F.coalesce("exclude_columns", F.array().cast("array<string>")).alias("exclude_columns"),
        F.when(fmt.isin(EXPORT_FORMATS), fmt).alias("format_kind"),
    )


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return sql_string(str(v))


def base_array_sql(base: list[BaseColumn]) -> str:
    """The base spec as an array literal of spec entries."""
    items = [
        f"named_struct('source_name', {_sql_value(b.source_name)}, 'name', {_sql_value(b.name)}, "
        f"'dtype', {_sql_value(b.dtype)}, 'decimals', CAST({_sql_value(b.decimals)} AS INT), "
        f"'length', CAST({_sql_value(b.length)} AS INT), 'nullable', CAST({_sql_value(b.nullable)} AS BOOLEAN), "
        f"'default_value', CAST({_sql_value(b.default_value)} AS STRING), 'from_extra', false)"
        for b in base
    ]
    return f"CAST(array({', '.join(items)}) AS {SPEC_TYPE})"


def effective_spec_sql(extra_columns: str, base: list[BaseColumn]) -> str:
    """Base columns minus those an extra re-maps, then first-seen extras in document order."""
    extras = f"coalesce({extra_columns}, CAST(array() AS {EXTRAS_TYPE}))"
    sources = f"transform({extras}, x -> x.source)"
    first_seen = (f"filter(transform({extras}, (x, i) -> named_struct('x', x, 'i', i)), "
                  f"s -> array_position({sources}, s.x.source) = s.i + 1)")
    extra_specs = (f"transform({first_seen}, s -> named_struct('source_name', s.x.source, 'name', s.x.name, "
                   f"'dtype', s.x.dtype, 'decimals', CAST(s.x.decimals AS INT), 'length', CAST(NULL AS INT), "
                   f"'nullable', CAST(NULL AS BOOLEAN), 'default_value', CAST(NULL AS STRING), 'from_extra', true))")
    kept_base = f"filter({base_array_sql(base)}, b -> NOT array_contains({sources}, b.source_name))"
    return f"concat({kept_base}, {extra_specs})"


def tenant_specs(tenant_configs: DataFrame, base: list[BaseColumn]) -> DataFrame:
    """tenant, konserni, spec (array of spec entries in processing order)."""
    return tenant_configs.selectExpr(
        "name AS tenant", "konserni", f"{effective_spec_sql('extra_columns', base)} AS spec")


def resolve_column_specs(tenant_configs: DataFrame, base: list[BaseColumn]) -> DataFrame:
    specs = tenant_specs(tenant_configs, base)
    return specs.select("tenant", F.posexplode("spec").alias("pos", "s")).select(
        "tenant", (F.col("pos") + 1).cast("int").alias("position"),
        "s.source_name", "s.name", "s.dtype", "s.decimals", "s.length", "s.from_extra",
    )


def group_allow_list(tenant_configs: DataFrame) -> DataFrame:
    return tenant_configs.select(
        F.col("name").alias("tenant"),
        F.explode(F.array_distinct("konserni")).alias("group_number"),
    ).where(F.col("group_number").isNotNull())


def normalize_requested(names: list[str] | None) -> list[str] | None:
    if names is None:
        return None
    return sorted({n.strip().lower() for n in names})


def select_tenants(tenant_configs: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Enabled tenants, optionally only those whose stored name equals a trimmed, lower-cased request."""
    out = tenant_configs.where(F.col("enabled"))
    wanted = normalize_requested(names)
    if wanted is not None:
        out = out.where(F.col("name").isin(wanted))
    return out.select("name").distinct()


def request_parts(names: Column) -> Column:
    """Split a raw comma-separated request, trim and lower-case parts, drop empty ones."""
    parts = F.transform(F.split(F.coalesce(names, F.lit("")), ","),
                        lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def resolve_manual_requests(run_requests: DataFrame, tenant_configs: DataFrame) -> DataFrame:
    """request_id, run, tenant, status: matched tenants numbered by name, or one 400 row."""
    parts = run_requests.select("request_id", F.explode(request_parts(F.col("names"))).alias("part"))
    names = tenant_configs.select(F.col("name").alias("tenant"))
    matched = parts.join(F.broadcast(names), parts["part"] == names["tenant"]).select(
        "request_id", "tenant").distinct()
    runs = matched.select(
        "request_id",
        F.row_number().over(Window.partitionBy("request_id").orderBy("tenant")).alias("run"),
        "tenant", F.lit(200).alias("status"))
    rejected = run_requests.select("request_id").join(matched, "request_id", "left_anti").select(
        "request_id", F.lit(None).cast("int").alias("run"), F.lit(None).cast("string").alias("tenant"),
        F.lit(400).alias("status"))
    return runs.select("request_id", F.col("run").cast("int"), "tenant", "status").unionByName(rejected)


def validate_tenant_configs(tenant_configs: DataFrame) -> DataFrame:
    """tenant, finding, column for every reason a tenant document cannot run."""
    t = tenant_configs
    none = F.lit(None).cast("string")
    fmt = t.where(~F.coalesce(F.lower("file_format").isin(EXPORT_FORMATS), F.lit(False))).select(
        F.col("name").alias("tenant"), F.lit("format").alias("finding"), none.alias("column"))
    groups = t.where(F.coalesce(F.size("konserni"), F.lit(0)) <= 0).select(
        F.col("name").alias("tenant"), F.lit("groups").alias("finding"), none.alias("column"))
    enc = t.where(~F.coalesce(F.lower("file_encoding").isin(EXPORT_ENCODINGS), F.lit(False))).select(
        F.col("name").alias("tenant"), F.lit("encoding").alias("finding"), none.alias("column"))
    dtype_ok = F.lit(False)
    x = F.col("x.dtype")
    for p in DTYPE_PREFIXES:
        dtype_ok = dtype_ok | F.coalesce(x.startswith(p), F.lit(False))
    dtypes = t.select(F.col("name").alias("tenant"), F.explode("extra_columns").alias("x")).where(
        ~dtype_ok).select("tenant", F.lit("dtype").alias("finding"), F.col("x.source").alias("column"))
    return fmt.unionByName(groups).unionByName(enc).unionByName(dtypes)
