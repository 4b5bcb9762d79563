"""Clean and validate event files, each file one batch, all tenants in one plan.

The plan for a set of files is built once:

1. ``parse_files`` cuts each file into a header and raw records (one task per file).
2. Per file, before records are exploded, the tenant's effective spec is
   resolved against the header into a column plan: for every display column
   the header position of its source, its declared dtype and decimals. Rows
   then only index into their field array.
3. Records are exploded and every display column is parsed with built-in
   expressions; failed parses become flags, never exceptions.
4. One shuffle on ``(path, key)`` counts key copies within a file (every copy of
   a repeated key is dropped).
5. Per-file counts and findings are one partial aggregation; the small
   per-file status joins back to the rows (AQE broadcasts it when small).

A file whose status holds any error yields no clean rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions import text as T
from wastetrail.sources.configs import BaseColumn, tenant_specs
from wastetrail.functions.text import ident, sql_string
from wastetrail.plans.workspace import persist
from wastetrail.sources.delimited import (
    explode_records, header_first_index_sql, parse_files, unquote_sql,
)


@dataclass(frozen=True)
class FixedNames:
    """Column names the processing logic depends on, with their usual values."""

    key: str = "TapahtumaId"
    date: str = "Pvm"
    time: str = "Kello"
    weight: str = "Paino"
    group_source: str = "PARConcern"


@dataclass(frozen=True)
class DisplayColumn:
    name: str
    out_type: str
    kind: str  # key, date, time, value
    base: BaseColumn | None
    numeric: bool = False  # some tenant declares it float or int

    @property
    def decimals(self) -> int | None:
        return self.base.decimals if self.base is not None else None


def _base_out_type(b: BaseColumn, names: FixedNames) -> tuple[str, str]:
    if b.name == names.key:
        return "string", "key"
    if b.name == names.date:
        return "date", "date"
    if b.name == names.time:
        return "string", "time"
    if b.dtype.startswith("float"):
        return (f"decimal(16,{b.decimals})" if b.decimals is not None else "double"), "value"
    if b.dtype.startswith("int"):
        return "bigint", "value"
    return "string", "value"


def display_columns(base: list[BaseColumn], tenant_configs: DataFrame,
                    names: FixedNames = FixedNames()) -> list[DisplayColumn]:
    """Base display columns in spec order, then extra-only display names in name order."""
    extras = (tenant_configs.select(F.explode("extra_columns").alias("x"))
              .select("x.name", "x.dtype").distinct().collect())
    by_name: dict[str, set[str]] = {}
    for r in extras:
        if r["name"] is not None:
            by_name.setdefault(r["name"], set()).add(r["dtype"] or "string")

    def numeric(dtypes: set[str]) -> bool:
        return any(d.startswith("float") or d.startswith("int") for d in dtypes)

    out = []
    for b in base:
        typ, kind = _base_out_type(b, names)
        out.append(DisplayColumn(b.name, typ, kind, b, numeric({b.dtype} | by_name.get(b.name, set()))))
    base_names = {b.name for b in base}
    for name in sorted(n for n in by_name if n not in base_names):
        kinds = {("double" if d.startswith("float") else "bigint" if d.startswith("int") else "string")
                 for d in by_name[name]}
        out.append(DisplayColumn(name, kinds.pop() if len(kinds) == 1 else "string", "value", None,
                                 numeric(by_name[name])))
    return out


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


class BatchPlan:
    """All per-file and per-record frames for one set of event files.

    ``files`` holds one row per file with at least ``path`` and ``tenant``;
    any other columns (modification time, rank) are carried along.
    """

    def __init__(self, files: DataFrame, landing_files: DataFrame, tenant_configs: DataFrame,
                 base: list[BaseColumn], names: FixedNames = FixedNames()):
        self.files = files
        self.landing_files = landing_files
        self.tenant_configs = tenant_configs
        self.base = base
        self.names = names
        self.columns = display_columns(base, tenant_configs, names)
        self.carry = [c for c in files.columns if c not in ("path", "tenant")]

    # ---- per file -----------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """Files with header, raw rows, the tenant's spec and allow-list."""
        specs = tenant_specs(self.tenant_configs, self.base)
        return parse_files(self.files, self.landing_files).join(F.broadcast(specs), "tenant")

    @cached_property
    def planned(self) -> DataFrame:
        """Parsed files plus the per-file column plan.

        ``_idx[k]`` is the 1-based header position of display column k's source
        (0 when absent), ``_dt[k]`` and ``_dc[k]`` the tenant's declared dtype and
        decimals for it. Compact arrays keep the per-record copy small.
        """
        entries = [f"try_element_at(filter(spec, s -> s.name = {sql_string(dc.name)} "
                   f"AND array_contains(header, s.source_name)), 1)" for dc in self.columns]
        idx = ", ".join(f"CAST(coalesce(array_position(header, {e}.source_name), 0) AS INT)" for e in entries)
        dts = ", ".join(f"{e}.dtype" for e in entries)
        decs = ", ".join(f"{e}.decimals" for e in entries)
        return self.parsed.selectExpr(
            "*", f"array({idx}) AS _idx", f"array({dts}) AS _dt", f"array({decs}) AS _dc",
            f"CAST(array_position(header, {sql_string(self.names.group_source)}) AS INT) AS _group_i",
            "filter(spec, s -> array_contains(header, s.source_name)) AS kept_spec",
            "filter(transform(spec, s -> s.source_name), x -> NOT array_contains(header, x)) AS missing_sources",
            "transform(filter(transform(header, (h, i) -> named_struct('h', h, 'i', i + 1)), "
            "x -> array_position(header, x.h) = x.i AND size(filter(header, g -> g = x.h)) > 1), "
            "x -> x.h) AS repeated_names",
        )

    def _key_pos(self) -> int:
        return next(i for i, dc in enumerate(self.columns) if dc.name == self.names.key) + 1

    # ---- per record -----------------------------------------------------------------
    def _numeric_values(self, df: DataFrame, numeric: list[tuple[int, DisplayColumn]]) -> DataFrame:
        """Parse every numeric-capable column, staged so each intermediate is computed once."""
        raw = df.selectExpr("*", *[
            f"CASE WHEN _idx[{i}] > 0 THEN try_element_at(fields, _idx[{i}]) END AS w{i}" for i, _ in numeric])
        raw = raw.selectExpr("*", *[f"w{i} AS r{i}" for i, _ in numeric],
                             *[f"_dt[{i}] AS t{i}" for i, _ in numeric],
                             *[f"_dc[{i}] AS d{i}" for i, _ in numeric],
                             *[f"_idx[{i}] AS i{i}" for i, _ in numeric])
        texts = raw.selectExpr("*", *[f"{T.number_text_sql(f'r{i}')} AS n{i}" for i, _ in numeric])
        numbers = texts.selectExpr("*", *[
            x for i, _ in numeric for x in (
                f"{T.parse_number_sql(f'r{i}', f'n{i}')} AS p{i}",
                f"CASE WHEN startswith(t{i}, 'int') THEN {T.parse_whole_sql(f'r{i}', f'n{i}')} END AS q{i}")])
        out, flags, drop = [], [], []
        for i, dc in numeric:
            is_float = f"coalesce(startswith(t{i}, 'float'), false)"
            is_int = f"coalesce(startswith(t{i}, 'int'), false)"
            rounded = f"(CASE WHEN d{i} IS NOT NULL THEN {T.round_half_even_sql(f'p{i}', f'd{i}')} ELSE p{i} END)"
            integer = f"coalesce(q{i}, CASE WHEN abs(p{i}) < 9.2e18 THEN CAST(p{i} AS BIGINT) END)"
            if dc.out_type == "string":
                fv, iv, tv = f"CAST({rounded} AS STRING)", f"CAST({integer} AS STRING)", T.nullify_sql(f"r{i}")
            else:
                fv = f"try_cast({rounded} AS {dc.out_type})"
                iv = f"try_cast({integer} AS {dc.out_type})"
                tv = f"try_cast({T.nullify_sql(f'r{i}')} AS {dc.out_type})"
            out.append(f"CASE WHEN {is_float} THEN {fv} WHEN {is_int} THEN {iv} ELSE {tv} END AS {ident(dc.name)}")
            float_failed = f"({is_float} AND NOT {T.is_null_token_sql(f'r{i}')})"
            int_failed = f"({is_int} AND i{i} > 0)"
            flags.append(f"(record > 1 AND {ident(dc.name)} IS NULL AND ({float_failed} OR {int_failed})) AS f{i}")
            flags.append(f"(record > 1 AND {is_int}) AS g{i}")
            drop += [f"{x}{i}" for x in "writdnpq"]
        return numbers.selectExpr("*", *out).selectExpr("*", *flags).drop(*drop)

    @cached_property
    def typed(self) -> DataFrame:
        """One row per record (a null record for a file without any), typed values and flags.

        Numeric columns, the key and the group number are parsed as records are
        exploded; rows are then hash-partitioned on ``(path, key)`` to count key
        copies, and text, date and time columns are parsed after that exchange.
        The split keeps each generated code stage within JVM method limits.
        """
        recs = explode_records(self.planned, keep_empty_files=True, keep_text=True)
        unquoted = f"CASE WHEN contains(text, '\"') THEN transform(fields, f -> {unquote_sql('f')}) ELSE fields END"
        recs = recs.selectExpr("*", f"{unquoted} AS _uq").drop("fields", "text") \
            .withColumnRenamed("_uq", "fields")
        key_pos = self._key_pos() - 1
        first_row = "coalesce(record, 1) = 1"
        pre = recs.selectExpr(
            "*", f"_idx[{key_pos}] AS _key_i",
            f"CASE WHEN _group_i > 0 THEN try_element_at(fields, _group_i) END AS _gw",
            f"CASE WHEN _idx[{key_pos}] > 0 THEN try_element_at(fields, _idx[{key_pos}]) END AS _kw")
        pre = pre.selectExpr("*", "_gw AS _graw", "_kw AS _key")
        pre = pre.selectExpr("*", f"{T.parse_group_number_sql('_graw')} AS _gnum")
        per_file = ["path", "tenant", *self.carry, "n_records", "expected", "_group_i", "_idx", "_dt", "_dc"]
        pre = pre.selectExpr(
            *[ident(c) for c in per_file], "_key_i", "record", "n_fields", "fields",
            f"CASE WHEN {first_row} THEN header END AS header",
            f"CASE WHEN {first_row} THEN kept_spec END AS kept_spec",
            f"CASE WHEN {first_row} THEN missing_sources END AS missing_sources",
            f"CASE WHEN {first_row} THEN repeated_names END AS repeated_names",
            "_key",
            "CASE WHEN record > 1 THEN _graw END AS group_text",
            "CASE WHEN record > 1 THEN (CASE WHEN _group_i = 0 THEN 'missing column' "
            "WHEN _gnum IS NULL THEN 'not a number' "
            "WHEN NOT coalesce(array_contains(konserni, _gnum), false) THEN 'not allowed' END) END AS group_reason",
            f"(record > 1 AND NOT (_key_i = 0 OR {T.is_null_token_sql('_key')})) AS has_key",
        )
        cols = list(enumerate(self.columns))
        numeric = [(i, dc) for i, dc in cols if dc.kind == "value" and dc.numeric]
        pre = self._numeric_values(pre, numeric).drop("_dt", "_dc")

        # Only data records with a key can be copies of each other. Each other record has a window of
        # its own: the throw-away first record never counts, and empty keys do not meet in one task.
        same_key = "PARTITION BY path, CASE WHEN has_key THEN _key END, CASE WHEN NOT has_key THEN record END"
        counted = pre.selectExpr(
            "*",
            f"CASE WHEN has_key THEN count(1) OVER ({same_key}) END AS copies",
            f"(CASE WHEN has_key THEN min(record) OVER ({same_key}) END) = record AS first_copy")

        numeric_names = {dc.name for _, dc in numeric}
        textual = [(i, dc) for i, dc in cols if dc.name not in numeric_names and dc.kind != "key"]
        counted = counted.selectExpr("*", *[
            f"CASE WHEN _idx[{i}] > 0 THEN try_element_at(fields, _idx[{i}]) END AS w{i}" for i, _ in textual])
        counted = counted.selectExpr("*", *[f"w{i} AS r{i}" for i, _ in textual]).drop(
            *[f"w{i}" for i, _ in textual])
        values, flags = [], []
        for i, dc in cols:
            if dc.name in numeric_names:
                continue
            r = f"r{i}"
            if dc.kind == "key":
                values.append(f"_key AS {ident(dc.name)}")
            elif dc.kind == "date":
                values.append(f"{T.parse_date_sql(r)} AS {ident(dc.name)}")
                values.append(f"(record > 1 AND NOT {T.is_null_token_sql(r)}) AS e{i}")
                flags.append(f"(e{i} AND {ident(dc.name)} IS NULL) AS f{i}")
            elif dc.kind == "time":
                values.append(f"{T.parse_time_sql(r)} AS {ident(dc.name)}")
                values.append(f"(record > 1 AND NOT {T.is_null_time_sql(r)}) AS e{i}")
                flags.append(f"(e{i} AND {ident(dc.name)} IS NULL) AS f{i}")
            else:
                values.append(f"CAST({T.nullify_sql(r)} AS {dc.out_type}) AS {ident(dc.name)}")
        keep = [c for c in counted.columns if c not in ("fields", "_idx", "_key")
                and not re.fullmatch(r"r\d+", c)]
        flag_cols = [c for c in keep if re.fullmatch(r"[fg]\d+", c)]
        plain = [c for c in keep if c not in numeric_names and not re.fullmatch(r"[fg]\d+", c)]
        return counted.selectExpr(*[ident(c) for c in keep], *values).selectExpr(
            *[ident(c) for c in plain], *[ident(dc.name) for dc in self.columns], *flag_cols, *flags)

    def value_checks(self) -> list[tuple[str, str, str]]:
        """(flag column, finding, display column) for every per-value check."""
        out = []
        for i, dc in enumerate(self.columns):
            if dc.kind == "date":
                out.append((f"f{i}", "date", dc.name))
            elif dc.kind == "time":
                out.append((f"f{i}", "time", dc.name))
            elif dc.kind == "value" and dc.numeric:
                out.append((f"f{i}", "number|integer", dc.name))
        return out

    # ---- per file status -----------------------------------------------------------------
    def _conform_failed(self) -> Column:
        """A kept value longer than its base length, or null where the base forbids it."""
        bad = F.lit(False)
        for dc in self.columns:
            b = dc.base
            if b is None:
                continue
            c = F.col(dc.name)
            if dc.out_type == "string":
                limit = b.length if b.length is not None else 255
                bad = bad | F.coalesce(F.length(c) > limit, F.lit(False))
            if b.nullable is False and b.default_value is None:
                bad = bad | c.isNull()
        return bad

    @cached_property
    def status(self) -> DataFrame:
        """One row per file: counts, error flags and whether the batch passes."""
        t = self.typed
        is_data = F.col("record") > 1
        clean = F.col("has_key") & (F.col("copies") == 1)
        dup = F.col("has_key") & (F.col("copies") > 1)
        # Per-file arrays ride on each file's first row only, so they need no aggregation.
        per_file = t.where(F.coalesce(F.col("record"), F.lit(1)) == 1).select(
            "path", "tenant", *self.carry, F.col("n_records").alias("records"), "header", "kept_spec",
            "missing_sources", "repeated_names", "_group_i", "_key_i")
        agg = t.groupBy("path").agg(
            F.count_if(is_data & ~F.col("has_key")).alias("empty_keys"),
            F.count_if(dup).alias("duplicated_rows"),
            F.count_if(dup & F.col("first_copy")).alias("duplicated_keys"),
            F.count_if(clean).alias("clean_rows"),
            *[F.count_if(F.col(f) & ~F.col("g" + f[1:])).alias(f"number_{f}") if kind == "number|integer"
              else F.count_if(F.col(f)).alias(f"{kind}_{f}") for f, kind, _ in self.value_checks()],
            *[F.count_if(F.col(f) & F.col("g" + f[1:])).alias(f"integer_{f}")
              for f, kind, _ in self.value_checks() if kind == "number|integer"],
            F.count_if(F.lit(False) if not self.value_checks() else
                       _any([F.col(f) for f, _, _ in self.value_checks()])).alias("value_error_records"),
            F.count_if(F.col("group_reason").isNotNull()).alias("group_error_records"),
            F.count_if(F.col("n_fields") > F.col("expected")).alias("ragged_records"),
            F.count_if(clean & self._conform_failed()).alias("conform_error_records"),
        )
        agg = per_file.join(agg, "path")
        errors = ((F.col("value_error_records") > 0) | (F.col("group_error_records") > 0)
                  | (F.col("_group_i") == 0) | (F.col("ragged_records") > 0)
                  | (F.col("_key_i") == 0) | (F.col("clean_rows") == 0))
        return agg.select("*", (~errors).alias("passes"),
                          (~errors & (F.col("conform_error_records") == 0)).alias("conforms"))

    def materialize(self, folder: str) -> None:
        """Write the per-record rows and the per-file status once; later frames read them back."""
        typed = persist(self.typed, f"{folder}/records")
        self.__dict__["typed"] = typed
        self.__dict__["status"] = persist(self.status, f"{folder}/status")

    def load(self, *folders: str) -> None:
        """Read back what plans for parts of the files wrote (``materialize``)."""
        read = self.files.sparkSession.read
        self.__dict__["typed"] = read.parquet(*[f"{f}/records" for f in folders])
        self.__dict__["status"] = read.parquet(*[f"{f}/status" for f in folders])

    def findings(self) -> DataFrame:
        """path, tenant, severity, finding, column, records: every error and warning per file."""
        none_s = F.lit(None).cast("string")
        none_l = F.lit(None).cast("long")

        def item(active, severity, finding, column, records):
            return F.struct(active.alias("active"), F.lit(severity).alias("severity"),
                            F.lit(finding).alias("finding"), column.alias("column"),
                            records.cast("long").alias("records"))

        items = [item((F.col("group_error_records") > 0) | (F.col("_group_i") == 0), "error", "group", none_s,
                      F.when(F.col("_group_i") != 0, F.col("group_error_records")))]
        for f, kind, name in self.value_checks():
            if kind == "number|integer":
                for k in ("number", "integer"):
                    items.append(item(F.col(f"{k}_{f}") > 0, "error", k, F.lit(name), F.col(f"{k}_{f}")))
            else:
                items.append(item(F.col(f"{kind}_{f}") > 0, "error", kind, F.lit(name), F.col(f"{kind}_{f}")))
        items += [
            item(F.col("ragged_records") > 0, "error", "ragged", none_s, F.col("ragged_records")),
            item(F.col("_key_i") == 0, "error", "missing key", none_s, none_l),
            item(F.col("clean_rows") == 0, "error", "empty", none_s,
                 F.greatest(F.col("records") - 1, F.lit(0))),
        ]
        st = self.status
        fixed = st.select("path", "tenant", F.inline(F.array(*items))).where("active").drop("active")
        missing = st.select("path", "tenant", F.explode("missing_sources").alias("column")).select(
            "path", "tenant", F.lit("warning").alias("severity"), F.lit("missing column").alias("finding"),
            "column", none_l.alias("records"))
        repeated = st.select("path", "tenant", F.explode("repeated_names").alias("column")).select(
            "path", "tenant", F.lit("warning").alias("severity"), F.lit("repeated column").alias("finding"),
            "column", none_l.alias("records"))
        return fixed.unionByName(missing).unionByName(repeated)

    def clean_rows(self, require_conform: bool = False) -> DataFrame:
        """Rows of passing batches: tenant, path, record, carried columns, display columns."""
        ok = "conforms" if require_conform else "passes"
        good = self.status.where(F.col(ok)).select("path", "kept_spec")
        rows = self.typed.where(F.col("has_key") & (F.col("copies") == 1)).drop("kept_spec")
        return rows.join(good, "path").select(
            "tenant", "path", "record", *self.carry, "kept_spec", *[dc.name for dc in self.columns])

    def data_fields(self, wanted: str = "true") -> DataFrame:
        """One row per data record and kept spec column: path, record, tenant, spec entry, text.

        ``wanted`` is a SQL condition on the spec entry ``s``. Columns are found in the header once per file.
        """
        entry = ("named_struct('source_name', s.source_name, 'name', s.name, 'dtype', s.dtype, "
                 "'decimals', s.decimals, 'at', CAST(array_position(header, s.source_name) AS INT))")
        files = self.planned.selectExpr(
            "path", "tenant", "header", "rows", f"transform(filter(kept_spec, s -> {wanted}), s -> {entry}) AS wanted")
        recs = explode_records(files).where(F.col("record") > 1)
        # The outer transform cuts a record into its fields once, not again for each column.
        fields = recs.selectExpr("path", "tenant", "record", "inline(transform(array(fields), found -> transform("
                                 "wanted, s -> named_struct('source_name', s.source_name, 'name', s.name, "
                                 "'dtype', s.dtype, 'decimals', s.decimals, 'field', try_element_at(found, s.at))))[0])")
        return fields.select("*", F.expr(unquote_sql("field")).alias("text")).drop("field")

    def header_names(self) -> DataFrame:
        """path, tenant, spec, source_name and position of each first-copy header name."""
        return self.parsed.selectExpr(
            "path", "tenant", "spec", f"explode({header_first_index_sql('header')}) AS h"
        ).selectExpr("path", "tenant", "spec", "h.h AS source_name", "h.i AS header_pos")
