"""The cumulative ledger: conform clean rows to it and merge batches into it.

The ledger holds ``tenant, Id, TapahtumaId`` and the base display columns.
A merge is set-based over every tenant at once:

* Batch rows are combined per ``(tenant, key)`` in application order: for each
  column the value of the last-applied file that carries the column wins
  (``max_by`` over the application order), so one pass handles one file per
  tenant (a daily run) or many (a backlog, a history rebuild, a stream).
* Stored rows join the combined batch on ``(tenant, key)``; a match takes the
  batch value of every column the batch carries, nulls included, and keeps the
  stored value elsewhere. Nothing is deleted.
* Keys not stored are inserted with new surrogate ids above the tenant's
  highest stored id. Numbering runs per hash bucket of the key with cumulative
  bucket offsets, so a tenant with a huge first load is numbered by many tasks.

Spark broadcasts a batch that its measured bytes allow for, and then never
shuffles the stored ledger; else both sides shuffle on ``(tenant, key)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wastetrail.sources.configs import BaseColumn

KEY = "TapahtumaId"
ID_BUCKETS = 64


def ledger_type(b: BaseColumn, date_name: str = "Pvm") -> str:
    if b.name == date_name:
        return "string"
    if b.dtype.startswith("float"):
        return f"decimal(16,{b.decimals})" if b.decimals is not None else "double"
    if b.dtype.startswith("int"):
        return "bigint"
    return "string"


def ledger_columns(base: list[BaseColumn], key: str = KEY) -> list[BaseColumn]:
    """Base columns other than the key, in spec order (the key is stored once, first)."""
    return [b for b in base if b.name != key]


def conform(clean: DataFrame, base: list[BaseColumn], key: str = KEY, date_name: str = "Pvm") -> DataFrame:
    """tenant, path, record, the key, base columns with ledger types, and ``present``.

    ``present`` lists the base display names the row's file carries; a merge
    keeps stored values in the others. Tenant extras are not stored.
    """
    out = [F.col("tenant"), F.col("path"), F.col("record"), F.col(key)]
    for b in ledger_columns(base, key):
        c = F.col(b.name) if b.name in clean.columns else F.lit(None)
        if b.name == date_name:
            c = F.date_format(c, "yyyy-MM-dd")
        c = c.cast(ledger_type(b, date_name))
        if b.default_value is not None:
            c = F.coalesce(c, F.lit(b.default_value).cast(ledger_type(b, date_name)))
        out.append(c.alias(b.name))
    names = [b.name for b in ledger_columns(base, key)]
    present = F.filter(F.transform("kept_spec", lambda s: s["name"]),
                       lambda n: n.isin(names))
    extra = [c for c in ("modification_time", "rank") if c in clean.columns]
    return clean.select(*out, F.array_distinct(present).alias("present"), *extra)


def combine_batches(rows: DataFrame, base: list[BaseColumn], order: Column | None, key: str = KEY) -> DataFrame:
    """One row per (tenant, key): per column the value of the last-applied file carrying it.

    ``order`` ranks files in application order (greater = applied later); with
    ``None`` every key occurs in one file only and rows pass through. Columns that
    the same files carry are taken together, as most files carry nearly all.
    """
    names = [b.name for b in ledger_columns(base, key)]
    if order is None:
        return rows.select("tenant", key, *names, "present")
    layouts = [set(r["present"]) for r in rows.select("present").distinct().collect()]
    together: dict[tuple[bool, ...], list[str]] = {}
    for n in names:
        together.setdefault(tuple(n in found for found in layouts), []).append(n)
    groups = list(together.values())
    # Few keys repeat, so rows are dealt by key at once instead of being combined before that too.
    ranked = rows.withColumn("_order", order).repartition("tenant", key)
    combined = ranked.groupBy("tenant", key).agg(*[
        F.max_by(F.struct(*group), F.when(F.array_contains("present", group[0]), F.col("_order"))).alias(f"_group_{i}")
        for i, group in enumerate(groups)])
    present = F.flatten(F.array(*[
        F.when(F.col(f"_group_{i}").isNotNull(), F.array(*map(F.lit, group))).otherwise(F.array().cast("array<string>"))
        for i, group in enumerate(groups)]))
    at = {n: f"_group_{i}" for i, group in enumerate(groups) for n in group}
    return combined.select("tenant", key, *[F.col(at[n])[n].alias(n) for n in names], present.alias("present"))


def merge(ledger: DataFrame, batch: DataFrame, key: str = KEY, id_buckets: int = ID_BUCKETS,
          tops: DataFrame | None = None, carried: set[str] = frozenset()) -> tuple[DataFrame, DataFrame]:
    """Merge a combined batch (``combine_batches``) into the ledger.

    The ledger's columns and types stay; those that the batch lacks keep their values. ``tops`` gives
    each tenant's greatest Id (tenant, _top) if ``ledger`` holds only some of its rows. ``carried``
    may name columns that every batch row carries, so that no row is searched for them. Returns
    ``(new_ledger, assigned)`` where ``assigned`` has one row per batch row and matching stored copy:
    tenant, key, inserted, Id.
    """
    def has(n: str) -> Column:
        return F.coalesce(F.col("_in_batch") if n in carried else F.array_contains("_present", n), F.lit(False))

    names = [n for n in ledger.columns if n not in ("tenant", "Id", key)]
    kinds = {n: ledger.schema[n].dataType for n in names}
    b = batch.select("tenant", key, *[
        (F.col(n) if n in batch.columns else F.lit(None)).cast(kinds[n]).alias(f"_b_{n}") for n in names],
        F.col("present").alias("_present"), F.lit(True).alias("_in_batch"))
    stored = ledger.select("tenant", "Id", key, *names)
    joined = stored.join(b, ["tenant", key], "left")
    updated_cols = [
        F.when(has(n), F.col(f"_b_{n}")).otherwise(F.col(n)).alias(n) for n in names]
    kept = joined.select("tenant", "Id", key, *updated_cols)

    stored_keys = stored.select("tenant", key).join(b.select("tenant", key), ["tenant", key], "left_semi")
    # Ids are given to keys alone, so that only these are dealt and sorted for it.
    new_keys = b.select("tenant", key).join(stored_keys.distinct(), ["tenant", key], "left_anti")
    with_ids = assign_new_ids(
        new_keys, ledger.groupBy("tenant").agg(F.max("Id").alias("_top")) if tops is None else tops, key, id_buckets)
    inserted = b.join(with_ids, ["tenant", key]).select(
        "tenant", "Id", key,
        *[F.when(has(n), F.col(f"_b_{n}")).alias(n) for n in names])
    new_ledger = kept.unionByName(inserted)

    matched = stored.select("tenant", "Id", key).join(b.select("tenant", key), ["tenant", key])
    assigned = matched.select("tenant", key, F.lit(False).alias("inserted"), "Id").unionByName(
        with_ids.select("tenant", key, F.lit(True).alias("inserted"), "Id"))
    return new_ledger, assigned


def assign_new_ids(new_rows: DataFrame, tops: DataFrame, key: str = KEY, buckets: int = ID_BUCKETS) -> DataFrame:
    """Distinct ids above each tenant's highest stored id in ``tops`` (from 1 for a new tenant).

    Rows are numbered within ``(tenant, hash bucket of key)`` ordered by key;
    bucket sizes are tiny per-tenant counts whose running sums give each
    bucket's offset. Numbering is deterministic for a given batch, so a task
    retry reproduces the same ids.
    """
    bucketed = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    sizes = bucketed.groupBy("tenant", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tenant").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.join(tops, "tenant", "left").select(
        "tenant", "_bucket",
        (F.coalesce("_top", F.lit(0)) + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_base"))
    numbered = bucketed.join(offsets, ["tenant", "_bucket"]).withColumn(
        "Id", (F.col("_base") + F.row_number().over(
            Window.partitionBy("tenant", "_bucket").orderBy(key))).cast("long"))
    return numbered.drop("_bucket", "_base")
