"""Ledger snapshots that rewrite only what a merge touches.

A snapshot keeps each tenant's ledger in slices by the hash of the event key, of about a million rows each.
A merge reads and rewrites the slices that its keys fall into and leaves all others where they are, so one
new event in a large ledger costs one slice. Tenants that no merge has touched yet are read from the stored
table; the first merge moves them into slices.

Every snapshot records its columns. Columns that join the base spec are added and read as null in older
slices; columns that left it stay. The manifest is written last, so a failed run leaves the earlier snapshot
as the current one.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.operators.ledger import merge
from wastetrail.plans.workspace import compiled_methods

SLICE_ROWS = 1 << 20
MANIFEST = ("columns array<struct<name: string, type: string>>, stored string, moved array<string>, "
            "slices array<struct<tenant: string, number: int, of: int, rows: bigint, top: bigint, location: string>>")


@dataclass(frozen=True)
class Slice:
    """The events of a tenant whose key's hash leaves ``number`` when divided by ``of``."""

    tenant: str
    number: int
    of: int
    rows: int
    top: int  # the greatest Id in it
    location: str


def slice_number(key: str, of: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), of).cast("int")


def slices_for(rows: int, slice_rows: int) -> int:
    """How many slices hold so many rows: a power of two."""
    return 1 << max(0, (rows - 1) // slice_rows).bit_length()


@dataclass(frozen=True)
class LedgerSnapshot:
    """``columns`` (name and type) over a stored table without the tenants in ``moved``, and over slices."""

    spark: SparkSession
    columns: tuple[tuple[str, str], ...]
    stored: str | None = None
    moved: frozenset[str] = frozenset()
    slices: tuple[Slice, ...] = ()
    slice_rows: int = field(default=SLICE_ROWS, compare=False)

    @classmethod
    def of_table(cls, spark: SparkSession, location: str, base: list[tuple[str, str]]) -> "LedgerSnapshot":
        """The stored table as it is, with the columns of ``base`` that it lacks."""
        found = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(location).schema]
        return cls(spark, with_added(found, base), location)

    def _read(self, *locations: str) -> DataFrame:
        # A schema given by name reads columns that a file lacks as null.
        schema = ", ".join(f"`{n}` {t}" for n, t in self.columns)
        return self.spark.read.schema(schema).parquet(*locations)

    def df(self, tenants: list[str] | None = None) -> DataFrame:
        """The ledger, or only that of the given tenants, reading no slice of others."""
        wanted = [s.location for s in self.slices if tenants is None or s.tenant in tenants]
        return self._union(wanted, None if tenants is None else sorted(set(tenants) - self.moved))

    def _union(self, locations: list[str], unmoved: list[str] | None) -> DataFrame:
        parts = [self._read(*locations)] if locations else []
        if self.stored and unmoved != []:
            rows = self._read(self.stored)
            if unmoved is not None:
                rows = rows.where(F.col("tenant").isin(unmoved))
            elif self.moved:
                rows = rows.where(~F.col("tenant").isin(sorted(self.moved)))
            parts.append(rows)
        if not parts:
            return self.spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in self.columns))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def merge(self, combined: DataFrame, key: str, folder: str) -> tuple["LedgerSnapshot", DataFrame]:
        """The next snapshot, and the Id of each row of the combined batch (see ``operators.ledger.merge``)."""
        batch: dict[str, int] = {}
        carried = {n for n, _ in self.columns}
        for r in combined.groupBy("tenant", "present").agg(F.count(F.lit(1)).alias("n")).collect():
            batch[r["tenant"]] = batch.get(r["tenant"], 0) + r["n"]
            carried &= set(r["present"] or ())
        if not batch:
            return self, self.spark.createDataFrame([], f"tenant string, `{key}` string, inserted boolean, Id bigint")
        sizes = {t: (0, 0) for t in batch}  # stored rows and greatest Id
        for s in self.slices:
            if s.tenant in sizes:
                rows, top = sizes[s.tenant]
                sizes[s.tenant] = (rows + s.rows, max(top, s.top))
        unmoved = sorted(set(batch) - self.moved)
        if self.stored and unmoved:
            found = self._union([], unmoved).groupBy("tenant").agg(F.count(F.lit(1)).alias("n"), F.max("Id").alias("top"))
            sizes |= {r["tenant"]: (r["n"], r["top"] or 0) for r in found.collect()}

        # A tenant is dealt anew when it first moves, or when its slices have outgrown their size fourfold.
        of = {s.tenant: s.of for s in self.slices if s.tenant in batch}
        needed = {t: slices_for(sizes[t][0] + n, self.slice_rows) for t, n in batch.items()}
        anew = {t for t in batch if t not in of or needed[t] >= 4 * of[t]}
        of |= {t: needed[t] for t in anew}
        # One row per tenant of the batch: tenants are configuration, so this stays small.
        tenants = self.spark.createDataFrame([(t, of[t], sizes[t][1]) for t in batch], "tenant string, _of int, _top bigint")
        touched = {(t, i) for t in anew for i in range(of[t])}
        if set(batch) - anew:
            numbers = combined.join(F.broadcast(tenants), "tenant").select("tenant", slice_number(key, F.col("_of")))
            touched |= {tuple(r) for r in numbers.distinct().collect()}

        def rewritten(s: Slice) -> bool:
            return s.tenant in anew or (s.tenant, s.number) in touched

        old = self._union([s.location for s in self.slices if rewritten(s)], unmoved)
        rows, assigned = merge(old, combined, key, tops=tenants.select("tenant", "_top"), carried=carried)
        order = sorted(touched)
        places = self.spark.createDataFrame([(t, n, i) for i, (t, n) in enumerate(order)],
                                            "tenant string, _number int, slice int")
        dealt = (rows.join(F.broadcast(tenants.drop("_top")), "tenant")
                 .withColumn("_number", slice_number(key, F.col("_of")))
                 .join(F.broadcast(places), ["tenant", "_number"]).drop("_of", "_number").hint("rebalance", "slice"))
        with compiled_methods(dealt.sparkSession):
            dealt.write.mode("errorifexists").partitionBy("slice").parquet(f"{folder}/data")
        written = self.spark.read.parquet(f"{folder}/data").groupBy("slice").agg(
            F.count(F.lit(1)).alias("n"), F.max("Id").alias("top")).collect()
        new = [Slice(*order[r["slice"]], of[order[r["slice"]][0]], r["n"], r["top"], f"{folder}/data/slice={r['slice']}")
               for r in written]
        after = LedgerSnapshot(self.spark, self.columns, self.stored, self.moved | set(batch),
                               (*[s for s in self.slices if not rewritten(s)], *new), self.slice_rows)
        after.save(folder)
        return after, assigned

    def save(self, folder: str) -> None:
        """Write the manifest, from which ``load`` finds everything else."""
        row = (list(self.columns), self.stored, sorted(self.moved), [astuple(s) for s in self.slices])
        self.spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, base: list[tuple[str, str]] = ()) -> "LedgerSnapshot":
        """The snapshot whose manifest lies in ``folder``, with the columns of ``base`` that it lacks."""
        r = spark.read.parquet(f"{folder}/manifest").first()
        return cls(spark, with_added([tuple(c) for c in r.columns], base), r.stored, frozenset(r.moved),
                   tuple(Slice(*s) for s in r.slices))


def with_added(columns: list[tuple[str, str]], base: list[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    """Stored columns in their order, then new ones; none is dropped or changes its type."""
    known = {n for n, _ in columns}
    return (*columns, *[(n, t) for n, t in base if n not in known])
