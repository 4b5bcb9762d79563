"""What each of many merges left in the ledger, without running them one by one.

A merge gives an event the values of the columns that its file carries and leaves the others. So after any merge an
event holds, per column, the last value that a merge up to then gave it: one window over the event's merges, of which
there is at most one per file.

Reports add up. A merge changes a tenant's report by what its events give now less what they gave before, so all
reports are running sums of those changes, and the ledger is read once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.operators.report import SUM, class_figures, class_sums, event_day, report_rows

#: The ledger columns that a report depends on.
REPORT_COLUMNS = ["Pvm", "Tuoteryhma", "Paino", "Materiaalihyotyaste", "Energiahyotyaste", "EWCkoodi"]
#: Merges of a tenant are numbered below 2 to this power.
PLACE_BITS = 30


def running_values(merges: DataFrame, names: list[str], event: list[str], order: list[str]) -> DataFrame:
    """Replace ``names`` by what each event holds after each merge; ``present`` lists the columns a merge carries."""
    so_far = Window.partitionBy(*event).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = {n: F.last(F.when(F.array_contains("present", n), F.struct(F.col(n).alias("value"))), ignorenulls=True)
            .over(so_far)["value"] for n in names}
    others = [c for c in merges.columns if c not in names and c != "present"]
    return merges.select(*others, *[last[n].alias(n) for n in names])


def event_versions(merges: DataFrame, names: list[str], key: str) -> DataFrame:
    """Every version of every event: version, source_path, valid_from, valid_to, changed and ``names``.

    ``merges`` are the merged rows of all files into an empty ledger: tenant, ``key``, path, modification_time,
    ``names`` and present. Files merge by modification time, then path. A merge that changes nothing makes no version.
    """
    order = ["modification_time", "path"]
    event = Window.partitionBy("tenant", key).orderBy(*order)
    states = running_values(merges.select("tenant", key, *order, *names, "present"), names, ["tenant", key], order)
    states = states.withColumn("_before", F.lag(F.struct(*names)).over(event))
    differing = F.array_compact(F.array(*[F.when(~F.col(n).eqNullSafe(F.col("_before")[n]), n) for n in names]))
    first = F.col("_before").isNull()
    versions = states.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differing))
    return versions.where(first | (F.size("changed") > 0)).select(
        "tenant", key, F.row_number().over(event).alias("version"), F.col("path").alias("source_path"),
        F.col("modification_time").alias("valid_from"), F.lead("modification_time").over(event).alias("valid_to"),
        "changed", *names)


def report_changes(merges: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """What the events of each day give a tenant's report more or less from each merge on: sums and events.

    ``merges`` are merged rows: tenant, ``key``, place (1, 2, ... in the tenant's merge order), the ledger's columns
    and present. Place 0 has what ``ledger``, which they merge into, gives itself.
    """
    names, event = REPORT_COLUMNS, ["tenant", key, "copy"]
    # A merge changes every stored copy of a key alike, so equal copies go on as one row with their number.
    stored = (ledger.join(merges.select("tenant", key), ["tenant", key], "left_semi").groupBy("tenant", key, *names)
              .agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("copy", F.row_number().over(Window.partitionBy("tenant", key).orderBy(*names))))
    merged = (merges.select("tenant", key, "place", *names, "present")
              .join(stored.select(*event, "copies"), ["tenant", key], "left").fillna({"copy": 0, "copies": 1}))
    before = stored.withColumns({"place": F.lit(0), "present": F.array(*map(F.lit, names))})
    states = running_values(before.unionByName(merged), names, event, ["place"])
    until = F.lead("place").over(Window.partitionBy(*event).orderBy("place"))
    # An event gives its values from one merge on and takes them back at its next.
    given = states.withColumn("until", until).select("tenant", *names, F.inline(F.array(
        F.struct("place", F.col("copies").alias("times")),
        F.struct(F.col("until").alias("place"), (-F.col("copies")).alias("times"))))).where("place > 0")
    whole = ledger.select("tenant", *names, F.lit(0).alias("place"), F.lit(1).cast("long").alias("times"))
    return whole.unionByName(given).groupBy("tenant", "place", event_day().alias("day")).agg(
        *class_sums(times="times"), F.sum("times").alias("events"))


def _periods(changes: DataFrame, places: DataFrame) -> DataFrame:
    """The first and last day with events after each merge in ``places``: tenant, place, first_day, last_day.

    A day has events during spans of merges. Each span is cut into blocks of 2, 4, 8, ... merges that start at
    multiples of their size, and a merge looks up the few blocks that it lies in, so spans and merges never meet in
    pairs.
    """
    day = Window.partitionBy("tenant", "day").orderBy("place")
    spans = changes.where("day IS NOT NULL").select(
        "tenant", "day", "place", F.sum("events").over(day).alias("held"),
        F.coalesce(F.lead("place").over(day), F.lit(1 << PLACE_BITS)).alias("until")).where("held > 0")
    bits = F.explode(F.sequence(F.lit(0), F.lit(PLACE_BITS))).alias("bits")
    # From the first whole block of each size to the one after the last; odd ends belong to no larger block.
    ends = spans.select("tenant", "day", "place", "until", bits).selectExpr(
        "tenant", "day", "bits", "-shiftright(-place, bits) AS first", "shiftright(until, bits) AS next").where("first < next")
    blocks = ends.selectExpr("tenant", "day", "bits", "explode(array_compact(array("
                             "IF(first % 2 = 1, first, NULL), IF(next % 2 = 1, next - 1, NULL)))) AS block")
    days = blocks.groupBy("tenant", "bits", "block").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return (places.select("tenant", "place", bits).withColumn("block", F.expr("shiftright(place, bits)"))
            .join(days, ["tenant", "bits", "block"]).groupBy("tenant", "place")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))


def report_versions(changes: DataFrame, files: DataFrame) -> DataFrame:
    """The report after each merged file: tenant, version, source_path, hazardous and the report's columns.

    ``changes`` come from ``report_changes``; ``files`` has tenant, path and place. Files that leave a tenant without
    any ledger rows have no report.
    """
    sums = [c for c in changes.columns if c not in ("tenant", "place", "day", "events")]
    # From here on there is one row per file.
    so_far = Window.partitionBy("tenant").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    totals = (changes.groupBy("tenant", "place").agg(*[F.sum(c).alias(c) for c in [*sums, "events"]])
              .join(files.select("tenant", "place", "path"), ["tenant", "place"], "full")
              .select("tenant", "place", "path", F.sum("events").over(so_far).alias("events"),
                      *[F.sum(c).over(so_far).cast(SUM).alias(c) for c in sums])
              .where("path IS NOT NULL AND events > 0"))
    versions = totals.join(_periods(changes, files), ["tenant", "place"], "left").select(
        "*", F.row_number().over(Window.partitionBy("tenant").orderBy("place")).alias("version"),
        F.col("path").alias("source_path"))
    others = ("version", "source_path")
    return report_rows(class_figures(versions, "tenant", *others), others=others)
