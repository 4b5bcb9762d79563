"""ESRS E5-5 waste figures over the ledger.

All figures come from one aggregation grouped by tenant with conditional sums
per hazard class, so both classes always appear (zeros when a class has no
rows) without joining against a tenant list. Sums are exact decimals: each
per-row term is cast to a fixed scale before summing and each sum to a
narrower precision before sums are added, so no scale is lost; doubles appear
only in the output. Partial aggregation makes a hot tenant cost one small row
per task before the shuffle.

With w the weight, m and e the material and energy recovery rates as
fractions, D the final-disposal flag and s = m + e:

* recovery = sum (m + e) * w over rows not D (a null term adds nothing)
* disposal = sum w over D rows
* recycling = sum m * w, other recovery = sum e * w, over all rows
* landfilling = sum w over D rows with s exactly 0 or 1
* other disposal = sum w over D rows with 0 < s < 1
* non-recycled weight = other recovery + incineration + landfilling + other disposal
* non-recycled percentage = weight / (recovery + disposal) * 100, 0 when that total is 0
* preparation for reuse and incineration are always 0
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.waste import is_final_disposal, is_hazardous

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
TERM = "decimal(30,7)"
SUM = "decimal(28,7)"

FIGURES = ["recovery", "disposal", "preparation_for_reuse", "recycling", "other_recovery_operations",
           "incineration", "landfilling", "other_disposal_operations", "non_recycled_weight"]
# What is summed up; the figures derive from it.
TERMS = ["recovery", "disposal", "recycling", "other_recovery_operations", "landfilling", "other_disposal_operations"]


def _percentage(part: Column, total: Column) -> Column:
    """100 * part / total to 2 decimals, half away from zero; rounded once, by whole-number division."""
    hundredths = F.call_function("div", F.abs(part) * F.lit(20000).cast("decimal(5,0)") + F.abs(total),
                                 F.abs(total) * F.lit(2).cast("decimal(1,0)"))
    return F.signum(part) * F.signum(total) * hundredths / 100


def _terms(weight: str, material: str, energy: str, ewc: str, group: str) -> dict[str, Column]:
    fraction = F.lit(0.01).cast("decimal(2,2)")
    w = F.col(weight).cast("decimal(16,3)")
    m = F.col(material).cast("decimal(16,2)")
    e = F.col(energy).cast("decimal(16,2)")
    d = is_final_disposal(F.col(group))
    s = m + e  # percent
    return {
        "recovery": F.when(~d, (s * w).cast("decimal(27,5)") * fraction),
        "disposal": F.when(d, w),
        "recycling": (m * w).cast("decimal(27,5)") * fraction,
        "other_recovery_operations": (e * w).cast("decimal(27,5)") * fraction,
        "landfilling": F.when(d & ((s == 0) | (s == 100)), w),
        "other_disposal_operations": F.when(d & (s > 0) & (s < 100), w),
    }


def event_day(date: str = "Pvm") -> Column:
    """The day of an event; null if its text is no ISO date."""
    return F.when(F.col(date).rlike(ISO_DATE), F.try_to_date(F.col(date), "yyyy-MM-dd"))


def class_sums(weight: str = "Paino", material: str = "Materiaalihyotyaste", energy: str = "Energiahyotyaste",
               ewc: str = "EWCkoodi", group: str = "Tuoteryhma", times: str | None = None) -> list[Column]:
    """The exact sums behind the figures, those of hazardous waste as ``h_`` and a name, of other waste as ``n_``.

    ``times`` names a column with how often a row counts; it is negative where a row takes back what it gave.
    """
    h = is_hazardous(F.col(ewc))
    sums = []
    for cls, flag in (("n", ~h), ("h", h)):
        for name, term in _terms(weight, material, energy, ewc, group).items():
            term = F.when(flag, term).cast(TERM)
            if times is not None:
                term = (term.cast(SUM) * F.col(times).cast("decimal(9,0)")).cast(TERM)
            sums.append(F.coalesce(F.sum(term), F.lit(0)).cast(SUM).alias(f"{cls}_{name}"))
    return sums


def class_figures(sums: DataFrame, *others: str) -> DataFrame:
    """Two rows, one per hazard class, for each row of ``class_sums`` with first_day and last_day; ``others`` stay."""
    zero = F.lit(0).cast(SUM)
    classes = []
    for cls, hazardous in (("n", False), ("h", True)):
        c = {name: F.col(f"{cls}_{name}") for name in TERMS}
        weight_nr = (c["other_recovery_operations"] + c["landfilling"] + c["other_disposal_operations"]).cast(SUM)
        total = (c["recovery"] + c["disposal"]).cast(SUM)
        classes.append(F.struct(
            F.lit(hazardous).alias("hazardous"),
            c["recovery"].alias("recovery"), c["disposal"].alias("disposal"),
            zero.alias("preparation_for_reuse"), c["recycling"].alias("recycling"),
            c["other_recovery_operations"].alias("other_recovery_operations"),
            zero.alias("incineration"), c["landfilling"].alias("landfilling"),
            c["other_disposal_operations"].alias("other_disposal_operations"),
            weight_nr.alias("non_recycled_weight"),
            F.when(total != 0, _percentage(weight_nr, total)).otherwise(F.lit(0))
            .cast("decimal(20,2)").alias("non_recycled_percentage"),
        ))
    period = F.when(F.col("first_day").isNotNull(), F.concat(
        F.date_format("first_day", "yyyy-MM-dd"), F.lit(" - "), F.date_format("last_day", "yyyy-MM-dd")))
    return sums.select(*others, period.alias("reporting_period"), F.inline(F.array(*classes)))


def waste_aggregate(ledger: DataFrame) -> DataFrame:
    """One row per tenant and hazard class with exact decimal figures and the tenant's date range."""
    return class_figures(ledger.groupBy("tenant").agg(
        *class_sums(), F.min(event_day()).alias("first_day"), F.max(event_day()).alias("last_day")), "tenant")


def waste_figures(ledger: DataFrame) -> DataFrame:
    """Unrounded figures as doubles; the percentage rounded to 2 decimals."""
    agg = waste_aggregate(ledger)
    return agg.select("tenant", "hazardous", *[F.col(f).cast("double").alias(f) for f in FIGURES],
                      F.col("non_recycled_percentage").cast("double").alias("non_recycled_percentage"))


def rounded_report(agg: DataFrame, unit: str = "tonnes", others: tuple[str, ...] = ()) -> DataFrame:
    """Weights rounded to 3 decimals half away from zero, as decimals; period and unit added. ``others`` stay."""
    return agg.select(
        "tenant", *others, "hazardous",
        *[F.round(F.col(f), 3).cast("decimal(25,3)").alias(f) for f in FIGURES],
        "non_recycled_percentage", "reporting_period", F.lit(unit).alias("unit"))


def report_rows(agg: DataFrame, unit: str = "tonnes", others: tuple[str, ...] = ()) -> DataFrame:
    """The rounded report with its figures as doubles."""
    return rounded_report(agg, unit, others).select(
        "tenant", *others, "hazardous", *[F.col(f).cast("double").alias(f) for f in FIGURES],
        F.col("non_recycled_percentage").cast("double").alias("non_recycled_percentage"), "reporting_period", "unit")


def waste_report(ledger: DataFrame, unit: str = "tonnes") -> DataFrame:
    return report_rows(waste_aggregate(ledger), unit)


def _class_object(prefix: str) -> Column:
    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}")

    return F.struct(
        F.struct(c("recovery").alias("recovery"), c("disposal").alias("disposal")).alias("totalWasteGenerated"),
        F.struct(c("preparation_for_reuse").alias("preparationForReuse"), c("recycling").alias("recycling"),
                 c("other_recovery_operations").alias("otherRecoveryOperations")).alias("recovery"),
        F.struct(c("incineration").alias("incineration"), c("landfilling").alias("landfilling"),
                 c("other_disposal_operations").alias("otherDisposalOperations")).alias("disposal"),
        F.struct(c("non_recycled_weight").alias("weight"),
                 c("non_recycled_percentage").alias("percentage")).alias("nonRecycled"),
    )


def report_documents(ledger: DataFrame, unit: str = "tonnes") -> DataFrame:
    """tenant, report: the nested report document as JSON text (non-ASCII unescaped)."""
    rep = rounded_report(waste_aggregate(ledger), unit)
    row = F.struct(*[F.col(f) for f in FIGURES], F.col("non_recycled_percentage"))
    per_tenant = rep.groupBy("tenant").agg(
        F.first("reporting_period").alias("reporting_period"), F.first("unit").alias("unit"),
        F.max(F.when(~F.col("hazardous"), row)).alias("n"),
        F.max(F.when(F.col("hazardous"), row)).alias("h"))
    doc = F.struct(
        F.col("reporting_period").alias("reportingPeriod"), F.col("unit").alias("unit"),
        F.struct(_class_object("n").alias("nonHazardous"), _class_object("h").alias("hazardous"))
        .alias("wasteByHazardousness"))
    return per_tenant.select("tenant", F.to_json(doc, {"ignoreNullFields": "false"}).alias("report"))


def composition(ledger: DataFrame, weight: str = "Paino", ewc: str = "EWCkoodi", date: str = "Pvm") -> DataFrame:
    """Each tenant's waste by year and catalogue code, with subtotals, shares and the weight of the year before.

    A code's six digits count, whatever blanks and asterisks it is written with; anything else is 'unknown'.
    Events are added up by code first, and subtotals from those sums.
    """
    digits = F.regexp_replace(ewc, r"[ *]", "")
    code = F.when(digits.rlike(r"^[0-9]{6}\z"), digits).otherwise("unknown")
    year = F.when(F.col(date).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.year(F.try_to_date(date, "yyyy-MM-dd")))
    by_code = ledger.groupBy("tenant", year.alias("year"), code.alias("full")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(weight), F.lit(0)).cast("decimal(28,3)").alias("weight"))

    def level(name: str, of: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), of.alias("code"))

    def first(n: int) -> Column:
        return F.when(F.col("full") == "unknown", "unknown").otherwise(F.left("full", F.lit(n)))

    levels = F.array(level("total", F.lit("all")), level("chapter", first(2)), level("subchapter", first(4)),
                     level("code", F.col("full")))
    rows = by_code.select("tenant", "year", "events", "weight", F.inline(levels)).groupBy(
        "tenant", "year", "level", "code").agg(
        F.sum("events").alias("events"), F.sum("weight").cast("decimal(28,3)").alias("weight"))
    totals = rows.where("level = 'total'").select("tenant", F.col("year").alias("_year"), F.col("weight").alias("total"))
    before = rows.select("tenant", "level", "code", (F.col("year") + 1).alias("year"), F.col("weight").alias("previous"))
    rows = rows.join(before, ["tenant", "level", "code", "year"], "left").alias("r").join(
        totals.alias("t"), (F.col("r.tenant") == F.col("t.tenant")) & F.col("year").eqNullSafe(F.col("_year")))
    return rows.select(
        "r.tenant", "year", "level", "code", "events", F.col("weight").cast("decimal(38,3)").alias("weight"),
        F.when(F.col("total") != 0, _percentage(F.col("weight"), F.col("total"))).cast("double").alias("share"),
        F.col("previous").cast("decimal(38,3)").alias("previous_weight"))
