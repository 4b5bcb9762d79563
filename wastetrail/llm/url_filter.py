"""Judging web addresses by written rules and by how their characters run.

Rules decide first. For addresses that no rule fits, two Markov models of
characters, one of accepted and one of rejected addresses, give the odds that
the address is of either kind. The models have variable order: the chance of a
character after its last few mixes in the chances after ever shorter contexts,
by how often each was seen. The logarithm of the odds, divided by the length,
is compared with a threshold calibrated on addresses the models never saw.

The models are tables that Spark counts and joins, so they learn from every
address that a rule fits and may outgrow one machine's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sources.tables import read_table

#: Characters of context at most.
ORDER = 5
#: One in so many texts of addresses with a rule calibrates the threshold; the others teach the models.
HELD_OUT = 5
#: The threshold is a multiple of one part in so many.
STEPS = 1000
#: Log-odds are added up as multiples of one part in so many, so that their order does not matter.
PARTS = 1 << 30
#: A run is common if one in so many characters ends it, or more; so there are at most so many common runs.
COMMON = 1000
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, or null: its host is the address's or a parent of it, its path a prefix.

    Made for a list that people write; each rule is one comparison for each address.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted((r for r, _ in rules), key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start),
                      rule).otherwise(fits)
    return fits


def character_runs(texts: DataFrame) -> DataFrame:
    """One row per character of ``text``, and one for its end: ``run`` is the character and the ``ORDER`` before it."""
    framed = F.concat(F.lit("\x02" * ORDER), "text", F.lit("\x03"))
    every = F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))
    return texts.withColumn("run", F.explode(every))


def run_odds(runs: DataFrame) -> DataFrame:
    """The log-odds, in ``PARTS``, of each run's last character after the others: run, odds, times (rows with it).

    ``runs`` has the columns run, allow and block, the last two with how often each kind of address
    holds the run. Characters that a kind never has get a small chance (Witten-Bell smoothing).
    """
    ends = F.explode(F.array(*(F.right("run", F.lit(n)) for n in range(1, ORDER + 2))))
    seen = (runs.groupBy("run").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"),
                                    F.count(F.lit(1)).alias("times"))
            .select(ends.alias("run"), "allow", "block", "times")
            .groupBy("run").agg(*(F.sum(c).alias(c) for c in ("allow", "block", "times"))))
    # As many rows as there are different characters, at most, share a context.
    context = Window.partitionBy(F.expr("left(run, length(run) - 1)"))
    seen = persist(seen.select("run", "times", F.length("run").alias("size"), *(
        F.struct(F.col(kind).alias("seen"), F.sum(kind).over(context).alias("all"),
                 F.count(F.when(F.col(kind) > 0, 1)).over(context).alias("kinds")).alias(kind)
        for kind in ("allow", "block"))), new_folder(runs.sparkSession, "urls"))

    def chance(kind: str, shorter: Column) -> Column:
        n = F.col(kind)
        return F.when(n["all"] > 0, (n["seen"] + n["kinds"] * shorter) / (n["all"] + n["kinds"])).otherwise(shorter)

    least = F.lit(1 / 65536)
    chances = seen.where("size = 1").select("run", "times", chance("allow", least).alias("p"), chance("block", least).alias("q"))
    for size in range(2, ORDER + 2):
        chances = (seen.where(F.col("size") == size).withColumn("end", F.right("run", F.lit(size - 1)))
                   .join(chances.drop("times").withColumnRenamed("run", "end"), "end")
                   .select("run", "times", chance("allow", F.col("p")).alias("p"), chance("block", F.col("q")).alias("q")))
    return chances.select("run", F.round((F.log("p") - F.log("q")) * PARTS).cast("long").alias("odds"), "times")


def with_odds(runs: DataFrame, odds: DataFrame) -> DataFrame:
    """Add each run's odds. Common runs, such as the start of ``www.``, find theirs without meeting in one task."""
    common = F.col("times") * COMMON >= (odds.agg(F.sum("times")).first()[0] or 0)
    few, others = (odds.where(c).select("run", "odds") for c in (common, ~common))
    few = F.broadcast(few)  # at most COMMON rows
    return runs.join(few, "run").unionByName(runs.join(few, "run", "left_anti").join(others, "run"))


def best_threshold(held_out: DataFrame) -> float:
    """The margin that best parts held-out addresses: text margins with their numbers of either kind.

    Both kinds weigh the same. Zero if one of them is missing.
    """
    bins = sorted(held_out.groupBy(F.floor(F.col("margin") * STEPS).alias("step"))
                  .agg(F.sum("allow"), F.sum("block")).collect())
    if not bins:
        return 0.0
    steps, good, bad = np.array(bins, float).T
    if not good.sum() or not bad.sum():
        return 0.0
    right = good[::-1].cumsum()[::-1] / good.sum() + (bad.cumsum() - bad) / bad.sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(steps[best[len(best) // 2]]) / STEPS


def text_margins(addresses: DataFrame) -> DataFrame:
    """The margin of every text in ``addresses`` (text, and ruled: allow, block or null): text, margin.

    Each row with a verdict counts as an example. All examples with the same text either teach the
    models or calibrate the threshold.
    """
    texts = addresses.groupBy("text").agg(*(F.count(F.when(F.col("ruled") == kind, 1)).alias(kind)
                                            for kind in ("allow", "block")))
    # Characters carry a number instead of their whole address.
    texts = persist(texts.withColumn("held_out", F.expr(f"pmod(xxhash64(text), {HELD_OUT}) = 0"))
                    .withColumn("number", F.monotonically_increasing_id()), new_folder(addresses.sparkSession, "urls"))
    learnt = texts.select("text", *(F.when(F.col("held_out"), 0).otherwise(F.col(kind)).alias(kind)
                                    for kind in ("allow", "block")))
    odds = persist(run_odds(character_runs(learnt)), new_folder(addresses.sparkSession, "urls"))
    scores = (with_odds(character_runs(texts.select("text", "number")).select("number", "run"), odds)
              .groupBy("number").agg((F.sum("odds") / F.count(F.lit(1)) / PARTS).alias("margin")))
    scores = persist(texts.select("text", "number").join(scores, "number").drop("number"), new_folder(addresses.sparkSession, "urls"))
    threshold = best_threshold(texts.where("held_out and allow + block > 0").join(scores, "text"))
    return scores.withColumn("margin", F.col("margin") - threshold)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule (or null), verdict (allow or block), margin.

    All addresses that rules allow or block teach the models what either kind looks like, each once
    however many pages have it. Null urls have an empty host and path. ``margin`` is the models'
    log-odds above the threshold, null where a rule decides.
    """
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule)) if rules else F.lit(None)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    ruled = ruled.withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    # Which digits a number has says nothing.
    ruled = ruled.withColumn("text", F.regexp_replace(F.concat("host", "path"), r"\p{Nd}", "0"))
    margins = text_margins(ruled.select("host", "path", "text", "ruled").distinct())
    return (ruled.join(margins, "text")
            .withColumn("margin", F.when(F.col("rule").isNull(), F.col("margin")))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("margin") >= 0, "allow").otherwise("block")).alias("verdict"),
                    "margin"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the web address of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"))
