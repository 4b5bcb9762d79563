"""Mixing sources to target weights by balanced sampling.

Each source gets a share of the words by its weight. A document is taken as
often as its source's rate says, rounded up or down. The cube method does the
rounding: it moves the fractional parts of three documents at a time along the
direction that changes neither their words nor their number in sum, until one
of them is whole. Sources are worked on in blocks, whose few undecided
documents meet again, until a small landing problem is left for each source.
There the choice nearest to both totals is made.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from wastetrail.llm.columns import spare_name
from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sources.tables import read_table

#: Documents in a block, about, and how many of them stay undecided there.
BLOCK, UNDECIDED = 8192, 12


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the ``weights`` in turn, repeating. They share
    ``share`` times all words; none gets more than ``most`` times its own, and what is above goes
    to the others by weight.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = dict(zip(order, cycle(weights)))
    left, free, targets = share * sum(sizes.values()), list(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
            left -= targets[s] if full else 0
        free = [s for s in free if s not in targets]
    return targets


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, leave: int) -> np.ndarray:
    """Make all but ``leave`` chances 0 or 1 without changing their sum or that of chance times size.

    Those left have sizes near the largest one, half of it, a quarter and so on, as far as there are
    such, so that their landing can come close to the totals.
    """
    size, chance = sizes.astype(float).tolist(), chances.tolist()
    waiting = [i for i in np.argsort(sizes, kind="stable").tolist() if 0 < chance[i] < 1]
    if len(waiting) <= leave:
        return chances
    for halvings in range(leave - 2):
        wanted = max(size) / 2 ** halvings
        waiting.pop(min(range(len(waiting)), key=lambda place: abs(size[waiting[place]] - wanted)))
    rng.shuffle(waiting)
    window, draws = [], iter(rng.random(len(waiting) + 1).tolist())
    while len(waiting) + len(window) > 2:
        while len(window) < 3:
            window.append(waiting.pop())
        a, b, c = (size[i] for i in window)
        steps = (b - c, c - a, a - b)
        if not any(steps):
            steps = (1.0, -1.0, 0.0)
        up = min((1 - chance[i] if v > 0 else chance[i]) / abs(v) for i, v in zip(window, steps) if v)
        down = min((chance[i] if v > 0 else 1 - chance[i]) / abs(v) for i, v in zip(window, steps) if v)
        move = up if next(draws) * (up + down) < down else -down
        for i, v in zip(window, steps):
            chance[i] += move * v
            if chance[i] < 1e-9 or chance[i] > 1 - 1e-9:
                chance[i] = float(round(chance[i]))
        window = [i for i in window if 0 < chance[i] < 1]
    return np.array(chance)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last few documents together, as near to both totals as can be."""
    chances = chances.copy()
    last = np.flatnonzero((chances > 0) & (chances < 1))
    if len(last):
        choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        words = np.abs(choices @ sizes[last] - chances[last] @ sizes[last])
        number = np.abs(choices.sum(1) - chances[last].sum())
        chances[last] = choices[np.argmin(words + 0.01 * sizes[last].mean() * number)]
    return chances


def _decide(units: DataFrame, keys: list[str], final: bool) -> DataFrame:
    """One pass of the cube method in each group of ``keys``; the result is cut from its lineage."""
    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ignore_index=True)
        rng = np.random.default_rng(zlib.crc32(repr(group[keys].iloc[0].tolist()).encode()))
        sizes = group["size"].to_numpy()
        chances = flight(sizes, group["chance"].to_numpy(), rng, UNDECIDED)
        return group.assign(chance=land(sizes, chances) if final else chances)[columns]

    columns = units.columns
    return persist(units.groupBy(*keys).applyInPandas(decide, units.schema),
                   new_folder(units.sparkSession, "mixing"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target (of the source), copies.

    ``copies`` is how often the mix takes the document, at most ``most`` times rounded up. The source
    list, which the weights are given for, is read to the driver. A null text has no words, a null
    source is a source of its own, and rows that repeat an id are decided one by one. Reruns agree.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = persist(docs.select("doc_id", "source", words.alias("size")), new_folder(spark, "mixing"))
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets({r["source"]: r["size"] for r in found}, weights, share, most)
    rows = [(r["source"], r["size"], targets[r["source"]], r["n"], targets[r["source"]] / max(1, r["size"]))
            for r in found]
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, documents long, rate double")
    units = (sized.withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))).drop("s")
             .withColumn("sure", F.floor(F.col("rate") + 1e-9))
             .withColumn("chance", F.greatest(F.col("rate") - F.col("sure"), F.lit(0.0)))
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BLOCK)))
             .drop("rate"))
    decided, fewest = [], max((r["n"] for r in found), default=0)
    while fewest > BLOCK:  # then a source's undecided documents fit into one block
        passed = _decide(units, ["source", "block"], final=False)
        decided.append(passed.where("chance in (0, 1)"))
        units = passed.where("chance not in (0, 1)").withColumn(
            "documents", F.ceil(F.col("documents") * UNDECIDED / BLOCK) + UNDECIDED)
        units = units.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BLOCK)))
        fewest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    result = _decide(units, ["source"], final=True)
    for part in decided:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("sure") + F.col("chance")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  most: float = 2) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, all columns unchanged.

    Where several rows have one id, each is taken as often as the one taken most.
    """
    copies = mix(docs, weights, share, most).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    times, spare = F.explode(F.array_repeat(F.lit(0), F.col("c.copies"))), spare_name(docs)
    found = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return found.select("d.*", times.alias(spare)).drop(spare)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents' sources by the weights 5, 2 and 1 in turn: the words taken of each document."""
    return (mix(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
