"""Toxicity scores from a linear model over character n-grams.

Every n-gram present in a text is a feature, hashed into a fixed table. A
feature's value is its naive Bayes log-count ratio: how much more often toxic
texts hold it than other texts. A logistic regression over these values gives
the score, and rows set aside from the fit calibrate it to a probability.

The model is fitted on the driver from a bounded sample of labelled texts
(``max_texts``); scoring reads every whole text where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.llm.linear import fit_logistic, sigmoid
from wastetrail.llm.sampling import sample_texts
from wastetrail.sources.tables import read_table

#: Bytes per n-gram: long ones hold a word's start with the space before it.
ORDERS = (5, 7, 8)
BITS = 20
#: N-grams hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 20


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than numpy's own hashing ``unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def ngram_buckets(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The sorted, distinct hash buckets of a text's n-grams, or those among them that ``wanted`` marks.

    Runs of white space count as one space.
    """
    raw = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode(errors="replace"), np.uint8)
    found = [np.empty(0, np.uint32)]
    for start in range(0, len(raw), BLOCK):
        data = raw[start:start + BLOCK + max(ORDERS) - 1].astype(np.uint32)
        mixed, block = data, [np.empty(0, np.uint32)]
        for n in range(2, max(ORDERS) + 1):
            mixed = mixed[:-1] * np.uint32(0x01000193) + data[n - 1:]
            if n in ORDERS:
                buckets = ((mixed + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                block.append(buckets if wanted is None else buckets[wanted.take(buckets)])
        found.append(_distinct(np.concatenate(block)))
    return _distinct(np.concatenate(found)) if len(found) > 2 else found[-1]


@dataclass
class Model:
    """``weights`` by n-gram bucket; ``slope`` and ``offset`` calibrate the summed weights."""

    weights: np.ndarray
    slope: float
    offset: float

    def __post_init__(self) -> None:
        self.telling = self.weights != 0

    def margin(self, text: str | None) -> float:
        return float(self.weights[ngram_buckets(text, self.telling)].sum())

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.slope * self.margin(text) + self.offset))


def fit(texts: list[str | None], labels: list[int], smoothing: float = 10.0, least_surety: float = 3.0,
        penalty: float = 1e-3) -> Model:
    """Fit the model; every fourth text calibrates the score instead of shaping the weights.

    N-grams whose log-count ratio is less than ``least_surety`` standard errors from zero carry no
    weight: they say little about a text, and a long text holds many of them. With labels of one kind only, every
    text scores that kind's share.
    """
    y = np.asarray(labels, float)
    if len(y) < 8 or y.min() == y.max():
        share = float(np.clip((y.sum() + 0.1) / (len(y) + 1), 0.01, 0.99))
        return Model(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(y)) % 4 == 3
    train = np.flatnonzero(~aside)
    toxic, clean, width = max(1.0, y[train].sum()), max(1.0, (1 - y[train]).sum()), 1 << BITS
    count = np.zeros((2, width))
    for i in train:
        count[int(y[i]), ngram_buckets(texts[i])] += 1
    share = toxic / (toxic + clean)
    count[0] += smoothing * (1 - share)
    count[1] += smoothing * share
    ratio = np.log(count[1] / toxic) - np.log(count[0] / clean)
    ratio[np.abs(ratio) < least_surety * np.sqrt(1 / count[0] + 1 / count[1])] = 0
    telling = np.flatnonzero(ratio)
    buckets = [ngram_buckets(t, ratio != 0) for t in texts]  # cheaper to find again than to hold them all
    held = [np.append(np.searchsorted(telling, buckets[i]), len(telling)) for i in train]
    values = np.append(ratio[telling], 1.0)
    columns = np.concatenate(held)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in held])[:-1]])
    fitted = fit_logistic(values[columns], columns, starts, y[train], len(telling) + 1, penalty)
    weights = np.zeros(width)
    weights[telling] = fitted[:-1] * ratio[telling]
    margins = np.array([weights[b].sum() for b in buckets])
    slope, offset = _calibrate(margins[aside], y[aside]) if 0 < y[aside].mean() < 1 else (1.0, float(fitted[-1]))
    return Model(weights, slope, offset)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins of texts that the weights never saw."""
    scale = margins.std() or 1.0
    x = np.column_stack([margins / scale, np.ones_like(margins)])
    beta = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.diag([1e-1, 1e-6])
        beta -= np.linalg.solve(hessian, x.T @ (p - labels) + [1e-1 * beta[0], 0])
    return float(beta[0] / scale), float(beta[1])


def score_texts(docs: DataFrame, model: Model, text: Column) -> Column:
    """The score of each text as a column of ``docs``: 0 to 1, a null text scored as an empty one."""
    # 8 MB whatever the corpus holds; plain arrays, which executors can load without this package.
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    slope, offset = model.slope, model.offset

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = Model(weights.value, slope, offset)
        for batch in batches:
            yield batch.map(fitted.score, na_action=None).astype(float)

    return score(text)


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels no model may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, base_dir: str, max_texts: int = 8000,
                    threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity: doc_id, held_out, score, predicted.

    The model learns from at most ``max_texts`` labelled documents outside the held-out fold.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~in_held_out_fold(F.col("doc_id")))
    sample = sample_texts(docs, labels.select("doc_id", F.col("toxic").alias("label")), max_texts)
    model = fit(sample["text"].tolist(), sample["label"].tolist())
    return (docs.withColumn("score", score_texts(docs, model, F.col("text")))
            .select("doc_id", F.coalesce(in_held_out_fold(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
