"""A quality classifier that learns from heuristics instead of labels.

Several simple rules look at each text and call it good or bad, or abstain.
Expectation-maximisation over how often they agree estimates how far each can
be trusted, without any labels, and gives each combination of their votes a
probability of being good. These probabilities are the targets of a linear
model over hashed runs of character kinds and coarse measures of the text,
which then scores every document.

All documents' votes are counted in Spark; the driver sees one row for each
combination of votes, 3 to the power of the number of rules at most. Only the
linear model is fitted on a bounded sample (``max_texts``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.llm.linear import fit_logistic, sigmoid
from wastetrail.llm.sampling import sample_texts
from wastetrail.sources.tables import read_table

BITS = 16
GOOD, BAD, ABSTAIN = 2, 1, 0
#: For each measure of a text, up to where it speaks for a good text and from where for a bad one.
RULES = {
    "symbol words": (0.05, 0.3),        # words that hold two marks in a row other than letters, digits and full stops
    "shouted letters": (0.15, 0.5),     # ASCII letters in upper case
    "doubled words": (0.03, 0.2),       # words equal to the one before
    "wordless marks": (0.05, 0.25),     # words without a letter or digit
    "repeated lines": (0.1, 0.5),       # characters in lines that came before
    "long words": (0.25, 0.6),          # words of over ten letters
    "odd words": (0.15, 0.4),           # neither a number nor letters in usual case with usual punctuation around
    "few different words": (0.4, 0.8),  # one less the share of different words, in windows of 200 words
}
#: Kinds of bytes: lower case letters and all beyond ASCII, upper case, digits, white space; marks stay.
KINDS = bytes.maketrans(
    bytes(range(97, 123)) + bytes(range(128, 256)) + bytes(range(65, 91)) + b"0123456789" + b"\t\n\v\f\r",
    b"a" * 154 + b"A" * 26 + b"0" * 10 + b" " * 5)
ENDS = b".,;:!?'\"()-"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,'\"()-")


def measures(text: bytes) -> np.ndarray | None:
    """What ``RULES`` look at, in their order; None for a text without words."""
    words = text.split()
    if not words:
        return None
    n = len(words)
    kinds = text.translate(KINDS)
    upper, lower = kinds.count(b"A"), kinds.count(b"a")
    symbol = sum(len(w) - len(w.translate(None, MARKS)) >= 2 for w in words) if len(
        text.translate(None, MARKS)) < len(text) else 0
    bare = sum(not w.translate(None, MARKS + b".,'\"()-") for w in words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    seen, again = set(), 0
    for line in lines:
        again += len(line) if line in seen else 0
        seen.add(line)
    odd = sum(w.strip(ENDS).strip(b"a0") not in (b"", b"A") for w in kinds.split())
    few = [1 - len(set(words[i:i + 200])) / len(words[i:i + 200]) for i in range(0, n, 200)]
    return np.array([symbol / n, upper / max(1, upper + lower), sum(map(eq, words, words[1:])) / n, bare / n,
                     again / len(text), sum(len(w) > 12 for w in words) / n, odd / n,
                     float(np.mean(few))])


def votes(found: np.ndarray | None) -> int:
    """The votes of all rules as one number, two bits for each."""
    if found is None:  # nothing to read: every rule objects
        return sum(BAD << 2 * i for i in range(len(RULES)))
    return sum((GOOD if x <= good else BAD if x >= bad else ABSTAIN) << 2 * i
               for i, (x, (good, bad)) in enumerate(zip(found, RULES.values())))


def label_model(counts: dict[int, int], steps: int = 200) -> dict[int, float]:
    """For each combination of votes the probability that a text is good, by expectation-maximisation.

    Each rule has its own chances of voting either way on good and on bad texts. At the start texts
    that no rule objects to count as good, which also settles which of the two kinds is the good one:
    most faults of a text show to a few rules only. For the same reason a rule is taken to object to
    one good text in a hundred at most.
    """
    patterns = list(counts)
    cast = np.array([[p >> 2 * i & 3 for i in range(len(RULES))] for p in patterns])
    weight = np.array([counts[p] for p in patterns], float)
    good = 0.95 * 0.2 ** (cast == BAD).sum(1)
    for _ in range(steps):
        log_odds = np.log((weight @ good + 1) / (weight @ (1 - good) + 1)) * np.ones(len(patterns))
        for rule in range(len(RULES)):
            share = np.array([[weight[cast[:, rule] == v] @ side[cast[:, rule] == v] + 0.5 for v in range(3)]
                              for side in (good, 1 - good)])
            share /= share.sum(1, keepdims=True)
            share[0, BAD] = min(share[0, BAD], 0.01)
            log_odds += np.log(share[0] / share[1])[cast[:, rule]]
        good = sigmoid(log_odds)
    return dict(zip(patterns, good.tolist()))


def features(text: bytes, found: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets and values: runs of character kinds by share, and each measure in steps of a tenth."""
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    # A run of lower case letters or of spaces says as much as one of them.
    keep = np.append(True, (kinds[1:] != kinds[:-1]) | ((kinds[1:] != 97) & (kinds[1:] != 32)))[:len(kinds)]
    mixed, buckets = kinds[keep].astype(np.uint32), []
    data = mixed
    for n in range(2, 5):
        mixed = mixed[:-1] * np.uint32(0x01000193) + data[n - 1:]
        buckets.append(((mixed + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    buckets = np.sort(np.concatenate(buckets))
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[:len(buckets)])
    value = np.sqrt(np.diff(np.append(first, len(buckets))) / max(1, len(buckets)))
    coarse = [zlib.crc32(f"{i}:{int(10 * x)}".encode()) % (1 << BITS)
              for i, x in enumerate(found if found is not None else ())]
    return (np.concatenate([buckets[first], np.array([*coarse, 0], np.uint32)]).astype(np.int64),
            np.concatenate([value, np.full(len(coarse), 0.5), [1.0]]))


def quality_score(text: bytes | None, weights: np.ndarray) -> float:
    text = text or b""
    buckets, values = features(text, measures(text))
    return float(sigmoid(weights[buckets] @ values))


def fit_scorer(texts: list[bytes | None], targets: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """Weights by hash bucket that give each text its target, a probability of being good."""
    rows = [features(t or b"", measures(t or b"")) for t in texts]
    return fit_logistic(np.concatenate([v for _, v in rows]), np.concatenate([b for b, _ in rows]),
                        np.cumsum([0, *(len(b) for b, _ in rows[:-1])]), targets, 1 << BITS, penalty, steps=300)


def score_quality(docs: DataFrame, max_texts: int = 4000) -> Column:
    """Fit both models on ``docs`` and return the quality score as a column of it, from 0 to 1.

    Null texts count as empty, and texts without words are bad.
    """
    spark = docs.sparkSession

    @F.pandas_udf("int")
    def votes_of(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(measures(t or b"")) for t in texts], dtype="int32")

    raw = F.col("text").cast("binary")
    counts = {r["votes"]: r["count"] for r in docs.select(votes_of(raw).alias("votes")).groupBy("votes").count().collect()}
    if not counts:
        return F.lit(0.0)
    good = label_model(counts)
    sample = [(t or "").encode(errors="replace") for t in
              sample_texts(docs, docs.select("doc_id"), max_texts)["text"]]
    targets = np.array([good.get(votes(measures(t)), 0.5) for t in sample])
    fitted = spark.sparkContext.broadcast(  # half a megabyte whatever the corpus holds
        fit_scorer(sample, targets) if sample else np.zeros(1 << BITS))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([quality_score(t, fitted.value) for t in texts], dtype="float64")

    return score(raw)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, all columns unchanged."""
    return docs.where(score_quality(docs) >= least)


def quality_scores(spark: SparkSession, base_dir: str, least: float = 0.5) -> DataFrame:
    """Score every document for quality: doc_id, score, kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (docs.withColumn("score", score_quality(docs)).select("doc_id", "score", (F.col("score") >= least).alias("kept")))
