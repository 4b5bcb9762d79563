"""Bounded samples of texts for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def sample_texts(docs: DataFrame, rows: DataFrame, max_texts: int) -> pd.DataFrame:
    """At most ``max_texts`` rows of ``rows`` (doc_id and labels) with the texts of ``docs``, in random order.

    Ids are chosen by their hash, so reruns take the same ones, and before the join, so that only
    chosen texts leave the scan. Rows with nulls take no part.
    """
    chosen = (rows.dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_texts ids at most
    return found.toPandas().sort_values(["doc_id", "text"], ignore_index=True).sample(frac=1, random_state=7)
