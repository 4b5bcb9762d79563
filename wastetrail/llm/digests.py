"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: What a text of no bytes gives.
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_digests(parts: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """SHA-256 of each key's texts, joined by ``separator`` in the given order: the key and ``sha256``.

    A key's rows pass through one task as a stream, which holds no more than a batch of them and the
    state of the digest. Keys, orders and texts are never null.
    """
    between = separator.encode()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for found, value in zip(batch[key].tolist(), batch[text].tolist()):
                if state is None or found != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = found, hashlib.sha256()
                else:
                    state.update(between)
                state.update(value.encode("utf-8"))
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, "sha256"])

    dealt = parts.select(key, order, text).repartition(key).sortWithinPartitions(key, order)
    kind = parts.schema[key].dataType.simpleString()
    return dealt.mapInPandas(digest, f"`{key}` {kind}, sha256 string")
