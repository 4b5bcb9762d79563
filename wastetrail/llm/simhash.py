"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has one bit per position, set if more than half the hashes of
the text's word shingles have it set, so similar texts differ in few bits.
Equal fingerprints are one row from then on. Distinct ones are laid out in
tiles by the bit counts of their four 16-bit quarters. Two fingerprints that
differ in r bits have quarter counts that differ by r in sum at most, so only
tiles that near each other are compared, each pair of tiles as one numpy
exclusive-or with bit counts. No link within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.llm.columns import spare_name
from wastetrail.llm.components import connected_components
from wastetrail.llm.shares import per_share, share_of, shares_seen
from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sources.tables import read_table

SEED = 42
#: Shingles whose bits are counted at a time, so that a very long text needs little memory.
BLOCK = 1 << 16
#: Fingerprints in a tile, about.
TILE = 2048


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z count as lower case and words end at ASCII white space. Fewer words than a shingle needs
    form one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles)
    total, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), "<u8")):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _quarter_counts(value: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def _steps(radius: int) -> list[tuple[int, int, int, int]]:
    """Differences of quarter counts up to the radius in sum, one of each pair of opposite ones."""
    span = range(-radius, radius + 1)
    return [d for d in ((i, j, k, m) for i in span for j in span for k in span for m in span)
            if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]


def _hang_below_least(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn links into a link from each node to the least node it is connected with here.

    A dense group of similar texts has far more links than nodes; what they connect stays the same.
    """
    nodes = np.sort(np.concatenate([a, b]))
    nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
    a, b, least = np.searchsorted(nodes, a), np.searchsorted(nodes, b), np.arange(len(nodes))
    while True:
        lower, now = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(now, a, lower)
        np.minimum.at(now, b, lower)
        now = now[now]
        if (now == least).all():
            moved = least != np.arange(len(nodes))
            return nodes[moved], nodes[least[moved]]
        least = now


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` (column fingerprint) within the radius."""
    counted = distinct.select("fingerprint", F.array(*_quarter_counts(F.col("fingerprint"))).alias("ones"))
    # One row for each of at most 17 ** 4 combinations of quarter counts.
    shares = counted.groupBy("ones").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("shares"))
    tiles = (counted.join(shares, "ones")
             .groupBy("ones", F.expr("pmod(xxhash64(fingerprint), shares)").alias("share"))
             .agg(F.collect_list("fingerprint").alias("tile")))  # TILE values, about
    steps = F.array(*(F.array(*map(F.lit, d)) for d in _steps(radius)))
    left = (tiles.withColumn("step", F.explode(steps))
            .select(F.zip_with("ones", "step", lambda x, d: x + d).alias("ones"), F.col("share").alias("other"),
                    F.col("tile").alias("left"), F.forall("step", lambda d: d == 0).alias("alike")))
    pairs = (left.join(tiles, "ones").where("not alike or other <= share")
             .select("left", F.col("tile").alias("right")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
                i, j = np.nonzero(np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius)
                a, b = left[i], right[j]
                apart = a != b
                if apart.any():
                    node, least = _hang_below_least(a[apart], b[apart])
                    yield pd.DataFrame({"a": node, "b": least})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Null texts count as empty, and texts without words
    are linked with each other. Ids that are null name no component unless nothing else is there.
    """
    folder = lambda: new_folder(docs.sparkSession, "simhash")
    prints = persist(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")),
                     folder())
    # Texts of one fingerprint may be very many, so they are looked up in shares.
    prints = prints.withColumn("share", share_of("doc_id"))
    distinct = persist(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), shares_seen()), folder())
    nodes = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = nodes.join(distinct, "fingerprint")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = distinct.join(linked.join(least, "root").select("fingerprint", "component_id"), "fingerprint", "left")
    return (prints.join(per_share(groups), ["fingerprint", "share"])
            .select("doc_id", "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents with one of each component left, all columns unchanged; rows without an id stay."""
    found = persist(near_duplicates(docs, words_per_shingle, radius), new_folder(docs.sparkSession, "simhash"))
    dropped = found.where("doc_id != component_id").select("doc_id", "fingerprint")
    kept = found.where("doc_id = component_id").select("doc_id")
    if dropped.join(kept, "doc_id", "left_semi").isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    # Texts that stay and texts that go share an id, so only the fingerprints tell them apart.
    spare = spare_name(docs)
    marked = docs.withColumn(spare, fingerprint(F.col("text"), words_per_shingle))
    return (marked.join(dropped.withColumnRenamed("fingerprint", spare), ["doc_id", spare], "left_anti")
            .select(docs.columns))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find near duplicates among all documents; fingerprints are 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
