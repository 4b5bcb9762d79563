"""Exact nearest vectors by inner product, by branch and bound over columns.

Vectors are stored in tiles, dimension by dimension. A query adds up its scores
block of dimensions by block; after each block the lengths of what remains of
query and vector bound how far a score can still move, and vectors that can no
longer be among the best are left out of the next blocks. Scores are whole
numbers, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.sources.tables import read_table

#: Rows in a tile of vectors and in a tile of queries, about.
TILE, QUERIES = 8192, 2048
#: Dimensions added at a time.
BLOCK = 16


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as columns."""
    return np.ascontiguousarray(np.stack(vectors.to_list()).astype(np.float64).T)


def _rests(matrix: np.ndarray) -> np.ndarray:
    """For each block of dimensions the lengths of the vectors' parts after it."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, len(matrix), BLOCK), axis=0)
    return np.sqrt(np.append(np.cumsum(squares[::-1], axis=0)[::-1][1:], np.zeros((1, matrix.shape[1])), axis=0))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a tile for each query, never the query itself: query, vector and score."""
    query_rests, rests = _rests(queries), _rests(vectors)
    first = queries[:BLOCK].T @ vectors[:BLOCK]
    found = []
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != query_ids[q])
        scores = first[q, alive]
        for block in range(len(rests)):
            if block:
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                scores = scores + queries[part, q] @ vectors[part][:, alive]
            if len(alive) > k:
                reach = query_rests[block, q] * rests[block, alive] * (1 + 1e-12)
                least = np.partition(scores - reach, -k)[-k]  # k vectors score this at least
                stay = scores + reach >= least - 1e-6
                alive, scores = alive[stay], scores[stay]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[alive[best]], np.rint(scores[best]).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best other vectors for each query vector: query_id, rank (from 1), vec_id, score.

    ``vectors`` has the columns vec_id and embedding, an array of whole numbers; null and empty ones take
    no part. Vectors of different lengths have no inner product, so each length is searched on its own.
    Equal scores rank by vec_id. Every query meets every vector of its length: tiles of queries are dealt
    to tiles of vectors, so no task holds more than one of each.
    """
    rows = vectors.select("vec_id", "embedding", F.size("embedding").alias("dims"), is_query.alias("is_query")).where(
        (F.col("dims") > 0) & F.col("vec_id").isNotNull())
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    tiles, query_tiles = max(1, -(-total // TILE)), max(1, -(-asked // QUERIES))
    tile = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    targets = rows.select("vec_id", "embedding", "dims", tile(tiles, 1).alias("tile"), every(query_tiles).alias("query_tile"))
    queries = rows.where("is_query").select("vec_id", "embedding", "dims", every(tiles).alias("tile"),
                                            tile(query_tiles, 2).alias("query_tile"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = best_in_tile(_matrix(asked["embedding"]), asked["vec_id"].to_numpy(),
                             _matrix(held["embedding"]), held["vec_id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["dims", "tile", "query_tile"]
    found = (queries.groupBy(*keys).cogroup(targets.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    # k rows for each query and tile: sorting them in one array keeps a query's rows in one aggregation.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.below")).alias("score")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding, in steps of 1/256.

    Vectors with a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    rows = read_table(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    return nearest(rows, F.col("vec_id") % 50 == 0)
