"""Joins of many rows to one fact per key, where one key may hold a large part of all rows.

The rows of a key are dealt into shares. Whoever aggregates the facts also notes which shares a key's
rows fall into, so a fact is copied to those shares only: never more copies than rows that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Tasks that may work on one key; at most 63, as a long holds one bit for each.
SHARES = 32


def share_of(*by: str) -> Column:
    """The share of a row, from columns that differ among the rows of a key."""
    return F.pmod(F.xxhash64(*by), F.lit(SHARES)).cast("int").alias("share")


def shares_seen(share: str = "share") -> Column:
    """Aggregate: the shares that a key's rows fall into, one bit for each."""
    return F.expr(f"bit_or(shiftleft(1L, {share}))").alias("shares")


def per_share(facts: DataFrame) -> DataFrame:
    """One copy of each fact for every share in its column ``shares``, named by column ``share``."""
    present = F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda i: F.call_function("getbit", "shares", i) == 1)
    return facts.withColumn("share", F.explode(present)).drop("shares")
