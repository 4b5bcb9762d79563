"""Turns of conversations in their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

#: Turn numbers that one task counts at a time, so that no conversation has to fit in one.
BLOCK = 1024


def turn_digest(role: Column, text: Column) -> Column:
    """128 bits of SHA-256 over role and text, as hexadecimal text."""
    return F.left(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), F.lit(32))


def in_order(turns: DataFrame) -> DataFrame:
    """All columns, null roles and texts as empty, plus ``position`` (from 1), ``last`` and ``digest``.

    Turns without a number come first. Turns of one number follow each other by role, then by text (by
    its first 32 characters, then by its digest). Rows without a ``conv_id`` are left out. Texts are moved
    only if the caller uses them.
    """
    turns = turns.where("conv_id IS NOT NULL").withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    turns = turns.withColumns({
        "_block": F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2 ** 63)),
        "_head": F.left("text", F.lit(32)), "digest": turn_digest(F.col("role"), F.col("text"))})
    sizes = turns.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("conv_id", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                          F.sum("_size").over(whole).alias("_all"))
    order = Window.partitionBy("conv_id", "_block").orderBy(F.asc_nulls_first("turn"), "role", "_head", "digest")
    found = turns.join(blocks, ["conv_id", "_block"]).withColumn(
        "position", F.col("_before") + F.row_number().over(order))
    return found.withColumn("last", F.col("position") == F.col("_all")).drop(
        "_block", "_head", "_before", "_all")
