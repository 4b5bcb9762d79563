"""Drop lines that many documents share: notices, menus, licence lines and other boilerplate.

Every line becomes a row with its place and the hash of its normalised text. Hashes found in too many
documents are looked up for their rows, and each document is put together again from the places that
are left. Only hashes and places are shuffled for this; texts move once, to meet what they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.llm.shares import per_share, share_of, shares_seen
from wastetrail.sources.tables import read_table

#: Characters around a line that don't count: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space around it and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is fast but changes other letters too, so it serves lines of one byte a character only.
    return (F.when(F.octet_length(bare) == F.length(bare), F.lower(bare))
            .otherwise(F.translate(bare, CAPITALS, CAPITALS.lower())))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document: doc_id, text (without dropped lines), n_lines (before), n_dropped.

    Lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents stay only in the document with the largest id among those that hold them, there with
    all their repeats. A null or empty text is one empty line. Rows that repeat an id count as one
    document; rows without an id count as none, and lose the lines that others lose. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")  # tells rows apart that share an id
    lines = (docs.select("doc_id", version, F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             # Two hashes of 64 bits: one alone would confuse lines among trillions.
             .select("doc_id", "version", "place", F.xxhash64("key").alias("hash"),
                     F.xxhash64(F.lit(1), "key").alias("other_hash"), share_of("doc_id", "version")))
    shared = (lines.groupBy("hash", "other_hash")
              .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"), shares_seen())
              .where(F.col("docs") >= min_docs).drop("docs"))
    lost = (lines.join(per_share(shared), ["hash", "other_hash", "share"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "version").agg(F.collect_set("place").alias("lost")))
    d, x = docs.withColumn("version", version).alias("d"), lost.alias("x")
    found = d.join(x, F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.version") == F.col("x.version")),
                   "left")
    all_lines = F.split("d.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "lost")
    # The outer transform names the lines, so that the text is split once and not for every line.
    left = F.transform(F.array(all_lines), lambda of: F.array_join(F.transform(stay, lambda i: of[i]), "\n"))[0]
    return found.select("d.doc_id", F.when(F.col("lost").isNull(), F.col("d.text")).otherwise(left).alias("text"),
                        F.size(all_lines).cast("long").alias("n_lines"),
                        F.coalesce(F.array_size("lost"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop shared lines of all documents: doc_id, n_lines, n_dropped and the SHA-256 of what is left."""
    return drop_shared_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
