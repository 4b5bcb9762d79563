"""Exact deduplication of documents, with Spark's own functions only.

Copies are combined three times, so that a group of copies of any size never
meets in one task as single rows: first within each input partition, then
among a few salted shares of each digest, and last among the winners of those
shares. Every step groups by the whole text beside its digest, so documents
count as copies only if their full contents are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wastetrail.llm.columns import spare_name
from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sources.tables import read_table

#: Shares of a digest that combine on their own before the last step.
SHARES = 16


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of documents with equal normalised texts the smallest ``doc_id`` stays. Rows that repeat an id
    share its fate. A row without an id stays only if no copy of its text has one. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    content = normalised(F.col("text"))
    digest = F.sha2(content.cast("binary"), 256)
    # The partial aggregation before each exchange is what combines copies within a task.
    shares = (docs.select("doc_id", content.alias("content"), digest.alias("digest"),
                          (F.spark_partition_id() % SHARES).alias("share"))
              .groupBy("digest", "share", "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = (shares.groupBy("digest", "content")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .select("digest", F.length("content").alias("chars"), "keep_id", "group_size"))
    # Documents find their group by digest and length, so texts travel only as far as they are compared.
    return (docs.select("doc_id", digest.alias("digest"), F.length(content).alias("chars"))
            .join(groups, ["digest", "chars"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns unchanged.

    Rows that repeat both id and text leave one row.
    """
    marks = persist(mark_copies(docs), new_folder(docs.sparkSession, "exact-dedup"))
    digest = F.sha2(normalised(F.col("text")).cast("binary"), 256)
    same = lambda other: (F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id"))
                          & (digest_of_row == F.col(f"{other}.text_sha256")))
    digest_of_row = F.sha2(normalised(F.col("d.text")).cast("binary"), 256)
    dropped = marks.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    stay = docs.alias("d").join(dropped.alias("x"), same("x"), "left_anti")
    repeated = (marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
                .select("doc_id", "text_sha256"))
    if repeated.isEmpty():
        return stay
    stay = persist(stay, new_folder(docs.sparkSession, "exact-dedup"))
    spare = spare_name(docs)
    once = (stay.alias("d").join(repeated.alias("r"), same("r"), "left_semi")
            .withColumn(spare, digest).dropDuplicates(["doc_id", spare]).drop(spare))
    return stay.alias("d").join(repeated.alias("r"), same("r"), "left_anti").unionByName(once)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return mark_copies(read_table(spark, base_dir, "documents"))
