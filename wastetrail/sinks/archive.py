"""The archive log: processed files moved into their tenant's history folder.

The landing store is read as a listing table, so a move is recorded as a row
(tenant, source, target, modificationTime) in a log. Later passes list the
landing store through the log: a moved file appears under its history path, so
it is no longer pending. A file delivered later under the same name has another
modification time and is pending again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_moves(landing_files: DataFrame, moves: DataFrame | None) -> DataFrame:
    """The listing after moves: a moved object appears at its target path, replacing what was there."""
    if moves is None:
        return landing_files
    m = moves.select(F.col("source").alias("path"), "modificationTime", F.col("target").alias("_target"))
    listed = landing_files.join(m, ["path", "modificationTime"], "left")
    moved = listed.where(F.col("_target").isNotNull()).withColumn("path", F.col("_target"))
    targets = moved.select("path").distinct()
    stay = listed.where(F.col("_target").isNull()).join(targets, "path", "left_anti")
    return stay.select(*landing_files.columns).unionByName(moved.select(*landing_files.columns))
